SELECT payload_id, strftime(received_at, '%Y%m%dT%H%M%SZ') AS stamp FROM kline_payloads
