"""The kline source replays recorded responses under the retry policy, offline.

The recorded responses are made up for the test.
"""

import json
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from candlestack.plans.warehouse_load import load_newest_batch
from candlestack.sources import csv
from candlestack.sources.klines import KlineStreamReader, attempts, register

GOOD = json.dumps([[1770724800000, "100.50", "110.00", "99.25", "105.75", "12.5", 1770728399999,
                    "1300.125", 42, "6.0", "630.0", "0"]])


def test_retry_policy_without_waiting():
    waits = []

    def fetch(*answers):
        left = iter(answers)
        return [a[:2] for a in attempts(lambda *a: next(left), "bitcoin", "BTCUSDT", "1h", 24, sleep=waits.append)]

    assert fetch((429, ""), (429, ""), (200, GOOD)) == [(1, 429), (2, 429), (3, 200)] and waits == [1, 2]
    assert fetch((500, "boom"), (200, GOOD)) == [(1, 500)]
    waits.clear()
    assert fetch(*[(429, "")] * 5)[-1] == (4, 429) and waits == [1, 2, 4]


HOUR = 3_600_000


def test_a_task_asks_for_neighbouring_coins():
    reader = KlineStreamReader({"coins": '["d", "a", "c", "b", "e"]', "since": "0", "until": str(HOUR), "partitions": "2"})
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert [[coin for coin, _, _ in p.spans] for p in parts] == [["a", "b"], ["c", "d", "e"]]
