"""The exchange's kline endpoint as a partitioned Spark data source.

``spark.read.format("klines")`` asks the exchange for the newest candles of
each requested coin and returns one row per attempt, in the layout in which
recorded responses are kept and extracted.  Coins are spread over partitions,
so requests run in parallel; within a partition they are spaced
``spacing_seconds`` times the number of partitions apart, which keeps the
whole job under the exchange's rate limit.  Every action on the frame asks
the exchange again, so ``record`` saves the responses first.

The retry policy: status 429 is retried after 1, 2, then 4 seconds, at
most three times; any other error status stops at once.  The transport is
pluggable: ``http`` calls the exchange at ``base_url``, ``replay`` serves responses
recorded earlier (a table of ``run_stamp, coin_slug, attempt,
http_status, body``), so tests never touch a network.  Decoding the body
is left to the DataFrame that reads this source.

``spark.readStream.format("klines")`` follows the exchange.  Its position is
the open time up to which every coin has been asked for, and each
micro-batch asks for the finished candles since then, a page of ``limit``
candles at a time.  A request that fails for good stops the stream, which
goes on from its checkpoint and so asks again.  The transport ``candles``
answers from a table of candles (``coin_slug, open_time, kline``).
"""

from __future__ import annotations

import functools
import hashlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

# Request defaults of the extractor.
DEFAULT_INTERVAL = "1h"
DEFAULT_LIMIT = 24
TIMEOUT_SECONDS = 30
SPACING_SECONDS = 0.5
MAX_RETRIES = 3
FIRST_BACKOFF_SECONDS = 1.0
RATE_LIMITED = 429
HOUR_MS = 3_600_000
#: The most candles that one request may ask for.
MAX_LIMIT = 1000

SCHEMA = ("payload_id long, run_stamp string, coin_slug string, interval_name string, row_limit int, "
          "attempt int, http_status int, received_at timestamp_ntz, body string")


class CoinGroup(InputPartition):
    def __init__(self, coins: list[str]):
        self.coins = coins


def attempts(transport, coin: str, pair: str, interval: str, limit: int, sleep=time.sleep,
             time_scale: float = 1.0) -> Iterator[tuple[int, int, str]]:
    """The attempts of one request under the retry policy: number, status and body."""
    for attempt in range(1, MAX_RETRIES + 2):
        status, body = transport(coin, pair, interval, limit, attempt)
        yield attempt, status, body
        if status != RATE_LIMITED or attempt > MAX_RETRIES:
            return
        sleep(FIRST_BACKOFF_SECONDS * 2 ** (attempt - 1) * time_scale)


def payload_id(run_stamp: str, coin: str, attempt: int) -> int:
    """An id that a repeated read gives again."""
    digest = hashlib.sha256(f"{run_stamp}\n{coin}\n{attempt}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


class HttpTransport:
    """GET ``base_url?symbol=<pair>&interval=<interval>&limit=<n>``, optionally with a key header."""

    def __init__(self, base_url: str, timeout: float, api_key: str | None = None,
                 api_key_header: str | None = None):
        self.base_url, self.timeout = base_url, timeout
        self.api_key, self.api_key_header = api_key, api_key_header

    def __call__(self, coin, pair, interval, limit, attempt, **window):
        query = urllib.parse.urlencode({"symbol": pair, "interval": interval, "limit": limit} | window)
        request = urllib.request.Request(f"{self.base_url}?{query}")
        if self.api_key and self.api_key_header:
            request.add_header(self.api_key_header, self.api_key)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


class ReplayTransport:
    """Responses recorded for one run, served in attempt order per coin."""

    def __init__(self, path: str, run_stamp: str, coins: list[str]):
        import pyarrow.parquet as pq

        table = pq.read_table(path, columns=["coin_slug", "attempt", "http_status", "body"],
                              filters=[("run_stamp", "=", run_stamp), ("coin_slug", "in", coins)])
        self.recorded = {}
        for row in table.to_pylist():
            self.recorded.setdefault((row["coin_slug"], row["attempt"]), (row["http_status"], row["body"]))

    def __call__(self, coin, pair, interval, limit, attempt):
        return self.recorded.get((coin, attempt), (599, "no recorded response"))


class CandleTransport:
    """Answers requests for a span of time from stored candles, ``kline`` being one as the exchange writes it."""

    def __init__(self, path: str, spans: list[tuple[str, int, int]]):
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(path)
        table = pq.read_table(folder, filesystem=store, filters=[
            ("coin_slug", "in", [s[0] for s in spans]), ("open_time", ">=", min(s[1] for s in spans)),
            ("open_time", "<", max(s[2] for s in spans))])
        table = table.sort_by([("coin_slug", "ascending"), ("open_time", "ascending")]).combine_chunks()
        self.opened, self.klines = table["open_time"].to_numpy(), table["kline"]
        runs = pc.run_end_encode(table["coin_slug"].combine_chunks())
        ends = runs.run_ends.to_pylist()
        self.rows = dict(zip(runs.values.to_pylist(), zip([0, *ends], ends)))

    def __call__(self, coin, pair, interval, limit, attempt, startTime, endTime):
        start, end = self.rows.get(coin, (0, 0))
        first, last = (start + int(self.opened[start:end].searchsorted(t)) for t in (startTime, endTime + 1))
        return 200, f"[{','.join(self.klines.slice(first, min(last - first, limit)).to_pylist())}]"


class CoinSpans(InputPartition):
    def __init__(self, spans: list[tuple[str, int, int]]):
        self.spans = spans


class KlineStreamReader(DataSourceStreamReader):
    """Hourly candles since ``since`` (epoch ms), up to the current hour or to ``until``."""

    def __init__(self, options):
        self.options = options
        self.coins = json.loads(options["coins"])
        self.pairs = json.loads(options.get("pairs", "{}"))
        self.since = int(options["since"]) // HOUR_MS * HOUR_MS
        self.limit = min(int(options.get("limit", MAX_LIMIT)), MAX_LIMIT)
        self.groups = max(1, int(options.get("partitions", "4")))

    def initialOffset(self):
        return {coin: self.since for coin in self.coins}

    def latestOffset(self):
        now = int(self.options.get("until", time.time() * 1000))
        return {coin: max(self.since, now // HOUR_MS * HOUR_MS) for coin in self.coins}

    def partitions(self, start, end):
        """Neighbours by name go together, so that a task finds its coins close to each other in a stored table."""
        spans = sorted((coin, start.get(coin, self.since), last) for coin, last in end.items() if start.get(coin, self.since) < last)
        groups = min(self.groups, len(spans))
        return [CoinSpans(spans[i * len(spans) // groups:(i + 1) * len(spans) // groups]) for i in range(groups)]

    def read(self, partition: CoinSpans):
        if self.options.get("transport", "http") == "candles":
            transport = CandleTransport(self.options["candles_path"], partition.spans)
        else:
            transport = HttpTransport(self.options["base_url"], float(self.options.get("timeout_seconds", TIMEOUT_SECONDS)),
                                      self.options.get("api_key"), self.options.get("api_key_header"))
        scale = float(self.options.get("time_scale", "1"))
        spacing = float(self.options.get("spacing_seconds", SPACING_SECONDS)) * self.groups
        for coin, start, end in partition.spans:
            pair = self.pairs.get(coin, coin.upper() + "USDT")
            for first in range(start, end, self.limit * HOUR_MS):
                last = min(end, first + self.limit * HOUR_MS)
                ask = functools.partial(transport, startTime=first, endTime=last - 1)
                stamp = datetime.fromtimestamp(first / 1000, timezone.utc).strftime("%Y%m%dT%H%M%SZ")
                for attempt, status, body in attempts(ask, coin, pair, DEFAULT_INTERVAL, self.limit, time_scale=scale):
                    yield (payload_id(stamp, coin, attempt), stamp, coin, DEFAULT_INTERVAL, self.limit, attempt, status,
                           datetime.now(timezone.utc).replace(tzinfo=None), body)
                if status != 200:
                    raise ConnectionError(f"{coin} from {stamp}: status {status}")
                time.sleep(spacing * scale)


class KlineReader(DataSourceReader):
    def __init__(self, options):
        self.options = options
        self.coins = json.loads(options["coins"])
        self.pairs = json.loads(options.get("pairs", "{}"))
        self.interval = options.get("interval", DEFAULT_INTERVAL)
        self.limit = int(options.get("limit", DEFAULT_LIMIT))
        self.run_stamp = options["run_stamp"]
        self.groups = max(1, min(int(options.get("partitions", "4")), len(self.coins) or 1))

    def partitions(self):
        return [CoinGroup(self.coins[i::self.groups]) for i in range(self.groups)]

    def _transport(self, coins):
        kind = self.options.get("transport", "http")
        if kind == "replay":
            return ReplayTransport(self.options["replay_path"], self.run_stamp, coins)
        if kind == "http":
            return HttpTransport(self.options["base_url"],
                                 float(self.options.get("timeout_seconds", TIMEOUT_SECONDS)),
                                 self.options.get("api_key"), self.options.get("api_key_header"))
        raise ValueError(f"unknown transport {kind!r}")

    def read(self, partition: CoinGroup):
        transport = self._transport(partition.coins)
        scale = float(self.options.get("time_scale", "1"))
        spacing = float(self.options.get("spacing_seconds", SPACING_SECONDS)) * self.groups
        for i, coin in enumerate(partition.coins):
            if i:
                time.sleep(spacing * scale)
            pair = self.pairs.get(coin, coin.upper() + "USDT")
            for attempt, status, body in attempts(transport, coin, pair, self.interval, self.limit, time_scale=scale):
                yield (payload_id(self.run_stamp, coin, attempt), self.run_stamp, coin, self.interval, self.limit, attempt,
                       status, datetime.now(timezone.utc).replace(tzinfo=None), body)


class KlineSource(DataSource):
    """One row per attempt: ``spark.read`` fetches a run's newest candles, ``spark.readStream`` those since a time."""

    @classmethod
    def name(cls):
        return "klines"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return KlineReader(self.options)

    def streamReader(self, schema):
        return KlineStreamReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(KlineSource)


def record(spark, path: str, options: dict[str, str]):
    """Ask the exchange once and save its responses as a new table at ``path``."""
    register(spark)
    spark.read.format("klines").options(**options).load().write.parquet(path)
    return spark.read.parquet(path)
