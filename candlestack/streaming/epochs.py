"""Commit-once storage for micro-batch results.

Each micro-batch (epoch) writes its rows to a folder of its own, then a
small marker naming that folder.  An epoch whose marker exists is never
written again, so a query restarted from its checkpoint that replays an
epoch does not apply it twice.  A stream with a new checkpoint counts its
epochs from the first number the table has not used.  Readers see only committed epochs.  A
side table can be committed under the same marker (for example the
pending state a job carries to the next epoch).
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candlestack.sources import fs

MARKER_SUFFIX = ".committed"
BASE_PREFIX = "base-"
STREAM_PREFIX = "stream-"


class EpochTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.first = 0

    def for_stream(self, checkpoint: str) -> EpochTable:
        """Count epochs from where the stream of ``checkpoint`` began in this table."""
        name = STREAM_PREFIX + hashlib.sha256(checkpoint.encode()).hexdigest()[:16] + "-"
        begun = [int(n[len(name):]) for n in fs.list_names(self.spark, self.root) if n.startswith(name)]
        if begun and fs.exists(self.spark, f"{checkpoint}/metadata"):
            self.first = max(begun)
        else:
            self.first = max([-1, self._base()[0], *(epoch for epoch, _ in self._folders())]) + 1
            fs.write_text(self.spark, f"{self.root}/{name}{self.first:012d}", checkpoint)
        return self

    def _marker(self, epoch: int) -> str:
        return f"{self.root}/epoch-{self.first + epoch:012d}{MARKER_SUFFIX}"

    def committed(self, epoch: int) -> bool:
        return fs.exists(self.spark, self._marker(epoch))

    def commit(self, epoch: int, rows: DataFrame, side: dict[str, DataFrame] | None = None) -> bool:
        """Write ``rows`` (and side tables) for ``epoch`` unless it is already committed."""
        if self.committed(epoch):
            return False
        folder = f"{self.root}/epoch-{self.first + epoch:012d}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(f"{folder}/rows")
        for name, df in (side or {}).items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        fs.write_text(self.spark, self._marker(epoch), json.dumps({"folder": folder, "epoch": self.first + epoch}))
        return True

    def _folders(self) -> list[tuple[int, str]]:
        out = []
        for name in fs.list_names(self.spark, self.root):
            if name.endswith(MARKER_SUFFIX) and not name.startswith(BASE_PREFIX):
                meta = json.loads(fs.read_text(self.spark, f"{self.root}/{name}"))
                out.append((meta["epoch"], meta["folder"]))
        return sorted(out)

    def _base(self) -> tuple[int, str | None]:
        """The newest compacted base: (last epoch it holds, its folder)."""
        bases = sorted(n for n in fs.list_names(self.spark, self.root)
                       if n.startswith(BASE_PREFIX) and n.endswith(MARKER_SUFFIX))
        if not bases:
            return -1, None
        meta = json.loads(fs.read_text(self.spark, f"{self.root}/{bases[-1]}"))
        return meta["through"], meta["folder"]

    def read(self) -> DataFrame:
        """All committed rows: the compacted base, then every later epoch."""
        through, base = self._base()
        folders = ([base] if base else []) + [f"{folder}/rows" for epoch, folder in self._folders()
                                              if epoch > through]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_epoch(self, epoch: int) -> DataFrame:
        """The rows that one committed epoch of the current stream wrote."""
        folder = json.loads(fs.read_text(self.spark, self._marker(epoch)))["folder"]
        return self.spark.read.schema(self.schema).parquet(f"{folder}/rows")

    def compact(self, collapse) -> int:
        """Fold every committed epoch into one base folder; returns the last epoch folded.

        ``collapse`` turns all rows into the rows worth keeping (for example
        the newest row per key).  Epoch folders stay in place; readers skip
        the ones a base holds.  Run it while no micro-batch is committing.
        """
        folders = self._folders()
        if not folders:
            return -1
        through = folders[-1][0]
        folder = f"{self.root}/{BASE_PREFIX}{through:012d}-{uuid.uuid4().hex[:12]}"
        collapse(self.read()).write.mode("errorifexists").parquet(folder)
        fs.write_text(self.spark, f"{self.root}/{BASE_PREFIX}{through:012d}{MARKER_SUFFIX}",
                      json.dumps({"folder": folder, "through": through}))
        return through

    def read_side(self, name: str, schema: T.StructType) -> DataFrame:
        """A side table across all committed epochs."""
        folders = [f"{folder}/{name}" for _, folder in self._folders()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def latest_side(self, name: str, schema: T.StructType) -> DataFrame:
        """The side table of the newest committed epoch, empty if none."""
        folders = self._folders()
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{folders[-1][1]}/{name}")
