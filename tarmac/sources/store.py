"""A folder of Parquet tables that jobs read and replace.

Each table is a series of immutable snapshots ``<root>/<name>/v<seq>``. A job
replaces a table by writing a complete new snapshot; readers take the newest
snapshot that finished (has ``_SUCCESS``). So a job may read a table and then
replace it with rows computed from it: the new rows are written in full
before they become current, the snapshot being read is never touched, and a
failed or retried write leaves only an unfinished snapshot that nobody reads.

A store may sit on top of a read-only ``base`` folder holding
``<name>.parquet`` inputs: a table that the store has never written is read
from the base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import list_names, path_exists


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    def _current(self, name: str) -> str | None:
        folder = f"{self.root}/{name}"
        done = [
            v
            for v in list_names(self.spark, folder)
            if v.startswith("v") and path_exists(self.spark, f"{folder}/{v}/_SUCCESS")
        ]
        return f"{folder}/{max(done)}" if done else None

    def has(self, name: str) -> bool:
        if self._current(name):
            return True
        return bool(self.base) and path_exists(self.spark, f"{self.base}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        path = self._current(name)
        if path is None:
            if not self.base:
                raise FileNotFoundError(f"table {name!r} not found under {self.root}")
            path = f"{self.base}/{name}.parquet"
        return self.spark.read.parquet(path)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current snapshot of ``name`` and return it read back."""
        # One above every snapshot, unfinished ones included, so the newest has the highest number.
        numbers = [int(v[1:]) for v in list_names(self.spark, f"{self.root}/{name}") if v.startswith("v")]
        snap = f"{self.root}/{name}/v{max(numbers, default=0) + 1:010d}"
        if partition_by:
            # Rebalance on the partition columns: few files per partition, while
            # AQE still splits an oversized partition over several tasks.
            writer = df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
        else:
            writer = df.write.mode("errorifexists")
        writer.parquet(snap)
        return self.spark.read.parquet(snap)
