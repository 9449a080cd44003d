"""Day-partitioned Parquet: scanning one day's carrier slices and publishing
days so that only the written days are replaced."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schemas import CARRIERS
from tarmac.session import path_exists


class MissingSliceError(RuntimeError):
    """A listed carrier has no slice for the requested day."""


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def daily_partition_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    run_date,
    lag: int = 1,
    carriers=CARRIERS,
    strict: bool = False,
) -> DataFrame:
    """Rows of the listed carriers' slices for ``run_date - lag`` days.

    ``path`` holds Parquet partitioned by ``dt`` and ``corp``. The filter on
    the partition columns prunes the scan to the one day and the listed
    carriers. Carriers without a slice are skipped; with ``strict`` the
    scan fails instead.
    """
    if lag not in (1, 2):
        raise ValueError("lag must be 1 or 2 days")
    day = _as_date(run_date) - _dt.timedelta(days=lag)
    if strict:
        missing = [c for c in carriers if not path_exists(spark, f"{path}/dt={day.isoformat()}/corp={c}")]
        if missing:
            raise MissingSliceError(f"no slice for {day.isoformat()} and carriers {missing}")
    df = spark.read.schema(schema).parquet(path)
    return df.filter((F.col("dt") == F.lit(day)) & F.col("corp").isin(*carriers))


def partition_publish(df: DataFrame, path: str, partition_by=("dt",)) -> None:
    """Write ``df`` under ``<path>/<col>=<value>/`` folders, replacing only the
    partitions present in ``df``; works on any Hadoop file system URI."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
