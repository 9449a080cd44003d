"""Daily slices: sightings stored as Parquet partitioned by ``dt`` and ``corp``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schemas import SIGHTING_FIELDS, SLICE_COLUMNS
from tarmac.session import create_marker, delete_own_path, list_names, path_exists

SLICE_SCHEMA = T.StructType(
    [T.StructField("query_date", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in SIGHTING_FIELDS]
    + [
        T.StructField("link", T.StringType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("dt", T.DateType()),
        T.StructField("corp", T.StringType()),
    ]
)
# Stored slices keep the crawl position so the first sighting stays defined.
STORED_SLICE_COLUMNS = [*SLICE_COLUMNS, "page_offset", "row_pos"]
SLICE_PARTITIONS = ["dt", "corp"]


def read_slices(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored slices, or None when nothing was written yet."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(SLICE_SCHEMA).parquet(path).select(*STORED_SLICE_COLUMNS)


def slices_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write of the slices has ever finished."""
    return path_exists(spark, f"{path}/_SUCCESS")


def days_of(slices: DataFrame, new: DataFrame) -> DataFrame:
    """The slices of the days from the new rows' first to their last, read without the others."""
    low, high = new.agg(F.min("dt"), F.max("dt")).first()
    return slices.where(F.lit(False)) if low is None else slices.where(F.col("dt").between(F.lit(low), F.lit(high)))


def _written(df: DataFrame, path: str, mode: str, **options: str) -> None:
    df.hint("rebalance", *SLICE_PARTITIONS).write.mode(mode).options(**options).partitionBy(*SLICE_PARTITIONS).parquet(path)


def append_slices(df: DataFrame, path: str) -> None:
    """Append rows to the slices, partitioned by day and carrier."""
    _written(df.select(*STORED_SLICE_COLUMNS), path, "append")


def write_slices(df: DataFrame, path: str, columns: list[str] = STORED_SLICE_COLUMNS) -> None:
    """Write the first slices, over what a failed first write may have left."""
    _written(df.select(*columns), path, "overwrite", partitionOverwriteMode="static")


def rewrite_slices(spark: SparkSession, merged: DataFrame, changed: DataFrame, path: str, columns: list[str] = STORED_SLICE_COLUMNS) -> None:
    """Replace the (dt, corp) slices listed in ``changed`` with their rows of
    ``merged``; every other slice is left as it is.

    ``merged`` may have been computed from the slices being replaced, so the
    new slices are first written in full to a staged copy beside them and then
    published with dynamic partition overwrite, which swaps only the partitions
    present in the write. The copy goes only when that has succeeded: after a
    failure, :func:`publish_leftovers` publishes it again.
    """
    rows = merged.join(changed.select(*SLICE_PARTITIONS).distinct(), SLICE_PARTITIONS, "left_semi")
    staged = f"{path}-staged/{uuid.uuid4().hex}"
    rows.select(*columns).write.mode("errorifexists").parquet(staged)
    _publish(spark, staged, path)
    delete_own_path(spark, staged)


def _publish(spark: SparkSession, staged: str, path: str) -> None:
    _written(spark.read.parquet(staged), path, "overwrite", partitionOverwriteMode="dynamic")


def publish_leftovers(spark: SparkSession, path: str) -> None:
    """Publish complete staged copies whose publishing failed in an earlier run, and mark them as done."""
    for name in list_names(spark, f"{path}-staged"):
        staged = f"{path}-staged/{name}"
        if path_exists(spark, f"{staged}/_SUCCESS") and not path_exists(spark, f"{staged}/_PUBLISHED"):
            _publish(spark, staged, path)
            create_marker(spark, f"{staged}/_PUBLISHED")


def slice_counts(slices: DataFrame) -> DataFrame:
    """Rows (null-link row included) and distinct non-null links per slice."""
    return slices.groupBy("dt", "corp").agg(
        F.count(F.lit(1)).cast("bigint").alias("slice_rows"),
        F.count_distinct("link").cast("bigint").alias("links"),
    )
