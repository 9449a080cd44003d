"""Shared pieces of the jobs: inputs, run dates and the output store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import new_work_dir
from tarmac.sources.store import TableStore


def output_store(spark: SparkSession, root: str, label: str) -> TableStore:
    """A store whose writes go to a fresh shared folder and whose unwritten
    tables are read from ``root``."""
    return TableStore(spark, new_work_dir(spark, label), base=root)


def days_after_last_dt(polls: DataFrame, days: int) -> Column:
    """The run date ``days`` after the largest ``dt``, as a scalar subquery."""
    return F.date_add(polls.select(F.max("dt")).scalar(), days)


def as_date(value) -> Column:
    """A date column from a column or a 'yyyy-MM-dd' value."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("date")
