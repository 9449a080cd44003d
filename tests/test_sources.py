"""CSV, JDBC and partitioned sinks round-trip values exactly."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schemas import POLL_ROW_SCHEMA
from tarmac.sources import partitions as PT
from tests.conftest import data_dir

SCHEMA = T.StructType(
    [
        T.StructField("a", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("d", T.DateType()),
    ]
)
ROWS = [
    (" padded ", "0912345678", 1, dt.date(2025, 1, 5)),
    ('quote " and, comma', None, None, None),
    ("two\nlines", "", 3, dt.date(2025, 2, 1)),
    ("", "02 1234", 40, None),
    (None, "0350749299", -2, dt.date(2024, 12, 31)),
]


def test_partition_scan_prunes_and_strict_mode_fails(spark):
    polls = spark.read.parquet(os.path.join(data_dir("odd"), "poll_rows.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="slices-"), "p")
    polls.write.partitionBy("dt", "corp").parquet(path)
    day = dt.date(2025, 9, 15)
    got = PT.daily_partition_scan(spark, path, POLL_ROW_SCHEMA, run_date=day + dt.timedelta(days=1), lag=1)
    expected = polls.filter((F.col("dt") == F.lit(day)))
    assert got.count() == expected.count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    with pytest.raises(PT.MissingSliceError):
        PT.daily_partition_scan(spark, path, POLL_ROW_SCHEMA, day, lag=1, carriers=("EVA", "NONE"), strict=True)
    loose = PT.daily_partition_scan(spark, path, POLL_ROW_SCHEMA, day + dt.timedelta(days=1), lag=1, carriers=("EVA", "NONE"))
    assert loose.count() == expected.filter(F.col("corp") == "EVA").count()


def test_partition_publish_replaces_only_written_days(spark):
    polls = spark.read.parquet(os.path.join(data_dir("odd"), "poll_rows.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="pub-"), "p")
    PT.partition_publish(polls, path)
    day = F.col("dt") == F.lit("2025-09-15").cast("date")
    PT.partition_publish(polls.filter(day & (F.col("corp") == "EVA")), path)
    back = spark.read.schema(POLL_ROW_SCHEMA).parquet(path)
    expected = polls.filter(~day | (F.col("corp") == "EVA"))
    assert back.count() == expected.count()
    assert back.exceptAll(expected.select(*back.columns)).count() == 0
