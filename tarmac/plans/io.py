"""Jobs that exercise the CSV sink on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import DETAIL_COLUMNS, DETAIL_SCHEMA
from tarmac.session import new_work_dir
from tarmac.sources.csv import csv_read, csv_sink
from tarmac.sources.tables import read_table


def csv_sink_round_trip(spark: SparkSession, root: str, bom: bool = False) -> DataFrame:
    """Write the stored flight details as CSV and read them back unchanged."""
    path = f"{new_work_dir(spark, 'csv_sink')}/flight_details"
    csv_sink(read_table(spark, root, "flight_details").select(*DETAIL_COLUMNS), path, bom=bom)
    return csv_read(spark, path, DETAIL_SCHEMA)
