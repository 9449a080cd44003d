"""Collected history: a folder of CSV files, one per day, carrier and kind, whose
columns differ from file to file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.csv import BOM, CSV_OPTIONS

# 20251005_EVA_FlightList.csv: day, carrier, kind.
FILE_NAME = r"^([0-9]{8})_([^_]+)_(FlightList|FlightsTable)\.csv\z"
MOST_COLUMNS = 64


def read_collected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder's CSV files as it stands, headers included.

    Returns file (path), name, dt and corp (from the file name), kind, line (rising
    within a file) and fields (texts by position, the first MOST_COLUMNS of them).
    dt, corp and kind are null where the name has another form or no real date. All
    files are read in one scan; quoted fields may hold commas, quotes and line
    breaks, and an empty field is null.
    """
    columns = [f"c{i}" for i in range(MOST_COLUMNS)]
    raw = (
        spark.read.options(**{**CSV_OPTIONS, "header": "false"})
        .schema(", ".join(f"{c} string" for c in columns))
        .csv(folder)
        .select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("name"))
    )
    name = F.url_decode("name")
    day = F.try_to_date(F.nullif(F.regexp_extract(name, FILE_NAME, 1), F.lit("")), "yyyyMMdd")
    fits = day.isNotNull()
    return raw.select(
        "file",
        "name",
        day.alias("dt"),
        F.when(fits, F.regexp_extract(name, FILE_NAME, 2)).alias("corp"),
        F.when(fits, F.regexp_extract(name, FILE_NAME, 3)).alias("kind"),
        F.monotonically_increasing_id().alias("line"),
        F.array(*columns).alias("fields"),
    )


def by_header(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The data rows of collected files: dt, corp and `columns`, found by the names in
    each file's first record.

    Names match in any letter case, with or without a byte order mark and outer
    spaces. A column that a file lacks is null; other columns of a file are left out.
    """
    first = F.min_by("fields", "line")
    names = F.transform(first, lambda n: F.lower(F.trim(F.replace(n, F.lit(BOM), F.lit("")))))
    headers = records.groupBy("file").agg(names.alias("header"), F.min("line").alias("first"))

    def value(column: str) -> Column:
        return F.get("fields", (F.array_position("header", column.lower()) - 1).cast("int")).alias(column)

    return records.join(headers, "file").where("line > first").select("dt", "corp", *map(value, columns))
