"""Intermediate tables and the columns that operators work on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df`, computed once and written to the shared checkpoint folder: later
    steps read it from there, also after executors were lost."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, *more: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the columns that an operator needs: doc_id, text and `more`."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *more)
