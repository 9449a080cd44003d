"""From raw documents to token ids, in five stages.

STAGES lists (name, function). Each function takes (spark, docs, sf_dir) and
returns what the next stage works on; all but the last return the columns
doc_id, text, lang, source and n_chars. run() writes each stage's result as
Parquet under the session's shared checkpoint folder and reads it again.

Documents without an id pass the filtering stages. In an empty table every stage
returns an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.bpe import encode_documents
from tarmac.llm.line_dedup import drop_repeated_lines
from tarmac.llm.mixing import sample_mixture
from tarmac.llm.near_dedup import near_duplicate_groups
from tarmac.llm.quality_rules import apply_quality_rules
from tarmac.llm.tables import stored
from tarmac.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKEN_BUDGET = 0.8  # of the tokens that reach the mixing stage


def _without(docs: DataFrame, verdicts: DataFrame, stays: str) -> DataFrame:
    return docs.select(*COLUMNS).join(verdicts.where(~F.col(stays)).select("doc_id"), "doc_id", "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that are frequent on their host."""
    judged = apply_quality_rules(docs, carry=("lang", "source")).where(F.col("kept") | F.col("doc_id").isNull())
    return judged.select("doc_id", "text", "carried.lang", "carried.source", F.char_length("text").cast("long").alias("n_chars"))


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that a later document keeps."""
    cleaned = drop_repeated_lines(docs, carry=("lang", "source"))
    return cleaned.select("doc_id", "text", "carried.lang", "carried.source", F.char_length("text").cast("long").alias("n_chars"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, near_duplicate_groups(docs), "kept")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics are more even."""
    return _without(docs, sample_mixture(docs, keep=TOKEN_BUDGET), "sampled")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", unique_lines),
    ("near-duplicates", one_of_each),
    ("mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
