"""Jobs of (spark, data_folder) that apply each operator to the whole document table.

Wide results such as rewritten texts are reduced to counts and digests here; the
operators return them in full.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, exact_dedup, language, line_dedup, long_repeats, mixing, near_dedup, quality_model, quality_rules, ranked_search, secret_scan, token_files
from tarmac.session import new_work_dir
from tarmac.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text, for held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_dedup.exact_groups(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles: doc_id, n_shingles, component_id, kept."""
    return near_dedup.near_duplicate_groups(read_table(spark, root, "documents"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language: doc_id, held_out, lang_pred, score. Learns from three quarters of the documents."""
    docs = read_table(spark, root, "documents")
    model = language.train(docs.where(_fold(4) != 2).select("doc_id", "text", "lang"))
    return language.identify(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Sampling weight and choice of each document: doc_id, source, lang, topic, n_tokens, weight, probability, sampled."""
    return mixing.sample_mixture(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Each document's chance to be of good quality: doc_id, held_out, score, predicted. Learns from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    model = quality_model.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality_model.score(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that documents lose because others have them: doc_id, n_lines, n_dropped, kept_sha256."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents")).select("doc_id", "n_lines", "n_dropped", "kept_sha256")


def long_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes inside long strings that occur twice: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    return long_repeats.drop_long_repeats(read_table(spark, root, "documents")).drop("kept")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of each document, and the digest of what is left of its text: see quality_rules.apply_quality_rules."""
    return quality_rules.apply_quality_rules(read_table(spark, root, "documents")).drop("text", "carried")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests after encoding and decoding: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return bpe.encode_documents(read_table(spark, root, "documents")).drop("ids")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes the documents' token ids to record files and reads them back: doc_id, start, n_tokens, ids_crc32."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), folder)
    return token_files.read_token_index(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def secrets_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live.

    A source stands for an owner, and each of its documents for a repository. Spans
    are kind:start:end; base_sha256 leaves out the opaque strings, which are listed
    only where few sources have them.
    """
    found = secret_scan.find_secrets(read_table(spark, root, "documents"), F.col("source"), F.col("doc_id"))

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(spans(F.filter("secrets", lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for the text of each benchmark item: item_id, rank, doc_id, score."""
    return ranked_search.best_documents(read_table(spark, root, "benchmark"), read_table(spark, root, "documents"))


def reference_statements() -> dict[str, str]:
    """SQL that states what a job returns, by the job's name."""
    return {"ranked_documents": resources.files("tarmac.llm").joinpath("ranked_documents.sql").read_text()}
