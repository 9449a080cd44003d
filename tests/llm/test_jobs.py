"""The jobs and the pipeline on stored tables: folds, held-out results, and odd rows in every stage."""

import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tarmac.llm import jobs
from tarmac.sources.tables import read_table
from tests.llm.test_operators import ROWS

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages_of_held_out_documents(spark):
    known = {r.doc_id: r.lang for r in read_table(spark, DATA, "documents").select("doc_id", "lang").collect()}
    found = jobs.predicted_languages(spark, DATA).collect()
    assert sorted(r.doc_id for r in found) == sorted(known)
    assert all(r.held_out == (fold(r.doc_id, 4) == 2) for r in found)
    assert np.mean([r.lang_pred == known[r.doc_id] for r in found if r.held_out and known[r.doc_id]]) > 0.95


def test_quality_of_held_out_documents(spark):
    known = {r.doc_id: r.quality for r in read_table(spark, DATA, "labels").select("doc_id", "quality").collect()}
    found = jobs.quality_scores(spark, DATA).collect()
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) and r.predicted == (r.score >= 0.3) for r in found)
    held = [r for r in found if r.held_out and known.get(r.doc_id) is not None]
    good, bad = ([r.score for r in held if known[r.doc_id] == q] for q in (1, 0))
    assert np.mean(np.subtract.outer(good, bad) > 0) > 0.95


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    """Made-up texts with nulls in every column, repeated rows and repeated ids."""
    folder = tmp_path_factory.mktemp("odd-documents")
    rows = [(i, t, [None, "aa", "bb"][i % 3], [None, "s", "t", "u"][i % 4], None) for i, t in ROWS]
    rows += [(None, "no id", None, None, 5), (None, None, None, None, None), *rows[:9], (rows[20][0], "another text", "aa", "s", 12)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_every_stage_takes_odd_rows(spark, odd_folder):
    docs = read_table(spark, odd_folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, odd_folder)
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after <= before and None in after, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == list(corpus_pipeline.COLUMNS), name
    assert 1 < len(after) < len(ROWS)


def test_every_stage_takes_an_empty_table(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
