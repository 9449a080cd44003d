"""Learned operators on held-out rows, and token operators against the tokenizers library.

All texts here are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import bpe, language, mixing, quality_model, token_files
from tests.llm.plain import sha

ODD = [
    None, "", "  ", " a", " \n b  c ", "ΑΣ ΟΔΟΣ Σ", "İstanbul ǅ ﬁ é é", "a\x1cb \x1cc\x85d\xa0e　 f", "don't I'LL we've 'S",
    "<|endoftext|> x <|startoftext|>y <|ENDOFTEXT|>", "한국어 日本語テキスト 123 ①½", "x" * 5000, "ab" * 3000 + "!" * 300, "🙂🙂👨‍👩", "​﻿t\x00 \tz",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzeeeaattiioo  \n\t\x1cé'.-1A"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 500))) for _ in range(400)]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding_and_decoding_match_the_library(spark, texts):
    tokenizer = library(bpe.WORD_FILE)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode_documents(docs).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, np.uint32).tolist() == ids, repr(texts[row.doc_id])[:80]
        assert (row.n_tokens, row.decoded_sha256) == (len(ids), sha(tokenizer.decode(ids, skip_special_tokens=False)))


@pytest.mark.parametrize("form", ["a{}B", "{}", "Á{}1"])
def test_every_character_encodes_as_in_the_library(form):
    """All planes with characters, assigned or not."""
    tokenizer, encoder = library(bpe.WORD_FILE), bpe.word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE))
    letters = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x33500), *range(0xE0000, 0xE0200)]]
    texts = [" ".join(form.format(c) for c in letters[at : at + 200]) for at in range(0, len(letters), 200)]
    for text, found in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        if np.frombuffer(encoder.encode(text), np.uint32).tolist() != found.ids:
            wrong = [w for w in text.split(" ") if np.frombuffer(encoder.encode(w), np.uint32).tolist() != tokenizer.encode(w, add_special_tokens=False).ids]
            raise AssertionError([hex(ord(max(w))) for w in wrong])


def test_transducer_emits_before_the_end():
    """Tokens of an endless stream appear, and only a bounded part of it is read ahead."""
    transducer = bpe.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE)).transducer
    read = 0

    def endless():
        nonlocal read
        while True:
            read += 1
            yield "banana"[read % 6]

    stream, seen = transducer.encode(endless()), 0
    for _ in range(5000):
        seen += len(next(stream))
    assert read - seen <= 16 * transducer.lookahead


def test_byte_level_decoding_in_small_steps(texts):
    tokenizer = library(token_files.BYTE_FILE)
    strings = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    for text in filter(None, texts):
        decoder = bpe.Decoder(strings, byte_level=True)
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert "".join(decoder.feed([i]) for i in ids) + decoder.end() == text


@pytest.mark.parametrize("file_bytes", [token_files.FILE_BYTES, 3000])
def test_token_files_round_trip(spark, texts, tmp_path, file_bytes):
    tokenizer = library(token_files.BYTE_FILE)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(7)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), file_bytes=file_bytes)
    starts = np.cumsum([0, *map(len, ids)])
    index = token_files.read_token_index(spark, str(tmp_path / "tokens"))
    assert all(r.most < file_bytes for r in index.groupBy("file").agg(F.max("offset").alias("most")).collect())
    for row in index.collect():
        i = row.doc_id // 3
        crc = zlib.crc32(np.array(ids[i], np.uint32).tobytes())
        assert (row.start, row.n_tokens, row.ids_crc32) == (starts[i], len(ids[i]), crc)
        with open(row.file.removeprefix("file:"), "rb") as f:  # one record alone, through the offset index
            f.seek(row.offset)
            payload, _ = token_files.read_record(f.read(row.length), 0)
        assert token_files.ids_of(payload)[1].tolist() == ids[i]


def test_cut_texts_encode_as_whole_ones():
    """Words, white space and special tokens in any order, also when most parts are known already."""
    rng, encoder = random.Random(1), token_files.text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.BYTE_FILE))
    bits = ["a", "b", "The", "é", ".", "12", "'s", "日本", "<|endoftext|>", *[" ", "\n"] * 3, "\t", "\r", "\x1c", "\x85", "\xa0", "\u3000"]
    for _ in range(60):
        made = ["".join(rng.choices(bits, k=rng.randrange(9))) for _ in range(200)]
        for text, ids in zip(made, encoder.encode_batch(made), strict=True):
            assert np.frombuffer(ids, f"<u{encoder.width}").tolist() == encoder.library.encode(text, add_special_tokens=False).ids, repr(text)


def test_damaged_records_are_refused():
    record = bytearray(token_files.framed(b"some payload") + b"\n")
    assert token_files.read_record(record, 0) == (b"some payload", len(record))
    for at in range(len(record) - 1):
        record[at] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            token_files.read_record(record, 0)
        record[at] ^= 1


def speech(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_language_on_held_out_texts(spark):
    rng = random.Random(3)
    tongues = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ver", "ta"], "cc": ["é", "oi", "mi", "eau"]}
    rows = [(i, speech(rng, tongues[lang], rng.choice([3, 30, 300])), lang) for i, lang in enumerate(sorted(tongues) * 100)]
    rows += [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 !?", "cc"), (1003, "kalo mita", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs.where("doc_id % 3 != 0 or doc_id % 2 = 0"))).collect()}
    assert len(found) == len(rows)
    assert all(found[i].lang_pred == "und" for i in (1000, 1001, 1002)) and found[1003].lang_pred == "aa"
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[:300]]) > 0.98
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.train(docs.where("false"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    """However few of the labelled rows they have, and also when there are more than one mask holds."""
    rng = random.Random(9)
    tongue = lambda k: [chr(0x4E00 + 9 * k + j) for j in range(9)]
    rows = [(i, speech(rng, tongue(0), 20), "common") for i in range(4000)]
    rows += [(5000 + 3 * k + j, speech(rng, tongue(k), 60), f"rare{k:02}") for k in range(1, 70) for j in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs, sample=700)).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_quality_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        text, good = speech(rng, ["ka", "lo", "mi", "ta", "re"], rng.randint(5, 80)), int(i % 4 > 0)
        rows.append((i, text if good else text.replace(" ", "!! ").upper(), good))
    rows += [(2000, None, None), (2001, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in quality_model.score(docs, quality_model.train(docs.where("doc_id % 5 != 0"))).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == bool(good) for i, _, good in rows[:900] if i % 5 == 0]) > 0.95
    assert quality_model.score(docs, quality_model.train(docs.where("false"))).first().score == pytest.approx(0.5)


def test_raking_meets_all_margins(spark):
    cells = np.random.default_rng(1).random((5, 4, 3)) + 0.01
    cells /= cells.sum()
    targets = [np.array([0.1, 0.2, 0.3, 0.3, 0.1]), np.array([0.4, 0.3, 0.2, 0.1]), np.array([0.2, 0.3, 0.5])]
    table = spark.createDataFrame([(*map(int, at), float(x)) for at, x in np.ndenumerate(cells)], "a long, b long, c long, share double")
    aims = {k: spark.createDataFrame([(i, float(x)) for i, x in enumerate(t)], f"{k} long, aim double") for k, t in zip("abc", targets, strict=True)}
    raked = np.zeros(cells.shape)
    found, miss = mixing.rake(table, aims, close=1e-6)
    assert miss < 1e-6
    for r in found.collect():
        raked[r.a, r.b, r.c] = r.share * r.weight
    for axis, target in enumerate(targets):
        assert np.allclose(raked.sum(axis=tuple({0, 1, 2} - {axis})), target, atol=1e-5)


def test_contradicting_targets_end_with_their_miss(spark):
    """Only a-x and b-y hold documents, so a and x cannot have different shares."""
    cells = spark.createDataFrame([("a", "x", 0.5), ("b", "y", 0.5)], "k string, l string, share double")
    aims = {"k": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "k string, aim double"), "l": spark.createDataFrame([("x", 0.8), ("y", 0.2)], "l string, aim double")}
    found, miss = mixing.rake(cells, aims)
    assert miss == pytest.approx(0.3) and {r.k: r.share * r.weight for r in found.collect()} == pytest.approx({"a": 0.8, "b": 0.2})


def test_rare_sources_have_marginals_of_their_own(spark):
    """One large source and a tail of small ones, all far below one percent: each is lifted by its own share."""
    sizes = {"hot": 6000, **{f"tail{k}": 1 + 7 * (k % 3) for k in range(30)}}
    names = [name for name, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, "ka lo mi ta", name, "en") for i, name in enumerate(names)], "doc_id long, text string, source string, lang string")
    found = mixing.sample_mixture(docs, keep=0.2).groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("weight")).alias("n")).collect()
    roots = {name: n**0.5 for name, n in sizes.items()}
    total = sum(r.n for r in found)
    assert {r.source: r.n / total for r in found} == pytest.approx({name: x / sum(roots.values()) for name, x in roots.items()}, rel=1e-4)


def test_topics_are_fitted_on_all_vectors(spark):
    """The centres are a fixed point of k-means over every row of a table larger than any sample."""
    x = mixing.unit(np.random.default_rng(4).normal(size=(12_000, mixing.SIZE)) + 3 * np.eye(mixing.SIZE)[np.arange(12_000) % 2]).astype(np.float32)
    centres = mixing.topic_centres(spark.createDataFrame([(r.tolist(),) for r in x], "x array<float>"), topics=2, gain=0)
    nearest = (x @ centres.T).argmax(1)
    assert np.allclose(centres, mixing.unit(np.stack([x[nearest == k].sum(0) for k in range(2)])), atol=1e-5)


def test_mixture_meets_budget_and_targets(spark):
    rng = random.Random(6)
    rows = [(i, speech(rng, ["ka", "lo"], 20), "big" if i % 10 else "small", ["de", "en"][i % 3 > 0]) for i in range(6000)]
    rows += [(9000, None, None, None), (9001, "", "big", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = mixing.sample_mixture(docs, {"source": {"big": 0.8, "small": 0.2}, "lang": {"de": 0.5, "en": 0.5}}, keep=0.3)
    assert found.count() == len(rows)
    tokens = {r[0]: r[1] for r in found.where("sampled").groupBy("source").agg(F.sum("n_tokens")).collect()}
    assert sum(tokens.values()) == pytest.approx(0.3 * 6000 * 20, rel=0.06)
    assert tokens["small"] / sum(tokens.values()) == pytest.approx(0.2, abs=0.03)
    assert mixing.sample_mixture(docs.where("false")).count() == 0
