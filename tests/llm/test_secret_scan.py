"""Secret scans against plain patterns over code points. All credentials here are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from tarmac.llm.secret_scan import candidates, find_secrets

PATTERNS = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
LIVE = "Zx9Qw3Lk7Vb2Nm5Rt8Yp"
COPIED = "Aa1Bb2Cc3Dd4Ee5Ff6Gg"


def plain(text):
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_candidates_equal_the_plain_patterns():
    rng = random.Random(1)
    bits = ["Token", "api_key", "APIKEY", "ſecret", "secret", "passwd", "PassWord", '"', "'", " ", "  ", ":", "=", "abc", "deadbeef" * 3, "AKIA", "IOSFODNN7EXAMPLE", "é", "日本", "x.y-z", "\n", "0123456789abcdef01234567"]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randrange(12)))
        found = [(kind, a, b) for a, b, kind, _ in candidates(text.encode()) if kind != "opaque"]
        assert found == plain(text), text


def test_few_owners_make_a_string_live(spark):
    rows = [(1, f"né {LIVE} x", "a"), (2, LIVE, "a"), (3, None, "a"), (4, "", None)]
    rows += [(10 + k, f"see {COPIED} and token={'d' * 9}", f"owner {k}") for k in range(5)]
    rows += [(1, f"né {LIVE} x", "a")]  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"found": F.lit(1), "row": F.lit(2), "secrets": F.lit(3)})
    found = {}
    for r in find_secrets(docs, F.col("source"), F.col("doc_id")).collect():
        found.setdefault(r.doc_id, []).append([tuple(s) for s in r.secrets])
    assert found[1] == [[("opaque", 3, 23, 1, 2, True)]] * 2
    assert found[2] == [[("opaque", 0, 20, 1, 2, True)]]
    assert found[3] == found[4] == [[]]
    assert all(found[10 + k] == [[("assign", 29, 44, 5, 5, False)]] for k in range(5))
    assert find_secrets(docs.limit(0), F.col("source"), F.col("doc_id")).count() == 0
