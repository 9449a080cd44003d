"""Credentials in texts, and whether they look live or are copied examples.

Patterns find candidates in every text. A candidate's value is then looked up over
the whole corpus: an example key from a manual stands in the texts of many owners,
a real one in those of its own owner. Long random-looking strings without any
telling context are candidates too, and count as secrets only if few owners have
them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

ASSIGNED = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
OPAQUE = re.compile(rb"[A-Za-z0-9+/_=-]+")
HINTS = (b"passw", b"secret", b"token", b"key")  # each assignment holds one of these
SHORTEST = {"assign": 6, "access": 20, "hex": 24, "opaque": 20}
KINDS = tuple(SHORTEST)
LEAST_BITS = 3.5  # entropy per character that an opaque string needs
MOST_OWNERS = 2  # a value that more owners have is a copied example

SECRETS = "array<struct<kind: string, start: long, end: long, value: binary>>"


def _runs(pattern: re.Pattern[bytes]) -> bytes:
    """A table that turns bytes of the pattern's class into 0 and others into spaces."""
    return bytes(48 if pattern.fullmatch(bytes([c])) else 32 for c in range(256))


_RUN_TABLES = {"hex": _runs(HEX), "opaque": _runs(OPAQUE)}


def _has_run(text: bytes, kind: str) -> bool:
    return b"0" * SHORTEST[kind] in text.translate(_RUN_TABLES[kind])


def _random_looking(value: bytes) -> bool:
    """Whether a string mixes digits, capitals and small letters without much repetition."""
    if not (re.search(rb"[0-9]", value) and re.search(rb"[A-Z]", value) and re.search(rb"[a-z]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= LEAST_BITS


def candidates(text: bytes) -> list[tuple[int, int, str, bytes]]:
    """(start, end, kind, value) of each candidate in a UTF-8 text, by start and kind; positions count code points."""
    found = []
    low = text.lower()
    if any(hint in low for hint in HINTS):
        found += [(m.start(), m.end(), 0, m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST["assign"]]
    if b"AKIA" in text:
        found += [(m.start(), m.end(), 1, m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= SHORTEST["access"]]
    if _has_run(text, "hex"):
        found += [(m.start(), m.end(), 2, m[0]) for m in HEX.finditer(text) if len(m[0]) >= SHORTEST["hex"]]
    if _has_run(text, "opaque"):
        known = sorted((start, end) for start, end, _, _ in found)
        at = 0
        for m in OPAQUE.finditer(text):
            if len(m[0]) < SHORTEST["opaque"] or not _random_looking(m[0]):
                continue
            while at < len(known) and known[at][1] <= m.start():
                at += 1
            if at == len(known) or known[at][0] >= m.end():
                found.append((m.start(), m.end(), 3, m[0]))
    places, before, count = {}, 0, 0
    for place in sorted({p for f in found for p in f[:2]}):
        count += len(text[before:place].decode("utf-8", "replace"))
        places[place], before = count, place
    return [(places[a], places[b], KINDS[kind], value) for a, b, kind, value in sorted(found, key=lambda f: (f[0], f[2]))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.binary())]))
    for batch in batches:
        found = []
        for text in batch.column(batch.num_columns - 1):
            data = text.cast(pa.large_binary()).as_py() or b""
            found.append([{"kind": k, "start": a, "end": b, "value": hashlib.sha256(v).digest()[:16]} for a, b, k, v in candidates(data)])
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], [*batch.schema.names[:-1], "found"])


def find_secrets(docs: DataFrame, owner: Column, repository: Column, most_owners: int = MOST_OWNERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and secrets, an array of (kind, start, end, owners, repositories, live) by start and kind.

    Kinds are assign (a value given to a password, secret, token or API key), access
    (an access key id), hex (a long hexadecimal number) and opaque (another long
    random-looking string; listed only when live). Positions count code points, the
    end is exclusive. `owners` and `repositories` count the distinct ones whose texts
    hold the same value; a secret is live when at most `most_owners` owners have it.

    Documents without an owner count as one owner, and likewise for repositories.
    Null and empty texts have no secrets. Rows that repeat an id are each judged. An
    empty table gives an empty result.
    """
    kept = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"), F.coalesce(repository.cast("string"), F.lit("")).alias("repository"), F.col(text_col).alias("text"),
    )
    id_type = kept.schema["doc_id"].dataType.simpleString()
    scanned = stored(kept.mapInArrow(_scan, f"row long, doc_id {id_type}, owner string, repository string, found {SECRETS}"), "secret-candidates")
    each = scanned.select("row", "owner", "repository", F.explode("found.value").alias("value"))
    # Only values in more than one row need counting; both counts combine before they are shuffled.
    spread = stored(
        each.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")).where("repositories > 1 or owners > 1"),
        "spread-secrets",
    )
    shared = each.select("row", "value").distinct().join(spread, "value").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct(F.hex("value"), F.struct("owners", "repositories")))).alias("shared"))

    def judged(s: Column) -> Column:
        counts = F.try_element_at(F.col("shared"), F.hex(s["value"]))
        owners = F.coalesce(counts["owners"], F.lit(1))
        return F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), owners.alias("owners"),
            F.coalesce(counts["repositories"], F.lit(1)).alias("repositories"), (owners <= most_owners).alias("live"),
        )

    secrets = F.filter(F.transform("found", judged), lambda s: s["live"] | (s["kind"] != "opaque"))
    return scanned.join(shared, "row", "left").select("doc_id", secrets.alias("secrets"))
