"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

The encoder reads one symbol after the other. For every prefix it knows the
last token of that prefix's encoding: among the tokens that end there, exactly
one fits its predecessor, that is, the merges would leave this pair of tokens
as it is. Any later token starts within the longest token's length of the
current position, which is the lookahead that the merge list needs. Tokens on
which all prefixes within that lookahead agree can no longer change; they are
emitted and forgotten, so memory does not follow the length of the input.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tarmac.llm.tables import id_and_text

WORD_FILE = "word_bpe_49k.json"
_CACHED_PAIRS = 600_000
_CACHED_BYTES, _ENTRY_BYTES = 300_000_000, 200


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the others follow from code point 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Transducer:
    """Encodes symbol streams with a vocabulary and its merge list.

    `ending` is appended to the last symbol of a stream, as some vocabularies
    mark the end of a word.
    """

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], ending: str = ""):
        self.ids = vocabulary
        self.ending = ending
        self.rank = {pair: k for k, pair in enumerate(merges)}
        self.made = {a + b: (k, a, b) for (a, b), k in self.rank.items()}
        self.tokens = {t for t, (_, a, b) in self.made.items() if self._stay_whole(a, b)}
        self.lookahead = max(map(self._length, self.tokens), default=1)
        self._apart: dict[tuple[str, str], bool] = {}
        self._longest: dict[str, int] = {}  # the longest token with these last three symbols
        for t in self.tokens:
            tail = t[self._length(t) - 3 :] if self._length(t) > 3 else t
            self._longest[tail] = max(self._longest.get(tail, 2), self._length(t))

    def _stay_whole(self, left: str, right: str) -> bool:
        """Whether the merges leave both halves of a token whole until they join."""
        return self._fit(left, right, self.rank[left, right])

    def _fit(self, left: str, right: str, limit: float = float("inf")) -> bool:
        """Whether no merge crosses the border of two neighbouring tokens before rank `limit`.

        Goes back in time: the token that was made last is split again, and only
        its half at the border stays. A merge of the two halves at the border
        would have come first if its rank is lower than the split one's, or the
        same and further left.
        """
        symbol = (-1, "", "")
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            (rank_l, _, inner_l), (rank_r, inner_r, _) = self.made.get(left, symbol), self.made.get(right, symbol)
            if rank_l > rank_r:
                left, limit = inner_l, rank_l
            elif rank_r >= 0:
                right, limit = inner_r, rank_r + 1
            else:
                return True

    def encode(self, symbols: Iterable[str]) -> Iterator[str]:
        """The tokens of a stream of symbols, each emitted as soon as it is final."""
        symbols, step = iter(symbols), 4 * self.lookahead
        text, last, ahead = "", [""], "".join(islice(symbols, step))
        while ahead:
            new, ahead = ahead, "".join(islice(symbols, step))
            text += new
            self._advance(text, last, self.ending if not ahead else "")
            stable = self._agreed(last) if ahead else len(text)
            yield from self._chain(last, stable)
            text, last = text[stable:], ["", *last[stable + 1 :]]

    def _advance(self, text: str, last: list[str], ending: str) -> None:
        """Find the last token of each new prefix; `ending` belongs to the whole text's last symbol."""
        tokens, apart, longest = self.tokens, self._apart, self._longest
        for end in range(len(last), len(text) + 1):
            tail = ending if end == len(text) else ""
            for start in range(max(0, end - longest.get(text[max(0, end - 3) : end] + tail, 2)), end):
                token = text[start:end] + tail
                if token not in tokens and start < end - 1:
                    continue
                if not start:
                    break
                pair = last[start], token
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) > _CACHED_PAIRS:
                        apart.clear()
                    fits = apart[pair] = self._fit(*pair)
                if fits:
                    break
            last.append(token)

    def _length(self, token: str) -> int:
        return len(token) - (len(self.ending) if self.ending and token.endswith(self.ending) else 0)

    def _agreed(self, last: list[str]) -> int:
        """The latest position through which the encodings of all prefixes in reach pass."""
        live = set(range(max(0, len(last) - self.lookahead), len(last)))
        while len(live) > 1:
            top = max(live)
            live.remove(top)
            live.add(top - len(last[top]))
        return live.pop()

    def _chain(self, last: list[str], end: int) -> list[str]:
        out = []
        while end > 0:
            out.append(last[end])
            end -= self._length(last[end])
        return out[::-1]


@lru_cache(maxsize=1)
def unsure_characters() -> re.Pattern[str]:
    """Characters that Python's Unicode tables do not know yet, and all beyond the first
    65,536, among which most new ones are."""
    runs = [list(run) for unknown, run in groupby(map(chr, range(1 << 16)), lambda c: unicodedata.category(c) == "Cn") if unknown]
    return re.compile("[" + "".join(f"{run[0]}-{run[-1]}" for run in runs) + "\U00010000-\U0010ffff]")


class WordEncoder:
    """Encodes texts with a vocabulary file that works on lower-case words.

    Text is composed (NFC), put in lower case and split at white space and by
    the file's own pattern; each part becomes byte letters and goes through the
    transducer. The strings of special tokens in a text become those tokens. Words
    with characters that Python's tables may lack are composed, lowered and split by the
    tokenizers library, which may know them.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.transducer = Transducer(model["vocab"], merges, model["end_of_word_suffix"] or "")
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.parts = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.strings = [""] * (1 + max([*model["vocab"].values(), *self.special.values()]))
        for token, number in [*model["vocab"].items(), *self.special.items()]:
            self.strings[number] = token
        self.library = Tokenizer.from_file(path)
        self.cache: dict[str, bytes] = {}
        self.part_cache: dict[str, bytes] = {}
        self.held = 0  # about the bytes in both caches

    def _through(self, letters: Iterable[str]) -> bytes:
        return array("I", map(self.transducer.ids.__getitem__, self.transducer.encode(letters))).tobytes()

    def part(self, part: str) -> bytes:
        ids = self.part_cache.get(part)
        if ids is None:
            ids = self.part_cache[part] = self._through(map(self.letters.__getitem__, part.encode()))
            self.held += _ENTRY_BYTES + len(part) + len(ids)
        return ids

    def word(self, word: str) -> bytes:
        """The ids of one word without white space, as little-endian unsigned 32-bit integers."""
        if not word.isascii() and unsure_characters().search(word):
            parts = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))
            return b"".join(self._through(letters) for letters, _ in parts)
        return b"".join(map(self.part, self.parts.findall(word)))

    def _plain(self, text: str) -> bytes:
        # One lower-case sigma everywhere: letters are lowered one by one, whatever follows.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() takes these four control characters for white space.
        words = regex.split(r"\s+", text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        if self.held > _CACHED_BYTES:
            self.cache, self.part_cache, self.held = {}, {}, 0
        missing = {w: self.word(w) for w in set(words).difference(self.cache)}
        self.cache.update(missing)
        self.held += sum(map(len, missing)) + sum(map(len, missing.values())) + _ENTRY_BYTES * len(missing)
        return b"".join(map(self.cache.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        if self.special_at is None or not self.special_at.search(text):
            return self._plain(text)
        return b"".join(
            array("I", [self.special[part]]).tobytes() if part in self.special else self._plain(part) for part in self.special_at.split(text)
        )


class Decoder:
    """Turns token ids back into text, a few at a time.

    With `byte_level` the token's letters stand for bytes, and text appears as
    soon as its bytes are complete; bytes that form no character become U+FFFD.
    Without it the token strings are joined by spaces, as vocabularies
    without a decoding rule ask for.
    """

    def __init__(self, strings: list[str], byte_level: bool = False):
        self.strings = strings
        self.bytes = {letter: b for b, letter in enumerate(byte_letters())} if byte_level else None
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def feed(self, ids: Iterable[int]) -> str:
        tokens = map(self.strings.__getitem__, ids)
        if self.bytes is not None:
            return self.state.decode(b"".join(bytes(self.bytes[c] for c in t) if all(c in self.bytes for c in t) else t.encode() for t in tokens))
        out = " ".join(tokens)
        lead = " " if self.begun and out else ""
        self.begun = self.begun or bool(out)
        return lead + out

    def end(self) -> str:
        return self.state.decode(b"", True) if self.bytes is not None else ""


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, kept by each Python worker."""
    return WordEncoder(path)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, n_tokens, ids (binary: little-endian
    unsigned 32-bit integers), ids_sha256, decoded_sha256.

    `vocabulary` is the path of the vocabulary file on every machine; the
    default is word_bpe_49k.json in the folder named by TOKENIZER_DIR. Null and
    empty texts have no ids. Ids and repeated rows are passed on as they are; an
    empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE))
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                        pa.array([_decoded_digest(encoder, i) for i in ids]),
                    ],
                    ["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"],
                )

    return id_and_text(docs, id_col=id_col, text_col=text_col).mapInArrow(run, "doc_id long, n_tokens long, ids binary, ids_sha256 string, decoded_sha256 string")


def _decoded_digest(encoder: WordEncoder, ids: bytes, step: int = 1 << 16) -> str:
    """SHA-256 of the decoded text, which is never held as a whole."""
    digest, decoder = hashlib.sha256(), Decoder(encoder.strings)
    numbers = np.frombuffer(ids, np.uint32)
    for at in range(0, len(numbers), step):
        digest.update(decoder.feed(numbers[at : at + step].tolist()).encode())
    digest.update(decoder.end().encode())
    return digest.hexdigest()
