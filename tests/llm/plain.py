"""What the operators compute, said plainly in Python for small tables.

`rows` are (doc_id, text) pairs throughout.
"""

import hashlib
import re
from collections import Counter, defaultdict

ASCII_SPACE = "\x09\x0a\x0b\x0c\x0d\x20"


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def exact_groups(rows):
    key = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = defaultdict(list)
    for i, t in key.items():
        groups[t].append(i)
    return {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), sha(t)) for i, t in key.items()}


def near_groups(rows):
    sets = {}
    for i, t in rows:
        w = words(low(t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    holds = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holds[x].append(i)
    lead = {i: i for i in sets}

    def top(i):
        while lead[i] != i:
            i = lead[i]
        return i

    seen = set()
    for group in holds.values():
        for a in group:
            for b in group:
                if a < b and (a, b) not in seen:
                    seen.add((a, b))
                    if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                        x, y = sorted((top(a), top(b)))
                        lead[y] = x
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def repeated_lines(rows):
    keyed = {i: [(line, low(line.strip(ASCII_SPACE))) for line in (t or "").split("\n")] for i, t in rows}
    holders = defaultdict(set)
    for i, lines in keyed.items():
        for _, key in lines:
            holders[key].add(i)
    out = {}
    for i, lines in keyed.items():
        kept = [line for line, key in lines if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def long_repeats(rows, length):
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out[i] = (len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(kept))
    return out


def measures(text):
    text = text or ""
    w = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
    count = Counter(windows)
    repeated = {k + j for k, x in enumerate(windows) if count[x] > 1 for j in range(8)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
