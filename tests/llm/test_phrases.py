"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from tidepool.llm import phrases

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, phrase STRING, n INT, suffix STRING"


def _expected(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for i in range(len(words)):
                for k in range(1, 5):
                    if i + k <= len(words):
                        counts["und" if lang is None else lang][tuple(words[i:i + k])] += 1
    out = []
    for lang, f in counts.items():
        n, scored = sum(c for p, c in f.items() if len(p) == 1), []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            longer = [c for q, c in f.items() if len(q) > len(p) and any(q[s:s + len(p)] == p for s in range(len(q)))]
            if not any(100 * c >= 80 * a for c in longer):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((lang, " ".join(p), a, f[p[:k]], f[p[k:]], n, score))
        scored.sort(key=lambda r: (-r[6], -r[2], r[1].encode()))
        out += [(r[0], i + 1, *r[1:]) for i, r in enumerate(scored[:top])]
    return sorted(out)


def test_collocations_match_a_plain_count(spark, monkeypatch):
    rng = np.random.default_rng(12)
    words = ["New", "york", "a", "a\x01", "é", "É", "the", "of", "x" * 3000, "\x00", "#1"]
    rows = [(lang, " ".join(words[i] + (". " if i == 3 else "") for i in rng.choice(11, 60, p=[.2, .2, .1, .05, .05, .05, .1, .1, .01, .04, .1])))
            for lang in ("en", "en", "fr", None, "und", "", "en") for _ in range(4)]
    rows += [("en", None), ("en", ""), (None, " \t\n.,"), ("de", "one phrase only"), ("en", "york\nnew york\x0bnew\ttheory")] + [("en", "in the same words")] * 40
    table = spark.createDataFrame([(i, t, lang, "kept", 1, "kept") for i, (lang, t) in enumerate(rows)], SCHEMA)
    for task_bytes in (500, 1 << 20):  # phrases over the ends of tasks, and without
        monkeypatch.setattr(phrases, "TASK_BYTES", task_bytes)
        got = sorted(tuple(r) for r in phrases.collocations(table, least=4, top=25).collect())
        assert got == _expected(rows, 4, 25)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_prefixes_with_enough_weight():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 4, (500, 4))
    for row, end in enumerate(rng.integers(1, 5, 500)):
        keys[row, end:] = -1
    weight = rng.integers(1, 4, 500)
    count = Counter()
    for key, w in zip(keys.tolist(), weight.tolist()):
        for k in range(1, 5):
            if key[k - 1] >= 0:
                count[tuple(key[:k])] += w
    got = {tuple(keys[row, :k].tolist()): total for row, k, total in phrases.frequent_prefixes(keys, weight, 20)}
    assert got == {k: c for k, c in count.items() if c >= 20}
