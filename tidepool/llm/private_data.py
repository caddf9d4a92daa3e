"""Personal data in texts: fixed patterns, and a classifier trained without labels.

What the fixed patterns match counts as found. They miss data that stands close to other
numbers, or that has another form. Wider patterns propose such spans, and labelers vote on
each of them: rules for its form, word lists, and what stands around it. How far each labeler
can be trusted follows by expectation-maximisation from the votes on all spans, those of the
fixed patterns included; the probabilities so found train a classifier, which decides.

Spans with equal votes are alike to both steps, so their number for each combination of
votes is all that is collected. There are at most 3 ** 6 combinations for each kind.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import work_dir

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
EMAIL, IP, CARD, PHONE, SECRET = range(5)
LABELERS = ("form", "word_list", "cue", "apart", "company", "variety")
#: Characters around a span that the labelers read.
AROUND = 40

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_WIDER = (
    (SECRET, re.compile(r"(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?([^\s\"'!,;]{6,200})", re.I), ("=", ":")),
    (SECRET, re.compile(r"(?<![A-Z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Z0-9])"), ("AKIA", "ASIA")),
    (EMAIL, re.compile(r"(?<![\w.])[\w.+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{2,63}){1,4}", re.I), ("(at)", "[at]")),
    (IP, re.compile(r"(?<![\w:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![\w:])", re.I), (":",)),
    (CARD, re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"), ()),
    (PHONE, re.compile(r"\+[0-9]{1,3}[ .-]?\([0-9]{1,4}\)[ .-]?[0-9]{3}[ .-]?[0-9]{3,4}(?![0-9])"), ("+",)),
    (PHONE, re.compile(r"\+[0-9]{1,3}(?:[ .-][0-9]{2,4}){3}(?![0-9])"), ("+",)),
    (PHONE, re.compile(r"(?<![0-9+.(])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9]|[.-][0-9])"), ("-", ".")),
)

#: Top-level domains without a country, country calling codes, and first digits of card issuers.
_DOMAINS = frozenset("com org net edu gov mil int info biz io dev app example test".split())
_CALLING = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49",
            "51", "52", "53", "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86", "90",
            "91", "92", "93", "94", "95", "98", "21", "22", "23", "24", "25", "26", "29", "35", "37", "38", "42", "50", "59", "67", "68", "69", "80", "85", "87", "88", "96", "97", "99")
_ISSUERS = ("2", "34", "35", "36", "37", "38", "4", "5", "6")

_CUES = (
    re.compile(r"\b(?:e-?mail|mail|contact|write|schreib\w*|correo|courriel)\b", re.I),
    re.compile(r"\b(?:ip|host|server|addr\w*|client|from)\b", re.I),
    re.compile(r"\b(?:card|visa|master\w*|amex|credit|karte|carte|tarjeta|pay\w*)\b", re.I),
    re.compile(r"\b(?:tel\w*|phone|call|fax|mobile|cell|handy|m[oó]vil|portable)\b", re.I),
    re.compile(r"(?:token|secret|passw\w*|pwd|key)\W{0,6}$", re.I),
)
_OTHER_NUMBERS = re.compile(r"\b(?:order|invoice|version|isbn|id|no|nr|number|total|sum|page|pi|ref\w*|part|serial)\b\W*$", re.I)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int(d) * 2 - 9 * (d > "4") for d in even)) % 10 == 0


def _valid(kind: int, found: str) -> bool:
    if kind == IP:
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    digits = "".join(_DIGIT.findall(found))
    return 13 <= len(digits) <= 19 and _luhn(digits) if kind == CARD else 9 <= len(digits) <= 15


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end (code points) of what the fixed patterns match."""
    found, last = [], 0
    if "@" in text:
        for m in _HOST.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append((EMAIL, start, m.end()))
                last = m.end()
    if _DIGIT.search(text):
        for kind, pattern in ((IP, _IP), (CARD, _CARD), (PHONE, _PHONE)):
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def wider_spans(text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further spans that may be personal data; none overlaps another or a fixed one."""
    taken = sorted((s, e) for _, s, e in fixed)
    found = []
    digits = _DIGIT.search(text) is not None
    for kind, pattern, marks in _WIDER:
        if (kind != EMAIL and kind != SECRET and not digits) or (marks and not any(m in text for m in (marks if kind != EMAIL else ("(", "[")))):
            continue
        for m in pattern.finditer(text):
            start, end = m.span(1) if kind == SECRET and pattern.groups else m.span()
            at = bisect_left(taken, (start, end))
            if (at and taken[at - 1][1] > start) or (at < len(taken) and taken[at][0] < end):
                continue
            taken.insert(at, (start, end))
            found.append((kind, start, end))
    return found


def _vote(yes: bool, no: bool) -> int:
    return 1 if yes else -1 if no else 0


def votes(text: str, kind: int, start: int, end: int, others: list[int]) -> list[int]:
    """Each labeler's vote on a span: 1 for, -1 against, 0 none. ``others`` are the sorted
    starts of the fixed spans."""
    found, before, after = text[start:end], text[max(0, start - AROUND):start], text[end:end + 1]
    if kind == SECRET:
        form = _vote(len(found) >= 12 and bool(_DIGIT.search(found)) and not found.isdigit(), found.isalpha())
        listed = _vote(found.startswith(("AKIA", "ASIA")), False)
    else:
        whole = any(k == kind and (s, e) == (0, len(found)) for k, s, e in fixed_spans(found))
        form = _vote(whole or (kind == IP and ":" in found), kind == CARD)
        digits = "".join(_DIGIT.findall(found))
        if kind == EMAIL:
            last = re.split(r"[^A-Za-z0-9-]+", found)[-1].lower()
            listed = _vote(last in _DOMAINS or (len(last) == 2 and last.isalpha()), last.isdigit())
        elif kind == IP:
            listed = _vote(False, found.startswith("0.") or found.startswith("255."))
        elif kind == CARD:
            listed = _vote(digits.startswith(_ISSUERS), digits.startswith("0"))
        else:
            listed = _vote(found[0] == "+" and digits.startswith(_CALLING), found[0] == "+")
    cue = _vote(bool(_CUES[kind].search(before)), bool(_OTHER_NUMBERS.search(before)))
    joined = (before[-1:].isalnum() and found[0].isalnum()) or after.isalnum()
    at = bisect_left(others, start - 2 * AROUND)
    near = any(o != start for o in others[at:at + 2] if o < end + 2 * AROUND)
    distinct = len(set(found))
    return [form, listed, cue, _vote(not joined, joined), _vote(near, False), _vote(distinct > 5, distinct < 4)]


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_()), ("votes", pa.int32())])


def _found(column: pa.Array) -> pa.Array:
    out = []
    for text in column:
        text = text.as_py() or ""
        fixed = fixed_spans(text)
        others = sorted(s for _, s, _ in fixed)
        spans = []
        for known, part in ((True, fixed), (False, wider_spans(text, fixed))):
            for kind, start, end in part:
                code = 0
                for v in votes(text, kind, start, end, others):
                    code = 3 * code + v + 1
                spans.append({"kind": kind, "start": start, "end": end, "fixed": known, "votes": code})
        out.append(spans)
    return pa.array(out, pa.list_(_SPAN))


def _unpacked(codes: np.ndarray) -> np.ndarray:
    return np.stack([codes // 3 ** k % 3 - 1 for k in range(len(LABELERS) - 1, -1, -1)], axis=1)


def estimated_truth(kind: np.ndarray, known: np.ndarray, vote: np.ndarray, number: np.ndarray, rounds: int = 50) -> np.ndarray:
    """For each combination of votes, the probability that its spans are personal data.

    Labelers are taken as independent, each with its own rates of votes on true and on false
    spans; ``known`` combinations are true. Spans start at the share of votes in favour.
    """
    cast = np.abs(vote).sum(axis=1)
    truth = np.where(known, 1.0, ((vote > 0).sum(axis=1) + 0.5) / (cast + 1))
    for _ in range(rounds):
        odds = np.zeros(len(kind))
        for k in np.unique(kind):
            own = (kind == k) & ~known
            share = (truth[own] @ number[own] + 1) / (number[own].sum() + 2)
            odds[own] = np.log(share / (1 - share))
        for column in vote.T:
            for v in (-1, 0, 1):
                cast_so = column == v
                rates = [(w[cast_so] @ number[cast_so] + 1) / (w @ number + 3) for w in (truth, 1 - truth)]
                odds[cast_so] += np.log(rates[0] / rates[1])
        truth = np.where(known, 1.0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return truth


def _features(kind: np.ndarray, vote: np.ndarray) -> np.ndarray:
    return np.concatenate([vote > 0, vote < 0, kind[:, None] == np.arange(len(KINDS)), np.ones((len(kind), 1))], axis=1).astype(float)


def trained_classifier(kind: np.ndarray, vote: np.ndarray, number: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on the votes and the kind, by Newton's method."""
    x, w = _features(kind, vote), np.zeros(2 * len(LABELERS) + len(KINDS) + 1)
    scale = number / number.sum()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (scale * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (scale * (p - truth)) + 1e-4 * w)
    return w


def is_private(kind: np.ndarray, vote: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _features(kind, vote) @ weights > 0


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start, end and whether a fixed pattern found it, in order.

    Positions count code points; ends are exclusive. A null text has none.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "private-spans")
    shape = "array<struct<kind: int, start: int, end: int, fixed: boolean, votes: int>>"
    docs.select("doc_id", F.arrow_udf(_found, shape)("text").alias("spans")).write.parquet(path)
    found = spark.read.schema(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {shape}").parquet(path)
    alike = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.fixed", "s.votes").count().toPandas()
    accepted = []
    if len(alike):
        kind, vote, number = alike.kind.to_numpy(), _unpacked(alike.votes.to_numpy()), alike["count"].to_numpy(float)
        truth = estimated_truth(kind, alike.fixed.to_numpy(bool), vote, number)
        good = is_private(kind, vote, trained_classifier(kind, vote, number, truth))
        accepted = [int(c) for c in (alike.kind * 3 ** len(LABELERS) + alike.votes)[good]]
    keep = F.filter("spans", lambda s: s.fixed | (s.kind * 3 ** len(LABELERS) + s.votes).isin(accepted))
    return found.select("doc_id", F.array_sort(F.transform(keep, lambda s: s.dropFields("votes"))).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start.cast("string"), s.end.cast("string"))), ",")


def private_data_report(docs: DataFrame) -> DataFrame:
    """Per row, how many spans of each kind the fixed patterns found, their digest, and all spans."""
    fixed = F.filter("spans", lambda s: s.fixed)
    kinds = F.transform(fixed, lambda s: s.kind)
    numbers = [F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{KINDS[kind]}") for kind in (EMAIL, IP, CARD, PHONE)]
    return find_private_data(docs).select("doc_id", *numbers, F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def private_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return private_data_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
