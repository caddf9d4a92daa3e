"""Quality rules whose thresholds follow the data.

Each text gets plain counts (words, symbols, repeated lines, repeated word runs). Two base
rules are fixed. The others compare a text's shares with what is usual for its language and
source: quantile sketches of every share, one per language and source, merge into sketches
per language and over all, and a group too small to judge by uses the next wider one. A text
is rejected when a share lies far outside the middle half of its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import SHINGLE, blocks, free_name, shingles, span_hash
from tidepool.session import work_dir

#: Texts with fewer words are rejected, as are those with a larger share of repeated words (per cent).
MIN_WORDS = 10
MAX_REPEATED = 20
#: Texts a group must have for thresholds of its own.
MIN_GROUP = 200
#: A share is unusual this many times the middle half of its group away from it. The least
#: width of the middle half keeps groups in which most texts are alike from rejecting the rest.
FENCE = 6.0
LEAST_WIDTH = {"symbols": 0.005, "dup_lines": 0.08, "word_length": 0.2}
#: Mean word lengths of shorter texts vary by chance.
MIN_LENGTH_WORDS = 50

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_KIND = "struct<" + ", ".join(f"{c}: long" for c in _COUNTS) + ">"


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur twice or more."""
    own = np.sort(keys)
    twice = own[1:][own[1:] == own[:-1]]
    return np.isin(keys, twice) if len(twice) else np.zeros(len(keys), bool)


def count_parts(column: pa.Array) -> pa.Array:
    """The counts of each text; see :func:`text_counts`."""
    out = [np.zeros((0, len(_COUNTS)), np.int64)]
    for block in blocks(column):
        running = block.running()
        starts, ends, first = block.words()
        words = span_hash(running, starts, ends)
        inside = np.zeros(len(block.data) + 1, np.int8)
        inside[starts] += 1
        inside[ends[ends < len(inside)]] -= 1  # where one text's word ends and the next one's starts, both cancel out
        covered = np.cumsum(inside[:-1]) > 0
        chars = _per_text(covered & (block.data & 0xC0 != 0x80), block.offsets)
        symbols = _per_text(_SYMBOLS[block.data], block.offsets)
        low, high, first_line = block.lines()
        full = np.searchsorted(starts, high) > np.searchsorted(starts, low)
        lines = span_hash(running, low, high)
        runs, at = shingles(words, first)
        counts = np.zeros((len(block), len(_COUNTS)), np.int64)
        counts[:, 0], counts[:, 1], counts[:, 2] = np.diff(first), chars, symbols
        for i in range(len(block)):
            own = lines[first_line[i]:first_line[i + 1]][full[first_line[i]:first_line[i + 1]]]
            counts[i, 5] = len(own)
            if len(own) > 1:
                counts[i, 3] = len(own) - len(set(own.tolist()))
            if counts[i, 0] > SHINGLE:
                twice = np.flatnonzero(_repeated(runs[at[i]:at[i + 1]]))
                if len(twice):
                    marks = np.zeros(counts[i, 0] + 1, np.int64)
                    np.add.at(marks, twice, 1)
                    np.add.at(marks, twice + SHINGLE, -1)
                    counts[i, 4] = np.count_nonzero(np.cumsum(marks) > 0)
        out.append(counts)
    table = np.concatenate(out)
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(table[:, k])) for k in range(len(_COUNTS))], names=list(_COUNTS))


def text_counts(text: Column | str) -> Column:
    """A struct of counts of each text; all are 0 for null.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in runs of five that occur twice or more, the first occurrence
    included; ``n_lines``: lines with a word.
    """
    # counted once a row, even where a filter uses the result again
    return F.arrow_udf(count_parts, _KIND).asNondeterministic()(text)


def base_failed(counts: str) -> Column:
    """The fixed rules: too few words, or too many of them in repeated runs."""
    n = F.col(f"{counts}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > MAX_REPEATED * n)


def _shares(counts: str) -> dict[str, Column]:
    def part(a: str, b: str) -> Column:
        return F.try_divide(F.col(f"{counts}.{a}").cast("double"), F.col(f"{counts}.{b}"))

    long = F.col(f"{counts}.n_words") >= MIN_LENGTH_WORDS
    return {"symbols": part("n_symbols", "word_chars"), "dup_lines": part("n_dup_lines", "n_lines"),
            "word_length": F.when(long, part("word_chars", "n_words"))}


def _limits(groups: DataFrame) -> DataFrame:
    """``[low, high]`` of each share, from the quartiles of its sketch."""
    def limit(share: str) -> Column:
        q = [F.when(F.kll_sketch_get_n_double(share) > 0, F.kll_sketch_get_quantile_double(share, F.lit(r))) for r in (0.25, 0.75)]
        width = FENCE * F.greatest(q[1] - q[0], F.lit(LEAST_WIDTH[share]))
        return F.array(q[0] - width, q[1] + width)

    return groups.withColumns({share: limit(share) for share in LEAST_WIDTH})


def thresholds(measured: DataFrame, counts: str) -> DataFrame:
    """The limits of every language and source in ``measured`` (``lang``, ``source`` and a
    column of counts), from the texts that pass the base rules."""
    usable = measured.filter(~base_failed(counts)).select("lang", "source", *(c.alias(s) for s, c in _shares(counts).items()))
    own = usable.groupBy("lang", "source").agg(F.count("*").alias("texts"), *(F.kll_sketch_agg_double(s).alias(s) for s in LEAST_WIDTH))
    merge = [F.sum("texts").alias("texts"), *(F.kll_merge_agg_double(s).alias(s) for s in LEAST_WIDTH)]
    by_lang = _limits(own.groupBy("lang").agg(*merge)).filter(F.col("texts") >= MIN_GROUP)
    overall = _limits(own.agg(*merge)).first()
    own = _limits(own.filter(F.col("texts") >= MIN_GROUP))
    groups = measured.select("lang", "source").distinct().alias("g")
    found = (groups.join(own.alias("o"), F.col("g.lang").eqNullSafe(F.col("o.lang")) & F.col("g.source").eqNullSafe(F.col("o.source")), "left")
             .join(by_lang.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")), "left"))

    def chosen(share: str) -> Column:
        wide = F.lit(None) if overall[share] is None else F.array(*(F.lit(x) for x in overall[share]))
        return F.coalesce(f"o.{share}", f"l.{share}", wide.cast("array<double>")).alias(share)

    return found.select("g.lang", "g.source", *(chosen(s) for s in LEAST_WIDTH))


def _usual(counts: str, limits: str) -> Column:
    """Whether every share lies within its group's limits; a share without a value does."""
    ok = F.lit(True)
    for share, value in _shares(counts).items():
        low, high = F.col(f"{limits}.{share}")[0], F.col(f"{limits}.{share}")[1]
        ok = ok & F.coalesce(value.between(low, high), F.lit(True))
    return ok


def judged(measured: DataFrame, counts: str, limits: DataFrame, name: str) -> DataFrame:
    """``measured`` with the verdict of all rules in column ``name``."""
    at = free_name(measured, "limits")
    packed = limits.select(F.struct("*").alias(at))
    same = measured["lang"].eqNullSafe(packed[at]["lang"]) & measured["source"].eqNullSafe(packed[at]["source"])
    return measured.join(packed, same, "left").withColumn(name, ~base_failed(counts) & _usual(counts, at)).drop(at)


def _saved_counts(docs: DataFrame) -> DataFrame:
    path = work_dir(docs.sparkSession, "text-counts")
    docs.select("doc_id", "lang", "source", text_counts("text").alias("counts")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def quality_report(docs: DataFrame) -> DataFrame:
    """The counts of each row, ``base_failed`` and ``kept``.

    A null text counts as empty. Null languages and sources are groups of their own.
    """
    counts = _saved_counts(docs)
    result = judged(counts, "counts", thresholds(counts, "counts"), "kept")
    return result.select("doc_id", *(f"counts.{c}" for c in _COUNTS[:5]), base_failed("counts").alias("base_failed"), "kept", "lang", "source")


def keep_usual(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns as they are."""
    limits = thresholds(_saved_counts(docs), "counts")
    counts, kept = free_name(docs, "counts"), free_name(docs, "kept")
    result = judged(docs.withColumn(counts, text_counts("text")), counts, limits, kept)
    return result.filter(F.col(kept)).select(*(F.col(f"`{c}`") for c in docs.columns))


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
