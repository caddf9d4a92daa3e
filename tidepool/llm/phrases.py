"""Phrase collocations from a multikey quicksort of suffix pointers.

Every word starts a suffix: up to ``LONGEST`` words that end with their piece of the text.
Equal suffixes of a block are counted once, and all are dealt out by their leading words, so
that a task holds one stretch of their order. There a three-way quicksort, one word deeper at
each level, needs no comparison of whole suffixes: the pointers equal to the pivot are the
occurrences of one phrase, and a part with too few of them is left unsorted. A phrase that
runs over the end of a task's stretch is counted in parts, which a last sum adds up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.text import blocks
from tidepool.session import work_dir

LONGEST = 4
LEAST = 30
#: Phrases of each language in the report.
TOP = 2000
#: A phrase is dropped if a longer one holds it in at least this share (per cent) of its places.
WITHIN = 80
UNKNOWN = "und"

#: Text whose suffixes one task sorts, about; it takes some twenty times as much memory there.
TASK_BYTES = 8 << 20
_BLOCK = 1 << 22
#: Ends every word of a suffix. No word holds it, so suffixes with the same first words are
#: neighbours in byte order.
END = "\t"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = _BREAK | np.isin(np.arange(256), list(b" \t"))


def _binary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, inside: np.ndarray) -> pa.Array:
    """The spans as strings; ``inside`` marks their bytes."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[inside])))


def _large(*texts: str) -> list[pa.Scalar]:
    return [pa.scalar(t, pa.large_string()) for t in texts]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0)
        for block in blocks(batch.column(1), _BLOCK):
            data = _LOWER[block.data]
            inside = ~_GAP[data]
            first, last = inside.copy(), inside.copy()
            first[1:] &= ~inside[:-1]
            last[:-1] &= ~inside[1:]
            edge = block.offsets[1:-1]
            edge = edge[(edge > 0) & (edge < len(data))]
            first[edge], last[edge - 1] = inside[edge], inside[edge - 1]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
            if not len(starts):
                continue
            text = np.searchsorted(block.offsets, starts, side="right") - 1
            piece = np.cumsum(_BREAK[data])[starts] + text
            words = _binary(data, starts, ends, inside).dictionary_encode()
            code = words.indices.to_numpy()
            columns = {"lang": pc.take(langs.slice(block.lo, len(block)), pa.array(text)).dictionary_encode()}
            for k in range(LONGEST):
                there = np.zeros(len(code), bool)
                there[:len(code) - k] = piece[k:] == piece[:len(code) - k]
                columns[f"w{k}"] = pa.array(np.where(there, np.roll(code, -k), -1))
            columns["lang"], names = columns["lang"].indices, columns["lang"].dictionary
            counted = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            parts = [words.dictionary.take(pc.if_else(pc.less(counted[f"w{k}"], 0), None, counted[f"w{k}"]).combine_chunks()) for k in range(LONGEST)]
            suffix = pc.binary_join_element_wise(*parts, *_large("", END), null_handling="skip").cast(pa.string())
            yield pa.record_batch({"lang": names.take(counted["lang"].combine_chunks()), "suffix": suffix, "n": counted["count_all"].combine_chunks()})


def frequent_prefixes(keys: np.ndarray, weight: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Prefixes of the rows of ``keys`` with a total ``weight`` of ``least`` or more.

    Each is a row that has it, its length and its weight. Rows end at their first -1.
    """
    columns = [c.copy() for c in keys.T]
    going = np.ones(len(keys), bool)
    for column in columns:  # no phrase goes past a word that is rare at its place
        going &= column >= 0
        going[going] = np.bincount(column[going], weight[going])[column[going]] >= least
        column[~going] = -1
    found, parts = [], [(np.flatnonzero(columns[0] >= 0), 0)]
    while parts:
        rows, depth = parts.pop()
        if not len(rows) or len(rows) < least and np.add.reduce(weight[rows]) < least:
            continue
        key = columns[depth][rows]
        pivot = key[len(key) // 2]
        below, above = key < pivot, key > pivot
        same = rows[~(below | above)]
        if len(same) < len(rows):
            parts += [(rows[below], depth), (rows[above], depth)]
        if pivot >= 0 and (total := int(np.add.reduce(weight[same]))) >= least:
            found.append((int(same[0]), depth + 1, total))
            if depth + 1 < len(columns):
                parts.append((same, depth + 1))
    return found


def _counted(least: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        lang, suffix = (table[c].combine_chunks().cast(pa.large_string()) for c in ("lang", "suffix"))
        weight = table["n"].to_numpy()
        words = pc.split_pattern(suffix, END)  # with an empty word at the end
        size = pc.list_value_length(words).to_numpy() - 1
        codes = words.flatten().dictionary_encode()
        names, lang_codes = codes.dictionary, lang.dictionary_encode()
        keys = np.full((len(size), 1 + LONGEST), -1, np.int32)
        keys[:, 0] = lang_codes.indices.to_numpy()
        first = words.offsets.to_numpy()[:-1]
        for k in range(LONGEST):
            has = size > k
            keys[has, 1 + k] = codes.indices.to_numpy()[first[has] + k]

        # phrases that begin the first or last suffix may go on in the next task
        edges = {}
        for end in ("min", "max"):
            outer = pc.min_max(lang)[end]
            own = np.flatnonzero(pc.equal(lang, outer).to_numpy(zero_copy_only=False))
            texts = suffix.take(pa.array(own))
            row = own[pc.index(texts, pc.min_max(texts)[end]).as_py()]
            same = np.ones(len(keys), bool)
            for depth in range(size[row] + 1):
                same &= keys[:, depth] == keys[row, depth]
                edges[tuple(keys[row, :depth + 1])] = (int(row), depth + 1, int(weight[same].sum()))
        found = [f for f in frequent_prefixes(keys, weight, least) if tuple(keys[f[0], :f[1]]) not in edges]
        found = np.array(found + list(edges.values()))
        row, depth, total = found.T
        parts = [names.take(pa.array(keys[row, 1 + k], mask=depth <= 1 + k)) for k in range(LONGEST)]
        joined = pc.binary_join_element_wise(*_large(""), *parts, *_large(" "), null_handling="skip")
        yield pa.record_batch({
            "lang": lang_codes.dictionary.take(pa.array(keys[row, 0])).cast(pa.string()),
            "phrase": pc.utf8_slice_codeunits(joined, 1).cast(pa.string()),
            "words": depth - 1, "f": total})

    return count


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``f`` of every phrase found ``least`` times or more.

    The empty phrase stands for all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(size // TASK_BYTES + 1, docs.sparkSession.sparkContext.defaultParallelism)
    suffixes = texts.mapInArrow(_suffixes, "lang string, suffix string, n long")
    parts = suffixes.repartitionByRange(tasks, "lang", "suffix").mapInArrow(_counted(least), "lang string, phrase string, words long, f long")
    return parts.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).filter((F.col("f") >= least) | (F.col("words") == 0))


def _piece(start, length):
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language that say more than their parts do.

    A phrase of two to ``LONGEST`` words is cut where its parts explain it best: ``score`` is
    2,000,000 times its count ``a`` over the sum of its parts' counts ``l`` and ``r``, rounded
    down, at the cut with the lowest score, the first of equal ones. Phrases that mostly
    stand in one longer phrase are dropped. ``n`` counts the language's words. Texts and
    languages may be null (no words; ``und``); a language without such phrases has no rows.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "phrases")
    phrase_counts(docs, least).write.parquet(path)
    counts = spark.read.schema("lang string, phrase string, words long, f long").parquet(path)
    phrases = counts.filter("words >= 2").withColumnRenamed("f", "a")

    cuts = F.explode(F.sequence(F.lit(1), (F.col("words") - 1).cast("int"))).alias("k")
    cut = phrases.select("lang", "phrase", "words", "a", cuts)
    sides = cut.select("lang", "phrase", "a", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("left"), _piece(1, F.col("k")).alias("part")),
        F.struct(F.lit(False).alias("left"), _piece(F.col("k") + 1, F.lit(LONGEST)).alias("part")))).alias("s"))
    known = counts.filter(F.col("words").between(1, LONGEST - 1)).select("lang", F.col("phrase").alias("part"), "f")
    sides = sides.select("lang", "phrase", "a", "k", "s.*").join(known, ["lang", "part"])
    found = sides.groupBy("lang", "phrase", "a").agg(*(
        F.max(F.when((F.col("k") == k) & (F.col("left") == left), F.col("f"))).alias(f"{side}{k}")
        for k in range(1, LONGEST) for side, left in (("l", True), ("r", False))))
    scores = [F.when(F.col(f"l{k}").isNotNull(), F.struct(
        F.expr(f"(cast(a as decimal(20, 0)) * 2000000) div (l{k} + r{k})").alias("score"), F.lit(k).alias("k"),
        F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))) for k in range(1, LONGEST)]
    scored = found.select("lang", "phrase", "a", F.least(*scores).alias("s"))

    inner = [(start, length) for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)]
    held = phrases.filter("words >= 3").select("lang", F.col("a").alias("longer"), F.explode(F.array_compact(F.array(*(
        F.when((F.col("words") > length) & (F.col("words") >= start + length - 1), _piece(start, length))
        for start, length in inner)))).alias("phrase"))
    held = held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    wide = "decimal(20, 0)"
    own = scored.join(held, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer").cast(wide) * 100 < F.col("a").cast(wide) * WITHIN))

    order = Window.partitionBy("lang").orderBy(F.desc("s.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = counts.filter("words = 0").select("lang", F.col("f").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "s.l", "s.r", "n", F.col("s.score").cast("long").alias("score"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
