"""Token counts for every context limit, from an exact histogram of encoded lengths.

The histogram has a row for each length that occurs, however many documents there are. Its
suffix sums tell how many documents a limit cuts, how many tokens stay, and every quantile.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.llm.tokens import encoder, tokenizer_file
from tidepool.session import work_dir
from tidepool.sinks.tables import write_table

#: Lengths summed together; the sums over ranges are then few, whatever the longest text.
RANGE = 4096


def length_histogram(docs: DataFrame, content: str) -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many rows have each encoded length. Null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).encode
        for batch in batches:
            yield pa.record_batch([pa.array([len(encode(t.as_py() or "")) // 4 for t in batch.column(0)], pa.int64())], names=["n_tokens"])

    return docs.select("text").mapInArrow(run, "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per context limit at which a document ends exactly.

    ``context_limit``; ``n_docs`` of that length; ``docs_over`` it; ``truncated_tokens``: what
    stays if every text is cut there; ``lost_tokens``; ``share_within``: the part of the
    documents that fit, so the smallest limit with at least q is the q-quantile. Between two
    rows, each further token of context adds ``docs_over`` tokens.
    """
    spread = histogram.select("*", F.expr(f"n_tokens div {RANGE}").alias("range"), (F.col("n_tokens") * F.col("n_docs")).alias("tokens"))
    later = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = spread.groupBy("range").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
    ranges = ranges.select("range", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in "dt"),
                           *(F.sum(c).over(Window.partitionBy()).alias(f"{c}_all") for c in "dt"))
    over = Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = spread.join(ranges, "range").withColumns({
        "docs_over": F.col("d_later") + F.coalesce(F.sum("n_docs").over(over), F.lit(0)),
        "tokens_over": F.col("t_later") + F.coalesce(F.sum("tokens").over(over), F.lit(0))})
    lost = F.col("tokens_over") - F.col("n_tokens") * F.col("docs_over")
    return sums.select(F.col("n_tokens").alias("context_limit"), "n_docs", "docs_over", (F.col("t_all") - lost).alias("truncated_tokens"),
                       lost.alias("lost_tokens"), (1 - F.col("docs_over") / F.col("d_all")).alias("share_within"))


def context_limits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The limits of ``documents``. The histogram is stored first: it is read several times, the texts once."""
    histogram = length_histogram(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
    return context_limits(write_table(histogram, work_dir(spark, "lengths")))
