"""Publishing rows as topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, value: Column | str, key: Column | str | None = None) -> DataFrame:
    """``key``/``value`` text columns, the shape Spark's Kafka sink writes."""
    v = F.col(value) if isinstance(value, str) else value
    cols = [v.cast("string").alias("value")]
    if key is not None:
        k = F.col(key) if isinstance(key, str) else key
        cols.insert(0, k.cast("string").alias("key"))
    return df.select(*cols)


def publish_topic(df: DataFrame, servers: str, topic: str, value: Column | str,
                  key: Column | str | None = None, checkpoint: str | None = None):
    """Publish each row once to a Kafka topic (needs the Kafka connector).
    A streaming DataFrame needs a ``checkpoint`` and returns the query."""
    msgs = as_messages(df, value, key)
    if df.isStreaming:
        return (msgs.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    msgs.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
