"""Message topics.

A topic message is ``(msg_partition, msg_offset, msg_time, value)``: the
partition, the position within it, the arrival time and the text record.
Topics arrive either live from Kafka (``read_topic``) or landed as Parquet
tables with the same four columns (``read_messages``). Every job downstream
takes a DataFrame of that shape, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

MESSAGE_ID = ["msg_partition", "msg_offset"]
ARRIVAL_ORDER = ["msg_time", "msg_partition", "msg_offset"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """A landed topic, typed to the message schema (times as UTC instants)."""
    df = read_table(spark, data_dir, topic)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA])


def kafka_options(servers: str, topic: str, starting_offsets: dict[int, int] | str = "latest",
                  max_offsets_per_trigger: int | None = None, partitions: int = 0) -> dict[str, str]:
    """Options for Spark's Kafka source. It stops if messages it should read are lost.

    ``starting_offsets`` is ``"latest"``, ``"earliest"`` or a map from
    partition to the first offset to read (inclusive), as a restarted consumer
    resumes from its stored positions. The source wants an offset for every
    partition: those below ``partitions``, the number the topic has, that are
    missing from the map start from their earliest message.
    """
    import json

    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if isinstance(starting_offsets, dict):
        earliest = -2
        per_part = {str(p): earliest for p in range(partitions)} | {str(p): int(o) for p, o in starting_offsets.items()}
        opts["startingOffsets"] = json.dumps({topic: per_part})
    else:
        opts["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def from_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source rows to the message schema."""
    return raw.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: dict[int, int] | str = "latest",
               max_offsets_per_trigger: int | None = None, streaming: bool = True, partitions: int = 0) -> DataFrame:
    """Read a Kafka topic as messages (needs the Kafka connector on the classpath)."""
    opts = kafka_options(servers, topic, starting_offsets, max_offsets_per_trigger, partitions)
    if streaming:
        raw = spark.readStream.format("kafka").options(**opts).load()
    else:
        opts.pop("maxOffsetsPerTrigger", None)
        raw = spark.read.format("kafka").options(**opts).load()
    return from_kafka(raw)


def from_offsets(messages: DataFrame, starting_offsets: dict[int, int]) -> DataFrame:
    """Messages at or after each partition's starting offset (inclusive).

    Partitions absent from the map are read from their first message. The map
    holds one entry per topic partition, so it is a literal in the plan and
    the filter runs inside the scan stage.
    """
    if not starting_offsets:
        return messages
    pairs = []
    for p, o in sorted(starting_offsets.items()):
        pairs += [F.lit(int(p)), F.lit(int(o)).cast("long")]
    start = F.element_at(F.create_map(*pairs), F.col("msg_partition"))
    return messages.filter(start.isNull() | (F.col("msg_offset") >= start))


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Text files, one row per line, as ``value`` (batch or stream)."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path)
