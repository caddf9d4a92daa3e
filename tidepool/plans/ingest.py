"""Ingestion: raw topic messages to typed tables plus quarantined rejects.

Each feed has one parser that runs in a single projection over the messages
and yields a *parsed* frame: the message id, the typed fields, an ``outcome``
(``accepted``, ``rejected`` or ``filtered``) and a ``reason`` for rejects.
``accepted()`` and ``rejected()`` are filters of that one frame, and
``write_parsed`` stores both outcomes in one pass, partitioned by outcome, so
a feed is scanned and split once however large it is.

Parsing follows each feed's wire format exactly (see the README): numbers must
be plain base-10 text, times must match their layout digit for digit, and a
resent message (same value at a later offset) is its own message.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.parsing import (
    epoch_millis_to_ts,
    epoch_seconds_to_ts,
    field,
    parse_decimal,
    parse_decimal_double,
    parse_int,
    parse_long,
    parse_timestamp,
    split_fields,
    trim_ws,
)
from tidepool.session import ensure_utc, work_dir
from tidepool.sinks.tables import write_table
from tidepool.sources.topics import read_messages

ACCEPTED, REJECTED, FILTERED = "accepted", "rejected", "filtered"
ID = ["msg_partition", "msg_offset"]
REJECT_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "value", "reason"]


@dataclass
class Parsed:
    """One parse of a feed: typed columns plus outcome and reason per row."""

    frame: DataFrame
    columns: list[str]
    reject_columns: list[str]

    def _only(self, outcome: str, columns: list[str]) -> DataFrame:
        """Rows of one outcome, projected to ``columns``.

        Written as a generator (``inline`` of a one-element array, empty for
        other outcomes) rather than a filter: Spark cannot push a filter
        through a generator, so each message is parsed exactly once instead
        of once in a pushed-down filter and again in the projection.
        """
        packed = F.when(F.col("outcome") == outcome, F.array(F.struct(*[F.col(c) for c in columns])))
        return self.frame.select(F.inline(packed))

    def accepted(self) -> DataFrame:
        return self._only(ACCEPTED, self.columns)

    def accepted_with(self, *extra: str) -> DataFrame:
        """Accepted rows with extra message columns such as ``msg_time``."""
        return self._only(ACCEPTED, [*self.columns, *extra])

    def rejected(self) -> DataFrame:
        return self._only(REJECTED, self.reject_columns)

    def rejected_with(self, *extra: str) -> DataFrame:
        return self._only(REJECTED, [*self.reject_columns, *extra])

    def outcomes(self) -> DataFrame:
        """One row per message: id and outcome (for the quality report)."""
        return self.frame.select(*ID, "outcome")


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    return F.coalesce(*[F.when(cond, F.lit(text)) for cond, text in checks], F.lit(None).cast("string"))


def _finish(df: DataFrame, reason: Column, columns: list[str], filtered: Column | None = None,
            extra_reject: list[str] | None = None) -> Parsed:
    outcome = F.when(reason.isNotNull(), F.lit(REJECTED))
    if filtered is not None:
        outcome = F.when(reason.isNull() & filtered, F.lit(FILTERED)).otherwise(outcome)
    out = df.withColumn("reason", reason).withColumn(
        "outcome", F.coalesce(outcome, F.lit(ACCEPTED)))
    reject_cols = ["msg_partition", "msg_offset"] + (extra_reject or []) + ["msg_time", "value", "reason"]
    return Parsed(out, columns, reject_cols)


def _delimited(messages: DataFrame, separator: str, n: int, trim: bool = True,
               text: Column | None = None) -> DataFrame:
    """Split ``value`` (or ``text``) once and expose fields ``_f0.._f{n-1}``
    and the field count ``_nf``."""
    source = F.col("value") if text is None else text
    split = messages.withColumn("_fields", split_fields(source, separator))
    cols = [F.col(c) for c in messages.columns] + [F.size("_fields").alias("_nf")]
    for i in range(n):
        f = field(F.col("_fields"), i)
        cols.append((trim_ws(f) if trim else f).alias(f"_f{i}"))
    return split.select(*cols)


# ---------------------------------------------------------------- behaviour

BEHAVIOR_COLUMNS = ["msg_partition", "msg_offset", "user_id", "item_id", "category_id", "behavior", "ts"]


def parse_user_behavior(messages: DataFrame) -> Parsed:
    """``user_id,item_id,category_id,behavior,epoch_s``; fields trimmed,
    extra fields ignored, behaviour text kept as sent."""
    d = _delimited(messages, ",", 5)
    d = d.select(
        "*",
        parse_long("_f0").alias("user_id"), parse_long("_f1").alias("item_id"),
        parse_int("_f2").alias("category_id"), F.col("_f3").alias("behavior"),
        parse_long("_f4").alias("_epoch"))
    d = d.withColumn("ts", epoch_seconds_to_ts(F.col("_epoch")))
    reason = _first_reason(
        (F.col("value").isNull(), "null value"),
        (F.col("_nf") < 5, "too few fields"),
        (F.col("user_id").isNull(), "bad user_id"),
        (F.col("item_id").isNull(), "bad item_id"),
        (F.col("category_id").isNull(), "bad category_id"),
        (F.col("_epoch").isNull(), "bad epoch_s"),
        (F.col("ts").isNull(), "time out of range"),
    )
    return _finish(d, reason, BEHAVIOR_COLUMNS)


def ingest_user_behavior(messages: DataFrame) -> DataFrame:
    return parse_user_behavior(messages).accepted()


# ---------------------------------------------------------------- access log

ACCESS_COLUMNS = ["msg_partition", "msg_offset", "ip", "user_id", "ts", "method", "url"]
ACCESS_TIME_LAYOUT = "dd/MM/yyyy:HH:mm:ss"


def parse_access_log(messages: DataFrame) -> Parsed:
    """``ip user - time zone METHOD url`` split on single spaces; a doubled
    space yields an empty field and shifts the rest."""
    d = _delimited(messages, " ", 7)
    d = d.select("*", F.col("_f0").alias("ip"), F.col("_f1").alias("user_id"),
                 parse_timestamp("_f3", ACCESS_TIME_LAYOUT).alias("ts"),
                 F.col("_f5").alias("method"), F.col("_f6").alias("url"))
    reason = _first_reason(
        (F.col("value").isNull(), "null value"),
        (F.col("_nf") < 7, "too few fields"),
        (F.col("ts").isNull(), "bad time"),
    )
    return _finish(d, reason, ACCESS_COLUMNS)


def ingest_access_log(messages: DataFrame) -> DataFrame:
    return parse_access_log(messages).accepted()


# ---------------------------------------------------------------- logins

LOGIN_COLUMNS = ["msg_partition", "msg_offset", "user_id", "ip", "event_type", "ts"]


def parse_logins(messages: DataFrame) -> Parsed:
    """``user_id,ip,event_type,epoch_s``; event type kept as sent."""
    d = _delimited(messages, ",", 4)
    d = d.select("*", parse_long("_f0").alias("user_id"), F.col("_f1").alias("ip"),
                 F.col("_f2").alias("event_type"), parse_long("_f3").alias("_epoch"))
    d = d.withColumn("ts", epoch_seconds_to_ts(F.col("_epoch")))
    reason = _first_reason(
        (F.col("value").isNull(), "null value"),
        (F.col("_nf") < 4, "too few fields"),
        (F.col("user_id").isNull(), "bad user_id"),
        (F.col("_epoch").isNull(), "bad epoch_s"),
        (F.col("ts").isNull(), "time out of range"),
    )
    return _finish(d, reason, LOGIN_COLUMNS)


def ingest_logins(messages: DataFrame) -> DataFrame:
    return parse_logins(messages).accepted()


# ---------------------------------------------------------------- ad clicks

CLICK_COLUMNS = ["msg_partition", "msg_offset", "user_id", "ad_id", "province", "city", "ts"]


def parse_ad_clicks(messages: DataFrame) -> Parsed:
    """``user_id,ad_id,province,city,epoch_s``; empty province allowed."""
    d = _delimited(messages, ",", 5)
    d = d.select("*", parse_long("_f0").alias("user_id"), parse_long("_f1").alias("ad_id"),
                 F.col("_f2").alias("province"), F.col("_f3").alias("city"),
                 parse_long("_f4").alias("_epoch"))
    d = d.withColumn("ts", epoch_seconds_to_ts(F.col("_epoch")))
    reason = _first_reason(
        (F.col("value").isNull(), "null value"),
        (F.col("_nf") < 5, "too few fields"),
        (F.col("user_id").isNull(), "bad user_id"),
        (F.col("ad_id").isNull(), "bad ad_id"),
        (F.col("_epoch").isNull(), "bad epoch_s"),
        (F.col("ts").isNull(), "time out of range"),
    )
    return _finish(d, reason, CLICK_COLUMNS)


def ingest_ad_clicks(messages: DataFrame) -> DataFrame:
    return parse_ad_clicks(messages).accepted()


# ---------------------------------------------------------------- CDN log

CDN_COLUMNS = ["msg_partition", "msg_offset", "ts", "domain", "traffic"]
CDN_TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"


def parse_cdn_log(messages: DataFrame, level: str = "E") -> Parsed:
    """Tab-separated ``vendor country level time ip domain traffic``, not
    trimmed. Lines of another level are filtered out silently; of the rest,
    an unreadable time or traffic is rejected."""
    d = _delimited(messages, "\t", 7, trim=False)
    d = d.select("*", F.col("_f2").alias("_level"),
                 parse_timestamp("_f3", CDN_TIME_LAYOUT).alias("ts"),
                 F.col("_f5").alias("domain"), parse_long("_f6").alias("traffic"))
    short = F.col("value").isNull() | (F.col("_nf") < 7)
    reason = _first_reason(
        (F.col("value").isNull(), "null value"),
        (F.col("_nf") < 7, "too few fields"),
        ((F.col("_level") == F.lit(level)) & F.col("ts").isNull(), "bad time"),
        ((F.col("_level") == F.lit(level)) & F.col("traffic").isNull(), "bad traffic"),
    )
    filtered = ~short & (F.col("_level") != F.lit(level))
    return _finish(d, reason, CDN_COLUMNS, filtered=filtered)


def ingest_cdn_log(messages: DataFrame, level: str = "E") -> DataFrame:
    return parse_cdn_log(messages, level).accepted()


# ---------------------------------------------------------------- orders

ORDER_COLUMNS = ["msg_partition", "msg_offset", "uid", "pid", "position", "price", "ts"]


def parse_orders(messages: DataFrame) -> Parsed:
    """``uid pid position price epoch_ms`` on single spaces; ids keep their
    leading zeros; price must be plain decimal text."""
    d = _delimited(messages, " ", 5)
    d = d.select("*", F.col("_f0").alias("uid"), F.col("_f1").alias("pid"),
                 F.col("_f2").alias("position"), parse_decimal_double("_f3").alias("price"),
                 parse_long("_f4").alias("_epoch"))
    d = d.withColumn("ts", epoch_millis_to_ts(F.col("_epoch")))
    reason = _first_reason(
        (F.col("value").isNull(), "null value"),
        (F.col("_nf") < 5, "too few fields"),
        (F.col("uid") == "", "empty uid"),
        (F.col("pid") == "", "empty pid"),
        (F.col("price").isNull(), "bad price"),
        (F.col("_epoch").isNull(), "bad epoch_ms"),
        (F.col("ts").isNull(), "time out of range"),
    )
    return _finish(d, reason, ORDER_COLUMNS)


def ingest_orders(messages: DataFrame) -> DataFrame:
    return parse_orders(messages).accepted()


# ---------------------------------------------------------------- site visits

VISIT_COLUMNS = ["msg_partition", "msg_offset", "hour", "user_id", "site_id"]


def parse_site_visits(messages: DataFrame) -> Parsed:
    """``hour,user_id,site_id`` kept as untrimmed text. Trailing commas are
    removed first, so ``3,7,`` is a short line; extra fields are ignored."""
    d = _delimited(messages, ",", 3, trim=False, text=F.regexp_replace("value", r",+\z", ""))
    d = d.select("*", F.col("_f0").alias("hour"), F.col("_f1").alias("user_id"), F.col("_f2").alias("site_id"))
    reason = _first_reason(
        (F.col("value").isNull(), "null value"),
        (F.col("_nf") < 3, "short line"),
    )
    return _finish(d, reason, VISIT_COLUMNS)


def ingest_site_visits(messages: DataFrame) -> DataFrame:
    return parse_site_visits(messages).accepted()


# ---------------------------------------------------------------- calls

CALL_COLUMNS = ["msg_partition", "msg_offset", "call1", "call2", "date_time", "date_time_ts", "duration", "flag"]
CALL_TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"


def parse_calls(messages: DataFrame) -> Parsed:
    """``call1,call2,yyyy-MM-dd HH:mm:ss,duration``; adds the compact time,
    epoch milliseconds and the caller-side flag ``1``."""
    d = _delimited(messages, ",", 4)
    d = d.select("*", F.col("_f0").alias("call1"), F.col("_f1").alias("call2"),
                 parse_timestamp("_f2", CALL_TIME_LAYOUT).alias("_ts"), F.col("_f3").alias("duration"))
    d = d.select("*", F.date_format("_ts", "yyyyMMddHHmmss").alias("date_time"),
                 F.unix_millis("_ts").alias("date_time_ts"), F.lit("1").alias("flag"))
    reason = _first_reason(
        (F.col("value").isNull(), "null value"),
        (F.col("_nf") < 4, "too few fields"),
        (F.col("_ts").isNull(), "bad time"),
    )
    return _finish(d, reason, CALL_COLUMNS)


def ingest_calls(messages: DataFrame) -> DataFrame:
    return parse_calls(messages).accepted()


# ---------------------------------------------------------------- order change capture

ORDER_ROW = T.StructType([T.StructField(n, T.StringType()) for n in
                          ("uid", "pid", "position", "price", "timestamp")])
CHANGE_ENVELOPE = T.StructType([
    T.StructField("data", T.ArrayType(ORDER_ROW)),
    T.StructField("database", T.StringType()),
    T.StructField("es", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("isDdl", T.StringType()),
    T.StructField("mysqlType", T.StringType()),
    T.StructField("old", T.StringType()),
    T.StructField("pkNames", T.StringType()),
    T.StructField("sql", T.StringType()),
    T.StructField("sqlType", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("type", T.StringType()),
])
CHANGE_COLUMNS = ["msg_partition", "msg_offset", "row_index", "uid", "pid", "position", "price", "ts"]
ROW_CHANGE_COLUMNS = ["msg_partition", "msg_offset", "row_index", "es", "change_id", "op", "table_name", "uid", "pid",
                      "position", "price", "order_time", "old_uid", "old_pid"]
CHANGE_TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"


def _envelope(messages: DataFrame) -> DataFrame:
    """Parse the envelope once; ``_valid`` says whether the text is JSON."""
    return messages.select(
        "*",
        F.try_parse_json("value").isNotNull().alias("_valid"),
        F.from_json("value", CHANGE_ENVELOPE).alias("_env"))


def _element_ok(e: Column) -> Column:
    return (parse_decimal_double(e["price"]).isNotNull()
            & parse_timestamp(e["timestamp"], CHANGE_TIME_LAYOUT).isNotNull())


def parse_order_changes(messages: DataFrame, database: str = "test", op: str = "INSERT") -> Parsed:
    """Unwrap every row of matching change envelopes (database and operation
    compared exactly; the table name is not checked). Bad elements are
    rejected one by one; the other elements of the message stay."""
    env = _envelope(messages)
    keep = (F.col("_valid") & (F.col("_env.database") == F.lit(database))
            & (F.col("_env.type") == F.lit(op)))
    rows = (env.filter(keep)
            .select(*messages.columns, F.posexplode("_env.data").alias("row_index", "_e")))
    rows = rows.select(
        "*",
        F.col("_e.uid").alias("uid"), F.col("_e.pid").alias("pid"), F.col("_e.position").alias("position"),
        parse_decimal_double(F.col("_e.price")).alias("price"),
        parse_decimal(F.col("_e.price"), 28, 10).alias("price_exact"),
        parse_timestamp(F.col("_e.timestamp"), CHANGE_TIME_LAYOUT).alias("ts"))
    elem_reason = _first_reason(
        (F.col("_e").isNull(), "null element"),
        (F.col("price").isNull(), "bad price"),
        (F.col("ts").isNull(), "bad timestamp"),
    )
    unparsable = (env.filter(~F.col("_valid") | F.col("value").isNull())
                  .select(*messages.columns, F.lit(None).cast("int").alias("row_index"),
                          *[F.lit(None).cast(t).alias(n) for n, t in
                            (("uid", "string"), ("pid", "string"), ("position", "string"),
                             ("price", "double"), ("ts", "timestamp"), ("price_exact", "decimal(28,10)"))],
                          F.when(F.col("value").isNull(), F.lit("null value"))
                          .otherwise(F.lit("not JSON")).alias("reason")))
    elems = rows.select(*messages.columns, "row_index", "uid", "pid", "position", "price", "ts",
                        "price_exact", elem_reason.alias("reason"))
    frame = elems.unionByName(unparsable).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))
    return Parsed(frame, CHANGE_COLUMNS, ["msg_partition", "msg_offset", "row_index", "msg_time", "value", "reason"])


def parse_row_changes(messages: DataFrame, database: str = "test") -> Parsed:
    """Every row that an INSERT, UPDATE or DELETE of ``database`` changed, as
    text, with its place in the order of changes and the key it had before.

    Messages that aren't JSON or lack an integral ``es`` or ``id``, and rows
    without ``uid`` or ``pid``, are rejected.
    """
    env = _envelope(messages).select(
        *messages.columns, "_valid", "_env", parse_long(F.col("_env.es")).alias("es"), parse_long(F.col("_env.id")).alias("change_id"))
    op = F.col("_env.type")
    readable = F.coalesce(F.col("_valid"), F.lit(False))
    wanted = (F.col("_env.database") == database) & op.isin("INSERT", "UPDATE", "DELETE")
    placed = F.col("es").isNotNull() & F.col("change_id").isNotNull()
    message_reason = F.when(~readable, F.lit("not JSON")).when(~placed, F.lit("no es or id"))
    rows = F.when(message_reason.isNull(), F.col("_env.data")).otherwise(F.array(F.lit(None).cast(ORDER_ROW)))
    old = F.from_json("_env.old", T.ArrayType(ORDER_ROW))
    found = env.filter(~readable | wanted).select(
        *messages.columns, "es", "change_id", op.alias("op"), F.col("_env.table").alias("table_name"), old.alias("_old"),
        message_reason.alias("_reason"), F.posexplode(rows).alias("row_index", "_e"))
    former = F.when(F.col("op") == "UPDATE", F.get("_old", F.col("row_index")))
    typed = found.select(
        *messages.columns, "es", "change_id", "op", "table_name", "row_index", "_reason", "_e.uid", "_e.pid", "_e.position",
        "_e.price", F.col("_e.timestamp").alias("order_time"), F.coalesce(former["uid"], F.col("_e.uid")).alias("old_uid"),
        F.coalesce(former["pid"], F.col("_e.pid")).alias("old_pid"))
    reason = F.coalesce("_reason", F.when(F.col("uid").isNull() | F.col("pid").isNull(), F.lit("no uid or pid")))
    return _finish(typed, reason, ROW_CHANGE_COLUMNS, extra_reject=["row_index"])


def order_change_outcomes(messages: DataFrame, database: str = "test", op: str = "INSERT") -> DataFrame:
    """One outcome per change message without exploding it: accepted if any
    element is good, rejected if unparsable or only bad elements, else
    filtered (other database or operation, or no rows)."""
    env = _envelope(messages)
    keep = (F.col("_valid") & (F.col("_env.database") == F.lit(database))
            & (F.col("_env.type") == F.lit(op)))
    data = F.coalesce(F.col("_env.data"), F.array().cast(T.ArrayType(ORDER_ROW)))
    any_good = F.exists(data, _element_ok)
    any_bad = F.exists(data, lambda e: ~_element_ok(e))
    outcome = (F.when(F.col("value").isNull() | ~F.col("_valid"), F.lit(REJECTED))
               .when(keep & any_good, F.lit(ACCEPTED))
               .when(keep & any_bad, F.lit(REJECTED))
               .otherwise(F.lit(FILTERED)))
    return env.select(*ID, outcome.alias("outcome"))


def ingest_order_changes(messages: DataFrame, database: str = "test", op: str = "INSERT") -> DataFrame:
    return parse_order_changes(messages, database, op).accepted()


# ---------------------------------------------------------------- schemaless JSON

JSON_EVENT_COLUMNS = ["msg_partition", "msg_offset", "database", "table_name", "op_type", "ts_ms", "is_ddl", "data_rows"]
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _typed_path(v: Column, path: str, kind: str) -> Column:
    """Value at ``path`` only when it has the wanted JSON type, else null."""
    x = F.try_variant_get(v, path, "variant")
    t = F.schema_of_variant(x)
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(x, "$", "string"))
    if kind == "long":
        return F.when(t.isin(*_INTEGRAL), F.try_variant_get(x, "$", "bigint"))
    if kind == "boolean":
        return F.when(t == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
    if kind == "array_size":
        return F.when(t.startswith("ARRAY"), F.array_size(F.try_variant_get(x, "$", "array<variant>")))
    raise ValueError(kind)


def ingest_json_events(messages: DataFrame, paths: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Parse messages as schemaless JSON (Spark variants) and extract named
    paths with their expected types; bad JSON or a path of another type
    gives null rather than an error. Every message yields one row."""
    paths = paths or {
        "database": ("$.database", "string"),
        "table_name": ("$.table", "string"),
        "op_type": ("$.type", "string"),
        "ts_ms": ("$.ts", "long"),
        "is_ddl": ("$.isDdl", "boolean"),
        "data_rows": ("$.data", "array_size"),
    }
    v = messages.select(*ID, F.try_parse_json("value").alias("_v"))
    return v.select(*ID, *[_typed_path(F.col("_v"), p, k).alias(name) for name, (p, k) in paths.items()])


# ---------------------------------------------------------------- report

FEEDS = {
    "behavior_events": lambda m: parse_user_behavior(m).outcomes(),
    "access_events": lambda m: parse_access_log(m).outcomes(),
    "login_events": lambda m: parse_logins(m).outcomes(),
    "adclick_events": lambda m: parse_ad_clicks(m).outcomes(),
    "cdn_events": lambda m: parse_cdn_log(m, "E").outcomes(),
    "order_events": lambda m: parse_orders(m).outcomes(),
    "order_cdc": lambda m: order_change_outcomes(m),
    "visit_events": lambda m: parse_site_visits(m).outcomes(),
    "call_events": lambda m: parse_calls(m).outcomes(),
}


def ingest_quality_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Accepted, rejected and filtered message counts per feed.

    Outcomes are decided per message inside each scan, then all feeds are
    unioned and counted with one partial-then-final aggregation.
    """
    parts = [FEEDS[name](msgs).select(F.lit(name).alias("feed"), "outcome") for name, msgs in feeds.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("feed").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("outcome") == ACCEPTED, 1)).alias("accepted"),
        F.count(F.when(F.col("outcome") == REJECTED, 1)).alias("rejected"),
        F.count(F.when(F.col("outcome") == FILTERED, 1)).alias("filtered"),
    )


REJECTS = {
    "behavior_events": lambda m: parse_user_behavior(m).rejected(),
    "access_events": lambda m: parse_access_log(m).rejected(),
    "login_events": lambda m: parse_logins(m).rejected(),
    "adclick_events": lambda m: parse_ad_clicks(m).rejected(),
    "cdn_events": lambda m: parse_cdn_log(m, "E").rejected(),
    "order_events": lambda m: parse_orders(m).rejected(),
    "order_cdc": lambda m: parse_order_changes(m).rejected(),
    "visit_events": lambda m: parse_site_visits(m).rejected(),
    "call_events": lambda m: parse_calls(m).rejected(),
}


def ingest_rejects_by_reason(feeds: dict[str, DataFrame]) -> DataFrame:
    """Quarantined records per feed and reason: which kind of dirt each
    topic carries (``feed, reason, rejects``). A change message with several
    bad rows counts once per bad row."""
    parts = [REJECTS[name](msgs).select(F.lit(name).alias("feed"), "reason") for name, msgs in feeds.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rejects"))


# ---------------------------------------------------------------- writing

def write_parsed(parsed: Parsed, out_dir: str, mode: str = "errorifexists", extra: Sequence[str] = ()) -> DataFrame:
    """Store typed rows and rejects in one pass, partitioned by outcome, in a
    new folder (or appended to an existing one with ``mode="append"``).

    ``<out_dir>/outcome=accepted`` is the typed table and
    ``<out_dir>/outcome=rejected`` the quarantine; the raw text is kept only
    for rejects. ``extra`` names further columns of the parse to keep.
    Returns the typed table, read from the folder.
    """
    cols = list(dict.fromkeys([*parsed.columns, *extra, *parsed.reject_columns]))
    row = F.struct(*[F.when(F.col("outcome") == REJECTED, F.col(c)).alias(c) if c == "value" else F.col(c)
                     for c in cols], "outcome")
    # A generator, as in Parsed: a filter would parse every message again.
    rows = parsed.frame.select(F.inline(F.when(F.col("outcome") != FILTERED, F.array(row))))
    rows.write.mode(mode).partitionBy("outcome").parquet(out_dir)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(out_dir)
    return stored.filter(F.col("outcome") == ACCEPTED).select(*parsed.columns, *extra)


def store_topic(spark: SparkSession, data_dir: str, topic: str, parse: Callable[[DataFrame], Parsed],
                root: str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Parse a landed topic, store its typed rows and rejects in the new folder
    ``<root>/<topic>`` and return the typed table. Without ``root`` the folder
    lies below the checkpoint directory."""
    ensure_utc(spark)
    root = root or work_dir(spark, "ingest")
    return write_parsed(parse(read_messages(spark, data_dir, topic)), f"{root}/{topic}", extra=extra)


# ---------------------------------------------------------------- table jobs

def ingest_user_behavior_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_topic(spark, data_dir, "behavior_events", parse_user_behavior, root)


def ingest_access_log_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_topic(spark, data_dir, "access_events", parse_access_log, root)


def ingest_logins_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_topic(spark, data_dir, "login_events", parse_logins, root)


def ingest_ad_clicks_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_topic(spark, data_dir, "adclick_events", parse_ad_clicks, root)


def ingest_cdn_log_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_topic(spark, data_dir, "cdn_events", parse_cdn_log, root)


def ingest_orders_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_topic(spark, data_dir, "order_events", parse_orders, root)


def ingest_site_visits_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_topic(spark, data_dir, "visit_events", parse_site_visits, root)


def ingest_calls_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_topic(spark, data_dir, "call_events", parse_calls, root)


def ingest_order_changes_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_topic(spark, data_dir, "order_cdc", parse_order_changes, root)


def ingest_json_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return ingest_json_events(read_messages(spark, data_dir, "order_cdc"))


def ingest_rejects_by_reason_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return ingest_rejects_by_reason({name: read_messages(spark, data_dir, name) for name in REJECTS})


def ingest_quality_report_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the report to ``<root>/quality`` and read it back."""
    ensure_utc(spark)
    report = ingest_quality_report({name: read_messages(spark, data_dir, name) for name in FEEDS})
    return write_table(report, f"{root or work_dir(spark, 'report')}/quality")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what each parser accepts, over the landed topic tables
# registered as views under their own names. Written independently of the
# Spark code (string_split, regexp_full_match, try_strptime) as its check.

_TRIM = r"regexp_replace({x}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')"
_INT = r"regexp_full_match({x}, '-?[0-9]+')"


def _t(x: str) -> str:
    return _TRIM.format(x=x)


USER_BEHAVIOR_SQL = f"""
SELECT msg_partition, msg_offset, msg_time, CAST(a AS BIGINT) AS user_id, CAST(b AS BIGINT) AS item_id,
       CAST(c AS INTEGER) AS category_id, d AS behavior, make_timestamp(CAST(e AS BIGINT) * 1000000) AS ts
FROM (SELECT msg_partition, msg_offset, msg_time, {_t('f[1]')} AS a, {_t('f[2]')} AS b, {_t('f[3]')} AS c,
             {_t('f[4]')} AS d, {_t('f[5]')} AS e
      FROM (SELECT *, string_split(value, ',') AS f FROM behavior_events) WHERE len(f) >= 5)
WHERE {_INT.format(x='a')} AND TRY_CAST(a AS BIGINT) IS NOT NULL
  AND {_INT.format(x='b')} AND TRY_CAST(b AS BIGINT) IS NOT NULL
  AND {_INT.format(x='c')} AND TRY_CAST(c AS INTEGER) IS NOT NULL
  AND {_INT.format(x='e')} AND TRY_CAST(e AS BIGINT) IS NOT NULL AND abs(TRY_CAST(e AS BIGINT)) <= 9223372036854
"""

ACCESS_LOG_SQL = f"""
SELECT msg_partition, msg_offset, msg_time, {_t('f[1]')} AS ip, {_t('f[2]')} AS user_id,
       strptime({_t('f[4]')}, '%d/%m/%Y:%H:%M:%S') AS ts, {_t('f[6]')} AS method, {_t('f[7]')} AS url
FROM (SELECT *, string_split(value, ' ') AS f FROM access_events)
WHERE len(f) >= 7
  AND regexp_full_match({_t('f[4]')}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime({_t('f[4]')}, '%d/%m/%Y:%H:%M:%S') IS NOT NULL
"""

LOGINS_SQL = f"""
SELECT msg_partition, msg_offset, msg_time, CAST(a AS BIGINT) AS user_id, b AS ip, c AS event_type,
       make_timestamp(CAST(d AS BIGINT) * 1000000) AS ts
FROM (SELECT msg_partition, msg_offset, msg_time, {_t('f[1]')} AS a, {_t('f[2]')} AS b, {_t('f[3]')} AS c,
             {_t('f[4]')} AS d
      FROM (SELECT *, string_split(value, ',') AS f FROM login_events) WHERE len(f) >= 4)
WHERE {_INT.format(x='a')} AND TRY_CAST(a AS BIGINT) IS NOT NULL
  AND {_INT.format(x='d')} AND TRY_CAST(d AS BIGINT) IS NOT NULL AND abs(TRY_CAST(d AS BIGINT)) <= 9223372036854
"""

AD_CLICKS_SQL = f"""
SELECT msg_partition, msg_offset, msg_time, CAST(a AS BIGINT) AS user_id, CAST(b AS BIGINT) AS ad_id,
       c AS province, d AS city, make_timestamp(CAST(e AS BIGINT) * 1000000) AS ts
FROM (SELECT msg_partition, msg_offset, msg_time, {_t('f[1]')} AS a, {_t('f[2]')} AS b, {_t('f[3]')} AS c,
             {_t('f[4]')} AS d, {_t('f[5]')} AS e
      FROM (SELECT *, string_split(value, ',') AS f FROM adclick_events) WHERE len(f) >= 5)
WHERE {_INT.format(x='a')} AND TRY_CAST(a AS BIGINT) IS NOT NULL
  AND {_INT.format(x='b')} AND TRY_CAST(b AS BIGINT) IS NOT NULL
  AND {_INT.format(x='e')} AND TRY_CAST(e AS BIGINT) IS NOT NULL AND abs(TRY_CAST(e AS BIGINT)) <= 9223372036854
"""

CDN_LOG_SQL = r"""
SELECT msg_partition, msg_offset, msg_time, strptime(f[4], '%Y-%m-%d %H:%M:%S') AS ts, f[6] AS domain,
       CAST(f[7] AS BIGINT) AS traffic
FROM (SELECT *, string_split(value, chr(9)) AS f FROM cdn_events)
WHERE len(f) >= 7 AND f[3] = 'E'
  AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL
"""

ORDERS_SQL = f"""
SELECT msg_partition, msg_offset, msg_time, a AS uid, b AS pid, c AS position, CAST(d AS DOUBLE) AS price,
       make_timestamp(CAST(e AS BIGINT) * 1000) AS ts
FROM (SELECT msg_partition, msg_offset, msg_time, {_t('f[1]')} AS a, {_t('f[2]')} AS b, {_t('f[3]')} AS c,
             {_t('f[4]')} AS d, {_t('f[5]')} AS e
      FROM (SELECT *, string_split(value, ' ') AS f FROM order_events) WHERE len(f) >= 5)
WHERE a <> '' AND b <> '' AND regexp_full_match(d, '-?[0-9]+(\\.[0-9]+)?')
  AND {_INT.format(x='e')} AND TRY_CAST(e AS BIGINT) IS NOT NULL
"""

SITE_VISITS_SQL = r"""
SELECT msg_partition, msg_offset, msg_time, f[1] AS hour, f[2] AS user_id, f[3] AS site_id
FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM visit_events)
WHERE len(f) >= 3
"""

CALLS_SQL = f"""
SELECT msg_partition, msg_offset, msg_time, {_t('f[1]')} AS call1, {_t('f[2]')} AS call2,
       strftime(strptime({_t('f[3]')}, '%Y-%m-%d %H:%M:%S'), '%Y%m%d%H%M%S') AS date_time,
       epoch_ms(strptime({_t('f[3]')}, '%Y-%m-%d %H:%M:%S')) AS date_time_ts, {_t('f[4]')} AS duration, '1' AS flag
FROM (SELECT *, string_split(value, ',') AS f FROM call_events)
WHERE len(f) >= 4
  AND regexp_full_match({_t('f[3]')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime({_t('f[3]')}, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

ORDER_CHANGES_SQL = r"""
SELECT msg_partition, msg_offset, msg_time, row_index, uid, pid, position, CAST(price_text AS DOUBLE) AS price,
       CAST(price_text AS DECIMAL(18,2)) AS price_exact, strptime(ts_text, '%Y-%m-%d %H:%M:%S') AS ts
FROM (
  SELECT msg_partition, msg_offset, msg_time, i AS row_index,
         json_extract_string(value, '$.data[' || i || '].uid') AS uid,
         json_extract_string(value, '$.data[' || i || '].pid') AS pid,
         json_extract_string(value, '$.data[' || i || '].position') AS position,
         json_extract_string(value, '$.data[' || i || '].price') AS price_text,
         json_extract_string(value, '$.data[' || i || '].timestamp') AS ts_text
  FROM (SELECT *, unnest(range(CAST(json_array_length(value, '$.data') AS BIGINT))) AS i
        FROM order_cdc
        WHERE json_valid(value) AND json_extract_string(value, '$.database') = 'test'
          AND json_extract_string(value, '$.type') = 'INSERT'
          AND json_type(value, '$.data') = 'ARRAY'))
WHERE regexp_full_match(price_text, '-?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

JSON_EVENTS_SQL = r"""
SELECT msg_partition, msg_offset,
       CASE WHEN ok AND json_type(value, '$.database') = 'VARCHAR' THEN json_extract_string(value, '$.database') END AS database,
       CASE WHEN ok AND json_type(value, '$.table') = 'VARCHAR' THEN json_extract_string(value, '$.table') END AS table_name,
       CASE WHEN ok AND json_type(value, '$.type') = 'VARCHAR' THEN json_extract_string(value, '$.type') END AS op_type,
       CASE WHEN ok AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.ts') AS BIGINT) END AS ts_ms,
       CASE WHEN ok AND json_type(value, '$.isDdl') = 'BOOLEAN' THEN CAST(json_extract(value, '$.isDdl') AS BOOLEAN) END AS is_ddl,
       CASE WHEN ok AND json_type(value, '$.data') = 'ARRAY' THEN CAST(json_array_length(value, '$.data') AS INTEGER) END AS data_rows
FROM (SELECT *, coalesce(json_valid(value), false) AS ok FROM order_cdc)
"""


def _columns_only(sql: str, cols: list[str]) -> str:
    return f"SELECT {', '.join(cols)} FROM ({sql})"


INGEST_SQL = {
    "ingest_user_behavior": _columns_only(USER_BEHAVIOR_SQL, BEHAVIOR_COLUMNS),
    "ingest_access_log": _columns_only(ACCESS_LOG_SQL, ACCESS_COLUMNS),
    "ingest_logins": _columns_only(LOGINS_SQL, LOGIN_COLUMNS),
    "ingest_ad_clicks": _columns_only(AD_CLICKS_SQL, CLICK_COLUMNS),
    "ingest_cdn_log": _columns_only(CDN_LOG_SQL, CDN_COLUMNS),
    "ingest_orders": _columns_only(ORDERS_SQL, ORDER_COLUMNS),
    "ingest_site_visits": _columns_only(SITE_VISITS_SQL, VISIT_COLUMNS),
    "ingest_calls": _columns_only(CALLS_SQL, CALL_COLUMNS),
    "ingest_order_changes": _columns_only(ORDER_CHANGES_SQL, CHANGE_COLUMNS),
    "ingest_json_events": JSON_EVENTS_SQL,
}
