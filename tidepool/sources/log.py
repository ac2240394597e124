"""Message logs: reading a broker topic (or a landed copy of it) and its metadata.

A *log* frame has the columns of Spark's Kafka source:
``key binary, value binary, topic string, partition int, offset bigint,
timestamp timestamp, headers array<struct<key string, value binary>>``.
Landed Parquet copies and live Kafka topics are therefore interchangeable.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.times import utc_time
from tidepool.functions.decode import is_json_object, utf8_text
from tidepool.operators.ordering import previous_in_key
from tidepool.session import written_copy

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField(
            "headers",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])),
        ),
    ]
)

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def read_log(
    spark: SparkSession,
    path_or_servers: str,
    topic: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    stream: bool = False,
) -> DataFrame:
    """Read a topic as a log frame, from Kafka (``fmt="kafka"``) or from landed files.

    For files, ``topic`` filters rows; the filter is pushed to the Parquet scan.
    Streaming reads of files use the log schema so no inference happens.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream if stream else spark.read
        reader = reader.format("kafka").option("kafka.bootstrap.servers", path_or_servers)
        if topic:
            reader = reader.option("subscribe", topic)
        reader = reader.option("includeHeaders", "true")
        df = reader.options(**options).load().select(*LOG_COLUMNS)
        return df
    if stream:
        df = spark.readStream.schema(LOG_SCHEMA).options(**options).format(fmt).load(path_or_servers)
    else:
        df = spark.read.options(**options).format(fmt).load(path_or_servers)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def distinct_messages(log: DataFrame, *columns: str | Column) -> DataFrame:
    """Project ``columns`` (which must identify the message, e.g. include partition and
    offset) and drop redelivered copies.

    Copies of a message are identical rows, so deduplicating the projected
    columns is exact.  Projecting first keeps the shuffle narrow: only the
    columns a job needs cross the network.
    """
    projected = log.select(*columns) if columns else log
    return projected.distinct()


def start_at_offsets(log: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Messages at or after a start offset per partition.

    ``offsets[p]`` is the inclusive start of partition ``p``; partitions beyond
    the list start at their beginning.  The condition is a plain predicate on
    ``(partition, offset)`` and is pushed to the scan.
    """
    cond = None
    for p, off in enumerate(offsets):
        c = (F.col("partition") == p) & (F.col("offset") < F.lit(int(off)))
        cond = c if cond is None else (cond | c)
    return log if cond is None else log.where(~cond)


def start_offsets_from_timestamp(log: DataFrame, ts) -> DataFrame:
    """Per topic partition, the smallest offset whose broker timestamp is at or after ``ts``.

    One small row per (topic, partition); partitions with no such message are absent.
    """
    return (
        log.where(F.col("timestamp") >= utc_time(ts))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_start_offset"))
    )


def start_at_timestamp(log: DataFrame, ts) -> DataFrame:
    """Messages from the offset where the broker timestamp first reaches ``ts``.

    The timestamp is resolved once to a start offset per partition; later
    messages are kept even when their own timestamps are older.  The start
    table has one row per topic partition: it is written to the checkpoint
    folder, and broadcast when its checked size allows (its size is bounded by
    the partition count, not by the data).
    """
    starts = written_copy(start_offsets_from_timestamp(log, ts), "start-offsets")
    return (
        log.join(starts, ["topic", "partition"], "inner")
        .where(F.col("offset") >= F.col("_start_offset"))
        .drop("_start_offset")
    )


def source_table(log: DataFrame, topic: str, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One table derived from a shared log: the topic's messages, then each step in order.

    Steps are DataFrame transforms (a payload decoder, ``include_metadata``,
    an envelope), so several tables can share one source, each with its own
    format, metadata and envelope.  The topic filter reaches the scan.
    """
    df = log.where(F.col("topic") == topic)
    for step in steps:
        df = df.transform(step)
    return df


def include_metadata(
    log: DataFrame,
    value: Column | str = "value",
    key: str | None = None,
    partition: str | None = None,
    offset: str | None = None,
    timestamp: str | None = None,
    headers: str | None = None,
) -> DataFrame:
    """The decoded value plus any of five metadata columns, each under its alias.

    An alias implies inclusion.  Columns appear in the order key, partition,
    offset, timestamp, headers, after the value columns.  ``key`` is exposed
    as UTF-8 text.
    """
    cols: list[Column] = [value if isinstance(value, Column) else F.col(value)]
    if key:
        cols.append(utf8_text("key").alias(key))
    if partition:
        cols.append(F.col("partition").alias(partition))
    if offset:
        cols.append(F.col("offset").alias(offset))
    if timestamp:
        cols.append(F.col("timestamp").alias(timestamp))
    if headers:
        cols.append(F.col("headers").alias(headers))
    return log.select(*cols)


def source_progress(log: DataFrame) -> DataFrame:
    """How far each topic partition has been read: the next offset and distinct offsets seen.

    A grouped aggregate with map-side partial aggregation; redelivered copies
    do not change either value.  ``count_distinct`` on offsets plans as a
    two-level aggregate keyed by (topic, partition, offset), so a hot
    partition is split across tasks before the final count.
    """
    return log.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"),
        F.count_distinct("offset").alias("messages"),
    )


def offset_ranges(log: DataFrame) -> DataFrame:
    """Unbroken ranges of landed offsets per topic and partition, and how many offsets are missing before each.

    ``missing_before`` is null for a partition's first range.  A range begins
    where the offset before it is missing, and ends at the last offset before
    the next range.  Both look back along ranges of offsets that many tasks
    share, so a large partition is not read by one task.
    """
    key = ["topic", "partition"]
    offsets = written_copy(log.select(*key, "offset").distinct(), "offsets")
    starts = previous_in_key(offsets, key, ["offset"], ["offset"]).where("_prev IS NULL OR _prev.offset < offset - 1")
    starts = written_copy(starts.select(*key, F.col("offset").alias("first_offset"), F.col("_prev.offset").alias("_before"), (-F.col("offset")).alias("_back")), "offset_ranges")
    following = previous_in_key(starts, key, ["_back"], ["_before"], prev="_next")
    last = offsets.groupBy(*key).agg(F.max("offset").alias("_last"))
    return following.join(last, key).select(
        *key, "first_offset", F.coalesce("_next._before", "_last").alias("last_offset"), (F.col("first_offset") - F.col("_before") - 1).alias("missing_before"),
    )


def compact_keyed(log: DataFrame) -> DataFrame:
    """The last usable message of every key and topic, all columns as they are.

    Messages without a key, and values that are neither null nor a JSON object,
    are dropped.  A null value stays, so that readers see the delete.
    """
    usable = log.where(F.col("key").isNotNull() & (F.col("value").isNull() | is_json_object(utf8_text("value"))))
    rest = [c for c in log.columns if c not in ("topic", "key")]
    latest = usable.groupBy("topic", "key").agg(F.max_by(F.struct(*rest), F.struct("offset", "partition")).alias("_m"))
    return latest.select(*[c if c in ("topic", "key") else F.col("_m")[c].alias(c) for c in log.columns])
