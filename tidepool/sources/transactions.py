"""Positions of a change feed at which no transaction is half applied, and what was published up to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.times import utc_day
from tidepool.operators.ordering import previous_in_key, running_max
from tidepool.session import written_copy


def daily_cuts(feed: DataFrame) -> list[tuple[int, int]]:
    """Per UTC day (days since 1970-01-01) with new whole transactions, the last position that it may publish.

    All changes up to that position were committed by the day's end, and every
    transaction lies either before or after it.  Transactions are intervals of
    positions; a position is whole where no interval that began before it goes
    on.  The sweep keeps the farthest end so far, by ranges of positions that
    many tasks share.  The list has one entry per day at most.
    """
    spans = feed.groupBy("tx_id").agg(F.min("lsn").alias("first"), F.max("lsn").alias("end"), F.max("commit_ts").alias("latest")).withColumn("_all", F.lit(0))
    swept = written_copy(spans, "transactions")
    for value in ("end", "latest"):
        swept = written_copy(running_max(swept, ["_all"], ["first"], value), "transactions")
    before = previous_in_key(swept, ["_all"], ["first"], ["end", "latest"])
    whole = before.where("_prev.end < first").select("_prev.end", "_prev.latest").unionByName(swept.agg(F.max("end").alias("end"), F.max("latest").alias("latest")))
    cuts = whole.where("end IS NOT NULL").groupBy(utc_day("latest").alias("day")).agg(F.max("end").alias("cut"))
    return sorted(map(tuple, cuts.collect()))


def publish_by_day(changes: DataFrame, cuts: list[tuple[int, int]]) -> DataFrame:
    """The last change of every key that each day publishes: ``publish_date``, table, ``row_key``, ``cut_lsn`` and ``row_json``.

    ``changes`` comes from ``snapshots.keyed_changes``.  Applying the days in
    order gives the current tables, and a deleted row has no ``row_json``.
    """
    if not cuts:
        return changes.limit(0).select(F.lit(None).cast("date").alias("publish_date"), "table_name", "row_key", F.col("lsn").alias("cut_lsn"), "row_json")
    days = F.array(*[F.struct(F.lit(cut).cast("long").alias("cut"), F.lit(day).cast("int").alias("day")) for day, cut in cuts])
    own = F.array_min(F.filter(days, lambda d: d["cut"] >= F.col("lsn")))
    dated = changes.withColumn("_day", own)
    latest = dated.groupBy("_day", "source_db", "schema_name", "table_name", "row_key").agg(F.max_by(F.struct("row_json"), "lsn")["row_json"].alias("row_json"))
    return latest.select(F.date_from_unix_date("_day.day").alias("publish_date"), "table_name", "row_key", F.col("_day.cut").alias("cut_lsn"), "row_json")
