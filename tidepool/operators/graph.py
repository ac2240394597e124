"""Dependency graphs given as edge frames ``(object_id, referenced_object_id)``."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidepool.session import scratch_dir, written_copy


def distinct_edges(edges: DataFrame, ignore_self: bool = True) -> DataFrame:
    e = edges.select("object_id", "referenced_object_id").where(
        F.col("object_id").isNotNull() & F.col("referenced_object_id").isNotNull()
    )
    if ignore_self:
        e = e.where(F.col("object_id") != F.col("referenced_object_id"))
    return e.distinct()


def transitive_closure(edges: DataFrame, ignore_self: bool = True) -> DataFrame:
    """Every (object_id, ancestor_id) reachable by one or more edges, with the fewest edges as depth.

    Semi-naive path doubling with min-plus depths.  ``known`` holds the best
    depth found so far per pair and ``delta`` the pairs that were new or got
    shorter in the last round.  A round joins ``delta`` with ``known`` on
    both sides (a path is split into two halves, at least one of them just
    changed), so after r rounds every pair whose shortest path has at most
    2^r edges is known with its exact depth, and combinations of two halves
    that did not change are never joined again.  A graph of depth D needs
    about log2(D) + 1 rounds; cycles end because depths only decrease.

    Each round writes only its delta to the shared checkpoint folder; the
    known pairs are the first round and every delta, read as one multi-folder
    scan (a pair whose depth improved appears more than once, and a candidate
    counts as shorter only when no known copy is as short).  Plans stay flat,
    a lost executor never sends the job back to the first round, and the
    delta's row count, observed during its write, ends the loop.
    """
    spark = edges.sparkSession
    pair = ["object_id", "ancestor_id"]
    e = distinct_edges(edges, ignore_self)
    first = scratch_dir(spark, "closure-round")
    e.select("object_id", F.col("referenced_object_id").alias("ancestor_id"), F.lit(1).alias("depth")) \
        .write.mode("overwrite").parquet(first)
    rounds = [first]
    known = delta = spark.read.parquet(first)
    for r in count(1):
        def extend(left: DataFrame, right: DataFrame) -> DataFrame:
            x, y = left.alias("x"), right.alias("y")
            return x.join(y, F.col("x.ancestor_id") == F.col("y.object_id")).select(
                F.col("x.object_id").alias("object_id"), F.col("y.ancestor_id").alias("ancestor_id"),
                (F.col("x.depth") + F.col("y.depth")).alias("depth"))

        longer = extend(delta, known) if r == 1 else extend(delta, known).unionByName(extend(known, delta))
        candidates = longer.groupBy(*pair).agg(
            F.min("depth").cast("int").alias("depth"))
        c, k = candidates.alias("c"), known.alias("k")
        as_short = [F.col(f"c.{p}") == F.col(f"k.{p}") for p in pair] + [F.col("c.depth") >= F.col("k.depth")]
        shorter = c.join(k, as_short, "left_anti")
        seen = Observation(f"closure-{r}")
        path = scratch_dir(spark, "closure-round")
        shorter.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        if seen.get["n"] == 0:
            return known.groupBy(*pair).agg(F.min("depth").cast("int").alias("depth"))
        rounds.append(path)
        delta = spark.read.parquet(path)
        known = spark.read.parquet(*rounds)


def labels_on_every_path(starts: DataFrame, ends: DataFrame, edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (object_id, ancestor_id, label): each path from the start to the end meets an object with the label.

    ``starts`` and ``ends`` have an ``id``; ``labels`` has (id, label), where an
    object has one label or none.  The ends of a path belong to it.  Without the
    objects of such a label, the start no longer reaches the end.

    The labels that all known paths to an object share are kept as bits, 64
    labels a row.  Each round passes the sets that were new or lost a label on
    to the next objects, where they are intersected, so the rows are those of
    the reachable pairs, however many paths there are, and cycles end because
    sets only shrink.  Rounds are written like those of ``transitive_closure``.
    Labels are numbered in one task, so they should be few, like clusters.
    """
    spark, pair = edges.sparkSession, ["object_id", "ancestor_id", "block"]
    names = labels.select("label").union(spark.range(1).select(F.lit(None).cast("string"))).distinct()
    names = written_copy(names.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_first("label"))) - 1), "labels")  # 0: no label
    numbered = labels.where("label is not null").join(names, "label").select("id", "number")
    last_block = (names.count() - 1) // 64

    def marked(rows: DataFrame, node: str) -> DataFrame:
        """``rows`` with the block and bit of the node's label."""
        number = F.coalesce("number", F.lit(0))
        return rows.join(numbered.withColumnRenamed("id", node), node, "left").withColumns(
            {"at": F.floor(number / 64).cast("int"), "bit": F.expr("shiftleft(1L, coalesce(number, 0) % 64)")}).drop("number")

    bit_here = F.when(F.col("at") == F.col("block"), F.col("bit")).otherwise(0)
    steps = written_copy(marked(distinct_edges(edges), "referenced_object_id"), "labelled_edges").withColumnRenamed("object_id", "ancestor_id")
    delta = marked(starts.select(F.col("id").alias("object_id")).distinct(), "object_id").select(
        "object_id", F.col("object_id").alias("ancestor_id"), "at", "bit", F.explode(F.sequence(F.lit(0), F.lit(last_block))).alias("block"))
    delta = delta.select(*pair, bit_here.alias("shared"))
    rounds = []
    for r in count():
        seen, path = Observation(f"labels-{r}"), scratch_dir(spark, "label-round")
        delta.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        if seen.get["n"] == 0:
            break
        rounds.append(path)
        known = spark.read.parquet(*rounds)
        onward = spark.read.parquet(path).join(steps, "ancestor_id").select(
            "object_id", F.col("referenced_object_id").alias("ancestor_id"), "block", F.col("shared").bitwiseOR(bit_here).alias("shared"), F.lit(None).cast("long").alias("before"))
        merged = onward.unionByName(known.withColumn("before", F.col("shared"))).groupBy(*pair).agg(F.bit_and("shared").alias("shared"), F.bit_and("before").alias("before"))
        delta = merged.where("before is null or before <> shared").drop("before")
    found = spark.read.schema("object_id string, ancestor_id string, block int, shared long").parquet(*rounds, path)
    found = found.join(ends.select(F.col("id").alias("ancestor_id")), "ancestor_id", "left_semi").groupBy(*pair).agg(F.bit_and("shared").alias("shared"))
    bits = found.select("object_id", "ancestor_id", F.expr("explode(transform(filter(sequence(0, 63), b -> getbit(shared, b) = 1), b -> block * 64 + b))").alias("number"))
    return bits.join(names.where("label is not null"), "number").select("object_id", "ancestor_id", "label")
