"""Joins on a stored index, on small rows made up for the tests."""

import uuid

from pyspark.sql import functions as F

from tidepool.operators.tables import join_index, store_index
from tidepool.session import scratch_dir


def test_the_indexed_side_is_not_shuffled(spark):
    people = spark.range(5000).select((F.col("id") % 5000).alias("k"), F.concat(F.lit("p"), "id").alias("name"))
    name = f"people_{uuid.uuid4().hex}"
    indexed = store_index(people, ["k"], name, scratch_dir(spark, "index") + "/people", buckets=6)
    assert indexed.columns == people.columns and indexed.exceptAll(people).count() == 0 and indexed.count() == 5000
    # Key 7 holds a third of all rows; keys from 5000 on are not in the index.
    orders = spark.range(6000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).cast("long").alias("k"), F.col("id").alias("o"))
    got = join_index(orders, indexed, ["k"])
    assert got.exceptAll(orders.join(people, "k")).count() == 0 and got.count() == orders.join(people, "k").count()
    merged = orders.join(indexed.hint("merge"), "k")._jdf.queryExecution().executedPlan().toString()
    right = merged[merged.index(name) - 400 : merged.index(name)]
    assert merged.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" in merged and "Exchange" not in right.rsplit("Sort [", 1)[-1]
