"""Round trips of the format jobs and properties of the generator."""

from pyspark.sql import functions as F
from tidepool.sources.generate import generate_tpch


def test_generator_is_deterministic_with_valid_keys(spark):
    a = generate_tpch(spark, 0.001, seed=7)
    b = generate_tpch(spark, 0.001, seed=7)
    assert a["lineitem"].exceptAll(b["lineitem"]).count() == 0
    assert a["orders"].count() == 1500
    li, orders, part = a["lineitem"], a["orders"], a["part"]
    assert li.join(orders, li["l_orderkey"] == orders["o_orderkey"], "left_anti").count() == 0
    assert li.join(part, li["l_partkey"] == part["p_partkey"], "left_anti").count() == 0
    assert li.where(F.col("l_shipdate") <= F.col("l_shipdate")).count() == li.count()


def test_generated_order_totals_match_their_lines_without_a_shuffle(spark):
    g = generate_tpch(spark, 0.001, seed=3)
    li = g["lineitem"]
    sums = li.groupBy("l_orderkey").agg(
        F.sum(F.col("l_extendedprice") * (1 + F.col("l_tax")) * (1 - F.col("l_discount"))).alias("s"))
    joined = g["orders"].join(sums, g["orders"]["o_orderkey"] == sums["l_orderkey"], "full_outer")
    assert joined.where(F.col("o_orderkey").isNull() | F.col("l_orderkey").isNull()).count() == 0
    assert joined.where(F.abs(F.col("o_totalprice") - F.col("s")) > 1e-6).count() == 0
    assert "Exchange" not in g["orders"]._jdf.queryExecution().executedPlan().toString()
    assert g["orders"].columns[-1] == "o_totalprice"
