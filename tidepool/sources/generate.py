"""Bulk generation of TPC-H-shaped tables with ``spark.range`` and hash expressions.

Every value is a deterministic function of the row id and a seed
(``xxhash64``), so any task can produce any slice and a rerun gives the same
tables.  Values follow the shapes of TPC-H, not ``dbgen``'s exact values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Base row counts per scale factor 1.
BASE_ROWS = {"supplier": 10_000, "part": 200_000, "customer": 150_000, "orders": 1_500_000}
SEGMENTS = ["AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY"]
PRIORITIES = ["1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW"]
REGIONS = ["AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST"]
START_DATE = "1992-01-01"
DAYS = 2405


def _h(seed: int, *cols) -> Column:
    return F.abs(F.xxhash64(F.lit(seed), *cols))


def _pick(values: list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (h % len(values) + 1).cast("int"))


def _line_values(seed: int, okey: Column, line: Column) -> dict[str, Column]:
    """Quantity, extended price, discount and tax of line ``line`` of order ``okey``."""
    qty = (_h(seed, okey, line, F.lit(14)) % 50 + 1).cast("double")
    return {
        "qty": qty,
        "ext": qty * 1000,
        "disc": (_h(seed, okey, line, F.lit(17)) % 11) / 100,
        "tax": (_h(seed, okey, line, F.lit(18)) % 9) / 100,
    }


def generate_tpch(spark: SparkSession, scale_factor: float = 0.01, seed: int = 42) -> dict[str, DataFrame]:
    """Region, nation, supplier, part, customer, orders and lineitem at ``scale_factor``."""
    n = {k: max(1, int(v * scale_factor)) for k, v in BASE_ROWS.items()}
    region = spark.range(5).select(F.col("id").cast("int").alias("r_regionkey"),
                                   _pick(REGIONS, F.col("id")).alias("r_name"))
    nation = spark.range(25).select(F.col("id").cast("int").alias("n_nationkey"),
                                    F.concat(F.lit("NATION_"), F.col("id")).alias("n_name"),
                                    (F.col("id") % 5).cast("int").alias("n_regionkey"))
    supplier = spark.range(1, n["supplier"] + 1).select(
        F.col("id").alias("s_suppkey"), F.format_string("Supplier#%09d", "id").alias("s_name"),
        (_h(seed, "id", F.lit(1)) % 25).cast("int").alias("s_nationkey"),
        ((_h(seed, "id", F.lit(2)) % 1_100_000) / 100 - 999.99).alias("s_acctbal"))
    part = spark.range(1, n["part"] + 1).select(
        F.col("id").alias("p_partkey"), F.concat(F.lit("part "), F.col("id")).alias("p_name"),
        F.format_string("Brand#%d%d", _h(seed, "id", F.lit(3)) % 5 + 1, _h(seed, "id", F.lit(4)) % 5 + 1).alias("p_brand"),
        F.lit("STANDARD").alias("p_type"), (_h(seed, "id", F.lit(5)) % 50 + 1).cast("int").alias("p_size"),
        (900 + (F.col("id") % 1000) / 10).alias("p_retailprice"))
    customer = spark.range(1, n["customer"] + 1).select(
        F.col("id").alias("c_custkey"), F.format_string("Customer#%09d", "id").alias("c_name"),
        (_h(seed, "id", F.lit(6)) % 25).cast("int").alias("c_nationkey"),
        ((_h(seed, "id", F.lit(7)) % 1_100_000) / 100 - 999.99).alias("c_acctbal"),
        _pick(SEGMENTS, _h(seed, "id", F.lit(8))).alias("c_mktsegment"))
    lines_of = (_h(seed, "id", F.lit(13)) % 7 + 1).cast("int")

    def line_total(acc: Column, line: Column) -> Column:
        v = _line_values(seed, F.col("id"), line)
        return acc + v["ext"] * (1 + v["tax"]) * (1 - v["disc"])

    # Each line is a function of (order key, line number), so an order's total is
    # summed over its line numbers in the order row itself: no join with lineitem.
    orders = spark.range(1, n["orders"] + 1).select(
        F.col("id").alias("o_orderkey"),
        (_h(seed, "id", F.lit(9)) % n["customer"] + 1).alias("o_custkey"),
        _pick(["F", "O", "P"], _h(seed, "id", F.lit(10))).alias("o_orderstatus"),
        F.date_add(F.lit(START_DATE).cast("date"), (_h(seed, "id", F.lit(11)) % DAYS).cast("int")).cast("timestamp_ntz").alias("o_orderdate"),
        _pick(PRIORITIES, _h(seed, "id", F.lit(12))).alias("o_orderpriority"),
        F.aggregate(F.sequence(F.lit(1), lines_of), F.lit(0.0), line_total).alias("o_totalprice"),
        lines_of.alias("_lines"))
    lines = orders.select("o_orderkey", "o_orderdate", F.explode(F.sequence(F.lit(1), "_lines")).alias("l_linenumber"))
    orders = orders.drop("_lines")
    v = _line_values(seed, F.col("o_orderkey"), F.col("l_linenumber"))
    lineitem = lines.select(
        F.col("o_orderkey").alias("l_orderkey"),
        (_h(seed, "o_orderkey", "l_linenumber", F.lit(15)) % n["part"] + 1).alias("l_partkey"),
        (_h(seed, "o_orderkey", "l_linenumber", F.lit(16)) % n["supplier"] + 1).alias("l_suppkey"),
        F.col("l_linenumber").cast("int").alias("l_linenumber"), v["qty"].alias("l_quantity"),
        v["ext"].alias("l_extendedprice"), v["disc"].alias("l_discount"), v["tax"].alias("l_tax"),
        _pick(["A", "N", "R"], _h(seed, "o_orderkey", "l_linenumber", F.lit(19))).alias("l_returnflag"),
        _pick(["F", "O"], _h(seed, "o_orderkey", "l_linenumber", F.lit(20))).alias("l_linestatus"),
        F.date_add(F.col("o_orderdate").cast("date"), (_h(seed, "o_orderkey", "l_linenumber", F.lit(21)) % 121 + 1).cast("int"))
        .cast("timestamp_ntz").alias("l_shipdate"))
    return {"region": region, "nation": nation, "supplier": supplier, "part": part, "customer": customer,
            "orders": orders, "lineitem": lineitem}
