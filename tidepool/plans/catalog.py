"""Audit jobs over a catalog export: objects, dimensions, columns, edges and grants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import catalog as cat
from tidepool.operators import graph, sinks, tables
from tidepool.operators.views import publish
from tidepool.session import scratch_dir, table_path


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def object_inventory(spark: SparkSession, base_dir: str, kind: str = "source") -> DataFrame:
    """Objects of one type with their schema, database, owner, cluster, connection and comment."""
    inv = cat.object_inventory(_t(spark, base_dir, "catalog_objects"), _t(spark, base_dir, "catalog_dims"), kind)
    return inv.drop("owner_id")


def index_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indexes on sources, views and materialized views, with the indexed object's name, schema and database."""
    return cat.index_inventory(_t(spark, base_dir, "catalog_objects"), _t(spark, base_dir, "object_columns"), _t(spark, base_dir, "catalog_dims"))


def filter_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sources in database 'analytics' named like '%_src%' and owned by roles u1..u30."""
    inv = cat.object_inventory(_t(spark, base_dir, "catalog_objects"), _t(spark, base_dir, "catalog_dims"), "source")
    out = cat.filter_by(
        inv,
        equals={"database_name": "analytics", "schema_name": ""},
        like={"name": "%_src%"},
        isin={"owner_id": [f"u{i}" for i in range(1, 31)]},
    )
    return out.select("id", "name", "schema_name", "database_name", "owner_id")


def upstream_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each source's upstream name."""
    return cat.upstream_tables(_t(spark, base_dir, "catalog_objects"))


def column_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of every catalog relation, in column order."""
    return cat.column_dictionary(_t(spark, base_dir, "object_columns"), _t(spark, base_dir, "catalog_objects"))


def index_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns covered by indexes, in table order."""
    return cat.index_coverage(_t(spark, base_dir, "object_columns"), _t(spark, base_dir, "catalog_objects"))


def subsources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each source's child sources and tables with their upstream names."""
    return cat.subsources(_t(spark, base_dir, "catalog_objects"), _t(spark, base_dir, "object_edges"))


def source_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upstream tables each database source offers, with column name lists."""
    return cat.source_references(_t(spark, base_dir, "catalog_objects"), _t(spark, base_dir, "object_columns"))


def default_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default privilege rules resolved to role names, one row per privilege."""
    return cat.default_grants(_t(spark, base_dir, "default_privileges"), _t(spark, base_dir, "catalog_dims"))


def acl_by_grantee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access lists expanded to privilege names per grantee."""
    return cat.acl_by_grantee(_t(spark, base_dir, "catalog_objects"))


def grant_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared grants missing from the actual access lists."""
    return cat.grant_drift(_t(spark, base_dir, "declared_grants"), _t(spark, base_dir, "catalog_objects"))


def network_policy_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each network policy with its rules as a JSON array sorted by rule name."""
    dims = _t(spark, base_dir, "catalog_dims")
    policies = dims.where(F.col("kind") == "network_policy").select(
        F.col("id").alias("policy_id"), F.col("name").alias("policy_name")).distinct()
    rules = _t(spark, base_dir, "network_rules")
    fields = [F.col("rule_name").alias("name"), "action", "direction", "address"]
    nested = cat.nest_children(policies, rules, "policy_id", fields, "rule_name")
    return nested.select("policy_id", "policy_name", F.col("_json").alias("rules"))


def dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hop lineage in both directions for every object."""
    return cat.dependencies(_t(spark, base_dir, "object_edges"), _t(spark, base_dir, "catalog_objects"))


def lineage_transitive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every object's full upstream lineage with the shortest depth."""
    return graph.transitive_closure(_t(spark, base_dir, "object_edges"), ignore_self=True)


def drop_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per object: how many objects depend on it directly and transitively."""
    edges = _t(spark, base_dir, "object_edges")
    direct = graph.distinct_edges(edges, ignore_self=False).groupBy(F.col("referenced_object_id").alias("id")).agg(
        F.count(F.lit(1)).alias("direct"))
    closure = graph.transitive_closure(edges, ignore_self=False)
    total = closure.groupBy(F.col("ancestor_id").alias("id")).agg(F.count(F.lit(1)).alias("total"))
    objs = _t(spark, base_dir, "catalog_objects").select("id", "object_type")
    return objs.join(direct, "id", "left").join(total, "id", "left").select(
        "id", "object_type",
        F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
    )


def cluster_outage_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster: the sinks that stop getting data from a source while it is down, as every chain between them needs it."""
    objects = _t(spark, base_dir, "catalog_objects")
    sinks_, sources = (objects.where(F.col("object_type") == kind).select("id") for kind in ("sink", "source"))
    needed = graph.labels_on_every_path(sinks_, sources, _t(spark, base_dir, "object_edges"), objects.select("id", F.col("cluster_id").alias("label")))
    clusters = cat.dims_of(_t(spark, base_dir, "catalog_dims"), "cluster", "cluster")
    return needed.withColumnRenamed("label", "cluster_id").join(clusters, "cluster_id", "left").select(
        "cluster_id", "cluster_name", F.col("object_id").alias("sink_id"), F.col("ancestor_id").alias("source_id"))


def database_drift(spark: SparkSession, base_dir: str, main: str = "main", staging: str = "staging") -> DataFrame:
    """Columns whose definitions differ between two databases, with the definitions each of them has."""
    return cat.column_drift(_t(spark, base_dir, "object_columns"), _t(spark, base_dir, "catalog_objects"), _t(spark, base_dir, "catalog_dims"), main, staging)


def objects_per_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object counts per owner role and object type."""
    return cat.objects_per_owner(_t(spark, base_dir, "catalog_objects"), _t(spark, base_dir, "catalog_dims"))


def assert_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the catalog objects unless an asserted column holds nulls; returns the null counts of those columns."""
    objects, asserted = _t(spark, base_dir, "catalog_objects"), ["id", "owner_id", "cluster_id", "comment"]
    try:
        publish(objects, scratch_dir(spark, "catalog_objects"), not_null=asserted)
    except tables.NotNullViolation:
        pass  # nothing was written; the counts say why
    return tables.null_counts(objects, asserted)


def keyed_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog objects stored in buckets, sorted by (schema_id, name), for lookups and joins that do not move them."""
    objects, path = _t(spark, base_dir, "catalog_objects").select("id", "schema_id", "name", "object_type"), scratch_dir(spark, "objects_by_name")
    return tables.store_index(objects, ["schema_id", "name"], f"objects_by_name_{path.rsplit('/', 1)[-1]}", f"{path}/index")


def sink_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the columns unless their key (object_id, name) repeats; returns the values held by more than one row."""
    columns, key = _t(spark, base_dir, "object_columns"), ["object_id", "name"]
    try:
        publish(columns, scratch_dir(spark, "object_columns"), key=key)
    except sinks.KeyViolation:
        pass  # nothing was written; the violations say why
    return sinks.key_violations(columns, key)
