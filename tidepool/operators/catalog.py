"""Reports over catalog metadata tables: inventories, lineage and access.

Metadata tables are ordinary DataFrames (for example a fleet-wide export), so
joins are left to Catalyst and adaptive execution, which broadcasts a side
only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.privileges import PUBLIC, parse_acl_item


def dims_of(dims: DataFrame, kind: str, prefix: str, with_parent: bool = False, with_size: bool = False) -> DataFrame:
    """One kind of dimension row (schema, database, role, cluster, ...) with prefixed column names."""
    cols = [F.col("id").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name")]
    if with_parent:
        cols.append(F.col("parent_id").alias(f"{prefix}_parent_id"))
    if with_size:
        cols.append(F.col("size").alias(f"{prefix}_size"))
    return dims.where(F.col("kind") == kind).select(*cols).distinct()


def object_inventory(objects: DataFrame, dims: DataFrame, kind: str) -> DataFrame:
    """Objects of one type with schema, database and owner names (inner joins) and cluster,
    connection and comment (left joins); size falls back to the cluster's size."""
    o = objects.where(F.col("object_type") == kind)
    schemas = dims_of(dims, "schema", "schema", with_parent=True)
    dbs = dims_of(dims, "database", "database")
    roles = dims_of(dims, "role", "owner")
    clusters = dims_of(dims, "cluster", "cluster", with_size=True)
    conns = dims_of(dims, "connection", "connection")
    j = (
        o.join(schemas, o["schema_id"] == schemas["schema_id"], "inner")
        .join(dbs, F.col("schema_parent_id") == F.col("database_id"), "inner")
        .join(roles, o["owner_id"] == roles["owner_id"], "inner")
        .join(clusters, o["cluster_id"] == clusters["cluster_id"], "left")
        .join(conns, o["connection_id"] == conns["connection_id"], "left")
    )
    return j.select(
        o["id"], o["name"], "schema_name", "database_name", "owner_name", "cluster_name", "connection_name",
        F.coalesce(o["size"], F.col("cluster_size")).alias("size"), o["comment"], o["owner_id"],
    )


def index_inventory(objects: DataFrame, columns: DataFrame, dims: DataFrame) -> DataFrame:
    """Every index with what an audit of it asks for: the relation it serves, the columns it covers and where it runs.

    ``key_columns`` are the names at the index's positions, in index order.
    An index whose relation or cluster is gone is still listed, with nulls.
    """
    indexes = objects.where(F.col("object_type") == "index")
    keys = (
        indexes.select("id", "on_id", F.posexplode("index_positions").alias("place", "position"))
        .join(columns.select(F.col("object_id").alias("on_id"), "position", F.col("name").alias("column")), ["on_id", "position"])
        .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "column")))["column"].alias("key_columns"))
    )
    relations = objects.select(F.col("id").alias("on_id"), F.col("name").alias("relation"), F.col("object_type").alias("relation_type"))
    clusters = dims.where(F.col("kind") == "cluster").select(F.col("id").alias("cluster_id"), F.col("name").alias("cluster"))
    listed = indexes.select("id", "name", "on_id", "cluster_id", "created_at")
    listed = listed.join(relations, "on_id", "left").join(keys, "id", "left").join(clusters, "cluster_id", "left")
    return listed.select("id", "name", "relation", "relation_type", "key_columns", "cluster", "created_at")


def filter_by(df: DataFrame, equals: dict | None = None, like: dict | None = None, isin: dict | None = None) -> DataFrame:
    """AND of equalities that skip empty values, plus ``LIKE`` patterns and ``IN`` lists."""
    cond: Column | None = None

    def add(c):
        nonlocal cond
        cond = c if cond is None else cond & c

    for col, value in (equals or {}).items():
        if value not in (None, ""):
            add(F.col(col) == F.lit(value))
    for col, pattern in (like or {}).items():
        add(F.col(col).like(pattern))
    for col, values in (isin or {}).items():
        add(F.col(col).isin(list(values)))
    return df.where(cond) if cond is not None else df


def upstream_tables(objects: DataFrame) -> DataFrame:
    """Each source's upstream name: the Kafka topic, else ``schema.table`` when both are set."""
    s = objects.where(F.col("object_type") == "source")
    name = F.coalesce(
        F.col("upstream_topic"),
        F.when(F.col("upstream_schema").isNotNull() & F.col("upstream_table").isNotNull(),
               F.concat_ws(".", "upstream_schema", "upstream_table")),
    )
    return s.select("id", "name", "source_type", name.alias("upstream_name"))


def column_dictionary(columns: DataFrame, objects: DataFrame) -> DataFrame:
    """Columns of catalog objects with types, nullability, defaults and comments, in column order."""
    o = objects.select(F.col("id").alias("object_id"), F.col("name").alias("object_name"))
    return (
        columns.join(o, "object_id", "inner")
        .select("object_id", "object_name", "position", F.col("name").alias("column_name"), "type", "nullable",
                "default_expr", "comment")
        .orderBy("object_id", "position")
    )


def index_coverage(columns: DataFrame, objects: DataFrame) -> DataFrame:
    """Relation columns covered by an index (one row per column and index), in table order."""
    idx = objects.where(F.col("object_type") == "index").select(
        F.col("id").alias("index_id"), F.col("name").alias("index_name"), F.col("on_id").alias("object_id"),
        F.explode(F.array_distinct("index_positions")).alias("position"),
    )
    cols = columns.select("object_id", "position", F.col("name").alias("column_name"))
    return (
        cols.join(idx, ["object_id", "position"], "inner")
        .select("object_id", "position", "column_name", "index_id", "index_name")
        .orderBy("object_id", "position", "index_id")
    )


def subsources(objects: DataFrame, edges: DataFrame) -> DataFrame:
    """Each source's distinct children (sources or tables that reference it) with upstream names."""
    src = objects.where(F.col("object_type") == "source").select(
        F.col("id").alias("source_id"), F.col("name").alias("source_name"))
    child = objects.where(F.col("object_type").isin("source", "table")).select(
        F.col("id").alias("child_id"), F.col("name").alias("child_name"), F.col("object_type").alias("child_type"),
        "upstream_schema", "upstream_table")
    e = edges.select(F.col("object_id").alias("child_id"), F.col("referenced_object_id").alias("source_id")).distinct()
    return e.join(src, "source_id").join(child, "child_id").select(
        "source_id", "source_name", "child_id", "child_name", "child_type", "upstream_schema", "upstream_table")


def source_references(objects: DataFrame, columns: DataFrame) -> DataFrame:
    """Upstream tables that database sources offer, with their column names in position order.

    Column lists are gathered per object; their length is the object's column
    count, which a relation bounds.
    """
    s = objects.where(
        (F.col("object_type") == "source") & F.col("upstream_schema").isNotNull() & F.col("upstream_table").isNotNull()
    ).select(F.col("id").alias("source_id"), F.col("name").alias("source_name"),
             F.col("upstream_schema").alias("namespace"), F.col("upstream_table").alias("table_name"))
    names = columns.join(s.select(F.col("source_id").alias("object_id")), "object_id", "left_semi").groupBy("object_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "name"))), lambda x: x["name"]).alias("columns"))
    j = s.join(names, s["source_id"] == names["object_id"], "left")
    return j.select("source_id", "source_name", "namespace", "table_name",
                    F.coalesce(F.col("columns"), F.array().cast("array<string>")).alias("columns"))


def default_grants(defaults: DataFrame, dims: DataFrame) -> DataFrame:
    """Default privilege rules with grantee and target role names, one row per privilege letter."""
    from tidepool.functions.privileges import letter_map, letters

    roles = dims.where(F.col("kind") == "role").select("id", "name").distinct()
    g, t = roles.alias("g"), roles.alias("t")
    d = defaults.alias("d")
    j = (d.join(g, F.col("d.grantee_id") == F.col("g.id"), "left")
         .join(t, F.col("d.role_id") == F.col("t.id"), "left"))
    rows = j.select(
        F.col("d.object_type").alias("object_type"), F.col("d.grantee_id").alias("grantee_id"),
        F.when(F.col("d.grantee_id") == "p", F.lit(PUBLIC)).otherwise(F.col("g.name")).alias("grantee_name"),
        F.col("t.name").alias("target_role_name"),
        F.col("d.database_id").alias("database_id"), F.col("d.schema_id").alias("schema_id"),
        F.explode(letters(F.col("d.privileges"))).alias("_letter"),
    )
    return rows.withColumn("privilege", F.try_element_at(letter_map(), F.col("_letter"))).drop("_letter")


def acl_by_grantee(objects: DataFrame) -> DataFrame:
    """Each object's access list as privilege names per grantee; the last item for a grantee wins."""
    items = objects.select(F.col("id").alias("object_id"), F.posexplode("privileges").alias("_pos", "_item"))
    parsed = items.select("object_id", "_pos", parse_acl_item(F.col("_item")).alias("_p"))
    return (
        parsed.groupBy("object_id", F.col("_p.grantee").alias("grantee"))
        .agg(F.max_by("_p", "_pos").alias("_w"))
        .select("object_id", "grantee", "_w.grantor", "_w.privileges", "_w.error")
    )


def grant_drift(declared: DataFrame, objects: DataFrame) -> DataFrame:
    """Declared grants that actual access lists do not hold, flagging objects absent from the catalog."""
    held = acl_by_grantee(objects).select(
        "object_id", F.col("grantee").alias("grantee_id"), F.explode("privileges").alias("privilege"))
    d = declared.select("grantee_id", "object_id", "privilege").distinct()
    missing = d.join(held, ["grantee_id", "object_id", "privilege"], "left_anti")
    ids = objects.select(F.col("id").alias("object_id")).distinct().withColumn("_present", F.lit(True))
    return missing.join(ids, "object_id", "left").select(
        "grantee_id", "object_id", "privilege", F.col("_present").isNull().alias("object_missing"))


def nest_children(parents: DataFrame, children: DataFrame, on: str, fields: Sequence[Column], sort_key: str) -> DataFrame:
    """Nest child rows as a JSON array per parent (sorted by ``sort_key``); ``[]`` without children.

    Each parent's list is gathered in one group; its size is that parent's
    child count (configuration-sized for policy rules).
    """
    nested = children.groupBy(on).agg(
        F.to_json(F.transform(F.sort_array(F.collect_list(F.struct(F.col(sort_key).alias("_k"), F.struct(*fields).alias("_v")))),
                              lambda x: x["_v"])).alias("_json"))
    return parents.join(nested, on, "left").withColumn("_json", F.coalesce(F.col("_json"), F.lit("[]")))


def dependencies(edges: DataFrame, objects: DataFrame) -> DataFrame:
    """One-hop lineage both ways: what each object uses and what uses it, with names and types."""
    e = edges.select("object_id", "referenced_object_id").distinct()
    # Each distinct edge yields one row per direction, in one pass; the
    # direction tells the two apart, so no second de-duplication is needed.
    both = e.select(F.inline(F.array(
        F.struct(F.col("object_id").alias("object_id"), F.col("referenced_object_id").alias("related_id"),
                 F.lit("uses").alias("direction")),
        F.struct(F.col("referenced_object_id").alias("object_id"), F.col("object_id").alias("related_id"),
                 F.lit("used_by").alias("direction")),
    )))
    o = objects.select(F.col("id").alias("related_id"), F.col("name").alias("related_name"),
                       F.col("object_type").alias("related_type"))
    return both.join(o, "related_id", "left").select(
        "object_id", "related_id", "direction", "related_name", "related_type")


def objects_per_owner(objects: DataFrame, dims: DataFrame) -> DataFrame:
    """Object counts per owner and type, with the owner's role name (aggregated before the join)."""
    counts = objects.groupBy("owner_id", "object_type").agg(F.count(F.lit(1)).alias("objects"))
    roles = dims.where(F.col("kind") == "role").select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name")).distinct()
    return counts.join(roles, "owner_id", "left").select("owner_id", "object_type", "owner_name", "objects")


def column_drift(columns: DataFrame, objects: DataFrame, dims: DataFrame, main: str, staging: str) -> DataFrame:
    """Columns whose sets of definitions differ between the databases ``main`` and ``staging``.

    A definition is the type, and whether nulls are refused.  Columns correspond
    by the names of their schema, relation and column; if several relations of a
    database share their names, the definitions of all of them count.  A column
    that a database lacks has no definitions there.
    """
    databases = dims_of(dims, "database", "database").where(F.col("database_name").isin(main, staging))
    schemas = dims_of(dims, "schema", "schema", with_parent=True).join(databases, F.col("schema_parent_id") == F.col("database_id"))
    relations = objects.select(F.col("id").alias("object_id"), F.col("name").alias("relation_name"), "schema_id").join(schemas, "schema_id")
    placed = columns.select("object_id", F.col("name").alias("column_name"), F.concat("type", F.when(F.col("nullable"), "").otherwise(" not null")).alias("definition"))

    def definitions(database: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("database_name") == database, F.col("definition"))))

    both = placed.join(relations, "object_id").groupBy("schema_name", "relation_name", "column_name").agg(
        definitions(main).alias("main_definitions"), definitions(staging).alias("staging_definitions"))
    return both.where("main_definitions <> staging_definitions")
