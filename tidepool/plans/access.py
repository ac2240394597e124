"""Audit jobs over roles, privileges and the places objects live in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.privileges import PUBLIC, parse_acl_item, privilege_names
from tidepool.operators.graph import transitive_closure
from tidepool.session import read_table

#: Object type to the privileges it can have; types not listed have none.
ALLOWED = {
    "table": ["SELECT", "INSERT", "UPDATE", "DELETE"],
    "view": ["SELECT"], "materialized-view": ["SELECT"], "source": ["SELECT"],
    "type": ["USAGE"], "secret": ["USAGE"], "connection": ["USAGE"],
    "database": ["USAGE", "CREATE"], "schema": ["USAGE", "CREATE"], "cluster": ["USAGE", "CREATE"],
}


def held_privileges(objects: DataFrame) -> DataFrame:
    """Rows (object_id, object_type, grantee, privilege) of the access lists; a grantee's last well-formed item counts."""
    items = objects.select("id", "object_type", F.posexplode("privileges").alias("place", "item")).where("item like '%=%/%'")
    last = items.groupBy("id", "object_type", F.substring_index("item", "=", 1).alias("grantee")).agg(F.max_by("item", "place").alias("item"))
    parsed = parse_acl_item(F.col("item"))
    return last.select(F.col("id").alias("object_id"), "object_type", parsed["grantee"].alias("grantee"), F.explode(parsed["privileges"]).alias("privilege"))


def effective_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which roles can use which objects: by their own grants, by PUBLIC's, or through memberships at any depth.

    ``steps`` is the fewest memberships between a role and one that was
    granted the privilege itself.
    """
    roles = read_table(spark, base_dir, "catalog_dims").where("kind = 'role' and id <> 'p'").select(F.col("id").alias("role_id"), F.col("name").alias("role_name")).distinct()
    members = read_table(spark, base_dir, "role_members").select(F.col("member").alias("object_id"), F.col("role_id").alias("referenced_object_id"))
    above = transitive_closure(members).select(F.col("object_id").alias("role_id"), F.col("ancestor_id").alias("grantee"), F.col("depth").alias("steps"))
    own = roles.select("role_id", F.explode(F.array("role_id", F.lit(PUBLIC))).alias("grantee"), F.lit(0).alias("steps"))
    held = held_privileges(read_table(spark, base_dir, "catalog_objects")).drop("object_type")
    reached = own.unionByName(above).join(held, "grantee").groupBy("role_id", "object_id", "privilege").agg(F.min("steps").alias("steps"))
    return reached.join(roles, "role_id").select("role_id", "role_name", "object_id", "privilege", "steps")


def _allowed(object_type: Column, privilege: Column) -> Column:
    table = F.create_map(*[x for k, v in ALLOWED.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    return F.coalesce(F.array_contains(F.try_element_at(table, object_type), privilege), F.lit(False))


def invalid_privileges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual, declared and default grants of privileges that the object's type cannot have."""
    objects = read_table(spark, base_dir, "catalog_objects")
    actual = held_privileges(objects).withColumn("origin", F.lit("actual"))
    types = objects.select(F.col("id").alias("object_id"), F.col("object_type").alias("known_type"))
    declared = read_table(spark, base_dir, "declared_grants").join(types, "object_id", "left").select(
        F.lit("declared").alias("origin"), F.coalesce("known_type", "object_type").alias("object_type"), "object_id", F.col("grantee_id").alias("grantee"), "privilege")
    default = read_table(spark, base_dir, "default_privileges").select(
        F.lit("default").alias("origin"), "object_type", F.lit(None).cast("string").alias("object_id"), F.col("grantee_id").alias("grantee"),
        F.explode(privilege_names(F.col("privileges"))).alias("privilege"))
    grants = actual.unionByName(declared).unionByName(default).where(~_allowed(F.col("object_type"), F.col("privilege")))
    grantee = F.when(F.col("grantee").isin("", "p"), PUBLIC).otherwise(F.col("grantee"))
    return grants.select("origin", "object_type", "object_id", grantee.alias("grantee"), "privilege").distinct()


def environment_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Databases, schemas, roles, clusters and connections with where they belong and how many objects use them.

    Schemas and connections whose parents are unknown are left out.
    """
    dims = read_table(spark, base_dir, "catalog_dims").where("kind in ('database', 'schema', 'role', 'cluster', 'connection') and not (kind = 'role' and id = 'p')")
    databases = dims.where("kind = 'database'").select(F.col("id").alias("database_id"), F.col("name").alias("database_name"))
    schemas = dims.where("kind = 'schema'").select(F.col("id").alias("schema_id"), F.col("name").alias("schema_name"), F.col("parent_id").alias("database_id")).join(databases, "database_id")
    uses = read_table(spark, base_dir, "catalog_objects").join(schemas.select("schema_id", "database_id"), "schema_id", "left").select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
        for kind, column in (("database", "database_id"), ("schema", "schema_id"), ("role", "owner_id"), ("cluster", "cluster_id"), ("connection", "connection_id"))
    ])).alias("use")).groupBy("use.kind", "use.id").agg(F.count("*").alias("objects"))
    home = F.when(F.col("kind") == "schema", F.col("id")).when(F.col("kind") == "connection", F.col("parent_id"))
    placed = dims.withColumn("schema_id", home).join(schemas, "schema_id", "left").where("kind not in ('schema', 'connection') or database_id is not null")
    return placed.join(uses, ["kind", "id"], "left").select(
        "kind", "id", "name", F.when(F.col("kind") == "connection", F.col("schema_name")).alias("schema_name"), "database_name",
        F.when(F.col("kind") == "cluster", F.col("size")).alias("size"), F.coalesce("objects", F.lit(0)).alias("objects"))


def default_grant_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Privileges that default rules would give on existing objects if they were created now, but that are not held.

    A rule counts for objects of its type whose owner it names, or of any owner
    for PUBLIC's id, and only in the database and schema it names, if any.
    Privileges held through PUBLIC or a membership do not fill a gap.
    """
    schemas = read_table(spark, base_dir, "catalog_dims").where("kind = 'schema'").select(F.col("id").alias("schema_id"), F.col("parent_id").alias("database_id")).distinct()
    objects = read_table(spark, base_dir, "catalog_objects")
    owned = objects.join(schemas, "schema_id", "left").select(
        F.col("id").alias("object_id"), "object_type", "schema_id", "database_id", F.explode(F.array("owner_id", F.lit("p"))).alias("role_id"))
    rules = read_table(spark, base_dir, "default_privileges").select(
        "object_type", "role_id", F.col("database_id").alias("in_database"), F.col("schema_id").alias("in_schema"),
        F.when(F.col("grantee_id") == "p", PUBLIC).otherwise(F.col("grantee_id")).alias("grantee"), F.explode(privilege_names(F.col("privileges"))).alias("privilege"))
    due = owned.join(rules, ["object_type", "role_id"]).where(
        "(in_database is null or in_database = database_id) and (in_schema is null or in_schema = schema_id)")
    due = due.select("object_id", "grantee", "privilege", "object_type").distinct()
    return due.join(held_privileges(objects), ["object_id", "grantee", "privilege"], "left_anti")
