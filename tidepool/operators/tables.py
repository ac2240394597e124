"""Declared tables: fitting rows to declared types, nested casts, not-null checks and keyed layouts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.decode import json_variant
from tidepool.session import written_copy


@dataclass(frozen=True)
class ColumnSpec:
    """A declared column: name, Spark type, not-null rule and an optional SQL default."""

    name: str
    type: str
    not_null: bool = False
    default: str | None = None
    source: str | None = None

    @property
    def path(self) -> str:
        return "$['" + (self.source or self.name).replace("'", "\\'") + "']"


def conform_json(df: DataFrame, image: str | Column, columns: Sequence[ColumnSpec], reject: str = "reject_reason") -> DataFrame:
    """Fit JSON row images to declared columns, marking rejects instead of failing.

    A field that is absent takes the column default (null without one); an
    explicit JSON null stays null; a value that does not convert becomes null
    and rejects the row; a not-null column holding null rejects it too.
    ``reject`` names the first failing column in declared order, or is null.
    """
    v = json_variant(F.col(image) if isinstance(image, str) else image)
    values, reasons = [], []
    for c in columns:
        raw = F.try_variant_get(v, c.path, "variant")
        present = raw.isNotNull()
        explicit_null = present & F.is_variant_null(raw)
        converted = F.try_variant_get(v, c.path, c.type)
        default = F.expr(c.default).cast(c.type) if c.default is not None else F.lit(None).cast(c.type)
        value = F.when(~present, default).otherwise(converted)
        failed = present & ~explicit_null & converted.isNull()
        bad = failed | value.isNull() if c.not_null else failed
        values.append(value.alias(c.name))
        reasons.append(F.when(bad, F.lit(c.name)))
    return df.select("*", *values, F.coalesce(*reasons).alias(reject)) if reasons else df


def conform_table(df: DataFrame, columns: Sequence[ColumnSpec], reject: str = "reject_reason") -> DataFrame:
    """Fit typed rows to declared columns: ``try_cast``, defaults for missing columns, not-null rules."""
    values, reasons = [], []
    for c in columns:
        if c.name in df.columns:
            src = F.col(c.name)
            converted = src.try_cast(c.type)
            failed = src.isNotNull() & converted.isNull()
            value = converted
        else:
            value = F.expr(c.default).cast(c.type) if c.default is not None else F.lit(None).cast(c.type)
            failed = F.lit(False)
        bad = failed | value.isNull() if c.not_null else failed
        values.append(value.alias(c.name))
        reasons.append(F.when(bad, F.lit(c.name)))
    return df.select(*values, F.coalesce(*reasons).alias(reject))


def exclude_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop upstream columns a replica should not carry (for example long text); unknown names are ignored.

    Dropped before any shuffle, so the Parquet scan and the exchanges never
    carry them.
    """
    return df.drop(*columns)


def text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read the listed columns as plain text: scalars cast to string, nested values as JSON text."""
    def as_text(name: str):
        t = df.schema[name].dataType
        if isinstance(t, (T.StructType, T.ArrayType, T.MapType)):
            return F.to_json(F.col(name))
        if isinstance(t, T.VariantType):
            return F.when(~F.is_variant_null(F.col(name)), F.to_json(F.col(name)))
        return F.col(name).cast("string")

    return df.withColumns({name: as_text(name) for name in columns})


def conform_nested(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to row, list and map types at any depth (``{column: ddl_type}``); failures give null."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per listed column with its count of nulls, computed in a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls")) for c in columns])
    return counts.select(F.inline(pairs))


def not_null_violations(df: DataFrame, columns: Sequence[str], identity: Sequence[str]) -> DataFrame:
    """One row per (row, column) where a column declared not null holds a null.

    Output: ``column_name`` and the row's ``identity`` columns.  A single
    narrow pass (each row emits the names of its null columns); no shuffle.
    """
    nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return df.select(F.explode(nulls).alias("column_name"), *identity)


class NotNullViolation(ValueError):
    pass


def assert_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df`` for publishing, or fail when an asserted not-null column holds a null.

    The check is its own aggregate job run before publishing (a check inside a
    projection would be pruned by a later ``count``).
    """
    bad = [r["column_name"] for r in null_counts(df, columns).where(F.col("nulls") > 0).collect()]
    if bad:
        raise NotNullViolation(f"null values in not-null columns: {bad}")
    return df


def default_index_keys(df: DataFrame) -> list[str]:
    """The default index key: every column whose type can be grouped (not maps or variants)."""
    def groupable(t: T.DataType) -> bool:
        if isinstance(t, (T.MapType, T.VariantType)):
            return False
        if isinstance(t, T.ArrayType):
            return groupable(t.elementType)
        if isinstance(t, T.StructType):
            return all(groupable(f.dataType) for f in t.fields)
        return True

    return [f.name for f in df.schema.fields if groupable(f.dataType)]


def write_index(df: DataFrame, keys: Sequence[str], path: str, buckets: int = 64, files: int | None = None) -> None:
    """Durable keyed layout: one folder per hash bucket of the key, files sorted by the key.

    Rows are range-partitioned on (bucket, key, row hash) into ``files``
    tasks (default: the shuffle partition count).  The row hash lets a hot
    key spread over several files, so no task holds more than its share, and
    a bucket's rows need not fit one task.  Each file is sorted by key: a
    lookup reads only its bucket's folder and, through Parquet min/max
    statistics, only the row groups that can hold the key.  ``path`` must not
    exist yet: an index is written once, never over another.
    """
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    b = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    tiebreak = F.xxhash64(*default_index_keys(df))
    (df.withColumn("_bucket", b)
     .repartitionByRange(n, "_bucket", *keys, tiebreak)
     .sortWithinPartitions("_bucket", *keys)
     .write.mode("errorifexists").partitionBy("_bucket").parquet(path))


def read_index(spark, path: str) -> DataFrame:
    """A relation written by ``write_index``, without its bucket column."""
    return spark.read.parquet(path).drop("_bucket")


def store_index(df: DataFrame, keys: Sequence[str], name: str, path: str, buckets: int | None = None) -> DataFrame:
    """Keep a relation as the table ``name`` under a new ``path``, bucketed and sorted by ``keys``.

    Joins and groupings on the keys read the table where it lies, without a
    shuffle; ``join_index`` joins rows to it.  ``buckets`` defaults to the
    session's shuffle partitions.
    """
    spark, keys = df.sparkSession, list(keys)
    n = min(100_000, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))  # Spark's own limit
    df.repartition(n, *keys).write.bucketBy(n, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    return spark.table(name)


def join_index(rows: DataFrame, indexed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join of ``rows`` with a stored index that has one row per key; the index is not shuffled.

    Keys that hold over a thousandth of all rows, fewer than a thousand, get
    their index rows by broadcast, so that their own rows stay spread over
    tasks.  ``rows`` is read three times and should be a written table.
    """
    keys = list(keys)
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    frequent = F.broadcast(written_copy(counts.where(F.col("_n") * 1000 > F.lit(rows.count())).select(*keys), "frequent_keys"))
    rest = rows.join(frequent, keys, "left_anti").join(indexed.hint("merge"), keys)
    return rows.join(F.broadcast(indexed.join(frequent, keys, "left_semi")), keys).unionByName(rest)


def lookup(indexed: DataFrame, **values) -> DataFrame:
    """Rows of an indexed relation with the given key values (null matches null)."""
    cond = None
    for k, val in values.items():
        e = F.col(k).eqNullSafe(F.lit(val))
        cond = e if cond is None else cond & e
    return indexed.where(cond) if cond is not None else indexed
