"""Named and stored query results.

``view`` names a query for later queries in the session.  ``stored_view``
stores a query's result as numbered versions under a folder and returns the
changes from the previous version, which sinks and maintained views consume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.changes import changes_between
from tidepool.operators.sinks import assert_unique_key
from tidepool.operators.stored import BUCKET
from tidepool.operators.tables import assert_not_null
from tidepool.streaming.batches import committed_attempts, write_batch_once

VIEW_BUCKETS = 512  # of a stored view; the most numbers a comparison lists


def view(spark: SparkSession, name: str, statement: str | DataFrame) -> DataFrame:
    """Save a Spark SQL statement (or a DataFrame) under ``name`` for later queries; returns it.

    Nothing runs until the view is queried; Catalyst plans each use with the
    rest of the query that reads it.
    """
    df = spark.sql(statement) if isinstance(statement, str) else statement
    df.createOrReplaceTempView(name)
    return spark.table(name)


def store_version(df: DataFrame, target: str) -> int:
    """Write ``df`` as the next version of a stored state under ``target``; return the version.

    The replacement is atomic for readers: a version counts only once its
    write has committed (``_SUCCESS``), and ``read_current`` takes the newest
    committed version, so a reader sees the old state or the new one, never
    a partial write.  Earlier versions stay readable by number.
    """
    spark = df.sparkSession
    before = committed_attempts(spark, target)
    version = max(before) + 1 if before else 0
    write_batch_once(df, target, version)
    return version


def publish(df: DataFrame, target: str, not_null: Sequence[str] = (), key: Sequence[str] = (), key_enforced: bool = True) -> int:
    """``store_version``, after checks: fails and writes nothing if a column of ``not_null`` holds a null or ``key`` is not unique."""
    if not_null:
        assert_not_null(df, not_null)
    if key:
        assert_unique_key(df, key, key_enforced)
    return store_version(df, target)


def read_current(spark: SparkSession, target: str, version: int | None = None) -> DataFrame:
    """The newest committed version of a stored state (or the given version)."""
    versions = committed_attempts(spark, target)
    if not versions:
        raise FileNotFoundError(f"no committed version under {target}")
    return spark.read.parquet(versions[max(versions) if version is None else version]).drop(BUCKET)


def bucket_digests(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per bucket: the number of rows and two sums of row hashes, which tell its content whatever the order of the rows."""
    sums = [F.sum(F.xxhash64(F.lit(salt), *columns).cast("decimal(38,0)")).alias(f"sum_{salt}") for salt in (1, 2)]
    return rows.groupBy(BUCKET).agg(F.count("*").alias("n"), *sums)


def stored_view(query: DataFrame, target: str) -> DataFrame:
    """Store the query's current result as the next version under ``target``; return its changes.

    Versions are repeat-safe batch folders (``batch_id`` 0, 1, ...).  The
    changes (``_batch`` = the new version, ``_diff`` = +1 or -1 per row copy)
    compare the version just written with the previous one, so the query is
    computed once.  Rows are stored in order of the bucket of their hash, and a
    digest of every bucket beside them.  Only buckets whose digests differ are
    compared: the scans skip the others, so a large result that changes little
    is not shuffled again to find the changes.
    """
    spark, columns = query.sparkSession, query.columns
    before = committed_attempts(spark, target)
    placed = query.withColumn(BUCKET, F.pmod(F.xxhash64(*columns), F.lit(VIEW_BUCKETS)).cast("int"))
    version = store_version(placed.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET), target)
    new = spark.read.parquet(committed_attempts(spark, target)[version])
    write_batch_once(bucket_digests(new, columns), f"{target}/digests", version)
    if not before:
        return changes_between(new.select(*columns).limit(0), new.select(*columns), batch=version)
    old, digests = spark.read.parquet(before[version - 1]), committed_attempts(spark, f"{target}/digests")
    if version - 1 in digests:  # other versions were stored without buckets
        both = spark.read.parquet(digests[version - 1], digests[version])
        differ = [r[0] for r in both.groupBy(*both.columns).count().where("count = 1").select(BUCKET).distinct().collect()]
        old, new = (rows.where(F.col(BUCKET).isin(differ)) for rows in (old, new))
    return changes_between(old.select(*columns), new.select(*columns), batch=version)
