"""Stored relations cut into buckets, of which each batch replaces only those it changes.

A bucket is a folder of rows whose key hashes to the same number.  A batch
writes the new content of its buckets to a folder of its own, and then commits
a list that names the folder of every bucket.  So a batch reads and writes in
proportion to what it changes, readers see whole batches only, and a batch that
was committed is not applied again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.streaming.batches import committed_attempts, write_batch_once

BUCKET = "_bucket"


class BucketedTable:
    """A relation of ``schema`` under ``path``, in ``buckets`` by ``key``; equal keys of two tables have the same bucket."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str], buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path, schema, list(key), buckets
        self._known: tuple[str, dict[int, str]] = ("", {})  # the list of folders read or written last

    def bucket(self, key: Sequence[str] | None = None) -> Column:
        """The bucket of a row by ``key`` columns, which must have the types of the table's key."""
        return F.pmod(F.xxhash64(*(key or self.key)), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, key: Sequence[str] | None = None) -> set[int]:
        """The buckets that ``rows`` belong to; at most as many numbers as there are buckets."""
        return {r[0] for r in rows.select(self.bucket(key)).distinct().collect()}

    def holds(self, batch: int) -> bool:
        return batch in committed_attempts(self.spark, f"{self.path}/batches")

    def _folders(self) -> dict[int, str]:
        batches = committed_attempts(self.spark, f"{self.path}/batches")
        if batches and self._known[0] != (newest := batches[max(batches)]):
            self._known = (newest, {r.bucket: r.folder for r in self.spark.read.parquet(newest).collect()})
        return self._known[1]

    def read(self, only: set[int] | None = None) -> DataFrame:
        """The present rows, or those of some buckets, without opening the files of others."""
        folders = [folder for bucket, folder in self._folders().items() if only is None or bucket in only]
        return self.spark.read.parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, only: set[int], batch: int) -> None:
        """Commit ``rows`` as the whole new content of the buckets ``only``; others keep theirs.

        Batch numbers rise.  Large buckets are written by several tasks.
        """
        folder = f"{self.path}/rows/{uuid.uuid4().hex}"
        rows.withColumn(BUCKET, self.bucket()).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        found = [f.getPath().getName() for f in hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop)]
        new = {int(name.split("=")[1]): f"{folder}/{name}" for name in found if name.startswith(f"{BUCKET}=")}
        folders = {bucket: place for bucket, place in self._folders().items() if bucket not in only} | new
        write_batch_once(self.spark.createDataFrame(list(folders.items()), "bucket int, folder string").coalesce(1), f"{self.path}/batches", batch)
