"""Exact copies of texts, found through a persistent index of digests.

The index is a table with one row per distinct text, bucketed and sorted by
the text's digest.  New documents are reduced to one row per text, meet the
index in a sort-merge anti-join that does not move the index, and what it does
not know yet is appended.  The document that brought a text into the index
stays; every later copy is dropped.  Texts are equal when they are the same
after lower-casing A-Z; a null text counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.texts import SLICE, ddl, join_groups, record_batch
from tidepool.session import written_copy

MOST_BUCKETS = 100_000  # Spark's own limit


def digest_rows(docs: DataFrame, row: str | None = None) -> DataFrame:
    """``doc_id``, the ``digest`` of its normalised text, and a ``row`` number that tells repeated rows apart.

    ``row`` names a column that has such numbers; without it, new ones are given.
    Written to the checkpoint folder, 50 bytes a document, since all later steps read it.
    """
    columns = {"doc_id": "long", "row": "long", "digest": "binary"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                # lower() of bytes changes A-Z only.
                yield record_batch(columns, [part.column(0), part.column(1), [hashlib.sha256((t or b"").lower()).digest() for t in part.column(2).to_pylist()]])

    number = F.col(row) if row else F.monotonically_increasing_id()
    return written_copy(docs.select(F.col("doc_id").cast("long"), number, F.col("text").cast("string").cast("binary")).mapInArrow(run, ddl(columns)), "digests")


class DigestIndex:
    """The index in ``folder``, made on first use; later sessions that open the folder find what it holds.

    ``buckets`` counts for a new index only and defaults to the session's
    shuffle partitions.  One writer at a time may add to an index.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        held = [int(name.removeprefix("buckets-")) for name in found if name.startswith("buckets-")]
        self.buckets = held[0] if held else min(MOST_BUCKETS, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        self.spark, self.table = spark, f"digests_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        place = f"{folder}/buckets-{self.buckets}".replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{place}'"
        )
        spark.catalog.refreshTable(self.table)

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, rows: DataFrame) -> None:
        """Append the texts of ``rows`` (see ``digest_rows``) that the index does not hold; of equal ones, the largest id stays.

        Adding the same rows again changes nothing, so a load that failed can be repeated.
        """
        # Written first, as Spark would put the anti-join before the grouping and shuffle every copy of a text.
        texts = written_copy(rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id")), "new_texts")
        new = texts.join(self.read().hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").select("digest", "keep_id").write.insertInto(self.table)

    def verdicts(self, rows: DataFrame) -> DataFrame:
        """For every row: the document that stays for its text, how many of ``rows`` have the text, and whether this row stays.

        All texts of ``rows`` must have been added.  Of repeated rows with the
        same id, one stays.  A null id is smaller than any other.
        """
        texts = rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("last"))
        groups = written_copy(texts.join(self.read().hint("merge"), "digest"), "text_groups")
        stays = (F.col("row") == F.col("last.row")) & F.col("keep_id").eqNullSafe(F.col("last.doc_id"))
        return join_groups(rows, groups, "digest", "group_size").select("doc_id", "keep_id", "group_size", stays.alias("kept"), "digest", "row")


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text neither the index nor another row of ``docs`` had; they join the index."""
    key = "_" * (1 + max(map(len, docs.columns)))  # a name that docs does not have
    keyed = written_copy(docs.withColumn(key, F.monotonically_increasing_id()), "keyed_documents")
    rows = digest_rows(keyed, key)
    index.add(rows)
    return keyed.join(index.verdicts(rows).where("kept").select(F.col("row").alias(key)), key, "left_semi").select(*docs.columns)
