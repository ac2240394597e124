"""Exact copies against a count of all texts, on small rows made up for the tests."""

import collections
import hashlib

import pytest

from tidepool.llm import exact_copies, jobs
from tidepool.session import scratch_dir

SCHEMA = "doc_id long, text string, keep_id string, digest int"  # names that the operator also uses
LONG = "Word é " * 60_000
TEXTS = [None, "", " ", "Ab É", "aB É", "ab é", LONG, LONG.replace("W", "w"), LONG + "x", *["hot"] * 60, "HOT"]


def lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(TEXTS)], SCHEMA).repartition(3)


def expected(texts: dict) -> set:
    groups = collections.defaultdict(list)
    for k, text in texts.items():
        groups[lower(text)].append(k)
    return {(k, max(groups[lower(t)]), len(groups[lower(t)]), k == max(groups[lower(t)]), hashlib.sha256(lower(t)).hexdigest()) for k, t in texts.items()}


def test_job_equals_a_count_of_all_texts(spark, docs, tmp_path):
    for name, rows in (("all", docs), ("none", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        got = jobs.exact_copy_groups(spark, f"{tmp_path}/{name}")
        assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        rows = [tuple(r) for r in got.collect()]
        assert len(set(rows)) == len(rows) and set(rows) == (expected(dict(enumerate(TEXTS))) if name == "all" else set())


def test_small_groups_are_joined_by_shuffle(spark):
    """With over a thousand texts, only groups of more than a thousandth of the rows are broadcast."""
    texts = {k: f"text {k % 1500}" if k < 2500 else "hot" for k in range(3500)}
    rows = exact_copies.digest_rows(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    index = exact_copies.DigestIndex(spark, scratch_dir(spark, "test"))
    index.add(rows)
    got = index.verdicts(rows).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in got} == expected(texts) and len(got) == len(texts)


def test_later_loads_lose_to_the_index(spark, docs):
    folder = scratch_dir(spark, "test")
    index = exact_copies.DigestIndex(spark, folder, buckets=3)
    first = exact_copies.drop_copies(docs, index)
    assert first.columns == docs.columns and {r.doc_id for r in first.collect()} == {k for k, _, _, kept, _ in expected(dict(enumerate(TEXTS))) if kept}
    spark.sql(f"DROP TABLE {index.table}")  # as in a new session, which has the folder only
    index = exact_copies.DigestIndex(spark, folder)
    assert index.buckets == 3
    more = spark.createDataFrame([(900, "hot"), (901, "new"), (900, "New"), (None, "null id"), (None, "null id"), (7, "row"), (7, "row")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in exact_copies.drop_copies(more, index).collect()) == [(0, "null id"), (7, "row"), (901, "new")]
    again = exact_copies.drop_copies(docs, index)  # a repeated load keeps what it kept before
    assert {r.doc_id for r in again.collect()} == {r.doc_id for r in first.collect()}
    held = index.read()
    assert held.count() == held.select("digest").distinct().count()


def test_the_index_is_not_moved(spark, docs):
    index = exact_copies.DigestIndex(spark, scratch_dir(spark, "test"), buckets=5)
    rows = exact_copies.digest_rows(docs)
    index.add(rows)
    plan = rows.groupBy("digest").count().join(index.read().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    held = plan[plan.index("SortMergeJoin"):].split(index.table)[0].rsplit("Scan parquet", 1)[-1]
    assert "SortMergeJoin" in plan and "Exchange" not in held
