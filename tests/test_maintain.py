"""Maintained results against recomputing them after every batch, on small rows made up for the tests."""

import random
from collections import Counter

from tidepool.operators.maintain import MaintainedAggregate, MaintainedJoin
from tidepool.session import scratch_dir


def frame(spark, counts, schema):
    """Signed rows; large changes arrive as several rows."""
    return spark.createDataFrame([(*row, sign) for row, n in counts.items() for sign in [1 if n > 0 else -1] * abs(n)], f"{schema}, _diff long")


def batches(rng, rows, n):
    """Random insertions and removals of rows that are there."""
    held = Counter()
    for _ in range(n):
        new, gone = Counter(rng.choices(rows, k=25)), Counter(rng.sample(list(held.elements()), held.total() // 2))
        held = held + new - gone
        yield Counter({r: new[r] - gone[r] for r in new | gone}), held


def test_aggregate_equals_recomputing(spark):
    rng = random.Random(1)
    rows = [(g, v) for g in ("a", "b", None) for v in (None, -250, -1, 0, 5, 99, 100, 101, 950)]
    stored = MaintainedAggregate(spark, scratch_dir(spark, "aggregate"), "g string", "v", width=100, buckets=5)
    for batch, (changes, held) in enumerate(batches(rng, rows, 4)):
        stored.apply(frame(spark, changes, "g string, v long"), batch)
        stored.apply(frame(spark, changes, "g string, v long"), batch)  # a repeated batch changes nothing
        want = set()
        for g in {g for g, _ in held}:
            all_of = [v for (h, v), n in held.items() if h == g for _ in range(n)]
            values = [v for v in all_of if v is not None]
            want.add((g, len(all_of), *((sum(values), min(values), max(values), sum(values) / len(values)) if values else (None,) * 4)))
        assert {tuple(r) for r in stored.read().select("g", "n", "total", "low", "high", "average").collect()} == want


def test_deleted_maximum_reads_its_own_range_only(spark):
    stored = MaintainedAggregate(spark, scratch_dir(spark, "aggregate"), "g string", "v", width=10, buckets=64)
    stored.apply(frame(spark, {("a", v): 1 for v in range(0, 200, 3)}, "g string, v long"), 1)
    before = stored.values._folders()
    stored.apply(frame(spark, {("a", 198): -1}, "g string, v long"), 2)
    after = stored.values._folders()
    assert len(before) > 10 and sum(before[b] != after.get(b) for b in before) == 1
    assert stored.read().first().high == 195
    stored.apply(frame(spark, {("a", v): -1 for v in range(0, 198, 3)}, "g string, v long"), 3)
    assert stored.read().count() == 0


def test_join_equals_recomputing(spark):
    rng = random.Random(2)
    lefts = [(f"o{k}", k % 5 if k % 7 else None) for k in range(20)]
    rights = [(k if k < 6 else None, tier) for k in range(7) for tier in ("free", "pro")]
    stored = MaintainedJoin(spark, scratch_dir(spark, "join"), "k string, c long", "id long, tier string", ("c", "id"), buckets=5)
    for batch, ((d_left, left), (d_right, right)) in enumerate(zip(batches(rng, lefts, 4), batches(rng, rights, 4), strict=True)):
        for _ in range(2):  # a repeated batch changes nothing
            stored.apply(frame(spark, d_left, "k string, c long"), frame(spark, d_right, "id long, tier string"), batch)
        want = Counter({(*a, *b): n * m for a, n in left.items() for b, m in right.items() if a[1] is not None and a[1] == b[0]})
        assert Counter(map(tuple, stored.read().collect())) == want


def test_join_reads_the_buckets_of_its_changes_only(spark):
    stored = MaintainedJoin(spark, scratch_dir(spark, "join"), "k string, c long", "id long, tier string", ("c", "id"), buckets=32)
    stored.apply(frame(spark, {(f"o{c}", c): 1 for c in range(60)}, "k string, c long"), frame(spark, {(c, "free"): 1 for c in range(60)}, "id long, tier string"), 1)
    before = stored.joined._folders()
    stored.apply(frame(spark, {}, "k string, c long"), frame(spark, {(7, "free"): -1, (7, "pro"): 1}, "id long, tier string"), 2)
    after = stored.joined._folders()
    assert len(before) > 20 and sum(before[b] != after[b] for b in before) == 1
    assert {r.k for r in stored.read().where("tier = 'pro'").collect()} == {"o7"}
