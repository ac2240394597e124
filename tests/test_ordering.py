"""The skew-safe previous-row operator against a brute-force computation."""

import random

from tidepool.operators.ordering import previous_in_key


def test_previous_in_key_matches_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    data = []
    for i in range(400):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 20)}"
        data.append((key, rnd.randint(0, 3000), rnd.randint(0, 2), i))
    data = list({(k, o, p): (k, o, p, v) for k, o, p, v in data}.values())
    df = spark.createDataFrame(data, "k string, offset bigint, partition int, v int")
    got = {(r["k"], r["offset"], r["partition"]): (r["_prev"]["v"] if r["_prev"] else None)
           for r in previous_in_key(df, ["k"], ["offset", "partition"], ["v"], span=64).collect()}
    want = {}
    by_key = {}
    for k, o, p, v in data:
        by_key.setdefault(k, []).append((o, p, v))
    for k, items in by_key.items():
        items.sort()
        prev = None
        for o, p, v in items:
            want[(k, o, p)] = prev
            prev = v
    assert got == want
