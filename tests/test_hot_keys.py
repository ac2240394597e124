"""The upsert envelope and per-batch changes against a brute-force computation, with one hot key.

Records are spread over several input partitions, so partial aggregates of
the hot key meet only after the shuffle.  The input has redelivered copies
(identical rows), tombstones, null keys and null payloads.
"""

import random

from pyspark.sql import functions as F

from tidepool.operators import changes as ch
from tidepool.operators.envelopes import envelope_upsert

SCHEMA = "k string, offset bigint, partition int, _tombstone boolean, s string, day bigint"


def _records(seed: int, n: int = 3000):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        r = rnd.random()
        key = "hot" if r < 0.4 else (None if r < 0.43 else f"k{rnd.randint(0, 60)}")
        tomb = rnd.random() < 0.15
        payload = None if tomb or rnd.random() < 0.1 else rnd.choice(["new", "paid", "shipped", " Paid "])
        # (partition, offset) identifies a message; offsets rise with i but batches are shuffled,
        # so a later batch may hold an older record.
        row = (key, i, rnd.randint(0, 3), tomb, payload, rnd.randint(1, 8))
        out.append(row)
        if rnd.random() < 0.05:
            out.append(row)
    rnd.shuffle(out)
    return out


def _order(row):
    return tuple((v is not None, v if v is not None else 0) if not isinstance(v, str) else (True, v) for v in row)


def _latest(records):
    best = {}
    for k, off, part, tomb, s, _ in records:
        if k is None:
            continue
        if k not in best or (off, part) > best[k][0]:
            best[k] = ((off, part), tomb, s)
    return best


def test_upsert_envelope_matches_brute_force_with_a_hot_key(spark):
    data = _records(7)
    df = spark.createDataFrame(data, SCHEMA).repartition(8)
    assert sum(r[0] == "hot" for r in data) > len(data) / 3
    got = sorted((tuple(r) for r in envelope_upsert(df.drop("day"), ["k"]).collect()), key=_order)
    want = sorted(((k, o, p, s) for k, ((o, p), tomb, s) in _latest(data).items() if not tomb), key=_order)
    assert got == want


def test_batch_changes_match_brute_force_with_a_hot_key(spark):
    data = _records(11)
    df = spark.createDataFrame(data, SCHEMA).repartition(8)
    c = ch.batch_changes(df.where(F.col("k").isNotNull()), ["k"], ["offset", "partition"], F.col("day"), ["s"])
    got = sorted(((r["k"], r["s"], r[ch.BATCH], r[ch.DIFF]) for r in c.collect()), key=_order)

    want = []
    before: dict = {}
    for day in sorted({r[5] for r in data}):
        state = {k: s for k, (_, tomb, s) in _latest([r for r in data if r[5] <= day]).items() if not tomb}
        for k in set(before) | set(state):
            old, new = (k in before, before.get(k)), (k in state, state.get(k))
            if old == new:
                continue
            if old[0]:
                want.append((k, old[1], day, -1))
            if new[0]:
                want.append((k, new[1], day, 1))
        before = state
    assert any(r[0] == "hot" for r in want)
    assert got == sorted(want, key=_order)
