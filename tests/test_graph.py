"""Graph jobs against breadth-first search on small graphs built here."""

import random
from collections import deque

from tidepool.operators.graph import labels_on_every_path, transitive_closure


def brute_closure(edges, ignore_self=True):
    adj = {}
    for a, b in set(edges):
        if a is None or b is None or (ignore_self and a == b):
            continue
        adj.setdefault(a, set()).add(b)
    out = {}
    for start in adj:
        dist, todo = {}, deque([(n, 1) for n in adj[start]])
        while todo:
            node, d = todo.popleft()
            if node in dist:
                continue
            dist[node] = d
            todo.extend((m, d + 1) for m in adj.get(node, ()))
        out.update({(start, n): d for n, d in dist.items()})
    return out


def graph_edges():
    chain = [(f"c{i}", f"c{i + 1}") for i in range(40)]          # depth 40: several doubling rounds
    cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("z", "c0")]   # a cycle feeding the chain
    hub = [(f"h{i}", "hub") for i in range(30)] + [("hub", f"t{i}") for i in range(5)]
    shortcut = [("c0", "c10"), ("c10", "c30")]                  # shorter paths than the chain
    odd = [("c5", "c5"), ("c1", "c2"), ("c1", "c2"), (None, "c1"), ("c3", None)]
    return chain + cycle + hub + shortcut + odd


def test_closure_matches_bfs(spark):
    edges = graph_edges()
    df = spark.createDataFrame(edges, "object_id string, referenced_object_id string")
    got = {(r["object_id"], r["ancestor_id"]): r["depth"] for r in transitive_closure(df).collect()}
    assert got == brute_closure(edges)
    assert got[("c0", "c40")] == 1 + 1 + 10   # c0 -> c10 -> c30 -> ... -> c40
    assert got[("x", "x")] == 3


def test_closure_keeps_self_edges_when_asked(spark):
    edges = graph_edges()
    df = spark.createDataFrame(edges, "object_id string, referenced_object_id string")
    got = {(r["object_id"], r["ancestor_id"]): r["depth"] for r in transitive_closure(df, ignore_self=False).collect()}
    assert got == brute_closure(edges, ignore_self=False)
    assert got[("c5", "c5")] == 1


def test_closure_of_no_edges_is_empty(spark):
    df = spark.createDataFrame([], "object_id string, referenced_object_id string")
    assert transitive_closure(df).count() == 0


def test_labels_on_every_path(spark):
    """Removing the objects of a label must cut exactly the pairs that have it; over 64 labels, cycles and missing ones included."""
    rng = random.Random(5)
    for n_labels in (3, 70):
        nodes = [f"n{i}" for i in range(40)]
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)]
        label = {x: rng.choice([None, *[f"c{i}" for i in range(n_labels)]]) for x in nodes[3:]} | {f"other{i}": f"c{i}" for i in range(n_labels)}
        starts, ends = nodes[:12], nodes[8:30]

        def reached(start, down=None):
            found, todo = set(), [start]
            while todo:
                x = todo.pop()
                if x not in found and (down is None or label.get(x) != down):
                    found.add(x)
                    todo += [b for a, b in edges if a == x]
            return found

        want = {(s, e, c) for c in set(label.values()) - {None} for s in starts for e in (reached(s) - reached(s, c)) & set(ends)}
        ids = [spark.createDataFrame([(x,) for x in some], "id string") for some in (starts, ends)]
        got = labels_on_every_path(*ids, spark.createDataFrame(edges, "object_id string, referenced_object_id string"), spark.createDataFrame(list(label.items()), "id string, label string"))
        rows = [tuple(r) for r in got.collect()]
        assert want and len(rows) == len(set(rows)) and set(rows) == want
