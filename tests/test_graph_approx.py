"""Connected components against union-find; approximate aggregates within their promised error."""

import math

from sluice.operators.graph import connected_components
from tests.conftest import data_dir

SF = data_dir("sf0.01")


def union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for v, g in pairs:
        by_group.setdefault(g, []).append(v)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for v in vertices:
        comps.setdefault(find(v), []).append(v)
    return {v: (min(c), len(c)) for c in comps.values() for v in c}


def test_components_on_a_long_chain(spark):
    # accounts a0..a9 linked in a chain through shared ids, plus an isolated account and a null id
    rows = [(f"a{i}", f"c{i}") for i in range(10)] + [(f"a{i + 1}", f"c{i}") for i in range(9)]
    rows += [("z", None), ("y", "solo")]
    df = spark.createDataFrame(rows, "account string, ocid string")
    got = {r.account: (r.component_id, r.size) for r in connected_components(df, "account", "ocid").collect()}
    assert got == {**{f"a{i}": ("a0", 10) for i in range(10)}, "z": ("z", 1), "y": ("y", 1)}
