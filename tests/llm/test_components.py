"""Connected components against a search through the same edges."""

from __future__ import annotations

from barwise.llm.components import components


def searched(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    labels = {}
    for least in sorted(near):
        held = [least]
        while held:
            node = held.pop()
            if node not in labels:
                labels[node] = least
                held += near[node]
    return labels


def test_paths_cycles_and_stars(spark):
    path = [(i, i + 3) for i in range(0, 60, 3)]
    cycle = [(101, 103), (103, 102), (102, 101), (101, 103)]
    star = [(200 + i, 250) for i in range(8)]
    edges = [*path, *cycle, *star, (300, 301)]
    found = components(spark.createDataFrame([*edges, (400, 400)], "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.label for r in found} == searched(edges)


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
