"""Groups of linked nodes."""

import random

import pytest

from jamtrail.operators import components


def expected_roots(edges):
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return {n: r for n, r in root.items() if n != r}


def found_roots(spark, edges):
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    found = {r["node"]: r["root"] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("edges", [
    [(k, k + 1) for k in range(20)],
    [(50, k) for k in range(20)] + [(k, 100 + k) for k in range(20)],
    [(1, 1), (2, 3), (3, 2), (2, 3)],
    [(random.Random(k).randrange(60), random.Random(-k - 9).randrange(60)) for k in range(45)],
], ids=["chain", "hub", "loops and repeats", "random"])
def test_every_node_finds_the_smallest_of_its_component(spark, edges):
    assert found_roots(spark, edges) == expected_roots(edges)


def test_links_that_are_stars_take_no_further_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, label: written.append(label) or df.checkpoint())
    assert found_roots(spark, [(5, 1), (1, 7), (9, 1), (4, 2)]) == {5: 1, 7: 1, 9: 1, 4: 2}
    assert len(written) == 1
