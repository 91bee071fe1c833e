"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from filingframe.llm.components import add_edges, connected_components


def _expected(edges: list[tuple[int, int]]) -> dict[int, int]:
    groups: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            both = groups.get(a, {a}) | groups.get(b, {b})
            groups |= dict.fromkeys(both, both)
    return {node: min(group) for node, group in groups.items()}


def _edges(kind: str) -> list[tuple[int, int]]:
    draw = random.Random(7)
    names = draw.sample(range(-10_000, 10_000), 300)
    if kind == "path":
        return list(zip(names, names[1:], strict=False))
    if kind == "two stars":
        return [(names[i % 2], name) for i, name in enumerate(names[2:])] + [(names[5], names[0]), (names[5], names[1])]
    return [(draw.choice(names), draw.choice(names)) for _ in range(200)] * 2


@pytest.mark.parametrize("kind", ["path", "two stars", "random"])
def test_components_reach_everything_that_edges_join(spark, kind):
    edges = _edges(kind)
    first, rest = edges[: len(edges) // 2], edges[len(edges) // 2 :]
    frame = lambda rows: spark.createDataFrame(rows, "a long, b long")
    whole = [tuple(r) for r in connected_components(frame(edges)).collect()]
    assert len(whole) == len(dict(whole))
    assert dict(whole) == _expected(edges)
    grown = [tuple(r) for r in add_edges(connected_components(frame(first)), frame(rest)).collect()]
    assert sorted(grown) == sorted(whole)


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
