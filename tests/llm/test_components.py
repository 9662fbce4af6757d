"""Connected components against a plain search over small graphs."""

from __future__ import annotations

import random

import pytest

from marquee.llm.components import components


def _smallest_reachable(edges: list[tuple[int, int]]) -> dict[int, int]:
    least = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {node: low for node, low in least.items() if node != low}


_DRAW = random.Random(3)
_MIXED = _DRAW.sample(range(60), 60)
GRAPHS = {
    "empty": [],
    "loop_and_repeat": [(4, 4), (2, 1), (1, 2), (2, 1)],
    "star": [(0, i) for i in range(1, 40)],
    "chain_in_mixed_order": list(zip(_MIXED, _MIXED[1:], strict=False)),
    "sparse": [(_DRAW.randrange(120), _DRAW.randrange(120)) for _ in range(70)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components(spark, name):
    edges = GRAPHS[name]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _smallest_reachable(edges)
