"""Connected components, by passes over a link table and in one task, against a plain search."""

from __future__ import annotations

import numpy as np
import pytest

from dimtrail.llm import components


def expected(links):
    least = {x: x for link in links for x in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {x: y for x, y in least.items() if x != y}


@pytest.mark.parametrize("few", [0, 1 << 19])
def test_components(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    rng = np.random.default_rng(7)
    chain = rng.permutation(40).tolist()
    links = [(int(a), int(b)) for a, b in 100 + rng.integers(0, 90, (50, 2))] + list(zip(chain, chain[1:])) + [(500, 500), (3, 4), (4, 3)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({row.id for row in found})
    assert {row.id: row.component for row in found} == expected(links)
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0
