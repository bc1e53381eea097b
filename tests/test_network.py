"""Centrality against the solved equations."""

import numpy as np
import pytest

from eventmix.operators.network import centrality
from eventmix.plans.network import meeting_centrality
from eventmix.plans.trends import country_pair_meetings


def solved(links):
    """The scores from the linear equations: ``{member: score}``."""
    names = sorted({n for a, b, _ in links for n in (a, b)})
    weights = np.zeros((len(names), len(names)))
    for a, b, weight in links:
        i, j = names.index(a), names.index(b)
        weights[i, j] = weights[j, i] = weight
    passed = 0.85 * weights / weights.sum(axis=0)
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - passed, np.full(len(names), 0.15 / len(names)))))


def test_networks_are_scored_apart(spark):
    links = {"x": [("a", "b", 5)], "y": [("a", "b", 1), ("b", "c", 7), ("c", "d", 2), ("e", "f", 3)]}
    rows = [(network, *link) for network, own in links.items() for link in own]
    scores = centrality(spark, spark.createDataFrame(rows, "network string, a string, b string, weight long")).collect()
    assert len(scores) == 8
    for network, own in links.items():
        assert {r.member: r.score for r in scores if r.network == network} == pytest.approx(solved(own), abs=1e-12)


def test_countries_of_both_blocks(spark, sf01):
    pairs, rows = country_pair_meetings(spark, sf01).collect(), meeting_centrality(spark, sf01).collect()
    for block in ("recent", "prior"):
        links = [(p.country_a, p.country_b, p[f"{block}_meetings"]) for p in pairs if p[f"{block}_meetings"]]
        scores = {r.country_code: r[f"{block}_score"] for r in rows if r[f"{block}_score"] is not None}
        assert scores == pytest.approx(solved(links), abs=1e-12) and sum(scores.values()) == pytest.approx(1)
        assert all(r[f"{block}_partners"] == sum(r.country_code in link[:2] for link in links) for r in rows)
