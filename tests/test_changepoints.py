"""Moves of a title's score to a new level, against a search of all ways to cut (made-up scores)."""

import random

import numpy as np
import pytest

from ranklake.operators.changepoints import best_cuts, score_change_points


def _all_cuts(n, start=0):
    yield []
    for at in range(start + 3, n - 2):
        for later in _all_cuts(n, at):
            yield [at, *later]


def _cheapest(scores, penalty):
    ways = []
    for cuts in _all_cuts(len(scores)):
        parts = np.split(np.asarray(scores, dtype=float), cuts)
        ways.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts), len(parts), cuts))
    least = min(cost for cost, _, _ in ways)
    return min((n, cuts) for cost, n, cuts in ways if cost <= least + 1e-9)[1]


@pytest.mark.parametrize("seed", range(60))
def test_cuts_are_the_cheapest(seed):
    rng = random.Random(seed)
    # Few distinct values give many equally cheap ways.
    scores = [rng.choice([70, 70, 71, 74]) for _ in range(rng.randint(1, 17))]
    assert best_cuts(np.array(scores, dtype=float), 3.0) == _cheapest(scores, 3.0)
    rest = [s / 10 for s in scores]
    assert best_cuts(np.array(rest), 0.003) == _cheapest(rest, 0.003)


def test_levels_days_and_skipped_scores(spark):
    scores = {"MAL": [8.0, 8.0, None, 8.01, 8.5, 8.5, 8.5, 8.5], "ANI": [80.0] * 8, "other": [1.0] * 4 + [9.0] * 4}
    rows = [(s, "top", 1, f"2024060{d}", v) for s, values in scores.items() for d, v in enumerate(values, 1)]
    rows += [("ANI", "top", 2, f"2024060{d}", 50.0 + 10 * d) for d in (1, 2)]
    random.Random(5).shuffle(rows)
    history = spark.createDataFrame(rows, "source string, list string, id bigint, day string, averageScore double")
    (move,) = score_change_points(history).collect()
    assert tuple(move)[:5] == ("MAL", "top", 1, "20240605", "20240604")
    assert (move["level_before"], move["level"], move["days"]) == (pytest.approx(24.01 / 3), 8.5, 4)
