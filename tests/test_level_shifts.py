"""Level shifts against an exhaustive search for the best cuts, and on series with planted shifts."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from compare import assert_same_rows
from test_analytics import _hourly_pm25, _readings

from aeris.operators.level_shifts import best_cuts, sensor_level_shifts


def _every_cut_tried(r, shortest=24):
    n = len(r)
    if n < 2 * shortest:
        return [0]
    price = 3 * np.mean(np.diff(r) ** 2) / 2 * np.log(n)
    ends, total, squares = np.arange(n + 1), np.append(0, np.cumsum(r)), np.append(0, np.cumsum(r * r))
    best = {0: (-price, 0, [])}
    for end in range(shortest, n + 1):
        a = np.array([s for s in best if s <= end - shortest])
        cost = np.array([best[s][0] for s in a]) + squares[end] - squares[a] - (total[end] - total[a]) ** 2 / (ends[end] - a) + price
        s = int(a[np.lexsort(([best[s][1] for s in a], np.round(cost, 10)))[0]])
        best[end] = (float(cost[list(a).index(s)]), best[s][1] + 1, [*best[s][2], s])
    return best[n][2]


@pytest.mark.parametrize("seed", range(6))
def test_planted_shifts_are_found(seed):
    draw = np.random.default_rng(seed)
    level = np.repeat([0.0, 0.6, 0.1], [150, 90, 200])
    noisy = level + draw.normal(0, 0.1, len(level))
    found = best_cuts(noisy)
    assert found == _every_cut_tried(noisy)
    assert len(found) == 3 and np.allclose(found, [0, 150, 240], atol=2)
    walk = np.cumsum(draw.normal(0, 0.1, 300))
    assert best_cuts(walk) == _every_cut_tried(walk)


def test_steady_and_short_series_stay_whole():
    assert best_cuts(np.full(500, 0.3)) == best_cuts(np.zeros(48)) == best_cuts(np.arange(47.0)) == best_cuts(np.array([1.0])) == [0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_levels_of_all_stations_equal_a_plain_search(spark, data_root, folder):
    raw, stations = _readings(spark, f"{data_root}/{folder}"), spark.read.parquet(f"{data_root}/{folder}/stations.parquet")
    city = {s.station_id: s.city for s in stations.collect() if s.city is not None}
    by_hour, series, expected = defaultdict(dict), defaultdict(list), []
    for (k, h), c in _hourly_pm25(raw.collect()).items():
        if k in city and c > 0:
            by_hour[city[k], h][k] = c
    for (_, h), values in sorted(by_hour.items(), key=lambda item: item[0][1]):
        for k, c in values.items():
            if len(values) > 1:
                series[k].append((h, np.log(c / np.mean([v for j, v in values.items() if j != k]))))
    for k, points in series.items():
        r = np.array([v for _, v in points])
        starts = _every_cut_tried(r)
        for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(r)])):
            expected.append((k, i + 1, points[a][0], points[b - 1][0], b - a, float(np.exp(r[a:b].mean()))))
    assert expected
    assert_same_rows(sensor_level_shifts(raw, stations).collect(), expected)
