"""Episodes, outliers, partial cities and the agreement of groupings, on made-up readings."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerozone.columns import MEASURES
from aerozone.operators.episodes import pollution_episodes
from aerozone.operators.outliers import reading_outliers
from aerozone.plans.stability import grouping_agreement, k_stability

SCHEMA = ", ".join(["reading_id long, country string, city string", *(f"{m} double" for m in MEASURES), "observed_at timestamp"])


def readings_of(spark, rows):
    """Rows of (id, country, city, value of every measure, days after the first of June)."""
    start = datetime(2026, 6, 1, 12, tzinfo=timezone.utc)
    return spark.createDataFrame(
        [(n, country, city, *[value] * len(MEASURES), start + timedelta(days=day)) for n, country, city, value, day in rows], SCHEMA
    )


def test_a_day_without_a_value_ends_an_episode(spark):
    nan = float("nan")
    rows = [
        (1, "X", "A", 160.0, 0), (2, "X", "A", 170.0, 1), (3, "X", "A", None, 2), (4, "X", "A", nan, 2), (5, "X", "A", 155.0, 3),
        # Two readings of a day count by their mean, a re-sent one once, and 150 is not above 150.
        (6, "X", "B", 100.0, 0), (7, "X", "B", 220.0, 0), (7, "X", "B", 220.0, 0), (8, "X", "B", 160.0, 1), (9, "X", "B", 150.0, 2),
        (10, None, "B", 400.0, 0), (11, "X", None, 400.0, 0),
    ]
    found = {tuple(r) for r in pollution_episodes(readings_of(spark, rows)).collect()}
    day = lambda n: date(2026, 6, n)
    assert found == {
        ("X", "A", day(1), day(2), 2, 165.0, 170.0, day(2)),
        ("X", "A", day(4), day(4), 1, 155.0, 155.0, day(4)),
        ("X", "B", day(1), day(2), 2, 160.0, 160.0, day(1)),
    }
    assert pollution_episodes(readings_of(spark, [])).count() == 0


def test_only_the_spike_is_an_outlier(spark):
    rows = [(n, "X", "A", v, n) for n, v in enumerate([50.0, 51.0, 52.0, 53.0, 500.0, None, float("nan")])]
    rows += [rows[4], (20, "X", "B", 10.0, 0), (21, "X", "B", 400.0, 0)]
    found = reading_outliers(readings_of(spark, rows)).collect()
    assert {(r.reading_id, r.measure) for r in found} == {(4, m) for m in MEASURES} and len(found) == len(MEASURES)
    assert {(r.median, round(r.score, 3)) for r in found} == {(52.0, 302.176)}
    assert reading_outliers(readings_of(spark, [])).count() == 0


def test_outliers_are_found_per_measure(spark):
    rows = [(n, "X", "A", v, n) for n, v in enumerate([50.0, 51.0, 52.0, 53.0, 500.0])]
    rows += [(n, *place, 500.0, 0) for n, place in enumerate([(None, "A"), ("X", None), (None, None)], start=10)]
    readings = readings_of(spark, rows + rows)
    # One measure is level, one has no value at all, and one has its spike elsewhere.
    readings = readings.withColumns({
        "co_aqi_value": F.lit(7.0), "no2_aqi_value": F.lit(None).cast("double"), "ozone_aqi_value": 550 - F.col("ozone_aqi_value"),
    })
    found = reading_outliers(readings)
    assert sorted((r.reading_id, r.measure, r.value, r.median) for r in found.collect()) == [
        (4, "aqi_value", 500.0, 52.0), (4, "ozone_aqi_value", 50.0, 498.0), (4, "pm25_aqi_value", 500.0, 52.0),
    ]
    # Readings travel to their city's medians as one row each; measures become rows after that.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index("Join")


def _agreement(a, b) -> float:
    """The adjusted Rand index, by looking at every pair of cities."""
    pairs = [(a[i] == a[j], b[i] == b[j]) for i in range(len(a)) for j in range(i)]
    both, first, second = sum(x and y for x, y in pairs), sum(x for x, _ in pairs), sum(y for _, y in pairs)
    chance = first * second / len(pairs)
    return (both - chance) / ((first + second) / 2 - chance)


def test_agreement_of_groupings(spark):
    rng = np.random.default_rng(5)
    labels = {
        2: ([0, 0, 1, 1], [0, 0, 1, 2]), 3: ([0, 0, 0], [1, 1, 1]), 4: ([0, 1, 2], [2, 0, 1]), 5: ([0], [0]),
        6: (rng.integers(0, 6, 60).tolist(), rng.integers(0, 6, 60).tolist()),
    }
    rows = [(k, x, y) for k, (a, b) in labels.items() for x, y in zip(a, b, strict=True)]
    found = {r.k: (r.cities, r.stability) for r in grouping_agreement(spark.createDataFrame(rows, "k int, a int, b int"), range(2, 8)).collect()}
    assert found[2] == (4, pytest.approx(0.571429, abs=1e-6)) and found[6] == (60, pytest.approx(_agreement(*labels[6])))
    assert (found[3], found[4], found[5], found[7]) == ((3, 1.0), (3, 1.0), (1, None), (0, None))


def test_zones_hold_when_both_halves_agree(spark):
    """Cities in two far groups stay together; one that reports on odd days only is not shared."""
    levels = {"A": 10, "B": 12, "C": 15, "D": 300, "E": 310, "F": 320}
    rows = [(n, "X", city, float(aqi), day) for n, (city, aqi, day) in enumerate((c, v, d) for c, v in levels.items() for d in (0, 1))]
    found = k_stability(readings_of(spark, [*rows, (99, "X", "G", 11.0, 0)]), [2]).collect()
    assert [tuple(r) for r in found] == [(2, 6, 1.0)]
    with pytest.raises(ValueError):
        k_stability(readings_of(spark, rows), [7])
