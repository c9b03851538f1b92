"""Monthly zones and the moves between them, on a few made-up readings."""

from __future__ import annotations

from aerozone.columns import MEASURES
from aerozone.plans import monthly

# Mean AQI of invented cities by month; E skips February, April has too few
# cities, and May has none with all measures.
LEVELS = {
    "2026-01": {"A": 10, "B": 60, "C": 120, "D": 300, "E": 11},
    "2026-02": {"A": 300, "B": 60, "C": 120, "D": 10},
    "2026-03": {"A": 300, "B": 60, "C": 120, "D": 10, "E": 11},
    "2026-04": {"A": 10},
    "2026-05": {"A": None},
}


def test_moves_between_months(spark):
    rows = [
        ("X", city, *(aqi and float(aqi + i) for i in range(len(MEASURES))), f"{month}-01 00:00:00")
        for month, cities in LEVELS.items()
        for city, aqi in cities.items()
    ]
    schema = ", ".join(["country string", "city string", *(f"{m} double" for m in MEASURES), "at string"])
    readings = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp(at) AS observed_at")
    zoned = monthly.monthly_city_zones(readings).persist()
    found = {(str(r.month)[:7], r.city): (r.risk_level, r.previous_level) for r in zoned.collect()}
    assert len(found) == 14
    low, high = found["2026-01", "A"][0], found["2026-01", "D"][0]
    assert low < high and found["2026-01", "E"] == (low, None)
    assert found["2026-02", "A"] == (high, low) and found["2026-02", "D"] == (low, high)
    assert found["2026-03", "E"] == (low, None) and found["2026-03", "A"] == (high, high)
    moves = {(str(r.month)[:7], r.from_level, r.to_level): (r.cities, r.share) for r in monthly.zone_transitions(zoned).collect()}
    assert moves == {("2026-02", low, high): (1, 1.0), ("2026-02", high, low): (1, 1.0)}
