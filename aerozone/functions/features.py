"""Column expressions for cleaning values and deriving city features.

All of these stay inside the JVM as ordinary Catalyst expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerozone.columns import EPSILON, POLLUTANTS


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL, so averages skip it and sorts do not rank it highest."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def pollution_spread(pollutants: Sequence[str] = POLLUTANTS) -> Column:
    """Sample standard deviation (divisor n - 1) of the pollutant sub-indices of a row."""
    cols = [F.col(p) for p in pollutants]
    n = len(cols)
    mean = sum(cols[1:], cols[0]) / F.lit(float(n))
    squares = [(c - mean) * (c - mean) for c in cols]
    return F.sqrt(sum(squares[1:], squares[0]) / F.lit(float(n - 1)))


def pm25_dominance(pollutants: Sequence[str] = POLLUTANTS, pm25: str = "pm25_aqi_value") -> Column:
    """Share of the pollutant total held by PM2.5; a tiny constant keeps zeros finite."""
    cols = [F.col(p) for p in pollutants]
    total = sum(cols[1:], cols[0]) + F.lit(EPSILON)
    return F.col(pm25) / total


def squared_distance(zs: Sequence[Column], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance between the vector ``zs`` and a literal point."""
    terms = [(z - F.lit(float(c))) * (z - F.lit(float(c))) for z, c in zip(zs, centre)]
    return sum(terms[1:], terms[0])


def nearest_centre(zs: Sequence[Column], centres) -> Column:
    """Struct ``(d2, idx)`` of the nearest literal centre; the lower index wins a tie."""
    options = [
        F.struct(squared_distance(zs, c).alias("d2"), F.lit(i).alias("idx"))
        for i, c in enumerate(centres)
    ]
    return options[0] if len(options) == 1 else F.least(*options)


def unit_hash(*cols: Column | str, salt: int = 0) -> Column:
    """A value in (0, 1) from a 64-bit hash of the given columns, stable across runs."""
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols], F.lit(salt))
    mantissa = F.pmod(h, F.lit(1 << 53))
    return (mantissa.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def level_lookup(mapping: dict[int, str], level: Column | str, default: Column | None = None) -> Column:
    """Map an integer level to a text value through a literal map; ``default`` otherwise."""
    level = F.col(level) if isinstance(level, str) else level
    pairs = []
    for k, v in sorted(mapping.items()):
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), level)
    return looked if default is None else F.coalesce(looked, default)
