"""One canonical spelling for all spellings of a city."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aerozone.columns import KEYS

# The characters with the Unicode property White_Space.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def fold_name(name: str) -> str:
    """Case, composed or decomposed letters and extra white space folded away; accents
    and punctuation still count."""
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).casefold())
    return _SPACES.sub(" ", folded).strip(" ")


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(fold_name)


def _most_rows(spelling: str):
    """The spelling with the most readings; the smaller string on a tie."""
    return F.min(F.struct(-F.col("readings"), F.col(spelling)))[spelling]


def city_spelling_map(readings: DataFrame) -> DataFrame:
    """Each exact ``(country, city)`` with the most common spelling of its country, the most
    common spelling of its city within that country, and its number of readings.

    Rows are counted per exact spelling first, so only distinct names reach Python.
    """
    counts = readings.where(F.col("country").isNotNull() & F.col("city").isNotNull()).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("readings")
    )
    named = counts.select("*", _folded("country").alias("_country"), _folded("city").alias("_city"))
    countries = (
        named.groupBy("_country", "country").agg(F.sum("readings").alias("readings"))
        .groupBy("_country").agg(_most_rows("country").alias("canonical_country"))
    )
    cities = (
        named.groupBy("_country", "_city", "city").agg(F.sum("readings").alias("readings"))
        .groupBy("_country", "_city").agg(_most_rows("city").alias("canonical_city"))
    )
    return named.join(cities, ["_country", "_city"]).join(countries, "_country").select(
        *KEYS, "canonical_country", "canonical_city", "readings"
    )
