"""Uploaded readings CSV files, stored one line per row, parsed with Spark expressions.

A file is the lines of one ``file_name`` in ``line_no`` order; line 1 is its header.
Fields are split on commas outside double quotes by one regular expression (with a
possessive quantifier, so a stray quote cannot cause backtracking), unquoted, and
mapped to the twelve standard columns through the normalised header of their own
file. Everything runs in the JVM; the only join is data lines to their file's header,
a table with one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerozone.columns import MEASURES, READING_FILE_COLUMNS

# Cell values read as missing; measures are trimmed first.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "-nan", "None", "#N/A"]

# One CSV field, starting at the line start or right after a comma: any run of quoted
# parts, which may hold commas, and other characters. A quote that is never closed is text.
_FIELD = r'(?<=^|,)((?:[^",]++|"[^"]*+"|")*+)'
# A decimal number such as 57, 57.0, -3.5 or .5.
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_QUOTED = r'^"[\s\S]*"$'


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _unquote(f: Column) -> Column:
    inner = f.substr(F.lit(2), F.length(f) - 2)
    return F.when((F.length(f) >= 2) & f.rlike(_QUOTED), F.regexp_replace(inner, '""', '"')).otherwise(f)


def split_fields(line: Column) -> Column:
    """Array of unquoted fields of one CSV line."""
    return F.transform(F.regexp_extract_all(line, F.lit(_FIELD), 1), _unquote)


def normalize_name(raw: Column) -> Column:
    """Header name to column name: trim, lower-case, white-space runs to ``_``, pm2.5 to pm25."""
    name = F.regexp_replace(F.lower(_strip(raw)), r"\s+", "_")
    return F.replace(name, F.lit("pm2.5"), F.lit("pm25"))


def _without_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: raw header fields, normalised names and whether the header is valid."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.col("line").alias("header_line"),
        split_fields(F.regexp_replace(_without_cr(F.col("line")), "^\ufeff", "")).alias("raw_names"),
    )
    head = head.withColumn("names", F.transform("raw_names", normalize_name))
    expected = F.array(*[F.lit(c) for c in sorted(READING_FILE_COLUMNS)])
    return head.withColumn(
        "header_ok", (F.size("names") == len(READING_FILE_COLUMNS)) & (F.array_sort("names") == expected)
    )


def header_mapping(lines: DataFrame) -> DataFrame:
    """Per file and header position: the raw name, its normalised name and whether it is known."""
    known = F.array(*[F.lit(c) for c in READING_FILE_COLUMNS])
    return headers(lines).select(
        "file_name", F.posexplode("raw_names").alias("_pos", "raw_name")
    ).select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalize_name(F.col("raw_name")).alias("name"),
        F.array_contains(known, normalize_name(F.col("raw_name"))).alias("known"),
    )


def _is_missing(v: Column) -> Column:
    return _strip(v).isin(MISSING_TOKENS)


def classified(lines: DataFrame) -> DataFrame:
    """Every data line with its file's header, parsed fields and a status.

    ``status`` is ``accepted``, ``blank``, ``field_count``, ``bad_number`` or
    ``bad_header`` (every data line of a file whose header is invalid).
    """
    # Where each column is in the file's lines; a missing column has place -1.
    places = F.array(*[F.array_position(F.col("names"), F.lit(c)).cast("int") - 1 for c in READING_FILE_COLUMNS])
    head = headers(lines).select("file_name", F.size("names").alias("_width"), places.alias("_places"), "header_ok")
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "line", _without_cr(F.col("line")).alias("_text")
    )
    # Exploding an array of one makes the fields a column of their own: later filters and
    # projections read it instead of splitting the line again.
    joined = data.join(head, "file_name", "left").select("*", F.explode(F.array(split_fields(F.col("_text")))).alias("_fields"))
    # A line that is too short has no value there.
    values = {c: F.get(F.col("_fields"), F.get(F.col("_places"), F.lit(i))) for i, c in enumerate(READING_FILE_COLUMNS)}
    bad_number = None
    for m in MEASURES:
        v = values[m]
        ok = _is_missing(v) | _strip(v).rlike(_DECIMAL)
        bad_number = ~ok if bad_number is None else (bad_number | ~ok)
    status = (
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("bad_header"))
        .when(F.col("_text") == "", F.lit("blank"))
        .when(F.size("_fields") != F.col("_width"), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .otherwise(F.lit("accepted"))
    )
    parsed = []
    for c in READING_FILE_COLUMNS:
        v = values[c]
        if c in MEASURES:
            typed = F.when(_is_missing(v), F.lit(None)).otherwise(_strip(v)).try_cast("double")
        else:
            typed = F.when(v.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(v)
        parsed.append(typed.alias(c))
    return joined.select("file_name", "line_no", "line", status.alias("status"), *parsed)


def accepted_readings(lines: DataFrame) -> DataFrame:
    """Typed reading rows of every accepted data line."""
    return classified(lines).where(F.col("status") == "accepted").select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), *READING_FILE_COLUMNS
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: one row per rejected data line, and one per file with a bad header."""
    head = headers(lines)
    bad_files = head.where(~F.col("header_ok")).select(
        "file_name", F.lit(1).alias("line_no"), F.lit("bad_header").alias("reason"), F.col("header_line").alias("line")
    )
    bad_lines = classified(lines).where(F.col("status").isin("field_count", "bad_number")).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), F.col("status").alias("reason"), "line"
    )
    return bad_files.unionByName(bad_lines)


def file_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, accepted, blank and rejected data lines, and header validity."""
    per_file = classified(lines).groupBy("file_name").agg(
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "blank").alias("blank"),
        F.count_if(~F.col("status").isin("accepted", "blank")).alias("rejected"),
    )
    totals = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    head = headers(lines).select("file_name", "header_ok")
    return (
        totals.join(head, "file_name", "left")
        .join(per_file, "file_name", "left")
        .select(
            "file_name",
            "lines",
            F.coalesce("accepted", F.lit(0)).alias("accepted"),
            F.coalesce("blank", F.lit(0)).alias("blank"),
            F.coalesce("rejected", F.lit(0)).alias("rejected"),
            F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        )
    )
