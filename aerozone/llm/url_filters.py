"""URL filter rules, found through their rarest literal token.

A filter list may hold very many rules, and trying each on every URL would cost rules
times URLs. A URL that matches a rule holds all words that the rule spells out, so each
rule is filed under the rarest of its words. A URL's words fetch the few rules filed
under them, and only those run their regular expressions. The words of a pattern are
derived from its regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerozone.llm.frames import stored

# action, host and path: the rule holds for the host and its subdomains, where the path
# starts with the rule's. The longest rule that fits decides.
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Regular expressions on the lower-cased URL. They decide where no site rule fits.
PATTERN_RULES = (
    ("block", r"[/.-]cheap-pills[/.-]"),
    ("block", r"[/.-]spam-farm[/.-]"),
    ("block", r"[/.-]casino[/.-]"),
    ("block", r"[/.-]viagra[/.-]"),
    ("block", r"[/.-](?:free-)?porn[/.-]"),
    ("block", r"[/.-]xxx[/.-]"),
    ("block", r"[/.-]torrents?[/.-]"),
    ("block", r"//(?:[^/]*\.)?payday-loans?\."),
    ("block", r"//(?:[^/?#]*[.-])?free-bets[.-]"),
    ("block", r"//(?:[^/?#]*[.-])?betting[.-]"),
    ("block", r"//ads?\d*\."),
    ("block", r"//(?:[^/?#]*[.-])?ads-track[.-]"),
    ("block", r"//(?:[^/?#]*[.-])?ad-tracker[.-]"),
    ("block", r"/wp-login\.php"),
)
# The ways to spell a pattern are followed up to this many.
_MAX_SPELLINGS = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    words = F.split(F.translate(text, _UPPER, _LOWER), "[^a-z0-9]+")
    return F.array_remove(F.array_distinct(words), "")


def site_rules(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = SITE_RULES) -> DataFrame:
    """Site rules as ``action``, ``rule``, ``regex`` (on host and path) and ``words``."""
    given = spark.createDataFrame(list(rules), "action string, host string, path string")
    rule = F.concat("host", "path")
    quoted = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?\Q"), rule, F.lit(r"\E"), F.when(F.col("path") == "", "(?:/|$)").otherwise(""))
    # The last word of a path may go on in the URL ("/de" in "/deals"), so it can't be looked up.
    whole = F.regexp_replace(F.concat_ws("/", "host", F.regexp_replace("path", "[A-Za-z0-9]+$", "")), "/+", "/")
    return given.select("action", rule.alias("rule"), quoted.alias("regex"), _tokens(whole).alias("words"), F.lit(True).alias("by_site"))


def _sign(code: int) -> str:
    """A letter or digit in lower case; ``|`` for any other character, as it ends a word."""
    return chr(code).lower() if chr(code).isascii() and chr(code).isalnum() else "|"


def _spellings(parsed: Sequence) -> set[str]:
    """The ways to spell what ``parsed`` matches, in signs; ``?`` stands for any text."""
    whole = {""}
    for op, value in parsed:
        name, part = str(op), {"?"}
        if name == "LITERAL":
            part = {_sign(value)}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            part = {_sign(code) for _, code in value}
        elif name == "AT" and str(value) != "AT_NON_BOUNDARY":
            part = {"|"}
        elif name == "SUBPATTERN":
            part = _spellings(value[3])
        elif name == "BRANCH":
            part = set().union(*map(_spellings, value[1]))
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, body = value
            once = _spellings(body)
            if most == 1:
                part = once if least else once | {""}
            elif least:
                part = once if once == {"|"} else {s + "?" for s in once}
        both = {a + b for a in whole for b in part}
        whole = both if len(both) <= _MAX_SPELLINGS else {a + "?" for a in whole}
    return whole


def spelled_words(regex: str) -> list[list[str]]:
    """Sets of words, one of which every match of ``regex`` holds in full.

    A word is a run of letters and digits between other characters. ``-(?:free-)?films?-``
    gives ``film`` and ``films``. An expression that can match without any whole word, or that
    can't be read here, gives one empty set.
    """
    try:
        spellings = _spellings(re._parser.parse(regex, re.ASCII))
    except re.error:
        return [[]]
    # What surrounds a match is unknown, so a word at its edge may go on.
    sets = {frozenset(w for w in f"?{s}?".split("|") if w and "?" not in w) for s in spellings}
    return sorted(sorted(words) for words in sets if not any(other < words for other in sets))


def pattern_rules(spark: SparkSession, rules: Sequence[tuple[str, str]] = PATTERN_RULES) -> DataFrame:
    """Pattern rules in the same columns, one row for each set of words of a rule."""
    rows = [(action, regex, regex, words, False) for action, regex in rules for words in spelled_words(regex)]
    return spark.createDataFrame(rows, "action string, rule string, regex string, words array<string>, by_site boolean")


def index_rules(rules: DataFrame, words: DataFrame) -> DataFrame:
    """File each set of words of a rule under the one that the fewest URLs hold (``words``:
    word, n_urls).

    Rules without a word are filed under the empty string, which every URL looks up.
    """
    spelled = rules.withColumn("word", F.explode_outer("words")).fillna("", ["word"])
    counted = spelled.join(words, "word", "left")
    rarest = F.min_by("word", F.struct(F.coalesce("n_urls", F.lit(0)), "word")).alias("word")
    return counted.groupBy("action", "rule", "regex", "by_site", "words").agg(rarest).drop("words").distinct()


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """The rows of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the site rule that decided, else null; ``pattern`` is the pattern rule that
    decided, else null. The longest fitting site rule wins (of equal length, the first in
    order). Without one, a pattern that allows goes before one that blocks, and a URL that
    no rule fits is allowed. A null URL, or one without ``://``, has an empty host and path
    and is allowed. Columns of ``pages`` with the names of the new ones are replaced.
    """
    # Each distinct URL is judged once, however many rows have it.
    urls = pages.select(F.col(url_col).alias("_url")).where(F.col("_url").isNotNull()).distinct()
    looked_up = urls.select("_url", F.explode(F.array_append(_tokens(F.col("_url")), F.lit(""))).alias("word"))
    # Stored, so that Spark knows how small the index is and brings it to the URLs.
    index = stored(index_rules(rules, looked_up.groupBy("word").agg(F.count("*").alias("n_urls"))), "rule_index")
    target = F.when(F.col("by_site"), F.concat(host_of(F.col("_url")), path_of(F.col("_url")))).otherwise(
        F.translate("_url", _UPPER, _LOWER)
    )
    fits = looked_up.join(index, "word").where(F.regexp_like(target, F.col("regex")))
    order = F.struct("by_site", F.when(F.col("by_site"), F.length("rule")).otherwise((F.col("action") == "allow").cast("int")))
    best = fits.groupBy("_url").agg(F.min_by(F.struct("action", "rule", "by_site"), F.struct(*_descending(order), "rule")).alias("_best"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "pattern", "verdict")]
    # The other columns travel in a struct, where their names cannot clash.
    rows = pages.select(F.struct(*kept).alias("_kept"), F.col(url_col).alias("_page_url"))
    return rows.join(best, F.col("_page_url") == F.col("_url"), "left").select(
        "_kept.*",
        host_of(F.col("_page_url")).alias("host"),
        path_of(F.col("_page_url")).alias("path"),
        F.when(F.col("_best.by_site"), F.col("_best.rule")).alias("rule"),
        F.when(~F.col("_best.by_site"), F.col("_best.rule")).alias("pattern"),
        F.coalesce("_best.action", F.lit("allow")).alias("verdict"),
    )


def _descending(order: Column) -> tuple[Column, Column]:
    return -order["by_site"].cast("int"), -order["col2"]
