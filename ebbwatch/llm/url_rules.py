"""URL allowlists and blocklists, implemented as a sort-merge range join using only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and the keys with a given
prefix form an interval. These intervals are either nested or disjoint, so a sweep over the sorted
keys can track the open ones on a stack. A rule has two prefixes: one sweep finds the rule hosts
that match each URL, and a second finds the longest matching rule path for each of those hosts.

The rule table can be any size. Nothing is broadcast, and skewed hosts are split across key ranges.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.llm.frames import compute_range_boundaries, materialise, with_range_id

# Neither byte occurs in UTF-8. The first separates key parts; the second sorts after any suffix of a key.
_SEPARATOR = b"\xfe"
_UPPER_BOUND_BYTE = b"\xff"
_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lower-cased; empty if absent."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if absent."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).select(F.inline(rule_array.cast(schema)))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each row's ``url``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if its
    path is a prefix of the URL's. The longest host plus path takes precedence; ties go to the longer
    host, then to block. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path. Rules without a host or verdict are
    ignored; a rule without a path matches all paths. Duplicate rows and existing columns are
    preserved, except that output columns overwrite any with the same name.
    """
    parsed_df = pages.select(
        F.struct("*").alias("row"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    urls_df = materialise(parsed_df.select("host", "path").distinct(), "places")
    verdicts_df = materialise(
        _find_best_matching_rules(urls_df, _normalise_rules(rules)), "verdicts"
    )
    row = F.col("row")
    for name in ("host", "path", "rule"):
        row = row.withField(name, F.col(name))
    row = row.withField("verdict", F.coalesce("verdict", F.lit(default)))
    return (
        parsed_df.join(verdicts_df.hint("merge"), ["host", "path"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _build_prefix_key(host_col: str, *suffix_cols: str) -> Column:
    parts = [
        part
        for name in suffix_cols
        for part in (F.lit(_SEPARATOR), F.col(name).cast("binary"))
    ]
    return F.concat(_reverse_host(F.col(host_col)).cast("binary"), *parts).alias("key")


def _normalise_rules(rules: DataFrame) -> DataFrame:
    valid_df = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    group_keys = _ascii_lower(F.col("host")).alias("host"), F.coalesce(
        "path", F.lit("")
    ).alias("path")
    return materialise(
        valid_df.groupBy(*group_keys).agg(F.max("verdict").alias("verdict")), "rules"
    )


def _find_best_matching_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    host_prefixes_df = rules.select(
        _build_prefix_key("host"), F.col("host").alias("entry")
    ).distinct()
    host_matches_df = _match_prefixes(
        urls_df.select(_build_prefix_key("host", "path"), "host", "path"),
        host_prefixes_df,
    )
    candidates_df = materialise(
        host_matches_df.select("host", "path", F.explode("stack").alias("scope")),
        "scopes",
    )

    rule_name = F.concat("host", "path")
    priority = F.struct(
        F.length(rule_name).alias("length"),
        F.length("host").alias("reach"),
        "verdict",
        rule_name.alias("rule"),
    )
    path_prefixes_df = rules.select(
        _build_prefix_key("host", "path"), priority.alias("entry")
    )
    path_matches_df = _match_prefixes(
        candidates_df.select(
            _build_prefix_key("scope", "path", "host"), "host", "path"
        ),
        path_prefixes_df,
    )
    best_matches_df = path_matches_df.groupBy("host", "path").agg(
        F.max(F.element_at("stack", -1)).alias("best")
    )
    return best_matches_df.select("host", "path", "best.rule", "best.verdict")


def _match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the probe rows that match any of the distinct prefixes, with the matching entries in ``stack``.

    The key space is partitioned into ranges that are swept in parallel; an interval is pushed and
    popped in every range that it overlaps. The stack depth is the running sum of pushes and pops,
    and each level holds the entry most recently pushed at that depth.
    """
    boundaries = compute_range_boundaries(
        probes.select("key").union(prefixes.select("key"))
    )
    intervals_df = prefixes.withColumn("end", F.concat("key", F.lit(_UPPER_BOUND_BYTE)))
    intervals_df = with_range_id(
        with_range_id(intervals_df, "key", boundaries, "first"),
        "end",
        boundaries,
        "last",
    )
    push = F.struct("key", F.lit(1).alias("step"))
    pop = F.struct(F.col("end").alias("key"), F.lit(-1).alias("step"))
    overlaps_df = intervals_df.withColumn(
        "range", F.explode(F.sequence("first", "last"))
    )
    endpoints_df = overlaps_df.select("range", "entry", F.inline(F.array(push, pop)))

    running_window = (
        Window.partitionBy("range")
        .orderBy("key", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(running_window)
    max_depth = (
        endpoints_df.select(depth.alias("height")).agg(F.max("height")).first()[0] or 1
    )
    events_df = with_range_id(probes, "key", boundaries, "range").withColumn(
        "step", F.lit(0)
    )
    events_df = events_df.unionByName(
        endpoints_df, allowMissingColumns=True
    ).withColumn("height", depth)
    levels = (
        F.last(
            F.when((F.col("step") == 1) & (F.col("height") == level), F.col("entry")),
            True,
        ).over(running_window)
        for level in range(1, max_depth + 1)
    )
    stacks_df = events_df.withColumn(
        "stack", F.slice(F.array(*levels), 1, F.col("height").cast("int"))
    )
    return stacks_df.filter((F.col("step") == 0) & (F.col("height") > 0)).select(
        *probes.columns, "stack"
    )
