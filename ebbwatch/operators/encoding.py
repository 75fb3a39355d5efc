"""Numeric encoding of the snapshot's flag and categorical columns, fitted once and applied to any cohort."""

from __future__ import annotations

import re
from collections.abc import Container

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import indicator
from ebbwatch.operators.joins import join_summary, local_table
from ebbwatch.operators.ordering import with_running_totals, with_sorted_range

# String columns grouped by encoding. Unlisted string columns are not model inputs.
FLAG_COLUMNS = (
    "asl_flag",
    "refurb_new",
    "creditcd",
    "mailorder",
    "webcap",
    "truck",
    "rv",
    "ownrent",
    "forgntvl",
)
LABEL_ENCODED_COLUMNS = ("area", "prizm_social_one", "crclscod")
ONE_HOT_COLUMNS = ("marital", "occup", "dwlltype")
ENCODED_COLUMNS = FLAG_COLUMNS + LABEL_ENCODED_COLUMNS + ONE_HOT_COLUMNS

MAX_ONE_HOT_VALUES = 8
UNKNOWN_CODE = -1

_CODEBOOK_SCHEMA = """
    column_name string, category string, n bigint, encoding string, code int, indicator string
"""


def build_codebook(snapshot: DataFrame) -> DataFrame:
    """Return one row per encoded column and category, with its count ``n``, ``encoding`` and ``code``.

    Flag columns encode their most frequent category as 1. Label-encoded columns use
    the category's index in sort order. One-hot columns get an ``indicator`` for every
    category except the first, or are dropped if their cardinality is too high.
    """
    string_columns = {name for name, dtype in snapshot.dtypes if dtype == "string"}
    columns = [name for name in ENCODED_COLUMNS if name in string_columns]
    if not columns:
        return local_table(snapshot.sparkSession, [], _CODEBOOK_SCHEMA)
    counts = with_sorted_range(
        snapshot.unpivot([], columns, "column_name", "category")
        .filter(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n"), F.lit(1).alias("value")),
        ["column_name", "category"],
    )
    modes = counts.groupBy("column_name").agg(
        F.min_by("category", F.struct(-F.col("n"), "category")).alias("commonest")
    )
    ranked_df = with_running_totals(counts, ["column_name"], "category", ["value"])
    name = F.col("column_name")
    encoding = F.col("encoding")
    rank = F.col("value_through") - 1
    return (
        join_summary(ranked_df, modes, ["column_name"])
        .withColumn(
            "encoding",
            F.when(name.isin(*FLAG_COLUMNS), "flag")
            .when(name.isin(*LABEL_ENCODED_COLUMNS), "label")
            .when(F.col("value_total") <= MAX_ONE_HOT_VALUES, "one_hot")
            .otherwise("dropped"),
        )
        .select(
            "column_name",
            "category",
            "n",
            "encoding",
            F.when(
                encoding == "flag", indicator(F.col("category") == F.col("commonest"))
            )
            .when(encoding == "label", rank.cast("int"))
            .when(encoding == "one_hot", indicator(rank > 0))
            .alias("code"),
            F.when(
                (encoding == "one_hot") & (rank > 0), F.concat_ws("_", name, "category")
            ).alias("indicator"),
        )
    )


def encode(df: DataFrame, codebook: DataFrame) -> DataFrame:
    """Replace the codebook's string columns with numeric codes.

    Nulls, missing columns and unseen categories become 0, or -1 for label encoding.
    """
    indicator_entries = codebook.filter(
        (F.col("encoding") != "label") & (F.col("code") == 1)
    )
    label_entries = codebook.filter(
        (F.col("encoding") == "label") & (F.col("code") == 0)
    )
    # Safe to collect: at most eight rows per encoded column, regardless of cardinality.
    entries = sorted(indicator_entries.union(label_entries).collect())
    missing_columns = sorted({entry.column_name for entry in entries} - set(df.columns))
    df = df.withColumns({name: F.lit(None).cast("string") for name in missing_columns})

    indicator_columns = {}
    for entry in entries:
        if entry.encoding != "label":
            name = (
                entry.column_name
                if entry.encoding == "flag"
                else _sanitise_indicator_name(entry, indicator_columns)
            )
            indicator_columns[name] = indicator(
                F.col(entry.column_name) == entry.category
            )
    df = df.withColumns(indicator_columns)

    column_order = df.columns
    for name in (entry.column_name for entry in entries if entry.encoding == "label"):
        lookup_df = codebook.filter(F.col("column_name") == name)
        lookup_df = lookup_df.select(
            F.col("category").alias(name), F.col("code").alias("_code")
        )
        df = join_summary(df, lookup_df, [name], "left")
        df = df.withColumn(name, F.coalesce("_code", F.lit(UNKNOWN_CODE))).select(
            *column_order
        )
    return df.drop(
        *{entry.column_name for entry in entries if entry.encoding == "one_hot"}
    )


def _sanitise_indicator_name(entry: Row, existing_names: Container[str]) -> str:
    """Return a unique, Spark-safe column name for the indicator.

    Spark column names are case-insensitive, and dots select nested fields.
    """
    name = re.sub(r"[^a-z0-9_]", "_", entry.indicator.lower())
    while name in existing_names:
        name += "_"
    return name
