"""Snapshot exports: CSV files whose headers differ in names, order and completeness.

Spark's CSV reader applies one header to all files. Exports are therefore read
as lines (``file_name``, ``line_no``, ``line_text``), and each line is parsed
using the header of its own file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import parse_number, strip_thousands_separators
from ebbwatch.functions.features import DERIVED_FEATURES, stacked
from ebbwatch.operators.joins import join_summary
from ebbwatch.operators.ordering import RANGE, with_running_totals
from ebbwatch.sources.schemas import SHORT_NAMES, SNAPSHOT_COLUMNS

_QUOTED_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"'
# Matches one field and its trailing comma. Matching stops at an unclosed quote.
_FIELD_PATTERN = rf'\G({_QUOTED_PATTERN}[^,]*+|(?!")[^,]*+),'


def _extract_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields; return null if it is blank or has an unclosed quote."""
    is_well_formed = F.array_join(_extract_raw_fields(line), ",") == line
    return (
        F.when(F.trim(line) == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(is_well_formed, F.transform(_extract_raw_fields(line), _unquote))
    )


def _to_internal_name(raw_name: Column) -> Column:
    map_entries = ", ".join(
        f"'{long}', '{short}'" for long, short in SHORT_NAMES.items()
    )
    normalised = F.lower(F.trim(raw_name))
    return F.coalesce(F.expr(f"map({map_entries})")[normalised], normalised)


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into ``raw_names`` and internal ``names``, both null if it is unparsable."""
    return (
        lines.filter(F.col("line_no") == 1)
        .select("file_name", parse_csv_fields(F.col("line_text")).alias("raw_names"))
        .withColumn("names", F.transform("raw_names", _to_internal_name))
    )


def build_header_mapping(lines: DataFrame) -> DataFrame:
    """Return one row per header field. If several map to the same column, the leftmost is marked ``kept``."""
    return (
        parse_file_headers(lines)
        .select("*", F.posexplode("names").alias("index", "column_name"))
        .selectExpr(
            "file_name",
            "index + 1 AS field_no",
            "raw_names[index] AS raw_name",
            "column_name",
            "array_position(names, column_name) = index + 1 AS kept",
            "array_contains(names, 'churndep') AS file_has_target",
        )
    )


def check_feature_presence(lines: DataFrame) -> DataFrame:
    """Check each file's header for the input columns of each derived feature and list any that are missing."""
    map_entries = ", ".join(
        f"'{name}', array({', '.join(map(repr, sorted(feature.needs)))})"
        for name, feature in DERIVED_FEATURES.items()
    )
    return (
        parse_file_headers(lines)
        .select("*", F.explode(F.expr(f"map({map_entries})")).alias("feature", "needs"))
        .withColumn(
            "absent_inputs", F.coalesce(F.array_except("needs", "names"), "needs")
        )
        .selectExpr(
            "file_name",
            "feature",
            "size(absent_inputs) = 0 AS present",
            "absent_inputs",
        )
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with their parsed ``fields``, their file's column ``positions`` and a ``status``."""
    columns = ", ".join(repr(name) for name, _, _ in SNAPSHOT_COLUMNS)
    layouts = parse_file_headers(lines).selectExpr(
        "file_name",
        "array_size(names) AS width",
        f"transform(array({columns}), name -> int(array_position(names, name)) - 1) AS positions",
    )
    field_count = F.array_size("fields")
    expected_count = F.col("width")
    status = (
        F.when(F.trim("line_text") == "", "blank")
        .when(expected_count.isNull(), "no_header")
        .when(field_count.isNull() | (field_count < expected_count), "cut_off")
        .when(field_count > expected_count, "surplus_fields")
        .otherwise("complete")
    )
    return (
        join_summary(lines.filter(F.col("line_no") > 1), layouts, ["file_name"], "left")
        .withColumn("fields", parse_csv_fields(F.col("line_text")))
        .withColumn("status", status)
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return the data line count and first line number per file and status."""
    return (
        _classify_lines(lines)
        .groupBy("file_name", "status")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that :func:`load_snapshot` cannot parse, each with its ``status``."""
    rejected = _classify_lines(lines).filter(~F.col("status").isin("complete", "blank"))
    return rejected.select("file_name", "line_no", "status", "line_text")


def _cast_field(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return F.nullif(text, F.lit(""))
    cleaned = strip_thousands_separators(text)
    return cleaned.try_cast(dtype) if dtype == "bigint" else parse_number(cleaned)


def _extract_text_columns(lines: DataFrame) -> DataFrame:
    # Exploding instead of filtering keeps the optimiser from repeating the parse in the filter.
    fields_if_complete = F.when(F.col("status") == "complete", F.array("fields"))
    return (
        _classify_lines(lines)
        .select(
            "file_name",
            "line_no",
            "positions",
            F.explode(fields_if_complete).alias("fields"),
        )
        .selectExpr(
            "file_name",
            "line_no",
            *(
                f"get(fields, positions[{i}]) AS {name}"
                for i, (name, _, _) in enumerate(SNAPSHOT_COLUMNS)
            ),
        )
    )


def load_snapshot(lines: DataFrame) -> DataFrame:
    """Parse complete lines into snapshot rows, keeping their ``file_name`` and ``line_no``.

    Measures are parsed as doubles, with or without thousands separators. Empty fields, columns
    missing from a file and :func:`unparsable_cells` become null. Lines with too few or too
    many fields cannot be mapped to columns safely and are reported by :func:`rejected_lines`.
    """
    return _extract_text_columns(lines).withColumns(
        {name: _cast_field(F.col(name), dtype) for name, dtype, _ in SNAPSHOT_COLUMNS}
    )


def unparsable_cells(lines: DataFrame) -> DataFrame:
    """Count non-blank loaded cells that fail numeric parsing, per file and column, and report the first one."""
    dtypes = {name: dtype for name, dtype, _ in SNAPSHOT_COLUMNS if dtype != "string"}
    is_id = F.col("column_name").isin(
        [name for name, dtype in dtypes.items() if dtype == "bigint"]
    )
    text = F.col("text")
    is_unparsable = F.when(is_id, _cast_field(text, "bigint").isNull()).otherwise(
        _cast_field(text, "double").isNull()
    )
    return (
        stacked(
            _extract_text_columns(lines),
            ["file_name", "line_no"],
            list(dtypes),
            "column_name",
            "text",
        )
        .filter((F.trim(text) != "") & is_unparsable)
        .groupBy("file_name", "column_name")
        .agg(
            F.count("*").alias("n_cells"),
            F.min("line_no").alias("first_line_no"),
            F.min_by(text, "line_no").alias("first_text"),
        )
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw export files as numbered lines. Numbering of a large file is distributed across its splits."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias(RANGE),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
        F.lit(1).alias("line"),
    )
    numbered = with_running_totals(lines, ["file_name"], "position", ["line"])
    return numbered.select(
        "file_name", F.col("line_through").alias("line_no"), "line_text"
    )


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot whose files all share one header, mapping columns to their internal names.

    Known measures are parsed as doubles. Other columns stay strings, including ids, which may be non-numeric.
    """
    header = (
        spark.read.text(path)
        .limit(1)
        .select(parse_csv_fields(F.col("value")).alias("raw_names"))
    )
    header_row = header.select(
        F.transform("raw_names", _to_internal_name).alias("names")
    ).first()
    if header_row is None or header_row.names is None:
        raise ValueError(f"No readable header in {path}")
    schema = ", ".join(f"field{index} string" for index in range(len(header_row.names)))
    dtypes = {name: dtype for name, dtype, _ in SNAPSHOT_COLUMNS} | {
        "customerid": "string",
        "days_to_churn": "double",
    }
    return spark.read.csv(path, schema=schema, header=True, escape='"').select(
        *(
            _cast_field(
                F.col(f"field{header_row.names.index(name)}"),
                dtypes.get(name, "string"),
            ).alias(name)
            for name in dict.fromkeys(header_row.names)
        )
    )
