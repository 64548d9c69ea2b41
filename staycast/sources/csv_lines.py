"""Parse uploaded CSV lines into typed account records.

Spark's CSV reader silently repairs malformed quotes and does not report why it rejects a line, so lines are
split with regular expressions instead. Possessive quantifiers keep matching time linear in the line length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from staycast.functions.scalars import (
    integer_of,
    matches_trimmed,
    number_of,
    text,
    string_literals,
)
from staycast.operators.frames import derive_once, project
from staycast.schema import ACCOUNT_COLUMNS

REJECT_REASONS = ("bad_quotes", "field_count", "no_id", "bad_number")

# Sort columns from ``read_lines`` that give the line order within a file.
LINE_ORDER = ("block_start", "read_order")

_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_FORMED_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_PARSERS_BY_TYPE = {"int": integer_of, "double": number_of}

_SPLIT_FIELDS_EXPR = f"""
    CASE WHEN NOT contains(raw_line, '"') THEN split(raw_line, ',', -1)
         WHEN raw_line RLIKE {text(_WELL_FORMED_LINE_PATTERN)} THEN transform(
             regexp_extract_all(concat(raw_line, ','), {text(f"({_FIELD_PATTERN}),")}),
             cell -> IF(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell))
    END"""


def read_lines(
    spark: SparkSession, path: str, file_name: Column | None = None
) -> DataFrame:
    """Read text files as ``raw_line`` rows, with ``file_name``, ``file_path`` and the ``LINE_ORDER`` columns."""
    # Spark reports URI-encoded file names, where a plus sign is literal and must not be decoded as a space.
    decoded_name = F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    return spark.read.text(path).select(
        (decoded_name if file_name is None else file_name).alias("file_name"),
        col("value").alias("raw_line"),
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("read_order"),
    )


def parse_account_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind`` and the typed account columns, which are only meaningful when ``line_kind`` is 'valid'."""
    field_exprs = {
        name: f"get(fields, {position})"
        for position, name in enumerate(ACCOUNT_COLUMNS)
    }
    numeric_exprs = {
        name: _PARSERS_BY_TYPE[dtype](field_exprs[name])
        for name, dtype in ACCOUNT_COLUMNS.items()
        if dtype in _PARSERS_BY_TYPE
    }
    has_invalid_number = " OR ".join(
        f"({field_exprs[name]} IS NOT NULL AND numbers.{name} IS NULL)"
        for name in numeric_exprs
    )
    line_kind = f"""
        CASE WHEN raw_line IS NULL OR {matches_trimmed("raw_line", "")} THEN 'blank'
             WHEN fields IS NULL THEN 'bad_quotes'
             WHEN size(fields) != {len(ACCOUNT_COLUMNS)} THEN 'field_count'
             WHEN {field_exprs["customer_id"]} = 'customer_id' THEN 'header'
             WHEN {field_exprs["customer_id"]} IS NULL THEN 'no_id'
             WHEN {has_invalid_number} THEN 'bad_number'
             ELSE 'valid'
        END"""
    tokenized = derive_once(
        lines,
        "fields",
        f"transform({_SPLIT_FIELDS_EXPR}, field -> IF(field = '', NULL, field))",
    )
    numeric_fields_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in numeric_exprs.items()
    )
    typed = derive_once(tokenized, "numbers", f"struct({numeric_fields_sql})")
    column_exprs = field_exprs | {name: f"numbers.{name}" for name in numeric_exprs}
    return project(
        derive_once(typed, "line_kind", line_kind),
        *lines.columns,
        "line_kind",
        **column_exprs,
    )


def select_valid_records(
    parsed: DataFrame, id_columns: Sequence[str] = ("line_id",)
) -> DataFrame:
    return parsed.filter("line_kind = 'valid'").selectExpr(
        *id_columns, "file_name", *ACCOUNT_COLUMNS
    )


def select_invalid_lines(
    parsed: DataFrame, id_columns: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Return the raw lines to quarantine, with their rejection ``reason``. Headers and blank lines are not errors."""
    invalid = parsed.filter(f"line_kind IN ({string_literals(REJECT_REASONS)})")
    return invalid.selectExpr(
        *id_columns, "file_name", "line_kind AS reason", "raw_line"
    )
