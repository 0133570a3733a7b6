"""Parse uploaded CSV task files stored as one file per row.

Spark's CSV reader requires physical files with a common header. Here each file has its own header and records
may span lines, so the text is split into records and fields with column expressions, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType

from deskroute.functions.formatting import format_sorted_list
from deskroute.functions.values import parse_decimal, parse_integer
from deskroute.schemas import TASKS

# Null markers written by spreadsheets and DataFrame libraries.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "<NA>",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
)

FILE_COLUMNS = [name for name in TASKS.names if name != "team"]

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD_IN_FILE = _QUOTED + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = f"{_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"
_FIELD_AND_COMMA = f"({_QUOTED}[^,]*+),"


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a CSV field to the given type; null markers and unparseable values become null."""
    if data_type == LongType():
        return parse_integer(text)
    if data_type == DoubleType():
        return parse_decimal(text)
    return when(~text.isin(*NULL_VALUES), text.try_cast(data_type))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _split_fields(record: Column) -> Column:
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1), _unquote
    )


def _with_header_and_records(exports: DataFrame) -> DataFrame:
    text = regexp_replace(coalesce("csv_text", lit("")), r"\A\ufeff", "")
    lines = array_remove(regexp_extract_all(text, lit(_RECORD), 0), "")
    records = transform(
        F.slice("lines", 2, size("lines")),
        lambda line: struct(line.alias("text"), _split_fields(line).alias("fields")),
    )
    header = coalesce(_split_fields(get("lines", 0)), array())
    return exports.withColumn("lines", lines).withColumns(
        {"header": header, "records": records}
    )


def _header_index(name: str) -> Column:
    """Return the column's zero-based index in the file's header, or -1 if it is missing."""
    return (array_position("header", name) - 1).cast("int")


def _rejection_reason(fields: Column, header_width: Column, id_index: Column) -> Column:
    is_invalid_id = parse_integer(get(fields, id_index)).isNull()
    return when(size(fields) > header_width, "more fields than the header").when(
        is_invalid_id, "no integer task_id"
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse exports into one row per record, with the file metadata, ``record_number`` and task columns.

    Invalid records also have their raw text in ``record_text`` and the rejection reason in ``rejection``.
    """
    records = _with_header_and_records(exports).withColumns(
        {
            "header_width": size("header"),
            "at": struct(*(_header_index(name).alias(name) for name in FILE_COLUMNS)),
        }
    )
    records = records.select(
        "*", posexplode_outer("records").alias("index", "record")
    ).filter("record IS NOT NULL")
    fields = col("record.fields")
    parsed = records.select(
        "export_id",
        "exported_at",
        (col("index") + 1).alias("record_number"),
        col("record.text").alias("record_text"),
        *(
            cast_field(get(fields, col("at")[name]), TASKS[name].dataType).alias(name)
            for name in FILE_COLUMNS
        ),
        "team",
        _rejection_reason(fields, col("header_width"), col("at.task_id")).alias(
            "rejection"
        ),
    )
    return parsed.withColumn(
        "record_text", when(col("rejection").isNotNull(), col("record_text"))
    )


def accepted_records(records: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_exports``."""
    return records.filter(col("rejection").isNull()).drop("record_text", "rejection")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid rows from ``parse_exports`` with the details needed to locate and fix them."""
    invalid = records.filter(col("rejection").isNotNull())
    return invalid.select(
        "export_id",
        "team",
        "record_number",
        "record_text",
        col("rejection").alias("reason"),
    )


def audit_exports(exports: DataFrame) -> DataFrame:
    """Report each file's accepted and rejected record counts and its missing and unknown columns."""

    def is_accepted(record: Column) -> Column:
        return _rejection_reason(
            record["fields"], size("header"), _header_index("task_id")
        ).isNull()

    accepted_count = size(F.filter("records", is_accepted)).cast("long")
    files = _with_header_and_records(exports).withColumn(
        "accepted_records", accepted_count
    )
    return files.select(
        "export_id",
        "team",
        "accepted_records",
        (size("records") - col("accepted_records")).alias("rejected_records"),
        format_sorted_list(array_except(lit(FILE_COLUMNS), "header"), ",").alias(
            "missing_columns"
        ),
        format_sorted_list(array_except("header", lit(FILE_COLUMNS)), ",").alias(
            "unknown_columns"
        ),
    )
