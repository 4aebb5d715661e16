"""Column expressions for parsing CSV text stored in a column.

Spark's CSV reader requires the same column order in every file and cannot read a file from a column
value, so incoming files are parsed with regular expressions instead. The dialect is comma-delimited
with LF or CRLF line endings and no escape character. Empty lines are skipped, and double-quoted
fields may contain commas, line breaks and doubled quotes. All quantifiers are possessive, so
matching takes linear time and constant stack depth regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel string for missing values.
MISSING = "NA"

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_END = r"(?:\r?\n|\z)"
_RECORD = rf"(?!{_LINE_END})({_FIELD}(?:,{_FIELD})*+){_LINE_END}"
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*+)'

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A(?:[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+|NaN)\z"


def records(content: Column) -> Column:
    """Split a file into records, including the header. An unclosed quote consumes the remainder."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 1)


def header(content: Column) -> Column:
    """Return a file's column names, or an empty array if it has no header."""
    first_record = F.regexp_extract(content, _RECORD, 1)
    return F.when(first_record != "", fields(first_record)).otherwise(
        F.array().cast("array<string>")
    )


def fields(record: Column) -> Column:
    """Split a record into fields, unquoted but otherwise unchanged."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record ends inside a quoted field."""
    return record.rlike(_UNCLOSED_QUOTE)


def is_missing_number(field: Column) -> Column:
    """Check whether a numeric field is empty or the missing-value sentinel."""
    return field.isin("", MISSING)


def is_integer(field: Column) -> Column:
    """Check whether a field consists of digits with an optional sign."""
    return field.rlike(_INTEGER)


def is_decimal(field: Column) -> Column:
    """Check whether a field is NaN or a number with optional sign, decimal point and exponent."""
    return field.rlike(_DECIMAL)


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to ``string``, ``double`` or an integer type; null if missing or invalid."""
    if data_type == "string":
        return F.nullif(field, F.lit(MISSING))
    is_valid = is_decimal(field) if data_type == "double" else is_integer(field)
    return F.when(is_valid, field.try_cast(data_type))
