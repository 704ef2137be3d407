"""Strict parsing and type conversion of individual CSV lines.

Spark's CSV reader repairs stray quotes and applies one header to all files. Neither suits sellers'
files: each has its own header, and malformed lines must be reported rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}(?:\.0)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null for a null or malformed line."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``. Return null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a yyyy-MM-dd date, or return null if it is invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_units(text: Column) -> Column:
    """Parse an integer of up to 18 digits with an optional minus and ``.0``, or return null."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )
