"""Column functions for cleaning, splitting, parsing and joining comma-separated text."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    explode,
    left,
    length,
    lit,
    ltrim,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    split_part,
    substring_index,
    trim,
    upper,
    when,
)

from flightloom.layout import FLIGHT_FIELDS, HEADER

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Strict formats for typed values. A plain cast would also accept "NaN", "1e2" or " 7".
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ID_PATTERN = r"\A[0-9]{1,18}\z"

# Double-quoted text, with embedded quotes escaped by doubling. The closing quote is optional to allow truncated lines.
QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"?'


def clean_line(line: Column) -> Column:
    """Strip trailing whitespace, then all trailing commas, then remove all double quotes."""
    return _remove_quotes(rtrim(rtrim(line, lit(WHITE_SPACE)), lit(",")))


def clean_line_lightly(line: Column) -> Column:
    """Drop the last character if it is a comma, then remove all double quotes."""
    trimmed = when(line.endswith(","), left(line, length(line) - 1)).otherwise(line)
    return _remove_quotes(trimmed)


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return trim(text, lit(WHITE_SPACE))


def _remove_quotes(line: Column) -> Column:
    return replace(line, lit('"'))


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a single-row generator so that filter pushdown does not inline and recompute it."""
    return explode(array(value))


def split_fields(line: Column) -> Column:
    """Split on every comma, ignoring quotes and keeping empty fields."""
    return split(line, ",", -1)


def split_quoted_fields(line: Column) -> Column:
    """Split on commas outside double quotes. Quotes are preserved; use :func:`unquote` to remove them.

    Unlike ``from_csv``, this distinguishes missing fields from empty ones and accepts any characters
    and any number of fields.
    """
    return regexp_extract_all(
        concat(lit(","), line), lit(f',((?:{QUOTED_FIELD_PATTERN}|[^,"]++)*+)'), 1
    )


def unquote(field: Column) -> Column:
    """Remove a CSV field's enclosing quotes and unescape doubled quotes."""
    return replace(
        regexp_replace(field, QUOTED_FIELD_PATTERN, "$1"), lit('""'), lit('"')
    )


def join_fields(*fields: Column | str) -> Column:
    """Join fields with commas, writing nulls as empty fields."""
    return array_join(array(*fields), ",", "")


def join_escaped(*fields: Column | str) -> Column:
    """Join fields with commas, percent-encoding ``%`` and ``,`` to avoid collisions. Null if any field is null."""
    escaped = (
        replace(replace(field, lit("%"), lit("%25")), lit(","), lit("%2C"))
        for field in fields
    )
    return reduce(lambda line, field: concat(line, lit(","), field), escaped)


def get_unescaped_field(line: Column, index: int) -> Column:
    """Extract and unescape the field at zero-based ``index`` from the output of :func:`join_escaped`."""
    field = split_part(line, lit(","), lit(index + 1))
    return replace(replace(field, lit("%2C"), lit(",")), lit("%25"), lit("%"))


def first_field(line: Column) -> Column:
    """Return the text before the first comma."""
    return substring_index(line, ",", 1)


def field_count(line: Column) -> Column:
    """Count comma-separated fields without the cost of splitting the line."""
    return octet_length(line) - octet_length(replace(line, lit(","))) + 1


def has_flight_field_count(line: Column) -> Column:
    """Check whether the line has exactly as many fields as a flight record."""
    return field_count(line) == len(FLIGHT_FIELDS)


def looks_like_header(line: Column) -> Column:
    """Check whether the first field matches the first header name, ignoring the rest of the line."""
    return first_field(line) == FLIGHT_FIELDS[0].upper()


def is_exact_header(line: Column) -> Column:
    """Check whether the line equals the header, ignoring leading and trailing whitespace."""
    return looks_like_header(ltrim(line, lit(WHITE_SPACE))) & (
        trim_white_space(line) == HEADER
    )


def is_flight_row(line: Column) -> Column:
    """Check whether the line has a flight record's field count and is not a header."""
    return has_flight_field_count(line) & ~looks_like_header(line)


def is_dated_flight_row(line: Column) -> Column:
    """Check whether the line has a flight record's field count and starts with a valid date."""
    return has_flight_field_count(line) & parse_date(first_field(line)).isNotNull()


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def parse_number(text: Column) -> Column:
    """Parse a plain decimal such as ``-3.00`` as a double, returning null for any other input."""
    return when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for invalid input."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return when(text.rlike(ID_PATTERN), text.cast("bigint"))


def aircraft_id(tail_num: Column) -> Column:
    """Trim and uppercase a tail number, returning null if the result is empty."""
    return empty_to_null(upper(trim(tail_num)))
