"""Strict parsing of single-line CSV records.

Spark's CSV reader tolerates stray quotes and nonstandard value formats, and does not report why a line
failed to parse. These expressions accept only the export format, so everything else can be quarantined.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from tallydesk.functions.expressions import case_when, quoted

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"

# Expected export format for each data type.
TYPE_PATTERNS = {
    IntegerType: r"-?\d+",
    DecimalType: r"-?\d{1,15}(?:\.\d+)?",
    BooleanType: r"True|False",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}Z",
}


def split_fields(line: str) -> str:
    """Split a line into unquoted, untrimmed fields, or return null if it has a stray or unclosed quote.

    Most lines contain no quotes and take the fast path of splitting on commas.
    """
    has_valid_quoting = _matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {quoted(f'({_FIELD_PATTERN}),')}, 1)"
    )
    unquoted = """IF(startswith(piece, '"'), replace(substr(piece, 2, length(piece) - 2), '""', '"'), piece)"""
    return case_when(
        [
            (f"NOT contains({line}, '\"')", f"split({line}, ',')"),
            (has_valid_quoting, f"transform({raw_fields}, piece -> {unquoted})"),
        ]
    )


def parse_field(text: str, data_type: DataType) -> str:
    """Cast a field to ``data_type``, or return null if it is empty, malformed, out of range or an invalid date."""
    if isinstance(data_type, StringType):
        return f"nullif({text}, '')"
    value = f"try_cast({text} AS {data_type.simpleString()})"
    return f"IF({_matches(text, TYPE_PATTERNS[type(data_type)])}, {value}, NULL)"


def _matches(text: str, pattern: str) -> str:
    return f"({text} RLIKE {quoted(rf'\A(?:{pattern})\z')})"
