"""Strict parsing of CSV lines and field values.

Spark's built-in parsing is lenient: it accepts stray quotes, padded numbers and partial dates.
These helpers validate text against a regex first and only convert well-formed values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

# RFC 4180 field patterns. Possessive quantifiers prevent backtracking, keeping matching linear on long fields.
_UNQUOTED_FIELD = r'[^",]*+'
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_CONTENT_BEFORE_COMMA = f'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?+,'

# Required text format for each data type.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?[0-9]++(?:\.[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip enclosing quotes. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CONTENT_BEFORE_COMMA))
    return when(~line.contains('"'), split(line, ",")).when(has_valid_quoting, fields)


def matches_type_format(text: Column, type_name: str) -> Column:
    """Check whether ``text`` matches the format for ``type_name``, without validating its range."""
    return text.rlike(rf"\A{_TYPE_PATTERNS[type_name]}\z")


def parse_value(field: Column, type_name: str) -> Column:
    """Parse a field from ``split_fields`` as ``type_name``. Return null if it is empty, malformed or out of range."""
    if type_name == "string":
        return when(field != "", replace(field, lit('""'), lit('"')))
    return when(matches_type_format(field, type_name), field.try_cast(type_name))
