"""Strict validation and parsing of individual CSV lines.

Spark's CSV reader tolerates stray quotes and does not report which lines contain them. Loads must reject exactly
those lines, so they are validated here with regexes. Quoted fields never span lines, so a malformed line cannot
corrupt the next one. Possessive quantifiers keep matching linear in the line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    when,
)

from getsuji.functions.text import NUMERIC_PATTERN, replace_all, is_full_match

_UNQUOTED_FIELD = '[^",]*+'
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD = f'(?>"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_PLAIN_FIELD = f'(?>"{_UNQUOTED_FIELD}"|{_UNQUOTED_FIELD})'


def split_lines(text: Column) -> Column:
    """Split file contents into lines, removing LF and CRLF line endings."""
    return split(replace_all(text, "\r\n", "\n"), "\n")


def extract_header(text: Column) -> Column:
    """Return the first line of a file, stripping any byte order mark."""
    return regexp_extract(text, r"(?s)\A\x{FEFF}?(.*?)(?:\r?\n|\z)", 1)


def is_well_formed(line: Column) -> Column:
    """Return whether every field either has no quotes or is fully quoted with inner quotes escaped by doubling."""
    return is_full_match(line, f"{_FIELD}(?:,{_FIELD})*+")


def is_valid_record(line: Column, num_fields: int) -> Column:
    """Return whether the line is well formed and has `num_fields` fields, the last being numeric or empty."""
    return is_full_match(
        line, f'(?:{_FIELD},){{{num_fields - 1}}}("?)(?:{NUMERIC_PATTERN})?\\1'
    )


def fields_of(line: Column) -> Column:
    """Parse a line into an array of unquoted, unescaped fields; null if the line is malformed."""
    # Fast path: most lines have no embedded commas or escaped quotes, so a simple split is enough. For the rest,
    # first replace the delimiters with line feeds, which cannot occur within a line.
    is_plain = is_full_match(line, f"{_PLAIN_FIELD}(?:,{_PLAIN_FIELD})*+")
    plain_fields = split(replace_all(line, '"'), ",")
    delimited = regexp_replace(
        concat(lit(","), line),
        rf'\G,(?:"({_QUOTED_CONTENT})"|({_UNQUOTED_FIELD}))',
        "\n$1$2",
    )
    unescaped_fields = split(replace_all(substr(delimited, lit(2)), '""', '"'), "\n")
    return when(is_plain, plain_fields).when(is_well_formed(line), unescaped_fields)
