"""String matching and normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, reflect, replace, substr, when

NUMERIC_PATTERN = r"-?[0-9]+(?:[.][0-9]+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    r"""Return whether the pattern matches the entire string. Unlike `$`, `\z` does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def replace_all(text: Column, old: str, new: str = "") -> Column:
    """Replace every occurrence of a literal substring."""
    return replace(text, lit(old), lit(new))


def drop_leading_chars(text: Column, num_chars: int) -> Column:
    """Drop the first `num_chars` characters; empty if none remain, null if the string is too short."""
    return when(length(text) >= num_chars, substr(text, lit(num_chars + 1)))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def numeric_or_null(text: Column) -> Column:
    """Keep plain numeric strings; return null for placeholder symbols and padded, bracketed or full-width numbers."""
    return when(is_full_match(text, NUMERIC_PATTERN), text)


def nfkc(text: Column) -> Column:
    """Apply Unicode NFKC normalisation: full-width `Ｇ` becomes `G`, half-width `ｶﾞ` becomes `ガ`.

    Spark has no built-in for this but bundles ICU, so the call runs in the JVM. `reflect` blocks predicate pushdown
    and is not allowed inside aggregate functions, so filter first and project the result to a column before
    aggregating it.
    """
    use_compatibility = lit(True)
    return when(
        text.isNotNull(),
        reflect(
            lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, use_compatibility
        ),
    )


def normalise_text(text: Column) -> Column:
    """Normalise manually entered text for comparison: apply NFKC and remove spaces, preserving case."""
    return replace_all(nfkc(text), " ")
