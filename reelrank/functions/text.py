"""Parse raw text into values and terms. Unparseable text yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    rtrim,
    split,
    when,
)

from reelrank.functions.numbers import as_column, finite_or_null

# Trim the space and every control character below it; no-break spaces are preserved.
TRIM_CHARS = "".join(map(chr, range(0x21)))
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[\x00-\x20]*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?[\x00-\x20]*+\z"

# Genre terms are delimited by a pipe or ASCII whitespace.
TERM_SEPARATORS = "| \t\n\x0b\f\r"


def trimmed(text: Column | str) -> Column:
    """Strip ``TRIM_CHARS`` from both ends of the text."""
    return btrim(text, lit(TRIM_CHARS))


def integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign and no surrounding whitespace."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def padded_integer(text: Column) -> Column:
    """Trim the text and parse it as an integer."""
    return integer(trimmed(text))


def decimal(text: Column) -> Column:
    """Parse a finite double in plain or scientific notation, ignoring surrounding ``TRIM_CHARS``."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def utf8_text(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(as_column(payload).cast("string"))


def genre_terms(genres: Column | str) -> Column:
    """Split a genre list into lowercase terms.

    Empty terms are kept, except trailing ones. A movie without genres has one empty term, which makes
    such movies similar to each other; a list containing only separators has no terms.
    """
    text = lower(coalesce(genres, lit("")))
    stripped = rtrim(text, lit(TERM_SEPARATORS))
    return when((stripped == "") & (text != ""), array()).otherwise(
        split(stripped, f"[{TERM_SEPARATORS}]")
    )
