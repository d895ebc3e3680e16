"""Text normalization and predicates. Trimming removes spaces only; tabs are preserved."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, translate, trim, upper

from funnelhouse.functions.columns import ColumnOrName, all_of, as_column


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and uppercase text for matching codes and names."""
    return upper(trim(text))


def not_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-space character. Null input returns false."""
    return coalesce(trim(text) != "", lit(False))


def is_null_or_not_in(value: ColumnOrName, denylist: Iterable[str | int]) -> Column:
    """Check whether the value is null or absent from the denylist."""
    return coalesce(~as_column(value).isin(*denylist), lit(True))


def contains_none(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains none of the substrings.

    Null input returns null, so a filter drops the row.
    """
    text = as_column(text)
    return all_of(~text.contains(substring) for substring in substrings)


def digits_only(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9, preserving leading zeros."""
    return regexp_replace(text, "[^0-9]+", "")


def normalize_words(text: ColumnOrName) -> Column:
    """Normalize text to uppercase, unaccented words separated by single spaces."""
    unaccented = translate(upper(text), "ÁÀÉÈÍÏÓÒÚÜÑÇ", "AAEEIIOOUUNC")
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))
