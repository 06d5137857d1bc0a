"""Text cleaning, matching and tagging."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
)

from wardflow.functions.columns import ColumnOrName

UNKNOWN_LABEL = "(unknown)"
ALL_LABEL = "(all)"


def clean_text(text: ColumnOrName) -> Column:
    """Remove every CR, LF and tab, then trim leading and trailing spaces. Case and other whitespace are preserved."""
    return trim(translate(text, "\r\n\t", ""))


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a person's name and collapse repeated spaces."""
    return lower(regexp_replace(trim(name), " {2,}", " "))


def contains_phrase(text: ColumnOrName, phrase: str) -> Column:
    """Check whether the text contains `phrase`, ignoring case. Null text returns false."""
    return coalesce(lower(text).contains(phrase.lower()), lit(False))


def tag_keywords(text: ColumnOrName, phrases: Sequence[str]) -> Column:
    """Return an array of the `phrases` found in the text, ignoring case, in the order given."""
    matches = [
        when(contains_phrase(text, phrase), phrase).otherwise("") for phrase in phrases
    ]
    return array_remove(array(*matches), "")
