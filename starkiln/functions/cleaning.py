"""Column expressions that parse and clean the free-text fields of listings and reviews."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_like,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

# Boolean strings accepted in listing attributes. Case and surrounding ASCII whitespace are ignored.
TRUE_STRINGS = ("t", "true", "y", "yes", "1")
FALSE_STRINGS = ("f", "false", "n", "no", "0")

# The wifi values that reports distinguish.
WIFI_TERMS = ("paid", "no", "free")

# Matches a value that is optionally quoted as a Python string literal, such as u'free' or 'no'.
QUOTED_TERM = r"\A(?:u')?'?([^']*)'?\z"

# Java regex matches an enumerated character class with one table lookup, which is much faster than ranges.
NEITHER_LETTER_NOR_SPACE = f"[^{string.ascii_letters} ]"


def _matches_any(text: Column | str, values: tuple[str, ...]) -> Column:
    return regexp_like(text, lit(rf"(?i)\A\s*(?:{'|'.join(values)})\s*\z"))


def flag(text: Column | str) -> Column:
    """Parse a boolean: true for `TRUE_STRINGS` and false for everything else, including null."""
    return _matches_any(text, TRUE_STRINGS).eqNullSafe(True)


def nullable_flag(text: Column | str) -> Column:
    """Parse a nullable boolean: true for `TRUE_STRINGS`, false for `FALSE_STRINGS` and null otherwise."""
    return when(_matches_any(text, TRUE_STRINGS), True).when(
        _matches_any(text, FALSE_STRINGS), False
    )


def wifi_term(text: Column | str) -> Column:
    """Unquote a wifi value, returning an empty string if extra quotes remain and 'undefined' for null."""
    return coalesce(regexp_extract(text, QUOTED_TERM, 1), lit("undefined"))


def price_level(text: Column | str) -> Column:
    """Parse the price range as a single digit from 1 to 4, returning null for any other value."""
    return regexp_extract(text, r"\A *([1-4]) *\z", 1).try_cast("int")


def category_names(text: Column | str) -> Column:
    """Split on commas and deduplicate without trimming, so ' Food', 'Food' and '' are three distinct names."""
    return array_distinct(split(text, ","))


def clean_category_names(names: Column | str) -> Column:
    """Trim an array of category names and remove empty strings and duplicates."""
    return array_remove(array_distinct(transform(names, lambda name: trim(name))), "")


def shorter_than(text: Column | str, limit: int) -> Column:
    """Check if the text has fewer than `limit` code points. Checking byte length first avoids scanning most texts."""
    return (octet_length(text) < limit) | (length(text) < limit)


def letters_only(text: Column | str) -> Column:
    """Replace each character other than A-Z and a-z with a space."""
    return regexp_replace(text, NEITHER_LETTER_NOR_SPACE, " ")


def words(letters: Column | str) -> Column:
    """Split text already cleaned by `letters_only` into lowercase words, preserving their order."""
    return array_remove(split(lower(letters), " "), "")
