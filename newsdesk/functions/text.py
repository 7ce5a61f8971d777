"""Column expressions for tokenizing headlines and extracting byline authors and article tags."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
)

from newsdesk.functions import ColumnOrName

# Default stop words for headline analyses.
STOP_WORDS = tuple("""
    a about after all an and are as at be been before between but by down during for from he her
    his how if in into is it its just more most new no not of off on one or our out over said says
    she some that the their them they this three through to two under up us was we were what when
    where which while who whom whose with year years yes you your
    """.split())
MIN_WORD_LENGTH = 3

# Whitespace includes Unicode whitespace and the four separator controls U+001C to U+001F.
_NEITHER_LETTER_NOR_SPACE = r"(?U)[^a-z\s\x1c-\x1f]"


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text and keep only a-z and whitespace: `U.S.-China` becomes `uschina`."""
    return regexp_replace(lower(text), _NEITHER_LETTER_NOR_SPACE, "")


def split_words(normalized_text: ColumnOrName) -> Column:
    """Split normalised text on whitespace, returning an empty array for null or blank text."""
    return regexp_extract_all(coalesce(normalized_text, lit("")), lit("[a-z]+"), 0)


def is_meaningful(
    word: Column,
    stop_words: Collection[str] = STOP_WORDS,
    min_length: int = MIN_WORD_LENGTH,
) -> Column:
    """Check whether a normalised word meets the minimum length and is not a stop word."""
    return (octet_length(word) >= min_length) & ~word.isin(sorted(stop_words))


def meaningful_words(
    words: ColumnOrName,
    stop_words: Collection[str] = STOP_WORDS,
    min_length: int = MIN_WORD_LENGTH,
) -> Column:
    """Drop short words and stop words from an array of normalised words."""
    return F.filter(words, lambda word: is_meaningful(word, stop_words, min_length))


def tokenize(
    text: ColumnOrName,
    stop_words: Collection[str] = STOP_WORDS,
    min_length: int = MIN_WORD_LENGTH,
) -> Column:
    """Tokenize text and drop short words and stop words, preserving order and duplicates."""
    return meaningful_words(split_words(normalize_text(text)), stop_words, min_length)


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and trim surrounding spaces."""
    return trim(lower(name))


def byline_authors(byline: ColumnOrName) -> Column:
    """Extract the distinct lowercase author names from a byline such as `By A, B and C`."""
    normalized = trim(regexp_replace(lower(coalesce(byline, lit(""))), " {2,}", " "))
    names = split(regexp_replace(normalized, "^by ", ""), ",| and ")
    return array_distinct(array_remove(transform(names, lambda name: trim(name)), ""))


def distinct_tags(keywords: Column) -> Column:
    """Return an article's distinct `(name, value)` keyword pairs, including incomplete ones."""
    pairs = arrays_zip(keywords["name"].alias("name"), keywords["value"].alias("value"))
    return array_distinct(pairs)


def is_complete_tag(tag: Column) -> Column:
    """Check whether a tag's name and value are both non-null and non-empty."""
    return (tag["name"] != "") & (tag["value"] != "")
