"""Text features and tokenising with built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 22 stop words removed before counting words.
STOP_WORDS = (
    "a", "and", "are", "but", "for", "have", "i", "in", "is", "it", "my",
    "not", "of", "on", "that", "the", "they", "this", "to", "very", "was", "with",
)

# A word: a run of two or more Unicode letters, decimal digits or '_'.
WORD_PATTERN = r"[\p{L}\p{Nd}_]{2,}"
ALL_DIGITS = r"\A\p{Nd}+\z"
# ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
ASCII_SPACE_RUN = "[ \t\n\u000b\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_length(c: Column | str) -> Column:
    """Number of Unicode code points; NULL for NULL."""
    return F.char_length(_col(c))


def word_count(c: Column | str) -> Column:
    """Pieces after splitting on runs of ASCII white space, empty edge pieces included.

    '' gives 1, 'a b' 2 and ' a b ' 4; NULL stays NULL.
    """
    c = _col(c)
    return F.when(c.isNotNull(), F.size(F.split(c, ASCII_SPACE_RUN, -1)))


def tokenize(c: Column | str, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Lower-cased word tokens in text order, repeats kept, stop words and numbers dropped."""
    words = F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(words, lambda w: ~F.array_contains(stops, w) & ~w.rlike(ALL_DIGITS))


def contains_keyword(c: Column | str, keyword: str) -> Column:
    """Case-insensitive literal substring test; NULL text never matches."""
    c = _col(c)
    return c.isNotNull() & F.contains(F.lower(c), F.lit(keyword.lower()))
