"""Text expressions for the two tokenization profiles.

``ascii`` profile: lowercase, tokens are maximal runs of ``[a-z0-9_]``; every
other character (accented letters included) separates tokens.

``unicode`` profile: lowercase, every run of characters that are not Unicode
letters, numbers or underscore becomes one space, split on single spaces, drop
empty pieces; the vectorizer then ignores one-character tokens.

All functions return Spark ``Column`` expressions, so they run inside the JVM
and fuse into the scan's projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_TOKEN = "[a-z0-9_]+"
NON_WORD_RUN = "[^\\p{L}\\p{N}_]+"
RUN = r"( [^ ]*+)\1*(?= |$)"
ASCII_WORD = "^[a-z0-9_]+$"


def question_text(title: Column | str = "Title", body: Column | str = "Body") -> Column:
    """Title, one space, body; a null part counts as the empty string."""
    return F.concat(F.coalesce(F.col(title) if isinstance(title, str) else title, F.lit("")),
                    F.lit(" "),
                    F.coalesce(F.col(body) if isinstance(body, str) else body, F.lit("")))


def ascii_tokens(text: Column) -> Column:
    """Lowercase ASCII word tokens in order of appearance, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(ASCII_TOKEN), 0)


def normalize_unicode(text: Column) -> Column:
    """Lowercase and turn each run of non-word characters into one space (no trim)."""
    return F.regexp_replace(F.lower(text), NON_WORD_RUN, " ")


def split_spaces(text: Column) -> Column:
    """Split on single spaces and drop empty pieces."""
    return F.array_remove(F.split(text, " "), "")


def unicode_tokens(text: Column) -> Column:
    return split_spaces(normalize_unicode(text))


def drop_words(tokens: Column, words: Iterable[str]) -> Column:
    """Remove tokens found in ``words``; order and repeats of the rest are kept.

    The word list is inlined as an ``IN`` set, which the optimizer turns into a
    hash-set lookup, so the filter costs one probe per token.
    """
    words = sorted(set(words))
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def long_tokens(tokens: Column, min_chars: int = 2) -> Column:
    """Keep tokens of at least ``min_chars`` code points."""
    return F.filter(tokens, lambda t: F.length(t) >= min_chars)


def term_counts(tokens: Column) -> Column:
    """Each distinct token with its number of occurrences: ``array<struct<term, n>>``, in order of the terms.

    Sorted and joined by spaces, the occurrences of a token follow one another,
    so one pattern finds each run, and its length tells the number.  Tokens hold
    no spaces.
    """
    runs = F.regexp_extract_all(F.concat(F.lit(" "), F.array_join(F.sort_array(tokens), " ")), F.lit(RUN), F.lit(0))
    return F.transform(F.filter(runs, lambda r: r != " "), _counted)


def _counted(run: Column) -> Column:
    term = F.split(run, " ", 3)[1]
    return F.struct(term.alias("term"), (F.length(run) / (F.length(term) + 1)).cast("int").alias("n"))


def join_tokens(tokens: Column) -> Column:
    return F.array_join(tokens, " ")
