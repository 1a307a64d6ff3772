"""Column expressions for post text and its entities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_punctuation(text: str) -> Column:
    """Remove only the 32 ASCII punctuation characters."""
    return F.regexp_replace(text, r"\p{Punct}+", "")


def distinct_words(text: str) -> Column:
    """Return the distinct uppercased words, or null for null input.

    A word is a run of letters and their combining marks.
    """
    words = F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{M}]*+"), 0)
    return F.array_distinct(F.transform(words, lambda word: F.upper(word)))


def hashtags(entities: str) -> Column:
    """Return a post's uppercased hashtags, preserving order and duplicates; never null."""
    tags = f"transform(array_compact({entities}.hashtags.tag), tag -> upper(tag))"
    return F.expr(f"coalesce({tags}, array())")


def mentioned_accounts(entities: str) -> Column:
    """Return the distinct account ids a post mentions, dropping any that aren't canonical bigints."""
    cast_id = (
        "id -> IF(string(try_cast(id AS bigint)) = id, try_cast(id AS bigint), NULL)"
    )
    return F.expr(
        f"array_distinct(array_compact(transform({entities}.mentions.id, {cast_id})))"
    )


def keyword_matcher(keyword: str) -> Column:
    """Build a reusable matcher for :func:`matches_keyword`; null if the keyword is null or empty.

    As in SQL LIKE, ``%`` matches any sequence of characters, ``_`` matches one character, and a
    backslash escapes either wildcard or itself. LIKE is avoided because Spark recompiles a pattern
    that comes from a column for every row, and because it backtracks on every ``%``. Here, atomic
    groups match each segment once, at its first occurrence after the previous segment.
    """
    tokens = rf"regexp_extract_all(upper({keyword}), r'(?s)\\[%_\\]|.', 0)"
    regex_parts = rf"""transform({tokens}, token -> CASE token
        WHEN '%' THEN ')(?>.*?'
        WHEN '_' THEN '.'
        ELSE regexp_replace(right(token, 1), r'\p{{Punct}}', r'\\$0') END)"""
    regex = rf"concat(r'(?s)\A(?>.*?', array_join({regex_parts}, ''), ')')"
    literals = rf"split(upper({keyword}), r'[%_\\]')"
    longest = (
        f"array_max(transform({literals}, piece -> struct(length(piece), piece))).piece"
    )
    matcher = f"struct({longest} AS literal, IF(size({literals}) > 1, {regex}, NULL) AS regex)"
    return F.expr(f"IF({keyword} != '', {matcher}, NULL)")


def matches_keyword(upper_text: str, matcher: str) -> Column:
    """Check whether uppercased text contains the keyword; false if either is null.

    A substring prefilter on the keyword's longest literal segment skips the regex for most rows.
    """
    regex_match = (
        f"{matcher}.regex IS NULL OR regexp_instr({upper_text}, {matcher}.regex) > 0"
    )
    return F.expr(
        f"coalesce(contains({upper_text}, {matcher}.literal) AND ({regex_match}), false)"
    )
