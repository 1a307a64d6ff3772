"""Language-agnostic text statistics that distinguish prose from spam, lists and noise.

Each statistic is either a ratio or ``log2(1 + x)``, scaled by 1000 and stored as an integer.
"""

from __future__ import annotations

import math
import unicodedata
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from hustings.llm.documents import apply_text_udf

# Character classes by Unicode category. Entries in _EXPLICIT_CHARACTERS take precedence.
_UNICODE_CATEGORIES = {
    "lower_case": ("Ll",),
    "upper_case": ("Lu", "Lt"),
    "other_letters": ("Lo", "Lm", "M"),
    "digits": ("N",),
    "punctuation": ("P",),
    "symbols": ("S",),
    "spaces": ("Z",),
    "controls": ("C",),
}
_EXPLICIT_CHARACTERS = {
    "spaces": "\t\n\v\f\r",
    "symbols": "#%&*@\\_",
    "stops": ".?。？",
    "commas": ",;、，",
    "exclamations": "!！",
}
_CHARACTER_CLASSES = list(_UNICODE_CATEGORIES | _EXPLICIT_CHARACTERS)
# Code points outside the BMP (mostly emoji) are clipped to this one, so they count as symbols.
_MAX_CODE_POINT = 0xFFFD

STATISTICS = (
    *("log_chars", "log_words", "log_lines", "log_word_length", "log_longest_word"),
    *("distinct_words", "top_word", "short_words", "repeated_triples"),
    *("repeated_lines", "short_lines", "finished_lines", "links", "compressed_size"),
    *_CHARACTER_CLASSES,
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` array with the full text's ``STATISTICS``, all 0 if null or empty."""
    class_table = _build_character_class_table()
    return docs.withColumn(
        "statistics",
        apply_text_udf(lambda t: _compute_statistics(t, class_table), "array<short>"),
    )


def _build_character_class_table() -> np.ndarray:
    categories = np.array(
        [unicodedata.category(chr(n)) for n in range(_MAX_CODE_POINT + 1)]
    )
    class_table = np.zeros(len(categories), np.uint8)
    for class_name, prefixes in _UNICODE_CATEGORIES.items():
        for prefix in prefixes:
            class_table[np.strings.startswith(categories, prefix)] = (
                _CHARACTER_CLASSES.index(class_name)
            )
    for class_name, characters in _EXPLICIT_CHARACTERS.items():
        class_table[list(map(ord, characters))] = _CHARACTER_CLASSES.index(class_name)
    return class_table


def _compute_statistics(text: bytes, class_table: np.ndarray) -> list[int]:
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    class_counts = np.bincount(
        class_table.take(code_points, mode="clip"), minlength=len(_CHARACTER_CLASSES)
    ).tolist()
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_counts = Counter(words)
    length_counts = Counter(map(len, words))
    n_trigrams = max(len(words) - 2, 0)
    word_bytes = sum(length * n for length, n in length_counts.items())

    size_metrics = (
        *(len(code_points), len(words), len(lines)),
        *(word_bytes / max(len(words), 1), max(length_counts, default=0)),
    )
    ratios = (
        (len(word_counts), len(words)),
        (max(word_counts.values(), default=0), len(words)),
        (length_counts[1] + length_counts[2] + length_counts[3], len(words)),
        (n_trigrams - len(set(zip(words, words[1:], words[2:]))), n_trigrams),
        (len(lines) - len(set(lines)), len(lines)),
        (sum(len(line) < 30 for line in lines), len(lines)),
        (sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines), len(lines)),
        (text.count(b"://"), len(words)),
        (len(zlib.compress(text, 1)), len(text)),
        *((count, len(code_points)) for count in class_counts),
    )
    return [
        *(round(1000 * math.log2(1 + value)) for value in size_metrics),
        *(
            1000 * min(numerator, denominator) // max(denominator, 1)
            for numerator, denominator in ratios
        ),
    ]
