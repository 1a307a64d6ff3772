"""Words, word n-grams and passages of texts, as hashes, for comparing texts inside a task."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ASCII_PUNCTUATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Latin-1, general and CJK punctuation; then kana and ideographs, which are a word each.
_UNICODE_PUNCTUATION = re.compile(r"[\u00a1-\u00bf\u2000-\u206f\u3000-\u303f]")
_CJK_CHARACTER = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")


def word_hashes(text: bytes | None) -> np.ndarray:
    """A hash for each word, regardless of case, punctuation, spacing and Unicode form."""
    plain = unicodedata.normalize(
        "NFKC", (text or b"").decode(errors="replace")
    ).casefold()
    data = plain.encode()
    # The first bytes of those characters in UTF-8; looking for them is far cheaper than a pattern.
    if any(byte in data for byte in b"\xc2\xe2\xe3\xe4\xe5\xe6\xe7\xe8\xe9"):
        data = _CJK_CHARACTER.sub(
            r" \g<0> ", _UNICODE_PUNCTUATION.sub(" ", plain)
        ).encode()
    words = data.translate(_ASCII_PUNCTUATION_TABLE).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words."""
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for shift in range(n):
        grams = grams * _HASH_MULTIPLIER + words[shift : shift + len(grams)]
    return grams.view(np.int64)


def ngram_overlap(part: np.ndarray, surroundings: np.ndarray, n: int) -> float:
    """The share of the words of ``part`` in runs of ``n`` words that ``surroundings`` has too.

    A shorter part must be there as a whole, and an empty one has no overlap.
    """
    if not (n := min(n, len(part))):
        return 0.0
    shared = np.isin(ngram_hashes(part, n), ngram_hashes(surroundings, n))
    return np.count_nonzero(np.convolve(shared, np.ones(n))) / len(part)


class Passages:
    """Texts cut into passages of two strides, one starting at every stride.

    Any stretch of up to ``stride`` words thus lies wholly within a passage.
    """

    def __init__(self, texts: Sequence[np.ndarray], stride: int):
        self.texts, self._stride = texts, stride
        lengths = np.array([len(text) for text in texts])
        self._word_bounds = np.concatenate([[0], np.cumsum(lengths)])
        self._passage_bounds = np.concatenate([[0], np.cumsum(-(-lengths // stride))])

    def grams(self, n: int) -> np.ndarray:
        """The n-grams of all texts laid end to end."""
        return ngram_hashes(np.concatenate(self.texts), n)

    def holding(self, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Pair the n-grams at ``places`` with their passages. One across two texts has none."""
        text = np.searchsorted(self._word_bounds, places, side="right") - 1
        whole = places + n <= self._word_bounds[text + 1]
        places, text = places[whole], text[whole]
        step = (places - self._word_bounds[text]) // self._stride
        passage = self._passage_bounds[text] + step
        return np.append(places, places[step > 0]), np.append(
            passage, passage[step > 0] - 1
        )

    def locate(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each passage's text, and its first word there."""
        text = np.searchsorted(self._passage_bounds, passages, side="right") - 1
        return text, (passages - self._passage_bounds[text]) * self._stride
