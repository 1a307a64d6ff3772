"""A weighted lexicon of offensive terms, with matching that handles obfuscated text."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick

# Default offensive terms, grouped by weight. A trailing * marks a prefix match.
_SEED_TERMS_BY_WEIGHT = {
    1.0: "idiot*, moron, morons, moronic, imbecil*, asshole*, bastard, bastards, bitch, bitches, "
    "fuck*, motherfuck*, scum, scumbag*, dumbass*, shithead*, kill yourself, piece of shit, "
    "connard*, salope, salopard*, abruti, arschloch*, dummkopf*, hurensohn*, gilipollas, pendejo*",
    0.8: "stupid, loser, losers, worthless, pathetic, shit, shut up, go to hell, estúpido",
    0.6: "disgusting, trash, clown, clowns, dumb, jerk, garbage, crap",
}
SEED_TERMS = {
    term: weight
    for weight, terms in _SEED_TERMS_BY_WEIGHT.items()
    for term in terms.split(", ")
}
# Allowlist of phrases in which these terms are harmless.
EXCEPTIONS = (
    *("trash can*", "trash bin*", "trash bag*", "trash collect*", "out the trash"),
    *("garbage can*", "garbage truck*", "garbage collect*", "pond scum", "soap scum"),
    *("circus clown*", "clown fish", "jerk chicken", "knee jerk", "clean and jerk"),
    *("idiot proof", "dumb luck", "pathetic fallacy", "winners and losers"),
)

# Cyrillic, Greek and Latin homoglyphs, mapped to the ASCII letters they resemble.
_HOMOGLYPHS = {
    "авекмнорстухіјѕԁԛԝһӏ": "abekmhopctyxijsdqwhl",
    "αβεηικνορτυχωϲ": "abenikvoptuxwc",
    "ıɡɑøđłħ": "igaodlh",
}
# Drop combining marks and zero-width characters; treat other punctuation as word separators.
_UNICODE_FOLD_TABLE = (
    dict.fromkeys(
        [*range(0x80, 0xC0), *range(0x2000, 0x2070), *range(0x3000, 0x3040)], " "
    )
    | dict.fromkeys([*range(0x2600, 0x27C0), *range(0x1F300, 0x1FB00)], " ")
    | dict.fromkeys(
        [*range(0x300, 0x370), *range(0x200B, 0x2010), 0xAD, 0x2060, 0xFE0F, 0xFEFF]
    )
    | str.maketrans("".join(_HOMOGLYPHS), "".join(_HOMOGLYPHS.values()))
)
# Leetspeak substitutions. 1 can stand for i or l, so both letters are normalized to i.
_SUBSTITUTES = "0134578@$!l"
_LETTERS = "oieastbasii"
_SEPARATORS = "".join(sorted(set(string.punctuation) - set(_SUBSTITUTES)))
_ASCII_FOLD_TABLE = bytes.maketrans(
    (_SUBSTITUTES + _SEPARATORS).encode(), (_LETTERS + " " * len(_SEPARATORS)).encode()
)
# Uses that are not leetspeak: numbers, runs of symbols, and exclamation marks outside a word.
_NON_LEET_PATTERN = re.compile(
    rb"(?<![a-z0-9@$])[0-9]++(?![a-z@$])|[@$]{3,}|!++(?![a-z0-9])|!{2,}"
)

# Smoothing term added to the word count, so that one word cannot dominate a very short text.
PADDING_WORDS = 30


def normalize_words(text: bytes) -> list[bytes]:
    """Split text into words, normalizing case, homoglyphs and leetspeak."""
    casefolded = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    data = (
        casefolded
        if casefolded.isascii()
        else casefolded.translate(_UNICODE_FOLD_TABLE)
    ).encode()
    if any(byte in data for byte in b"0123456789@$!"):
        data = _NON_LEET_PATTERN.sub(b" ", data)
    return data.translate(_ASCII_FOLD_TABLE).split()


@dataclass(frozen=True)
class Lexicon:
    """Weighted ``terms``, plus an allowlist of ``exceptions`` within which matches are ignored.

    Each entry is a word or phrase; a trailing ``*`` makes it a prefix match. ``threshold`` is the
    minimum density at which a text is classified as toxic.
    """

    terms: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = EXCEPTIONS
    threshold: float = 0.008

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(self.terms.items(), key=lambda entry: entry[1])
        for entry, weight in [
            *terms_by_weight,
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if normalized := b" ".join(normalize_words(entry.encode())).decode():
                key = f" {normalized}" if entry.endswith("*") else f" {normalized} "
                automaton.add_word(key, (len(key), weight))
        automaton.make_automaton()
        return automaton

    def density(self, text: bytes) -> float:
        """Return the total weight of matched terms divided by the smoothed word count.

        If several terms start at the same word, only the highest weight counts.
        """
        if not self._automaton:
            return 0.0
        words = normalize_words(text)
        weights = {}
        allowlisted_offsets = set()
        for end, (length, weight) in self._automaton.iter(
            f" {b' '.join(words).decode()} "
        ):
            start = end - length + 1
            if weight is None:
                allowlisted_offsets.update(range(start, end))
            else:
                weights[start] = max(weight, weights.get(start, 0.0))
        total_weight = sum(
            weight
            for start, weight in weights.items()
            if start not in allowlisted_offsets
        )
        return total_weight / (len(words) + PADDING_WORDS)
