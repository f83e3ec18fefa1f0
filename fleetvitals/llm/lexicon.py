"""Match lexicon terms in text that may contain obfuscated words."""

import re
import unicodedata
from collections.abc import Sequence

import ahocorasick

# Homoglyphs of each Latin letter: lowercase Cyrillic and Greek letters, digits and symbols.
_HOMOGLYPHS = {
    "a": "аαɑ4@",
    "b": "вьβ8",
    "c": "сς",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιı1",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "пη",
    "o": "оο0",
    "p": "рρ",
    "r": "г",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
_LETTER_BY_HOMOGLYPH = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Uppercase Greek letters that resemble a different Latin letter than their lowercase forms do.
_LETTER_BY_UPPERCASE_HOMOGLYPH = {"Ζ": "Z", "Η": "H", "Ν": "N", "Υ": "Y"}

# Treat long runs of symbols as decoration rather than letter substitutions.
_SYMBOL_RUN_PATTERN = re.compile(r"[@$][@$][@$]+")
_EXCLAMATION_AS_I_PATTERN = re.compile(
    r"!(?:(?=[a-z])(?<=[a-z]!)|(?=[A-Z](?![a-z]))(?<=[A-Z]!))"
)


class _FoldingTable(dict):
    """A ``str.translate`` table: keeps letters, drops invisible characters, maps others to spaces."""

    def __missing__(self, code_point: int) -> str | None:
        character = _LETTER_BY_HOMOGLYPH.get(chr(code_point), chr(code_point))
        category = unicodedata.category(character)
        self[code_point] = (
            None if category == "Cf" else character if category[0] in "LMN" else " "
        )
        return self[code_point]


_FOLDING_TABLE = _FoldingTable()


def folded_words(text: str) -> list[str]:
    """Split ``text`` into lowercase words, normalizing homoglyphs and digits to Latin letters."""
    text = unicodedata.normalize("NFKC", text)
    for glyph, letter in _LETTER_BY_UPPERCASE_HOMOGLYPH.items():
        text = text.replace(glyph, letter)
    text = _EXCLAMATION_AS_I_PATTERN.sub("i", text)
    return _SYMBOL_RUN_PATTERN.sub(" ", text).lower().translate(_FOLDING_TABLE).split()


class Matcher:
    """An Aho-Corasick matcher for words and phrases. Terms ending in ``*`` match as prefixes."""

    def __init__(self, terms: Sequence[str], allowlist: Sequence[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        entries = [*enumerate(terms), *((None, phrase) for phrase in allowlist)]
        patterns = [
            (_term_to_pattern(term), index)
            for index, term in entries
            if folded_words(term)
        ]
        # The digit "1" is normalized to "i", but may also be a substitute for "l".
        variants = [(pattern.replace("l", "i"), index) for pattern, index in patterns]
        for pattern, index in variants + patterns:
            self._automaton.add_word(pattern, (index, len(pattern)))
        self._automaton.make_automaton()

    def hits(self, words: Sequence[str]) -> list[int]:
        """Return the term index of each match in normalized words, skipping allowlisted phrases."""
        if not len(self._automaton):
            return []
        matches, allowlisted_positions = [], set()
        for end, (index, length) in self._automaton.iter(f" {' '.join(words)} "):
            start = end + 1 - length
            if index is None:
                allowlisted_positions.update(range(start, end))
            else:
                matches.append((start, index))
        return [index for start, index in matches if start not in allowlisted_positions]


def _term_to_pattern(term: str) -> str:
    return f" {' '.join(folded_words(term))}{'' if term.endswith('*') else ' '}"
