"""Normalize obfuscated spellings, such as leetspeak ("1d10t") or Cyrillic homoglyphs, to a canonical form."""

import re
import unicodedata

# Cyrillic, Greek and other letters that are visually confusable with a Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВвΒЬ",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНнΗ",
    "i": "іІιΙıɩ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏłŁ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟøØ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# Leetspeak substitutions. Since 1 can mean either i or l, both letters are folded to i.
DIGIT_TO_LETTER = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}
LEET_SYMBOLS = "".join(SYMBOL_TO_LETTER)

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TO_LETTERS = str.maketrans(DIGIT_TO_LETTER | SYMBOL_TO_LETTER)
_SYMBOLS_TO_SPACES = str.maketrans(dict.fromkeys(LEET_SYMBOLS, " "))
_LEET_RUN_PATTERN = re.compile(f"[0-9{LEET_SYMBOLS}][0-9{LEET_SYMBOLS}]*")


class _CharacterFoldingTable(dict):
    """A lazily populated ``str.translate`` table that covers all of Unicode."""

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", _HOMOGLYPH_TO_LATIN.get(chr(code_point), chr(code_point))
        )
        letters = "".join(
            _HOMOGLYPH_TO_LATIN.get(char) or _HOMOGLYPH_TO_LATIN.get(char.lower(), char)
            for char in decomposed
        ).casefold()
        self[code_point] = "".join(map(_fold_character, letters.replace("l", "i")))
        return self[code_point]


_FOLDING_TABLE = _CharacterFoldingTable()


def fold_and_tokenize(text: str) -> list[str]:
    """Split text into words after normalizing case, accents, invisible characters, homoglyphs and leetspeak.

    Digits are decoded only when adjacent to a letter, so standalone numbers are preserved. Symbols at the end of a word
    are treated as punctuation.
    """
    return _LEET_RUN_PATTERN.sub(
        _decode_leet_run, text.translate(_FOLDING_TABLE)
    ).split()


def _fold_character(character: str) -> str:
    category = unicodedata.category(character)
    if unicodedata.combining(character) or category == "Cf":
        return ""
    return character if category[0] in "LMN" or character in LEET_SYMBOLS else " "


def _decode_leet_run(run: re.Match) -> str:
    text, (start, end) = run.string, run.span()
    if text[end : end + 1].isalpha():
        return run[0].translate(_LEET_TO_LETTERS)
    if text[start - 1 : start].isalpha():
        return run[0].rstrip(LEET_SYMBOLS).translate(_LEET_TO_LETTERS) + " "
    return run[0].translate(_SYMBOLS_TO_SPACES)
