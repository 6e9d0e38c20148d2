"""Normalize obfuscated spellings (homoglyphs and leetspeak) used to evade word lists."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

# Maps each ASCII letter to its lookalikes: digits, symbols, and Cyrillic, Greek and small-capital letters.
# Since 1 and | can mean either i or l, both letters are normalized to i.
HOMOGLYPHS = {
    "a": "4@аАαΑɑᴀ",
    "b": "8вВьЬβΒʙ",
    "c": "сСϲϹᴄ",
    "d": "ԁᴅ",
    "e": "3€еЕεΕᴇ",
    "g": "69ɡɢ",
    "h": "һнНΗʜ",
    "i": "1!|lLіІӏιΙıɪʟł",
    "j": "јЈϳᴊ",
    "k": "кКκΚᴋ",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "0оОοΟσøØᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "5$ѕЅꜱ",
    "t": "7тТτΤᴛ",
    "u": "υμᴜ",
    "v": "ѵνᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "2Ζᴢ",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Treat symbols as letters only before a letter or digit, and digits as letters only in words that aren't purely numeric.
_TRAILING_SYMBOLS_PATTERN = re.compile(r"[@$!|€](?<![@$!|€].)[@$!|€]*+(?!\w)")
_NUMBER_PATTERN = re.compile(r"[0-9](?<![\w@$!|€].)[0-9]*+(?![\w@$!|€])")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __init__(self, translate_char: Callable[[str], str]) -> None:
        self._rule = translate_char

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self._rule(chr(code_point))
        return self[code_point]


def _normalize_character(character: str) -> str:
    normalized = "".join(
        _HOMOGLYPH_TO_LETTER.get(char, char)
        for char in unicodedata.normalize(
            "NFKC", _HOMOGLYPH_TO_LETTER.get(character, character)
        )
    )
    categorized = (
        (_HOMOGLYPH_TO_LETTER.get(char, char), unicodedata.category(char))
        for char in normalized.casefold()
    )
    return "".join(
        char if category[0] in "LM" else " "
        for char, category in categorized
        if category not in ("Mn", "Cf")
    )


def _to_base_letter(letter: str) -> str:
    base, *marks = unicodedata.normalize("NFD", letter)
    return (
        _HOMOGLYPH_TO_LETTER.get(base, base)
        if all(unicodedata.category(mark) == "Mn" for mark in marks)
        else letter
    )


_TO_PLAIN = _LazyTranslationTable(_normalize_character)
_TO_BARE = _LazyTranslationTable(_to_base_letter)


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, removing invisible characters and mapping homoglyphs to ASCII letters."""
    composed = unicodedata.normalize("NFC", text)
    return (
        _NUMBER_PATTERN.sub(" ", _TRAILING_SYMBOLS_PATTERN.sub(" ", composed))
        .translate(_TO_PLAIN)
        .split()
    )


def without_accents(folded: str) -> str:
    """Strip accents from normalized text, preserving character offsets."""
    return folded.translate(_TO_BARE)
