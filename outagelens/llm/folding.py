"""Normalize obfuscated words (homoglyphs, leetspeak, accents) to a canonical spelling."""

import re
import unicodedata

# Upper- and lowercase homoglyphs of each Latin letter, from Cyrillic, Greek and other scripts.
_HOMOGLYPHS = {
    "a": "АаΑαɑᴀ",
    "b": "ВвЬьΒβʙ",
    "c": "Ссϲᴄ",
    "d": "Ԁԁᴅđ",
    "e": "ЕеΕεᴇ",
    "g": "ɡɢ",
    "h": "НнҺһΗʜ",
    "i": "ІіӀӏΙιıɪ",
    "j": "Јјϳᴊ",
    "k": "КкΚκᴋ",
    "l": "ʟł",
    "m": "МмΜᴍ",
    "n": "Νηпɴ",
    "o": "ОоΟοᴏø",
    "p": "РрΡρᴘ",
    "q": "Ԛԛ",
    "r": "гʀ",
    "s": "Ѕѕꜱ",
    "t": "ТтΤτᴛ",
    "u": "υսᴜ",
    "v": "Ѵѵνᴠ",
    "w": "Ԝԝωᴡ",
    "x": "ХхΧχ",
    "y": "УуΥγʏ",
    "z": "Ζᴢ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Leetspeak digits and symbols, and the letters they represent.
_STAND_INS = "01345789@$!|"
_MEANT = "oieastbgasii"
_LEET_SUBSTITUTIONS = str.maketrans(_STAND_INS, _MEANT)
_SYMBOLS_TO_SPACES = str.maketrans("@$!|", "    ")
_LEET_RUN_PATTERN = re.compile(r"[0-9@$!|]+")


def fold(text: str) -> str:
    """Normalize text to lowercase words, separated and surrounded by single spaces.

    Accents and invisible characters are removed, and compatibility forms and homoglyphs are mapped
    to Latin letters. The confusable characters 1, I and l all map to i. Digits and symbols are read
    as leetspeak only when adjacent to a letter, so ``1d10t`` is decoded but ``455`` and a trailing
    ``!`` are not.
    """
    normalized = _LEET_RUN_PATTERN.sub(_substitute_leet, text.translate(_FOLD_CACHE))
    return f" {' '.join(normalized.split())} "


def _substitute_leet(match: re.Match) -> str:
    text, (start, end), run = match.string, match.span(), match[0]
    after_letter = text[start - 1 : start].isalpha()
    before_letter = text[end : end + 1].isalpha()
    if not (after_letter or before_letter):
        return run.translate(_SYMBOLS_TO_SPACES)
    run = run if after_letter else " " + run.lstrip("!|")
    run = run if before_letter else run.rstrip("!|") + " "
    return run.translate(_LEET_SUBSTITUTIONS)


class _CharacterFoldCache(dict):
    """A lazily populated translation table from code points to their normalized forms."""

    def __missing__(self, codepoint: int) -> str:
        chars = _HOMOGLYPH_TO_LATIN.get(chr(codepoint)) or unicodedata.normalize(
            "NFKD", chr(codepoint)
        )
        self[codepoint] = "".join(map(self._plain, chars)).replace("l", "i")
        return self[codepoint]

    @staticmethod
    def _plain(char: str) -> str:
        if unicodedata.category(char) in ("Mn", "Mc", "Me", "Cf"):
            return ""
        if char.isalnum() or char in _STAND_INS:
            return _HOMOGLYPH_TO_LATIN.get(char) or _HOMOGLYPH_TO_LATIN.get(
                char.lower(), char.lower()
            )
        return " "


_FOLD_CACHE = _CharacterFoldCache()
