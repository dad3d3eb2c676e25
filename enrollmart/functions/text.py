"""Text canonicalization as native Spark expressions.

Spark has no Unicode normalization function, so canonical decomposition (NFD)
followed by the deletion of combining marks is built from ``unicodedata``.
Plain ASCII text, most of what there is, needs none of it and is passed on.
Characters that reduce to one base character go through one ``translate``
map.  The rest reduce to several: Hangul syllables, whose parts follow from
arithmetic, and a short list of others.  Only texts that hold such a character
are taken apart.
"""

from __future__ import annotations

import functools
import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, plus the four separators U+001C..U+001F
# that Python's str.strip also removes.
WHITESPACE_CLASS = (
    r"\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# The same characters as one string, for btrim, which treats its argument as a set.
WHITESPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_NOT_WORD = rf"[^a-z0-9{WHITESPACE_CLASS}]"
# What that class holds of ASCII, as a string for translate.
_ASCII_MARKS = "".join(c for c in map(chr, range(128)) if not re.match(r"[a-z0-9\s]", c))
# Western characters with nothing to fold, such as 'ß', '°' and dashes.
_UNFOLDED = "".join(
    c for c in map(chr, (*range(0xA1, 0x250), *range(0x2010, 0x2028), 0x20AC)) if unicodedata.normalize("NFKD", c) == c
)


@functools.lru_cache(maxsize=1)
def accent_map() -> tuple[str, str]:
    """(from, to) strings for ``translate``: decomposable characters to their base.

    Characters that reduce to nothing come last in ``from``, beyond the end of
    ``to``, which makes ``translate`` delete them.
    """
    src, dst, drop = [], [], []
    for code in range(0x00C0, 0x10000):
        ch = chr(code)
        if unicodedata.category(ch) == "Mn":
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        elif not base:
            drop.append(ch)
    return "".join(src) + "".join(drop), "".join(dst)


@functools.lru_cache(maxsize=1)
def latin_map() -> tuple[str, str]:
    """The part of :func:`accent_map` that Western languages use: small letters to a-z.

    ``translate`` compares its maps for every text, so a short one is much faster.
    """
    pairs = [(a, b) for a, b in zip(*accent_map()) if a < "\u0180" and "a" <= b <= "z"]
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


@functools.lru_cache(maxsize=1)
def expansions() -> dict[str, str]:
    """Characters that ``translate`` cannot reduce, but for Hangul: to several base characters, or beyond U+FFFF."""
    found = {}
    for code in (*range(0x00C0, 0xAC00), *range(0xD7A4, 0xD800), *range(0xE000, sys.maxunicode + 1)):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if decomposed != ch and (len(base) > 1 or code > 0xFFFF):
            found[ch] = base
    return found


def _code_unit(number: Column) -> Column:
    """The character with the given code below U+10000."""
    return F.decode(F.unhex(F.lpad(F.hex(number), 4, "0")), "UTF-16BE")


def _expanded(col: Column) -> Column:
    """Hangul syllables and the characters of :func:`expansions` replaced by their base characters."""
    others = F.str_to_map(F.lit("\n".join(f"{ch}\t{base}" for ch, base in expansions().items())), F.lit("\n"), F.lit("\t"))

    def reduced(ch: Column) -> Column:
        syllable = F.ascii(ch) - 0xAC00
        tail = syllable % 28
        parts = F.concat(
            _code_unit(0x1100 + F.floor(syllable / 588)),
            _code_unit(0x1161 + F.floor(syllable % 588 / 28)),
            F.when(tail > 0, _code_unit(0x11A7 + tail)).otherwise(""),
        )
        return F.when(syllable.between(0, 11171), parts).otherwise(F.coalesce(F.try_element_at(others, ch), ch))

    return F.array_join(F.transform(F.split(col, ""), reduced), "")


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (a character-set trim, no regex)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def base_letters(col: Column) -> Column:
    """Decomposable characters replaced by their base characters; stand-alone marks stay."""
    src, dst = accent_map()
    rare = r"[\x{AC00}-\x{D7A3}" + "".join(f"\\x{{{ord(c):X}}}" for c in expansions()) + "]"
    return F.when(_is_ascii(col), col).when(col.rlike(rare), F.translate(_expanded(col), src, dst)).otherwise(F.translate(col, src, dst))


def _is_ascii(col: Column) -> Column:
    return F.octet_length(col) == F.char_length(col)


def fold_accents(col: Column) -> Column:
    """Canonical decomposition followed by deletion of combining marks."""
    western = F.translate(col, *latin_map())
    return (
        F.when(_is_ascii(col), col)
        .when(_is_ascii(F.translate(western, _UNFOLDED, "")), western)
        .otherwise(F.regexp_replace(base_letters(col), r"\p{Mn}", ""))
    )


def _trimmed_lower(col: Column) -> Column:
    return F.lower(strip_unicode(col))


def normalize_address(col: Column) -> Column:
    """Trim, lower-case, drop accents and the tilde of 'ñ'; punctuation stays."""
    return fold_accents(_trimmed_lower(col))


def normalize_text(col: Column) -> Column:
    """As :func:`normalize_address`, then delete all but a-z, 0-9 and whitespace.

    Inner whitespace is kept as it is, never collapsed.  Null stays null.
    Combining marks are not a-z, 0-9 or whitespace, so the one deletion
    removes them together with punctuation.
    """
    lowered = _trimmed_lower(col)
    letters, bases = latin_map()
    western = F.translate(lowered, letters + _ASCII_MARKS + _UNFOLDED, bases)
    # Characters with several base characters are deleted anyway, so the one map is enough here.
    folded = F.regexp_replace(F.translate(lowered, *accent_map()), _NOT_WORD, "")
    return F.when(_is_ascii(western), western).otherwise(folded)
