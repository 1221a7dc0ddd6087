"""Text cleansing expressions."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(from, to) strings for ``translate`` that fold accented letters.

    A character is folded when its canonical decomposition (NFD) is a letter
    followed only by combining marks; it becomes that letter. Letters without
    such a decomposition (for example ``ø``, ``ł``, ``ß``) stay as they are.
    The table is derived from the Unicode database, not written out by hand.
    """
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        if len(decomposed) < 2:
            continue
        base, marks = decomposed[0], decomposed[1:]
        if unicodedata.category(base).startswith("L") and all(unicodedata.category(m).startswith("M") for m in marks):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_accents(col: Column | str) -> Column:
    """Replace each decomposable accented letter with its base letter."""
    src, dst = accent_table()
    return F.translate(F.col(col) if isinstance(col, str) else col, src, dst)


def blank_characters(col: Column | str, chars: str) -> Column:
    """Turn every character of ``chars`` into a space; nothing else changes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, chars, " " * len(chars))


def fold_text(col: Column | str, max_len: int = 100) -> Column:
    """Cut to ``max_len`` characters, fold accents, drop apostrophes, hyphens to spaces."""
    c = F.col(col) if isinstance(col, str) else col
    cut = F.substring(c, 1, max_len)
    src, dst = accent_table()
    # translate maps each folded letter and the hyphen; the apostrophe has no
    # partner in the target string, so it is deleted.
    return F.translate(cut, src + "-'", dst + " ")


def norm_code(col: Column | str) -> Column:
    """Upper case with trailing spaces removed: how codes are compared for equality."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def norm_text(col: Column | str) -> Column:
    """Lower case with trailing spaces removed: case- and padding-blind equality."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))
