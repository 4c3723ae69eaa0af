"""Accent and case folding of text, evaluated JVM-side.

Spark has no Unicode normalisation function, so the accent removal is a
``translate`` whose table is derived once, on the driver, from the Unicode database:
every precomposed character whose canonical decomposition is one base character
plus combining marks maps to that base character, and every combining mark maps to
nothing.  The result equals "canonical decomposition, drop combining marks" for all
such characters, and the expression stays inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(characters to replace, replacements); characters past the replacements are deleted."""
    mapped_from, mapped_to, dropped = [], [], []
    for cp in range(0x80, min(sys.maxunicode, 0x2FFFF) + 1):
        ch = chr(cp)
        if unicodedata.combining(ch):
            dropped.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            mapped_from.append(ch)
            mapped_to.append(base)
    return "".join(mapped_from) + "".join(dropped), "".join(mapped_to)


def strip_accents(c: Column) -> Column:
    src, dst = accent_table()
    return F.translate(c, src, dst)


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind, no-break and ideographic spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def fold(c: Column) -> Column:
    """Trim outer white space, remove accents, lower-case."""
    return F.lower(strip_accents(trim_space(c)))
