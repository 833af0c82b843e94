"""Words: runs of characters other than the six ASCII white-space characters, or other than all of Unicode's."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: White space by Unicode; ``str.split`` would also cut at the separators U+001C to U+001F.
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")


def split_words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.filter(F.split(trimmed, SPACE_RUN), lambda word: word != "")


def count_words(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def python_words(text: str | None) -> list[bytes]:
    """The same words as UTF-8 bytes with A-Z in lower case, inside Python tasks."""
    return (text or "").encode("utf-8", "replace").lower().split()


def unicode_words(text: str | None) -> list[str]:
    """The words between Unicode white space, as tokenizers split a text, inside Python tasks."""
    if not text:
        return []
    return [w for w in _SPACE.split(text) if w] if _SEPARATORS.search(text) else text.split()
