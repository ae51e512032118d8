"""Comment text: cleaning and alert-term matching as Spark regex expressions.

Spark's regex engine is Java's. Its ``\\w``, ``\\s`` and ``\\b`` know ASCII
only, so word and space classes are spelled out with Unicode properties:
letters, digits and underscore form words, and white space is the Unicode
white space set (tab to carriage return, the separators U+001C..U+001F,
U+0085 and every ``\\p{Z}`` character).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pestwatch import config

WHITE_SPACE = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"
WORD = r"\p{L}\p{N}_"
# Characters removed by cleaning: everything that is neither word nor white
# space, and the block U+24C2..U+1F251 (enclosed signs, most emoji, CJK text).
DELETE_PATTERN = rf"[^{WORD}{WHITE_SPACE}]|[\x{{24C2}}-\x{{1F251}}]"
TRIM_PATTERN = rf"\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z"


def clean_text(body: Column) -> Column:
    """Lower-case, delete punctuation and emoji, trim white space; null stays null.

    Punctuation is deleted rather than replaced, so 'first-record' becomes
    'firstrecord' and 'C.F.I.A.' becomes 'cfia'; inner white space is kept.
    """
    deleted = F.regexp_replace(F.lower(body), DELETE_PATTERN, "")
    return F.regexp_replace(deleted, TRIM_PATTERN, "")


def term_pattern(terms: Sequence[str]) -> str | None:
    """One alternation in priority order, matched as whole words, ignoring case.

    Java's alternation tries branches in order at each start position, so the
    leftmost match wins and, at one start, the earlier term wins. Returns None
    for an empty lexicon, which matches nothing.
    """
    terms = [t for t in terms if t]
    if not terms:
        return None
    alternation = "|".join(re.escape(t) for t in terms)
    return rf"(?iu)(?<![{WORD}])({alternation})(?![{WORD}])"


def find_terms(text: Column, terms: Sequence[str] = config.ALERT_TERMS) -> Column:
    """All non-overlapping lexicon matches in a text, in order; [] for none.

    The matched text is lower-cased so that it names the term.
    """
    pattern = term_pattern(terms)
    empty = F.array().cast("array<string>")
    if pattern is None:
        return empty
    found = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.coalesce(F.transform(found, lambda m: F.lower(m)), empty)
