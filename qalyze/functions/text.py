"""Text-cleaning column expressions for scraped Italian forum text.

Every function maps a Column to a Column with built-in Spark expressions, so the work stays in
the JVM inside whole-stage code generation. NULL in gives NULL out.

Java regular expressions differ from Python's in two ways that matter here: ``\\w`` and ``\\s``
are ASCII-only, so the letter class ``W`` and the white-space class ``WS`` are spelled out with
Unicode properties; and nested quantifiers are written possessive (``++``) so that very long
texts cannot exhaust the regex engine's stack.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: Unicode letter, Unicode digit or underscore.
W = r"[\p{L}\p{N}_]"
# White space: Java \s (space, \t, \n, \x0B, \f, \r), Unicode space separators (no-break space
# included), the information separators U+001C..U+001F and NEXT LINE U+0085.
WS = r"[\s\p{Z}\x1C-\x1F\x85]"

# Sign-off keywords that end the useful part of an answer, matched literally and case-sensitively.
SIGNOFF_KEYWORDS = ("www.", "http://", "https://", "Dr.", "Dott.", "Dott.ssa", "Cordiali", "Saluti",
                    "Cordialmente", "Prego", "Arrivederci", "Prof.")

# Honorific prefixes removed from doctor names, each with the one space that follows it.
HONORIFICS = ("Dott.ssa ", "Dott. ", "Dr. ")

# Italian month names in calendar order (gennaio = 1).
ITALIAN_MONTHS = ("gennaio", "febbraio", "marzo", "aprile", "maggio", "giugno", "luglio", "agosto",
                  "settembre", "ottobre", "novembre", "dicembre")

STAMP = r"\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}"


def _quote(literal: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in literal)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike ``trim``)."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+\z", "")


def collapse_ws(col: Column) -> Column:
    """Replace every white-space run by one space and strip both ends."""
    return F.trim(F.regexp_replace(col, f"{WS}+", " "))


def cut_signoffs(col: Column, keywords: Sequence[str] = SIGNOFF_KEYWORDS) -> Column:
    """Keep the text before the earliest sign-off keyword; unchanged when none occurs.

    The leftmost match of the keyword alternation is the earliest position of any keyword, and
    everything from there to the end is deleted. Nothing is trimmed.
    """
    pattern = "(?s)(?:" + "|".join(_quote(k) for k in keywords) + ").*"
    return F.regexp_replace(col, pattern, "")


def strip_timestamps(col: Column) -> Column:
    """Delete every ``dd.MM.yyyy HH:mm`` stamp, then strip the ends; inner spaces stay."""
    return strip_ws(F.regexp_replace(col, STAMP, ""))


def strip_honorifics(col: Column, honorifics: Sequence[str] = HONORIFICS) -> Column:
    """Delete each honorific (with its following space) wherever it occurs, one after another."""
    out = col
    for title in honorifics:
        out = F.replace(out, F.lit(title), F.lit(""))
    return out


def normalize_city(col: Column) -> Column:
    """Drop closed parenthesized groups and the white space before them, strip, lower-case."""
    return F.lower(strip_ws(F.regexp_replace(col, WS + r"*\([^)]*\)", "")))


def clean_label(col: Column) -> Column:
    """Delete '.', ',' and ')' from a specialization label, then strip white space; '(' stays."""
    return strip_ws(F.translate(col, ".,)", ""))


def italian_text_date(col: Column) -> Column:
    """'26 ottobre 2024' -> 2024-10-26. NULL unless the whole value is day, lower-case Italian
    month, four-digit year and the calendar day exists."""
    pattern = r"^(\d{1,2}) (" + "|".join(ITALIAN_MONTHS) + r") (\d{4})\z"
    month_number = F.create_map(*[x for i, m in enumerate(ITALIAN_MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    day = F.regexp_extract(col, pattern, 1)
    month = F.element_at(month_number, F.regexp_extract(col, pattern, 2))
    year = F.regexp_extract(col, pattern, 3)
    text = F.concat_ws("-", year, month.cast("string"), day)
    return F.when(col.rlike(pattern), F.try_to_date(text, "yyyy-M-d"))


def dotted_datetime_date(col: Column) -> Column:
    """'25.01.2019 08:50' -> 2019-01-25. NULL unless the whole value is d.M.yyyy H:m (one or two
    digits per part, four-digit year) forming a real date and time."""
    pattern = r"^\d{1,2}\.\d{1,2}\.\d{4} \d{1,2}:\d{1,2}\z"
    parsed = F.try_to_timestamp(col, F.lit("d.M.yyyy H:m"))
    return F.when(col.rlike(pattern), F.to_date(parsed))


def nth_line(col: Column, n: int) -> Column:
    """The n-th line (1-based) of a text split on '\\n'; NULL when there are fewer lines."""
    return F.get(F.split(col, "\n"), n - 1)


def split_items(col: Column, separator: str = ", ") -> Column:
    """Split a delimited list on an exact separator (no regex semantics)."""
    return F.split(col, _quote(separator))
