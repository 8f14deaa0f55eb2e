"""Field extraction from signed forum answers.

A signed answer looks like::

    Risposta del 3 marzo 2021
    Risposta a cura di:
    Dott. Ugo Neri

    <body, possibly several lines>
    Dott. Ugo Neri
    Medico Ospedaliero
    Specialista in Cardiologia
    Forlì (FC)

The title ``T`` of a text is ``Dott`` when ``Dott.`` followed by white space and a word occurs
anywhere, else ``Prof`` when ``Prof.`` does, else there is none (``Dott.ssa`` never counts). All
patterns that mention the title exist once per title and the row's title picks one with ``when``.
Every field is a built-in ``regexp_extract``; an absent match gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qalyze.functions.text import WS, W, italian_text_date, strip_ws

TITLES = ("Dott", "Prof")


def _name(title: str) -> str:
    # At the first "T." + white space: the run of words, each followed by at most one white space.
    return rf"{title}\.{WS}+((?:{W}++{WS}?+)*+)"


def _job(title: str) -> str:
    # The first non-empty line right after "T. <word> <word>\n".
    return rf"{title}\. {W}++ {W}++\n([^\n]+)"


def _body(title: str) -> str:
    # Header "Risposta a cura di:\nT." ... blank line, then the body up to the next "\nT.".
    return rf"(?s)Risposta a cura di:\n{title}\..+?\n\n(.+?)\n{title}\."


def _tail(title: str) -> str:
    # Everything after the doctor name.
    return rf"(?s){title}\.{WS}+(?:{W}++{WS}?+)*+(.*)"


DATE = rf"Risposta del (\d+ {W}+ \d+)"
SPEC = r"Specialista in ([^\n]*)"
# "<word> (<word>)" ending the text, matched on the reversed text so the engine only tries the
# start of the string instead of every position of a long answer.
PLACE_REVERSED = rf"^\n?(\){W}+\( {W}+)"


def answer_title(text: Column) -> Column:
    """'Dott', 'Prof' or NULL, as defined in the module docstring."""
    return (F.when(text.rlike(rf"Dott\.{WS}+{W}"), F.lit("Dott"))
            .when(text.rlike(rf"Prof\.{WS}+{W}"), F.lit("Prof")))


def _extract_if(text: Column, pattern: str) -> Column:
    """Group 1 of the first match, or NULL when the pattern does not occur."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def _extract_nonempty(text: Column, pattern: str) -> Column:
    """Group 1 of the first match, NULL when absent; for patterns whose group is never empty."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _by_title(title: Column, build) -> Column:
    return F.when(title == "Dott", build("Dott")).when(title == "Prof", build("Prof"))


def answer_doctor(text: Column, title: Column) -> Column:
    """Doctor name after the first title, trimmed; NULL without title or name."""
    name = _by_title(title, lambda t: _extract_nonempty(text, _name(t)))
    stripped = strip_ws(name)
    return F.when(stripped != "", stripped)


def answer_job(text: Column, title: Column) -> Column:
    """Line after the signature name, trimmed; NULL without title."""
    job = strip_ws(_by_title(title, lambda t: _extract_nonempty(text, _job(t))))
    return F.when(job != "", job)


def answer_date(text: Column) -> Column:
    """Date of 'Risposta del <d> <month> <yyyy>' converted as an Italian text date."""
    return italian_text_date(_extract_nonempty(text, DATE))


def answer_specialization(text: Column) -> Column:
    """Rest of the line after the first 'Specialista in ', trimmed."""
    spec = strip_ws(_extract_nonempty(text, SPEC))
    return F.when(spec != "", spec)


def answer_location(text: Column) -> Column:
    """'<word> (<word>)' ending the text (one final newline allowed)."""
    return F.reverse(_extract_nonempty(F.reverse(text), PLACE_REVERSED))


def answer_body(text: Column, title: Column, location: Column) -> Column:
    """The medical answer without header and signature.

    With a location: the text between the header block and the signature, newlines turned into
    spaces, trimmed. Without: everything after the doctor name, trimmed, inner newlines kept.
    NULL without title or when the shape is absent.
    """
    framed = strip_ws(F.replace(_by_title(title, lambda t: _extract_nonempty(text, _body(t))), F.lit("\n"),
                                F.lit(" ")))
    tail = strip_ws(_by_title(title, lambda t: _extract_if(text, _tail(t))))
    return F.when(location.isNotNull(), framed).otherwise(tail)


def answer_fields(text: Column) -> dict[str, Column]:
    """All fields of a signed answer, keyed by output column name."""
    title = answer_title(text)
    location = answer_location(text)
    return {
        "doctor": answer_doctor(text, title),
        "answer_date": answer_date(text),
        "job": answer_job(text, title),
        "specialization": answer_specialization(text),
        "location": location,
        "body": answer_body(text, title, location),
    }
