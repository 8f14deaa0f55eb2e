"""Literal cases for the text-cleaning expressions and signed-answer extraction.

Names, answers and places below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qalyze.functions import text as T
from qalyze.functions.answers import answer_fields


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.r for r in df.select(fn(F.col("v")).alias("r")).collect()]


@pytest.mark.parametrize("fn,value,expected", [
    (T.cut_signoffs, "Beva acqua. Saluti\nDr. Neri", "Beva acqua. "),
    (T.cut_signoffs, "Prego, si figuri", ""),
    (T.cut_signoffs, "tanti saluti", "tanti saluti"),
    (T.cut_signoffs, "Drastico calo", "Drastico calo"),
    (T.cut_signoffs, None, None),
    (T.collapse_ws, "\n a\xa0 b\t", "a b"),
    (T.collapse_ws, "a\x0b\x1c\x85 b", "a b"),
    (T.strip_timestamps, "data 25.01.2019 08:50 inclusa.", "data  inclusa."),
    (T.strip_timestamps, "03.02.2020 10:15\nSalve", "Salve"),
    (T.strip_honorifics, "Dott.ssa Ada Neri", "Ada Neri"),
    (T.strip_honorifics, "Prof. Ugo Neri", "Prof. Ugo Neri"),
    (T.strip_honorifics, "Dr.ssa Ada Neri", "Dr.ssa Ada Neri"),
    (T.italian_text_date, "26 ottobre 2024", dt.date(2024, 10, 26)),
    (T.italian_text_date, "5 marzo 2021", dt.date(2021, 3, 5)),
    (T.italian_text_date, "31 febbraio 2024", None),
    (T.italian_text_date, "26 Ottobre 2024", None),
    (T.italian_text_date, "26 ottobre 2024\n", None),
    (T.dotted_datetime_date, "25.01.2019 08:50", dt.date(2019, 1, 25)),
    (T.dotted_datetime_date, "25.01.2019", None),
    (T.dotted_datetime_date, "31.02.2019 08:50", None),
    (T.normalize_city, "Forlì (FC)", "forlì"),
    (T.normalize_city, " TORINO ", "torino"),
    (T.normalize_city, "Roma (RM) Nord", "roma nord"),
    (T.normalize_city, "Roma (RM", "roma (rm"),
    (T.clean_label, "Cardiologia.", "Cardiologia"),
    (T.clean_label, "Dietista (sport)", "Dietista (sport"),
    (T.clean_label, "Psicologo, Psicoterapeuta", "Psicologo Psicoterapeuta"),
])
def test_literal_cases(spark, fn, value, expected):
    assert _apply(spark, fn, [value]) == [expected]


def test_cleaning_is_idempotent(spark):
    values = ["  Roma (RM)  Nord ", "Cardiologia.)", "\t a \n b "]
    for fn in (T.normalize_city, T.clean_label, T.collapse_ws):
        once = _apply(spark, fn, values)
        assert _apply(spark, fn, once) == once


SIGNED_FULL = ("Risposta del 3 marzo 2021\nRisposta a cura di:\nDott. Ugo Neri\n\nBeva acqua.\nRiposi.\n"
               "Dott. Ugo Neri\nMedico Ospedaliero\nSpecialista in Cardiologia\nForlì (FC)")


@pytest.mark.parametrize("value,expected", [
    (SIGNED_FULL, {"doctor": "Ugo Neri", "answer_date": dt.date(2021, 3, 3), "job": "Medico Ospedaliero",
                   "specialization": "Cardiologia", "location": "Forlì (FC)", "body": "Beva acqua. Riposi."}),
    ("Risposta a cura di:\nProf. Ada Bruni\n\nServe una visita.\nA presto.",
     {"doctor": "Ada Bruni", "body": "Serve una visita.\nA presto."}),
    ("Dott.ssa Ada Bruni\nReggio Emilia (RE)", {"location": "Emilia (RE)"}),
    ("Dott. Ugo Neri\nBuongiorno, riposi.",
     {"doctor": "Ugo Neri\nBuongiorno", "job": "Buongiorno, riposi.", "body": ", riposi."}),
])
def test_signed_answer_fields(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    fields = answer_fields(F.col("v"))
    row = df.select(*[c.alias(k) for k, c in fields.items()]).collect()[0].asDict()
    want = {k: None for k in fields}
    want.update(expected)
    assert row == want


def test_long_answer_does_not_overflow(spark):
    long_text = "Dott. " + " ".join(["parola"] * 20000) + "\nNapoli (NA)"
    df = spark.createDataFrame([(long_text,)], "v string")
    fields = answer_fields(F.col("v"))
    row = df.select(fields["doctor"].alias("d"), fields["location"].alias("l")).collect()[0]
    assert row.d.startswith("parola parola") and row.l == "Napoli (NA)"
