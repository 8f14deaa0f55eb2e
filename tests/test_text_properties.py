"""Text expressions against plain-Python versions of the same rules, on generated strings.

Each example is a whole list of strings evaluated in one Spark job.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qalyze.functions import text as T

SPACES = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0        　"
ALPHABET = st.sampled_from(list(SPACES) + list("abcXYZàèìòù(),.;:-0123456789")
                           + ["Dott.", "Dr. ", "Dott.ssa ", "Saluti", "www.", "Prego", "(RM)", " (", ")"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=25).map("".join), min_size=20, max_size=60)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _spark_apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.r for r in df.select("i", fn(F.col("v")).alias("r")).orderBy("i").collect()]


def _py_cut(s):
    hits = [s.find(k) for k in T.SIGNOFF_KEYWORDS if s.find(k) >= 0]
    return s[:min(hits)] if hits else s


def _py_city(s):
    return re.sub(r"\s*\([^)]*\)", "", s).strip().lower()


def _py_honorifics(s):
    for h in T.HONORIFICS:
        s = s.replace(h, "")
    return s


@SETTINGS
@given(values=TEXTS)
def test_whitespace_rules(spark, values):
    assert _spark_apply(spark, T.collapse_ws, values) == [" ".join(v.split()) for v in values]
    assert _spark_apply(spark, T.strip_ws, values) == [v.strip() for v in values]


@SETTINGS
@given(values=TEXTS)
def test_cleaning_rules(spark, values):
    assert _spark_apply(spark, T.cut_signoffs, values) == [_py_cut(v) for v in values]
    assert _spark_apply(spark, T.normalize_city, values) == [_py_city(v) for v in values]
    assert _spark_apply(spark, T.clean_label, values) == [v.translate(str.maketrans("", "", ".,)")).strip()
                                                          for v in values]
    assert _spark_apply(spark, T.strip_honorifics, values) == [_py_honorifics(v) for v in values]
