"""One identity for all spellings of a doctor's name.

Names that differ by one character are found without comparing all pairs. Taking one character out of a name gives its
shortened forms. Two names differ by a replaced character if they have the same shortened form, made at the same
place, and by an added one if a shortened form of one is the other. Both are plain equality joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalyze.functions.text import collapse_ws, nth_line, strip_honorifics
from qalyze.operators.graph import smallest_reachable
from qalyze.session import stage


def name_form(doctor: Column) -> Column:
    """A name as it is compared: first line, no honorifics, single spaces, lower case."""
    return F.lower(collapse_ws(strip_honorifics(nth_line(doctor, 1))))


def doctor_identities(qa: DataFrame) -> DataFrame:
    """The identity of every distinct doctor value: (doctor, identity).

    Names with equal forms are one doctor. So are names whose forms differ by one added, missing or replaced character, if
    some specialization occurs with both; this carries over from name to name. The smallest form is the identity. Names
    with an empty form are left out.
    """
    names = stage(qa.select("doctor", name_form(F.col("doctor")).alias("form"), "specialization")
                  .where(F.col("form") != "").distinct(), "doctor-names")
    forms = names.where(F.col("specialization").isNotNull()).select("specialization", "form").distinct()
    at = F.explode(F.sequence(F.lit(1), F.char_length("form"))).alias("at")
    shorter = forms.select("specialization", "form", at).withColumn(
        "short", F.concat(F.expr("substring(form, 1, at - 1)"), F.expr("substring(form, at + 1)")))
    # All forms that differ at one place are linked through the smallest of them.
    replaced = shorter.groupBy("specialization", "at", "short").agg(
        F.min("form").alias("b"), F.collect_set("form").alias("forms")).where(F.size("forms") > 1)
    replaced = replaced.select(F.explode("forms").alias("a"), "b").where("a <> b")
    added = shorter.select("specialization", F.col("form").alias("a"), F.col("short").alias("form")).join(
        forms, ["specialization", "form"]).select("a", F.col("form").alias("b"))
    groups = smallest_reachable(replaced.union(added))
    return names.select("doctor", "form").distinct().join(groups, F.col("form") == F.col("member"), "left").select(
        "doctor", F.coalesce("group", "form").alias("identity"))
