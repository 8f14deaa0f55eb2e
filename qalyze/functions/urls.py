"""Source-site labels derived from URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (substring of the url, site label), tried in this order; case-sensitive, anywhere in the url.
PLATFORM_RULES: tuple[tuple[str, str], ...] = (
    ("askdoc", "AskDoc"),
    ("clinicaperta", "ClinicAperta"),
    ("trovamedico", "TrovaMedico"),
)
OTHER_PLATFORM = "Altri"


def platform_of(url: Column, rules: Sequence[tuple[str, str]] = PLATFORM_RULES,
                default: str = OTHER_PLATFORM) -> Column:
    """Label of the first rule whose text occurs in the url; ``default`` otherwise (NULL included)."""
    out = None
    for needle, label in rules:
        cond = F.coalesce(url.contains(needle), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
