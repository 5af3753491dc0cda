"""Text checks and comparison forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_anomaly(text: Column) -> Column:
    """True when non-null text is empty, starts or ends with U+0020, or holds two in a row."""
    return text.isNotNull() & (
        (text == F.lit(""))
        | text.startswith(" ")
        | text.endswith(" ")
        | text.contains("  ")
    )


def search_form(text: Column) -> Column:
    """``text`` in lower case with single blanks and none at either end, for comparing names.

    Blanks are U+0020 and the wide blank U+3000; each run of them becomes one U+0020.
    """
    return F.trim(F.regexp_replace(F.lower(text), "[ \u3000]+", " "))
