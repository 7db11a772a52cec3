"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_count(cell, thousands_separator: bool = False) -> Column:
    """A report cell as a whole count: truncated toward zero; empty or unparseable gives 0.

    The text goes through ``decimal(38, 18)``, which accepts '2.7', '-2.7' and
    '1e3' but rejects '12d' and '1,234' (a cast through ``double`` would
    accept '12d'). With ``thousands_separator`` set, commas are removed first.
    """
    text = _col(cell)
    if thousands_separator:
        text = F.regexp_replace(text, ",", "")
    return F.coalesce(text.try_cast("decimal(38,18)").try_cast("bigint"), F.lit(0).cast("bigint"))


def try_share(part, whole) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
