"""Fuel classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regmarket import defaults


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ev(fuel, ev_fuels=defaults.EV_FUELS) -> Column:
    """True when the fuel label is exactly one of the EV labels; false for NULL."""
    return F.coalesce(_col(fuel).isin(list(ev_fuels)), F.lit(False))


def fuel_class(fuel, ev_fuels=defaults.EV_FUELS) -> Column:
    """'EV' for the EV labels, 'ICE' for every other label, NULL included."""
    return F.when(is_ev(fuel, ev_fuels), F.lit("EV")).otherwise(F.lit("ICE"))
