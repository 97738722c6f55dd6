"""Exact rounding, guarded rates and the error-rate gauge bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_2dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals; 0.0 when whole is 0.

    Integer arithmetic keeps the rounding exact: the result in hundredths of a
    percent is ``(part * 20000 + whole) div (2 * whole)``.
    """
    numerator = (part.cast("long") * 20000 + whole.cast("long")).cast("decimal(20,0)")
    denominator = (whole.cast("long") * 2).cast("decimal(20,0)")
    hundredths = F.floor(numerator / denominator)
    return F.when(whole > 0, hundredths.cast("double") / F.lit(100.0)).otherwise(F.lit(0.0))


def money_2dp(amount: Column) -> Column:
    """Round a money amount half up to cents in decimal arithmetic; an amount too large for that stays as it is."""
    return F.coalesce(F.round(amount.try_cast("decimal(38,10)"), 2).cast("double"), amount.cast("double"))


def exact_sum(amount: Column) -> Column:
    """Sum of doubles accumulated as decimals, so the total does not depend on order.

    If an amount or the total does not fit a decimal, the plain sum of doubles stands in.
    """
    exact = amount.try_cast("decimal(38,10)")
    misfit = F.count_if(amount.isNotNull() & exact.isNull()) > 0
    return F.coalesce(F.when(~misfit, F.try_sum(exact).cast("double")), F.sum(amount))


def gauge(error_rate: Column) -> Column:
    """The error rate clamped to the gauge's 0..20 scale."""
    return F.least(F.greatest(error_rate, F.lit(0.0)), F.lit(20.0))


def health_band(error_rate: Column) -> Column:
    """ok below 5, warning from 5 to below 10, critical from 10, on the clamped rate."""
    g = gauge(error_rate)
    return F.when(g < 5, F.lit("ok")).when(g < 10, F.lit("warning")).otherwise(F.lit("critical"))
