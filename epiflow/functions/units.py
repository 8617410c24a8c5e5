"""Unit conversions and derived weather quantities as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between the Celsius and Kelvin scales.
KELVIN_OFFSET = 273.15
# Magnus formula coefficients for the dew point over water.
MAGNUS_B = 17.625
MAGNUS_C = 243.04


def celsius_to_kelvin(c: Column) -> Column:
    return c + F.lit(KELVIN_OFFSET)


def kelvin_to_celsius(k: Column) -> Column:
    return k - F.lit(KELVIN_OFFSET)


def fraction_to_percent(x: Column) -> Column:
    return x * F.lit(100.0)


def dew_point_kelvin(temp_c: Column, rel_hum_pct: Column) -> Column:
    """Dew point in Kelvin by the Magnus formula; NULL when humidity <= 0.

    ``g = ln(h/100) + b*t/(c+t)`` and ``dew = c*g/(b-g) + 273.15``.  A
    humidity of zero or less has no logarithm, so the value is undefined
    (NULL) rather than NaN; the weekly mean then becomes NULL as well.
    """
    g = F.ln(rel_hum_pct / F.lit(100.0)) + F.try_divide(F.lit(MAGNUS_B) * temp_c, F.lit(MAGNUS_C) + temp_c)
    dew = F.try_divide(F.lit(MAGNUS_C) * g, F.lit(MAGNUS_B) - g) + F.lit(KELVIN_OFFSET)
    return F.when(rel_hum_pct > F.lit(0.0), dew)


def iso_week_year(d: Column) -> Column:
    """ISO week-based year (2016-01-01 belongs to 2015)."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    """ISO week of the year, 1 to 53."""
    return F.weekofyear(d).cast("int")


def clamp_non_negative(x: Column) -> Column:
    """Negative values become 0.0; NULL stays NULL."""
    return F.when(x < F.lit(0.0), F.lit(0.0)).otherwise(x)


def whole_cases(pred: Column) -> Column:
    """Predicted cases truncated toward zero, 0 when negative."""
    return F.when(pred < F.lit(0.0), F.lit(0).cast("bigint")).otherwise(pred.try_cast("bigint"))


def marker_size(cases: Column) -> Column:
    """Map marker size ``10*log10(cases)``; 0 when there is less than one case."""
    return F.when(cases >= F.lit(1), F.lit(10.0) * F.log10(cases.cast("double"))).otherwise(F.lit(0.0))


def celsius_text(k: Column, places: int = 2) -> Column:
    """Kelvin as Celsius text; subtracted as decimals, so that 298.905 K gives 25.76."""
    exact = k.cast("decimal(28,10)") - F.lit(str(KELVIN_OFFSET)).cast("decimal(28,10)")
    return round_half_up_text(exact, places)


def round_half_up_text(x: Column, places: int = 2) -> Column:
    """Decimal text rounded half up and always printed with ``places`` decimals."""
    return F.round(x, places).cast(f"decimal(38,{places})").cast("string")
