"""Unit conversions, range checks and weather condition helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The inclusive range in which each measure is physically possible.
VALID_RANGES = {
    "temp_c": (-90.0, 60.0),
    "humidity": (0.0, 100.0),
    "pressure_hpa": (850.0, 1100.0),
    "wind_speed_ms": (0.0, 120.0),
}

KPH_PER_MS = 3.6

# Heat index regression coefficients in Fahrenheit (Rothfusz, 1990), keyed by (temperature, humidity) exponents.
_HEAT_INDEX_TERMS = {
    (0, 0): -42.379,
    (1, 0): 2.04901523,
    (0, 1): 10.14333127,
    (1, 1): -0.22475541,
    (2, 0): -0.00683783,
    (0, 2): -0.05481717,
    (2, 1): 0.00122874,
    (1, 2): 0.00085282,
    (2, 2): -0.00000199,
}

# A series with a standard deviation below this threshold is treated as constant.
MIN_STDDEV = 0.001


def is_plausible(measure: str, column: str | None = None) -> Column:
    """Check whether `column` (default: `measure`) is within the measure's valid range. NaN is out of range."""
    return F.col(column or measure).between(*VALID_RANGES[measure])


def null_if_out_of_range(measure: str, column: str | None = None) -> Column:
    """Replace out-of-range values with null so that aggregates ignore them."""
    return F.when(is_plausible(measure, column), F.col(column or measure))


def kph_to_ms(speed: Column) -> Column:
    """Convert wind speed from km/h to m/s, treating null as zero."""
    return F.coalesce(speed, F.lit(0.0)) / KPH_PER_MS


def heat_index_c(temp_c: Column, humidity: Column) -> Column:
    """Compute the heat index in Celsius. Below 80 degrees Fahrenheit the formula is invalid, so return `temp_c`."""
    temp_f = temp_c * 1.8 + 32
    index_f = sum(
        coeff * temp_f**temp_exp * humidity**humidity_exp
        for (temp_exp, humidity_exp), coeff in _HEAT_INDEX_TERMS.items()
    )
    return F.when(temp_f >= 80, (index_f - 32) / 1.8).otherwise(temp_c)


def difference(left: Column, right: Column) -> Column:
    """Return `left - right` rounded to six decimals so floating-point error cannot affect threshold checks."""
    return F.round(left - right, 6)


def mentions_rain(condition: str) -> Column:
    """Check whether the column contains 'rain' (case-insensitive). Return false for null."""
    return F.coalesce(F.col(condition).rlike("(?i)rain"), F.lit(False))


def normalize_condition(condition: str) -> Column:
    """Trim and lowercase the column, converting empty results to null."""
    return F.nullif(F.lower(F.trim(condition)), F.lit(""))


def error_metrics(error: Column) -> list[Column]:
    """Return aggregates for mean error (`bias`), mean absolute error (`mae`) and root mean squared error (`rmse`)."""
    return [
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    ]
