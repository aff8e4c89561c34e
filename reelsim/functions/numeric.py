"""Numeric column helpers: guarded division, clamping, error buckets and text formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the five absolute-error buckets, as the reports print them.
BUCKET_LABELS = [">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4"]

# The rating scale: half stars from 0.5 to 5.0.
RATING_SCALE = [x / 2 for x in range(1, 11)]


def clamp(value: Column, lo: float, hi: float) -> Column:
    """Clip a non-null value to [lo, hi]; fill nulls before calling, since least/greatest skip nulls."""
    return F.least(F.greatest(value, F.lit(float(lo))), F.lit(float(hi)))


def error_bucket(abs_error: Column) -> Column:
    """min(floor(abs_error), 4) as an int."""
    return F.least(F.floor(abs_error), F.lit(4)).cast("int")


def round6(value: Column) -> Column:
    """Round to 6 decimals, half away from zero (on the shortest decimal form of the double)."""
    return F.round(value, 6)


def decimal_text(value: Column, scale: int = 6) -> Column:
    """A double rounded half away from zero to ``scale`` decimals, written without trailing zeros
    but with at least one digit after the point (4.0, 3.333333)."""
    return shortest_double_text(F.round(value, scale))


def shortest_double_text(value: Column) -> Column:
    """The shortest decimal that reads back as the same double, with no exponent and at least
    one digit after the point (1.0, 0.6666666666666666)."""
    raw = value.cast("string")
    mantissa = F.regexp_extract(raw, r"^(-?)(\d+)(?:\.(\d+))?(?:E(-?\d+))?$", 0)
    sign = F.regexp_extract(raw, r"^(-?)", 1)
    int_part = F.regexp_extract(raw, r"^-?(\d+)", 1)
    frac_part = F.regexp_extract(raw, r"^-?\d+\.(\d+)", 1)
    exp = F.coalesce(F.regexp_extract(raw, r"E(-?\d+)$", 1).try_cast("int"), F.lit(0))
    digits = F.concat(int_part, frac_part)
    point = F.length(int_part) + exp
    padded_left = F.concat(F.repeat(F.lit("0"), F.greatest(F.lit(0), -point + 1)), digits)
    shift = F.greatest(F.lit(0), -point + 1)
    pos = point + shift
    padded = F.concat(padded_left, F.repeat(F.lit("0"), F.greatest(F.lit(0), pos - F.length(padded_left))))
    whole = F.regexp_replace(F.substring(padded, F.lit(1), pos), "^0+(?=\\d)", "")
    frac = F.regexp_replace(F.substring(padded, pos + 1, F.lit(10 ** 6)), "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    plain = F.concat(sign, whole, F.lit("."), frac)
    return F.when(mantissa == "", raw).otherwise(plain)
