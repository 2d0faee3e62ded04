"""Text rendering and masking of values of any type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.functions.datetime import utc_text

MASK_SUFFIX = "****"


def as_text(value: Column, dtype: T.DataType) -> Column:
    """Render a value as text: plain decimal numbers, true/false, yyyy-MM-dd dates, UTC timestamps."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        d = value.cast("double")
        text = d.cast("string")
        return F.when(text.contains("E"), _written_out(text)).otherwise(text)
    if isinstance(dtype, T.TimestampType):
        return utc_text(value)
    if isinstance(dtype, T.BinaryType):
        return F.hex(value)
    return value.cast("string")


def _written_out(text: Column) -> Column:
    """A number like -1.25E-9 with all its digits and no exponent."""
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    power, after = part(4).cast("int"), F.when(part(3) == "0", "").otherwise(part(3))
    digits, zeros = F.concat(part(2), after), F.repeat(F.lit("0"), F.abs(part(4).cast("int") - F.length(after)))
    whole = F.when(F.length(after) <= power, F.concat(digits, zeros)).otherwise(
        F.concat(F.left(digits, power + 1), F.lit("."), F.substring(digits, power + 2, F.length(digits)))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.concat(part(1), F.when(power < 0, small).otherwise(whole))


def is_missing(value: Column, dtype: T.DataType) -> Column:
    """Null, or NaN for floating columns."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def mask_value(value: Column, dtype: T.DataType) -> Column:
    """Keep the first two characters of the value's text and append `****`.

    Null (and NaN) stays null; text of at most two characters becomes `****`.
    Lengths count code points and nothing is trimmed.
    """
    text = as_text(value, dtype)
    masked = F.when(F.length(text) > 2, F.concat(F.substring(text, 1, 2), F.lit(MASK_SUFFIX))).otherwise(
        F.lit(MASK_SUFFIX)
    )
    return F.when(is_missing(value, dtype), F.lit(None).cast("string")).otherwise(masked)
