"""Strict conversion of feed text to declared column types.

Each converter returns ``(typed, bad)``: the typed column, null where the text does not
convert, and a boolean that is true exactly when a non-null input fails.  Spark's own
casts are deliberately not used alone: ``try_cast`` accepts ``1e3`` as a decimal and
``2025-2-3`` as a date, and the CSV reader rejects ``t`` or ``1`` as booleans.  A regular
expression first fixes the accepted spelling, then the cast checks range and calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spellings accepted as booleans, compared after trimming and lower-casing: the words
# and their unique prefixes, plus on/off and 1/0.
TRUE_WORDS = ["t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"]
FALSE_WORDS = ["f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"]

_INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _result(raw: Column, typed: Column) -> tuple[Column, Column]:
    return typed, raw.isNotNull() & typed.isNull()


def to_int(raw: Column) -> tuple[Column, Column]:
    """Optional surrounding spaces and sign, then digits, within the int range."""
    typed = F.when(raw.rlike(_INT_PATTERN), F.trim(raw).try_cast(T.IntegerType()))
    return _result(raw, typed)


def to_decimal(raw: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """Digits with an optional fraction, rounded half away from zero to ``scale``
    places; more than ``precision - scale`` integer digits after rounding fails."""
    typed = F.when(raw.rlike(_DECIMAL_PATTERN), F.trim(raw).try_cast(T.DecimalType(precision, scale)))
    return _result(raw, typed)


def to_boolean(raw: Column) -> tuple[Column, Column]:
    """The words of TRUE_WORDS and FALSE_WORDS, ignoring case and surrounding spaces."""
    word = F.lower(F.trim(raw))
    typed = F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))
    return _result(raw, typed)


def to_date(raw: Column) -> tuple[Column, Column]:
    """ISO ``YYYY-MM-DD`` naming a real calendar day."""
    typed = F.when(raw.rlike(_DATE_PATTERN), raw.try_cast(T.DateType()))
    return _result(raw, typed)


def to_text(raw: Column, max_length: int | None = None) -> tuple[Column, Column]:
    """Text is kept exactly; a declared length limit makes longer values fail."""
    if max_length is None:
        return raw, F.lit(False)
    bad = raw.isNotNull() & (F.length(raw) > max_length)
    return F.when(~bad, raw), bad


def convert(raw: Column, data_type: T.DataType, max_length: int | None = None) -> tuple[Column, Column]:
    """Convert text to ``data_type`` under the strict rules above."""
    if isinstance(data_type, T.StringType):
        return to_text(raw, max_length)
    if isinstance(data_type, T.IntegerType):
        return to_int(raw)
    if isinstance(data_type, T.DecimalType):
        return to_decimal(raw, data_type.precision, data_type.scale)
    if isinstance(data_type, T.BooleanType):
        return to_boolean(raw)
    if isinstance(data_type, T.DateType):
        return to_date(raw)
    raise TypeError(f"no text conversion for {data_type.simpleString()}")
