"""Values that arrive as text, converted without guessing, rounding or failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that stand for a missing value, blanks around them aside.
MISSING = ("", "NaT")


def _form(data_type: T.DataType) -> str:
    """How an exact value of the type is written."""
    if isinstance(data_type, T.DateType):
        return r"\d{4}-\d{2}-\d{2}"
    if isinstance(data_type, T.IntegralType):
        return r"[+-]?\d+"
    if isinstance(data_type, T.DecimalType):
        return r"[+-]?\d+" + (rf"(?:\.\d{{1,{data_type.scale}}})?" if data_type.scale else "")
    raise ValueError(f"no written form for {data_type.simpleString()}")


def from_text(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(value, unreadable) of a text: the value is NULL if the text is missing or is not exactly one of the type.

    Days that no calendar has, digits beyond a decimal's scale, fractions of
    whole numbers and numbers out of range are unreadable.
    """
    bare = F.trim(text)
    missing = text.isNull() | bare.isin(*MISSING)
    value = F.when(~missing & bare.rlike(rf"\A(?:{_form(data_type)})\z"), bare.try_cast(data_type))
    return value, ~missing & value.isNull()
