"""Column helpers and ordered key numbering."""

from .columns import all_not_null, any_null, null_safe_equal, sum_or_zero, utc_day, utc_instant
from .keys import number_in_order

__all__ = ["all_not_null", "any_null", "null_safe_equal", "number_in_order", "sum_or_zero", "utc_day",
           "utc_instant"]
