"""Column expressions: text clean-up, strict date parsing, numeric helpers."""

from seriesflow.functions.dates import (
    holdout_bounds,
    holdout_bounds_py,
    is_iso_date,
    is_us_date,
    last_sunday,
    period_label_date,
    quote_date,
    sundays,
)
from seriesflow.functions.numeric import nan_to_null, round_half_even, safe_divide
from seriesflow.functions.text import (
    DUTCH_MONTHS,
    DUTCH_WEEKDAYS,
    strip_string_columns,
    strip_whitespace,
    translate_period_label,
    translate_tokens,
)

__all__ = [
    "DUTCH_MONTHS",
    "DUTCH_WEEKDAYS",
    "holdout_bounds",
    "holdout_bounds_py",
    "is_iso_date",
    "is_us_date",
    "last_sunday",
    "nan_to_null",
    "period_label_date",
    "quote_date",
    "round_half_even",
    "safe_divide",
    "strip_string_columns",
    "strip_whitespace",
    "sundays",
    "translate_period_label",
    "translate_tokens",
]
