"""Column expressions used across the library; all run inside the JVM."""

from orderstar.functions.dates import (date_key, month_name, parse_date, sunday_week,
                                       year_week_label)
from orderstar.functions.numeric import (exact_mean_half_up, half_up_cents, log1p_value,
                                         round2_half_even)
from orderstar.functions.text import pad_postal, trim_ws

__all__ = [
    "date_key", "month_name", "parse_date", "sunday_week", "year_week_label",
    "exact_mean_half_up", "half_up_cents", "log1p_value", "round2_half_even",
    "pad_postal", "trim_ws",
]
