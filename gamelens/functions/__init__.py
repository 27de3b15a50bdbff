"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from gamelens.functions.time import (age_years, utc_date, utc_hour_start, utc_month_start, utc_seconds_of_day,
                                   utc_week_start)
from gamelens.functions.values import (complete_row, half_up, normalise_category, normalise_country,
                                       ratio_half_up, usable_price)
from gamelens.functions.geo import continent_lookup, CONTINENT_NAMES
from gamelens.functions.hashing import hash_split_flag

__all__ = [
    "age_years", "utc_date", "utc_hour_start", "utc_month_start", "utc_seconds_of_day", "utc_week_start",
    "complete_row", "half_up", "normalise_category", "normalise_country", "ratio_half_up",
    "usable_price", "continent_lookup", "CONTINENT_NAMES", "hash_split_flag",
]
