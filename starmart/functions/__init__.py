"""Column builders: cleansing, calendar, hash keys and ordered rules."""

from starmart.functions.cleansing import (
    abs_or_zero,
    clamp_non_negative,
    first_token,
    flag_equals,
    impute_when,
    line_value,
    split_codes,
)
from starmart.functions.dates import (
    date_parts,
    day_name,
    day_of_week,
    is_valid_date,
    is_weekday,
    is_weekend,
    iso_week,
    month_name,
    month_text,
    parse_date,
    quarter_label,
    utc_date,
    week_start,
)
from starmart.functions.keys import NULL_PART, key_text, surrogate_key
from starmart.functions.rules import Rule, classify, equals, one_of, prefix

__all__ = [
    "NULL_PART",
    "Rule",
    "abs_or_zero",
    "clamp_non_negative",
    "classify",
    "date_parts",
    "day_name",
    "day_of_week",
    "equals",
    "first_token",
    "flag_equals",
    "impute_when",
    "is_valid_date",
    "is_weekday",
    "is_weekend",
    "iso_week",
    "key_text",
    "line_value",
    "month_name",
    "month_text",
    "one_of",
    "parse_date",
    "prefix",
    "quarter_label",
    "split_codes",
    "surrogate_key",
    "utc_date",
    "week_start",
]
