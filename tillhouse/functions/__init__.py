"""Column-level building blocks: each takes and returns a ``Column``."""

from tillhouse.functions.dates import date_text, parse_birthday_text, parse_month_day_year
from tillhouse.functions.keys import padded_row_key
from tillhouse.functions.money import money_text_is_valid, parse_money
from tillhouse.functions.rules import first_match, whole_value_match
from tillhouse.functions.text import blank_characters, fold_accents, fold_text, norm_code

__all__ = [
    "blank_characters", "date_text", "first_match", "fold_accents", "fold_text", "money_text_is_valid",
    "norm_code", "padded_row_key", "parse_birthday_text", "parse_money", "parse_month_day_year",
    "whole_value_match",
]
