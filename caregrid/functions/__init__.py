"""Column expressions shared by the operators: text forms, hashing, money and calendar days.

All are built from Spark's own functions, so they stay inside whole-stage code generation.
"""

from caregrid.functions.calendar import date_key, utc_date, utc_wall_clock
from caregrid.functions.hashing import record_hash_expr, text_form
from caregrid.functions.money import MONEY, exact_avg, exact_sum, round_money
from caregrid.functions.text import ascii_trim, is_blank

__all__ = [
    "MONEY",
    "ascii_trim",
    "date_key",
    "exact_avg",
    "exact_sum",
    "is_blank",
    "record_hash_expr",
    "round_money",
    "text_form",
    "utc_date",
    "utc_wall_clock",
]
