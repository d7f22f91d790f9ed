"""Row-level credit signals: payment delays, utilization, delinquency and age.

A missing input produces a null measure and a flag of 0, so an instalment without a recorded
payment is neither late nor underpaid.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nanvl, when

# Added to every divisor, so the ratio is still defined when the amount due or the limit is zero.
DIVISOR_EPSILON = 1e-6
# A payment below this fraction of its instalment is an underpayment.
UNDERPAY_THRESHOLD = 0.9
# Bureau statuses that indicate a past-due account.
DELINQUENT_STATUSES = ("1", "2", "3", "4", "5")
# Age band edges, in years of DAYS_PER_YEAR days.
AGE_EDGES = (18, 25, 35, 45, 55, 65, 120)
DAYS_PER_YEAR = 365.25
# Gender codes compared in the gender report.
GENDER_COHORT = ("F", "M")


def _to_float32(value: Column) -> Column:
    return nanvl(value.cast("float"), lit(None).cast("float"))


def _ratio(amount_col: str, divisor_col: str) -> Column:
    divisor = col(divisor_col).cast("double") + DIVISOR_EPSILON
    # Spark raises on division by zero, so return the floating-point result (signed infinity) explicitly.
    quotient = when(divisor == 0, col(amount_col) * float("inf")).otherwise(
        col(amount_col) / divisor
    )
    return _to_float32(quotient)


def _flag(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def payment_delay(
    paid_day_col: str = "days_entry_payment", due_day_col: str = "days_instalment"
) -> Column:
    """Return the days from due date to payment, negative for an early payment."""
    return _to_float32(col(paid_day_col) - col(due_day_col))


def late_flag(delay: Column) -> Column:
    return _flag(delay > 0)


def payment_ratio(
    paid_col: str = "amt_payment", due_col: str = "amt_instalment"
) -> Column:
    """Return the ratio of the amount paid to the amount due."""
    return _ratio(paid_col, due_col)


def underpay_flag(ratio: Column, threshold: float = UNDERPAY_THRESHOLD) -> Column:
    """Flag ratios below ``threshold``, comparing in float32 so paying exactly 90% is not an underpayment."""
    return _flag(ratio < lit(threshold).cast("float"))


def payment_signals() -> dict[str, Column]:
    """Return the four row-level instalment signals, keyed by column name."""
    delay, ratio = payment_delay(), payment_ratio()
    return {
        "payment_delay": delay,
        "payment_ratio": ratio,
        "late_flag": late_flag(delay),
        "underpay_flag": underpay_flag(ratio),
    }


def utilization(
    balance_col: str = "amt_balance", limit_col: str = "amt_credit_limit_actual"
) -> Column:
    """Return the ratio of card balance to credit limit, without clipping to [0, 1]."""
    return _ratio(balance_col, limit_col)


def delinquency_flag(status_col: str = "status") -> Column:
    """Return 1 if the status string exactly matches one of ``DELINQUENT_STATUSES``, else 0."""
    return _flag(col(status_col).cast("string").isin(*DELINQUENT_STATUSES))


def age_in_years(days_birth_col: str = "days_birth") -> Column:
    return (0.0 - col(days_birth_col).cast("double")) / DAYS_PER_YEAR


def age_band(age: Column, edges: Sequence[int] = AGE_EDGES) -> Column:
    """Return an age band label such as ``[25, 35)``, or null if the age is out of range."""
    band = when(age < edges[0], None)
    for lower, upper in pairwise(edges):
        band = band.when(age < upper, f"[{lower}, {upper})")
    return band


def in_gender_cohort(gender_col: str = "code_gender") -> Column:
    return coalesce(col(gender_col).isin(*GENDER_COHORT), lit(False))
