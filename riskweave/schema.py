"""Names, keys and required columns of the loan tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

APPLICANT_ID = "sk_id_curr"
ACCOUNT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
ID_COLUMNS = (APPLICANT_ID, ACCOUNT_ID, LOAN_ID)
MONTH = "months_balance"
TARGET = "target"
SPLIT = "split"
SCORECARD = "scorecard"

APPLICATION_TABLES = ("app_train", "app_test")
PROCESSED_TABLES = (*APPLICATION_TABLES, "bureau", "prev_applications")
RAW_TABLES = ("installments", "pos_balance", "card_balance", "bureau_balance")
LOAN_TABLES = (*PROCESSED_TABLES, *RAW_TABLES)
SCORES = "scorecard_scores"

# Minimum required columns for each table.
KEY_COLUMNS = {
    "app_train": (APPLICANT_ID, TARGET),
    "app_test": (APPLICANT_ID,),
    "bureau": (ACCOUNT_ID, APPLICANT_ID),
    "prev_applications": (APPLICANT_ID,),
    "installments": (APPLICANT_ID,),
    "pos_balance": (APPLICANT_ID,),
    "card_balance": (APPLICANT_ID,),
    "bureau_balance": (ACCOUNT_ID,),
    SCORES: (SCORECARD, APPLICANT_ID, "p"),
}

# Columns of the raw history tables used to build the behaviour features.
BEHAVIOUR_COLUMNS = {
    "installments": (
        LOAN_ID,
        APPLICANT_ID,
        "num_instalment_number",
        "days_instalment",
        "days_entry_payment",
        "amt_instalment",
        "amt_payment",
    ),
    "pos_balance": (
        LOAN_ID,
        APPLICANT_ID,
        MONTH,
        "cnt_instalment",
        "cnt_instalment_future",
        "name_contract_status",
        "sk_dpd",
        "sk_dpd_def",
    ),
    "card_balance": (
        LOAN_ID,
        APPLICANT_ID,
        MONTH,
        "amt_balance",
        "amt_credit_limit_actual",
        "amt_drawings_atm_current",
        "amt_drawings_current",
        "amt_drawings_pos_current",
        "amt_drawings_other_current",
        "cnt_drawings_atm_current",
        "cnt_drawings_current",
        "cnt_drawings_pos_current",
        "cnt_drawings_other_current",
    ),
    "bureau_balance": (ACCOUNT_ID, MONTH, "status"),
}

# Columns treated as strings even when every value in a file looks numeric.
TEXT_COLUMNS = ("status", "name_contract_status", "code_gender", SCORECARD)


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with ``ValueError`` if any of ``columns`` is missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
    return df
