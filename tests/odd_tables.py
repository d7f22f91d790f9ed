"""Small synthetic loan tables covering the edge-case values that the schemas allow."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskweave import schema

CATEGORY_LEVELS = [
    *[
        "Open",
        "OPEN",
        "open ",
        "",
        "nan",
        "NaN",
        None,
        None,
        "1",
        "1 ",
        "3",
        "F",
        "M",
        "F",
        "M",
    ],
    *[
        "a b",
        "a-b",
        "a_b_1",
        "a.b",
        "it's",
        "back\\slash",
        "`tick`",
        "${user.name}",
        "大工",
        "😀",
        "～",
    ],
]
DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1e-6,
    1e300,
    900.0,
    1000.0,
    -5.5,
]
BIRTH_DAYS = [None, 0, 500, -6574, -6575, -9131, -9132, -43829, -43830]
MONTHS = [None, -40, -13, -12, -9, -7, -6, -3, -2, -1, 0, 1]
INVALID_SCORES = [None, math.nan, -1.0, 9.99]


def build_tables(schema_dir: str, seed: int = 7) -> dict[str, pa.Table]:
    """Build the edge-case tables, keyed by name, using the Parquet schemas in ``schema_dir``."""
    rng = random.Random(seed)
    train_ids = [0, -3, *range(2**40, 2**40 + 1400)]
    # The last training applicant reapplies, so their ID appears in both train and test.
    test_ids = [train_ids[-1], *range(100, 160)]
    account_ids = list(range(2**33, 2**33 + 300))
    hot_key = train_ids[5]

    def sample_applicant_id(nullable: bool) -> int | None:
        candidate_ids = [
            *train_ids[:90],
            *test_ids[:30],
            999_999,
            *([None] if nullable else []),
        ]
        return hot_key if rng.random() < 1 / 3 else rng.choice(candidate_ids)

    def sample_value(field: pa.Field) -> object:
        if field.name == "days_birth":
            return (
                rng.choice(BIRTH_DAYS)
                if rng.random() < 0.9
                else -rng.randrange(7000, 30000)
            )
        if field.name == "months_balance":
            return rng.choice(MONTHS)
        if field.name in ("code_gender", "branch_code") and rng.random() < 0.6:
            return "F" if field.name == "code_gender" else None
        if field.type == pa.string():
            return rng.choice(
                CATEGORY_LEVELS if field.name != "status" else CATEGORY_LEVELS[:11]
            )
        if field.type == pa.bool_():
            return rng.choice([True, False, None])
        if field.type == pa.float64():
            return (
                rng.choice(DOUBLES)
                if rng.random() < 0.2
                else rng.randrange(-400, 4000) / 4
            )
        return rng.choice([None, -129, 127, *range(8)])

    def build_table(name: str, n_rows: int, **overrides: list) -> pa.Table:
        table_schema = pq.read_schema(f"{schema_dir}/{name}.parquet").remove_metadata()
        columns = {
            f.name: overrides.get(f.name) or [sample_value(f) for _ in range(n_rows)]
            for f in table_schema
        }
        return pa.table(columns, table_schema)

    def build_history_table(name: str, n_rows: int) -> pa.Table:
        loan_ids = [rng.randrange(2**34, 2**34 + 50) for _ in range(n_rows)]
        table = build_table(
            name,
            n_rows,
            sk_id_prev=loan_ids,
            sk_id_curr=[sample_applicant_id(True) for _ in range(n_rows)],
        )
        return pa.concat_tables([table, table.slice(0, 20)])

    target_by_id = {key: int(rng.random() < 0.25) for key in train_ids}
    score_columns = _generate_scores(rng, target_by_id, test_ids)
    balance_account_ids = [
        rng.choice([account_ids[0], 7, *account_ids[:3], rng.choice(account_ids[:200])])
        for _ in range(1500)
    ]
    return {
        "app_train": build_table(
            "app_train",
            len(train_ids),
            sk_id_curr=train_ids,
            target=list(target_by_id.values()),
        ),
        "app_test": build_table(
            "app_test",
            len(test_ids),
            sk_id_curr=test_ids,
            occupation=["new", *CATEGORY_LEVELS * 3][:61],
        ),
        "bureau": build_table(
            "bureau",
            300,
            sk_id_bureau=account_ids,
            sk_id_curr=[sample_applicant_id(False) for _ in account_ids],
        ),
        "bureau_balance": build_table(
            "bureau_balance", len(balance_account_ids), sk_id_bureau=balance_account_ids
        ),
        "prev_applications": build_table(
            "prev_applications",
            300,
            sk_id_prev=account_ids,
            sk_id_curr=[sample_applicant_id(False) for _ in account_ids],
        ),
        **{
            name: build_history_table(name, 600)
            for name in ("installments", "pos_balance", "card_balance")
        },
        schema.SCORES: build_table(schema.SCORES, 0, **score_columns),
    }


def _generate_scores(
    rng: random.Random, target_by_id: dict[int, int], test_ids: list[int]
) -> dict[str, list]:
    applicant_ids = [*target_by_id, *test_ids[1:], 999_999]

    def sample_correlated_score(key: int) -> float:
        return rng.random() * 0.7 + 0.3 * target_by_id.get(key, 0)

    def maybe_corrupt_score(p: float) -> float | None:
        return rng.choice(INVALID_SCORES) if rng.random() < 0.03 else p

    scorecards = {
        "smooth": {
            key: maybe_corrupt_score(sample_correlated_score(key))
            for key in applicant_ids
        },
        "Smooth": {key: 1 - sample_correlated_score(key) for key in applicant_ids[::3]},
        "on edges": {
            key: round(sample_correlated_score(key) * 15) * (1 / 15)
            for key in applicant_ids
        },
        "mostly/lowest": {
            key: max(sample_correlated_score(key), 0.5) for key in applicant_ids[::2]
        },
        "crowded é": {
            key: 0.5 + round(sample_correlated_score(key) * 40) * 2**-40
            for key in applicant_ids[::4]
        },
        "007": {key: 0.25 for key in applicant_ids[::10]},
        "": {
            key: sample_correlated_score(key)
            for key in applicant_ids[::7]
            if not target_by_id.get(key)
        },
        "one row": {applicant_ids[0]: 1.0, test_ids[1]: 0.0},
        "new only": {key: sample_correlated_score(key) for key in test_ids[1:]},
        "all failed": {key: rng.choice(INVALID_SCORES) for key in applicant_ids[::20]},
    }
    rows = [
        (name, key, p)
        for name, scores in scorecards.items()
        for key, p in scores.items()
    ]
    month_boundary = [
        datetime(2023, 7, 1),
        datetime(2023, 7, 1) - timedelta(microseconds=1),
    ]
    timestamps = [
        None,
        *month_boundary,
        *(datetime(2023, month, 12) for month in range(3, 11)),
    ]
    columns = dict(zip(("scorecard", "sk_id_curr", "p"), map(list, zip(*rows))))
    return {**columns, "scored_at": [rng.choice(timestamps) for _ in rows]}


def write(tables: dict[str, pa.Table], folder: Path) -> None:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
