"""Test jobs on a small synthetic dataset against hand-computed results."""

import math
from datetime import datetime

import pytest

from riskweave.operators.joins import create_local_table
from riskweave.plans import calibration, evaluation, feature_tables, profiles, rollups

YOUNG, OLD = -8000, -20000
JANUARY = datetime(2023, 1, 31, 23, 59)
AUGUST = datetime(2023, 8, 1)
PAYMENTS_SCHEMA = "sk_id_prev long, sk_id_curr long, amt_payment double"
TABLES = {
    "app_train": (
        "sk_id_curr long, target int, code_gender string, days_birth long",
        [
            *[(1, 0, "F", YOUNG), (2, 0, "F", YOUNG), (3, 1, "M", OLD)],
            *[(4, 1, "f", OLD), (5, 0, "M", None), (6, 1, "M", None)],
        ],
    ),
    "app_test": ("sk_id_curr long, days_birth long", [(7, YOUNG), (8, None)]),
    "bureau": (
        "sk_id_bureau long, sk_id_curr long, debt double",
        [
            (10, 1, 1.0),
            (11, 1, 3.0),
            (12, 2, 5.0),
            (13, 3, 5.0),
            (14, 4, math.nan),
            (15, 99, 7.0),
        ],
    ),
    "bureau_balance": (
        "sk_id_bureau long, status string",
        [(10, None), (10, None), (77, "C")],
    ),
    "prev_applications": ("sk_id_prev long, sk_id_curr long", []),
    "installments": (
        PAYMENTS_SCHEMA,
        [(1, 1, math.nan), (1, 1, math.nan), (1, None, 2.0), (2, 7, 2.0)],
    ),
    "card_balance": ("sk_id_prev long, sk_id_curr long", [(1, None)]),
    "pos_balance": (
        "sk_id_prev long, sk_id_curr long, months_balance int, sk_dpd long",
        [
            (1, 1, -8, 4),
            (2, 1, -3, 10),
            (2, 1, 0, 99),
            (3, 2, -1, None),
            (3, 2, None, 5),
        ],
    ),
    "scorecard_scores": (
        "scorecard string, sk_id_curr long, p double, scored_at timestamp_ntz",
        [
            *[
                ("a", key, p, JANUARY)
                for key, p in ((1, 0.1), (2, 0.4), (3, 0.35), (4, 0.8))
            ],
            *[
                ("a", key, p, AUGUST)
                for key, p in ((5, 0.6), (6, 0.6), (7, 0.37), (8, 0.9))
            ],
            *[
                ("b", key, p, None)
                for key, p in ((1, 0.5), (2, 0.5), (3, 0.5), (4, 0.5), (5, 9.99))
            ],
        ],
    ),
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a job and indexes its rows by their first ``n_keys`` columns."""
    input_dir = tmp_path_factory.mktemp("by_hand")
    for name, (schema, rows) in TABLES.items():
        create_local_table(spark, rows, schema).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    return lambda job, n_keys: {
        row[:n_keys]: pytest.approx(row[n_keys:])
        for row in job(spark, str(input_dir)).collect()
    }


def test_key_audit(result):
    assert result(profiles.input_key_audit, 1) == {
        ("bureau",): (6, 0, 1, 0, 5, 2, 4),
        ("bureau_balance",): (3, 0, 1, 1, 2, 2, 5),
        ("prev_applications",): (0, 0, 0, 0, 0, 0, 8),
        ("installments",): (4, 1, 0, 1, 2, 2, 6),
        ("card_balance",): (1, 1, 0, 0, 0, 0, 8),
        ("pos_balance",): (5, 0, 0, 0, 2, 3, 6),
    }


def test_backfilled_windows(result):
    assert result(rollups.recent_rollup_backfill, 2) == {
        **{(1, month): (1, 1, 4, 4, 4, 4) for month in range(-8, -3)},
        (1, -3): (2, 2, 7, 4, 10, 14),
        **{(1, month): (1, 1, 10, 10, 10, 10) for month in (-2, -1)},
        (2, -1): (1, 0, None, None, None, 0),
    }


def test_feature_screen(result):
    aucs = result(feature_tables.feature_auc_screen, 1)
    assert aucs["days_birth",] == (4, 2, 0)
    assert aucs["bureau__debt__mean",] == (3, 1, 0.75)
    assert aucs["bureau__debt__sum",] == (4, 2, 0.375)
    assert aucs["prev__sk_id_prev__count",] == (0, 0, None)


def test_feature_profile(result):
    profile = result(feature_tables.train_test_feature_profile, 2)
    assert profile["bureau__debt__sum", "train"] == (4, 2, 3.5, 0, 3, 4.5, 5, 5)
    assert profile["bureau__debt__sum", "test"] == (0, 2, *[None] * 6)
    assert profile["days_birth", "test"] == (1, 1, *[YOUNG] * 6)


def test_monthly_aucs(result):
    assert result(evaluation.auc_by_month, 2) == {
        ("a", "2023-01"): (4, 2, 0.75, 0.625, 0.125),
        ("a", "2023-08"): (2, 1, 0.5, 0.625, 0.125),
    }


def test_calibrator_backtest(result):
    def expected_metrics(p):
        return 4, 2, (p**2 + (1 - p) ** 2) / 2, -math.log(p * (1 - p)) / 2, p, 0.5

    platt_score = 1 / (1 + math.exp(0.126112 - 0.305765 * 0.6))
    expected = {
        ("a", "raw"): expected_metrics(0.6),
        ("a", "isotonic"): expected_metrics(0.75),
        ("a", "platt"): expected_metrics(platt_score),
    }
    assert result(calibration.calibrator_backtest, 2) == expected


def test_calibration_by_age_band(result):
    # The isotonic fit for scorecard "a" is 0 at 0.1, 0.5 from 0.35 to 0.6, and 1 at 0.8.
    bands = result(calibration.calibration_by_group, 2)
    assert bands["a", "[18, 25)"] == (2, 0, 0.25, 0.25, 0.085, 0.125)
    assert bands["a", "[45, 55)"] == (2, 1, 0.575, 0.75, 0.23125, 0.125)
    assert bands["a", None] == (2, 0.5, 0.6, 0.5, 0.26, 0.25)


def test_approval_rates(result):
    rates = {
        key[1:]: row
        for key, row in result(evaluation.approval_rates_by_group, 3).items()
        if key[0] == "a"
    }
    assert rates == {
        ("gender", "F"): (2, 0, 1, 0.5, 0.5, None),
        ("gender", "M"): (3, 2, 3, 1, 1, 0),
        ("age_band", "[18, 25)"): (2, 0, 1, 0.5, 0.5, None),
        ("age_band", "[45, 55)"): (2, 2, 2, 1, None, 0),
        ("age_band", None): (2, 1, 2, 1, 1, 0),
    }


def test_score_drift(result):
    bin_counts = [(0.1, 1, 0), (0.35, 1, 0), (0.4, 1, 1), (0.6, 2, 0), (0.8, 1, 1)]
    psi_terms = [
        (max(n_test / 2, 1e-6) - n_train / 6)
        * math.log(max(n_test / 2, 1e-6) / (n_train / 6))
        for _, n_train, n_test in bin_counts
    ]
    assert result(evaluation.score_drift, 2) == {
        ("a", bin_number): (
            p_max,
            n_train,
            n_test,
            n_train / 6,
            n_test / 2,
            psi_term,
            sum(psi_terms),
        )
        for bin_number, ((p_max, n_train, n_test), psi_term) in enumerate(
            zip(bin_counts, psi_terms), start=1
        )
    }


def test_scorecard_comparison(result):
    # Within each class, the DeLong placement values for scorecard "a" exceed those for "b" by 0 and 0.5.
    assert result(evaluation.scorecard_comparison, 2) == {
        ("a", "b"): (4, 2, 0.75, 0.5, 0.25, math.sqrt(0.125))
    }
