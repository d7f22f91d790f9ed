"""Test that approximate reports meet their stated error bounds and are exact given their cut points."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskweave import schema, workspace
from riskweave.operators import approximate
from riskweave.plans import evaluation, profiles
from tests import brute_force

GROUP_COLUMNS = ["scorecard"]


@pytest.fixture(scope="module")
def cases():
    rng = np.random.default_rng(5)
    risk = rng.random(60_000)
    y = (rng.random(len(risk)) < risk**4 / 2).astype(int)
    scorecards = {
        "smooth": (y, risk),
        "graded": (y, risk.round(1)),
        "crowded": (y, 0.5 + risk * 1e-9),
        "a third tied": (y, np.where(rng.random(len(risk)) < 1 / 3, 0.9, risk)),
        "reversed": (y, 1 - risk),
        "rare defaults": (((risk > 0.999) & (y == 1)).astype(int), risk),
        "no defaults": (np.zeros(30, int), risk[:30]),
        "one default": (np.ones(1, int), risk[:1]),
    }
    return {
        name: pd.DataFrame({"scorecard": name, "y": y, "p": p})
        for name, (y, p) in scorecards.items()
    }


@pytest.fixture(scope="module")
def scored(spark, cases):
    table = pa.Table.from_pandas(pd.concat(cases.values()), preserve_index=False)
    return workspace.materialize(spark.createDataFrame(table).repartition(16))


def test_ranking_metrics(scored, cases):
    rows = approximate.ranking_metrics(scored, GROUP_COLUMNS).collect()
    assert len(rows) == len(cases)
    for row in rows:
        y = cases[row.scorecard].y
        p = cases[row.scorecard].p
        assert (row.n, row.n_pos) == (len(y), y.sum())
        if y.nunique() == 1:
            assert (row.auc, row.pr_auc, row.ks) == (None, None, None)
            continue
        assert row.auc == pytest.approx(brute_force.auc(y, p), abs=0.001)
        assert row.ks == pytest.approx(brute_force.ks(y, p), abs=0.001)
        assert row.pr_auc == pytest.approx(
            brute_force.average_precision(y, p), abs=0.005
        )


def test_reliability_table(scored, cases):
    table = approximate.reliability_table(scored, GROUP_COLUMNS).collect()
    for name, rows in cases.items():
        bins = sorted(row for row in table if row.scorecard == name)
        assert [row.bin for row in bins] == list(range(1, 11))
        assert bins[-1].upper_edge == rows.p.max()
        rank_tolerance = 0.001 * len(rows) + 1
        for row, lower_edge in zip(bins, [-1.0, *(row.upper_edge for row in bins)]):
            rank = len(rows) * row.bin / 10
            assert (
                (rows.p < row.upper_edge).sum() - rank_tolerance
                <= rank
                <= (rows.p <= row.upper_edge).sum() + rank_tolerance
            )
            bin_rows = rows[(rows.p > lower_edge) & (rows.p <= row.upper_edge)]
            expected_means = (
                (bin_rows.p.mean(), bin_rows.y.mean())
                if len(bin_rows)
                else (None, None)
            )
            assert (row.n, row.n_total) == (len(bin_rows), len(rows))
            assert (row.avg_pred, row.event_rate) == pytest.approx(expected_means)


def test_risk_cutoffs(scored, cases):
    table = approximate.risk_cutoffs(scored, GROUP_COLUMNS).collect()
    assert len(table) == 9 * len(cases)
    for row in table:
        rows = cases[row.scorecard]
        top_rows = rows[rows.p >= row.cutoff]
        rank_tolerance = 0.001 * len(rows) + 1
        assert (
            (rows.p > row.cutoff).sum() - rank_tolerance
            <= len(rows) * row.top_pct / 100
            <= len(top_rows) + rank_tolerance
        )
        assert (row.cutoff, row.n_customers, row.bad_captured) == (
            top_rows.p.min(),
            len(top_rows),
            top_rows.y.sum(),
        )
        assert row.bad_capture_rate == (
            top_rows.y.sum() / rows.y.sum() if rows.y.any() else None
        )


def test_approximate_jobs_match_exact_results(spark, odd_dir):
    exact = {
        row.scorecard: row for row in evaluation.roc_auc_gini(spark, odd_dir).collect()
    }
    approx_rows = evaluation.approx_ranking_metrics(spark, odd_dir).collect()
    assert {row.scorecard: row.auc for row in approx_rows} == pytest.approx(
        {k: v.auc for k, v in exact.items()}
    )
    for job in (evaluation.approx_calibration_table, evaluation.approx_risk_cutoffs):
        totals = {row.scorecard: row.n_total for row in job(spark, odd_dir).collect()}
        assert totals == {name: row.n for name, row in exact.items()}


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_history_profile(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = {
        name: pd.read_parquet(f"{folder}/{name}.parquet") for name in schema.RAW_TABLES
    }
    profile = profiles.approx_history_profile(spark, folder).collect()
    assert len(profile) == sum(
        table.select_dtypes("number").shape[1] for table in tables.values()
    )
    for row in profile:
        values = tables[row.table_name][row.column_name].to_numpy(float)
        values = values[np.isfinite(values)]
        assert (row.n, row.v_min, row.v_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.n_distinct == pytest.approx(len(np.unique(values)), rel=0.05, abs=2)
        for probability, quartile in (
            (0.25, row.v_q25),
            (0.5, row.v_q50),
            (0.75, row.v_q75),
        ):
            assert quartile in values
            assert (
                (values < quartile).mean() - 0.01
                <= probability
                <= (values <= quartile).mean() + 0.01
            )
