import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from staycast.plans.balancing import (
    sample_accounts,
    scale_within_folds,
    stratified_folds,
)
from staycast.runtime import session_settings
from staycast.schema import NUMERIC_INPUTS
from tests.odd_tables import account, append_table_file
from tests.support import assert_same_rows, run_sql_definition


@pytest.fixture
def reshuffled_dir(sample_dir, make_dir):
    """Return a directory with the sample accounts in reverse order, split across three files."""
    accounts = pq.read_table(f"{sample_dir}/accounts.parquet").to_pylist()[::-1]
    folder = make_dir()
    for offset in range(3):
        append_table_file(folder, "accounts", accounts[offset::3])
    return folder


@pytest.mark.parametrize(("stayed", "churned"), [(3, 3), (13, 1), (0, 7), (101, 37)])
def test_fold_sizes_are_balanced_per_label_and_overall(
    spark, make_dir, stayed, churned
):
    accounts = [
        account(str(n), churn="No" if n < stayed else "Yes")
        for n in range(stayed + churned)
    ]
    folds = stratified_folds(spark, make_dir(accounts=accounts)).toPandas()
    assert len(folds) == folds.customer_id.nunique() == len(accounts)
    for subset in (folds, folds[folds.label == 0], folds[folds.label == 1]):
        assert np.ptp(np.bincount(subset.fold, minlength=5)) <= 1


def test_consecutive_ids_get_independent_fold_assignments(spark, sample_dir):
    folds = (
        stratified_folds(spark, sample_dir)
        .where("label = 0")
        .orderBy("customer_id")
        .toPandas()
        .fold.to_numpy()
    )
    transition_freqs = pd.crosstab(folds[:-1], folds[1:], normalize=True)
    assert np.abs(transition_freqs - 1 / 25).max(axis=None) < 0.012


@pytest.mark.parametrize("job", [stratified_folds, sample_accounts])
def test_sampling_is_independent_of_file_layout_and_partitioning(
    spark, sample_dir, reshuffled_dir, job
):
    expected = job(spark, sample_dir).toArrow()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_same_rows(job(spark, reshuffled_dir), expected)


def test_accounts_are_sampled_uniformly_without_replacement(spark, sample_dir, odd_dir):
    sample = sample_accounts(spark, sample_dir).toPandas()
    accounts = (
        run_sql_definition("account_inputs", sample_dir).to_pandas().reset_index()
    )
    matched = sample.merge(accounts)
    assert len(matched) == sample.customer_id.nunique() == 500
    assert matched["index"].mean() / len(accounts) == pytest.approx(0.5, abs=0.05)
    assert (
        sample_accounts(spark, odd_dir).count()
        == run_sql_definition("account_inputs", odd_dir).num_rows
    )


def test_held_out_fold_is_scaled_with_training_fold_statistics(spark, odd_dir):
    scaled = scale_within_folds(spark, odd_dir).toPandas().set_index("customer_id")
    inputs = (
        run_sql_definition("account_inputs", odd_dir)
        .to_pandas()
        .set_index("customer_id")
        .loc[scaled.index]
    )
    for fold in range(5):
        held_out = scaled.fold == fold
        imputed = inputs.assign(
            total_charges=inputs.total_charges.fillna(
                inputs.total_charges[~held_out].median()
            )
        )
        imputed["revenue_per_month"] = imputed.total_charges / (
            imputed.tenure + 1
        ).replace(0, np.nan)
        test = imputed[held_out][list(NUMERIC_INPUTS)]
        train = imputed[~held_out][list(NUMERIC_INPUTS)]
        expected = ((test - train.mean()) / train.std(ddof=0)).fillna(0)
        np.testing.assert_allclose(
            scaled[held_out][list(NUMERIC_INPUTS)], expected, atol=1e-9
        )


def test_input_with_zero_training_variance_scales_to_zero(spark, make_dir):
    accounts = [
        account(str(n), tenure=40 if n == 0 else 7, total_charges=None)
        for n in range(12)
    ]
    scaled = (
        scale_within_folds(spark, make_dir(accounts=accounts))
        .where("customer_id = '0'")
        .first()
    )
    assert [scaled[name] for name in NUMERIC_INPUTS] == [0] * 6
