"""Test reports against hand-calculated examples and cross-report invariants."""

import math

import numpy as np
import pytest

from staycast.plans import (
    balancing,
    evaluation,
    exploration,
    importance,
    ingestion,
    preparation,
    requests,
    scoring,
)
from staycast.schema import ACCOUNT_COLUMNS, ADD_ON_COLUMNS
from tests.odd_tables import account, csv_line, make_request, make_run
from tests.support import column_to_matrix


def rows(df, *columns: str) -> list:
    return [pytest.approx(tuple(row)) for row in sorted(df.select(*columns).collect())]


@pytest.fixture
def ten_scores(make_dir):
    """Create ten scored accounts, four of them churned. Fold 0 has an AUC of 1.0 and fold 1 an AUC of 0.5."""
    records = [(0, 1, 0.9), (0, 1, 0.8), (0, 0, 0.6), (0, 0, 0.2), (0, 0, 0.1)]
    records += [(1, 0, 0.8), (1, 1, 0.6), (1, 0, 0.3), (1, 1, 0.2), (1, 0, 0.1)]
    columns = ("fold", "churn_label", "probability")
    scores = [
        dict(zip(columns, row), customer_id=str(n), model_name="m")
        for n, row in enumerate(records)
    ]
    return make_dir(
        fold_scores=scores,
        accounts=[account(str(n), contract=f"kind {n // 5}") for n in range(10)],
    )


def test_cv_summary_contract_metrics_and_confusion_matrix(spark, ten_scores):
    columns = (
        "cv_auc_mean",
        "cv_auc_std",
        "cv_accuracy_mean",
        "cv_f1_mean",
        "cv_precision_mean",
        "cv_recall_mean",
    )
    assert rows(evaluation.cv_summary(spark, ten_scores), *columns) == [
        (0.75, 0.25, 0.7, 0.65, 7 / 12, 0.75)
    ]
    by_contract_df = evaluation.metrics_by_contract(spark, ten_scores)
    assert rows(by_contract_df, "contract", "auc") == [("kind 0", 1), ("kind 1", 0.5)]
    assert sorted(
        row.n_customers
        for row in evaluation.confusion_matrix(spark, ten_scores).collect()
    ) == [1, 2, 3, 4]


def test_roc_curve_best_cutoffs_and_decile_gains(spark, ten_scores):
    expected_curve = [
        (0.1, 4, 6),
        (0.2, 4, 4),
        (0.3, 3, 3),
        (0.6, 3, 2),
        (0.8, 2, 1),
        (0.9, 1, 0),
    ]
    assert (
        rows(evaluation.roc_curve(spark, ten_scores), "threshold", "tp", "fp")
        == expected_curve
    )
    assert rows(
        evaluation.best_cutoffs(spark, ten_scores), "threshold", "n_flagged", "f1"
    ) == [(0.6, 5, 2 / 3)]
    expected_gains = (1, 1.5, 2, 2.5, 3, 3, 3.5, 4, 4, 4)
    assert rows(
        evaluation.gains_by_decile(spark, ten_scores), "decile", "n_reached"
    ) == list(enumerate(expected_gains, 1))


def test_box_stats_feature_engineering_and_standard_scaling(spark, make_dir):
    records = zip(
        (10.0, 20.0, 30.0, 40.0, 200.0),
        ("1", " 3 ", "x", "8", None),
        (0, 12, 13, 60, 61),
        "AAABB",
    )
    columns = ("monthly_charges", "total_charges", "tenure", "contract")
    folder = make_dir(
        accounts=[
            account(str(n), churn="No", **dict(zip(columns, row)))
            for n, row in enumerate(records)
        ]
    )
    [box_stats] = exploration.charges_box_stats(spark, folder).collect()
    assert sorted(box_stats) == [0, 1, 5, 10, 20, 30, 40, 40]
    features = rows(
        preparation.engineer_features(spark, folder),
        "customer_id",
        "tenure_group",
        "revenue_per_month",
    )
    expected_features = zip(
        "01234",
        ("nan", "0-1yr", "1-2yr", "4-5yr", "5+yr"),
        (1, 3 / 13, 3 / 14, 8 / 61, 3 / 62),
    )
    assert features == list(expected_features)
    expected_scaled = [(value / 5000**0.5,) for value in (-50, -40, -30, -20, 140)]
    assert (
        rows(preparation.standard_scale(spark, folder), "monthly_charges")
        == expected_scaled
    )


def test_one_hot_attributions_offset_within_source_column(spark, make_dir):
    def make_explanation(explanation_id: int, *phis: float) -> dict:
        terms = [
            {"feature": name, "phi": phi}
            for name, phi in zip(("gender_Male", "gender_Female", "tenure"), phis)
        ]
        return {
            "explanation_id": explanation_id,
            "model_name": "m",
            "customer_id": "c",
            "base_value": 0.0,
            "terms": terms,
        }

    folder = make_dir(
        explanations=[
            make_explanation(1, 0.5, -0.5, 0.1),
            make_explanation(2, -0.2, -0.4, -0.3),
        ]
    )
    by_input_df = importance.attribution_by_input(spark, folder)
    assert rows(by_input_df, "source_column", "mean_abs_phi") == [
        ("gender", 0.3),
        ("tenure", 0.2),
    ]
    by_feature = rows(
        importance.attribution_top_features(spark, folder),
        "importance_rank",
        "feature",
        "mean_abs_phi",
    )
    assert by_feature == [
        (1, "gender_Female", 0.45),
        (2, "gender_Male", 0.35),
        (3, "tenure", 0.2),
    ]


def test_feature_covariance_matches_numpy_on_encoded_accounts(spark, odd_dir):
    features = column_to_matrix(
        preparation.apply_saved_preprocessor(spark, odd_dir).toPandas().features
    )
    covariance = preparation.feature_covariance(spark, odd_dir).toPandas().covariance
    np.testing.assert_allclose(
        covariance, np.cov(features.T, bias=True).ravel(), atol=1e-9
    )


@pytest.fixture
def four_accounts(make_dir):
    """Create four accounts: one churned, and another has a NaN monthly charge, a blank total and a null partner."""
    columns = (
        "customer_id",
        "churn",
        "tenure",
        "monthly_charges",
        "total_charges",
        "partner",
    )
    records = [
        ("a", "Yes", 0, 10.0, "1", "Yes"),
        ("b", "No", 2, 20.0, "2", "Yes"),
        ("c", "No", 4, 60.0, "10", "No"),
        ("d", None, 60, math.nan, " ", None),
    ]
    return make_dir(
        accounts=[
            account(senior_citizen=0, **dict(zip(columns, row))) for row in records
        ]
    )


@pytest.fixture
def tenure_model():
    """Return the saved tables for a model whose churn odds are 4 at tenure 0 and fall by a factor of 3 each month."""
    feature = {
        "feature": "tenure",
        "feature_no": 0,
        "source_column": "tenure",
        "category": "",
    }
    model = {
        "model_name": "Logistic_Regression",
        "model_family": "linear",
        "intercept": math.log(4),
    }
    return {
        "saved_features": [feature | {"center": 0.0, "spread": 1.0, "fill_value": 2.0}],
        "saved_models": [
            model | {"weights": [{"feature": "tenure", "weight": -math.log(3)}]}
        ],
        "saved_trees": [],
    }


def test_fold_metrics_pooled_auc_and_tier_outcomes(spark, ten_scores):
    by_fold = rows(
        evaluation.fold_metrics(spark, ten_scores),
        "fold",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "auc",
    )
    assert by_fold == [(0, 0.8, 2 / 3, 1, 0.8, 1), (1, 0.6, 0.5, 0.5, 0.5, 0.5)]
    u_statistic = 6 + 5.5 + 4.5 + 2.5
    assert rows(
        evaluation.roc_auc(spark, ten_scores), "n_churned", "n_stayed", "auc"
    ) == [(4, 6, u_statistic / 24)]
    tiers_df = evaluation.risk_tier_outcomes(spark, ten_scores)
    assert rows(
        tiers_df,
        "risk_tier",
        "n_customers",
        "churn_rate",
        "mean_probability",
        "share_of_churners",
    ) == [
        ("HIGH RISK", 3, 2 / 3, 2.5 / 3, 0.5),
        ("LOW RISK", 5, 0.2, 0.18, 0.25),
        ("MEDIUM RISK", 2, 0.5, 0.6, 0.25),
    ]


def test_profiles_and_value_counts(spark, four_accounts):
    profile_df = exploration.column_profile(spark, four_accounts).where(
        "n_missing + n_blank > 0"
    )
    expected = [
        ("churn", 3, 1, 0),
        ("monthly_charges", 3, 1, 0),
        ("partner", 3, 1, 0),
        ("total_charges", 4, 0, 1),
    ]
    assert (
        rows(profile_df, "column_name", "n_present", "n_missing", "n_blank") == expected
    )
    counts_df = exploration.category_value_counts(spark, four_accounts).where(
        "column_name = 'partner'"
    )
    assert rows(counts_df, "frequency_rank", "cell_value", "pct") == [
        (1, "Yes", 200 / 3),
        (2, "No", 100 / 3),
    ]
    rates_df = exploration.churn_rate_by_category(spark, four_accounts).where(
        "source_column = 'partner'"
    )
    assert rows(rates_df, "category", "churn_rate", "lift") == [
        ("No", 0, 0),
        ("Yes", 0.5, 2),
        ("nan", 0, 0),
    ]


def test_medians_histogram_and_correlation(spark, four_accounts):
    medians = rows(
        exploration.column_medians(spark, four_accounts),
        "column_name",
        "n_skipped",
        "median",
    )
    assert medians == [
        ("monthly_charges", 1, 20),
        ("tenure", 0, 3),
        ("total_charges", 1, 2),
    ]
    histogram_df = exploration.tenure_histogram(spark, four_accounts).where(
        "n_accounts > 0"
    )
    assert rows(histogram_df, "label", "bin_no", "bin_low") == [
        (0, 1, 2),
        (0, 2, 4),
        (0, 29, 58),
        (1, 0, 0),
    ]
    correlation_df = exploration.numeric_correlation(spark, four_accounts).where(
        "column_a = 'tenure'"
    )
    expected = [
        ("monthly_charges", 3, 100 / (8 * 1400) ** 0.5),
        ("senior_citizen", 4, None),
        ("tenure", 4, 1),
    ]
    assert rows(correlation_df, "column_b", "n_pairs", "correlation") == expected


def test_class_weights_and_feature_means_by_label(spark, four_accounts):
    weights = rows(
        balancing.class_weights(spark, four_accounts),
        "customer_id",
        "balanced_weight",
        "positive_weight",
    )
    assert weights == [("a", 2, 3), *[(customer_id, 2 / 3, 1) for customer_id in "bcd"]]
    profile_df = preparation.feature_store_profile(spark, four_accounts).where(
        "feature = 'partner_Yes'"
    )
    assert rows(profile_df, "mean_stayed", "mean_churned", "label_correlation") == [
        (1 / 3, 1, 3**-0.5)
    ]


def test_csv_audit_classifies_lines_by_first_validation_error(spark, make_dir):
    valid_line = csv_line(account("a"))
    bad_number_line = csv_line(account("b", tenure="ten"))
    missing_id_line = csv_line(account(None, tenure="ten"))
    raw_lines = [
        ",".join(ACCOUNT_COLUMNS),
        valid_line,
        None,
        " ",
        'a"b',
        "a,b",
        missing_id_line,
        bad_number_line,
        valid_line,
    ]
    records = [
        {"line_id": line_id, "file_name": "f.csv", "raw_line": line}
        for line_id, line in enumerate(raw_lines)
    ]
    audit_df = ingestion.csv_line_audit(spark, make_dir(account_lines=records))
    line_kinds = (
        "header",
        "valid",
        "blank",
        "bad_quotes",
        "field_count",
        "no_id",
        "bad_number",
    )
    expected = zip((0, 1, 2, 4, 5, 6, 7), line_kinds, (1, 2, 2, 1, 1, 1, 1))
    assert rows(audit_df, "first_line_id", "line_kind", "n_lines") == list(expected)


def test_risk_bands_and_metrics_for_tenure_only_model(spark, make_dir, tenure_model):
    """The predicted churn probabilities are 4/5, 4/7, 4/13 and 4/31."""
    accounts = [
        account(str(n), tenure=n, churn=churn)
        for n, churn in enumerate(("Yes", "No", "Yes", "No"))
    ]
    folder = make_dir(accounts=accounts, **tenure_model)
    bands = rows(
        scoring.risk_band_counts(spark, folder),
        "risk_tier",
        "pct_accounts",
        "n_above_half",
    )
    assert bands == [("HIGH RISK", 25, 1), ("LOW RISK", 50, 0), ("MEDIUM RISK", 25, 1)]
    metrics = rows(
        evaluation.evaluate_saved_models(spark, folder),
        "tn",
        "fp",
        "fn",
        "tp",
        "f1",
        "auc",
    )
    assert metrics == [(1, 1, 1, 1, 0.5, 0.75)]


def test_batch_scoring_deduplicates_requests_and_formats_percentages(
    spark, make_dir, tenure_model
):
    request_rows = [
        make_request(1, "a", 0, tenure=1),
        make_request(1, "a", 0, tenure=1),
        make_request(2, None, 0, tenure=None),
    ]
    folder = make_dir(
        score_requests=[*request_rows, make_request(3, "a", 0, model_choice="Unknown")],
        **tenure_model,
    )
    scores_df = requests.score_requests_batch(spark, folder)
    expected = [
        (1, "MEDIUM RISK", "57.1%", "42.9%"),
        (2, "LOW RISK", "30.8%", "69.2%"),
        (3, None, None, None),
    ]
    assert (
        rows(scores_df, "request_id", "risk_tier", "probability_text", "retention_text")
        == expected
    )


def test_serving_features_and_unseen_categories(spark, make_dir):
    overrides = dict.fromkeys(ADD_ON_COLUMNS, "Yes") | {
        "tech_support": "yes",
        "contract": "Weekly",
    }
    without_total = make_request(
        1, "a", 0, tenure=3, monthly_charges=65.0, senior_citizen="Yes", **overrides
    )
    with_total = make_request(
        2, "b", 0, tenure=24, monthly_charges=65.5, total_charges=100.0, **overrides
    )
    folder = make_dir(
        score_requests=[without_total, without_total, with_total],
        accounts=[account("a", contract="Weekly")],
    )
    columns = (
        "request_id",
        "senior_citizen",
        "total_charges",
        "revenue_per_month",
        "high_value",
        "num_services",
    )
    assert rows(requests.serving_features(spark, folder), *columns) == [
        (1, 1, 195, 48.75, 0, 5),
        (2, 0, 100, 4, 1, 5),
    ]
    unseen = rows(
        requests.unseen_categories(spark, folder),
        "source_column",
        "category",
        "n_accounts",
        "n_requests",
    )
    assert unseen == [("contract", "Weekly", 1, 2), ("tech_support", "yes", 0, 2)]


def test_churn_counts_use_raw_values_and_crosstab_uses_parsed_labels(spark, make_dir):
    records = [
        ("A", "Yes"),
        ("A", " YES "),
        ("A", "No"),
        ("A", "Yes"),
        ("a", None),
        (None, "No"),
    ]
    folder = make_dir(
        accounts=[
            account(str(n), contract=contract, churn=churn)
            for n, (contract, churn) in enumerate(records)
        ]
    )
    raw_counts = rows(
        exploration.churn_value_counts(spark, folder),
        "cell_value",
        "pct",
        "frequency_rank",
    )
    assert raw_counts == [(" YES ", 20, 3), ("No", 40, 1), ("Yes", 40, 2)]
    crosstab_df = exploration.contract_churn_crosstab(spark, folder)
    assert rows(crosstab_df, "contract", "n_accounts", "pct_stayed", "pct_churned") == [
        ("A", 4, 25, 75),
        ("a", 1, 100, 0),
    ]
