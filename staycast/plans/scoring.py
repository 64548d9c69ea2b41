"""Batch scoring of accounts and uploaded files, and churn risk reports for the retention team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from staycast.functions.customers import FORM_HIGH_VALUE_CHARGE, high_value
from staycast.functions.risk import (
    IS_HIGH_RISK,
    PREDICTION,
    PREDICTS_CHURN,
    RETENTION_SCORE,
    RISK_TIERS,
)
from staycast.functions.scalars import finite
from staycast.models.scoring import score_with_model, score_with_all_models
from staycast.models.store import DEFAULT_MODEL, SavedModels
from staycast.operators.frames import aggregate, derive, over, project
from staycast.operators.inputs import account_inputs, uncleaned_inputs
from staycast.operators.ordered import top_n_per_group
from staycast.operators.quantiles import exact_medians
from staycast.runtime import cached, run_concurrently, spread
from staycast.sources.csv_lines import (
    select_invalid_lines,
    parse_account_lines,
    select_valid_records,
)
from staycast.sources.tables import (
    local_table,
    read_table,
    write_csv,
    write_table,
    write_tables,
)
from staycast.sources.versions import resolve_job_output


def score_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write each customer's churn probability, predicted class and risk tier per saved model, partitioned by model."""
    scores = _score_accounts_with_all_models(
        spark, data_dir, SavedModels.load(spark, models_dir or data_dir)
    )
    scores = project(
        scores,
        "customer_id",
        "model_name",
        "probability",
        prediction=PREDICTION,
        risk_tier="risk_tier",
    )
    with resolve_job_output(spark, out_dir, "scores").publish() as folder:
        return write_table(scores, folder, "scores", partition_by=["model_name"])


def score_uploaded_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Score the valid records of uploaded files, write each file's predictions as CSV and quarantine invalid lines."""
    saved_models = SavedModels.load(spark, models_dir or data_dir, [model_name])
    parsed = parse_account_lines(spread(read_table(spark, data_dir, "account_lines")))
    predictions = project(
        score_with_model(
            account_inputs(select_valid_records(parsed)), saved_models, model_name
        ),
        "line_id",
        "file_name",
        "customer_id",
        "probability",
        "risk_tier",
        retention_score=RETENTION_SCORE,
    )
    with cached(parsed), resolve_job_output(
        spark, out_dir, "predictions"
    ).publish() as folder:
        predictions = write_tables(
            folder, predictions=predictions, quarantine=select_invalid_lines(parsed)
        )["predictions"]
        write_csv(predictions, f"{folder}/predictions.csv", partition_by=["file_name"])
    return predictions


def risk_band_counts(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Count customers and predicted churners per saved model and risk tier."""
    saved_models = SavedModels.load(spark, models_dir or data_dir)
    keys = ["model_name", "risk_tier"]
    bands = [
        (name, tier, None) for name in saved_models.classifiers for tier in RISK_TIERS
    ]
    empty_bands = local_table(
        spark, bands, "model_name string, risk_tier string, probability double"
    )
    scores = (
        _score_accounts_with_all_models(spark, data_dir, saved_models)
        .select(*keys, "probability")
        .union(empty_bands)
    )
    counts = aggregate(
        scores,
        keys,
        n_accounts="count(probability)",
        n_above_half=f"count_if({PREDICTS_CHURN})",
    )
    pct_expr = f"try_divide(100 * n_accounts, sum(n_accounts) {over(['model_name'])})"
    return project(
        counts, *keys, "n_accounts", pct_accounts=pct_expr, n_above_half="n_above_half"
    )


def top_risk_customers(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    per_contract: int = 100,
) -> DataFrame:
    """Return the retention call list: the active customers with the highest churn probability per contract type."""
    scores = _score_active_customers(spark, data_dir, models_dir, model_name)
    order_by = ["probability DESC", "customer_id"]
    ranked = top_n_per_group(scores, ["contract"], order_by, per_contract, "risk_rank")
    return ranked.selectExpr(
        "contract", "risk_rank", "customer_id", "probability", "risk_tier"
    )


def risk_by_segment(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Roll up expected churn and monthly charges at risk for active customers by contract and tenure group."""
    agg_exprs = {
        "n_accounts": "count(*)",
        "n_high_risk": f"count_if({IS_HIGH_RISK})",
        "expected_leavers": "sum(probability)",
        "charges_at_risk": "sum(probability * coalesce(monthly_charges, 0))",
    }
    keys = ["contract", "tenure_group"]
    segments = aggregate(
        _score_active_customers(spark, data_dir, models_dir, model_name),
        keys,
        **agg_exprs,
    )
    rollup = segments.rollup(*keys).agg(
        expr("2 - grouping(contract) - grouping(tenure_group) AS segment_level"),
        *[F.sum(name).alias(name) for name in agg_exprs],
    )
    return rollup.fillna("(all)", keys).selectExpr("segment_level", *keys, *agg_exprs)


def training_serving_skew(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Measure training-serving skew by scoring each account with both training and scoring form preprocessing.

    The form does not normalize 'no service' values, estimates missing totals and uses a fixed high-value threshold.
    """
    accounts = read_table(spark, data_dir, "accounts")
    saved_models, [median_charge] = run_concurrently(
        spark,
        lambda: SavedModels.load(spark, models_dir or data_dir, [model_name]),
        lambda: exact_medians(accounts, finite("monthly_charges")),
    )
    training_scores = score_with_model(
        account_inputs(derive(accounts, record="struct(*)")), saved_models, model_name
    )
    raw_accounts = project(
        training_scores,
        "record.*",
        probability_training="probability",
        tier_training="risk_tier",
    )
    return project(
        score_with_model(uncleaned_inputs(raw_accounts), saved_models, model_name),
        "customer_id",
        "probability_training",
        probability_serving="probability",
        tier_changed="risk_tier != tier_training",
        high_value_training=high_value(median_charge),
        high_value_serving=high_value(FORM_HIGH_VALUE_CHARGE),
    )


def _score_accounts_with_all_models(
    spark: SparkSession, data_dir: str, saved_models: SavedModels
) -> DataFrame:
    accounts = spread(read_table(spark, data_dir, "accounts"))
    return score_with_all_models(
        account_inputs(accounts), saved_models, ["customer_id"]
    )


def _score_active_customers(
    spark: SparkSession, data_dir: str, models_dir: str | None, model_name: str
) -> DataFrame:
    saved_models = SavedModels.load(spark, models_dir or data_dir, [model_name])
    return score_with_model(
        account_inputs(read_table(spark, data_dir, "accounts")).filter("label = 0"),
        saved_models,
        model_name,
    )
