"""Model evaluation: metrics for stored held-out scores and for saved models on current accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from staycast.functions.risk import RISK_TIERS, risk_tier
from staycast.functions.scalars import is_finite
from staycast.models.scoring import score_with_all_models
from staycast.models.store import SavedModels
from staycast.operators import metrics
from staycast.operators.frames import aggregate, derive, project, stack
from staycast.operators.inputs import account_inputs
from staycast.operators.ordered import first_rows
from staycast.runtime import materialize, spread
from staycast.sources.tables import read_table, write_table
from staycast.sources.versions import resolve_job_output


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact AUC for each model and validation fold."""
    return _compute_quality_metrics(
        _read_held_out_scores(spark, data_dir), ["model_name", "fold"]
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's fold metrics as means and standard deviations, and flag the best model by mean AUC."""
    summary = materialize(metrics.summarise_folds(fold_metrics(spark, data_dir)))
    best = (
        summary.filter("cv_auc_mean IS NOT NULL")
        .orderBy(desc("cv_auc_mean"), "model_name")
        .limit(1)
    )
    return summary.withColumn(
        "is_best", col("model_name").eqNullSafe(best.select("model_name").scalar())
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, pooled across folds. Tied pairs count as 0.5."""
    model_metrics = metrics.classifier_metrics(
        _read_held_out_scores(spark, data_dir), ["model_name"]
    )
    return model_metrics.selectExpr(
        "model_name", "fn + tp AS n_churned", "tn + fp AS n_stayed", "auc"
    )


def roc_auc_approx(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Estimate AUC per model and fold within a guaranteed tolerance, using histograms to avoid a sort."""
    estimates = metrics.binned_auc(
        _read_held_out_scores(spark, data_dir), ["model_name", "fold"], tolerance
    )
    return estimates.withColumnRenamed("auc", "auc_estimate")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC and precision-recall curves, for choosing a retention offer threshold."""
    points = metrics.threshold_curve(
        _read_held_out_scores(spark, data_dir), ["model_name"]
    )
    return points.selectExpr(
        "model_name",
        "threshold",
        "tp",
        "fp",
        "recall",
        "false_positive_rate",
        "precision",
    )


def best_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision threshold (inclusive) that maximises F1 for each model."""
    points = metrics.threshold_curve(
        _read_held_out_scores(spark, data_dir), ["model_name"]
    )
    points = derive(points, f1="2 * tp / (tp + fp + all_churned)")
    best = first_rows(points, ["model_name"], ["f1 DESC", "threshold DESC"])
    return best.selectExpr(
        "model_name", "threshold", "tp + fp AS n_flagged", "precision", "recall", "f1"
    )


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains and lift by risk decile, for sizing a retention campaign's budget.

    When a decile boundary falls within tied scores, the churners in the tie are allocated proportionally.
    """
    points = metrics.threshold_curve(
        _read_held_out_scores(spark, data_dir), ["model_name"]
    )
    n_called = "decile * (all_churned + all_stayed) / 10"
    decile_sql = "CAST(10 * ({}) DIV (all_churned + all_stayed) AS INT)"
    spans = derive(
        points,
        before=decile_sql.format("tp + fp - churned - stayed"),
        after=decile_sql.format("tp + fp"),
    )
    boundaries = derive(
        derive(
            spans.filter("before < after"),
            decile="explode(sequence(before + 1, after))",
        ),
        n_called=n_called,
    )
    return project(
        derive(
            boundaries,
            n_reached="tp - churned * (tp + fp - n_called) / (churned + stayed)",
        ),
        "model_name",
        "decile",
        "threshold",
        "n_called",
        "n_reached",
        share_reached="try_divide(n_reached, all_churned)",
        lift="try_divide(n_reached, all_churned) * 10 / decile",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix of actual versus predicted churn."""
    return metrics.confusion_matrix_rows(
        metrics.confusion_counts(_read_held_out_scores(spark, data_dir), ["model_name"])
    )


def classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return per-class precision, recall, F1 and support with their averages, and write a text report per model."""
    counts = metrics.confusion_counts(
        _read_held_out_scores(spark, data_dir), ["model_name"]
    )
    with resolve_job_output(spark, out_dir, "reports").publish() as version_dir:
        counts = write_table(counts, version_dir, "confusion_counts")
        metrics.write_text_reports(counts, f"{version_dir}/reports")
    return metrics.classification_report_rows(counts)


def risk_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed churn for each model and risk tier."""
    scores = derive(_read_held_out_scores(spark, data_dir), risk_tier=risk_tier())
    tiers = aggregate(
        scores,
        ["model_name", "risk_tier"],
        n="count(*)",
        churned="sum(label)",
        mean="avg(probability)",
    )
    # Collect each model's three tiers into one row so that unpivoting also emits the empty tiers.
    per_model = aggregate(
        tiers,
        ["model_name"],
        all_churned="sum(churned)",
        by_tier="map_from_entries(collect_list(struct(risk_tier, struct(n, churned, mean))))",
    )
    tier_rows = [
        {"risk_tier": f"'{tier}'", "found": f"by_tier['{tier}']"} for tier in RISK_TIERS
    ]
    return stack(per_model, ["model_name", "all_churned"], tier_rows).selectExpr(
        "model_name",
        "risk_tier",
        "coalesce(found.n, 0) AS n_customers",
        "coalesce(found.churned, 0) AS n_churned",
        "found.churned / found.n AS churn_rate",
        "found.mean AS mean_probability",
        "try_divide(coalesce(found.churned, 0), all_churned) AS share_of_churners",
    )


def metrics_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's held-out metrics by contract type. Unmatched customers are grouped under 'nan'."""
    contracts = read_table(spark, data_dir, "accounts").select(
        "customer_id", "contract"
    )
    scores = _read_held_out_scores(spark, data_dir).join(
        contracts, "customer_id", "left"
    )
    return _compute_quality_metrics(
        derive(scores, contract="coalesce(contract, 'nan')"), ["model_name", "contract"]
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Evaluate each saved model on current accounts to check whether it needs retraining."""
    inputs = account_inputs(spread(read_table(spark, data_dir, "accounts")))
    scores = score_with_all_models(
        inputs, SavedModels.load(spark, models_dir or data_dir), ["label"]
    )
    model_metrics = metrics.classifier_metrics(scores, ["model_name"])
    return model_metrics.selectExpr(
        "model_name", *metrics.CONFUSION_COLUMNS, "accuracy", "f1", "auc"
    )


def _read_held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the held-out scores that have a valid label and a finite probability."""
    scores = read_table(spark, data_dir, "fold_scores").filter(
        f"churn_label IN (0, 1) AND {is_finite('probability')}"
    )
    return scores.withColumnRenamed("churn_label", "label")


def _compute_quality_metrics(scores: DataFrame, keys: list[str]) -> DataFrame:
    return metrics.classifier_metrics(scores, keys).selectExpr(
        *keys, "n_scored", *metrics.METRIC_NAMES
    )
