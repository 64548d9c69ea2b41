"""Reports on stored explanations: global importance, chart data and matrix exports."""

from pyspark.sql import DataFrame, SparkSession

from staycast.models.preprocessor import Preprocessor
from staycast.operators import terms
from staycast.operators.frames import aggregate, derive, project
from staycast.runtime import materialize
from staycast.sources.exports import write_matrices
from staycast.sources.tables import read_table, write_table
from staycast.sources.versions import resolve_job_output


def attribution_top_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every feature's mean absolute contribution per model, and return each model's top 20 features."""
    importance = terms.feature_importance(read_table(spark, data_dir, "explanations"))
    with resolve_job_output(spark, out_dir, "importance").publish() as version_dir:
        top_features = terms.leading_features(
            write_table(importance, version_dir, "importance")
        )
    return project(
        top_features,
        "model_name",
        "importance_rank",
        "feature",
        "n_values",
        "mean_abs_phi",
    )


def attribution_by_input(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute source column importance, summing one-hot contributions per customer first so opposite signs cancel."""
    preprocessor = Preprocessor.load(spark, models_dir or data_dir)
    source_by_feature = {
        spec.feature: spec.source_column for spec in preprocessor.features
    }
    sums = terms.input_sums(
        read_table(spark, data_dir, "explanations"), source_by_feature
    )
    importance = aggregate(
        sums,
        ["model_name", "source_column"],
        n_explanations="count(*)",
        mean_abs_phi="avg(abs(phi))",
    )
    importance = materialize(importance)
    with_totals = importance.join(
        aggregate(importance, ["model_name"], total="sum(mean_abs_phi)"), "model_name"
    )
    return derive(with_totals, importance_share="try_divide(mean_abs_phi, total)").drop(
        "total"
    )


def beeswarm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beeswarm plot data: each customer's feature value and contribution for each model's top 20 features."""
    explanations = read_table(spark, data_dir, "explanations")
    # Materialize the ranks so Spark knows their size and can broadcast them, avoiding a shuffle of the points.
    top_features = materialize(
        terms.leading_features(terms.feature_importance(explanations))
    )
    return project(
        terms.beeswarm_points(explanations, top_features),
        "explanation_id",
        "feature",
        "model_name",
        "customer_id",
        "importance_rank",
        "feature_value",
        "phi",
    )


def waterfall_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each explanation's waterfall steps from base value to score: top contributions plus a remainder step."""
    steps = terms.waterfall_steps(read_table(spark, data_dir, "explanations"))
    return project(
        steps,
        "explanation_id",
        "step_no",
        "model_name",
        "customer_id",
        "feature",
        "phi",
        "running_total",
    )


def attribution_matrix_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Export the explanations as one CSV matrix per model, with a column for each saved feature in order."""
    feature_names = Preprocessor.load(spark, models_dir or data_dir).names
    matrix = project(
        terms.with_phi_array(
            read_table(spark, data_dir, "explanations"), feature_names
        ),
        "explanation_id",
        "model_name",
        "customer_id",
        "base_value",
        "phi",
        n_present="size(array_compact(phi))",
    )
    with resolve_job_output(
        spark, out_dir, "attribution-matrices"
    ).publish() as version_dir:
        matrix = write_table(matrix, version_dir, "attributions")
        write_matrices(matrix, feature_names, version_dir)
    return matrix
