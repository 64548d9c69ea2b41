"""Multi-market jobs, with one experiment per market: retraining and serving from the model registry."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from staycast.functions.risk import risk_tier
from staycast.functions.scalars import text
from staycast.learning.markets import REFIT_FOLD, MarketFeatures, market_scores
from staycast.learning.sessions import describe_run, utc_now
from staycast.learning.settings import MODELS
from staycast.learning.validation import run_quality
from staycast.models.market_models import score_by_market
from staycast.models.scoring import score_with_selected_model
from staycast.models.store import SavedModels
from staycast.operators.frames import aggregate, derive, project, deduplicate_rows
from staycast.operators.inputs import account_inputs, request_inputs
from staycast.operators.joins import salted_left_join
from staycast.operators.ordered import add_row_numbers
from staycast.operators.oversampling import MIN_SMOTE_SAMPLES
from staycast.plans.registry import get_production_versions
from staycast.runtime import materialize, spread
from staycast.schema import RUN_METRICS, TABLE_SCHEMAS
from staycast.sources.tables import (
    local_table,
    read_table,
    read_table_or_empty,
    write_table,
    write_tables,
)
from staycast.sources.versions import resolve_read_path, resolve_job_output

log = logging.getLogger(__name__)

_MODEL = "Logistic_Regression"

_OUTCOME_EXPR = """
    CASE WHEN experiment IS NULL THEN 'no_market'
         WHEN version_no IS NULL THEN 'no_production'
         WHEN model_name IS NULL THEN 'no_model'
         ELSE 'scored'
    END"""


def retrain_markets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and cross-validate a separate logistic regression model per market, and return the held-out scores.

    Writes each market's preprocessor as ``market_features`` and its oversampled refit as ``market_models``, and appends
    a run per market to ``training_runs`` and ``run_metrics``, for the registry job. Markets with fewer than six
    accounts in either class are listed in ``skipped_markets``.
    """
    started_at = utc_now()
    output = resolve_job_output(spark, out_dir, "markets")
    assignments = _read_market_assignments(spark, data_dir)
    inputs = materialize(
        account_inputs(spread(read_table(spark, data_dir, "accounts"))).join(
            assignments, "customer_id"
        )
    )
    class_counts = aggregate(
        inputs,
        ["experiment"],
        n_stayed="count_if(label = 0)",
        n_churned="count_if(label = 1)",
    )
    is_trainable = f"least(n_stayed, n_churned) >= {MIN_SMOTE_SAMPLES}"
    markets = add_row_numbers(
        class_counts.filter(is_trainable), [], ["experiment"], "market_no"
    )
    markets = materialize(
        project(markets, "experiment", market_no="CAST(market_no AS INT)")
    )

    prepared = MarketFeatures.fit(inputs.join(markets, "experiment"))
    models = prepared.fit_models(MODELS[_MODEL])
    held_out_scores = materialize(market_scores(prepared.rows, models))
    refit_scores = materialize(
        market_scores(derive(prepared.rows, fold=str(REFIT_FOLD)), models)
    )
    history = {
        name: read_table_or_empty(spark, output.root, name)
        for name in ("training_runs", "run_metrics")
    }
    [last_session_id] = (
        history["training_runs"].selectExpr("coalesce(max(session_id), 0)").first()
    )
    runs = derive(
        run_quality(held_out_scores, refit_scores, "market_no").join(
            markets, "market_no"
        ),
        session_id=f"{last_session_id}L + market_no",
        run_id=f"md5(concat(experiment, '/', {last_session_id}L + market_no))",
        model_name=text(_MODEL),
    )
    with output.publish() as version_dir:
        skipped = write_tables(
            version_dir,
            market_features=markets.join(prepared.preprocessors(), "market_no").drop(
                "market_no"
            ),
            market_models=_build_saved_model_rows(
                runs, prepared.features, models.filter(f"fold = {REFIT_FOLD}")
            ),
            skipped_markets=class_counts.filter(f"NOT {is_trainable}"),
            **{
                name: history[name].unionByName(new_rows)
                for name, new_rows in _build_run_tables(
                    runs, data_dir, started_at
                ).items()
            },
        )["skipped_markets"]
    if n_skipped := skipped.count():
        log.warning(
            "%s markets are too small to train. They are listed in %s.",
            n_skipped,
            version_dir,
        )
    scores = held_out_scores.join(runs, "market_no")
    return scores.select(
        "customer_id", "experiment", "label", "fold", "probability", "cv_auc_mean"
    )


def score_with_production_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score each request with the Production model for its customer's market, and record the model version and run.

    ``outcome`` is 'scored', or identifies the first failed lookup: 'no_market', 'no_production' or 'no_model'.
    """
    production_versions = get_production_versions(
        read_table(spark, registry_dir or data_dir, "model_versions")
    )
    runs = project(
        read_table(spark, data_dir, "training_runs"),
        "run_id",
        served_model="model_name",
    )
    production_versions = materialize(production_versions.join(runs, "run_id", "left"))
    routes = _read_market_assignments(spark, data_dir).join(
        production_versions, "experiment", "left"
    )
    saved_models = SavedModels.load(spark, models_dir or data_dir)
    scored = score_with_selected_model(
        _route_requests(data_dir, routes), saved_models, "served_model"
    )
    lineage_cols = ("request_id", "experiment", "version_no", "run_id", "model_name")
    results = deduplicate_rows(scored.select(*lineage_cols, "probability"))
    with resolve_job_output(spark, out_dir, "served-scores").publish() as version_dir:
        results = project(
            results,
            *lineage_cols,
            outcome=_OUTCOME_EXPR,
            probability="probability",
            risk_tier=risk_tier(),
        )
        return write_table(results, version_dir, "served_scores")


def score_with_market_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    markets_dir: str | None = None,
) -> DataFrame:
    """Score each request with the preprocessor and model fitted only on its customer's market.

    ``markets_dir`` is the output of ``retrain_markets``, or one version of it; if omitted, the markets are retrained
    first. ``outcome`` is 'scored', 'no_market', or 'no_model' for an untrained market. Results are deduplicated.
    """
    if not markets_dir:
        markets_dir = resolve_job_output(spark, None, "markets").root
        retrain_markets(spark, data_dir, markets_dir)
    models_dir = resolve_read_path(spark, markets_dir)
    features, models = (
        read_table(spark, models_dir, name)
        for name in ("market_features", "market_models")
    )
    scored = score_by_market(
        _route_requests(data_dir, _read_market_assignments(spark, data_dir)),
        features,
        models,
    )
    lineage_cols = ("request_id", "experiment", "run_id")
    results = deduplicate_rows(scored.select(*lineage_cols, "probability"))
    outcome_expr = "CASE WHEN experiment IS NULL THEN 'no_market' WHEN run_id IS NULL THEN 'no_model' ELSE 'scored' END"
    with resolve_job_output(spark, out_dir, "market-scores").publish() as version_dir:
        results = project(
            results,
            *lineage_cols,
            outcome=outcome_expr,
            probability="probability",
            risk_tier=risk_tier(),
        )
        return write_table(results, version_dir, "market_scores")


def _read_market_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "customer_markets")
        .filter("experiment IS NOT NULL")
        .drop("assigned_at")
    )


def _route_requests(data_dir: str, routes: DataFrame) -> DataFrame:
    """Return the model inputs for each request, joined to its customer's route.

    The join is salted to handle skew: many requests are anonymous or belong to a single customer.
    """
    requests = read_table(routes.sparkSession, data_dir, "score_requests")
    return request_inputs(
        salted_left_join(spread(requests), routes, "customer_id", "request_id")
    )


def _build_saved_model_rows(
    runs: DataFrame, features: DataFrame, refit_models: DataFrame
) -> DataFrame:
    """Build one ``saved_models`` row per market, prefixed with its experiment and run ID."""
    entries = "sort_array(collect_list(struct(feature_no, struct(feature, weights[feature_no] AS weight) AS entry)))"
    models = features.join(refit_models.hint("merge"), "market_no")
    models = aggregate(models, ["market_no", "intercept"], weights=f"{entries}.entry")
    models = models.join(runs.hint("merge"), "market_no")
    return models.selectExpr(
        "experiment",
        "run_id",
        "model_name",
        "'linear' AS model_family",
        "intercept",
        "weights",
    )


def _build_run_tables(
    runs: DataFrame, dataset: str, started_at: datetime
) -> dict[str, DataFrame]:
    """Build the ``training_runs`` and ``run_metrics`` rows for the given runs."""
    per_run_cols = ("run_id", "experiment", "session_id")
    row = (
        None,
        None,
        None,
        _MODEL,
        "FINISHED",
        started_at,
        utc_now(),
        *describe_run(_MODEL, MODELS[_MODEL], dataset),
    )
    shared_metadata = local_table(
        runs.sparkSession, [row], TABLE_SCHEMAS["training_runs"]
    )
    runs = runs.join(broadcast(shared_metadata.drop(*per_run_cols)), "model_name")
    metrics = runs.unpivot(
        ["run_id", col("ended_at").alias("logged_at")],
        RUN_METRICS,
        "metric",
        "metric_value",
    )
    return {
        "training_runs": runs.select(shared_metadata.columns),
        "run_metrics": metrics,
    }
