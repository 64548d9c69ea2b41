"""Streaming jobs over scoring requests. Redelivered requests are deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.customers import REQUEST_DAY, REQUEST_HOUR, revenue_per_month
from staycast.functions.risk import risk_tier
from staycast.functions.scalars import name_at, number_at
from staycast.models.preprocessor import Preprocessor
from staycast.models.scoring import score_with_model, score_with_selected_model
from staycast.models.store import DEFAULT_MODEL, SavedModels
from staycast.operators.frames import aggregate, derive, over, project
from staycast.operators.inputs import request_inputs
from staycast.runtime import cached
from staycast.schema import NUMERIC_INPUTS
from staycast.sources.batch_tables import BatchTable, MergeRule
from staycast.sources.versions import resolve_job_output
from staycast.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    read_stream,
    run_stream,
)
from staycast.streaming.tier_changes import TierLedger


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each request exactly once with its selected model. Quarantine requests with no matching saved model."""
    root = resolve_job_output(spark, out_dir, "request-stream").root
    inputs = request_inputs(read_stream(spark, data_dir, "score_requests", pace))
    predictions = project(
        score_with_selected_model(
            inputs, SavedModels.load(spark, models_dir or data_dir)
        ),
        "request_id",
        "customer_id",
        "requested_at",
        "model_name",
        "probability",
        model_choice="IF(model_name IS NULL, model_choice, NULL)",
    )

    def select_scored(batch_df: DataFrame) -> DataFrame:
        return derive(
            batch_df.filter("model_name IS NOT NULL").drop("model_choice"),
            risk_tier=risk_tier(),
        )

    def select_quarantined(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("model_name IS NULL").drop("model_name", "probability")

    scores_table = BatchTable.create(f"{root}/scores", select_scored(predictions))
    quarantine_table = BatchTable.create(
        f"{root}/quarantine", select_quarantined(predictions)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scores_table.add(select_scored(batch_df), batch_id)
            quarantine_table.add(select_quarantined(batch_df), batch_id)

    run_stream(deduplicate_stream(predictions), root, pace, write_batch)
    return scores_table.read()


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's latest score and request count. A late-arriving request never overwrites a newer one."""
    root = resolve_job_output(spark, out_dir, "latest-risk").root
    requests = derive(
        _deduplicated_customer_requests(spark, data_dir, models_dir, model_name, pace),
        n_requests="1L",
    )
    fields = ("requested_at", "request_id", "probability")
    latest_aggs = {name: f"max(struct({', '.join(fields)})).{name}" for name in fields}
    merge_rule = MergeRule(
        keys=["customer_id"],
        totals=latest_aggs | {"n_requests": "sum(n_requests)"},
        shown=[
            "customer_id",
            "request_id",
            "requested_at",
            "probability",
            f"{risk_tier()} AS risk_tier",
            "n_requests",
        ],
    )
    table = BatchTable.create(f"{root}/latest_risk", requests, merge_rule)
    run_stream(requests, root, pace, table.add)
    return table.read()


def stream_hourly_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the request count and mean probability per hour and risk tier, including late-arriving requests."""
    root = resolve_job_output(spark, out_dir, "hourly-risk").root
    keys = ["hour_start", "risk_tier"]
    scored_df = _read_scored_requests(spark, data_dir, models_dir, model_name, pace)
    requests = project(
        deduplicate_stream(
            scored_df.select("request_id", "requested_at", "probability")
        ),
        hour_start=REQUEST_HOUR,
        risk_tier=risk_tier(),
        n_requests="1L",
        probability_sum="probability",
    )
    merge_rule = MergeRule(
        keys=keys,
        totals={
            "n_requests": "sum(n_requests)",
            "probability_sum": "sum(probability_sum)",
        },
        shown=[*keys, "n_requests", "probability_sum / n_requests AS mean_probability"],
    )
    table = BatchTable.create(f"{root}/hourly_risk", requests, merge_rule)
    run_stream(requests, root, pace, table.add)
    return table.read()


def stream_tier_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Record each request whose risk tier differs from that of the customer's previous request.

    Requests are ordered by event time, so a late one can add a change and update or retract the next request's change.
    """
    root = resolve_job_output(spark, out_dir, "tier-changes").root
    requests = _deduplicated_customer_requests(
        spark, data_dir, models_dir, model_name, pace
    )
    requests = derive(requests, risk_tier=risk_tier()).drop("probability")
    store = TierLedger.create(root, requests)
    run_stream(requests, root, pace, store.add)
    return store.changes.read()


def stream_input_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each numeric input's daily mean, standard deviation and mean shift relative to the saved scaler."""
    root = resolve_job_output(spark, out_dir, "input-drift").root
    keys = ["request_day", "input_no"]
    preprocessor = Preprocessor.load(spark, models_dir or data_dir)
    inputs = request_inputs(read_stream(spark, data_dir, "score_requests", pace))
    inputs = derive(
        inputs,
        request_day=REQUEST_DAY,
        revenue_per_month=revenue_per_month("total_charges"),
    )
    requests = deduplicate_stream(
        inputs.selectExpr("request_id", "request_day", *NUMERIC_INPUTS)
    )
    values = requests.selectExpr(
        "request_day",
        f"posexplode(array({', '.join(NUMERIC_INPUTS)})) AS (input_no, value)",
    )

    def compute_moments(df: DataFrame) -> DataFrame:
        return aggregate(
            df,
            keys,
            n_values="count(value)",
            mean="avg(value)",
            variance="var_pop(value)",
        )

    fitted_features = [preprocessor.features_of(name)[0] for name in NUMERIC_INPUTS]
    center_expr = number_at([feature.center for feature in fitted_features], "input_no")
    scale_expr = number_at([feature.spread for feature in fitted_features], "input_no")
    # Law of total variance: the mean within-batch variance plus the variance of the batch means.
    variance_expr = "sum(n_values * (variance + pow(mean - pooled, 2))) / sum(n_values)"
    merge_rule = MergeRule(
        keys=keys,
        helpers={
            "pooled": f"sum(n_values * mean) {over(keys)} / sum(n_values) {over(keys)}"
        },
        totals={
            "n_values": "sum(n_values)",
            "mean": "first(pooled)",
            "variance": variance_expr,
        },
        shown=[
            "request_day",
            f"{name_at(NUMERIC_INPUTS, 'input_no')} AS source_column",
            "n_values",
            "mean AS mean_value",
            "sqrt(variance) AS std_value",
            f"(mean - {center_expr}) / {scale_expr} AS mean_shift",
        ],
    )
    table = BatchTable.create(
        f"{root}/input_drift", compute_moments(values), merge_rule
    )
    run_stream(
        values,
        root,
        pace,
        lambda batch_df, batch_id: table.add(compute_moments(batch_df), batch_id),
    )
    return table.read()


def _read_scored_requests(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None,
    model_name: str,
    pace: Pace,
) -> DataFrame:
    saved_models = SavedModels.load(spark, models_dir or data_dir, [model_name])
    return score_with_model(
        request_inputs(read_stream(spark, data_dir, "score_requests", pace)),
        saved_models,
        model_name,
    )


def _deduplicated_customer_requests(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None,
    model_name: str,
    pace: Pace,
) -> DataFrame:
    """Return the deduplicated stream of scored requests that have a customer ID."""
    scored_df = _read_scored_requests(
        spark, data_dir, models_dir, model_name, pace
    ).filter("customer_id IS NOT NULL")
    return deduplicate_stream(
        scored_df.select("customer_id", "requested_at", "request_id", "probability")
    )
