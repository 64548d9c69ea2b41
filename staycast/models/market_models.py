"""Apply each market's preprocessor and linear model through a join, without collecting models to the driver."""

from pyspark.sql import DataFrame

from staycast.functions.scalars import text
from staycast.operators.frames import aggregate, derive
from staycast.operators.inputs import impute_total_charges
from staycast.runtime import materialize
from staycast.schema import CATEGORY_INPUTS, NUMERIC_INPUTS


def _pivot_market_terms(features: DataFrame, models: DataFrame) -> DataFrame:
    """Pivot to one ``<name>_term`` column per input: scaling and weight if numeric, else a category-to-weight map."""
    model_columns = ["experiment", "run_id", "intercept"]
    terms = {}
    for name in (*NUMERIC_INPUTS, *CATEGORY_INPUTS):
        filter_clause = f"FILTER (WHERE source_column = {text(name)})"
        if name in NUMERIC_INPUTS:
            terms[f"{name}_term"] = (
                f"max(struct(fill_value, center, spread, weight)) {filter_clause}"
            )
        else:
            terms[f"{name}_term"] = (
                f"map_from_entries(collect_list(struct(category, weight)) {filter_clause})"
            )
    weights = models.selectExpr(
        *model_columns, "posexplode(weights.weight) AS (feature_no, weight)"
    )
    # Feature names repeat across markets, so these tables look small on disk but are far too large to broadcast.
    return aggregate(
        features.join(weights.hint("merge"), ["experiment", "feature_no"]),
        model_columns,
        **terms,
    )


def score_by_market(
    inputs: DataFrame, features: DataFrame, models: DataFrame
) -> DataFrame:
    """Add ``run_id`` and ``probability`` from the model for each row's ``experiment``, or nulls if there is no model.

    ``features`` and ``models`` are the tables saved by retraining. Categories unseen in a market contribute zero.
    The models are materialized first so that Spark knows their size when deciding whether to broadcast them.
    """
    joined = inputs.join(
        materialize(_pivot_market_terms(features, models)), "experiment", "left"
    )
    numeric_terms = [
        f"{name}_term.weight * (coalesce({name}, {name}_term.fill_value) - {name}_term.center) / {name}_term.spread"
        for name in NUMERIC_INPUTS
    ]
    categorical_terms = [
        f"coalesce({name}_term[{name}], 0D)" for name in CATEGORY_INPUTS
    ]
    log_odds = " + ".join(["intercept", *numeric_terms, *categorical_terms])
    scored = derive(
        impute_total_charges(joined, "total_charges_term.fill_value"),
        probability=f"1 / (1 + exp(-({log_odds})))",
    )
    return scored.select(*inputs.columns, "run_id", "probability")
