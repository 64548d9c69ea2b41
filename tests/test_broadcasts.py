"""Test that tables that scale with the input are never broadcast, regardless of Spark's size estimate."""

from staycast.models.market_models import _pivot_market_terms
from staycast.operators import oversampling
from staycast.operators.oversampling import LabelCounts
from staycast.runtime import materialize


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_market_features_are_not_broadcast(spark):
    markets = spark.range(50).selectExpr("string(id) AS experiment")
    scaling_exprs = ("0D AS center", "1D AS spread", "0D AS fill_value")
    features = markets.selectExpr(
        "*",
        "0 AS feature_no",
        "'tenure' AS source_column",
        "'' AS category",
        *scaling_exprs
    )
    models = markets.selectExpr(
        "*",
        "'run' AS run_id",
        "0D AS intercept",
        "array(struct(2D AS weight)) AS weights",
    )
    joined = _pivot_market_terms(materialize(features), materialize(models))
    assert [row.tenure_term.weight for row in joined.collect()] == [2] * 50
    assert "Broadcast" not in get_physical_plan(joined)


def test_sampled_base_rows_are_not_broadcast(spark):
    minority_rows = spark.range(20).selectExpr("0 AS search_group", "string(id) AS id")
    sampled = oversampling._draw(
        minority_rows, {0: LabelCounts(stayed=120, churned=20)}, k=5, seed=1
    )
    assert len(sampled.collect()) == 100
    assert "Broadcast" not in get_physical_plan(sampled)
