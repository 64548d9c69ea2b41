"""Test the lookup of one-hot indicator indices for categorical values."""

from staycast.models.feature_index import Indicators


def test_category_lookup_and_null_filter_use_separate_plan_nodes(spark):
    df = spark.range(4).selectExpr(
        "IF(id < 2, 'x', 'y') AS `first one`", "IF(id % 2 = 0, 'z', 'new') AS second"
    )
    encoded = Indicators.fit(
        df.filter("second = 'z'"), ["first one", "second"], first=0
    ).locate(df)
    assert encoded.columns == [*df.columns, "indicator_nos"]
    assert [row.indicator_nos for row in encoded.collect()] == [
        [0, 2],
        [0],
        [1, 2],
        [1],
    ]
    plan_nodes = encoded._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("lambdafunction" in node and "CASE" in node for node in plan_nodes)
