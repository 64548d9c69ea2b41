"""Test that each market is trained independently and scored with its own Production model."""

import numpy as np
import pytest

from staycast.learning import markets as market_learning
from staycast.models.classifiers import sigmoid
from staycast.plans.markets import (
    retrain_markets,
    score_with_market_models,
    score_with_production_model,
)
from staycast.plans.registry import register_champion
from tests.odd_tables import (
    generate_tables,
    make_market_assignment,
    make_request,
    make_run,
    make_model_version,
)
from tests.support import (
    SQL_DEFINITIONS,
    assert_same_rows,
    run_sql_definition,
    optimal_coefficients,
    pairwise_auc,
    query,
    with_intercept,
    read_output_table,
)


def test_market_models_match_independent_training(
    spark, odd_dir, make_dir, out_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(market_learning, "ROWS_PER_PARTITION", 20)
    scores = retrain_markets(spark, odd_dir, out_dir).toPandas()
    tables = generate_tables()
    market_by_customer = {
        row["customer_id"]: row["experiment"] for row in tables["customer_markets"]
    }
    skipped = read_output_table(spark, out_dir, "skipped_markets").toPandas()
    assert {"hot", "market 1", "a/é "} <= set(scores.experiment)
    assert set(scores.experiment) == set(market_by_customer.values()) - {
        None,
        *skipped.experiment,
    }
    assert (skipped[["n_stayed", "n_churned"]].min(axis=1) < 6).all()
    models = {
        row.experiment: row
        for row in read_output_table(spark, out_dir, "market_models").collect()
    }
    for market, market_rows in scores.groupby("experiment"):
        market_dir = make_dir(
            accounts=[
                row
                for row in tables["accounts"]
                if market_by_customer.get(row["customer_id"]) == market
            ]
        )
        store = run_sql_definition("build_feature_store", market_dir).to_pandas()
        features = run_sql_definition("fit_preprocessor", market_dir)
        saved_features = read_output_table(spark, out_dir, "market_features")
        assert_same_rows(
            saved_features.where(saved_features.experiment == market).select(
                features.column_names
            ),
            features,
        )
        market_rows = market_rows.merge(store, validate="1:1")
        assert (
            len(market_rows) == len(store)
            and np.ptp(
                market_rows.groupby(["label", "fold"]).size().unstack(), axis=1
            ).max()
            <= 1
        )
        for fold, held_out in market_rows.groupby("fold"):
            train_rows = market_rows[market_rows.fold != fold]
            coefficients = optimal_coefficients(
                with_intercept(train_rows.features), train_rows.label.to_numpy()
            )
            expected = sigmoid(with_intercept(held_out.features) @ coefficients)
            np.testing.assert_allclose(held_out.probability, expected, atol=1e-4)
        aucs = [
            pairwise_auc(held_out.label, held_out.probability)
            for _, held_out in market_rows.groupby("fold")
        ]
        assert market_rows.cv_auc_mean.to_numpy() == pytest.approx(np.mean(aucs))
        names, weights = zip(*models[market].weights)
        assert list(names) == features.sort_by("feature_no")["feature"].to_pylist()
        assert pairwise_auc(
            market_rows.label, with_intercept(market_rows.features) @ [*weights, 0]
        ) > np.mean(aucs)
    promoted = register_champion(spark, out_dir).select("experiment", "run_id")
    assert dict(promoted.collect()) == {
        market: model.run_id for market, model in models.items()
    }


def test_nothing_is_trained_or_scored_without_markets(
    spark, empty_dir, odd_dir, out_dir
):
    assert retrain_markets(spark, empty_dir, out_dir).isEmpty()
    assert score_with_market_models(spark, empty_dir, markets_dir=out_dir).isEmpty()
    scores = score_with_market_models(spark, odd_dir, markets_dir=out_dir).toPandas()
    assert (
        set(scores.outcome) == {"no_market", "no_model"}
        and scores.risk_tier.isna().all()
    )


def test_market_scoring_matches_single_model_scoring(spark, odd_dir, make_dir, out_dir):
    retrain_markets(spark, odd_dir, out_dir)
    scores = score_with_market_models(spark, odd_dir, markets_dir=out_dir).toPandas()
    tables = generate_tables()
    market_by_customer = {
        row["customer_id"]: row["experiment"] for row in tables["customer_markets"]
    }
    market_by_request = {
        row["request_id"]: market_by_customer.get(row["customer_id"])
        for row in tables["score_requests"]
    }
    features = (
        read_output_table(spark, out_dir, "market_features").toArrow().to_pylist()
    )
    models = read_output_table(spark, out_dir, "market_models").toArrow().to_pylist()
    outcomes = {None: "no_market"} | {model["experiment"]: "scored" for model in models}
    expected_outcomes = [
        (request_id, outcomes.get(market, "no_model"))
        for request_id, market in market_by_request.items()
    ]
    assert sorted(zip(scores.request_id, scores.outcome)) == sorted(expected_outcomes)
    assert (
        scores.probability.notna().equals(scores.outcome == "scored")
        and scores.run_id.nunique() > 1
    )
    linear_scores_sql = f"WITH inputs AS ({SQL_DEFINITIONS['request_inputs']}) FROM ({SQL_DEFINITIONS['linear_scores']})"
    for model in models:
        market_features = [
            row for row in features if row["experiment"] == model["experiment"]
        ]
        market_dir = make_dir(
            score_requests=tables["score_requests"],
            saved_features=market_features,
            saved_models=[model],
        )
        expected = (
            query(linear_scores_sql, market_dir)
            .to_pandas()
            .set_index("row_key")
            .probability
        )
        market_rows = scores[scores.experiment == model["experiment"]]
        assert (market_rows.run_id == model["run_id"]).all()
        np.testing.assert_allclose(
            market_rows.probability, expected.loc[market_rows.request_id], atol=1e-9
        )


def test_request_outcome_reports_first_failed_lookup(spark, make_dir):
    registry = [
        ("north", 1, "linear", "Production"),
        ("north", 2, "forest", "Production"),
    ]
    registry += [("north", 3, "x", "Staging"), ("south", 1, "linear", "Archived")]
    registry += [("west", 1, "linear", "Production"), ("west", 2, "x", "Production")]
    data_dir = make_dir(
        score_requests=[
            make_request(n, name, 0)
            for n, name in enumerate(("north", "south", "west", "new", None))
        ],
        customer_markets=[
            make_market_assignment(name, name) for name in ("north", "south", "west")
        ],
        model_versions=[make_model_version(*row) for row in registry],
        training_runs=[
            make_run("forest", "other", 1, "Random_Forest"),
            make_run("linear", "north", 1, "Logistic_Regression"),
        ],
    )
    actual = (
        score_with_production_model(spark, data_dir)
        .orderBy("request_id")
        .drop("request_id")
        .collect()
    )
    assert [tuple(row)[:5] for row in actual] == [
        ("north", 2, "forest", "Random_Forest", "scored"),
        ("south", None, None, None, "no_production"),
        ("west", 2, "x", None, "no_model"),
        *[(None, None, None, None, "no_market")] * 2,
    ]
    assert [row.risk_tier is not None for row in actual] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_task_local_training_matches_distributed_training(spark, odd_dir, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(market_learning, "ROWS_PER_PARTITION", 10)
        distributed_scores = retrain_markets(spark, odd_dir)
    monkeypatch.setattr(market_learning, "MAX_MODEL_PARAMETERS", 0)
    monkeypatch.delattr(market_learning, "solve")
    assert_same_rows(
        retrain_markets(spark, odd_dir), distributed_scores, tolerance=1e-6
    )
