import logging

import pytest
from staycast.learning.settings import MODELS
from staycast.plans import registry
from staycast.schema import RUN_METRICS
from staycast.sources.tables import write_tables
from tests.odd_tables import (
    START_TIME,
    append_table_file,
    metric,
    make_run,
    make_model_version,
)
from tests.support import read_output_table


@pytest.fixture
def folder(make_dir):
    return make_dir(
        training_runs=[
            make_run("forest", "north", 1, "Random_Forest"),
            make_run("linear", "north", 1, "Logistic_Regression"),
        ],
        run_metrics=[
            metric("forest", 0.8),
            metric("linear", 0.9),
            metric("linear", 0.6, "cv_f1_mean"),
        ],
        model_versions=[make_model_version("north", 4, "old", "Production")],
    )


def stages(spark, out_dir: str) -> list[tuple]:
    return sorted(
        read_output_table(spark, out_dir, "model_versions")
        .select("version_no", "run_id", "model_stage")
        .collect()
    )


def test_champion_is_promoted_through_staging_and_marked_best(spark, folder, out_dir):
    registry.register_champion(spark, folder, out_dir)
    assert sorted(
        read_output_table(spark, out_dir, "stage_changes").drop("experiment").collect()
    ) == [
        (4, 1, "Production", "Archived"),
        (5, 1, "None", "Staging"),
        (5, 2, "Staging", "Production"),
    ]
    session_models_df = read_output_table(spark, out_dir, "session_models").select(
        "run_id", "auc", "f1", "mark"
    )
    assert sorted(session_models_df.collect()) == [
        ("forest", 0.8, None, None),
        ("linear", 0.9, 0.6, "BEST"),
    ]
    [prod_model] = registry.production_models(spark, folder, out_dir).collect()
    assert (prod_model.version_no, prod_model.model_name, prod_model.is_behind) == (
        5,
        "Logistic_Regression",
        False,
    )


def test_registration_is_idempotent_on_restart_before_or_after_publishing(
    spark, folder, out_dir, monkeypatch
):
    def write_then_fail(*args, **tables):
        write_tables(*args, **tables)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(registry, "write_tables", write_then_fail)
        registry.register_champion(spark, folder, out_dir, "monday")
    for _ in range(2):
        assert (
            registry.register_champion(spark, folder, out_dir, "monday")
            .filter("is_new")
            .first()
            .version_no
            == 5
        )
        assert stages(spark, out_dir) == [
            (4, "old", "Archived"),
            (5, "linear", "Production"),
        ]

    append_table_file(
        folder, "training_runs", [make_run("later", "north", 2, "Random_Forest")]
    )
    append_table_file(folder, "run_metrics", [metric("later", 0.7)])
    registry.register_champion(spark, folder, out_dir)
    assert stages(spark, out_dir)[1:] == [
        (5, "linear", "Archived"),
        (6, "later", "Production"),
    ]


def test_each_completed_promotion_adds_version_even_for_same_run(
    spark, folder, out_dir
):
    registry.register_champion(spark, folder, out_dir)
    versions = sorted(
        registry.register_champion(spark, folder, out_dir).drop("experiment").collect()
    )
    assert versions[1] == (5, "linear", "Archived", None, False)
    assert versions[2:] == [(6, "linear", "Production", "Logistic_Regression", True)]
    for version_no in (7, 8):
        [result] = registry.register_model_override(spark, folder, out_dir).collect()
        assert (result.outcome, result.version_no, result.n_archived) == (
            "promoted",
            version_no,
            1,
        )
    assert read_output_table(spark, out_dir, "model_versions").columns[5:] == [
        "algorithm",
        "is_new",
    ]


def test_override_promotes_named_model_or_lists_available_models(
    spark, folder, out_dir, caplog
):
    with caplog.at_level(logging.WARNING):
        [result] = registry.register_model_override(
            spark, folder, out_dir, "Other"
        ).collect()
    assert result.outcome == "not_found" and "'Other'" in caplog.text
    assert stages(spark, out_dir) == [(4, "old", "Production")]
    assert read_output_table(spark, out_dir, "session_models").count() == 2

    registry.register_model_override(spark, folder, out_dir, "RANDOM_forest")
    assert stages(spark, out_dir) == [
        (4, "old", "Archived"),
        (5, "forest", "Production"),
    ]
    assert (
        read_output_table(spark, out_dir, "session_models")
        .filter("mark = 'OVERRIDE'")
        .first()
        .run_id
        == "forest"
    )
