"""Test the shared checkpoint directory, the CLI and physical query plans."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from staycast import cli, runtime
from staycast.plans import evaluation, exploration, importance, preparation, scoring
from tests.support import assert_same_rows, run_sql_definition


def test_materialize_writes_to_checkpoint_dir_and_cleans_up_temporary_tables(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    retained_df = runtime.materialize(spark.range(3))
    with runtime.temporary_tables(spark):
        temp_df = runtime.materialize(spark.range(3))
    for df, should_exist in ((retained_df, True), (temp_df, False)):
        path = Path(urlparse(df.inputFiles()[0]).path)
        assert path.is_relative_to(checkpoint_dir) and path.exists() == should_exist


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_every_job_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.get_churn_jobs().items()
    )


def test_cli_forwards_options_to_jobs(spark, tiny_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    cli.main(["sample_accounts", tiny_dir, "--size", "3"])
    assert (
        len(
            [
                line
                for line in capsys.readouterr().out.splitlines()
                if line.startswith("|")
            ]
        )
        == 1 + 3
    )
    out_dir = str(tmp_path / "out")
    result_path = str(tmp_path / "saved")
    cli.main(
        [
            "stream_run_metrics",
            tiny_dir,
            "--out-dir",
            out_dir,
            "--files-per-batch",
            "1",
            "--save-as",
            result_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(result_path),
        run_sql_definition("stream_run_metrics", tiny_dir),
    )
    assert Path(out_dir, "checkpoint").is_dir()


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(job) -> str:
        job(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        preparation.clean_accounts,
        preparation.one_hot_encode,
        preparation.apply_saved_preprocessor,
        scoring.training_serving_skew,
        importance.beeswarm_rows,
        importance.waterfall_rows,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(plan_of, job):
    assert not re.search(r"\bExchange|Python|Arrow", plan_of(job))


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<contract:string,churn:string>" in plan_of(
        exploration.contract_churn_crosstab
    )
    assert re.search(
        r"PushedFilters: .*In\(churn_label", plan_of(evaluation.confusion_matrix)
    )
