"""Test that job output can be read back and atomically replaces the previous version."""

import pyarrow.compute as pc
import pytest

from staycast.operators.frames import project
from staycast.plans.exploration import explore_accounts
from staycast.plans.importance import attribution_matrix_export
from staycast.plans.preparation import apply_saved_preprocessor, build_feature_store
from staycast.plans.requests import validate_score_requests
from staycast.plans.scoring import score_uploaded_csv
from staycast.sources.tables import read_csv
from staycast.sources.versions import VersionedOutput, resolve_read_path
from tests.support import assert_same_rows, run_sql_definition, read_output_table


def test_only_complete_versions_are_read(spark, out_dir):
    versions = VersionedOutput(spark, out_dir)
    assert versions.latest() is None and resolve_read_path(spark, out_dir) == out_dir
    with versions.publish() as first_version:
        assert versions.latest() is None
    with pytest.raises(InterruptedError), versions.publish() as incomplete_version:
        raise InterruptedError
    assert resolve_read_path(spark, out_dir) == first_version
    with versions.publish(resume=True) as resumed_version:
        assert resumed_version == incomplete_version
    assert list(versions.newest_first()) == [resumed_version, first_version]


def test_rerun_replaces_feature_store_and_preprocessor(
    spark, tiny_dir, odd_dir, out_dir
):
    build_feature_store(spark, tiny_dir, out_dir)
    build_feature_store(spark, odd_dir, out_dir)
    stored = read_output_table(spark, out_dir, "features")
    reencoded = apply_saved_preprocessor(spark, odd_dir, models_dir=out_dir)
    assert_same_rows(
        reencoded,
        stored.selectExpr("customer_id", "features", "0 AS n_unseen"),
        tolerance=0,
    )
    summary = project(
        stored,
        n_accounts="count(*)",
        n_features="max(size(features))",
        churn_rate="avg(label)",
    )
    assert_same_rows(read_output_table(spark, out_dir, "summary"), summary)


def test_writes_predictions_per_upload_and_quarantines_invalid_lines(
    spark, odd_dir, out_dir
):
    predictions = score_uploaded_csv(spark, odd_dir, out_dir)
    exported = read_csv(
        spark,
        f"{resolve_read_path(spark, out_dir)}/predictions.csv",
        predictions.schema,
    )
    assert_same_rows(exported.select(predictions.columns), predictions, tolerance=0)
    audit = run_sql_definition("csv_line_audit", odd_dir).to_pandas()
    error_counts = (
        audit[~audit.line_kind.isin(["valid", "blank", "header"])]
        .groupby("line_kind")
        .n_lines.sum()
    )
    assert (
        dict(
            read_output_table(spark, out_dir, "quarantine")
            .groupBy("reason")
            .count()
            .collect()
        )
        == error_counts.to_dict()
    )


def test_every_input_request_is_written_as_valid_or_invalid(spark, odd_dir, out_dir):
    validation_errors = validate_score_requests(spark, odd_dir, out_dir).toPandas()
    valid, invalid = (
        read_output_table(spark, out_dir, name).toPandas()
        for name in ("score_requests", "failing_requests")
    )
    assert set(invalid.request_id) == set(validation_errors.request_id)
    assert validate_score_requests(spark, out_dir, models_dir=odd_dir).isEmpty()
    input_requests = read_output_table(spark, odd_dir, "score_requests").toPandas()
    assert sorted([*valid.request_id, *invalid.request_id]) == sorted(
        input_requests.request_id
    )


def test_exploration_writes_every_summary(spark, odd_dir, out_dir):
    explore_accounts(spark, odd_dir, out_dir)
    definitions = {
        "columns": "column_profile",
        "tenure_histogram": "tenure_histogram",
        "charges_box_stats": "charges_box_stats",
        "churn_by_contract": "contract_churn_crosstab",
        "correlation": "numeric_correlation",
    }
    for table, definition in definitions.items():
        assert_same_rows(
            read_output_table(spark, out_dir, table),
            run_sql_definition(definition, odd_dir),
        )
    ids = sorted(
        run_sql_definition("account_inputs", odd_dir)["customer_id"].to_pylist()
    )
    assert read_output_table(spark, out_dir, "shape").collect() == [(len(ids), 21)]
    assert [
        row.customer_id
        for row in read_output_table(spark, out_dir, "first_rows").collect()
    ] == ids[:5]
    assert read_output_table(spark, out_dir, "churn_counts").selectExpr(
        "sum(pct)"
    ).first()[0] == pytest.approx(100)
