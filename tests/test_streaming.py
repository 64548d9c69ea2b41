"""Test that streaming jobs match their SQL definitions regardless of batching, failures and restarts."""

import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from staycast.sources import batch_tables, files
from staycast.sources.batch_tables import BatchTable, MergeRule
from staycast.sources.tables import local_table, read_table
from staycast.streaming import requests, upserts
from staycast.streaming.batches import Pace
from staycast.streaming.tier_changes import TierLedger
from tests.odd_tables import (
    START_TIME,
    append_table_file,
    generate_tables,
    metric,
    make_request,
)
from tests.support import assert_same_rows, run_sql_definition

STREAMING_JOBS = [
    (requests.score_request_stream, "score_requests", "scores"),
    (requests.stream_latest_risk, "score_requests", "latest_risk"),
    (requests.stream_hourly_risk, "score_requests", "hourly_risk"),
    (requests.stream_tier_changes, "score_requests", "tier_changes"),
    (requests.stream_input_drift, "score_requests", "input_drift"),
    (upserts.stream_feature_upsert, "account_updates", "features"),
    (upserts.stream_run_metrics, "run_metrics", "current_metrics"),
]


@pytest.mark.parametrize(("job", "source", "stored"), STREAMING_JOBS)
def test_batching_and_replay_do_not_change_result(
    spark, make_dir, out_dir, monkeypatch, job, source, stored
):
    tables = generate_tables()
    trigger = Pace(files_per_batch=1)
    original_add = BatchTable.add
    folder = make_dir(accounts=tables["accounts"], **{source: tables[source][0::3]})
    append_table_file(folder, source, tables[source][1::3])

    def add_then_fail(table, batch_df, batch_id):
        original_add(table, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped between writing a batch and recording it")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped between"
    ):
        patch.setattr(BatchTable, "add", add_then_fail)
        job(spark, folder, out_dir, pace=trigger)
    append_table_file(folder, source, tables[source][2::3])
    assert_same_rows(
        job(spark, folder, out_dir, pace=trigger),
        run_sql_definition(job.__name__, folder),
    )
    assert_same_rows(
        read_table(spark, out_dir, stored, all_columns=True),
        run_sql_definition(job.__name__, folder),
    )


def test_late_arriving_request_updates_tier_changes(
    spark, make_dir, out_dir, either_size
):
    low_risk = {"tenure": 72, "contract": "Two year", "internet_service": "No"}
    high_risk = {
        "tenure": 1,
        "contract": "Month-to-month",
        "internet_service": "Fiber optic",
        "monthly_charges": 119.0,
    }

    def collect_tier_changes() -> list[tuple]:
        changes_df = requests.stream_tier_changes(spark, folder, out_dir).select(
            "previous_request_id", "request_id"
        )
        return [tuple(row) for row in changes_df.collect()]

    folder = make_dir(
        score_requests=[
            make_request(1, "c", 10, **low_risk),
            make_request(2, "c", 30, **high_risk),
        ]
    )
    assert collect_tier_changes() == [(1, 2)]
    append_table_file(folder, "score_requests", [make_request(3, "c", 20, **high_risk)])
    assert collect_tier_changes() == [(1, 3)]
    append_table_file(
        folder,
        "score_requests",
        [make_request(4, "c", 5, **high_risk), make_request(5, "c", 20, **low_risk)],
    )
    assert sorted(collect_tier_changes()) == [(1, 3), (3, 5), (4, 1), (5, 2)]


def test_history_is_read_only_for_late_requests_and_partitioned_by_slice(
    spark, out_dir, as_if_large, capsys
):
    def make_batch(*minutes: int):
        rows = [
            ("hot", START_TIME + timedelta(minutes=minute), minute, "LOW RISK")
            for minute in minutes
        ]
        schema = "customer_id string, requested_at timestamp_ntz, request_id long, risk_tier string"
        return local_table(spark, rows, schema)

    store = TierLedger.create(out_dir, make_batch())
    store.add(make_batch(10, 20, 30, 50), 0)
    store.add(make_batch(40), 1)
    in_order_df, late_df = (
        store.requests_around(make_batch(minute), 2) for minute in (60, 45)
    )
    assert [row.request_id for row in in_order_df.collect()] == [50]
    assert not any("/history/" in path for path in in_order_df.inputFiles())
    assert sorted(row.request_id for row in late_df.collect()) == [30, 40, 50]
    late_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"hashpartitioning\(customer_id#\d+, slice", plan)
        and "GreaterThanOrEqual(requested_at" in plan
    )


def test_polling_stream_ingests_new_files_while_running(spark, make_dir, out_dir):
    folder = make_dir(run_metrics=[metric("r", 0.1)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            upserts.stream_run_metrics,
            spark,
            folder,
            out_dir,
            pace=Pace(poll_seconds=1),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            append_table_file(folder, "run_metrics", [metric("r", 0.2, minute=5)])
            query.processAllAvailable()
            assert read_table(spark, out_dir, "current_metrics").select(
                "metric_value"
            ).collect() == [(0.2,)]
        finally:
            query.stop()
    assert future.result().select("metric_value").collect() == [(0.2,)]


def test_requests_for_unknown_models_are_quarantined_once(spark, make_dir, out_dir):
    invalid_request = make_request(2, "c", 0, model_choice="Other")
    request_rows = [
        make_request(1, "c", 0),
        invalid_request,
        invalid_request,
        make_request(3, None, 0, model_choice=None),
    ]
    scores_df = requests.score_request_stream(
        spark, make_dir(score_requests=request_rows), out_dir
    )
    quarantine_df = read_table(spark, out_dir, "quarantine").select(
        "request_id", "model_choice"
    )
    assert [row.request_id for row in scores_df.collect()] == [1]
    assert sorted(quarantine_df.collect()) == [(2, "Other"), (3, None)]


def test_batch_table_add_is_idempotent_with_constant_filesystem_calls(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(batch_tables, "PARTS_MERGED", 3)
    monkeypatch.setattr(batch_tables, "_MANIFESTS_PER_FOLDER", 4)
    schema = "key int, n bigint"
    merge_rule = MergeRule(["key"], totals={"n": "sum(n)"})
    original_locate = files._locate
    for _ in range(2):
        table = BatchTable.create(
            out_dir, local_table(spark, [(0, 100)], schema), merge_rule, filled=True
        )
    initial_files = set(table.read().inputFiles())
    fs_call_counts = Counter()
    for batch_id in range(10):
        batch_df = local_table(spark, [(0, 1), (batch_id, 10)], schema)
        with monkeypatch.context() as patch:
            patch.setattr(
                files,
                "_locate",
                lambda *args: fs_call_counts.update([batch_id])
                or original_locate(*args),
            )
            table.add(batch_df, batch_id)
        table.add(batch_df, batch_id)
    assert dict(table.read().collect()) == dict.fromkeys(range(10), 10) | {0: 120}
    assert len(set(fs_call_counts.values())) == 1
    assert len(set(table.read().inputFiles()) ^ initial_files) == 2
