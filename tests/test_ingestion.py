"""Test account import, ingestion and merging. The accounts and malformed lines are synthetic."""

import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from staycast.plans import ingestion
from staycast.plans.exploration import table_shape
from staycast.plans.preparation import clean_accounts
from staycast.runtime import session_settings
from staycast.schema import ACCOUNT_COLUMNS
from staycast.sources.tables import read_table
from tests.odd_tables import (
    START_TIME,
    account,
    append_table_file,
    generate_tables,
    csv_line,
    make_numbered_lines,
)
from tests.support import assert_same_rows, run_sql_definition, read_output_table


def test_rerun_ingests_only_new_lines(spark, make_dir, out_dir):
    valid_line = csv_line(account("a"))
    data_dir = make_dir(
        account_lines=make_numbered_lines([valid_line, '"unclosed', "", valid_line])
    )
    assert ingestion.ingest_account_csv(spark, data_dir, out_dir).count() == 2
    assert read_table(spark, out_dir, "quarantine").collect() == [
        (2, "upload 0.csv", "bad_quotes", '"unclosed')
    ]

    append_table_file(
        data_dir,
        "account_lines",
        make_numbered_lines([valid_line, "too,short"], first=5),
    )
    for _ in range(2):
        assert_same_rows(
            ingestion.ingest_account_csv(spark, data_dir, out_dir),
            run_sql_definition("ingest_account_csv", data_dir),
        )
        assert table_shape(spark, out_dir).collect() == [(3, 21)]
    quarantined = read_table(spark, out_dir, "quarantine").select("line_id", "reason")
    assert sorted(quarantined.collect()) == [(2, "bad_quotes"), (6, "field_count")]


def test_keeps_accounts_added_between_merges(spark, make_dir, out_dir):
    update = account("late", tenure=9) | {"update_id": 1, "changed_at": START_TIME}
    ingestion.merge_account_updates(
        spark, make_dir(accounts=[account("a")], account_updates=[update]), out_dir
    )
    merged = ingestion.merge_account_updates(
        spark, make_dir(accounts=[*map(account, ("a", "b", "late"))]), out_dir
    )
    actual = sorted(merged.select("customer_id", "change_kind", "update_id").collect())
    assert actual == [("a", "kept", None), ("b", "kept", None), ("late", "updated", 1)]


def test_file_import_is_idempotent_and_independent_of_batching(
    spark, tmp_path, out_dir
):
    files = {
        "é 100%+.csv": [
            csv_line(account("a", tenure=3)),
            '"unclosed',
            csv_line(account("a", tenure=None)),
        ],
        "first.csv": [
            ",".join(ACCOUNT_COLUMNS),
            "",
            *[csv_line(account(name, tenure=1)) for name in "abb"],
        ],
    }
    for batch_id, names in enumerate((["é 100%+.csv"], ["first.csv"], files)):
        (tmp_path / str(batch_id)).mkdir()
        for name in names:
            (tmp_path / str(batch_id) / name).write_text(
                "\n".join(files[name]), encoding="utf-8"
            )
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
            extract = ingestion.import_account_files(
                spark, str(tmp_path / str(batch_id)), out_dir
            )
    actual = sorted(
        extract.select("customer_id", "tenure", "file_name", "n_records").collect()
    )
    assert actual == [("a", None, "é 100%+.csv", 3), ("b", 1, "first.csv", 2)]
    assert read_output_table(spark, out_dir, "quarantine").select(
        "reason", "raw_line"
    ).collect() == [("bad_quotes", '"unclosed')]
    assert clean_accounts(spark, out_dir).count() == 2


def test_merging_updates_is_idempotent_and_order_independent(
    spark, make_dir, odd_dir, out_dir
):
    tables = generate_tables()
    updates = sorted(
        tables["account_updates"], key=lambda update: update["changed_at"], reverse=True
    )
    for batch in (updates[:100], updates[100:], updates[::2]):
        data_dir = make_dir(accounts=tables["accounts"], account_updates=batch)
        merged = ingestion.merge_account_updates(spark, data_dir, out_dir)
    assert_same_rows(merged, run_sql_definition("merge_account_updates", odd_dir))
    assert clean_accounts(spark, out_dir).count() == merged.count()


@pytest.fixture
def csv_files(tmp_path):
    """Write two account CSV files with title-cased headers and return their directory and the accounts."""
    rng = random.Random(1)
    accounts = [
        account(f"c{n}", rng, total_charges=rng.choice((" ", "1,234.50", "7", None)))
        for n in range(60)
    ]
    (tmp_path / "csv").mkdir()
    for name, rows in {"a.csv": accounts[:45], "b.csv": accounts[45:]}.items():
        lines = [",".join(ACCOUNT_COLUMNS).title(), *map(csv_line, rows)]
        Path(tmp_path, "csv", name).write_text("\r\n".join(lines))
    return str(tmp_path / "csv"), accounts


def test_import_preserves_all_field_values(spark, csv_files):
    path, accounts = csv_files
    imported = {
        row.customer_id: row.asDict()
        for row in ingestion.import_accounts(spark, path).collect()
    }
    assert imported == {row["customer_id"]: row for row in accounts}


def test_import_accepts_multiline_fields_and_nan_but_rejects_incomplete_records(
    spark, tmp_path
):
    path = tmp_path / "extract.csv"
    row = account("c", tenure="12.0", monthly_charges="nan", churn="Yes\n")
    path.write_text(f"{','.join(ACCOUNT_COLUMNS)}\n{csv_line(row, quote_all=True)}\n")
    [imported] = ingestion.import_accounts(spark, str(path), multiline=True).collect()
    assert imported.asDict() == row | {"tenure": 12, "monthly_charges": None}
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        ingestion.import_accounts(spark, str(path))


def test_line_ids_preserve_order_across_file_splits(
    spark, csv_files, out_dir, either_size
):
    path, accounts = csv_files
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = ingestion.import_uploads(spark, path, out_dir, first_line_id=10)
    assert sorted(row.line_id for row in lines.collect()) == list(range(10, 72))
    records = (
        ingestion.ingest_account_csv(spark, out_dir)
        .orderBy("line_id")
        .drop("line_id", "file_name")
    )
    assert [row.asDict() for row in records.collect()] == accounts
