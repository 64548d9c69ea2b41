"""Account ingestion: CSV extracts, uploaded files and incremental updates."""

from pyspark.sql import Column, DataFrame, SparkSession

from staycast.functions.scalars import finite, number_of
from staycast.operators.frames import aggregate, derive, project
from staycast.operators.ordered import first_rows, add_row_numbers
from staycast.runtime import cached, spread
from staycast.schema import ACCOUNT_COLUMNS, to_ddl
from staycast.sources.batch_tables import BatchTable
from staycast.sources.csv_lines import (
    LINE_ORDER,
    select_invalid_lines,
    parse_account_lines,
    read_lines,
    select_valid_records,
)
from staycast.sources.tables import CSV_DIALECT, read_table, write_table, write_tables
from staycast.sources.versions import resolve_job_output

NEWEST_UPDATE_FIRST = ("changed_at DESC", "update_id DESC")


def import_accounts(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load a CSV extract with a header into the ``accounts`` table, failing on any line that does not have 21 fields.

    Columns are matched by position, so header names are ignored. Unparseable numeric values become null.
    ``multiline`` allows line breaks inside quoted fields, at the cost of reading each file in a single task.
    """
    reader = spark.read.options(**CSV_DIALECT, mode="FAILFAST", multiLine=multiline)
    raw_df = reader.schema(to_ddl(dict.fromkeys(ACCOUNT_COLUMNS, "string"))).csv(
        csv_path
    )
    numeric_types = {
        name: dtype for name, dtype in ACCOUNT_COLUMNS.items() if dtype != "string"
    }
    accounts = derive(
        raw_df,
        **{
            name: f"try_cast({number_of(name)} AS {dtype})"
            for name, dtype in numeric_types.items()
        },
    )
    with resolve_job_output(spark, out_dir, "accounts").publish() as version_dir:
        return write_table(accounts, version_dir, "accounts")


def import_uploads(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    first_line_id: int = 1,
) -> DataFrame:
    """Load untrusted CSV files into the ``account_lines`` table, for the jobs that audit, ingest and score uploads.

    Line IDs are sequential across files. When ingesting in batches, set ``first_line_id`` to follow the previous batch.
    """
    numbered = add_row_numbers(
        read_lines(spark, csv_path), [], ["file_path", *LINE_ORDER], "line_no"
    )
    with resolve_job_output(spark, out_dir, "uploads").publish() as version_dir:
        lines = numbered.selectExpr(
            f"line_no + {int(first_line_id) - 1} AS line_id", "file_name", "raw_line"
        )
        return write_table(lines, version_dir, "account_lines")


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each uploaded file's lines by kind (valid, header, blank or error type) as a pre-load quality check."""
    lines = parse_account_lines(read_table(spark, data_dir, "account_lines"))
    return aggregate(
        lines,
        ["file_name", "line_kind"],
        n_lines="count(*)",
        first_line_id="min(line_id)",
    )


def ingest_account_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid uploaded records as typed accounts, and quarantine invalid lines with their rejection reason.

    Each run appends only lines not yet ingested to ``accounts`` and ``quarantine``. Returns all ingested accounts.
    """
    root = resolve_job_output(spark, out_dir, "ingested").root
    lines = read_table(spark, data_dir, "account_lines")
    accounts = BatchTable.create(
        f"{root}/accounts", select_valid_records(parse_account_lines(lines))
    )
    quarantine = BatchTable.create(
        f"{root}/quarantine", select_invalid_lines(parse_account_lines(lines))
    )
    ingested_ids = (
        accounts.read().select("line_id").union(quarantine.read().select("line_id"))
    )
    with cached(
        parse_account_lines(spread(lines).join(ingested_ids, "line_id", "left_anti"))
    ) as parsed:
        accounts.add(select_valid_records(parsed), accounts.count_batches())
        quarantine.add(select_invalid_lines(parsed), quarantine.count_batches())
    return accounts.read()


def import_account_files(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    file_name: Column | None = None,
) -> DataFrame:
    """Import a directory of untrusted CSV files as the training extract, deduplicated by customer.

    Keeps each customer's last valid record, ordered by file name and then line; ``n_records`` counts all their valid
    records. Later runs import only new file names, so batches can arrive out of order or be replayed. Writes
    ``accounts``, ``quarantine`` (invalid lines) and ``imported_files``. Pass ``file_name`` to identify files by
    another part of their path.
    """
    output = resolve_job_output(spark, out_dir, "accounts")
    lines = read_lines(spark, csv_path, file_name)
    if previous_version := output.latest():
        lines = lines.join(
            read_table(spark, previous_version, "imported_files"),
            "file_name",
            "left_anti",
        )
    with cached(parse_account_lines(lines)) as parsed, output.publish() as version_dir:
        tables = {
            "accounts": derive(
                select_valid_records(parsed, LINE_ORDER), n_records="1L"
            ),
            "quarantine": select_invalid_lines(parsed, LINE_ORDER),
            "imported_files": aggregate(parsed, ["file_name"], n_lines="count(*)"),
        }
        for name in tables if previous_version else ():
            tables[name] = tables[name].unionByName(
                read_table(spark, previous_version, name, all_columns=True)
            )
        latest_record_expr = (
            f"max(struct({', '.join(('file_name', *LINE_ORDER, *ACCOUNT_COLUMNS))}))"
        )
        latest = aggregate(
            tables["accounts"],
            ["customer_id"],
            record=latest_record_expr,
            n_records="sum(n_records)",
        )
        written = write_tables(
            version_dir, **tables | {"accounts": latest.select("record.*", "n_records")}
        )
    return written["accounts"].select(*ACCOUNT_COLUMNS, "file_name", "n_records")


def merge_account_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest update into the stored accounts, so that training uses current records.

    Each run merges the current extract with the incoming and previously applied updates, so replaying the same or
    older updates is a no-op. ``change_kind`` is relative to the extract.
    """
    output = resolve_job_output(spark, out_dir, "merged-accounts")
    updates = read_table(spark, data_dir, "account_updates")
    if previous_version := output.latest():
        applied = read_table(
            spark, previous_version, "accounts", all_columns=True
        ).filter("update_id IS NOT NULL")
        updates = updates.union(applied.select(updates.columns))
    latest_updates = first_rows(updates, ["customer_id"], NEWEST_UPDATE_FIRST)
    extract = derive(read_table(spark, data_dir, "accounts"), is_listed="TRUE")
    merged = project(
        extract.alias("old").join(latest_updates.alias("new"), "customer_id", "full"),
        "customer_id",
        "update_id",
        "changed_at",
        **{
            name: f"IF(update_id IS NULL, old.{name}, new.{name})"
            for name in ACCOUNT_COLUMNS
            if name != "customer_id"
        },
        change_kind="CASE WHEN update_id IS NULL THEN 'kept' WHEN is_listed THEN 'updated' ELSE 'inserted' END",
    )
    with output.publish() as version_dir:
        accounts = write_table(
            derive(merged, monthly_charges=finite("monthly_charges")),
            version_dir,
            "accounts",
        )
    return accounts.selectExpr(*ACCOUNT_COLUMNS, "change_kind", "update_id")


def to_initial_updates(accounts: DataFrame) -> DataFrame:
    """Convert accounts to the update schema, with a null timestamp and ID so any real update takes precedence."""
    return derive(
        accounts,
        update_id="CAST(NULL AS BIGINT)",
        changed_at="CAST(NULL AS TIMESTAMP_NTZ)",
    )
