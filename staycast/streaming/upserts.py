"""Streaming upserts from change logs into keyed tables. The latest change wins, so these streams are stateless."""

from pyspark.sql import DataFrame, SparkSession

from staycast.models.preprocessor import Preprocessor
from staycast.operators.inputs import account_inputs
from staycast.operators.runs import usable_entries
from staycast.plans.ingestion import NEWEST_UPDATE_FIRST, to_initial_updates
from staycast.sources.batch_tables import BatchTable, MergeRule
from staycast.sources.tables import read_table
from staycast.sources.versions import resolve_job_output
from staycast.streaming.batches import AVAILABLE_NOW, Pace, read_stream, run_stream


def stream_feature_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Bootstrap the feature table from all accounts, then encode and upsert incoming account updates.

    The preprocessor is saved alongside the features and reused on every restart, so ``out_dir`` is a feature store.
    """
    root = resolve_job_output(spark, out_dir, "feature-upserts").root
    saved_features = read_table(spark, models_dir or data_dir, "saved_features")
    preprocessor = Preprocessor.of(
        BatchTable.create(f"{root}/saved_features", saved_features, filled=True).read()
    )

    def encode(records: DataFrame) -> DataFrame:
        encoded_df = preprocessor.encode(account_inputs(records))
        return encoded_df.selectExpr(
            "customer_id", "update_id", "changed_at", "label", "features"
        )

    updates = encode(read_stream(spark, data_dir, "account_updates", pace))
    accounts = encode(to_initial_updates(read_table(spark, data_dir, "accounts")))
    merge_rule = MergeRule(
        ["customer_id"], NEWEST_UPDATE_FIRST, shown=["* EXCEPT (changed_at)"]
    )
    table = BatchTable.create(f"{root}/features", accounts, merge_rule, filled=True)
    run_stream(updates, root, pace, table.add)
    return table.read()


def stream_run_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest logged value per run and metric. A late-arriving entry never overwrites a newer one."""
    root = resolve_job_output(spark, out_dir, "current-metrics").root
    entries = usable_entries(read_stream(spark, data_dir, "run_metrics", pace))
    merge_rule = MergeRule(
        ["run_id", "metric"], ["logged_at DESC", "metric_value DESC"]
    )
    table = BatchTable.create(f"{root}/current_metrics", entries, merge_rule)
    run_stream(entries, root, pace, table.add)
    return table.read()
