"""Data splitting and class balancing jobs: class weights, stratified folds, sampling, nearest neighbours and SMOTE."""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.customers import LABEL
from staycast.functions.scalars import double, number_at
from staycast.learning.settings import CHURN_WEIGHT
from staycast.models.preprocessor import scale_summary
from staycast.operators.frames import aggregate, derive, project
from staycast.operators.inputs import account_inputs, impute_total_charges
from staycast.operators.neighbours import (
    APPROXIMATE_SEARCH,
    EXACT_SEARCH,
    SearchConfig,
    nearest_neighbours,
)
from staycast.operators.oversampling import count_labels, generate_synthetic_rows
from staycast.operators.quantiles import exact_medians
from staycast.operators.sampling import NUM_FOLDS, assign_folds, sample_rows
from staycast.plans.preparation import encode_accounts
from staycast.runtime import SEED, materialize
from staycast.schema import NUMERIC_INPUTS
from staycast.sources.tables import read_table, write_table
from staycast.sources.versions import resolve_job_output

_EXPLODE_FOLDS_EXPR = f"explode(sequence(0, {NUM_FOLDS - 1}))"


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two training weights per account: a balanced class weight, and one that weights churn threefold."""
    accounts_df = project(
        read_table(spark, data_dir, "accounts"), "customer_id", label=LABEL
    )
    [counts] = count_labels(accounts_df)
    class_sizes = [counts.stayed, counts.churned]
    n_classes = len([size for size in class_sizes if size])
    balanced_weights = [
        sum(class_sizes) / (n_classes * size) if size else None for size in class_sizes
    ]
    return derive(
        accounts_df,
        balanced_weight=number_at(balanced_weights, "label"),
        positive_weight=number_at([1, CHURN_WEIGHT], "label"),
    )


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Deterministically assign accounts to five random folds, stratified by label."""
    return assign_folds(
        project(read_table(spark, data_dir, "accounts"), "customer_id", label=LABEL),
        seed=seed,
    )


def sample_accounts(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible random sample of accounts without replacement, for quick inspection."""
    accounts_df = project(
        read_table(spark, data_dir, "accounts"),
        "customer_id",
        "tenure",
        "contract",
        label=LABEL,
    )
    return sample_rows(accounts_df, "customer_id", size, seed)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each minority-class account, the basis for oversampling."""
    return _minority_neighbours(spark, data_dir, EXACT_SEARCH)


def minority_neighbours_approx(
    spark: SparkSession, data_dir: str, probes: int = APPROXIMATE_SEARCH.probes
) -> DataFrame:
    """Find five approximate nearest neighbours of each minority-class account, at constant cost per account.

    Each account is compared with the few hundred accounts in each of its ``probes`` nearest cells.
    """
    return _minority_neighbours(
        spark, data_dir, APPROXIMATE_SEARCH._replace(probes=probes)
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a balanced training table of all accounts plus synthetic minority rows generated by SMOTE."""
    feature_index, encoded_df = encode_accounts(read_table(spark, data_dir, "accounts"))
    balanced_df = (
        generate_synthetic_rows(encoded_df)
        .drop("training_set")
        .unionByName(_to_synthetic_schema(encoded_df))
    )
    with resolve_job_output(spark, out_dir, "balanced").publish() as version_dir:
        return write_table(
            feature_index.with_features(balanced_df).drop("cells"),
            version_dir,
            "balanced_features",
        )


def smote_within_folds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a balanced training set and a test set per fold. Synthetic rows never use their fold's test accounts.

    The written table includes ``features``; the returned DataFrame has only labels and lineage columns.
    """
    feature_index, encoded_df = encode_accounts(
        read_table(spark, data_dir, "accounts"), with_folds=True
    )
    original_df = derive(
        _to_synthetic_schema(encoded_df), held_out_fold=_EXPLODE_FOLDS_EXPR
    )
    original_df = derive(
        original_df, row_role="IF(fold = held_out_fold, 'test', 'train')"
    )
    synthetic_df = generate_synthetic_rows(
        encoded_df, [f"fold != {fold}" for fold in range(NUM_FOLDS)]
    )
    synthetic_df = derive(
        synthetic_df, held_out_fold="training_set", row_role="'synthetic'"
    )
    columns = (
        "held_out_fold",
        "base_id",
        "copy_no",
        "row_role",
        "label",
        "neighbour_id",
        "gap",
        "cells",
    )
    folds_df = feature_index.with_features(
        original_df.selectExpr(*columns).union(synthetic_df.selectExpr(*columns))
    ).drop("cells")
    with resolve_job_output(spark, out_dir, "balanced-folds").publish() as version_dir:
        return write_table(
            folds_df, version_dir, "fold_features", partition_by=["held_out_fold"]
        ).drop("features")


def scale_within_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise each account with the out-of-fold median, means and standard deviations to avoid leakage."""
    inputs_df = account_inputs(read_table(spark, data_dir, "accounts"))
    raw_input_cols = [name for name in NUMERIC_INPUTS if name in inputs_df.columns]
    folds_df = materialize(
        assign_folds(inputs_df.selectExpr("customer_id", "label", *raw_input_cols))
    )
    medians = exact_medians(
        folds_df,
        *[f"IF(fold != {fold}, total_charges, NULL)" for fold in range(NUM_FOLDS)],
    )
    training_df = derive(folds_df, held_out=_EXPLODE_FOLDS_EXPR).filter(
        "fold != held_out"
    )
    fold_stats = aggregate(
        impute_total_charges(training_df, number_at(medians, "held_out")),
        ["held_out"],
        **{name: scale_summary(name) for name in NUMERIC_INPUTS},
    ).collect()

    def build_scaling_expr(name: str) -> str:
        fold_exprs = [
            f"IF(fold = {row.held_out}, ({name} - {double(row[name].mean)}) / {double(row[name].deviation)}, NULL)"
            for row in fold_stats
            if row[name].low != row[name].high and row[name].deviation
        ]
        return f"coalesce({', '.join([*fold_exprs, '0D'])})"

    imputed_df = impute_total_charges(folds_df, number_at(medians, "fold"))
    return project(
        imputed_df,
        "customer_id",
        "label",
        "fold",
        **{name: build_scaling_expr(name) for name in NUMERIC_INPUTS},
    )


def _minority_neighbours(
    spark: SparkSession, data_dir: str, search: SearchConfig
) -> DataFrame:
    _, encoded_df = encode_accounts(read_table(spark, data_dir, "accounts"))
    [counts] = count_labels(encoded_df)
    minority_df = project(
        encoded_df.filter(f"label = {counts.minority_label}"),
        "cells",
        search_group="0",
        id="customer_id",
    )
    neighbours_df = nearest_neighbours(
        minority_df, search=search, group_sizes={0: counts.minority}
    )
    return neighbours_df.selectExpr(
        "id AS customer_id", "neighbour_rank", "neighbour_id", "distance"
    )


def _to_synthetic_schema(df: DataFrame) -> DataFrame:
    """Convert original accounts to the synthetic row schema, with their own ID as ``base_id`` and ``copy_no`` 0."""
    return derive(
        df.drop("features").withColumnRenamed("customer_id", "base_id"),
        copy_no="0",
        neighbour_id="CAST(NULL AS STRING)",
        gap="CAST(NULL AS DOUBLE)",
    )
