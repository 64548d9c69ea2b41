"""Feature preparation: cleaning, feature engineering, scaling, one-hot encoding and the feature store."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import avg, count

from staycast.functions.customers import LABEL, high_value, normalize_no_service
from staycast.functions.scalars import (
    correlation,
    double,
    finite,
    flag,
    name_at,
    number_of,
)
from staycast.models.feature_index import FeatureIndex
from staycast.models.preprocessor import Preprocessor, unpivot_categories
from staycast.operators.frames import aggregate, derive, project
from staycast.operators.inputs import account_inputs, impute_total_charges
from staycast.operators.ordered import add_row_numbers
from staycast.operators.quantiles import exact_medians
from staycast.operators.sampling import assign_folds
from staycast.operators.vectors import feature_moments
from staycast.runtime import run_concurrently, materialize, spread
from staycast.schema import CATEGORY_COLUMNS, CATEGORY_INPUTS
from staycast.sources.tables import local_table, read_table, write_table
from staycast.sources.versions import resolve_read_path, resolve_job_output

log = logging.getLogger(__name__)


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract: parse and median-impute total charges, map 'no service' values to No, and add a 0/1 label."""
    accounts = derive(
        read_table(spark, data_dir, "accounts"),
        total_charges=number_of("total_charges"),
    )
    [median_total] = exact_medians(accounts, "total_charges")
    return derive(
        accounts,
        **{name: normalize_no_service(name) for name in CATEGORY_COLUMNS},
        monthly_charges=finite("monthly_charges"),
        total_charges=f"coalesce(total_charges, {double(median_total)})",
        total_filled="total_charges IS NULL",
        label=LABEL,
    ).drop("churn")


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each account's tenure group, revenue per month, number of add-ons and whether it pays above the median."""
    inputs = account_inputs(read_table(spark, data_dir, "accounts"))
    median_total, median_charge = exact_medians(
        inputs, "total_charges", "monthly_charges"
    )
    return project(
        impute_total_charges(inputs, double(median_total)),
        "customer_id",
        "tenure_group",
        "revenue_per_month",
        high_value=high_value(median_charge),
        num_services="CAST(num_services AS INT)",
    )


def fit_preprocessor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the preprocessor so that scoring uses the same encoding as training. Returns its features."""
    index = FeatureIndex.fit(account_inputs(read_table(spark, data_dir, "accounts")))
    with resolve_job_output(spark, out_dir, "preprocessor").publish() as version_dir:
        saved_features = index.save(version_dir)
    return saved_features.selectExpr("feature_no", "* EXCEPT (feature_no)")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the six numeric inputs to mean 0 and population standard deviation 1. Missing values become 0."""
    inputs = account_inputs(read_table(spark, data_dir, "accounts"))
    scaler = Preprocessor.fit_scaler(inputs)
    return project(
        scaler.fill(inputs),
        "customer_id",
        **{spec.feature: spec.expression for spec in scaler.features},
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account's categorical inputs to their one-hot indices.

    The long format supports any cardinality: Spark broadcasts the index lookup only if its files are small.
    """
    unpivoted = unpivot_categories(
        account_inputs(read_table(spark, data_dir, "accounts")), ["customer_id"]
    )
    join_keys = ["input_no", "category"]
    category_index = materialize(
        add_row_numbers(
            unpivoted.select(join_keys).distinct(), [], join_keys, "position"
        )
    )
    return unpivoted.join(category_index, join_keys).selectExpr(
        "customer_id",
        f"{name_at(CATEGORY_INPUTS, 'input_no')} AS source_column",
        "category",
        "CAST(position - 1 AS INT) AS indicator_no",
    )


def apply_saved_preprocessor(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Encode accounts with the saved preprocessor, and count the unseen categories in each account."""
    preprocessor = Preprocessor.load(spark, models_dir or data_dir)
    encoded = preprocessor.encode(
        account_inputs(read_table(spark, data_dir, "accounts"))
    )
    unseen_count_expr = " + ".join(
        flag(f"NOT {preprocessor.knows(name, name)}") for name in CATEGORY_INPUTS
    )
    return project(encoded, "customer_id", "features", n_unseen=unseen_count_expr)


def build_feature_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare the raw extract for training: write each customer's label and features, and the fitted preprocessor.

    Writes ``features``, their names in order as ``feature_names.csv``, the preprocessor as ``saved_features``,
    and a ``summary`` with the number of accounts and features and the churn rate.
    """
    accounts = read_table(spark, data_dir, "accounts")
    observation = Observation()
    index = FeatureIndex.fit(account_inputs(accounts))
    encoded = index.encode(account_inputs(spread(accounts)))
    df = index.with_features(encoded).select("customer_id", "label", "features")
    df = df.observe(
        observation, count("*").alias("n_accounts"), avg("label").alias("churn_rate")
    )
    with resolve_job_output(spark, out_dir, "feature-store").publish() as version_dir:
        features, _ = run_concurrently(
            spark,
            lambda: write_table(df, version_dir, "features"),
            lambda: index.save(version_dir),
        )
        stats = (
            observation.get["n_accounts"],
            index.width,
            observation.get["churn_rate"],
        )
        summary = local_table(
            spark, [stats], "n_accounts bigint, n_features int, churn_rate double"
        )
        write_table(summary, version_dir, "summary")
    log.info("Stored %s accounts with %s features; the churn rate is %s.", *stats)
    return features


def feature_store_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each stored feature's mean for churned and retained customers, and its correlation with the label.

    Reads the feature store in ``store_dir``; if omitted, builds one from the accounts first.
    """
    index, features = open_feature_store(spark, data_dir, store_dir)
    profile = aggregate(
        features.selectExpr("label", "posexplode(features) AS (feature_no, value)"),
        ["feature_no"],
        mean_stayed="avg(IF(label = 0, value, NULL))",
        mean_churned="avg(IF(label = 1, value, NULL))",
        label_correlation=correlation("value", "label"),
    )
    return (
        index.to_frame()
        .select("feature_no", "feature")
        .join(profile, "feature_no")
        .drop("feature_no")
    )


def feature_covariance(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute the saved features' means and population covariance as background for correlation-aware explanations."""
    preprocessor = Preprocessor.load(spark, models_dir or data_dir)
    moments = feature_moments(
        preprocessor.encode(account_inputs(read_table(spark, data_dir, "accounts")))
    )
    if not moments.count:
        return local_table(
            spark,
            [],
            "feature_a string, feature_b string, mean_a double, covariance double",
        )
    names, (a, b) = pa.array(preprocessor.names), np.indices(
        moments.covariance.shape
    ).reshape(2, -1)
    columns = {
        "feature_a": names.take(a),
        "feature_b": names.take(b),
        "mean_a": moments.mean[a],
    }
    return spark.createDataFrame(
        pa.table(columns | {"covariance": moments.covariance[a, b]})
    )


def encode_accounts(
    accounts: DataFrame, with_folds: bool = False
) -> tuple[FeatureIndex, DataFrame]:
    """Fit a preprocessor on raw accounts and materialize ``customer_id``, ``label``, ``cells`` and optionally ``fold``.

    The returned DataFrame also has the dense ``features`` column, which is not materialized.
    """
    index = FeatureIndex.fit(account_inputs(accounts))
    encoded = index.encode(account_inputs(spread(accounts))).select(
        "customer_id", "label", "cells"
    )
    materialized = materialize(spread(assign_folds(encoded)) if with_folds else encoded)
    return index, index.with_features(materialized)


def open_feature_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> tuple[FeatureIndex, DataFrame]:
    """Load a feature store's preprocessor and rows. If ``store_dir`` is unset, build one from the accounts first."""
    if not store_dir:
        store_dir = resolve_job_output(spark, None, "feature-store").root
        build_feature_store(spark, data_dir, store_dir)
    version_dir = resolve_read_path(spark, store_dir)
    return FeatureIndex.load(spark, version_dir), read_table(
        spark, version_dir, "features"
    )
