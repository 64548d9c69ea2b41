"""Type-based features for an extract with an evolving schema: scale numeric columns and one-hot encode strings.

The extract contains all columns of ``accounts``, then those of ``customer_markets`` if that table exists, then
the derived inputs, including the high-value flag. Columns of other types are excluded.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.customers import (
    LABEL,
    NUM_SERVICES,
    TENURE_GROUP,
    high_value,
    normalize_no_service,
    revenue_per_month,
)
from staycast.functions.scalars import double, finite, number_of, quoted
from staycast.models.feature_index import FeatureIndex, Indicators
from staycast.models.preprocessor import Preprocessor
from staycast.operators.frames import project
from staycast.operators.quantiles import exact_medians
from staycast.runtime import run_concurrently, materialize, spread
from staycast.sources.tables import has_table, local_table, read_table, write_tables
from staycast.sources.versions import resolve_read_path, resolve_job_output

log = logging.getLogger(__name__)

_FEATURE_KIND_BY_TYPE = dict.fromkeys(
    ("tinyint", "smallint", "int", "bigint", "float", "double"), "numeric"
) | {"string": "category"}
_TOTAL_CHARGES_EXPR = number_of("total_charges")


def build_features_by_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select and encode input columns by data type, so new columns become features without being declared.

    Writes ``sparse_features``, ``feature_names.csv``, the preprocessor as ``saved_features``, and the role of each
    column as ``inputs``.
    """
    accounts = read_table(spark, data_dir, "accounts")
    median_total, median_charge = exact_medians(
        accounts, _TOTAL_CHARGES_EXPR, finite("monthly_charges")
    )
    extract = _prepare_extract(spark, data_dir, median_total or 0.0, median_charge)
    roles = {
        name: _FEATURE_KIND_BY_TYPE.get(dtype, "left out")
        for name, dtype in extract.drop("customer_id", "churn").dtypes
    }
    numeric_columns, category_columns = (
        [name for name in roles if roles[name] == role]
        for role in ("numeric", "category")
    )
    log.info(
        "Numeric inputs: %s. Category inputs: %s.",
        ", ".join(numeric_columns),
        ", ".join(category_columns),
    )
    inputs = materialize(_select_inputs(extract, numeric_columns, category_columns))
    scaler, indicators = run_concurrently(
        spark,
        lambda: Preprocessor.standardising(
            inputs, numeric_columns, median_total or 0.0
        ),
        lambda: Indicators.fit(inputs, category_columns, first=len(numeric_columns)),
    )
    index = FeatureIndex(scaler, indicators)
    input_metadata = [
        (name, role, median_charge if name == "high_value" else None)
        for name, role in roles.items()
    ]
    input_metadata = local_table(
        spark, input_metadata, "source_column string, role string, threshold double"
    ).coalesce(1)
    with resolve_job_output(spark, out_dir, "typed-features").publish() as folder:
        index.save(folder)
        return write_tables(
            folder, sparse_features=_encode(inputs, index), inputs=input_metadata
        )["sparse_features"]


def apply_features_by_type(
    spark: SparkSession, data_dir: str, store_dir: str
) -> DataFrame:
    """Apply the encoding fitted by ``build_features_by_type`` to a new extract. Unseen categories encode as zeros."""
    version_path = resolve_read_path(spark, store_dir)
    thresholds = dict(
        read_table(spark, version_path, "inputs")
        .filter("role = 'numeric'")
        .drop("role")
        .collect()
    )
    index = FeatureIndex.load(spark, version_path, list(thresholds))
    [total_charges_feature] = index.scaler.features_of("total_charges")
    extract = _prepare_extract(
        spark, data_dir, total_charges_feature.fill_value, thresholds["high_value"]
    )
    return _encode(
        _select_inputs(extract, index.scaler.names, list(index.indicators.blocks)),
        index,
    )


def _prepare_extract(
    spark: SparkSession,
    data_dir: str,
    total_fill: float,
    high_value_threshold: float | None,
) -> DataFrame:
    extract = spread(read_table(spark, data_dir, "accounts", all_columns=True))
    if has_table(spark, data_dir, "customer_markets"):
        extract = extract.join(
            read_table(spark, data_dir, "customer_markets", all_columns=True),
            "customer_id",
            "left",
        )
    derived_exprs = {
        "tenure_group": TENURE_GROUP,
        "revenue_per_month": revenue_per_month("total_charges"),
        "high_value": high_value(high_value_threshold),
        "num_services": NUM_SERVICES,
    }
    imputed = extract.withColumn(
        "total_charges",
        F.expr(f"coalesce({_TOTAL_CHARGES_EXPR}, {double(total_fill)})"),
    )
    return imputed.withColumns(
        {name: F.expr(expr) for name, expr in derived_exprs.items()}
    )


def _select_inputs(
    extract: DataFrame, numeric_columns: Sequence[str], category_columns: Sequence[str]
) -> DataFrame:
    numeric_exprs = [
        f"{finite(f'double({name})')} AS {name}"
        for name in map(quoted, numeric_columns)
    ]
    category_exprs = [
        f"coalesce({normalize_no_service(name)}, 'nan') AS {name}"
        for name in map(quoted, category_columns)
    ]
    return extract.selectExpr("customer_id", "churn", *numeric_exprs, *category_exprs)


def _encode(inputs: DataFrame, index: FeatureIndex) -> DataFrame:
    return project(
        index.indicators.locate(inputs),
        "customer_id",
        label=LABEL,
        numeric_features=f"array({', '.join(feature.scaled for feature in index.scaler.features)})",
        indicator_nos="indicator_nos",
        n_features=str(index.width),
    )
