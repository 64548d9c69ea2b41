"""Test feature preparation for extracts with high-cardinality or undeclared columns."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from staycast.plans import preparation
from staycast.plans.scoring import score_accounts
from staycast.plans.typed_features import apply_features_by_type, build_features_by_type
from tests.odd_tables import account, generate_tables, make_market_assignment
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    column_to_matrix,
    query,
    read_output_table,
)


def test_selects_input_columns_by_type_regardless_of_name(
    spark, make_dir, out_dir, either_size
):
    tables = generate_tables()
    data_dir = make_dir(**tables)
    n_rows = len(tables["accounts"])
    extra_cols = {
        "calls `per` day.": np.arange(n_rows, dtype=np.float32),
        "label": [str(n % 90) for n in range(n_rows)],
    }
    extract = pq.read_table(f"{data_dir}/accounts.parquet")
    for name, values in (extra_cols | {"is_vip": [True] * n_rows}).items():
        extract = extract.append_column(name, pa.array(values))
    pq.write_table(extract, f"{data_dir}/accounts.parquet/0.parquet")

    rows = query(
        "FROM accounts LEFT JOIN customer_markets USING (customer_id)", data_dir
    ).to_pandas()
    rows = (
        rows.merge(run_sql_definition("engineer_features", data_dir).to_pandas())
        .set_index("customer_id")
        .drop(columns="churn")
    )
    cleaned = (
        preparation.clean_accounts(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .loc[rows.index]
    )
    rows = rows.assign(total_charges=cleaned.total_charges)
    numeric = (
        rows.select_dtypes("number").astype(float).replace([np.inf, -np.inf], np.nan)
    )
    categorical = (
        rows.select_dtypes(object)
        .replace(["No internet service", "No phone service"], "No")
        .fillna("nan")
    )
    indicators = pd.get_dummies(categorical)

    actual = build_features_by_type(spark, data_dir, out_dir).toPandas()
    actual = actual.set_index("customer_id").loc[rows.index]
    scaled = ((numeric - numeric.mean()) / numeric.std(ddof=0)).fillna(0)
    assert column_to_matrix(actual.numeric_features) == pytest.approx(
        scaled.to_numpy()
    ) and actual.label.equals(cleaned.label)
    assert np.array_equal(
        column_to_matrix(actual.indicator_nos).ravel(),
        np.nonzero(indicators)[1] + len(numeric.columns),
    )
    names = [
        row.feature
        for row in read_output_table(spark, out_dir, "saved_features")
        .orderBy("feature_no")
        .collect()
    ]
    assert (
        names == [*numeric, *indicators]
        and set(actual.n_features) == {len(names)}
        and "high_value" in names
    )
    excluded = read_output_table(spark, out_dir, "inputs").where("role = 'left out'")
    assert [row.source_column for row in excluded.collect()] == [
        "is_vip",
        "assigned_at",
    ]


def test_encodes_new_extract_with_saved_input_columns(spark, make_dir, out_dir):
    accounts = generate_tables()["accounts"]
    markets = [
        make_market_assignment(row["customer_id"], f"market {i % 100}")
        for i, row in enumerate(accounts)
    ]
    original = build_features_by_type(
        spark, make_dir(accounts=accounts, customer_markets=markets), out_dir
    )
    new_data_dir = make_dir(
        accounts=[*accounts[:10], account("new", gender="unseen")],
        customer_markets=markets,
    )
    encoded = apply_features_by_type(spark, new_data_dir, out_dir)
    assert_same_rows(
        encoded.where("customer_id != 'new'"),
        original.where("customer_id LIKE 'c_'"),
        tolerance=0,
    )
    assert (
        len(encoded.where("customer_id = 'new'").first().indicator_nos)
        == len(original.first().indicator_nos) - 2
    )


def test_empty_extract_produces_no_rows(spark, empty_dir):
    assert build_features_by_type(spark, empty_dir).isEmpty()
