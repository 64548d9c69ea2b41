"""Test helpers for comparing results and running the reference SQL definitions."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.definitions import collect_sql_definitions
from staycast.models.classifiers import sigmoid
from staycast.sources.versions import resolve_read_path

SQL_DEFINITIONS = collect_sql_definitions()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition against the Parquet tables in ``data_dir``."""
    return query(SQL_DEFINITIONS[name], data_dir)


def query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def read_output_table(spark, out_dir: str, name: str) -> DataFrame:
    """Read a table from the latest version of a job's output."""
    return spark.read.parquet(f"{resolve_read_path(spark, out_dir)}/{name}.parquet")


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    sort_keys = [(name, "ascending") for name in sort_cols]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"{actual_row} != {expected_row}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def column_to_matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist())


def with_intercept(features) -> np.ndarray:
    return np.column_stack([column_to_matrix(features), np.ones(len(features))])


def optimal_coefficients(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method.

    Minimizes half the sum of squared coefficients (excluding the intercept) plus half the class-balanced log loss.
    """
    sample_weights = 0.5 * len(labels) / (2 * np.bincount(labels))[labels]
    penalty = np.append(np.ones(design.shape[1] - 1), 0)
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        p = sigmoid(design @ coefficients)
        hessian = (design.T * sample_weights * p * (1 - p)) @ design + np.diag(penalty)
        coefficients -= np.linalg.solve(
            hessian, design.T @ (sample_weights * (p - labels)) + penalty * coefficients
        )
    return coefficients


def pairwise_auc(labels, probabilities) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    return float(
        (
            np.sign(
                probabilities[labels == 1][:, None] - probabilities[labels == 0]
            ).mean()
            + 1
        )
        / 2
    )


def pairwise_distances(features: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with the diagonal set to infinity to exclude self-matches."""
    distances = np.array([np.linalg.norm(features - row, axis=1) for row in features])
    np.fill_diagonal(distances, np.inf)
    return distances
