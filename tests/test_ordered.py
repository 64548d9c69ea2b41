"""Test window operations on groups that span many partitions, using pandas as the reference."""

import numpy as np
import pandas as pd
import pytest

from staycast.operators.ordered import (
    add_lag_columns,
    add_row_numbers,
    add_running_totals,
    top_n_per_group,
)


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows where about half share one key and a few have a null key. ``place`` is the sort column."""
    rng = np.random.default_rng(1)
    keys = rng.choice(["hot"] * 10 + [None, *"abcdefghi"], 600)
    return pd.DataFrame(
        {"key": keys, "place": rng.permutation(600), "amount": rng.integers(-5, 9, 600)}
    )


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.orderBy("place").toPandas()


def test_running_totals(spark, rows, either_size):
    totals = add_running_totals(
        spark.createDataFrame(rows), ["key"], ["place DESC"], {"total": "amount"}
    )
    expected = (
        rows.sort_values("place", ascending=False)
        .groupby("key", dropna=False)
        .amount.cumsum()
    )
    assert to_sorted_pandas(totals).total.tolist() == expected[::-1].tolist()


def test_row_numbers_without_groups(spark, rows, either_size):
    numbered = add_row_numbers(spark.createDataFrame(rows), [], ["place"], "number")
    assert to_sorted_pandas(numbered).number.tolist() == list(range(1, 601))


def test_lag_columns(spark, rows, either_size):
    lagged = add_lag_columns(
        spark.createDataFrame(rows), ["key"], ["place"], {"before": "place"}
    )
    expected = rows.sort_values("place").groupby("key", dropna=False).place.shift()
    np.testing.assert_array_equal(to_sorted_pandas(lagged).before, expected)


def test_top_n_applies_partial_limit_before_shuffle(spark, rows, capsys):
    top = top_n_per_group(spark.createDataFrame(rows), ["key"], ["place"], 3, "rank")
    assert (
        to_sorted_pandas(top).place.tolist()
        == rows.sort_values("place").groupby("key", dropna=False).head(3).place.tolist()
    )
    top.explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_top_n_above_window_group_limit_threshold(spark, as_if_large):
    top = top_n_per_group(
        spark.range(3000).selectExpr("id", "id % 2 AS key"),
        ["key"],
        ["id DESC"],
        1200,
        "rank",
    ).toPandas()
    assert len(top) == 2400 and (top["rank"] == 1500 - top.id // 2).all()
