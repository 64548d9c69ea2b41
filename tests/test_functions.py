"""Test row-level expressions against hand-computed values. The malformed and malicious strings are synthetic."""

import pytest

from staycast.functions.customers import LABEL, TENURE_GROUP, normalize_no_service
from staycast.functions.risk import PREDICTION, format_percent, risk_tier
from staycast.functions.scalars import integer_of, number_of, string_literals
from staycast.plans.preparation import clean_accounts, engineer_features
from staycast.sources.tables import local_table
from tests.odd_tables import EDGE_CASE_STRINGS, account


def evaluate_expression(spark, expression: str, column_ddl: str, cases: dict) -> dict:
    df = local_table(spark, [(value,) for value in cases], column_ddl)
    return dict(df.selectExpr(column_ddl.split()[0], expression).collect())


@pytest.mark.parametrize(
    ("expression", "column", "cases"),
    [
        (
            number_of("x"),
            "x string",
            {" 840 ": 840, "1e3": 1000, "12.": 12, "-.5": -0.5, "\t1E-2\r\n": 0.01},
        ),
        (
            number_of("x"),
            "x string",
            dict.fromkeys(
                [None, "", "1.5d", "1,234.50", "inf", "NaN", "1e999", "１", "."]
            ),
        ),
        (
            integer_of("x"),
            "x string",
            {" +7\t": 7, "-2147483648": -(2**31), "2147483648": None, "1.0": None},
        ),
        (
            LABEL,
            "churn string",
            {"Yes": 1, " YES ": 1, "\tyes\n": 1, "no": 0, "y": 0, None: 0},
        ),
        (
            normalize_no_service("x"),
            "x string",
            {
                "No phone service": "No",
                "no phone service": "no phone service",
                None: None,
            },
        ),
        (
            TENURE_GROUP,
            "tenure int",
            {None: "nan", -1: "nan", 0: "nan", 1: "0-1yr", 12: "0-1yr", 13: "1-2yr"},
        ),
        (
            TENURE_GROUP,
            "tenure int",
            {
                24: "1-2yr",
                25: "2-4yr",
                48: "2-4yr",
                49: "4-5yr",
                60: "4-5yr",
                61: "5+yr",
            },
        ),
        (
            risk_tier(),
            "probability double",
            {0.3999: "LOW RISK", 0.4: "MEDIUM RISK", 0.7: "HIGH RISK", None: None},
        ),
        (PREDICTION, "probability double", {0.5: 0, 0.5000001: 1}),
        (
            format_percent("x", 1),
            "x double",
            {0.07: "7.0%", 0.99996: "100.0%", 0.12349: "12.3%", None: None},
        ),
    ],
    ids=lambda value: "",
)
def test_expression_returns_expected_values(spark, expression, column, cases):
    assert evaluate_expression(spark, expression, column, cases) == cases


def test_strings_round_trip_as_sql_literals(spark):
    values = [value for value in EDGE_CASE_STRINGS if value is not None] + [
        "'); --",
        "\\u0041",
        "\0",
    ]
    assert (
        spark.range(1).selectExpr(f"array({string_literals(values)})").first()[0]
        == values
    )


def test_account_preparation_matches_hand_computed_values(spark, make_dir):
    rows = [
        (0, 50.0, " "),
        (12, 70.0, "840"),
        (13, 20.0, "260.0"),
        (48, 90.0, "4320"),
        (60, 100.0, "6000"),
    ]
    rows.append((61, 66.0, "3965"))
    data_dir = make_dir(
        accounts=[
            account(str(i), tenure=tenure, monthly_charges=charge, total_charges=total)
            for i, (tenure, charge, total) in enumerate(rows)
        ]
    )
    cleaned = clean_accounts(spark, data_dir).orderBy("customer_id").toPandas()
    derived = engineer_features(spark, data_dir).orderBy("customer_id").toPandas()
    assert cleaned.total_charges.tolist() == [3965, 840, 260, 4320, 6000, 3965]
    assert derived.high_value.tolist() == [0, 1, 0, 1, 1, 0]
    assert derived.revenue_per_month.round(4).tolist() == [
        3965,
        64.6154,
        18.5714,
        88.1633,
        98.3607,
        63.9516,
    ]
