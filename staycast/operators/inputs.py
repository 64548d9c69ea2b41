"""Convert raw records to model inputs: six nullable numeric columns and sixteen categorical columns."""

from pyspark.sql import DataFrame

from staycast.functions.customers import (
    ESTIMATED_TOTAL,
    LABEL,
    NUM_SERVICES,
    category_input_expr,
    revenue_per_month,
)
from staycast.functions.scalars import finite, flag, number_of
from staycast.operators.frames import derive
from staycast.schema import CATEGORY_COLUMNS, CATEGORY_INPUTS

_SHARED_RULES = {
    "tenure": "CAST(tenure AS DOUBLE)",
    "monthly_charges": finite("monthly_charges"),
    "num_services": f"CAST({NUM_SERVICES} AS DOUBLE)",
    **{name: category_input_expr(name) for name in CATEGORY_INPUTS},
}

_ACCOUNT_RULES = _SHARED_RULES | {
    "senior_citizen": "CAST(senior_citizen AS DOUBLE)",
    "total_charges": number_of("total_charges"),
    "label": LABEL,
}

_REQUEST_RULES = _SHARED_RULES | {
    "senior_citizen": "CAST({} AS DOUBLE)".format(flag("senior_citizen = 'Yes'")),
    "total_charges": f"coalesce({finite('total_charges')}, {ESTIMATED_TOTAL})",
}

_UNCLEANED_RULES = _ACCOUNT_RULES | {
    "total_charges": f"coalesce({number_of('total_charges')}, {ESTIMATED_TOTAL})",
    **{name: f"coalesce({name}, 'nan')" for name in CATEGORY_COLUMNS},
}


def account_inputs(accounts_df: DataFrame) -> DataFrame:
    """Derive model inputs and ``label`` from accounts. ``total_charges`` is not imputed; other columns pass through."""
    return derive(accounts_df, **_ACCOUNT_RULES)


def request_inputs(requests_df: DataFrame) -> DataFrame:
    """Derive model inputs from scoring requests, estimating missing totals as monthly charges times tenure."""
    return derive(requests_df, **_REQUEST_RULES)


def uncleaned_inputs(accounts_df: DataFrame) -> DataFrame:
    """Derive model inputs from accounts as raw form entries: estimate missing totals and keep 'no service' values."""
    return derive(accounts_df, **_UNCLEANED_RULES)


def impute_total_charges(inputs_df: DataFrame, fill_expr: str) -> DataFrame:
    """Impute missing ``total_charges`` with ``fill_expr``, then derive ``revenue_per_month`` from the result."""
    imputed_df = derive(
        inputs_df, total_charges=f"coalesce(total_charges, {fill_expr})"
    )
    return derive(imputed_df, revenue_per_month=revenue_per_month("total_charges"))
