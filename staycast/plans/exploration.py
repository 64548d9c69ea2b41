"""Exploratory data analysis: shape, missing values and distributions of the raw extract."""

from functools import partial
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, try_divide

from staycast.functions.customers import LABEL
from staycast.functions.scalars import (
    correlation,
    double,
    finite,
    name_at,
    number_at,
    number_of,
    trimmed,
)
from staycast.models.preprocessor import unpivot_categories
from staycast.operators.frames import aggregate, derive, project, stack
from staycast.operators.inputs import account_inputs
from staycast.operators.ordered import first_rows, add_row_numbers
from staycast.operators.quantiles import exact_medians, exact_quantiles
from staycast.runtime import run_concurrently
from staycast.schema import ACCOUNT_COLUMNS, CATEGORY_COLUMNS, CATEGORY_INPUTS
from staycast.sources.tables import local_table, read_table, write_table
from staycast.sources.versions import resolve_job_output

LABELS = (0, 1)
QUARTILES = (25, 50, 75)
SKETCH_ACCURACY = 5000

# Outliers lie more than this many IQRs outside the quartiles, plus a tolerance for rounding error.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-6

_COLUMN_EXPRS = {
    name: finite(name) if dtype == "double" else name
    for name, dtype in ACCOUNT_COLUMNS.items()
}
_NUMERIC_COLUMN_EXPRS = {
    name: _COLUMN_EXPRS[name]
    for name, dtype in ACCOUNT_COLUMNS.items()
    if dtype != "string"
}
_AMOUNT_EXPRS = {
    "tenure": "CAST(tenure AS DOUBLE)",
    "monthly_charges": finite("monthly_charges"),
    "total_charges": number_of("total_charges"),
}


def explore_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each summary of the raw extract to its own table, and return the summary statistics per label."""
    summaries = {
        "headline_figures": headline_figures,
        "shape": table_shape,
        "first_rows": first_accounts,
        "columns": column_profile,
        "churn_counts": churn_value_counts,
        "tenure_histogram": tenure_histogram,
        "charges_box_stats": charges_box_stats,
        "churn_by_contract": contract_churn_crosstab,
        "correlation": numeric_correlation,
    }
    with resolve_job_output(spark, out_dir, "exploration").publish() as version_dir:

        def write_summary(name: str) -> DataFrame:
            return write_table(summaries[name](spark, data_dir), version_dir, name)

        return run_concurrently(
            spark, *[partial(write_summary, name) for name in summaries]
        )[0]


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each label: account and missing value counts, median tenure and charges, and most common contract."""
    accounts = _read_labelled_accounts(spark, data_dir)
    median_cols = ("tenure", "monthly_charges")
    exprs = {
        (name, label): f"IF(label = {label}, {_AMOUNT_EXPRS[name]}, NULL)"
        for name, label in product(median_cols, LABELS)
    }
    medians = dict(zip(exprs, exact_medians(accounts, *exprs.values())))
    missing_count_expr = " + ".join(
        f"count_if({expr} IS NULL)" for expr in _COLUMN_EXPRS.values()
    )
    totals = aggregate(
        accounts, ["label"], n_accounts="count(*)", n_missing_cells=missing_count_expr
    )
    contract_counts = aggregate(
        accounts.filter("contract IS NOT NULL"), ["label", "contract"], n="count(*)"
    )
    # At most two rows remain (one per label), so the broadcast and unpartitioned window are safe.
    top_contracts = first_rows(contract_counts, ["label"], ["n DESC", "contract"])
    return project(
        totals.join(broadcast(top_contracts), "label", "left"),
        "label",
        "n_accounts",
        pct_accounts="100 * n_accounts / sum(n_accounts) OVER ()",
        n_missing_cells="n_missing_cells",
        **{
            f"median_{name}": number_at(
                [medians[name, label] for label in LABELS], "label"
            )
            for name in median_cols
        },
        top_contract="contract",
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's row and column counts."""
    return project(
        read_table(spark, data_dir, "accounts"),
        n_rows="count(*)",
        n_columns=str(len(ACCOUNT_COLUMNS)),
    )


def first_accounts(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Preview the first ``size`` accounts, ordered by customer ID."""
    return read_table(spark, data_dir, "accounts").orderBy("customer_id").limit(size)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's data type and its present, missing and blank value counts in a single scan."""
    profile_rows = [
        {
            "column_name": f"'{name}'",
            "column_no": str(position),
            "data_type": f"'{dtype}'",
            "is_numeric": str(dtype != "string"),
            "n_present": f"{name}_present",
            "n_missing": f"n_rows - {name}_present",
            "n_blank": f"{name}_blank" if dtype == "string" else "0L",
        }
        for position, (name, dtype) in enumerate(ACCOUNT_COLUMNS.items(), 1)
    ]
    counts = project(
        read_table(spark, data_dir, "accounts"),
        n_rows="count(*)",
        **{f"{name}_present": f"count({expr})" for name, expr in _COLUMN_EXPRS.items()},
        **{
            f"{name}_blank": f"count_if({trimmed(name)} = '')"
            for name in _COLUMN_EXPRS
            if name not in _NUMERIC_COLUMN_EXPRS
        },
    )
    return stack(counts, [], profile_rows)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the raw values of churn and each categorical column, which also exposes misspellings."""
    return _value_counts(
        read_table(spark, data_dir, "accounts"), ["churn", *CATEGORY_COLUMNS]
    )


def churn_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw churn values to show class imbalance."""
    return _value_counts(read_table(spark, data_dir, "accounts"), ["churn"])


def tenure_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Count accounts per label in equal-width tenure bins. Both labels use the same bins, including empty ones."""
    accounts = _read_labelled_accounts(spark, data_dir).filter("tenure IS NOT NULL")
    low, high = accounts.selectExpr("min(tenure)", "max(tenure)").collect()[0]
    if low is None:
        return local_table(
            spark,
            [],
            "label int, bin_no int, bin_low double, bin_high double, n_accounts bigint",
        )
    # Use half-month units so a single-value range can be widened and integer division still bins every value exactly.
    start, length = (2 * low, 2 * (high - low)) if low < high else (2 * low - 1, 2)
    bin_no = (
        f"CAST(least((2L * tenure - {start}) * {bins} DIV {length}, {bins - 1}) AS INT)"
    )
    empty_bins = local_table(
        spark, product(LABELS, range(bins), [0]), "label int, bin_no int, n int"
    )
    binned = project(accounts, "label", bin_no=bin_no, n="1").union(empty_bins)
    return aggregate(
        binned,
        ["label", "bin_no"],
        bin_low=f"({start * bins}L + {length}L * bin_no) / {2 * bins}",
        bin_high=f"({start * bins}L + {length}L * (bin_no + 1)) / {2 * bins}",
        n_accounts="sum(n)",
    )


def charges_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for monthly charges per label: exact quartiles, whiskers and outlier count."""
    charges = project(
        _read_labelled_accounts(spark, data_dir),
        "label",
        charge=finite("monthly_charges"),
    )
    charge_exprs = {label: f"IF(label = {label}, charge, NULL)" for label in LABELS}
    quantiles = exact_quantiles(
        charges, charge_exprs, [percent / 100 for percent in QUARTILES]
    )
    quartile_values = zip(*(quantiles[label].values for label in LABELS))
    quartile_exprs = {
        name: number_at(values, "label")
        for name, values in zip(("q1", "median", "q3"), quartile_values)
    }
    fence_offset = f"({IQR_MULTIPLIER}D * (q3 - q1) + {FENCE_TOLERANCE}D)"
    with_quartiles = derive(charges.filter("charge IS NOT NULL"), **quartile_exprs)
    return aggregate(
        derive(
            with_quartiles,
            inside=f"IF(charge BETWEEN q1 - {fence_offset} AND q3 + {fence_offset}, charge, NULL)",
        ),
        ["label"],
        n_values="count(*)",
        **quartile_exprs,
        whisker_low="min(least(inside, q1))",
        whisker_high="max(greatest(inside, q3))",
        n_outliers="count_if(inside IS NULL)",
    )


def contract_churn_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of retained and churned customers for each raw contract value."""
    return aggregate(
        _read_labelled_accounts(spark, data_dir).filter("contract IS NOT NULL"),
        ["contract"],
        n_accounts="count(*)",
        pct_stayed="100 * (count(*) - sum(label)) / count(*)",
        pct_churned="100 * sum(label) / count(*)",
    )


def numeric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the raw numeric columns, using pairwise complete observations."""
    numeric_df = project(
        read_table(spark, data_dir, "accounts"), **_NUMERIC_COLUMN_EXPRS
    )
    pairs = {
        (a, b): f"{a}_with_{b}"
        for a, b in combinations_with_replacement(_NUMERIC_COLUMN_EXPRS, 2)
    }
    agg_exprs = {
        name: f"struct(count({a}, {b}) AS n, {correlation(a, b)} AS r)"
        for (a, b), name in pairs.items()
    }
    matrix_entries = [
        {
            "column_a": f"'{a}'",
            "column_b": f"'{b}'",
            "n_pairs": f"{name}.n",
            "correlation": f"{name}.r",
        }
        for (a, b), name in (
            pairs | {(b, a): name for (a, b), name in pairs.items()}
        ).items()
    ]
    return stack(project(numeric_df, **agg_exprs), [], matrix_entries)


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians of tenure and charges, with counts of missing or invalid values."""
    stats = exact_quantiles(
        read_table(spark, data_dir, "accounts"),
        _AMOUNT_EXPRS | {"every_row": "0"},
        [0.5],
    )
    n_rows = stats["every_row"].count
    rows = [
        (name, stats[name].count, n_rows - stats[name].count, *stats[name].values)
        for name in _AMOUNT_EXPRS
    ]
    return local_table(
        spark,
        rows,
        "column_name string, n_values bigint, n_skipped bigint, median double",
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tenure and charge quartiles per label with a single-pass sketch. Rank error is at most 0.02%."""
    amounts = project(
        _read_labelled_accounts(spark, data_dir), "label", **_AMOUNT_EXPRS
    )
    values = amounts.unpivot(
        "label", list(_AMOUNT_EXPRS), "column_name", "value"
    ).filter("value IS NOT NULL")
    percentiles_sql = ", ".join(double(percent / 100) for percent in QUARTILES)
    estimates = aggregate(
        values,
        ["label", "column_name"],
        n_values="count(*)",
        estimates=f"percentile_approx(value, array({percentiles_sql}), {SKETCH_ACCURACY})",
    )
    quartile_rows = [
        {
            "percent": str(percent),
            "n_values": "n_values",
            "estimate": f"estimates[{index}]",
        }
        for index, percent in enumerate(QUARTILES)
    ]
    return stack(estimates, ["label", "column_name"], quartile_rows)


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each value of each categorical input, and its ``lift`` over the overall rate."""
    inputs = account_inputs(read_table(spark, data_dir, "accounts"))
    unpivoted = unpivot_categories(inputs, ["label"])
    counts = aggregate(
        unpivoted,
        ["input_no", "category"],
        n_accounts="count(*)",
        n_churned="sum(label)",
    )
    rates = counts.selectExpr(
        f"{name_at(CATEGORY_INPUTS, 'input_no')} AS source_column",
        "category",
        "n_accounts",
        "n_churned",
        "n_churned / n_accounts AS churn_rate",
    )
    return rates.withColumn(
        "lift", try_divide("churn_rate", inputs.selectExpr("avg(label)").scalar())
    )


def _read_labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive(read_table(spark, data_dir, "accounts"), label=LABEL)


def _value_counts(accounts: DataFrame, columns: list[str]) -> DataFrame:
    unpivoted = accounts.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (column_no, cell_value)"
    )
    counts = aggregate(
        unpivoted.filter("cell_value IS NOT NULL"),
        ["column_no", "cell_value"],
        n_accounts="count(*)",
    )
    ranked = add_row_numbers(
        counts, ["column_no"], ["n_accounts DESC", "cell_value"], "frequency_rank"
    )
    # Safe to broadcast: one row per requested column, regardless of data size.
    column_totals = aggregate(ranked, ["column_no"], n_cells="sum(n_accounts)")
    return ranked.join(broadcast(column_totals), "column_no").selectExpr(
        f"{name_at(columns, 'column_no')} AS column_name",
        "cell_value",
        "n_accounts",
        "100 * n_accounts / n_cells AS pct",
        "CAST(frequency_rank AS INT) AS frequency_rank",
    )
