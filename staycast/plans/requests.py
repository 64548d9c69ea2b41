"""Feature derivation, validation and batch scoring for stored scoring requests.

A request may have been delivered more than once. Each job projects its result columns
before deduplicating, which keeps the shuffled rows narrow.
"""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.customers import (
    FORM_HIGH_VALUE_CHARGE,
    REQUEST_DAY,
    high_value,
    normalize_no_service,
    revenue_per_month,
)
from staycast.functions.risk import RETENTION_SCORE, format_percent, risk_tier
from staycast.functions.scalars import finite, name_at
from staycast.models.preprocessor import Preprocessor, unpivot_categories
from staycast.models.scoring import score_with_model, score_with_selected_model
from staycast.models.store import DEFAULT_MODEL, SavedModels
from staycast.operators.frames import aggregate, derive, project, deduplicate_rows
from staycast.operators.inputs import account_inputs, request_inputs
from staycast.runtime import cached, spread
from staycast.schema import CATEGORY_COLUMNS, CATEGORY_INPUTS
from staycast.sources.tables import read_table, write_tables
from staycast.sources.versions import resolve_job_output

# Inclusive (min, max) range that the scoring form accepts for each numeric field.
FORM_RANGES = {
    "tenure": (0, 72),
    "monthly_charges": (18, 120),
    "total_charges": (0, 9000),
}
OPTIONAL_FIELDS = ("total_charges",)

# Distinct customer counts use HyperLogLog sketches with 2 ** 14 registers (0.8% standard error).
_SKETCH_BITS = 14


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scoring form's derived features for each request, without imputing saved fill values."""
    features = project(
        request_inputs(read_table(spark, data_dir, "score_requests")),
        "request_id",
        senior_citizen="CAST(senior_citizen AS INT)",
        total_charges="total_charges",
        revenue_per_month=revenue_per_month("total_charges"),
        tenure_group="tenure_group",
        high_value=high_value(FORM_HIGH_VALUE_CHARGE),
        num_services="CAST(num_services AS INT)",
    )
    return deduplicate_rows(features)


def validate_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return all scoring form validation errors, and write valid and invalid requests to separate tables.

    Valid requests are written as ``score_requests``, so the output folder can be scored directly.
    """
    error_exprs = _form_validation_exprs(
        Preprocessor.load(spark, models_dir or data_dir)
    )
    requests = read_table(spark, data_dir, "score_requests")
    is_valid = (
        f"forall(array({', '.join(error_exprs.values())}), problem -> problem IS NULL)"
    )
    output = resolve_job_output(spark, out_dir, "validated-requests")
    with cached(
        derive(requests, passes=is_valid)
    ) as validated, output.publish() as folder:
        valid, invalid = (
            validated.filter(condition).drop("passes")
            for condition in ("passes", "NOT passes")
        )
        invalid = write_tables(folder, score_requests=valid, failing_requests=invalid)[
            "failing_requests"
        ]
    errors = project(invalid, "request_id", **error_exprs).unpivot(
        "request_id", None, "column_name", "problem"
    )
    return errors.filter("problem IS NOT NULL").distinct()


def unseen_categories(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """List unseen categories in accounts and requests, which the saved preprocessor silently encodes as all zeros."""
    preprocessor = Preprocessor.load(spark, models_dir or data_dir)
    unseen_exprs = {
        name: f"IF({preprocessor.knows(name, name)}, NULL, {name})"
        for name in CATEGORY_INPUTS
    }

    def find_unseen(inputs: DataFrame, *id_columns: str) -> DataFrame:
        return unpivot_categories(
            project(inputs, *id_columns, **unseen_exprs), id_columns
        ).filter("category IS NOT NULL")

    in_accounts = find_unseen(account_inputs(read_table(spark, data_dir, "accounts")))
    in_requests = find_unseen(
        request_inputs(read_table(spark, data_dir, "score_requests")), "request_id"
    ).distinct()
    unseen_values = in_requests.unionByName(in_accounts, allowMissingColumns=True)
    return aggregate(
        derive(unseen_values, source_column=name_at(CATEGORY_INPUTS, "input_no")),
        ["source_column", "category"],
        n_accounts="count_if(request_id IS NULL)",
        n_requests="count(request_id)",
    )


def score_requests_batch(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Score each stored request with its selected model, formatted as in the form. Unknown models yield nulls."""
    saved_models = SavedModels.load(spark, models_dir or data_dir)
    scored = score_with_selected_model(
        request_inputs(spread(read_table(spark, data_dir, "score_requests"))),
        saved_models,
    )
    return derive(
        deduplicate_rows(scored.select("request_id", "model_name", "probability")),
        risk_tier=risk_tier(),
        retention_score=RETENTION_SCORE,
        probability_text=format_percent("probability", 1),
        retention_text=format_percent(RETENTION_SCORE, 1),
    )


def approx_customers_by_tier(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Return the request count and approximate distinct customer count per day and risk tier."""
    saved_models = SavedModels.load(spark, models_dir or data_dir, [model_name])
    scored = project(
        score_with_model(
            request_inputs(read_table(spark, data_dir, "score_requests")),
            saved_models,
            model_name,
        ),
        "request_id",
        "probability",
        request_day=REQUEST_DAY,
        customer="IF(customer_id IS NULL, NULL, xxhash64(customer_id))",
    )
    return aggregate(
        derive(deduplicate_rows(scored), risk_tier=risk_tier()),
        ["request_day", "risk_tier"],
        n_requests="count(*)",
        n_customers_estimate=f"hll_sketch_estimate(hll_sketch_agg(customer, {_SKETCH_BITS}))",
    )


def _form_validation_exprs(preprocessor: Preprocessor) -> dict[str, str]:
    """Build a SQL expression per form field that evaluates to an error code, or null if the value is valid."""
    predicates = {
        name: preprocessor.knows(name, normalize_no_service(name))
        for name in CATEGORY_COLUMNS
    }
    predicates["senior_citizen"] = "senior_citizen IN ('No', 'Yes')"
    error_exprs = {
        name: f"CASE WHEN {name} IS NULL THEN 'missing' WHEN NOT {is_allowed} THEN 'unknown_value' END"
        for name, is_allowed in predicates.items()
    }
    for name, (min_value, max_value) in FORM_RANGES.items():
        value = finite(f"CAST({name} AS DOUBLE)")
        error_exprs[name] = (
            f"CASE WHEN {value} NOT BETWEEN {min_value} AND {max_value} THEN 'out_of_range' "
            f"WHEN {value} IS NULL AND {name not in OPTIONAL_FIELDS} THEN 'missing' END"
        )
    return error_exprs
