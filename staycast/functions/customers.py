"""SQL expressions for the derived columns of accounts and scoring requests."""

from staycast.functions.scalars import (
    double,
    finite,
    flag,
    matches_trimmed,
    string_literals,
)
from staycast.schema import ADD_ON_COLUMNS

# Values indicating that an add-on is disabled because the customer lacks the underlying service.
NO_SERVICE_VALUES = ("No internet service", "No phone service")

# Tenure buckets and their exclusive lower bounds in months.
TENURE_GROUPS = {"0-1yr": 0, "1-2yr": 12, "2-4yr": 24, "4-5yr": 48, "5+yr": 60}

# The scoring form flags a customer as high-value above this monthly charge; training uses the median.
FORM_HIGH_VALUE_CHARGE = 65.0

LABEL = flag(matches_trimmed("churn", "(?i:yes)"))

NUM_SERVICES = (
    "(" + " + ".join(flag(f"{name} = 'Yes'") for name in ADD_ON_COLUMNS) + ")"
)

TENURE_GROUP = (
    "CASE "
    + " ".join(
        f"WHEN tenure > {start} THEN '{name}'"
        for name, start in reversed(TENURE_GROUPS.items())
    )
    + " ELSE 'nan' END"
)

ESTIMATED_TOTAL = finite("monthly_charges * tenure")

REQUEST_DAY = "CAST(requested_at AS DATE)"

# Built from the stored date and hour because ``date_trunc`` depends on the session time zone.
REQUEST_HOUR = (
    f"CAST({REQUEST_DAY} AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(requested_at))"
)


def normalize_no_service(column: str) -> str:
    """Replace exact matches of ``NO_SERVICE_VALUES`` with 'No'."""
    return f"IF({column} IN ({string_literals(NO_SERVICE_VALUES)}), 'No', {column})"


def category_input_expr(name: str) -> str:
    """Derive a categorical input from a raw record, mapping null to the 'nan' category."""
    return (
        TENURE_GROUP
        if name == "tenure_group"
        else f"coalesce({normalize_no_service(name)}, 'nan')"
    )


def revenue_per_month(total_charges: str) -> str:
    """Divide total charges by the number of months billed, including the current month."""
    return f"try_divide({total_charges}, tenure + 1D)"


def high_value(threshold: float | None) -> str:
    return flag(f"{finite('monthly_charges')} > {double(threshold)}")
