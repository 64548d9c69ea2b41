"""SQL expressions for predictions, risk tiers and display values derived from a churn probability."""

from staycast.functions.scalars import flag

# The churn threshold is exclusive; the risk tier thresholds are inclusive lower bounds.
CHURN_THRESHOLD = 0.5
MEDIUM_RISK_THRESHOLD = 0.4
HIGH_RISK_THRESHOLD = 0.7

RISK_TIERS = ("LOW RISK", "MEDIUM RISK", "HIGH RISK")
CLASS_NAMES = ("No Churn", "Churn")

PREDICTS_CHURN = f"(probability > {CHURN_THRESHOLD}D)"
PREDICTION = flag(PREDICTS_CHURN)
RETENTION_SCORE = "(1 - probability)"
IS_HIGH_RISK = f"(probability >= {HIGH_RISK_THRESHOLD}D)"


def risk_tier(probability: str = "probability") -> str:
    low, medium, high = RISK_TIERS
    return (
        f"CASE WHEN {probability} >= {HIGH_RISK_THRESHOLD}D THEN '{high}' "
        f"WHEN {probability} >= {MEDIUM_RISK_THRESHOLD}D THEN '{medium}' "
        f"WHEN {probability} IS NOT NULL THEN '{low}' END"
    )


def format_decimal(value: str, decimals: int) -> str:
    """Format a value with a fixed number of decimal places, preserving nulls."""
    return f"IF({value} IS NULL, NULL, format_string('%.{decimals}f', {value}))"


def format_percent(fraction: str, decimals: int) -> str:
    return f"concat({format_decimal(f'100 * {fraction}', decimals)}, '%')"


def to_display_name(model_name: str) -> str:
    return f"replace({model_name}, '_', ' ')"


def to_stored_name(display_name: str) -> str:
    return f"replace({display_name}, ' ', '_')"
