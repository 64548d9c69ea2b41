"""Column lists and declared schemas of the tables that the jobs read and write."""

ADD_ON_COLUMNS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

ACCOUNT_COLUMNS = {
    "customer_id": "string",
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    **dict.fromkeys(ADD_ON_COLUMNS, "string"),
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "string",
    "churn": "string",
}

# The scoring form uses the account schema without the key and label, and with different types for two fields.
FORM_COLUMNS = {
    **{
        name: dtype
        for name, dtype in ACCOUNT_COLUMNS.items()
        if name not in ("customer_id", "churn")
    },
    "senior_citizen": "string",
    "total_charges": "double",
}

CATEGORY_COLUMNS = tuple(
    name
    for name, dtype in FORM_COLUMNS.items()
    if dtype == ACCOUNT_COLUMNS[name] == "string"
)
CATEGORY_INPUTS = (*CATEGORY_COLUMNS, "tenure_group")
NUMERIC_INPUTS = (
    "senior_citizen",
    "tenure",
    "monthly_charges",
    "total_charges",
    "revenue_per_month",
    "num_services",
)

RUN_METRICS = (
    "cv_accuracy_mean",
    "cv_accuracy_std",
    "cv_f1_mean",
    "cv_f1_std",
    "cv_auc_mean",
    "cv_auc_std",
    "cv_precision_mean",
    "cv_recall_mean",
    "train_accuracy",
    "train_f1",
    "train_auc",
)


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


TABLE_SCHEMAS = {
    "accounts": to_ddl(ACCOUNT_COLUMNS),
    "account_lines": "line_id bigint, file_name string, raw_line string",
    "account_updates": f"update_id bigint, changed_at timestamp_ntz, {to_ddl(ACCOUNT_COLUMNS)}",
    "score_requests": (
        f"request_id bigint, requested_at timestamp_ntz, customer_id string, model_choice string, {to_ddl(FORM_COLUMNS)}"
    ),
    "customer_markets": "customer_id string, experiment string, assigned_at timestamp_ntz",
    "features": "customer_id string, label int, features array<double>",
    "request_scores": "request_id bigint, model_name string, probability double, risk_tier string",
    "fold_scores": "customer_id string, model_name string, fold int, churn_label int, probability double",
    "explanations": (
        "explanation_id bigint, model_name string, customer_id string, base_value double, "
        "terms array<struct<feature: string, feature_value: double, phi: double>>"
    ),
    "training_runs": (
        "run_id string, experiment string, session_id bigint, model_name string, run_status string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, "
        "params array<struct<param: string, param_value: string>>, "
        "tags array<struct<tag: string, tag_value: string>>"
    ),
    "run_metrics": "run_id string, metric string, metric_value double, logged_at timestamp_ntz",
    "model_versions": (
        "experiment string, version_no bigint, run_id string, model_stage string, created_at timestamp_ntz"
    ),
    "saved_features": (
        "feature string, feature_no int, source_column string, category string, "
        "center double, spread double, fill_value double"
    ),
    "saved_models": (
        "model_name string, model_family string, intercept double, "
        "weights array<struct<feature: string, weight: double>>"
    ),
    "saved_trees": (
        "tree_id bigint, model_name string, nodes array<struct<feature: string, threshold: double, "
        "left_child: int, right_child: int, cover: bigint, leaf_value: double>>"
    ),
}
