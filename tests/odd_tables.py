"""Small test tables of edge-case rows. All values, including the corrupted text, are synthetic."""

import math
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staycast.schema import (
    ACCOUNT_COLUMNS,
    ADD_ON_COLUMNS,
    CATEGORY_COLUMNS,
    FORM_COLUMNS,
    RUN_METRICS,
)

SAVED_TABLES = ("saved_features", "saved_models", "saved_trees")
DATA_TABLES = (
    *(
        "accounts",
        "account_lines",
        "account_updates",
        "score_requests",
        "fold_scores",
        "explanations",
    ),
    *("training_runs", "run_metrics", "model_versions", "customer_markets"),
)

# Two hours before daylight saving time starts in the test session's time zone.
START_TIME = datetime(2025, 3, 9)

MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
EDGE_CASE_STRINGS = (
    None,
    "",
    " Yes",
    "YES",
    "nan",
    "it's \\ ${x} `y`",
    "é",
    "é",
    "\U0001f600",
    "～",
    "a\nb",
)
EDGE_CASE_TOTALS = (
    *(
        None,
        "",
        " ",
        "1.5d",
        "1,234.50",
        "$80.00",
        "inf",
        "NaN",
        "1e999",
        "１２",
        "0x10",
        "\x0b5",
        "1e",
        ".",
    ),
    *(" 840 ", "\t1e3\r\n", "12.", ".5", "-7", "+3E-2"),
)
MODEL_NAMES = (
    "Logistic_Regression",
    "Random_Forest",
    "Boosted_Depthwise",
    "Boosted_Leafwise",
)

_TYPICAL_VALUES = {
    **dict.fromkeys(CATEGORY_COLUMNS, ("No", "Yes")),
    **dict.fromkeys(ADD_ON_COLUMNS, ("No", "Yes", "No internet service")),
    "gender": ("Female", "Male"),
    "multiple_lines": ("No", "Yes", "No phone service"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    "contract": ("Month-to-month", "One year", "Two year"),
    "payment_method": ("Electronic check", "Mailed check", "Credit card (automatic)"),
}
_EDGE_CASE_VALUES = {
    **dict.fromkeys(("gender", "tech_support", "contract"), EDGE_CASE_STRINGS),
    "payment_method": ("No internet service", "a long note " * 50),
    "senior_citizen": (None, 2),
    "tenure": (None, -1, -3, 0, 12, 13, 24, 48, 60, 61, 72, 73),
    "monthly_charges": (*MISSING_VALUES, 0.0, -20.0, 18.0, 65.0, 120.0, 900.0),
    "total_charges": EDGE_CASE_TOTALS,
    "churn": (None, " YES ", "\tyes\n", "y", "maybe", "yes "),
}


def account(
    customer_id: str, draw: random.Random | None = None, odd_share: float = 0.0, **cells
) -> dict:
    """Build a realistic account row, inject edge-case values at rate `odd_share`, then apply the `cells` overrides."""
    draw = draw or random.Random(0)
    row = {name: draw.choice(values) for name, values in _TYPICAL_VALUES.items()}
    tenure = draw.randint(1, 72)
    charge = round(draw.uniform(18, 120), 2)
    row |= {
        "senior_citizen": draw.randint(0, 1),
        "tenure": tenure,
        "monthly_charges": charge,
    }
    row |= {
        "total_charges": f"{tenure * charge:.2f}",
        "churn": "Yes" if draw.random() * 55 > tenure else "No",
    }
    row |= {
        name: draw.choice(values)
        for name, values in _EDGE_CASE_VALUES.items()
        if draw.random() < odd_share
    }
    return row | {"customer_id": customer_id} | cells


def make_request(
    request_id: int,
    customer_id: str | None,
    minute: int,
    draw=None,
    odd_share: float = 0.0,
    **cells,
) -> dict:
    form = {
        name: value
        for name, value in account("", draw, odd_share).items()
        if name in FORM_COLUMNS
    }
    form |= {
        "senior_citizen": "No",
        "total_charges": None,
        "model_choice": "Logistic Regression",
    }
    keys = {
        "request_id": request_id,
        "customer_id": customer_id,
        "requested_at": START_TIME + timedelta(minutes=minute),
    }
    return form | keys | cells


def make_run(
    run_id: str,
    experiment: str,
    session_id: int,
    model_name: str,
    minute: int = 0,
    **cells,
) -> dict:
    row = {
        "run_id": run_id,
        "experiment": experiment,
        "session_id": session_id,
        "model_name": model_name,
    }
    return (
        row
        | {
            "run_status": "FINISHED",
            "started_at": START_TIME + timedelta(minutes=minute),
        }
        | cells
    )


def metric(
    run_id: str, value: float | None, name: str = "cv_auc_mean", minute: int = 0
) -> dict:
    return {
        "run_id": run_id,
        "metric": name,
        "metric_value": value,
        "logged_at": START_TIME + timedelta(minutes=minute),
    }


def make_model_version(
    experiment: str, version_no: int, run_id: str | None, stage: str
) -> dict:
    row = {"experiment": experiment, "version_no": version_no, "run_id": run_id}
    return row | {"model_stage": stage, "created_at": START_TIME}


def make_market_assignment(customer_id: str, experiment: str | None) -> dict:
    return {
        "customer_id": customer_id,
        "experiment": experiment,
        "assigned_at": START_TIME,
    }


def csv_line(row: dict, quote_all: bool = False) -> str:
    fields = ["" if row[name] is None else str(row[name]) for name in ACCOUNT_COLUMNS]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if quote_all or "," in field else field
        for field in fields
    )


def make_numbered_lines(lines: list[str | None], first: int = 1) -> list[dict]:
    return [
        {"line_id": n, "file_name": f"upload {n % 2}.csv", "raw_line": line}
        for n, line in enumerate(lines, first)
    ]


def generate_tables() -> dict[str, list[dict]]:
    draw = random.Random(7)
    # A third of the accounts share identical feature values.
    accounts = [account(f"c{i}", draw, 0.25) for i in range(200)]
    accounts += [
        account(f"twin{i}", churn="Yes" if i < 25 else "No") for i in range(100)
    ]
    accounts += [account(customer_id, draw) for customer_id in ("", " c1", "C1")]
    runs = _generate_runs(draw)
    return {
        "accounts": accounts,
        "account_lines": _generate_lines(draw, accounts),
        "account_updates": _generate_updates(draw),
        "score_requests": _generate_requests(draw),
        "fold_scores": _generate_fold_scores(draw),
        "explanations": _generate_explanations(draw),
        "training_runs": runs,
        "run_metrics": _generate_run_metrics(draw, runs),
        "model_versions": _generate_registry(draw, runs),
        "customer_markets": _generate_market_assignments(draw, accounts),
    }


def write_table_folders(data_dir: Path, sample_dir: str, **tables: list[dict]) -> str:
    """Write each table as a Parquet directory, using the schemas of the sample data."""
    for name in (*DATA_TABLES, *SAVED_TABLES):
        (data_dir / f"{name}.parquet").mkdir()
        if name in SAVED_TABLES and name not in tables:
            shutil.copyfile(
                f"{sample_dir}/{name}.parquet",
                data_dir / f"{name}.parquet" / "0.parquet",
            )
        else:
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), pq.read_schema(f"{sample_dir}/{name}.parquet")
            )
            pq.write_table(arrow_table, data_dir / f"{name}.parquet" / "0.parquet")
    return str(data_dir)


def append_table_file(data_dir: str, name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    arrow_table = pa.Table.from_pylist(rows, pq.read_schema(table_dir / "0.parquet"))
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.glob('*.parquet')))}.parquet"
    )


def _with_skewed_duplicates(draw: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with some duplicated and one repeated to make up about a third of the result."""
    rows = rows + draw.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return draw.sample(rows, len(rows))


def _generate_lines(draw: random.Random, accounts: list[dict]) -> list[dict]:
    valid_line = csv_line(account("plain"))
    lines = [csv_line(row, quote_all=draw.random() < 0.3) for row in accounts[:120]]
    lines += [
        None,
        "",
        " \t",
        ",".join(ACCOUNT_COLUMNS),
        "," * 20,
        valid_line,
        valid_line,
        valid_line + ",",
        valid_line[:40],
        valid_line + '"',
    ]
    lines += [
        '"' + valid_line,
        valid_line.replace(",", ";"),
        valid_line.replace("plain", 'a"b'),
        valid_line.replace("plain", '"a"b'),
    ]
    lines += [
        valid_line.replace("plain", value)
        for value in ('""', '"a,""b"""', '"customer_id"', ' "a"', '""""', "a\\")
    ]
    lines += [
        csv_line(account("n", tenure=value))
        for value in (" +7\t", "1.0", "2147483647", "2147483648", " ", "x")
    ]
    lines += [
        csv_line(account("m", monthly_charges=value)) for value in EDGE_CASE_TOTALS
    ]
    return make_numbered_lines(lines)


def _generate_updates(draw: random.Random) -> list[dict]:
    updates = [
        account(f"c{draw.choice((1, draw.randrange(150, 260)))}", draw, 0.25)
        for _ in range(150)
    ]
    for i, update in enumerate(updates):
        update |= {
            "update_id": i - 5,
            "changed_at": START_TIME + timedelta(minutes=30 * draw.randrange(8)),
        }
    return _with_skewed_duplicates(draw, updates)


def _generate_requests(draw: random.Random) -> list[dict]:
    model_choices = (
        *[name.replace("_", " ") for name in MODEL_NAMES],
        "Random_Forest",
        "random forest",
        "Other",
        None,
    )
    requests = [
        make_request(
            request_id,
            draw.choice(("hot", "hot", None, "", *[f"c{draw.randrange(30)}"] * 3)),
            draw.choice((0, 24 * 60)) + 30 * draw.randrange(-2, 9),
            draw,
            0.1,
            model_choice=draw.choice(model_choices),
            senior_citizen=draw.choice(("No", "No", "No", "Yes", "Yes", "yes", None)),
            total_charges=draw.choice(
                (
                    *MISSING_VALUES,
                    0.0,
                    9000.0,
                    9000.5,
                    -1.0,
                    *[draw.uniform(0, 5000)] * 8,
                )
            ),
        )
        for request_id in range(400)
    ]
    requests.append(
        make_request(400, "alone", 10 * 24 * 60, tenure=None, monthly_charges=None)
    )
    return _with_skewed_duplicates(draw, requests)


def _generate_fold_scores(draw: random.Random) -> list[dict]:
    def make_score(
        model: str, customer_index: int, label: int | None, probability: float | None
    ) -> dict:
        keys = {
            "customer_id": f"c{customer_index}",
            "model_name": model,
            "fold": customer_index % 5,
        }
        return keys | {"churn_label": label, "probability": probability}

    boundary_values = (0.0, -0.0, 0.4, 0.5, 0.7, 1.0)
    scores = [
        make_score(
            model,
            n,
            draw.choice((0, 0, 0, 1, 1, None, 2)),
            draw.choice((*MISSING_VALUES, *boundary_values, *[draw.random()] * 12)),
        )
        for model in ("a", "A", "a/b=c")
        for n in range(230)
    ]
    scores += [make_score("one label", n, 0, draw.random() / 3) for n in range(8)]
    scores += [make_score("all equal", n, n % 2, 0.5) for n in range(7)]
    return [*scores, make_score("unusable", 0, None, 0.5)]


def _generate_explanations(draw: random.Random) -> list[dict]:
    features = [
        "tenure",
        "contract",
        "contract_One year",
        "contract_Two year",
        "gender_Male",
        "gender_Female",
        "",
    ]
    features += [f"extra {i}" for i in range(20)]

    def make_term(feature: str) -> dict:
        phi = draw.choice((*MISSING_VALUES, 0.0, 0.25, -0.25, *[draw.gauss(0, 1)] * 20))
        return {
            "feature": feature,
            "feature_value": draw.choice((*MISSING_VALUES, 0.0, 1.0)),
            "phi": phi,
        }

    model_terms = [
        ("m", [make_term(name) for name in draw.sample(features, size % 28)])
        for size in range(90)
    ]
    model_terms += [
        ("m", None),
        ("no terms", []),
        ("zeros", [make_term(name) | {"phi": 0.0} for name in features]),
    ]
    model_terms += [
        ("sizes", [make_term(name) | {"phi": 0.5} for name in features[:size]])
        for size in (14, 15, 16)
    ]
    return [
        {
            "explanation_id": n,
            "model_name": model,
            "customer_id": f"c{n}",
            "base_value": -1.5,
            "terms": terms,
        }
        for n, (model, terms) in enumerate(model_terms)
    ]


def _generate_runs(draw: random.Random) -> list[dict]:
    params = [
        {"param": name, "param_value": value}
        for name, value in {"b": None, "a b": "1", "a": ""}.items()
    ]
    tags = [
        {"tag": "Dataset", "tag_value": "other"},
        {"tag": "dataset", "tag_value": "extract"},
    ]
    return [
        make_run(
            f"run-{session_id}-{run_index}",
            "hot" if session_id % 3 == 0 else f"market {session_id % 14}",
            session_id,
            draw.choice((*MODEL_NAMES, "RANDOM_FOREST", "Random Forest")),
            minute=draw.choice((100, 130)),
            run_status=draw.choice(
                ("FINISHED", "FINISHED", "FINISHED", "FAILED", "finished")
            ),
            ended_at=draw.choice(
                (None, START_TIME + timedelta(minutes=200, microseconds=1))
            ),
            params=draw.choice((None, [], params)),
            tags=draw.choice((None, [], tags[:1], tags)),
        )
        for session_id in range(36)
        for run_index in range(draw.randint(1, 5))
    ]


def _generate_run_metrics(draw: random.Random, runs: list[dict]) -> list[dict]:
    metrics = [
        metric(
            run_id,
            draw.choice((*MISSING_VALUES, *[0.8125] * 4, *[draw.random()] * 4)),
            name,
            draw.choice((130, 190)),
        )
        for run_id in ("deleted", *[run["run_id"] for run in runs[1:]])
        for name in draw.choices((*RUN_METRICS, "other", *["cv_auc_mean"] * 2), k=14)
    ]
    return _with_skewed_duplicates(draw, [metric("deleted", 0.5), *metrics])


def _generate_market_assignments(
    draw: random.Random, accounts: list[dict]
) -> list[dict]:
    markets = (
        *["hot"] * 9,
        *["market 1"] * 4,
        *["a/é "] * 4,
        None,
        "HOT",
        *[f"market {n}" for n in range(2, 11)],
    )
    return [
        make_market_assignment(customer_id, draw.choice(markets))
        for customer_id in ("hot", *[row["customer_id"] for row in accounts[3:]])
    ]


def _generate_registry(draw: random.Random, runs: list[dict]) -> list[dict]:
    stages = ("Production", "Production", "production", "Staging", "Archived")
    return [
        make_model_version(
            experiment,
            version_no,
            draw.choice((None, "deleted", draw.choice(runs)["run_id"])),
            draw.choice(stages),
        )
        for experiment in ("hot", "retired", *[f"market {i}" for i in range(9)])
        for version_no in draw.sample(range(1, 12), 3)
    ]
