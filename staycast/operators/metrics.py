"""Grouped classification metrics. Input scores need a ``label`` of 0 or 1 and a finite ``probability``."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from staycast.functions.risk import CLASS_NAMES, PREDICTS_CHURN
from staycast.functions.scalars import double, ratio_or_zero, text
from staycast.operators.frames import aggregate, derive, over, stack
from staycast.operators.ordered import add_running_totals
from staycast.runtime import materialize

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "auc")

_LABEL_COUNTS = {"churned": "count_if(label = 1)", "stayed": "count_if(label = 0)"}

_CONFUSION_AGGREGATES = {
    "tn": f"sum(IF({PREDICTS_CHURN}, 0, stayed))",
    "fp": f"sum(IF({PREDICTS_CHURN}, stayed, 0))",
    "fn": f"sum(IF({PREDICTS_CHURN}, 0, churned))",
    "tp": f"sum(IF({PREDICTS_CHURN}, churned, 0))",
}

_POS_NEG_PAIR_COUNT = "(CAST(sum(churned) AS DOUBLE) * sum(stayed))"
_AUC = f"try_divide(sum(churned * (stayed_so_far - stayed / 2)), {_POS_NEG_PAIR_COUNT})"


def _class_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def label_counts_by_score(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the customers who ``churned`` and ``stayed`` per group and distinct probability."""
    return aggregate(scores_df, [*keys, "probability"], **_LABEL_COUNTS)


def confusion_counts(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn`` and ``tp`` per group."""
    return aggregate(
        derive(scores_df, churned="label", stayed="1 - label"),
        keys,
        **_CONFUSION_AGGREGATES,
    )


def classifier_metrics(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, ``n_scored``, accuracy, exact AUC and churn precision, recall and F1 per group."""
    ranked_df = add_running_totals(
        label_counts_by_score(scores_df, keys),
        keys,
        ["probability"],
        {"stayed_so_far": "stayed"},
    )
    counts_df = derive(
        aggregate(ranked_df, keys, **_CONFUSION_AGGREGATES, auc=_AUC),
        n_scored="tn + fp + fn + tp",
    )
    return derive(
        counts_df,
        accuracy="(tn + tp) / n_scored",
        **_class_metric_exprs("tp", "fp", "fn"),
    )


def binned_auc(
    scores_df: DataFrame,
    keys: Sequence[str],
    tolerance: float,
    bins_per_log_odds: int = 256,
) -> DataFrame:
    """Compute ``n_scored`` and approximate ``auc`` to within ``tolerance`` using a log-odds histogram.

    The log-odds of a double lie between -745 and 37, which bounds the bin count per group. Error comes only from
    pairs within a bin that has unequal scores. If the error bound exceeds the tolerance, a second scan ranks dense
    bins exactly: those with more than that fraction of each label. The other bins' total error is within tolerance.
    """
    odds = "least(greatest(probability, 4.9E-324D), 1D) / greatest(1 - greatest(probability, 0D), 1E-16D)"
    binned_df = derive(scores_df, bin=f"floor({bins_per_log_odds} * ln({odds}))")
    bins_df = aggregate(
        binned_df,
        [*keys, "bin"],
        **_LABEL_COUNTS,
        low="min(probability)",
        high="max(probability)",
    )
    is_dense = " AND ".join(
        f"{name} > {double(tolerance)} * sum({name}) {over(keys)}"
        for name in _LABEL_COUNTS
    )
    bins_df = materialize(
        derive(
            bins_df,
            stayed_so_far=f"sum(stayed) {over(keys, ['bin'])}",
            is_crowded=is_dense,
        )
    )
    error_bound = ratio_or_zero(
        "sum(IF(low < high, churned / 2 * stayed, 0))", _POS_NEG_PAIR_COUNT
    )
    estimates_df = aggregate(
        bins_df, keys, n_scored="sum(churned + stayed)", auc=_AUC, doubt=error_bound
    )
    if not estimates_df.filter(f"doubt > {double(tolerance)}").isEmpty():
        coarsened_df = derive(
            binned_df.join(bins_df, [*keys, "bin"]),
            probability="IF(is_crowded, probability, low)",
        )
        estimates_df = classifier_metrics(coarsened_df, keys)
    return estimates_df.selectExpr(*keys, "n_scored", "auc")


def threshold_curve(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points per distinct probability, with label counts and group totals."""
    points_df = add_running_totals(
        label_counts_by_score(scores_df, keys),
        keys,
        ["probability DESC"],
        {"tp": "churned", "fp": "stayed"},
    )
    totals_df = aggregate(
        scores_df,
        keys,
        **{f"all_{name}": count for name, count in _LABEL_COUNTS.items()},
    )
    # Materialize the totals so Spark knows their size and plans a broadcast join without shuffling the points.
    return derive(
        points_df.withColumnRenamed("probability", "threshold").join(
            materialize(totals_df), list(keys)
        ),
        recall="try_divide(tp, all_churned)",
        false_positive_rate="try_divide(fp, all_stayed)",
        precision="tp / (tp + fp)",
    )


def summarise_folds(fold_metrics_df: DataFrame, key: str = "model_name") -> DataFrame:
    """Compute unweighted means and population standard deviations of the fold metrics per model."""
    agg_exprs = {"n_folds": "CAST(count(*) AS INT)"}
    for name in ("accuracy", "f1", "auc"):
        agg_exprs |= {
            f"cv_{name}_mean": f"avg({name})",
            f"cv_{name}_std": f"stddev_pop({name})",
        }
    agg_exprs |= {f"cv_{name}_mean": f"avg({name})" for name in ("precision", "recall")}
    return aggregate(fold_metrics_df, [key], **agg_exprs)


def confusion_matrix_rows(counts_df: DataFrame) -> DataFrame:
    """Unpivot each model's confusion counts to one row per actual and predicted class."""
    cells = [
        {"actual": text(actual), "predicted": text(predicted), "n_customers": count}
        for (actual, predicted), count in zip(
            product(CLASS_NAMES, repeat=2), CONFUSION_COLUMNS
        )
    ]
    return stack(counts_df, ["model_name"], cells)


def _report_metric_exprs() -> dict[str, tuple[str, str, str, str]]:
    """Build precision, recall, F1 and support expressions for each report line from the confusion counts."""
    stayed = _class_metric_exprs("tn", "fn", "fp").values()
    churned = _class_metric_exprs("tp", "fp", "fn").values()
    total = "(tn + fp + fn + tp)"
    null_expr = "CAST(NULL AS DOUBLE)"
    return {
        CLASS_NAMES[0]: (*stayed, "tn + fp"),
        CLASS_NAMES[1]: (*churned, "fn + tp"),
        "accuracy": (null_expr, null_expr, f"(tn + tp) / {total}", total),
        "macro avg": (*[f"({a} + {b}) / 2" for a, b in zip(stayed, churned)], total),
        "weighted avg": (
            *[
                f"({a} * (tn + fp) + {b} * (fn + tp)) / {total}"
                for a, b in zip(stayed, churned)
            ],
            total,
        ),
    }


def classification_report_rows(counts_df: DataFrame) -> DataFrame:
    """Return the five classification report rows for each model."""
    columns = ("report_line", "precision", "recall", "f1", "support")
    row_exprs = [
        dict(zip(columns, (text(name), *exprs)))
        for name, exprs in _report_metric_exprs().items()
    ]
    return stack(counts_df, ["model_name"], row_exprs)


def write_text_reports(counts_df: DataFrame, path: str) -> None:
    """Write each model's classification report as aligned text with two decimal places."""
    lines = [
        text(f"{'':12} {'precision':>10}{'recall':>10}{'f1-score':>10}{'support':>10}")
    ]
    for name, (*metrics, support) in _report_metric_exprs().items():
        if name in (CLASS_NAMES[0], "accuracy"):
            lines.append("''")
        cells = ", ".join(
            f"IF({metric} IS NULL, '', format_string('%.2f', {metric}))"
            for metric in metrics
        )
        lines.append(
            f"format_string('%12s %10s%10s%10s%10d', '{name}', {cells}, {support})"
        )
    reports_df = counts_df.selectExpr(
        "model_name", f"concat_ws(chr(10), {', '.join(lines)}) AS report"
    )
    reports_df.write.partitionBy("model_name").text(path)
