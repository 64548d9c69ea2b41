"""Model registry jobs: look up each experiment's Production model and promote new versions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.scalars import equals_ignoring_case, text
from staycast.operators import runs
from staycast.operators.frames import aggregate, derive, project
from staycast.operators.ordered import first_rows
from staycast.plans.tracking import recorded_candidates
from staycast.schema import TABLE_SCHEMAS
from staycast.sources import files
from staycast.sources.tables import (
    read_table,
    read_table_or_empty,
    table_path,
    write_table,
    write_tables,
)
from staycast.sources.versions import VersionedOutput, resolve_job_output

log = logging.getLogger(__name__)

_IN_PRODUCTION = "model_stage = 'Production'"
_SESSION_KEYS = ["experiment", "session_id"]


class NoTrainingResults(LookupError):
    """Raised when there is no training run to register."""


def register_champion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    promotion_id: str | None = None,
) -> DataFrame:
    """Promote the best run of each experiment's latest session to Production, and return the full registry.

    The first call starts from the ``model_versions`` in ``data_dir``, if any, and later calls from the registry in
    ``out_dir``. Every successful call adds versions and an interrupted one adds none. Pass ``promotion_id`` to make
    retries idempotent: an ID that has already been committed returns its original result.

    Writes ``model_versions``; ``stage_changes``, with each new version's stage transitions; ``session_models``,
    with the champion marked; and ``promotions``, with the name and run ID of each experiment's Production model.
    """
    output = resolve_job_output(spark, out_dir, "registry")
    marker = f"_PROMOTION_{(promotion_id or '').encode().hex()}"
    matching_versions = (
        version
        for version in output.newest_first()
        if files.exists(spark, f"{version}/{marker}")
    )
    if not (folder := promotion_id and next(matching_versions, None)):
        candidates = recorded_candidates(spark, data_dir)
        registry = _read_registry(output, data_dir)
        with output.publish() as folder:
            promotions = write_table(
                _assign_version_numbers(runs.champions(candidates), registry),
                folder,
                "promotions",
            )
            if promotions.isEmpty():
                raise NoTrainingResults(
                    f"No finished run in {data_dir} has a validated AUC. Train the models first."
                )
            _write_promotions(registry, promotions, candidates, "BEST", folder)
            files.create_marker(spark, f"{folder}/{marker}")
    registry = read_table(spark, folder, "model_versions", all_columns=True)
    algorithm_expr = "IF(is_new, algorithm, NULL) AS algorithm"
    return registry.selectExpr(
        "experiment", "version_no", "run_id", "model_stage", algorithm_expr, "is_new"
    )


def register_model_override(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = "random_forest",
) -> DataFrame:
    """Promote ``model_name`` (case-insensitive) instead of the champion, and return each experiment's outcome.

    Only the latest session with a finished run is searched. If it does not contain the model, that experiment's
    registry entries are unchanged, and ``session_models`` lists the available models.
    """
    finished_runs = read_table(spark, data_dir, "training_runs").filter(
        runs.IS_FINISHED
    )
    finished_runs = derive(
        finished_runs.drop("params", "tags"),
        matches=equals_ignoring_case("model_name", model_name),
    )
    order_by = ["session_id DESC", "matches DESC", "started_at DESC", "run_id"]
    selected_runs = derive(
        first_rows(finished_runs, ["experiment"], order_by),
        run_id="IF(matches, run_id, NULL)",
        model_name="IF(matches, model_name, NULL)",
    )
    metric_log = read_table_or_empty(spark, data_dir, "run_metrics")
    metrics = runs.current_metrics(
        metric_log, {"auc": "cv_auc_mean", "f1": "cv_f1_mean"}
    )
    output = resolve_job_output(spark, out_dir, "registry")
    registry = _read_registry(output, data_dir)
    with output.publish() as folder:
        promotions = write_table(
            _assign_version_numbers(selected_runs, registry), folder, "promotions"
        )
        _write_promotions(
            registry,
            promotions,
            finished_runs.join(metrics, "run_id", "left"),
            "OVERRIDE",
            folder,
        )
    if n_missing := promotions.filter("outcome = 'not_found'").count():
        models_path = table_path(folder, "session_models")
        log.warning(
            "%s experiments have no model named %r. Their models are in %s.",
            n_missing,
            model_name,
            models_path,
        )
    return promotions


def production_models(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Return each experiment's Production version and whether a finished run has a higher AUC."""
    all_runs = read_table(spark, data_dir, "training_runs")
    aucs = runs.current_metrics(
        read_table(spark, data_dir, "run_metrics"), {"auc": "cv_auc_mean"}
    )
    production = get_production_versions(
        read_table(spark, registry_dir or data_dir, "model_versions")
    )
    best_aucs = aggregate(
        all_runs.filter(runs.IS_FINISHED).join(aucs, "run_id"),
        ["experiment"],
        best_auc="max(auc)",
    )
    enriched = production.join(
        all_runs.select("run_id", "model_name"), "run_id", "left"
    ).join(aucs, "run_id", "left")
    return project(
        enriched.join(best_aucs, "experiment", "left"),
        "experiment",
        "version_no",
        "n_production",
        "run_id",
        "model_name",
        "auc",
        "best_auc",
        is_behind="coalesce(best_auc > auc, FALSE)",
    )


def get_production_versions(registry: DataFrame) -> DataFrame:
    """Return each experiment's latest Production version, its run ID and the number of Production versions."""
    agg_exprs = {
        "version_no": "max(version_no)",
        "n_production": "count(*)",
        "run_id": "max_by(run_id, version_no)",
    }
    return aggregate(registry.filter(_IN_PRODUCTION), ["experiment"], **agg_exprs)


def _read_registry(output: VersionedOutput, data_dir: str) -> DataFrame:
    """Read the current registry. ``algorithm`` is populated only for versions added by these jobs."""
    if latest := output.latest():
        schema = f"{TABLE_SCHEMAS['model_versions']}, algorithm string"
        return output.spark.read.schema(schema).parquet(
            table_path(latest, "model_versions")
        )
    return derive(
        read_table_or_empty(output.spark, data_dir, "model_versions"),
        algorithm="CAST(NULL AS STRING)",
    )


def _assign_version_numbers(chosen: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each experiment's promotion ``outcome``, new version number and count of versions to archive."""
    n_production = f"count_if({_IN_PRODUCTION})"
    version_stats = aggregate(
        registry, ["experiment"], highest="max(version_no)", n_production=n_production
    )
    return project(
        derive(
            chosen.join(version_stats, "experiment", "left"),
            outcome="IF(run_id IS NULL, 'not_found', 'promoted')",
        ),
        "experiment",
        "session_id",
        "outcome",
        "run_id",
        "model_name",
        version_no="IF(outcome = 'promoted', coalesce(highest, 0) + 1, NULL)",
        n_archived="IF(outcome = 'promoted', coalesce(n_production, 0), 0)",
    )


def _write_promotions(
    registry: DataFrame,
    promotions: DataFrame,
    candidates: DataFrame,
    mark: str,
    folder: str,
) -> None:
    """Write the updated registry, its stage transitions and the candidate models."""
    promoted = promotions.filter("outcome = 'promoted'")
    existing_versions = registry.join(
        project(promoted, "experiment", has_successor="TRUE"), "experiment", "left"
    )
    existing_versions = derive(
        existing_versions,
        is_new="FALSE",
        stages=f"IF(has_successor AND {_IN_PRODUCTION}, array(model_stage, 'Archived'), array(model_stage))",
    )
    new_versions = project(
        promoted,
        "experiment",
        "version_no",
        "run_id",
        created_at="convert_timezone('UTC', localtimestamp())",
        algorithm="model_name",
        is_new="TRUE",
        stages="array('None', 'Staging', 'Production')",
    )
    versions = existing_versions.unionByName(new_versions, allowMissingColumns=True)
    transitions = versions.selectExpr(
        "*", "posexplode(slice(stages, 2, 2)) AS (step, to_stage)"
    )
    session_runs = candidates.join(
        project(promotions, *_SESSION_KEYS, chosen="run_id"), _SESSION_KEYS
    )
    write_tables(
        folder,
        model_versions=derive(versions, model_stage="element_at(stages, -1)").drop(
            "stages", "has_successor"
        ),
        stage_changes=project(
            transitions,
            "experiment",
            "version_no",
            step_no="step + 1",
            from_stage="stages[step]",
            to_stage="to_stage",
        ),
        session_models=project(
            session_runs,
            *_SESSION_KEYS,
            "run_id",
            "model_name",
            "auc",
            "f1",
            mark=f"IF(run_id = chosen, {text(mark)}, NULL)",
        ),
    )
