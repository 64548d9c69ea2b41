"""Score batch or streaming DataFrames without a shuffle.

A linear model is evaluated as a single Catalyst expression over the inputs. Tree ensembles have too many branches
for code generation, so they are broadcast and evaluated one Arrow batch at a time.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from staycast.functions.risk import risk_tier, to_stored_name
from staycast.functions.scalars import double, text, string_literals
from staycast.models.classifiers import Classifier, LinearModel
from staycast.models.preprocessor import MAX_INLINE_CATEGORIES, Preprocessor
from staycast.models.store import SavedModels
from staycast.operators.frames import derive, derive_once, stack
from staycast.operators.vectors import to_arrays, to_matrix
from staycast.runtime import ship_package


def weighted_input_exprs(
    preprocessor: Preprocessor, model: LinearModel
) -> dict[str, str]:
    """Map each input column to a SQL expression for the weighted sum of its features."""
    weights = dict(zip(preprocessor.names, map(double, model.weights)))
    terms = {}
    for source in dict.fromkeys(
        feature.source_column for feature in preprocessor.features
    ):
        features = preprocessor.features_of(source)
        if features[0].is_numeric:
            terms[source] = " + ".join(
                f"{weights[feat.feature]} * {feat.expression}" for feat in features
            )
        elif len(features) > MAX_INLINE_CATEGORIES:
            entries = ", ".join(
                f"{text(feat.category)}, {weights[feat.feature]}" for feat in features
            )
            terms[source] = f"coalesce(map({entries})[{source}], 0D)"
        else:
            branches = " ".join(
                f"WHEN {text(feat.category)} THEN {weights[feat.feature]}"
                for feat in features
            )
            terms[source] = f"CASE {source} {branches} ELSE 0D END"
    return terms


def linear_probability_expr(preprocessor: Preprocessor, model: LinearModel) -> str:
    log_odds = " + ".join(
        [double(model.intercept), *weighted_input_exprs(preprocessor, model).values()]
    )
    return f"1 / (1 + exp(-({log_odds})))"


def add_all_probabilities(
    df: DataFrame, classifiers: Sequence[Classifier], features: str = "features"
) -> DataFrame:
    """Add a ``probabilities`` array column with one element per classifier."""
    ship_package(df.sparkSession)
    models_bc = df.sparkSession.sparkContext.broadcast(list(classifiers))

    @arrow_udf("array<double>")
    def predict_all(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        return to_arrays(
            np.stack(
                [classifier.probability(matrix) for classifier in models_bc.value],
                axis=1,
            )
        )

    return df.withColumn("probabilities", predict_all(F.expr(features)))


def add_selected_probability(
    df: DataFrame,
    classifiers: Sequence[Classifier],
    index_expr: str,
    features: str = "features",
) -> DataFrame:
    """Add ``probability`` from the classifier at ``index_expr``, or null if the index is null."""
    ship_package(df.sparkSession)
    models_bc = df.sparkSession.sparkContext.broadcast(list(classifiers))

    @arrow_udf("double")
    def predict_selected(model_indices: pa.Array, vectors: pa.Array) -> pa.Array:
        indices = model_indices.fill_null(-1).to_numpy()
        result = np.zeros(len(indices))
        for index in np.unique(indices[indices >= 0]):
            mask = indices == index
            result[mask] = models_bc.value[index].probability(
                to_matrix(vectors.filter(mask))
            )
        return pa.array(result, mask=indices < 0)

    return df.withColumn(
        "probability", predict_selected(F.expr(index_expr), F.expr(features))
    )


def score_with_model(df: DataFrame, models: SavedModels, model_name: str) -> DataFrame:
    """Score model inputs with the named model, adding ``probability`` and ``risk_tier``."""
    imputed_df = models.preprocessor.fill(df)
    model = models.classifiers[model_name]
    if isinstance(model, LinearModel):
        scored_df = derive_once(
            imputed_df,
            "probability",
            linear_probability_expr(models.preprocessor, model),
        )
    else:
        scored_df = add_selected_probability(
            imputed_df, [model], "0", models.preprocessor.vector
        )
    return derive(scored_df, risk_tier=risk_tier())


def score_with_all_models(
    df: DataFrame, models: SavedModels, keep: Sequence[str]
) -> DataFrame:
    """Return one row per record and model: the ``keep`` columns, ``model_name``, ``probability`` and ``risk_tier``."""
    imputed_df = models.preprocessor.fill(df)
    score_exprs, tree_models = _split_by_model_type(models)
    if tree_models:
        imputed_df = add_all_probabilities(
            imputed_df, tree_models.values(), models.preprocessor.vector
        )
        score_exprs |= {
            name: f"probabilities[{i}]" for i, name in enumerate(tree_models)
        }
    wide_df = imputed_df.selectExpr(
        *keep, f"array({', '.join(score_exprs.values())}) AS scores"
    )
    model_rows = [
        {"model_name": text(name), "probability": f"scores[{i}]"}
        for i, name in enumerate(score_exprs)
    ]
    return derive(stack(wide_df, keep, model_rows), risk_tier=risk_tier())


def score_with_selected_model(
    df: DataFrame, models: SavedModels, name_expr: str = to_stored_name("model_choice")
) -> DataFrame:
    """Add ``model_name`` and ``probability`` for the model ``name_expr`` selects per row; both are null if unknown."""
    df = derive(
        df,
        model_name=f"IF({name_expr} IN ({string_literals(models.classifiers)}), {name_expr}, NULL)",
    )
    imputed_df = models.preprocessor.fill(df)
    score_exprs, tree_models = _split_by_model_type(models)
    if tree_models:
        index_expr = _case_by_model_name(
            {name: str(i) for i, name in enumerate(tree_models)}
        )
        features = f"IF({index_expr} IS NULL, NULL, {models.preprocessor.vector})"
        imputed_df = add_selected_probability(
            imputed_df, tree_models.values(), index_expr, features
        )
        score_exprs |= dict.fromkeys(tree_models, "probability")
    return derive(imputed_df, probability=_case_by_model_name(score_exprs))


def _split_by_model_type(
    models: SavedModels,
) -> tuple[dict[str, str], dict[str, Classifier]]:
    """Return probability expressions for the linear models, and the tree models unchanged."""
    linear = {
        name: model
        for name, model in models.classifiers.items()
        if isinstance(model, LinearModel)
    }
    nonlinear = {
        name: model for name, model in models.classifiers.items() if name not in linear
    }
    return {
        name: linear_probability_expr(models.preprocessor, model)
        for name, model in linear.items()
    }, nonlinear


def _case_by_model_name(exprs: dict[str, str]) -> str:
    return f"CASE model_name {' '.join(f'WHEN {text(name)} THEN {expr}' for name, expr in exprs.items())} END"
