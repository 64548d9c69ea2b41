"""Standard scaling and one-hot encoding, fitted with aggregations and applied as SQL expressions."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession

from staycast.functions.scalars import double, quoted, text, string_literals
from staycast.operators.frames import derive
from staycast.operators.inputs import impute_total_charges
from staycast.operators.quantiles import exact_medians
from staycast.schema import CATEGORY_INPUTS, NUMERIC_INPUTS, TABLE_SCHEMAS
from staycast.sources.tables import collect_bounded, local_table, read_table

# Models are held in memory and sent to every task, so limit the number of weights or tree nodes on load.
MAX_MODEL_PARAMETERS = 5_000_000

# Maximum number of categories per input column to inline in generated code.
MAX_INLINE_CATEGORIES = 64


@dataclass(frozen=True)
class Feature:
    """A fitted feature, stored as one row of a saved preprocessor."""

    feature: str
    feature_no: int
    source_column: str
    category: str = ""
    center: float = 0.0
    spread: float = 1.0
    fill_value: float = 0.0

    @property
    def is_numeric(self) -> bool:
        return self.source_column in NUMERIC_INPUTS

    @property
    def expression(self) -> str:
        """SQL expression for the feature value. Requires ``total_charges`` to be imputed."""
        if not self.is_numeric:
            return f"CAST({self.source_column} = {text(self.category)} AS DOUBLE)"
        return self.scaled

    @property
    def scaled(self) -> str:
        imputed_expr = (
            f"coalesce({quoted(self.source_column)}, {double(self.fill_value)})"
        )
        return f"(({imputed_expr} - {double(self.center)}) / {double(self.spread)})"


@dataclass(frozen=True)
class Preprocessor:
    """In-memory feature definitions for a model, fitted by ``models.feature_index``."""

    features: tuple[Feature, ...]

    @classmethod
    def fit_scaler(cls, inputs_df: DataFrame) -> "Preprocessor":
        """Fit numeric features only, imputing ``total_charges`` with the median and other columns with the mean."""
        median_total = exact_medians(inputs_df, "total_charges")[0] or 0.0
        return cls.standardising(
            impute_total_charges(inputs_df, double(median_total)),
            NUMERIC_INPUTS,
            median_total,
        )

    @classmethod
    def standardising(
        cls, imputed_df: DataFrame, names: Sequence[str], median_total: float
    ) -> "Preprocessor":
        """Fit a scaler on the named columns. ``total_charges`` must already be imputed with ``median_total``."""
        features = []
        for name, summary in zip(
            names,
            imputed_df.selectExpr(*map(scale_summary, map(quoted, names))).first(),
        ):
            center, scale = get_scaling_params(summary)
            fill_value = median_total if name == "total_charges" else center
            features.append(
                Feature(name, len(features), name, "", center, scale, fill_value)
            )
        return cls(tuple(features))

    @classmethod
    def of(cls, features_df: DataFrame) -> "Preprocessor":
        rows = collect_bounded(
            features_df, MAX_MODEL_PARAMETERS, "features in one model"
        )
        return cls(
            tuple(Feature(**row) for row in rows.sort_by("feature_no").to_pylist())
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preprocessor":
        return cls.of(read_table(spark, folder, "saved_features"))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return local_table(
            spark, map(astuple, self.features), TABLE_SCHEMAS["saved_features"]
        )

    @property
    def names(self) -> list[str]:
        return [feature.feature for feature in self.features]

    @property
    def vector(self) -> str:
        """SQL array expression for the feature vector. Requires ``total_charges`` to be imputed."""
        array_exprs = []
        for source, group in groupby(
            self.features, lambda feature: feature.source_column
        ):
            if len(features := list(group)) <= MAX_INLINE_CATEGORIES:
                array_exprs.append(
                    f"array({', '.join(feature.expression for feature in features)})"
                )
            else:
                categories = string_literals(feature.category for feature in features)
                array_exprs.append(
                    f"transform(array({categories}), known -> CAST(known = {source} AS DOUBLE))"
                )
        # The filter lambda adds no elements. It excludes the array from whole-stage code generation, which would
        # produce a single method too large for the JVM to compile and run five times slower.
        return (
            f"concat({', '.join(array_exprs)}, filter(array(tenure), value -> FALSE))"
        )

    def features_of(self, source_column: str) -> list[Feature]:
        return [
            feature
            for feature in self.features
            if feature.source_column == source_column
        ]

    def fill(self, inputs_df: DataFrame) -> DataFrame:
        """Impute ``total_charges`` with the fitted value. Call this before evaluating feature expressions."""
        fill_value = next(
            (feature.fill_value for feature in self.features_of("total_charges")), None
        )
        return impute_total_charges(inputs_df, double(fill_value))

    def encode(self, inputs_df: DataFrame) -> DataFrame:
        """Add the ``features`` array. Categories not seen during fitting are encoded as all zeros."""
        return derive(self.fill(inputs_df), features=self.vector)

    def knows(self, source_column: str, value: str) -> str:
        """Return a SQL predicate that checks whether ``value`` is one of the column's fitted categories."""
        categories = ", ".join(
            text(feature.category) for feature in self.features_of(source_column)
        )
        return f"({value} IN ({categories}))" if categories else "FALSE"


def unpivot_categories(
    df: DataFrame, keep: Sequence[str] = (), names: Sequence[str] = CATEGORY_INPUTS
) -> DataFrame:
    """Unpivot to one row per record and categorical column, with the column index ``input_no`` and its ``category``."""
    return df.selectExpr(
        *keep,
        f"posexplode(array({', '.join(map(quoted, names))})) AS (input_no, category)",
    )


def scale_summary(value: str) -> str:
    """Return the aggregate expression for the summary statistics used by ``get_scaling_params``."""
    return f"struct(min({value}) AS low, max({value}) AS high, avg({value}) AS mean, stddev_pop({value}) AS deviation)"


def get_scaling_params(summary: Row) -> tuple[float, float]:
    """Return the mean and population standard deviation. Constant or all-null columns are scaled to exactly zero."""
    if summary.low == summary.high:
        return summary.low or 0.0, 1.0
    return summary.mean, summary.deviation or 1.0
