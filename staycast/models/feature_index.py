"""Fit the preprocessor on an extract with categorical inputs of any cardinality.

One-hot indicators are indexed in a distributed DataFrame. Encoded rows are sparse: ``cells`` maps the indices of the
numeric features and active indicators, in ascending order, to their values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.scalars import name_at, quoted, text
from staycast.models.preprocessor import (
    MAX_INLINE_CATEGORIES,
    Preprocessor,
    unpivot_categories,
)
from staycast.operators.frames import aggregate, derive, project
from staycast.operators.ordered import add_row_numbers
from staycast.runtime import run_concurrently, materialize
from staycast.schema import CATEGORY_INPUTS, NUMERIC_INPUTS
from staycast.sources.tables import read_table, write_csv, write_table


@dataclass(frozen=True)
class Indicators:
    """The ``saved_features`` rows for the categorical inputs, and each input's range of feature indices."""

    table: DataFrame
    blocks: Mapping[str, range]

    @classmethod
    def fit(
        cls,
        inputs: DataFrame,
        names: Sequence[str] = CATEGORY_INPUTS,
        first: int = len(NUMERIC_INPUTS),
    ) -> Self:
        """Index the observed categories starting at ``first``, ordered by input column and then by code point."""
        numbered = add_row_numbers(
            unpivot_categories(inputs, names=names).distinct(),
            [],
            ["input_no", "category"],
            "place",
        )
        table = project(
            derive(numbered, source=name_at(names, "input_no")),
            feature="concat(source, '_', category)",
            feature_no=f"CAST(place + {first - 1} AS INT)",
            source_column="source",
            category="category",
            center="0D",
            spread="1D",
            fill_value="0D",
        )
        return cls.of(materialize(table))

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        bounds = aggregate(
            table,
            ["source_column"],
            start="min(feature_no)",
            stop="max(feature_no) + 1",
        ).collect()
        return cls(
            table,
            {
                name: range(start, stop)
                for name, start, stop in sorted(bounds, key=lambda row: row.start)
            },
        )

    @property
    def count(self) -> int:
        return sum(map(len, self.blocks.values()))

    def locate(self, inputs: DataFrame) -> DataFrame:
        """Add ``indicator_nos``: the feature index of each input's category, omitting unknown categories.

        Low-cardinality inputs use an inline CASE expression; the rest are joined to the indicator table.
        """
        inline_columns = [
            name
            for name, block in self.blocks.items()
            if len(block) <= MAX_INLINE_CATEGORIES
        ]
        inline_rows = self.table.filter(
            self.table.source_column.isin(inline_columns)
        ).collect()
        index_exprs = []
        joined = inputs
        for name in self.blocks:
            if name in inline_columns:
                category_rows = [
                    row for row in inline_rows if row.source_column == name
                ]
                cases = [
                    f"WHEN {text(row.category)} THEN {row.feature_no}"
                    for row in category_rows
                ]
                index_exprs.append(f"CASE {quoted(name)} {' '.join(cases)} END")
            else:
                index_exprs.append(f"_indicator_{len(index_exprs)}")
                lookup = self.table.filter(f"source_column = {text(name)}").select(
                    "category", "feature_no"
                )
                joined = joined.join(lookup.toDF(name, index_exprs[-1]), name, "left")
        # Without ``explode``, the lookups are inlined into ``array_compact``, where they run several times slower.
        input_columns = list(map(quoted, inputs.columns))
        indices_expr = f"CAST(array({', '.join(index_exprs)}) AS array<int>)"
        indexed = joined.selectExpr(
            *input_columns, f"explode(array({indices_expr})) AS indicator_nos"
        )
        return indexed.selectExpr(
            *input_columns, "array_compact(indicator_nos) AS indicator_nos"
        )


@dataclass(frozen=True)
class FeatureIndex:
    """A preprocessor that keeps only the numeric scaler in driver memory."""

    scaler: Preprocessor
    indicators: Indicators

    @classmethod
    def fit(cls, inputs: DataFrame) -> Self:
        fit_tasks = (
            lambda: Preprocessor.fit_scaler(inputs),
            lambda: Indicators.fit(inputs),
        )
        return cls(*run_concurrently(inputs.sparkSession, *fit_tasks))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        directory: str,
        numeric_inputs: Sequence[str] = NUMERIC_INPUTS,
    ) -> Self:
        saved_features = read_table(spark, directory, "saved_features")
        is_numeric = saved_features.source_column.isin(*numeric_inputs)
        return cls(
            Preprocessor.of(saved_features.filter(is_numeric)),
            Indicators.of(saved_features.filter(~is_numeric)),
        )

    @property
    def width(self) -> int:
        return len(self.scaler.features) + self.indicators.count

    def to_frame(self) -> DataFrame:
        return (
            self.scaler.to_frame(self.indicators.table.sparkSession)
            .coalesce(1)
            .union(self.indicators.table)
        )

    def save(self, directory: str) -> DataFrame:
        """Write the ``saved_features`` table and export the ordered feature names to ``feature_names.csv``."""
        saved_features = write_table(self.to_frame(), directory, "saved_features")
        write_csv(
            saved_features.select("feature_no", "feature").orderBy("feature_no"),
            f"{directory}/feature_names.csv",
        )
        return saved_features

    def encode(self, inputs: DataFrame) -> DataFrame:
        """Add the sparse feature map ``cells`` to the rows this index was fitted on."""
        numeric_exprs = [feature.expression for feature in self.scaler.features]
        return derive(
            self.indicators.locate(self.scaler.fill(inputs)),
            cells=sparse_features_expr(numeric_exprs),
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the dense ``features`` array derived from ``cells``. It is only computed when read."""
        return derive(df, features=dense_features_expr(self.width))

    def with_cells(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with sparse ``cells``. An input with no active indicator stores 0 at its first index."""
        index_exprs = [str(index) for index in range(len(self.scaler.features))]
        for block in self.indicators.blocks.values():
            position_expr = (
                f"array_position(slice(features, {block.start + 1}, {len(block)}), 1D)"
            )
            index_exprs.append(
                f"CAST({block.start} + greatest({position_expr} - 1, 0) AS INT)"
            )
        sparse_expr = f"map_from_entries(transform(array({', '.join(index_exprs)}), number -> (number, features[number])))"
        return derive(df, cells=sparse_expr).drop("features")


def sparse_features_expr(numeric_exprs: Sequence[str]) -> str:
    """Build the SQL expression for the sparse ``cells`` map from the numeric features and ``indicator_nos``."""
    keys = f"concat(sequence(0, {len(numeric_exprs) - 1}), indicator_nos)"
    return f"map_from_arrays({keys}, concat(array({', '.join(numeric_exprs)}), array_repeat(1D, size(indicator_nos))))"


def dense_features_expr(width: int) -> str:
    """Build the SQL expression that expands ``cells`` to a dense array, zero-filling the gap after each entry."""
    next_indices = f"array_append(slice(map_keys(cells), 2, size(cells)), {width})"
    padded_entry = "array_prepend(array_repeat(0D, next - cell.key - 1), cell.value)"
    return f"flatten(zip_with(map_entries(cells), {next_indices}, (cell, next) -> {padded_entry}))"
