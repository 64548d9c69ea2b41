"""Parquet tables with exactly-once batch commits that can be read at any time.

Each batch writes one part, then a numbered manifest with the table's schema, merge rule and parts. Writers load only
the previous manifest and readers only the latest, so neither scans the table history. Parts of the same level are
compacted in groups of eight: a row is rewritten once per 8x growth, and a table has at most a few dozen parts.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from staycast.operators.frames import aggregate, derive
from staycast.operators.ordered import first_rows
from staycast.sources import files

PARTS_MERGED = 8

# Compaction level of the initial load, set high enough that small batches do not rewrite it.
_STARTING_LEVEL = 3
_MANIFESTS_PER_FOLDER = 1000


@dataclass(frozen=True)
class MergeRule:
    """Defines how stored rows are merged. Without ``keys``, the table is append-only.

    Rows are deduplicated per key, keeping the first in ``newest_first`` order, or else aggregated with ``totals``.
    The aggregates may reference ``helpers`` columns and must give the same result in one pass or incrementally.
    Reads filter on ``shown_if`` and select the ``shown`` columns.
    """

    keys: Sequence[str] = ()
    newest_first: Sequence[str] = ()
    helpers: Mapping[str, str] = field(default_factory=dict)
    totals: Mapping[str, str] = field(default_factory=dict)
    shown: Sequence[str] = ("*",)
    shown_if: str = "TRUE"

    def merge(self, rows: DataFrame) -> DataFrame:
        if self.newest_first:
            return first_rows(rows, self.keys, self.newest_first)
        return (
            aggregate(derive(rows, **self.helpers), self.keys, **self.totals)
            if self.keys
            else rows
        )


@dataclass(frozen=True)
class BatchTable:
    spark: SparkSession
    root: str

    @classmethod
    def create(
        cls,
        root: str,
        rows: DataFrame,
        rule: MergeRule = MergeRule(),
        filled: bool = False,
    ) -> Self:
        """Open the table at ``root``, or create it with the schema of ``rows`` and, if ``filled``, their data."""
        table = cls(rows.sparkSession, root)
        if not table.exists():
            parts = [table._write_part(rows, _STARTING_LEVEL)] if filled else []
            table._commit(
                0,
                {
                    "schema": rows.schema.jsonValue(),
                    "rule": asdict(rule),
                    "parts": parts,
                },
            )
        return table

    def exists(self) -> bool:
        return files.exists(self.spark, self._manifest_path(0))

    def count_batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        for folder in files.list_names_descending(
            self.spark, f"{self.root}/manifests", "*"
        ):
            for name in files.list_names_descending(
                self.spark, f"{self.root}/manifests/{folder}", "*.json"
            ):
                return int(name.removesuffix(".json"))
        raise FileNotFoundError(f"There is no table at {self.root}.")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Commit the next batch. A replayed batch is not written, but is still evaluated to update streaming state."""
        if files.exists(self.spark, self._manifest_path(batch_id + 1)):
            rows.write.format("noop").mode("append").save()
            return
        manifest, level = self._manifest(batch_id), 0
        retained_parts = manifest["parts"]
        while [part["level"] for part in retained_parts[1 - PARTS_MERGED :]] == [
            level
        ] * (PARTS_MERGED - 1):
            retained_parts, level = retained_parts[: 1 - PARTS_MERGED], level + 1
        if level:
            rows = rows.unionByName(
                self._scan(
                    manifest | {"parts": manifest["parts"][len(retained_parts) :]}
                )
            )
        part = self._write_part(MergeRule(**manifest["rule"]).merge(rows), level)
        self._commit(batch_id + 1, manifest | {"parts": [*retained_parts, part]})

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        manifest = self._manifest(self.count_batches())
        rule = MergeRule(**manifest["rule"])
        rows = self._scan(manifest)
        return (
            (rule.merge(rows) if len(manifest["parts"]) > 1 else rows)
            .filter(rule.shown_if)
            .selectExpr(*rule.shown)
        )

    def stored_before(self, batch_id: int) -> DataFrame:
        """Return the rows committed before ``batch_id``, without merging across parts."""
        return self._scan(self._manifest(batch_id))

    def _scan(self, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not manifest["parts"]:
            return self.spark.range(0).select(
                [
                    lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                ]
            )
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{part['path']}" for part in manifest["parts"]]
        )

    def _write_part(self, rows: DataFrame, level: int) -> dict:
        path = f"parts/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{path}")
        return {"path": path, "level": level}

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version // _MANIFESTS_PER_FOLDER:09d}/{version:012d}.json"

    def _manifest(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))

    def _commit(self, version: int, manifest: dict) -> None:
        files.create_text_atomically(
            self.spark, self._manifest_path(version), json.dumps(manifest)
        )
