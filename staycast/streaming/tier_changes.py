"""Track each customer's risk tier changes from requests that may arrive out of order."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from staycast.operators.frames import aggregate, derive, stack
from staycast.operators.ordered import first_rows, add_lag_columns
from staycast.runtime import run_concurrently, materialize, temporary_tables
from staycast.sources.batch_tables import BatchTable, MergeRule

# Number of salt buckets for the history join, so that a high-volume customer is spread across tasks.
HISTORY_BUCKETS = 32

_NEWEST_FIRST = ("requested_at DESC", "request_id DESC")
_LAG_COLUMNS = {
    "previous_at": "requested_at",
    "previous_request_id": "request_id",
    "previous_tier": "risk_tier",
}
_CHANGES_MERGE_RULE = MergeRule(
    keys=["request_id"],
    newest_first=["batch_id DESC"],
    shown=[
        "request_id",
        "customer_id",
        "previous_request_id",
        "previous_tier",
        "risk_tier",
    ],
    shown_if="risk_tier != previous_tier",
)


@dataclass(frozen=True)
class TierLedger:
    """The ``tier_changes`` table and its two state tables: each customer's latest request and the full ``history``.

    In-order requests need only the latest request. History is read only for late requests, from their event time on.
    Each history row includes its predecessor, so the first request after the cutoff also gives the last one before it.
    """

    changes: BatchTable
    last_requests: BatchTable
    history: BatchTable

    @classmethod
    def create(cls, root: str, requests: DataFrame) -> Self:
        """Create the tables for requests with ``customer_id``, ``requested_at``, ``request_id`` and ``risk_tier``."""
        history_df = derive(requests, **_LAG_COLUMNS, batch_id="0L")
        return cls(
            BatchTable.create(f"{root}/tier_changes", history_df, _CHANGES_MERGE_RULE),
            BatchTable.create(
                f"{root}/last_requests",
                requests,
                MergeRule(["customer_id"], _NEWEST_FIRST),
            ),
            BatchTable.create(f"{root}/history", history_df),
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store new requests with their predecessors, and update existing requests that now directly follow one."""
        spark = self.changes.spark
        with temporary_tables(spark):
            new_df = materialize(batch_df, read_with=spark)
            existing_df = derive(self.requests_around(new_df, batch_id), is_new="FALSE")
            combined_df = derive(new_df, is_new="TRUE").unionByName(existing_df)
            order_by = ["requested_at", "request_id"]
            lagged_df = add_lag_columns(
                combined_df,
                ["customer_id"],
                order_by,
                _LAG_COLUMNS | {"follows_new": "is_new"},
            )
            affected_df = materialize(
                derive(
                    lagged_df.filter("is_new OR follows_new"), batch_id=f"{batch_id}L"
                )
            )
            changes_df = affected_df.filter("NOT is_new OR risk_tier != previous_tier")
            run_concurrently(
                spark,
                lambda: self.changes.add(
                    changes_df.drop("is_new", "follows_new"), batch_id
                ),
                lambda: self.history.add(
                    affected_df.drop("is_new", "follows_new"), batch_id
                ),
                lambda: self.last_requests.add(new_df, batch_id),
            )

    def requests_around(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return requests from earlier batches for the customers in ``new_df``.

        Includes at least the predecessor of each customer's earliest new request and every request after it.
        """
        earliest_df = aggregate(
            new_df, ["customer_id"], oldest="min(struct(requested_at, request_id))"
        )
        latest_df = self.last_requests.stored_before(batch_id).join(
            earliest_df, "customer_id"
        )
        latest_df = materialize(first_rows(latest_df, ["customer_id"], _NEWEST_FIRST))
        out_of_order_df = latest_df.filter("oldest < struct(requested_at, request_id)")
        out_of_order_df = out_of_order_df.selectExpr(
            "customer_id", "oldest.requested_at AS since"
        )
        [cutoff] = out_of_order_df.selectExpr("string(min(since))").first()
        if cutoff is None:
            return latest_df.drop("oldest")
        history_df = self.history.stored_before(batch_id).filter(
            f"requested_at >= TIMESTAMP_NTZ '{cutoff}'"
        )
        history_df = derive(
            history_df, slice=f"pmod(hash(request_id), {HISTORY_BUCKETS})"
        )
        out_of_order_df = derive(
            out_of_order_df, slice=f"explode(sequence(0, {HISTORY_BUCKETS - 1}))"
        )
        matched_df = history_df.join(out_of_order_df, ["customer_id", "slice"]).filter(
            "requested_at >= since"
        )
        projections = [
            {name: name for name in _LAG_COLUMNS.values()},
            {name: lag_name for lag_name, name in _LAG_COLUMNS.items()},
        ]
        return (
            stack(matched_df, ["customer_id"], projections)
            .unionByName(latest_df.drop("oldest"))
            .distinct()
        )
