"""Derive the current state of erasure requests from their change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from scrubline.operators.lookup import Lookup

VERIFIED = "verified"

# Statuses in which a request's criteria no longer apply.
REVOKED_STATUSES = ("withdrawn", "rejected")


def get_latest_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest change for each request, breaking ties by greatest ``change_id``.

    The result has ``request_id``, ``changed_at``, ``change_id``, ``request_status``, any extra
    ``columns`` of that change, and ``opened_at``, the time of the request's first change.
    """
    column_list = ", ".join(["changed_at", "change_id", "request_status", *columns])
    latest = expr(
        f"max_by(struct({column_list}), struct(changed_at, change_id)) AS latest"
    )
    per_request = changes.groupBy("request_id").agg(
        latest, F.min("changed_at").alias("opened_at")
    )
    return per_request.select("request_id", "latest.*", "opened_at")


def get_verified_requests(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest change for each request that is currently verified."""
    return get_latest_changes(changes, *columns).filter(
        col("request_status") == VERIFIED
    )


def with_revoked(criteria: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the boolean column ``revoked``, which is false for criteria without a known request."""
    revoked = get_latest_changes(changes).filter(
        col("request_status").isin(*REVOKED_STATUSES)
    )
    return Lookup(revoked.select("request_id"), ["request_id"]).annotate(
        criteria, "revoked"
    )
