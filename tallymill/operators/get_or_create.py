"""Bulk get-or-create, with the same result as processing the requests sequentially."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import all_of, any_of, require_columns
from tallymill.operators.changes import with_sequential_ids
from tallymill.operators.grouping import first_per_key
from tallymill.operators.joins import lookup
from tallymill.sources.scratch import materialize

UniqueKey = Sequence[str]


@dataclass(frozen=True)
class GetOrCreateResult:
    """``outcomes`` holds each request's ID, outcome and row ID. ``created`` holds the new rows to append."""

    outcomes: DataFrame
    created: DataFrame


def get_or_create(
    target: DataFrame,
    requests: DataFrame,
    *,
    id_column: str,
    request_id: str,
    unique_keys: Sequence[UniqueKey],
    fields: UniqueKey = (),
) -> GetOrCreateResult:
    """Find each request's row in ``target``, or create it exactly once.

    ``unique_keys`` (single or composite) are tried in order, skipping keys for which the request has a null
    value. A match has the outcome ``by_key``. If there is no match, the earliest request creates the row with
    the next available ID (``created``) and later requests reuse it (``reused``). A request with no complete key
    is matched on ``fields`` to the row with the highest ID (``by_fields``), or is otherwise ``rejected``.
    """
    if not unique_keys or any(isinstance(key, str) or not key for key in unique_keys):
        raise ValueError("unique_keys must be a list of lists of column names")
    columns = [name for key in [*unique_keys, fields] for name in key]
    require_columns(target, [id_column, *columns])
    require_columns(requests, [request_id, *columns], absent=[id_column])

    def with_matched_id(
        df: DataFrame, keys: Sequence[UniqueKey], output_column: str
    ) -> DataFrame:
        """Add the target row ID for the first of ``keys`` that matches."""
        df = df.withColumn(output_column, F.lit(None).cast("long"))
        for key in keys:
            ids = target.groupBy(*key).agg(F.max(id_column).alias("_id"))
            joined = lookup(df, ids, key, salt_by=request_id)
            df = joined.withColumn(
                output_column, F.coalesce(output_column, "_id")
            ).drop("_id")
        return df

    has_complete_key = any_of(all_of(map(F.isnotnull, key)) for key in unique_keys)
    by_key = with_matched_id(requests.where(has_complete_key), unique_keys, "_by_key")
    by_fields = with_matched_id(
        requests.where(~has_complete_key), [fields] if fields else [], "_by_fields"
    )
    lookup_results = materialize(
        by_key.unionByName(by_fields, allowMissingColumns=True), "requests"
    )

    unmatched = lookup_results.where(has_complete_key & F.isnull("_by_key")).select(
        *requests.columns
    )
    created = with_sequential_ids(
        _find_creating_requests(unmatched, unique_keys, request_id),
        target,
        id_column,
        [request_id],
    )

    resolved = lookup_results.withColumn("_new", F.lit(None))
    created_row = F.struct(
        F.col(id_column).alias("id"), F.col(request_id).alias("by")
    ).alias("_row")
    visible_row = F.when(F.col("_row.by") <= F.col(request_id), F.col("_row"))
    for key in unique_keys:
        joined = lookup(
            resolved, created.select(*key, created_row), key, salt_by=request_id
        )
        resolved = joined.withColumn("_new", F.coalesce("_new", visible_row)).drop(
            "_row"
        )
    outcome = (
        F.when(F.isnotnull("_by_key"), "by_key")
        .when(F.col("_new.by") == F.col(request_id), "created")
        .when(F.isnotnull("_new"), "reused")
        .when(F.isnotnull("_by_fields"), "by_fields")
        .otherwise("rejected")
    )
    row_id = F.coalesce("_by_key", "_new.id", "_by_fields")
    outcomes = resolved.select(
        request_id, outcome.alias("outcome"), row_id.alias(id_column)
    )
    return GetOrCreateResult(outcomes, created.to(target.schema.toNullable()))


def _find_creating_requests(
    pending: DataFrame, unique_keys: Sequence[UniqueKey], request_id: str
) -> DataFrame:
    """Return the requests that create a row, i.e. those that share no key with an earlier creating request.

    A request that is the earliest for all of its keys always creates a row, so a single key needs only one pass.
    With multiple keys, a request may be blocked by one that ends up not creating a row, so the remaining requests
    are resolved iteratively.
    """
    key_columns = list(dict.fromkeys(name for key in unique_keys for name in key))
    pending = first_per_key(pending, key_columns, [request_id])
    if len(unique_keys) == 1:
        return pending
    creators = pending.limit(0)
    while not (pending := materialize(pending, "wanting")).isEmpty():
        confirmed = pending
        for key in unique_keys:
            earliest = pending.groupBy(*key).agg(F.min(request_id).alias("_earliest"))
            is_earliest = F.coalesce("_earliest", request_id) == F.col(request_id)
            confirmed = (
                lookup(confirmed, earliest, key).where(is_earliest).drop("_earliest")
            )
        confirmed = materialize(confirmed, "creators")
        creators = creators.unionByName(confirmed)
        for key in unique_keys:
            pending = lookup(pending, confirmed.select(*key), key, "left_anti")
    return creators
