"""Streaming member change records applied to Customer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomgraph.graph import GraphStore
from loomgraph.operators.dedup import keep_last
from loomgraph.plans.members import CUSTOMER, KEY, QUARANTINE, STAMP


def keep_newest(nodes: DataFrame | None, records: DataFrame) -> DataFrame:
    """Customer nodes after ``records``: of a member's node and records, the one that sorts last
    by updated_at, then the value columns, nulls first."""
    values = [c for c in records.columns if c not in (KEY, STAMP)]
    columns = [KEY, *values, STAMP]
    latest = keep_last(records, [KEY], [STAMP]).select(columns)
    if nodes is None:
        return latest
    order = [STAMP, *values]
    old = nodes.select(*[F.col(c).alias(f"old_{c}") for c in columns])
    newer = F.col(KEY).isNotNull() & (
        F.col(f"old_{KEY}").isNull() | F.col(f"old_{STAMP}").isNull()
        | (F.struct(*order) > F.struct(*[F.col(f"old_{c}") for c in order])))
    return (old.join(latest, F.col(f"old_{KEY}") == F.col(KEY), "full")
            .select(*[F.when(newer, F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) for c in columns]))


def upsert_member_stream(updates: DataFrame, store: GraphStore, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Apply change records to Customer nodes in any arrival order.

    The node table keeps the ``updated_at`` of the record applied to each
    member.  Per micro-batch the latest record per member (updated_at, then
    the value columns, nulls first) replaces a stored row only when it sorts
    after the stored record, so an older record arriving late never
    overwrites a newer one.  Keyless records go to a quarantine table.
    """
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"member-updates-{checkpoint}-{batch_id}"  # numbers restart with each checkpoint
        if store.has_batch(tag):
            return
        # Applying records twice changes nothing, so a batch that stopped here can be replayed.
        changes = store.merge_by_key(CUSTOMER, [KEY], batch.where(F.col(KEY).isNotNull()), keep_newest)
        keyless = batch.where(F.col(KEY).isNull())
        store.commit_many(changes + [(QUARANTINE, "append", store.write_part(QUARANTINE, keyless))], batch=tag)

    writer = updates.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def seed_customers(store: GraphStore, members: DataFrame) -> None:
    """Start the Customer table from the member list (no record applied yet)."""
    nodes = members.withColumn(STAMP, F.lit(None).cast("timestamp_ntz"))
    store.commit_many(store.merge_by_key(CUSTOMER, [KEY], nodes, lambda _, rows: rows))
