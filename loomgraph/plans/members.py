"""The member change feed: applying it to Customer nodes and keeping history.

A change record is a member's full state as of ``updated_at``; a null value
means the value was cleared.  Records without a customer_id cannot be applied
and go to a quarantine.  When several records share (customer_id,
updated_at) the one last in row order (value columns ascending, nulls first)
is taken, so exact repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomgraph.graph import GraphStore
from loomgraph.operators.dedup import keep_last
from loomgraph.operators.merge import key_violations, upsert
from loomgraph.session import scratch_path

CUSTOMER = ("node", "Customer", None, None)
QUARANTINE = ("node", "MemberUpdateQuarantine", None, None)
KEY = "customer_id"
STAMP = "updated_at"


def split_keyless(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records with a customer_id, quarantined records without one)."""
    return (updates.where(F.col(KEY).isNotNull()), updates.where(F.col(KEY).isNull()))


def latest_records(updates: DataFrame) -> DataFrame:
    """One record per member: the last by updated_at, then the value columns."""
    return keep_last(updates, [KEY], order_by=[STAMP])


def apply_updates(nodes: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a change feed to Customer nodes.

    Returns (the node table afterwards, the quarantined keyless records).  The
    applied record replaces every value column (null clears); members without
    records keep their row and unknown ids become new nodes.  updated_at is
    not stored.  Applying the same feed again changes nothing.
    """
    keyed, quarantined = split_keyless(updates)
    latest = latest_records(keyed).drop(STAMP)
    batch = latest.select(*[c for c in nodes.columns if c in latest.columns])
    return upsert(nodes, batch, [KEY]), quarantined


def history(members: DataFrame, updates: DataFrame) -> DataFrame:
    """A versioned member table with validity intervals.

    Each member has a base version (valid_from null) with its members values;
    each resolved change record opens a version at its updated_at.  valid_to
    is the next version's valid_from, null for the latest.  Ids known only
    from the feed have no base version.
    """
    keyed, _ = split_keyless(updates)
    resolved = keep_last(keyed, [KEY, STAMP])
    values = [c for c in members.columns if c != KEY]
    base = members.select(KEY, F.lit(None).cast("timestamp_ntz").alias("valid_from"), *values)
    changes = resolved.select(KEY, F.col(STAMP).alias("valid_from"), *values)
    versions = base.unionByName(changes)
    # A member has one row per distinct change time, so each window is small.
    w = Window.partitionBy(KEY).orderBy(F.col("valid_from").asc_nulls_first())
    return versions.select(KEY, "valid_from", F.lead("valid_from").over(w).alias("valid_to"),
                           *values)


def check_update_keys(updates: DataFrame) -> DataFrame:
    """Customer keys of a change batch that break node-key uniqueness: null
    keys and keys on more than one record, with their record counts."""
    return key_violations(updates, [KEY])


def check_node_keys_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Key report for member_updates as a batch of Customer nodes."""
    return check_update_keys(spark.read.parquet(f"{folder.rstrip('/')}/member_updates.parquet"))


def member_updates_upsert_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Apply member_updates to members: stores the Customer node table and the
    quarantined keyless records, and returns the stored nodes."""
    read = lambda t: spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet")
    store = GraphStore(spark, scratch_path(spark, "members"))
    nodes, quarantined = apply_updates(read("members"), read("member_updates"))
    store.replace(CUSTOMER, nodes)
    store.replace(QUARANTINE, quarantined)
    return store.read(CUSTOMER)


def member_history_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    read = lambda t: spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet")
    return history(read("members"), read("member_updates"))
