"""CSV exports with damaged records: good ones keep their types, bad ones are set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomgraph.functions.casts import add_uuid
from loomgraph.session import stored
from loomgraph.sources.tables import save_table, scan_csv

RECORD = "record"
#: Columns of a transactions export.
TRANSACTION_COLUMNS = "t_dat date, customer_id string, article_id bigint, price double, sales_channel_id bigint"


def scan_damaged_csv(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """One row per record: ``reason``, the columns, and ``record``.

    ``columns`` gives their names and types.  A good record has a field for each, empty (null) or a
    value of its type; its ``reason`` and ``record`` are null.  A bad one has null columns, its text as in the file and
    the reason: 'fields' for a wrong number of fields, else 'value'.
    """
    schema = T.StructType.fromDDL(columns)
    marked = T.StructType([*schema.fields, T.StructField(RECORD, T.StringType())])
    rows = scan_csv(spark, path, schema=marked, mode="PERMISSIVE", columnNameOfCorruptRecord=RECORD)
    # As text, only a wrong number of fields makes a record bad.
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in marked.fields])
    miscounted = F.from_csv(RECORD, as_text.toDDL(), {"columnNameOfCorruptRecord": RECORD, "escape": '"'})[RECORD].isNotNull()
    good = F.col(RECORD).isNull()
    return rows.select(F.when(~good, F.when(miscounted, "fields").otherwise("value")).alias("reason"),
                       *[F.when(good, F.col(f.name)).alias(f.name) for f in schema.fields], RECORD)


def stage_damaged_transactions(spark: SparkSession, path: str, name: str, rejects: str) -> DataFrame:
    """Create table ``name`` from the good records of an export, each with a random transaction_id, and
    table ``rejects`` from the bad ones, with their reason.  Returns all records."""
    records = stored(scan_damaged_csv(spark, path, TRANSACTION_COLUMNS), "records")
    save_table(add_uuid(records.where("reason is null").drop("reason", RECORD), "transaction_id"), name)
    save_table(records.where("reason is not null").select("reason", RECORD), rejects)
    return records
