"""Scans, staged catalog tables and file sinks.

Everything here is a thin, explicit use of Spark's own readers and writers:
CSV with header and type inference, any named source (Parquet, JDBC, ...)
configured by layered options, managed catalog tables, and file export with a
cap on rows per file.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomgraph.session import compact_writer


def layer_options(defaults: Mapping[str, str], overrides: Mapping[str, str] | None = None
                  ) -> dict[str, str]:
    """Shared connection defaults overlaid with one job's options; the job wins."""
    return {**dict(defaults), **dict(overrides or {})}


def scan_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str | None = None,
             multi_line: bool = False, **options) -> DataFrame:
    """Read CSV files with a header row.

    Without ``schema`` the types are inferred from the text (an extra pass over
    the data): whole numbers that fit 32 bits become ``int``, ISO dates
    ``date``, empty fields null; text is kept exactly, blanks included.  Pass
    a schema to skip inference on large inputs.  ``multi_line`` is only needed
    when quoted fields hold line breaks; it makes each file one task.
    """
    reader = (spark.read.format("csv").option("header", "true")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("escape", "\"")
              .option("multiLine", str(multi_line).lower()))
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def scan_external_table(spark: SparkSession, fmt: str, options: Mapping[str, str],
                        defaults: Mapping[str, str] | None = None) -> DataFrame:
    """Read one table through a Spark data source (``jdbc``, ``parquet``, ...).

    ``options`` are layered over ``defaults`` with :func:`layer_options`; for
    JDBC they carry ``url``, ``dbtable`` and credentials, for files ``path``.
    """
    opts = layer_options(defaults or {}, options)
    return spark.read.format(fmt).options(**opts).load()


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A staged catalog table by name."""
    return spark.table(name)


def sql_select_all(spark: SparkSession, name: str) -> DataFrame:
    """The whole table read back through SQL, with the name bound as an identifier."""
    return spark.sql("SELECT * FROM IDENTIFIER(:t)", args={"t": name})


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def save_table(df: DataFrame, name: str, fmt: str = "parquet", if_exists: str = "error",
               partition_by: Sequence[str] = ()) -> None:
    """Create a managed catalog table from ``df``.

    ``if_exists='error'`` (the default) fails when the table exists and leaves
    it unchanged; ``'overwrite'`` or ``'ignore'`` are opt-in.
    """
    mode = {"error": "errorifexists", "overwrite": "overwrite", "ignore": "ignore"}[if_exists]
    writer = compact_writer(df, fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def drop_table(spark: SparkSession, name: str, if_exists: bool = False) -> None:
    """Drop a managed table and its data; dropping an absent table fails by default."""
    if if_exists:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
    else:
        spark.sql("DROP TABLE IDENTIFIER(:t)", args={"t": name})


def write_batched(df: DataFrame, path: str, fmt: str = "parquet", max_rows: int = 50_000,
                  mode: str = "errorifexists", **options) -> None:
    """Write files of at most ``max_rows`` rows each (Spark splits larger tasks)."""
    (df.write.format(fmt).mode(mode).option("maxRecordsPerFile", max_rows)
     .options(**options).save(path))


def write_sized(df: DataFrame, path: str, fmt: str = "parquet", file_bytes: int = 256 << 20,
                mode: str = "errorifexists", **options) -> None:
    """Write files that hold about ``file_bytes`` of plain data each, however long the rows are.

    The rows are measured first, then dealt out evenly, so that long ones do not meet in one file.
    """
    length = reduce(add, [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns])
    total = df.agg(F.sum(length.cast("long"))).first()[0] or 0
    (df.repartition(max(1, math.ceil(total / file_bytes))).write.format(fmt).mode(mode)
     .options(**options).save(path))


def write_for_lookups(df: DataFrame, path: str, first: str, second: str, fmt: str = "parquet",
                      max_rows: int = 50_000, mode: str = "errorifexists") -> None:
    """Write files that a look-up by ``first`` or by ``second`` can mostly skip.

    The N files lie on a grid: about sqrt(N) ranges of ``first``, each cut into about sqrt(N)
    ranges of ``second``.  A filter on either column then reads about sqrt(N) files, as Parquet keeps the smallest and
    largest value of each.  A value of ``first`` with very many rows is spread over several ranges.
    """
    ranges = max(1, round(math.sqrt(df.count() / max_rows)))
    (df.repartitionByRange(ranges, first, second).sortWithinPartitions(second, first).write.format(fmt)
     .option("maxRecordsPerFile", max_rows).mode(mode).save(path))


def describe_files(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per file that ``df`` reads: its name, rows, and the first and last value of each column."""
    ends = [end(c).alias(f"{name}_{c}") for c in columns for name, end in (("first", F.min), ("last", F.max))]
    return df.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *ends)


def describe_schema(df: DataFrame) -> DataFrame:
    """A source's schema as rows: position, name, type, nullable."""
    spark = df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    ).orderBy(F.col("position"))
