"""Scans and sinks on small files written here (values are made up for the test)."""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from loomgraph.sources import damaged, ranges, tables

CSV = ('id,name,note,day\n'
       '0100001001,  Luna,"a, b",2020-08-11\n'
       '2,Sol ,,2020-08-12\n'
       '3,"He said ""hi""",x,\n')


def test_csv_keeps_text_and_infers_types(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text(CSV, encoding="utf-8")
    df = tables.scan_csv(spark, str(path))
    assert dict(df.dtypes) == {"id": "int", "name": "string", "note": "string", "day": "date"}
    rows = {r.id: r for r in df.collect()}
    assert rows[100001001].name == "  Luna"
    assert rows[2].name == "Sol " and rows[2].note is None
    assert rows[3].name == 'He said "hi"' and rows[3].day is None


def test_layered_options_job_wins(spark, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    spark.range(3).write.parquet(a)
    spark.range(5).write.parquet(b)
    assert tables.scan_external_table(spark, "parquet", {"path": b}, {"path": a}).count() == 5
    assert tables.layer_options({"x": "1", "y": "2"}, {"y": "3"}) == {"x": "1", "y": "3"}


def test_save_and_drop_fail_on_second_call(spark, tmp_path):
    db = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / db}'")
    name = f"{db}.things"
    tables.save_table(spark.range(4), name)
    with pytest.raises(Exception):
        tables.save_table(spark.range(4), name)
    assert tables.sql_select_all(spark, name).count() == 4
    tables.drop_table(spark, name)
    assert not tables.table_exists(spark, name)
    with pytest.raises(Exception):
        tables.drop_table(spark, name)
    tables.drop_table(spark, name, if_exists=True)


def test_batched_write_caps_rows_per_file(spark, tmp_path):
    out = str(tmp_path / "out")
    tables.write_batched(spark.range(1000).repartition(2), out, max_rows=150)
    per_file = (spark.read.parquet(out).groupBy(F.input_file_name()).count().collect())
    assert sum(r["count"] for r in per_file) == 1000
    assert max(r["count"] for r in per_file) <= 150


def test_describe_schema_lists_columns_in_order(spark):
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    assert [tuple(r) for r in tables.describe_schema(df).collect()] == [
        (1, "k", "bigint", True), (2, "v", "string", True)]


def test_files_of_similar_size_for_short_and_long_rows(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id", "if(id < 400, repeat(uuid(), 100), uuid()) as text")
    tables.write_sized(rows.coalesce(2), str(tmp_path / "out"), file_bytes=200_000)
    sizes = [f.stat().st_size for f in (tmp_path / "out").glob("*.parquet")]
    assert len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4000
    tables.write_sized(rows.limit(0), str(tmp_path / "none"))
    assert spark.read.parquet(str(tmp_path / "none")).columns == ["id", "text"]


def test_lookups_by_either_column_skip_most_files(spark, tmp_path):
    # A third of the rows share one value of each column.
    rows = spark.range(40_000).selectExpr("if(id % 3 = 0, 7, hash(id) % 900) as a", "if(id % 3 = 1, 'm', substr(sha(string(id)), 1, 3)) as b", "id")
    tables.write_for_lookups(rows, str(tmp_path / "out"), "a", "b", max_rows=500)
    written = spark.read.parquet(str(tmp_path / "out"))
    files = tables.describe_files(written, ["a", "b"]).collect()
    assert 80 <= len(files) <= 160 and sum(f["rows"] for f in files) == 40_000 and max(f["rows"] for f in files) <= 500
    for column in ("a", "b"):
        keys = [r[0] for r in rows.select(column).distinct().collect()]
        opened = sum(f[f"first_{column}"] <= k <= f[f"last_{column}"] for f in files for k in keys)
        assert opened / len(keys) <= 3 * len(files) ** 0.5
    assert written.exceptAll(rows).isEmpty()


@pytest.mark.parametrize("values", [
    "array(id)", "array(id % 3)", "array(if(id % 10 < 6, 5, id))", "array(null)", "array(if(id % 2 = 0, null, -id))", "array(7)",
    "array(pow(1.01, id))", "array(date_add(date'2020-01-01', cast(id % 400 as int)))", "filter(array(id), x -> x < 0)"])
def test_every_row_is_in_one_even_range(spark, values):
    df = spark.range(2000).selectExpr(f"explode({values}) as v")
    df = df.withColumn("v", F.col("v").cast("long")) if dict(df.dtypes)["v"] == "void" else df
    conditions = ranges.even_ranges(df, "v")
    rows = {r.condition: r.rows for r in ranges.count_ranges(df, conditions).collect()}
    assert 2 <= len(conditions) <= ranges.RANGES + 1 and sum(rows.values()) == df.count()
    matches = F.aggregate(F.array(*[F.coalesce(F.expr(c), F.lit(False)).cast("int") for c in conditions]), F.lit(0), lambda a, b: a + b)
    assert df.where(matches != 1).isEmpty()
    known = df.where("v is not null").count()
    for condition, count in rows.items():
        part = df.where(condition)
        assert "NULL" in condition or count <= known / 4 or part.distinct().count() == 1


def test_damaged_records_are_set_aside(spark, tmp_path):
    # Made-up records: good, too short, too long, wrong values, all empty, and with a quoted comma.
    lines = ["day,name,n", "2020-01-02,Ana,3", "2020-01-02,Ana", "2020-01-02,Ana,3,x", "2020-02-30,Ana,3", "2020-01-02,Ana,n/a",
             ",,", '2020-01-02,"A, B",', '2020-01-02,"A, B",1.5', '2020-01-02,"A, B"']
    (tmp_path / "t.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = damaged.scan_damaged_csv(spark, str(tmp_path / "t.csv"), "day date, name string, n bigint").collect()
    day = datetime.date(2020, 1, 2)
    assert [tuple(r) for r in got] == [
        (None, day, "Ana", 3, None), *[("fields", None, None, None, text) for text in lines[2:4]],
        *[("value", None, None, None, text) for text in lines[4:6]], (None, None, None, None, None),
        (None, day, "A, B", None, None), ("value", None, None, None, lines[8]), ("fields", None, None, None, lines[9])]


def test_staged_transactions_without_the_damaged_ones(spark, tmp_path):
    (tmp_path / "t.csv").write_text("t_dat,customer_id,article_id,price,sales_channel_id\n"
                                    "2020-01-02,c1,0108775015,0.05,2\n2020-01-02,c1,0108775015,0.05\n", encoding="utf-8")
    db = f"d_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / db}'")
    assert damaged.stage_damaged_transactions(spark, str(tmp_path / "t.csv"), f"{db}.good", f"{db}.bad").count() == 2
    good = spark.table(f"{db}.good").first()
    assert good["article_id"] == 108775015 and len(good["transaction_id"]) == 36
    assert [tuple(r) for r in spark.table(f"{db}.bad").collect()] == [("fields", "2020-01-02,c1,0108775015,0.05")]
