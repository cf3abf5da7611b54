"""Weekly demand per article, forecast from its sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.session import scratch_path

#: Numbers of weeks whose mean may serve as the forecast.
SPANS = (1, 2, 4, 8, 13, 26, 52)


def _mean_lines(first: int, span: int):
    """Lines a week over ``span`` weeks, starting ``first`` weeks before the forecast one."""
    return F.count_if(F.col("week").between(first, first + span - 1)) / span


def fit_span(history: DataFrame, tested_weeks: int = 4) -> DataFrame:
    """The total absolute error of each span over the last ``tested_weeks`` weeks, best first.

    ``history`` has one row per line: article_id and ``week``, counted back from 1.  Each
    tested week is forecast from the weeks before it.
    """
    weeks = range(1, tested_weeks + 1)
    per_article = history.groupBy("article_id").agg(
        *[F.count_if(F.col("week") == w).alias(f"lines_{w}") for w in weeks],
        *[_mean_lines(w + 1, s).alias(f"mean_{w}_{s}") for w in weeks for s in SPANS])
    errors = per_article.agg(*[
        F.sum(sum(F.abs(F.col(f"lines_{w}") - F.col(f"mean_{w}_{s}")) for w in weeks)).alias(str(s))
        for s in SPANS])
    return errors.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("span"), F.col(f"`{s}`").alias("error")) for s in SPANS])).alias("m")
    ).select("m.*").orderBy("error", "span")


def article_demand_forecast(purchases: DataFrame, articles: DataFrame, model_dir: str,
                            held_out_days: int = 7) -> DataFrame:
    """Expected lines in the final ``held_out_days`` days per article sold before them.

    The forecast is the article's mean weekly lines over the span of weeks that would have
    forecast the preceding weeks best.  The errors of all spans are written to ``model_dir``.
    Lines of the final week are never learned from.
    """
    lines = purchases.where("t_dat is not null").join(articles.select("article_id"), "article_id", "left_semi")
    last = lines.agg(F.max("t_dat")).first()[0]
    back = F.datediff(F.lit(last).cast("date"), "t_dat") - held_out_days
    history = lines.where(back >= 0).select("article_id", (F.floor(back / 7) + 1).alias("week"))
    fit_span(history).write.parquet(model_dir)
    span = purchases.sparkSession.read.parquet(model_dir).orderBy("error", "span").first()
    return history.groupBy("article_id").agg(_mean_lines(1, span.span if span else 1).alias("forecast"))


def article_demand_forecast_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    read = lambda t: spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet")
    return article_demand_forecast(read("purchases"), read("articles"), scratch_path(spark, "demand-model"))
