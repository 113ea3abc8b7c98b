"""Trending terms and publication volume for stored news articles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanhouse.functions.text import terms
from gleanhouse.functions.times import (
    hour_start,
    leading_date,
    parse_pub_time,
    week_start,
)
from gleanhouse.operators.dedup import first_per_key
from gleanhouse.operators.ordering import top_per_group


def deduplicate_articles(master: DataFrame, *columns: str) -> DataFrame:
    """Return ``seq_no`` and ``columns`` from the first row per URL, keeping all null-URL rows."""
    null_url_key = F.when(F.isnull("news_url"), F.col("seq_no")).alias("unaddressed")
    articles = master.select("news_url", null_url_key, "seq_no", *columns)
    return first_per_key(articles, ["news_url", "unaddressed"], ["seq_no"]).select(
        "seq_no", *columns
    )


def count_articles_by_hour(master: DataFrame) -> DataFrame:
    """Count articles per publication hour. Unparseable timestamps are grouped under a null hour."""
    articles = master.withColumn("pub_time", parse_pub_time("news_pub_date"))
    return (
        deduplicate_articles(articles, "pub_time")
        .groupBy(hour_start(F.col("pub_time")).alias("pub_hour"))
        .agg(F.count("*").alias("articles"))
    )


def with_week(master: DataFrame) -> DataFrame:
    """Add the publication ``week_start``; null if ``news_pub_date`` doesn't start with a date."""
    return master.withColumn("week_start", week_start(leading_date("news_pub_date")))


def find_trending_terms(master: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's top title terms by week-over-week ``lift`` in article count."""
    weekly_counts = (
        deduplicate_articles(with_week(master), "week_start", "news_title")
        .where(F.col("week_start").isNotNull())
        .select(
            "week_start", F.explode(F.array_distinct(terms("news_title"))).alias("term")
        )
        .groupBy("week_start", "term")
        .agg(F.count("*").alias("articles"))
    )
    prior_week_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    scored_terms = weekly_counts.withColumn(
        "prior_articles",
        F.coalesce(F.max("articles").over(prior_week_window), F.lit(0)),
    ).withColumn("lift", (F.col("articles") + 1) / (F.col("prior_articles") + 1))
    order_by = [F.desc("lift"), F.desc("articles"), "term"]
    return top_per_group(scored_terms, ["week_start"], order_by, top_n).select(
        "week_start", "place", "term", "articles", "prior_articles", "lift"
    )
