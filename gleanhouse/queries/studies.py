"""Machine learning queries: sentiment analysis, forecasting, clustering and theme discovery."""

from pyspark.sql import DataFrame, SparkSession

from gleanhouse.jobs.sentiment import score_comments, train_model
from gleanhouse.models import themes
from gleanhouse.models.districts import cluster_districts
from gleanhouse.models.forecast import forecast_year
from gleanhouse.plans.stores import build_fact_table
from gleanhouse.queries.dry_run import create_scratch_store
from gleanhouse.schemas import NEWS_MASTER, STORE_ODS, SUBWAY_RIDES
from gleanhouse.sources.parquet import read_table


def comment_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on 80% of the hand-labelled comments and score the 20% holdout."""
    return train_model(create_scratch_store(spark, data_dir)).rows.drop("comment_text")


def stored_comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored comment with a model trained on all hand-labelled comments."""
    return score_comments(create_scratch_store(spark, data_dir)).rows


def subway_ridership_forecast(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Forecast each line's monthly boardings for the given year from prior years."""
    return forecast_year(read_table(spark, data_dir, SUBWAY_RIDES), year)


def district_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts into six trade area types by their business category mix."""
    return cluster_districts(build_fact_table(read_table(spark, data_dir, STORE_ODS)))


def news_theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes in the stored news, with their top terms and weekly share of articles."""
    return themes.weekly_shares(
        themes.assign_article_themes(read_table(spark, data_dir, NEWS_MASTER))
    )
