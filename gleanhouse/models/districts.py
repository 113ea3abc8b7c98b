"""Trade area segmentation: cluster districts by their business category distribution."""

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse.models.clustering import fit_kmeans
from gleanhouse.operators.joins import skew_safe_join
from gleanhouse.operators.ordering import number_rows
from gleanhouse.plans.stores import ADDRESS, count_stores_by_category
from gleanhouse.session import map_concurrently
from gleanhouse.sources.scratch import materialize


def district_profiles(fact_df: DataFrame, min_stores: int = 10) -> DataFrame:
    """Build a ``profile`` of category shares, in name order, per district with enough stores."""
    counts = materialize(count_stores_by_category(fact_df))
    categories = number_rows(counts.select("cate3_nm").distinct(), ["cate3_nm"], "slot")
    districts = (
        skew_safe_join(counts, categories, ["cate3_nm"])
        .groupBy(*ADDRESS)
        .agg(
            F.sum("store_count").alias("store_count"),
            F.map_from_entries(F.collect_list(F.struct("slot", "store_count"))).alias(
                "stores"
            ),
        )
        .where(F.col("store_count") >= min_stores)
    )
    profile = F.transform(
        F.sequence(F.lit(1), F.lit(categories.count())),
        lambda slot: F.coalesce(F.try_element_at("stores", slot), F.lit(0))
        / F.col("store_count"),
    )
    return districts.select(*ADDRESS, "store_count", profile.alias("profile"))


def cluster_districts(
    fact_df: DataFrame, num_clusters: int = 6, min_stores: int = 10
) -> DataFrame:
    """Return each district's ``cluster_no`` and squared ``distance`` to the cluster centroid.

    Stores are first aggregated to one profile per district, so k-means never scans store rows.
    """
    districts = materialize(district_profiles(fact_df, min_stores))
    districts = districts.withColumn("features", array_to_vector("profile"))
    distinct_profiles = districts.select("profile").distinct()
    if distinct_profiles.count() > num_clusters:
        clustered_df = _fit_best_kmeans(districts, num_clusters).transform(districts)
    else:
        profile_clusters = number_rows(
            distinct_profiles, ["profile"], "cluster_no", after=-1
        )
        clustered_df = skew_safe_join(districts, profile_clusters, ["profile"])

    centroids = clustered_df.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    squared_diffs = F.zip_with("profile", "mean", lambda x, mean: (x - mean) ** 2)
    return skew_safe_join(clustered_df, centroids, ["cluster_no"]).select(
        *ADDRESS,
        "store_count",
        F.col("cluster_no").cast("int"),
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
            "distance"
        ),
    )


def _fit_best_kmeans(
    districts: DataFrame, num_clusters: int, num_seeds: int = 3
) -> KMeansModel:
    """Fit k-means with several seeds; prefer the fewest empty clusters, then the lowest cost."""

    def fit(seed: int) -> KMeansModel:
        return fit_kmeans(
            districts, k=num_clusters, seed=seed, predictionCol="cluster_no", tol=0
        )

    def rank_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    return min(
        map_concurrently(districts.sparkSession, fit, range(num_seeds)), key=rank_key
    )
