"""Binary sentiment classification for forum comments."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.functions.text import split_digest, terms

# Feature hashing covers every word and bounds the model size as the training set grows.
WORD_BUCKETS = 1 << 18


def fit(labels: DataFrame) -> PipelineModel:
    """Train a classifier on the comments whose ``sentiment`` is 0 or 1.

    Uses naive Bayes with binary word-presence features. Training is non-iterative, needing only
    per-class sums, and tolerates some label noise.
    """
    train_df = labels.where(F.col("sentiment").isin(0, 1)).select(
        "sentiment", _tokenize_comment()
    )
    # Add one dummy example per class so the model is defined even if a class has no labels yet.
    dummy_tokens = F.array(F.format_string("<%d>", "id"))
    dummy_df = labels.sparkSession.range(2, numPartitions=1).select("id", dummy_tokens)
    stages = [
        HashingTF(
            inputCol="words", outputCol="buckets", numFeatures=WORD_BUCKETS, binary=True
        ),
        # Drop unused buckets, whose smoothing mass would bias the model toward the majority class.
        VarianceThresholdSelector(featuresCol="buckets", outputCol="features"),
        NaiveBayes(labelCol="sentiment", smoothing=2.0),
    ]
    return Pipeline(stages=stages).fit(train_df.union(dummy_df))


def score(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Add the positive-class probability (``score``) and ``predicted`` label to each comment."""
    positive_prob = vector_to_array(F.col("probability"))[1]
    scored_df = model.transform(comments.select("*", _tokenize_comment()))
    scored_df = scored_df.select(*comments.columns, positive_prob.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def extract_comments(master_df: DataFrame) -> DataFrame:
    """Explode each topic's comment digest into ``(seq_no, pos, comment_text)`` rows."""
    comments = F.posexplode(split_digest("news_comments")).alias("pos", "comment_text")
    return master_df.select("seq_no", comments)


def topic_mood(master_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return each topic row's comment count and ``positive_share`` (null if it has no comments)."""
    sentiment_df = scored_df.groupBy("seq_no").agg(
        F.count("*").alias("comments"), F.avg("predicted").alias("positive_share")
    )
    return (
        master_df.select("seq_no")
        .join(sentiment_df, "seq_no", "left")
        .fillna({"comments": 0})
    )


def _tokenize_comment() -> Column:
    return terms("comment_text", min_length=1).alias("words")
