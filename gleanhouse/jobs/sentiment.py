"""Jobs that train, save and apply the comment sentiment model."""

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gleanhouse.jobs.report import JobReport, log_job_report
from gleanhouse.models import sentiment
from gleanhouse.operators.quality import count_where
from gleanhouse.schemas import COMMENT_LABELS, SCORED_COMMENTS, TOPIC_MASTER, TOPIC_MOOD
from gleanhouse.sources.store import TableStore, replace

_SAVED_MODEL = "sentiment_model"


def train_model(store: TableStore, hold_out_every: int = 5) -> JobReport:
    """Train on the manually labeled comments, save the model and evaluate its ``accuracy``.

    Comments whose id is a multiple of ``hold_out_every`` form the holdout set. They are excluded
    from training and returned with their scores.
    """
    labels_df = store.read(COMMENT_LABELS)
    is_holdout = F.col("comment_id") % hold_out_every == 0
    model = sentiment.fit(labels_df.where(~is_holdout))
    model_dir = f"models/sentiment-{uuid4().hex[:12]}"
    model.save(f"{store.location}/{model_dir}")
    store.commit(progress={_SAVED_MODEL: model_dir})

    scored_df = sentiment.score(model, labels_df.where(is_holdout))
    label = F.col("sentiment")
    counts = count_where(
        scored_df, judged=label.isin(0, 1), correct=label == F.col("predicted")
    )
    if counts["judged"]:
        counts["accuracy"] = counts["correct"] / counts["judged"]
    return log_job_report("train_model", scored_df, **counts)


def load_saved_model(store: TableStore) -> PipelineModel:
    """Load the model most recently saved by ``train_model``."""
    if _SAVED_MODEL not in store.progress:
        raise LookupError(f"No sentiment model has been trained in {store.location}.")
    return PipelineModel.load(f"{store.location}/{store.progress[_SAVED_MODEL]}")


def score_comments(store: TableStore, use_saved_model: bool = False) -> JobReport:
    """Score every stored comment and write the fraction of positive comments per topic.

    Trains a new model on all labeled comments unless ``use_saved_model`` is set. Returns the
    scored comments.
    """
    model = (
        load_saved_model(store)
        if use_saved_model
        else sentiment.fit(store.read(COMMENT_LABELS))
    )
    master_df = store.read(TOPIC_MASTER)
    comments_df = sentiment.score(model, sentiment.extract_comments(master_df))
    scored = store.prepare(replace(SCORED_COMMENTS, comments_df))
    store.commit(
        scored, replace(TOPIC_MOOD, sentiment.topic_mood(master_df, scored.rows))
    )
    counts = count_where(
        scored.rows, comments=F.lit(True), positive=F.col("predicted") == 1
    )
    return log_job_report("score_comments", scored.rows, **counts)
