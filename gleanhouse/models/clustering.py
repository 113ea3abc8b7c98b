"""K-means fitting with a convergence check."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

_LOG = logging.getLogger("gleanhouse")

# Safety limit for fits that never converge; reaching it logs a warning.
MAX_ITERATIONS = 500


def fit_kmeans(df: DataFrame, **params: object) -> KMeansModel:
    """Fit k-means until no centroid moves more than ``tol``; warn if it fails to converge."""
    # The block solver fails when initialization yields fewer than k distinct centroids.
    model = KMeans(solver="row", maxIter=MAX_ITERATIONS, **params).fit(df)
    if not has_converged(model):
        _LOG.warning("k-means had not settled after %d iterations", MAX_ITERATIONS)
    return model


def has_converged(model: KMeansModel) -> bool:
    return model.summary.numIter < model.getMaxIter()
