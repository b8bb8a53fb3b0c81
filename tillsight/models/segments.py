"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, lit, log1p

from tillsight.operators.customers import customer_rfm_metrics
from tillsight.plans.lineage import materialize

_LOG = logging.getLogger(__name__)
_MAX_ITERATIONS = 100
_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM metrics and k-means ``segment``, numbered in ascending order of spend.

    Features are log-transformed and standardised so that neither outliers, such as resellers, nor the
    currency unit dominate the clustering.
    """
    customers = materialize(customer_rfm_metrics(orders))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    log_features = array(*(log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS))
    unscaled = customers.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    scaled = scaler.fit(unscaled).transform(unscaled)
    # Unlike the default, the row solver handles fewer distinct customers than segments.
    model = KMeans(
        k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=3e-3, solver="row"
    ).fit(scaled)
    if model.summary.numIter == _MAX_ITERATIONS:
        _LOG.warning(
            "the customer segments were still shifting after %d steps", _MAX_ITERATIONS
        )
    centroid_spend = [
        centroid[_RFM_COLUMNS.index("monetary")] for centroid in model.clusterCenters()
    ]
    rank_by_spend = lit(np.argsort(np.argsort(centroid_spend)).tolist())
    return model.transform(scaled).select(
        *customers.columns, rank_by_spend[col("prediction")].alias("segment")
    )
