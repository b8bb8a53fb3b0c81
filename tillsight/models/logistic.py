"""Logistic regression on categorical features, shared by the propensity models."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, explode, lit

from tillsight.plans.lineage import materialize

# Standard deviation of the zero-mean Gaussian prior on the weights (L2 penalty). Its effect shrinks with more data.
_PRIOR_STDDEV = 0.3
# Training stops when the relative loss improvement falls below this value, with no iteration limit.
_TOLERANCE = 1e-6
_UNLIMITED_ITERATIONS = 2**31 - 1
# The solver keeps about twenty weight vectors, each 8 MB at this size.
_MAX_WEIGHTS = 2**20
_MIN_PROBABILITY = 1e-12


def feature_terms(features: Mapping[str, Column]) -> Column:
    """Build an array with one ``name=value`` string per feature. Null is treated as its own category."""
    return array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


class ProbabilityModel:
    """Predicts the probability of a binary label from a row's ``feature_terms``.

    Feature hashing lets the model use every term regardless of cardinality. The hash space is oversized, so
    collisions are rare and an unseen term rarely has any effect.

    Rows with identical terms and label are aggregated into one weighted row before fitting, so the solver
    iterates over the distinct combinations only.
    """

    def __init__(self, training_df: DataFrame, terms: Column, label: str):
        observed = training_df.groupBy(
            terms.alias("terms"), col(label).alias("label")
        ).agg(count("*").alias("rows"))
        # Add one pseudo-observation per class so the fit is defined even if a class never occurs.
        smoothing = training_df.sparkSession.range(2, numPartitions=1).select(
            lit(["imagined"]), "id", lit(1)
        )
        # Sort so the fit does not depend on the input row order.
        weighted_rows = materialize(observed.union(smoothing).orderBy("terms", "label"))
        total_weight = weighted_rows.agg(F.sum("rows")).first()[0]
        num_terms = weighted_rows.select(explode("terms")).distinct().count()
        num_features = min(8 * num_terms**2, _MAX_WEIGHTS)
        self._encoder = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=num_features
        )
        self._model = LogisticRegression(
            weightCol="rows",
            regParam=1 / (_PRIOR_STDDEV**2 * total_weight),
            standardization=False,
            tol=_TOLERANCE,
            maxIter=_UNLIMITED_ITERATIONS,
            probabilityCol="chances",
        ).fit(self._encoder.transform(weighted_rows))

    def score(
        self, df: DataFrame, terms: Column, output_column: str = "probability"
    ) -> DataFrame:
        """Add the predicted probability, strictly between 0 and 1, as ``output_column``."""
        scored = self._model.transform(
            self._encoder.transform(df.withColumn("terms", terms))
        )
        probability = (
            vector_to_array("chances")[1] * (1 - 2 * _MIN_PROBABILITY)
            + _MIN_PROBABILITY
        )
        return scored.select(*df.columns, probability.alias(output_column))
