"""Logistic regression fitted with MLlib and scored as a native column expression."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from cashloom.session import materialize_with_metrics
from cashloom.sources.filesystem import Folder

# Round weights to this many decimals so that non-deterministic floating-point summation order
# does not affect the scores.
_DECIMALS = 4
_FILE_NAME = "weights.json"


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def fitted_to(self, df: DataFrame, label_col: str) -> "Logistic":
        """Fit a new model on the same features and a boolean label; return self if a class is absent."""
        vector = array_to_vector(array(*self.weights))
        training_df, class_counts = materialize_with_metrics(
            df.select(
                vector.alias("features"), col(label_col).cast("double").alias("label")
            ),
            positive=expr("count_if(label = 1)"),
            negative=expr("count_if(label = 0)"),
        )
        if not all(class_counts.values()):
            return self
        l2_penalty = 1 / sum(class_counts.values())
        model = LogisticRegression(regParam=l2_penalty, maxIter=30, tol=1e-5).fit(
            training_df
        )
        weights = model.coefficients.toArray().round(_DECIMALS).tolist()
        return Logistic(
            round(model.intercept, _DECIMALS), dict(zip(self.weights, weights))
        )

    def probability(self) -> Column:
        terms = (weight * col(name) for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def save(self, folder: Folder) -> None:
        folder.publish_text(_FILE_NAME, json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, folder: Folder) -> "Logistic":
        return cls(**json.loads(folder.read_text(_FILE_NAME)))
