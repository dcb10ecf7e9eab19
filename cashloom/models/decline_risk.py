"""Predict a charge's decline probability from its customer, payment method and amount."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    zeroifnull,
)

from cashloom.models.logistic import Logistic
from cashloom.operators.joins import skew_aware_join
from cashloom.reports.declines import get_settled_charges
from cashloom.session import run_concurrently
from cashloom.sources.filesystem import Folder

# Pseudo-counts, in charges, that shrink a customer's decline rate towards the method's, and a
# method's towards the overall rate, so that short histories carry little weight.
_CUSTOMER_PRIOR = 4
_METHOD_PRIOR = 50

# Fall back to the customer's smoothed decline rate if the training data lacks either class.
_DEFAULT_MODEL = Logistic(
    0.0, {"customer_odds": 1.0, "method_odds": 0.0, "log_amount": 0.0}
)


def with_method(request_lines: DataFrame, request_files: DataFrame) -> DataFrame:
    """Add ``pm_id`` to request lines; null for lines with no matching request file."""
    return request_lines.join(
        request_files.select("file_id", "pm_id"), "file_id", "left"
    )


@dataclass(frozen=True)
class DeclineModel:
    """Decline history per customer and payment method, and the regression fitted on it."""

    customers: DataFrame
    methods: DataFrame
    regression: Logistic

    @classmethod
    def train(cls, charges: DataFrame, model_dir: str) -> "DeclineModel":
        """Train on the settled rows of ``charges`` and save the model to a new ``model_dir``."""
        spark = charges.sparkSession
        settled = get_settled_charges(charges)
        tables = {
            f"{model_dir}/customers": _aggregate_charge_history(
                settled, "customer_id", "customer"
            ),
            f"{model_dir}/methods": _aggregate_charge_history(
                settled, "pm_id", "method"
            ),
        }
        run_concurrently(
            spark, [partial(df.write.parquet, path) for path, df in tables.items()]
        )
        base_model = cls._open(spark, model_dir, _DEFAULT_MODEL)
        training_df = base_model._features(settled, is_in_record=True)
        regression = _DEFAULT_MODEL.fitted_to(training_df, "is_declined")
        regression.save(Folder(spark, model_dir))
        return cls(base_model.customers, base_model.methods, regression)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DeclineModel":
        """Load a model saved by `train`."""
        return cls._open(spark, model_dir, Logistic.load(Folder(spark, model_dir)))

    def score(self, charges: DataFrame) -> DataFrame:
        """Add ``p_decline`` and the raw baseline rates ``customer_share`` and ``overall_share``."""
        customer_rate = try_divide("customer_declines", "customer_charges")
        return self._features(charges, is_in_record=False).withColumns(
            {
                "p_decline": self.regression.probability(),
                "customer_share": coalesce(customer_rate, "overall_share"),
            }
        )

    @classmethod
    def _open(
        cls, spark: SparkSession, model_dir: str, regression: Logistic
    ) -> "DeclineModel":
        read_parquet = spark.read.parquet
        return cls(
            read_parquet(f"{model_dir}/customers"),
            read_parquet(f"{model_dir}/methods"),
            regression,
        )

    def _features(self, charges: DataFrame, is_in_record: bool) -> DataFrame:
        """Add features. Training rows use leave-one-out customer counts to avoid target leakage."""
        overall_rate = self.methods.selectExpr(
            "(zeroifnull(sum(method_declines)) + 0.5D) / (zeroifnull(sum(method_charges)) + 1)"
        ).scalar()
        decline_count = zeroifnull("customer_declines")
        charge_count = zeroifnull("customer_charges")
        if is_in_record:
            decline_count = decline_count - col("is_declined").cast("int")
            charge_count = charge_count - 1
        method_rate = _smoothed_rate(
            zeroifnull("method_declines"),
            zeroifnull("method_charges"),
            col("overall_share"),
            _METHOD_PRIOR,
        )
        enriched = skew_aware_join(
            skew_aware_join(charges, self.customers, "customer_id"),
            self.methods,
            "pm_id",
        )
        return enriched.withColumn("overall_share", overall_rate).withColumns(
            {
                "customer_odds": _log_odds(
                    _smoothed_rate(
                        decline_count, charge_count, method_rate, _CUSTOMER_PRIOR
                    )
                ),
                "method_odds": _log_odds(method_rate),
                "log_amount": log1p(greatest("amount", lit(0))),
            }
        )


def quality(predictions: DataFrame) -> dict[str, dict[str, float | None]]:
    """Compute ROC AUC and mean squared error on settled charges for the model and each baseline.

    Scores are bucketed into 10,000 bins so that the size of the ROC curve is independent of data
    volume. The AUC is therefore approximate.
    """
    score_cols = ["p_decline", "customer_share", "overall_share"]
    bins = (
        get_settled_charges(predictions)
        .unpivot("is_declined", score_cols, "scorer", "score")
        .groupBy("scorer", floor(col("score") * 10_000).alias("bin"))
        .agg(
            expr("double(count_if(is_declined)) AS declined"),
            expr("double(count_if(NOT is_declined)) AS paid"),
            expr("sum(pow(score - int(is_declined), 2)) AS error"),
        )
    )
    cumulative_paid = F.sum("paid").over(Window.partitionBy("scorer").orderBy("bin"))
    metrics = (
        bins.withColumn("outranked", cumulative_paid - col("paid") / 2)
        .groupBy("scorer")
        .agg(
            expr(
                "try_divide(sum(declined * outranked), sum(declined) * sum(paid)) AS auc"
            ),
            expr("sum(error) / sum(declined + paid) AS mse"),
        )
    )
    return {
        row.scorer: {"approx_auc": row.auc, "mse": row.mse} for row in metrics.collect()
    }


def _aggregate_charge_history(
    settled: DataFrame, group_key: str, prefix: str
) -> DataFrame:
    return settled.groupBy(group_key).agg(
        count("*").alias(f"{prefix}_charges"),
        count_if("is_declined").alias(f"{prefix}_declines"),
    )


def _smoothed_rate(
    decline_count: Column, charge_count: Column, prior_rate: Column, prior_count: int
) -> Column:
    return (decline_count + prior_rate * prior_count) / (charge_count + prior_count)


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
