"""Suggest payers for lines whose account code and phone number match no customer.

Payers often reuse the same wrong code, relative's phone or unusual amount. A history table built
from resolved lines stores the most frequent payer for each such match key. Directory lookups add
customers with similar codes, to catch typos, and the phone number's most recent holder. A logistic
regression trained on manually resolved lines weights these features.

The history, directories and features all grow with the customer count, so none is broadcast.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from cashloom.functions.text import clean_code
from cashloom.models.logistic import Logistic
from cashloom.operators import payers
from cashloom.operators.allocation import LINE_KEY
from cashloom.operators.joins import skew_aware_join, salted_join, force_shuffle_join
from cashloom.operators.similarity import adjacent_transpositions
from cashloom.reports.suspense import fuzzy_match_customers
from cashloom.session import materialize
from cashloom.sources.filesystem import Folder

# Match key expression for each feature, looked up in either the payer history or the directories.
_HISTORY_FEATURES = {
    "used_code": "custcode",
    "used_phone": "phone_number",
    "used_amount": "string(amount)",
}
_DIRECTORY_FEATURES = {
    "near_code": "typed",
    "swapped_code": "typed",
    "former_phone": "dn_num",
}
_FEATURES = _HISTORY_FEATURES | _DIRECTORY_FEATURES

# Without manually resolved examples, use equal weights except for a lower one on the amount.
_DEFAULT_MODEL = Logistic(-3.0, dict.fromkeys(_FEATURES, 4.0) | {"used_amount": 1.0})

# At inference time, all lines are in the same fold.
_SINGLE_FOLD = "true"


@dataclass(frozen=True)
class PayerMatcher:
    """The most frequent payer per match key, and the regression that scores candidates."""

    memory: DataFrame
    regression: Logistic

    @classmethod
    def train(
        cls,
        lines: DataFrame,
        customers: DataFrame,
        phone_services: DataFrame,
        model_dir: str,
    ) -> "PayerMatcher":
        """Train on the ``lines`` with a known payer and save the model to a new ``model_dir``."""
        spark = lines.sparkSession
        customer_ids = force_shuffle_join(customers.select("customer_id"))
        with_payer = lines.filter("customer_id IS NOT NULL").drop(
            "processed", "err_message"
        )
        labelled = materialize(
            skew_aware_join(with_payer, customer_ids, "customer_id", "left_semi")
        )
        _build_payer_history(labelled, _SINGLE_FOLD).write.parquet(
            f"{model_dir}/memory"
        )

        # To avoid target leakage, split the files into two folds that each use the other's history.
        fold_sql = "xxhash64(file_id) < 0"
        unmatched = materialize(
            payers.find_unmatched_lines(labelled, customers, phone_services)
        )
        history = _build_payer_history(labelled, fold=fold_sql)
        features = _build_candidate_features(
            unmatched, history, f"NOT {fold_sql}", customers, phone_services
        )
        training_df = features.join(
            force_shuffle_join(unmatched), list(LINE_KEY)
        ).withColumn("is_payer", col("candidate") == col("customer_id"))
        _DEFAULT_MODEL.fitted_to(training_df, "is_payer").save(Folder(spark, model_dir))
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PayerMatcher":
        """Load a model saved by `train`."""
        return cls(
            spark.read.parquet(f"{model_dir}/memory"),
            Logistic.load(Folder(spark, model_dir)),
        )

    def suggest(
        self, unmatched: DataFrame, customers: DataFrame, phone_services: DataFrame
    ) -> DataFrame:
        """Add ``suggested_id`` and ``confidence`` to unmatched lines; null if no candidate exists."""
        best_matches = (
            _build_candidate_features(
                unmatched, self.memory, _SINGLE_FOLD, customers, phone_services
            )
            .withColumn("confidence", self.regression.probability())
            .groupBy(*LINE_KEY)
            .agg(
                expr(
                    "min_by(candidate, struct(-confidence, candidate)) AS suggested_id"
                ),
                F.max("confidence").alias("confidence"),
            )
        )
        return unmatched.join(force_shuffle_join(best_matches), list(LINE_KEY), "left")


def quality(predictions: DataFrame, customers: DataFrame) -> dict[str, int]:
    """Count correct predictions on labelled lines for the model and a nearest-code baseline."""
    labelled = predictions.filter("customer_id IS NOT NULL").withColumn(
        "typed", clean_code("custcode")
    )
    nearest_matches = (
        fuzzy_match_customers(labelled, _build_code_lookup(customers))
        .groupBy("typed")
        .agg(expr("min_by(customer_id, struct(distance, customer_id)) AS nearest_id"))
    )
    metrics = skew_aware_join(
        labelled, force_shuffle_join(nearest_matches), "typed"
    ).selectExpr(
        "count(*) AS lines",
        "count_if(suggested_id = customer_id) AS model_hits",
        "count_if(nearest_id = customer_id) AS baseline_hits",
    )
    return metrics.first().asDict()


def _unpivot_match_keys(
    lines: DataFrame, match_keys: dict[str, str], *id_exprs: str
) -> DataFrame:
    stack_args = ", ".join(
        f"'{feature}', {key_sql}" for feature, key_sql in match_keys.items()
    )
    return lines.selectExpr(
        *id_exprs, f"stack({len(match_keys)}, {stack_args}) AS (kind, clue)"
    ).dropna()


def _build_payer_history(labelled: DataFrame, fold: str) -> DataFrame:
    """Return the top payer per ``fold`` and match key. ``strength`` grows with count and share."""
    return (
        _unpivot_match_keys(
            labelled, _HISTORY_FEATURES, "customer_id", f"{fold} AS fold"
        )
        .groupBy("fold", "kind", "clue", "customer_id")
        .count()
        .groupBy("fold", "kind", "clue")
        .agg(
            expr("min_by(customer_id, struct(-count, customer_id)) AS candidate"),
            expr("max(count) / (sum(count) + 1) AS strength"),
        )
    )


def _build_code_lookup(customers: DataFrame) -> DataFrame:
    """Map each cleaned code to its lowest ``customer_id``, consistent with payer resolution."""
    return customers.groupBy(clean_code("custcode").alias("custcode")).agg(
        F.min("customer_id").alias("customer_id")
    )


def _find_directory_candidates(
    unmatched: DataFrame, customers: DataFrame, phone_services: DataFrame
) -> DataFrame:
    """Find the candidates for each directory match key, splitting a ``strength`` of 1 evenly."""
    code_lookup = _build_code_lookup(customers)
    transposed_codes = unmatched.select(
        "typed", explode(adjacent_transpositions("typed")).alias("custcode")
    )
    services = phone_services.filter("customer_id IS NOT NULL")
    latest_holders = (
        skew_aware_join(
            services,
            force_shuffle_join(unmatched.select("dn_num").distinct()),
            "dn_num",
            "left_semi",
        )
        .groupBy("dn_num")
        .agg(
            expr("max(struct(cs_deactiv_date, customer_id)).customer_id AS customer_id")
        )
    )
    matches_by_feature = {
        "near_code": fuzzy_match_customers(unmatched, code_lookup),
        "swapped_code": skew_aware_join(
            transposed_codes.distinct(),
            force_shuffle_join(code_lookup),
            "custcode",
            "inner",
        ),
        "former_phone": latest_holders,
    }
    candidate_dfs = [
        df.selectExpr(
            f"'{feature}' AS kind",
            f"{_FEATURES[feature]} AS clue",
            "customer_id AS candidate",
        )
        for feature, df in matches_by_feature.items()
    ]
    candidates = materialize(
        reduce(DataFrame.unionByName, candidate_dfs).dropna().distinct()
    )
    strengths = candidates.groupBy("kind", "clue").agg(
        (1 / count("*")).alias("strength")
    )
    return skew_aware_join(candidates, force_shuffle_join(strengths), ["kind", "clue"])


def _build_candidate_features(
    unmatched: DataFrame,
    history: DataFrame,
    fold: str,
    customers: DataFrame,
    phone_services: DataFrame,
) -> DataFrame:
    """Return each feature's match strength per line and ``candidate``, for existing customers only."""
    unmatched = unmatched.withColumn("typed", clean_code("custcode"))
    history_keys = _unpivot_match_keys(
        unmatched, _HISTORY_FEATURES, *LINE_KEY, f"{fold} AS fold"
    )
    history_matches = skew_aware_join(
        history_keys, force_shuffle_join(history), ["fold", "kind", "clue"], "inner"
    ).drop("fold")
    directory_keys = _unpivot_match_keys(unmatched, _DIRECTORY_FEATURES, *LINE_KEY)
    directory_candidates = _find_directory_candidates(
        unmatched, customers, phone_services
    )
    matches = history_matches.unionByName(
        salted_join(
            force_shuffle_join(directory_keys), directory_candidates, ["kind", "clue"]
        )
    )
    customer_ids = force_shuffle_join(customers.selectExpr("customer_id AS candidate"))
    return (
        skew_aware_join(matches, customer_ids, "candidate", "left_semi")
        .groupBy(*LINE_KEY, "candidate")
        .agg(
            *(
                expr(f"max(IF(kind = '{feature}', strength, 0)) AS {feature}")
                for feature in _FEATURES
            )
        )
    )
