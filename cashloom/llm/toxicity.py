"""A toxicity classifier trained to be insensitive to identity terms.

Abusive text often names the group it targets, so a naive classifier also learns to flag neutral
sentences about that group. Here each labelled text that mentions a group is also scored with
another group substituted, and the difference between the two logits is penalised. This is the
counterfactual logit pairing of Garg et al., "Counterfactual Fairness in Text Classification through
Robustness" (2019). The model is a sparse logistic regression over words and their stems.
"""

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    log,
    when,
    xxhash64,
)

from cashloom.llm.corpus import select_texts, clean_text_column
from cashloom.llm.words import (
    hash_strings,
    tokenize_normalised,
    is_run_start,
    find_sorted_indices,
    slices,
)
from cashloom.session import as_scratch_table

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "hispanic", "latino", "arab"),
    (
        "american",
        "mexican",
        "indian",
        "chinese",
        "japanese",
        "russian",
        "ukrainian",
        "nigerian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

# Word prefixes of these lengths are used as stems, so inflected forms share features.
_STEM_LENGTHS = (4, 5, 6)
_MAX_SWEEPS = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    ``max_examples``: the maximum number of labelled documents sampled for training.
    ``max_features``: the maximum number of top-ranked words and stems to select. Together with
    ``max_examples``, this bounds the design matrix collected to the driver.
    ``min_evidence``: the minimum G statistic for a feature's association with the label.
    ``sparsity``: the L1 penalty on the weights.
    ``fairness``: the weight of the counterfactual loss relative to the label loss; 0 disables it.
    ``swaps``: the number of counterfactuals generated per text containing ``identity_terms``.
    """

    max_examples: int = 50_000
    max_features: int = 4_096
    min_evidence: float = 11.0
    sparsity: float = 0.5
    fairness: float = 5.0
    swaps: int = 3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model: sorted feature hashes, their ``weights`` and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability that the whole ``text`` is toxic. Empty text uses only the bias."""

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            batches = slices([pa.record_batch({"text": texts})])
            logits = [self._logits(batch["text"]) for batch in batches]
            return pa.array(_sigmoid(np.concatenate([np.empty(0), *logits])))

        return predict_toxicity(clean_text_column())

    def _logits(self, texts: pa.Array) -> np.ndarray:
        _, rows, columns, values = _build_feature_matrix(texts, self.features)
        return self.bias + np.bincount(rows, self.weights[columns] * values, len(texts))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for every row, including those with null or duplicate ids."""
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that have no text or score below ``threshold``, regardless of their ids."""
    return docs.filter((clean_text_column() == "") | (model.score() < threshold))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Labels with a null in either column are ignored, and conflicting labels resolve to toxic.
    Texts are deduplicated so that a heavily duplicated page cannot make all its words predictive.
    With no training examples, every text scores just under 0.5, so none is rejected.
    """
    examples = as_scratch_table(_sample_examples(docs, labels, training.max_examples))
    n_examples, n_toxic = examples.select(
        F.count("*"), count_if(col("toxic") == 1)
    ).first()
    prior_logit = float(np.log((n_toxic + 0.9) / (n_examples - n_toxic + 1)))
    if n_toxic in (0, n_examples):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), prior_logit)

    features = _select_features(examples, n_examples, n_toxic, training)
    design_matrix = examples.mapInArrow(
        partial(_build_design_rows, features, training),
        "target double, weight double, columns array<int>, values array<float>",
    )
    *weights, bias = _run_coordinate_descent(
        design_matrix.toArrow(), len(features), prior_logit, training.sparsity
    )
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        features[nonzero_indices], np.array(weights)[nonzero_indices], float(bias)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    # Keep only the max text per doc_id so that duplicate ids cannot exceed the sample limit.
    labelled_docs = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    examples = labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return examples.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the features (by default, all observed) and a COO matrix as (rows, columns, values)."""
    words = tokenize_normalised(texts)
    stems = (
        pc.utf8_slice_codeunits(words.distinct, 0, length) for length in _STEM_LENGTHS
    )
    feature_hashes = np.stack(
        [
            hash_strings(terms) + np.uint64(i)
            for i, terms in enumerate([words.distinct, *stems])
        ]
    )
    if features is None:
        sorted_hashes = np.sort(feature_hashes, axis=None)
        features = sorted_hashes[is_run_start(sorted_hashes)]
    columns = find_sorted_indices(features, feature_hashes)
    in_vocab_indices = np.flatnonzero((columns >= 0).any(axis=0)[words.codes])
    columns = columns[:, words.codes[in_vocab_indices]]
    flat_indices = (words.owners()[in_vocab_indices] * len(features) + columns)[
        columns >= 0
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return (
        features,
        *np.divmod(flat_indices, max(len(features), 1)),
        np.log2(1 + counts),
    )


def _select_features(
    examples: DataFrame, n_examples: int, n_toxic: int, training: TrainingConfig
) -> np.ndarray:
    """Select the top features by G statistic, plus the features of all identity terms."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, rows, columns, _ = _build_feature_matrix(batch["text"])
            is_toxic = batch["toxic"].to_numpy()[rows] == 1
            yield pa.record_batch(
                {
                    "feature": features.view(np.int64),
                    "toxic": np.bincount(columns[is_toxic], minlength=len(features)),
                    "clean": np.bincount(columns[~is_toxic], minlength=len(features)),
                }
            )

    def sum_g_terms(toxic_freq: Column, clean_freq: Column) -> Column:
        class_stats = (
            (toxic_freq, n_toxic / n_examples),
            (clean_freq, 1 - n_toxic / n_examples),
        )
        return sum(
            when(
                observed > 0,
                2 * observed * log(observed / (toxic_freq + clean_freq) / prior),
            ).otherwise(0)
            for observed, prior in class_stats
        )

    toxic_freq = F.sum("toxic")
    clean_freq = F.sum("clean")
    g_statistic = sum_g_terms(toxic_freq, clean_freq) + sum_g_terms(
        n_toxic - toxic_freq, n_examples - n_toxic - clean_freq
    )
    top_features = (
        examples.mapInArrow(count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(g_statistic.alias("evidence"))
        .filter(col("evidence") >= training.min_evidence)
        .orderBy(desc("evidence"), "feature")
        .take(training.max_features)
    )
    identity_text = " ".join(
        term for group in training.identity_terms for term in group
    )
    return np.union1d(
        np.array([row.feature for row in top_features], np.int64).view(np.uint64),
        _build_feature_matrix(pa.array([identity_text]))[0],
    )


def generate_counterfactuals(
    text: str, term_groups: Sequence[Sequence[str]], count: int
) -> list[str]:
    """Generate ``count`` variants of a text, swapping each identity term within its group."""
    alternatives = {
        term: [other for other in group if other != term]
        for group in term_groups
        for term in group
    }
    tokens = re.split(r"(\w+)", text)
    matched_terms = sorted(
        term for term in {token.lower() for token in tokens} if alternatives.get(term)
    )
    rng = random.Random(text)
    swaps = [
        {term: rng.choice(alternatives[term]) for term in matched_terms}
        for _ in range(count)
    ]
    return [
        "".join(swap.get(token.lower(), token) for token in tokens)
        for swap in swaps
        if swap
    ]


def _build_design_rows(
    features: np.ndarray, training: TrainingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a sparse row for each example and one for its difference from each counterfactual.

    The last column is the bias. Difference rows have a target of 1/2, which makes the logistic
    loss a smooth absolute value of the gap between the two logits.
    """

    def vectorize(texts: pa.Array) -> Iterator[np.ndarray]:
        _, rows, columns, values = _build_feature_matrix(texts, features)
        row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        for row_slice in map(slice, row_offsets, row_offsets[1:]):
            vector = np.zeros(len(features) + 1, np.float32)
            vector[columns[row_slice]], vector[-1] = values[row_slice], 1
            yield vector

    def build_sparse_row(target: float, weight: float, vector: np.ndarray) -> dict:
        columns = np.flatnonzero(vector).astype(np.int32)
        return {
            "target": target,
            "weight": weight,
            "columns": columns,
            "values": vector[columns],
        }

    term_pattern = "|".join(
        re.escape(term) for group in training.identity_terms for term in group
    )
    for batch in slices(batches):
        texts, rows = batch["text"], []
        may_contain_term = pc.match_substring_regex(
            texts, rf"(?i)(^|\PL)({term_pattern})($|\PL)"
        ).to_pylist()
        for i, (vector, label) in enumerate(
            zip(vectorize(texts), batch["toxic"].to_pylist())
        ):
            rows.append(build_sparse_row(float(label), 1.0, vector))
            if training.fairness and may_contain_term[i]:
                text = texts[i].as_py()
                counterfactuals = generate_counterfactuals(
                    text, training.identity_terms, training.swaps
                )
                for counterfactual_vector in vectorize(
                    pa.array(counterfactuals, pa.string())
                ):
                    rows.append(
                        build_sparse_row(
                            0.5,
                            training.fairness / training.swaps,
                            vector - counterfactual_vector,
                        )
                    )
        yield pa.RecordBatch.from_pylist(rows)


def _to_csc(
    design_matrix: pa.Table, n_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the design matrix to CSC format: (row indices, values, column offsets).

    The output arrays are filled batch by batch to keep memory use close to the size of the result.
    """
    batches = design_matrix.to_batches(max_chunksize=1_000)
    columns_by_batch = [batch["columns"].flatten().to_numpy() for batch in batches]
    column_offsets = np.cumsum(
        [
            0,
            *sum(
                np.bincount(columns, minlength=n_columns)
                for columns in columns_by_batch
            ),
        ]
    )
    rows = np.empty(column_offsets[-1], np.int32)
    values = np.empty(column_offsets[-1], np.float32)
    write_offsets = column_offsets[:-1].copy()
    row_offset = 0
    for batch, columns in zip(batches, columns_by_batch):
        order = np.argsort(columns, kind="stable")
        counts = np.bincount(columns, minlength=n_columns)
        write_offsets += counts
        output_indices = np.repeat(
            write_offsets - np.cumsum(counts), counts
        ) + np.arange(len(columns))
        rows[output_indices] = (
            row_offset + pc.list_parent_indices(batch["columns"]).to_numpy()[order]
        )
        values[output_indices] = batch["values"].flatten().to_numpy()[order]
        row_offset += len(batch)
    return rows, values, column_offsets


def _run_coordinate_descent(
    design_matrix: pa.Table, n_features: int, prior_logit: float, l1_penalty: float
) -> np.ndarray:
    """Minimise the L1-regularised logistic loss with coordinate-wise Newton steps."""
    targets = design_matrix["target"].to_numpy()
    sample_weights = design_matrix["weight"].to_numpy()
    rows, values, column_offsets = _to_csc(design_matrix, n_features + 1)

    weights = np.zeros(n_features + 1)
    logits = np.zeros(len(design_matrix))
    weights[n_features] = logits[rows[column_offsets[n_features] :]] = prior_logit
    for sweep in range(_MAX_SWEEPS):
        # Zero weights rarely become active again, so only revisit them on periodic full sweeps.
        is_full_sweep = sweep % 10 == 0
        prev_weights = weights.copy()
        for column in (
            range(n_features + 1) if is_full_sweep else np.flatnonzero(weights)
        ):
            column_slice = slice(column_offsets[column], column_offsets[column + 1])
            row_indices = rows[column_slice]
            column_values = values[column_slice]
            probs = _sigmoid(logits[row_indices])
            weighted_values = sample_weights[row_indices] * column_values
            curvature = (
                np.sum(weighted_values * column_values * probs * (1 - probs)) + 1
            )
            unpenalised_weight = (
                weights[column]
                - np.sum(weighted_values * (probs - targets[row_indices])) / curvature
            )
            shrinkage = l1_penalty / curvature if column < n_features else 0
            proposed_weight = np.sign(unpenalised_weight) * max(
                abs(unpenalised_weight) - shrinkage, 0
            )
            step = min(max(proposed_weight - weights[column], -0.5), 0.5)
            weights[column] += step
            logits[row_indices] += step * column_values
        if is_full_sweep and np.abs(weights - prev_weights).max() < 1e-3:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
