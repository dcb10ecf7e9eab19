"""An interpolated modified Kneser-Ney n-gram model for scoring documents by perplexity.

Estimation follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998), with no pruning or quantisation. Text is split on ASCII whitespace, A-Z is
lowercased, and an end-of-text token is appended.

Counting takes one shuffle for the vocabulary and one per order, from highest to lowest. Tasks
pre-aggregate their n-grams and partition them into shards by context. Each context therefore lies
in a single shard, and its distinct n-grams are bounded by the vocabulary size. Each shard is
written as sorted hash arrays (see `cashloom.llm.ngram_tables`), and its suffixes are the input to
the next lower order. Scoring memory-maps the arrays and needs no shuffle.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from cashloom.llm.corpus import id_field_ddl, select_texts
from cashloom.llm.ngram_tables import (
    BEGIN,
    COUNT,
    FOLLOWERS,
    TOTAL,
    ShardLayout,
    MappedTables,
    from_halves,
    pack_ngrams,
    pack_words,
    unpack_block,
    write_ngram_shard,
    write_vocabulary_shard,
)
from cashloom.llm.words import (
    TokenizedTexts,
    hash_strings,
    is_run_start,
    tokenize_whitespace,
    slices,
)
from cashloom.sources.filesystem import Folder

# Words never contain spaces, so a space is a safe end-of-text sentinel.
_END_TOKEN = " "
_BLOCK_SCHEMA = "shard long, entries long, block binary"
_SLICE_BYTES = 2**23
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class OrderTotals:
    """Statistics for one order: distinct n-grams, total count, and counts of counts 1 to 4."""

    grams: int = 0
    total: int = 0
    with_count: Sequence[int] = (0, 0, 0, 0)

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 1, 2 and 3+."""
        n = self.with_count
        if all(n):
            scale = n[0] / (n[0] + 2 * n[1])
            estimate = np.array(
                [k - (k + 1) * scale * n[k] / n[k - 1] for k in (1, 2, 3)]
            )
            if (estimate > 0).all():
                return estimate
        return np.array(_FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class LanguageModel:
    """A stored model: its shard ``layout``, number of training ``tokens``, and per-order totals."""

    layout: ShardLayout
    tokens: int
    orders: Sequence[OrderTotals]

    @property
    def words(self) -> int:
        """The number of distinct training tokens."""
        return self.orders[0].grams

    def probabilities(self, tables: MappedTables, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last word | context) per n-gram. Out-of-vocabulary words count as one word."""
        last_words = pa.array(ngrams[-1]).dictionary_encode()
        probs = self._unigrams(tables, last_words.dictionary.to_numpy())[
            last_words.indices.to_numpy()
        ]
        for order, totals in enumerate(self.orders[1:], 2):
            probs = tables.interpolate(
                ngrams[-order:],
                probs,
                partial(_compute_interpolation_weights, totals.discounts),
            )
        return probs

    def _unigrams(self, tables: MappedTables, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities. The empty context spans all shards, so use order totals."""
        totals = self.orders[0]
        discounts = self.orders[0].discounts
        n1, n2, *_ = totals.with_count
        discount_mass = discounts @ (n1, n2, totals.grams - n1 - n2)
        uniform_prob = (discount_mass / totals.total if totals.total else 1) / (
            self.words + 1
        )

        def compute_weights(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return _apply_discounts(discounts, tallies) / totals.total, np.ones(
                len(tallies)
            )

        return tables.interpolate(
            ids[np.newaxis], np.full(len(ids), uniform_prob), compute_weights
        )


def _apply_discounts(discounts: np.ndarray, tallies: np.ndarray) -> np.ndarray:
    counts = tallies[:, COUNT]
    return counts - discounts[np.minimum(counts, 3) - 1]


def _compute_interpolation_weights(
    discounts: np.ndarray, tallies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    discount_mass = tallies[:, FOLLOWERS] @ discounts
    total = tallies[:, TOTAL]
    return _apply_discounts(discounts, tallies) / total, discount_mass / total


def fit_language_model(
    docs: DataFrame, folder: str, order: int = 3, shard_tokens: int = 2_000_000
) -> LanguageModel:
    """Count all n-grams of ``docs`` up to ``order`` and write the model to a new shared folder.

    At least one shard is allocated per ``shard_tokens`` tokens. Ids are ignored and rows are not
    deduplicated. A model trained on an empty corpus assigns probability 1 to every token.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.create()

    # Size the vocabulary for 100 new words per document, several times the typical rate.
    layout = ShardLayout(
        target.uri, _required_shard_bits(texts.count() * 100 / shard_tokens)
    )
    num_tokens, max_id = _store_vocabulary(texts, layout, shard_tokens)
    if max_id >= 2**32:
        raise ValueError("the vocabulary has more words than 32-bit ids can name")
    layout = replace(
        layout,
        gram_shard_bits=_required_shard_bits(num_tokens / shard_tokens),
        id_bits=max_id.bit_length(),
    )
    layout.publish(spark, layout.table())

    blocks = texts.mapInArrow(
        partial(_extract_ngram_blocks, layout, order), _BLOCK_SCHEMA
    )
    for n in range(order, 0, -1):
        write_shards = partial(_store_order, layout, n, shard_tokens)
        blocks = _repartition_by_shard(blocks, layout.gram_shard_bits).mapInArrow(
            write_shards, _BLOCK_SCHEMA
        )
    blocks.write.format("noop").mode("append").save()

    for n in range(1, order + 1):
        layout.publish(spark, layout.table(n))
    totals = (
        _compute_order_totals(spark, layout) if num_tokens else [OrderTotals()] * order
    )
    return LanguageModel(layout, num_tokens, totals)


def _required_shard_bits(num_shards: float) -> int:
    return math.ceil(math.log2(max(num_shards, 1)))


def _repartition_by_shard(blocks: DataFrame, shard_bits: int) -> DataFrame:
    partitioned = blocks.repartitionById(2**shard_bits, col("shard").cast("int"))
    return partitioned.sortWithinPartitions("shard")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = tokenize_whitespace(texts)
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([_END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, words.bounds[1:], len(words.distinct)),
        words.bounds + np.arange(len(words.bounds)),
    )


def _build_ngrams(tokens: TokenizedTexts, ids: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token, with one row of ids per n-gram position."""
    ngrams = np.empty((order, len(tokens.codes)), np.uint32)
    ngrams[-1] = ids[tokens.codes]
    for position in reversed(range(order - 1)):
        ngrams[position, 1:] = ngrams[position + 1, :-1]
        ngrams[position, tokens.bounds[:-1]] = BEGIN
    return ngrams


def _store_vocabulary(
    texts: DataFrame, layout: ShardLayout, shard_tokens: int
) -> tuple[int, int]:
    """Count words and write the vocabulary. Return the token count and the maximum word id."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 * _SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            yield pack_words(
                layout, hash_strings(tokens.distinct), np.bincount(tokens.codes)
            )

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, hashes, _, counts in _aggregate_shards(
            batches, 2, from_halves, shard_tokens
        ):
            max_id = write_vocabulary_shard(layout, shard, hashes, counts)
            yield pa.record_batch({"tokens": [counts.sum()], "highest": [max_id]})

    num_tokens, max_id = (
        _repartition_by_shard(
            texts.mapInArrow(count_words, _BLOCK_SCHEMA), layout.word_shard_bits
        )
        .mapInArrow(write_shards, "tokens long, highest long")
        .select(F.sum("tokens"), F.max("highest"))
        .first()
    )
    return num_tokens or 0, max_id or BEGIN


def _extract_ngram_blocks(
    layout: ShardLayout, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tables = MappedTables(layout)
    for batch in slices(batches, _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        ids, _ = tables.words(hash_strings(tokens.distinct))
        ones = np.ones(len(tokens.codes), np.int64)
        yield pack_ngrams(layout, _build_ngrams(tokens, ids, order), ones)


def _store_order(
    layout: ShardLayout,
    order: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write the shards for one n-gram order and yield the blocks for the next lower order."""

    def compute_keys(ngrams: np.ndarray) -> np.ndarray:
        return layout.gram_shards_and_keys(ngrams)[1]

    for shard, keys, ngrams, counts in _aggregate_shards(
        batches, order, compute_keys, shard_tokens
    ):
        write_ngram_shard(layout, order, shard, keys, counts)
        summary = {"order": order, "grams": len(counts), "total": int(counts.sum())}
        summary["with_count"] = [
            int(np.count_nonzero(counts == k)) for k in (1, 2, 3, 4)
        ]
        layout.write({f"totals/{order}-{shard}.json": json.dumps(summary).encode()})
        if order > 1:
            # Suffixes use continuation counts (the number of distinct preceding words). At the
            # start of a text there is no preceding word, so keep the raw count.
            suffix_counts = np.where(ngrams[1] == BEGIN, counts, 1)
            yield pack_ngrams(layout, ngrams[1:], suffix_counts)


def _aggregate_shards(
    batches: Iterable[pa.RecordBatch],
    width: int,
    key_func: Callable[[np.ndarray], np.ndarray],
    shard_tokens: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (shard, sorted keys, columns, total counts) for the distinct entries of each shard.

    Duplicates are merged incrementally, so skew from a very frequent context needs no extra memory.
    """

    def merge_blocks(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, ...]:
        columns, counts = map(np.hstack, zip(*buffer))
        buffer.clear()
        order = np.argsort(keys := key_func(columns))
        starts = np.flatnonzero(is_run_start(keys[order]))
        unique_indices = order[starts]
        return (
            keys[unique_indices],
            columns.take(unique_indices, axis=1),
            np.add.reduceat(counts[order], starts),
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, blocks in groupby(rows, itemgetter("shard")):
        buffer, num_unmerged = [], 0
        for block in blocks:
            buffer.append(unpack_block(block["block"], block["entries"], width))
            num_unmerged += block["entries"]
            if num_unmerged > 2 * shard_tokens:
                buffer, num_unmerged = [merge_blocks(buffer)[1:]], 0
        yield shard, *merge_blocks(buffer)


def _compute_order_totals(
    spark: SparkSession, layout: ShardLayout
) -> list[OrderTotals]:
    schema = "order int, grams long, total long, with_count array<long>"
    shard_totals = spark.read.schema(schema).json(f"{layout.folder}/totals")
    counts_of_counts = array(*(F.sum(col("with_count")[k]) for k in range(4)))
    order_totals = shard_totals.groupBy("order").agg(
        F.sum("grams"), F.sum("total"), counts_of_counts
    )
    return [OrderTotals(*totals) for _, *totals in sorted(order_totals.collect())]


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for every row.

    ``score`` is the log10 probability of the text. ``base_score`` is its log10 probability under a
    unigram model with add-one smoothing. ``n_known`` counts the in-vocabulary tokens. A null or
    empty text consists of only the end token. Ids may be null or duplicated.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = MappedTables(model.layout)
        for batch in slices(batches, _SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            ids, counts = tables.words(hash_strings(tokens.distinct))
            base_log_probs = np.log10((counts + 1) / (model.tokens + model.words + 1))
            probs = model.probabilities(
                tables, _build_ngrams(tokens, ids, len(model.orders))
            )
            sum_per_doc = partial(np.add.reduceat, indices=tokens.bounds[:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.counts,
                    "n_known": sum_per_doc((counts > 0)[tokens.codes], dtype=np.int64),
                    "base_score": sum_per_doc(base_log_probs[tokens.codes]),
                    "score": sum_per_doc(np.log10(probs)),
                }
            )

    schema = f"{id_field_ddl(docs)}, n_tokens long, n_known long, base_score double, score double"
    scored = select_texts(docs).mapInArrow(score_partition, schema)
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
