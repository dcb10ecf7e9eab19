"""Exact similarity joins that avoid an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    struct,
    transform,
    xxhash64,
)

from cashloom.operators.joins import skew_aware_join, salted_join, force_shuffle_join
from cashloom.operators.running import WindowPass, with_row_number, position, running
from cashloom.session import materialize

# Approximate block size used when expanding duplicate sets into pairs.
_COPIES_PER_BLOCK = 256


def match_within_one_edit(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Return all (typed, known, distance) string pairs with an edit distance of at most 1.

    Each input has a single column, named ``typed`` and ``known`` respectively. A known string is
    indexed in full and once per single-character deletion. The deletion position is part of the
    join key, so the join has no false positives and needs no verification step.
    """
    exact_key_sql = "array(struct(0 AS gap, known AS rest))"
    index = _distinct_non_empty(known).select(
        "known", inline(concat(expr(exact_key_sql), _deletion_variants("known")))
    )
    exact_or_deletion_keys = expr(
        "transform(sequence(0, length(typed) + 1), at -> struct(at AS gap, typed AS rest))"
    )
    substitution_keys = _deletion_variants("typed")
    insertion_keys = transform(
        substitution_keys, lambda variant: variant.withField("gap", lit(0))
    )
    probes = _distinct_non_empty(typed).select(
        "typed",
        inline(concat(exact_or_deletion_keys, substitution_keys, insertion_keys)),
    )
    return (
        probes.join(force_shuffle_join(index), ["gap", "rest"])
        .selectExpr("typed", "known", "IF(typed = known, 0, 1) AS distance")
        .distinct()
    )


def adjacent_transpositions(text: str) -> Column:
    """Return an array of a column's adjacent-character swaps, excluding the original string."""
    swap_sql = f"overlay({text} PLACING reverse(substring({text}, at, 2)) FROM at)"
    positions_sql = f"sequence(1, greatest(length({text}), 1))"
    return expr(f"array_remove(transform({positions_sql}, at -> {swap_sql}), {text})")


def _distinct_non_empty(df: DataFrame) -> DataFrame:
    return df.filter(length(df.columns[0]) > 0).distinct()


def _deletion_variants(text: str) -> Column:
    deletion_sql = f"overlay({text} PLACING '' FROM at FOR 1)"
    positions_sql = f"sequence(1, length({text}))"
    return expr(
        f"transform({positions_sql}, at -> struct(at AS gap, {deletion_sql} AS rest))"
    )


def find_similar_sets(
    items: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``items`` has rows of (id, item), where an item is a number or a string. The result has (id,
    other_id, shared, similarity), with the lower id first. Identical sets are deduplicated by a
    128-bit digest before comparison, using the lowest id as the representative.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    items = materialize(items.distinct())
    sets = materialize(_group_identical_sets(items, min_size))
    representatives = sets.filter("id = original")
    tokens = skew_aware_join(items, representatives.select("id", "size"), "id", "inner")

    shared_tokens = materialize(
        skew_aware_join(tokens, _index_shared_items(tokens), "item", "inner")
    )
    verified_pairs = _with_overlap(
        _generate_candidate_pairs(shared_tokens, threshold), shared_tokens
    ).filter(
        f"shared * {threshold.denominator} >= (sizes - shared) * {threshold.numerator}"
    )
    identical_pairs = representatives.filter("copies > 1").selectExpr(
        "id", "id AS other_id", "2 * size AS sizes", "size AS shared"
    )
    return _expand_to_duplicates(verified_pairs.unionByName(identical_pairs), sets)


def _group_identical_sets(items: DataFrame, min_size: int) -> DataFrame:
    """Return each set's size, and the lowest id and member count of its duplicate group."""
    digest_parts = (bit_xor(xxhash64(lit(seed), "item")) for seed in (1, 2))
    sets = (
        items.groupBy("id")
        .agg(count("*").alias("size"), struct(*digest_parts).alias("digest"))
        .filter(col("size") >= min_size)
    )
    duplicate_groups = sets.groupBy("size", "digest").agg(
        F.min("id").alias("original"), count("*").alias("copies")
    )
    return skew_aware_join(sets, duplicate_groups, ["size", "digest"]).drop("digest")


def _index_shared_items(tokens: DataFrame) -> DataFrame:
    """Return items in multiple sets, with ``frequency``, lowest set id and index in that set."""
    item_counts = tokens.groupBy("item").agg(
        count("*").alias("frequency"), F.min("id").alias("owner")
    )
    return with_row_number(
        materialize(item_counts.filter("frequency > 1")), ["owner"], ["item"], "bit"
    )


def _generate_candidate_pairs(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a superset of the similar pairs by prefix filtering (Wang, Li and Feng, SIGMOD 2012).

    Each set's items are sorted by ascending frequency. If two sets share n items, the first k of
    those (``witnesses``) are followed by at least n - k items in both lists. The join therefore
    needs only the rare items and skips the frequent ones, which would make it nearly a cross join.
    """
    num = threshold.numerator
    denom = threshold.denominator

    def min_overlap_sql(size_sum: str) -> str:
        return f"(({size_sum}) * {num} + {num + denom - 1}) div {num + denom}"

    # `reach` is an upper bound on two sets' overlap if this item is among the first k they share.
    reverse_window = WindowPass(
        ["frequency", "item"], {"tail": position()}, descending=True
    )
    prefixes = materialize(
        running(tokens, ["id"], reverse_window)
        .selectExpr("item", "id", "size", "tail", "tail + size div 10 AS reach")
        .filter(f"reach * {denom} >= size * {num}")
    )
    # Matching a set at least as large requires more overlap, so the smaller set's prefix is shorter.
    smaller = prefixes.filter(f"reach >= {min_overlap_sql('2 * size')}")
    larger = prefixes.drop("reach").toDF("item", "other_id", "other_size", "other_tail")
    return (
        salted_join(smaller, larger, "item")
        .filter("size < other_size OR (size = other_size AND id < other_id)")
        .withColumn("sizes", expr("size + other_size"))
        .withColumn("needed", expr(min_overlap_sql("sizes")))
        .filter("least(size, reach, other_tail + size div 10) >= needed")
        .groupBy(
            "id",
            "other_id",
            "sizes",
            expr("least(needed, 1 + size div 10) AS witnesses"),
        )
        .count()
        .filter("count >= witnesses")
        .select("id", "other_id", "sizes")
    )


def _with_overlap(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Count the items ``shared`` by each pair, using 64-bit masks.

    Most items of near-duplicate sets have the same ``owner``, so each set needs only a few masks.
    """
    masks = tokens.groupBy("id", "owner", expr("bit div 64 AS word")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS mask")
    )
    other_masks = masks.withColumnsRenamed({"id": "other_id", "mask": "other_mask"})
    pairs_with_masks = skew_aware_join(pairs, masks, "id", "inner")
    return (
        skew_aware_join(
            pairs_with_masks, other_masks, ["other_id", "owner", "word"], "inner"
        )
        .groupBy(*pairs.columns)
        .agg(expr("sum(bit_count(mask & other_mask)) AS shared"))
    )


def _expand_to_duplicates(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand representative pairs to all duplicates, in blocks to avoid skew from large groups."""
    num_blocks_sql = f"(1 + copies div {_COPIES_PER_BLOCK})"
    for id_col in ("id", "other_id"):
        blocks = sets.filter("id = original").selectExpr(
            f"id AS {id_col}",
            f"explode(sequence(1, {num_blocks_sql})) AS {id_col}_block",
        )
        pairs = skew_aware_join(pairs, blocks, id_col, "inner")
    pairs = pairs.repartition("id", "id_block", "other_id", "other_id_block")
    for id_col in ("id", "other_id"):
        members = sets.selectExpr(
            f"original AS {id_col}",
            f"1 + pmod(hash(id), {num_blocks_sql}) AS {id_col}_block",
            f"id AS {id_col}_copy",
        )
        pairs = pairs.join(members, [id_col, f"{id_col}_block"])
    return pairs.filter("id != other_id OR id_copy < other_id_copy").selectExpr(
        "least(id_copy, other_id_copy) AS id",
        "greatest(id_copy, other_id_copy) AS other_id",
        "shared",
        "shared / (sizes - shared) AS similarity",
    )
