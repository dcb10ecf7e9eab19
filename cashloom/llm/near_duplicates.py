"""Near-duplicate detection and deduplication of documents.

Two documents share an edge if the Jaccard similarity of their shingle sets meets the threshold,
and each connected component is a duplicate group. Candidate pairs come from tensored MinHash
tables (see `cashloom.llm.minhash`), and each edge is verified on the full shingle sets. Large
groups are connected without an all-pairs comparison:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is compared with the most central node of its buckets, which connects most groups.
3. The remaining candidates share a bucket but not yet a group. All tables with the same left
   half key are searched together, in bounded-size tiles that emit each pair passing the prefilter
   once. Bucket sizes are not capped.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from cashloom.llm.corpus import (
    id_field_ddl,
    filter_by_row_keys,
    row_key,
    materialize_for_join,
    clean_text_column,
)
from cashloom.llm.minhash import (
    SimilarityConfig,
    passes_prefilter,
    iter_candidate_pairs,
    build_shingle_sets,
    compute_signatures,
)
from cashloom.llm.words import slices
from cashloom.operators.graphs import connected_components
from cashloom.operators.joins import skew_aware_join
from cashloom.session import as_scratch_table

# Approximate maximum number of nodes on each side of a tile.
_BLOCK_NODES = 1_000


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. ``component_id`` is the minimum
    ``doc_id`` in the row's group, and ``kept`` is true if it equals the row's own id. A text with
    no words matches nothing. Each row is grouped by its own text, so ids need not be unique. Null
    ids sort last, so ``component_id`` is null only if every id in the group is null.
    """
    return _assign_groups(docs, similarity).select(
        "row_key.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        col("row_key.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per duplicate group, choosing one with the minimum ``doc_id``.

    Texts with no words are not duplicates of each other, so they are kept unless their id is
    also duplicated.
    """
    duplicate_keys = as_scratch_table(
        _assign_groups(docs, similarity)
        .groupBy("row_key", (col("row_key") == col("leader")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    unique_leaders = filter_by_row_keys(
        docs, materialize_for_join(duplicate_keys.select("row_key")), "anti"
    )
    tied_keys = duplicate_keys.filter("leads").select("row_key")
    if tied_keys.isEmpty():
        return unique_leaders
    tied_rows = filter_by_row_keys(docs, materialize_for_join(tied_keys), "semi")
    keyed_rows = tied_rows.select(row_key().alias("row_key"), struct("*").alias("row"))
    deduplicated = keyed_rows.groupBy("row_key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_leaders.union(deduplicated.select("row.*"))


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (row_key, n_shingles, leader) per row, where ``leader`` is its group's minimum key."""

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = {
                "row_key": batch["row_key"],
                **compute_signatures(batch["text"], similarity),
            }
            yield pa.record_batch(columns)

    texts = docs.select(row_key().alias("row_key"), clean_text_column().alias("text"))
    signature_ddl = (
        "n_shingles long, digest binary, halves array<long>, summary array<long>"
    )
    signatures = as_scratch_table(
        texts.mapInArrow(
            compute_batch_signatures,
            f"{id_field_ddl(texts, 'row_key')}, {signature_ddl}",
        )
        # Materialised once, so these ids stay stable across task retries.
        .withColumn("number", monotonically_increasing_id())
    )
    distinct_sets = as_scratch_table(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("number").alias("node"), _min_row_key("row_key").alias("first_row"))
    )
    nodes = signatures.withColumnRenamed("number", "node").join(
        materialize_for_join(distinct_sets.select("node")), "node", "semi"
    )
    labelled = _with_group(distinct_sets, _cluster_nodes(nodes, texts, similarity))
    leaders = labelled.groupBy("group").agg(_min_row_key("first_row").alias("leader"))
    digest_leaders = skew_aware_join(labelled, leaders, "group").select(
        "digest", "leader"
    )
    return skew_aware_join(signatures, digest_leaders, "digest").select(
        "row_key", "n_shingles", coalesce("leader", "row_key").alias("leader")
    )


def _min_row_key(key: str) -> Column:
    return min_by(key, struct(isnull(f"{key}.doc_id"), key))


def _with_group(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(
        materialize_for_join(components.withColumnRenamed("id", "node")), "node", "left"
    )
    return labelled.withColumn("group", coalesce("component", "node")).drop("component")


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (id, component) for each node connected to a node with a lower id."""
    halves = nodes.select("node", posexplode("halves").alias("slot", "half"))
    shared_halves = (
        halves.groupBy("half").agg(count("*").alias("holders")).filter("holders > 1")
    )
    halves = as_scratch_table(
        skew_aware_join(halves, materialize_for_join(shared_halves), "half", "inner")
    )

    edges = _verify_pairs(
        _find_centre_pairs(halves, nodes, similarity), nodes, texts, similarity
    )
    components = connected_components(edges)
    candidate_pairs = _find_cross_group_pairs(
        _with_group(halves, components), nodes, similarity
    )
    cross_group_edges = _verify_pairs(candidate_pairs, nodes, texts, similarity)
    if cross_group_edges.isEmpty():
        return components
    return connected_components(components.toDF("a", "b").union(cross_group_edges))


def _group_halves_by_node(
    halves: DataFrame, similarity: SimilarityConfig, *also: Column
) -> DataFrame:
    """Collect each node's half keys into ``own``, dropping nodes with too few to match."""
    return (
        halves.groupBy("node")
        .agg(
            collect_list(struct(*halves.drop("node", "group").columns)).alias("own"),
            *also,
        )
        .filter(size("own") >= similarity.min_equal_halves)
    )


def _find_centre_pairs(
    halves: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return prefiltered candidate pairs (a, b) of a bucket's centre and another of its nodes.

    The original of many edited copies shares its half keys with more nodes than any copy does.
    Only the tables that pair the i-th left half with the i-th right half are used here. They have
    no MinHash values in common, so they give the best recall for that number of tables.
    """

    @arrow_udf("boolean")
    def is_candidate(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (
            side.flatten().to_numpy().view(np.uint64).reshape(len(side), -1)
            for side in (a, b)
        )
        return pa.array(passes_prefilter(a, b, similarity))

    members = as_scratch_table(
        _group_halves_by_node(halves, similarity, F.sum("holders").alias("reach"))
        .selectExpr("*", "explode(own) AS l")
        .selectExpr(
            "*",
            f"explode(filter(own, h -> h.slot = l.slot + {similarity.halves})) AS r",
        )
        .selectExpr("node", "reach", "xxhash64(l.half, r.half) AS bucket")
    )
    centres = members.groupBy("bucket").agg(
        expr("max_by(node, struct(reach, node)) AS a")
    )
    pairs = skew_aware_join(
        members, materialize_for_join(centres), "bucket"
    ).selectExpr("a", "node AS b")
    a_summaries, b_summaries = (
        nodes.selectExpr(f"node AS {side}", f"summary AS of_{side}") for side in "ab"
    )
    distinct_pairs = b_summaries.join(
        materialize_for_join(pairs.filter("a != b").distinct()), "b"
    )
    return skew_aware_join(distinct_pairs, a_summaries, "a", "inner").filter(
        is_candidate("of_a", "of_b")
    )


def _find_cross_group_pairs(
    halves: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return prefiltered pairs (a, b) that share a bucket in any table but differ in ``group``.

    For each left half key, ``holders`` are all nodes with that key and ``strays`` are those outside
    its largest group. Each tile compares a block of ``strays`` with a block of ``holders``, so a
    huge group plus a few outside nodes takes linear rather than quadratic time in the group size.
    """
    multi_group_halves = (
        halves.groupBy("half", "group")
        .count()
        .groupBy("half")
        .agg(
            expr("max_by(group, count) AS largest"),
            expr("sum(count) - max(count) AS strays"),
        )
        .filter("strays > 0")
    )
    candidate_halves = skew_aware_join(
        halves, materialize_for_join(multi_group_halves), "half", "inner"
    )
    halves_by_node = _group_halves_by_node(
        candidate_halves, similarity, F.min("group").alias("group")
    )

    def assign_tiles(is_row: bool, count_col: str, other_count_col: str) -> Column:
        block = pmod(xxhash64("node"), ceil(col(count_col) / _BLOCK_NODES))
        return transform(
            sequence(lit(0), ceil(col(other_count_col) / _BLOCK_NODES) - 1),
            lambda other_block: struct(
                (
                    array(block, other_block) if is_row else array(other_block, block)
                ).alias("tile"),
                lit(is_row).alias("is_row"),
            ),
        )

    in_smaller_group = col("group") != col("largest")
    row_tiles = when(
        in_smaller_group, assign_tiles(True, "strays", "holders")
    ).otherwise(array())
    entry = concat(
        array("node", "group", in_smaller_group.cast("long")), "halves", "summary"
    )
    return (
        nodes.join(materialize_for_join(halves_by_node, size("own")), "node")
        .selectExpr("*", f"inline(filter(own, h -> h.slot < {similarity.halves}))")
        .select(
            "*", inline(concat(row_tiles, assign_tiles(False, "holders", "strays")))
        )
        .repartition("slot", "half", "tile")
        .groupBy("slot", "half", "tile")
        .agg(
            flatten(collect_list(when(col("is_row"), entry))).alias("strays"),
            flatten(collect_list(when(~col("is_row"), entry))).alias("holders"),
        )
        .filter("size(strays) > 0 AND size(holders) > 0")
        .mapInArrow(partial(_search_tiles, similarity), "a long, b long")
    )


def _search_tiles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_halves = similarity.halves
    entry_dtype = np.dtype(
        [
            *((name, "i8") for name in ("node", "group", "is_stray")),
            *((name, "u8", (n_halves,)) for name in ("left", "right")),
            ("summary", "u8", (similarity.summary_longs,)),
        ]
    )
    for batch in batches:
        pairs = [np.empty((2, 0), np.int64)]
        for slot, *sides in zip(
            batch["slot"].to_pylist(), batch["strays"], batch["holders"]
        ):
            row_nodes, col_nodes = (
                side.values.to_numpy().view(entry_dtype) for side in sides
            )
            for rows, columns in iter_candidate_pairs(
                row_nodes["summary"], col_nodes["summary"], similarity
            ):
                a, b = row_nodes[rows], col_nodes[columns]
                # The left half already matches, so any matching right half completes a table key.
                should_emit = (a["right"] == b["right"]).any(axis=1) & (
                    a["group"] != b["group"]
                )
                # Similar nodes collide on many left halves. Emit the pair only for the first.
                should_emit &= (a["left"] != b["left"])[:, :slot].all(axis=1)
                should_emit &= (b["is_stray"] == 0) | (a["node"] < b["node"])
                pairs.append(np.array([a["node"], b["node"]])[:, should_emit])
        yield pa.record_batch(list(np.hstack(pairs)), names=["a", "b"])


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (a, b) whose exact Jaccard similarity meets the threshold.

    Shingles are recomputed only for texts that appear in a candidate pair.
    """

    def compute_batch_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = build_shingle_sets(batch["text"], similarity.shingle_words).cast(
                pa.list_(pa.int64())
            )
            yield pa.record_batch({"node": batch["node"], "shingles": sets})

    pairs = as_scratch_table(pairs.select("a", "b"))
    if pairs.isEmpty():
        return pairs
    node_ids = pairs.select(explode(array("a", "b")).alias("node")).distinct()
    node_keys = materialize_for_join(
        nodes.join(materialize_for_join(node_ids), "node").select("row_key", "node")
    )
    sets = as_scratch_table(
        skew_aware_join(texts, node_keys, "row_key", "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
        .mapInArrow(compute_batch_shingles, "node long, shingles array<long>")
    )
    joined = skew_aware_join(
        skew_aware_join(pairs, sets.toDF("a", "a_set"), "a"),
        sets.toDF("b", "b_set"),
        "b",
    )
    # 100 * overlap >= percent * (size_sum - overlap), rearranged to compute the intersection once.
    overlap = size(array_intersect("a_set", "b_set"))
    size_sum = size("a_set") + size("b_set")
    percent = lit(similarity.percent).cast("long")
    edges = joined.filter((100 + percent) * overlap >= percent * size_sum)
    return as_scratch_table(edges.select("a", "b"))
