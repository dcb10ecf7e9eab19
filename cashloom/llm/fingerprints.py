"""Weighted MinHash fingerprints for estimating text similarity.

Each text is a bag of words weighted by term frequency. The generalised Jaccard similarity of two
bags is the sum of the minimum weights divided by the sum of the maximum weights. It equals the
probability that their fingerprints match in any one sample. Sampling follows Ioffe, "Improved
Consistent Sampling, Weighted Minhash and L1 Sketching" (2010), using built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    inline_outer,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cashloom.llm.corpus import clean_text_column
from cashloom.llm.spans import bind

# A text's minimum draw is exponentially distributed with its total weight as the rate. It exceeds
# this multiple of its mean in 1 of 160,000 samples, so draws known to exceed it are skipped.
_PRUNING_THRESHOLD = 12


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return one row per key with ``keys`` and a ``fingerprint`` array of ``samples`` integers.

    Text is lowercased and split on whitespace. Null, empty and blank texts share one fingerprint,
    distinct from all others. Rows with the same key, including null keys, form one document in
    which each word takes its maximum weight, so duplicate rows have no effect. Only one row of
    samples per document is shuffled. For more than about 90 samples, raise Spark's code generation
    field limit (``spark.sql.codegen.maxFields``).
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    words = regexp_extract_all(lower(clean_text_column()), lit(r"\S+"), 0)
    hashes = sort_array(transform(words, lambda word: xxhash64(word)))
    hashed_docs = docs.select(*keys, hashes).toDF(*key_aliases, "hashes")
    terms = hashed_docs.select(
        *key_aliases, size("hashes").alias("total"), inline_outer(_runs(col("hashes")))
    ).selectExpr(
        *key_aliases,
        "term",
        "IF(weight > 1, ln(weight), 0D) AS log_weight",
        f"{_PRUNING_THRESHOLD}D * weight / total AS reach",
    )
    min_draws = terms.groupBy(*key_aliases).agg(
        *(
            expr(f"min({_sample_draw_sql(sample)}) AS least_{sample}")
            for sample in range(samples)
        )
    )
    # A draw is a function of the term and its step, so the minimum draw identifies the sample.
    fingerprint_sql = ", ".join(f"hash(least_{sample})" for sample in range(samples))
    return min_draws.selectExpr(*key_aliases, f"array({fingerprint_sql})").toDF(
        *keys, "fingerprint"
    )


def _runs(sorted_values: Column) -> Column:
    """Run-length encode a sorted array as (term, weight) structs."""
    run_ends = transform(
        sorted_values,
        lambda value, i: when(~value.eqNullSafe(get(sorted_values, i + 1)), i),
    )
    return bind(
        array_compact(run_ends),
        lambda ends: transform(
            ends,
            lambda end, run_index: struct(
                sorted_values[end].alias("term"),
                (end - coalesce(get(ends, run_index - 1), lit(-1))).alias("weight"),
            ),
        ),
    )


def _sample_draw_sql(sample: int) -> str:
    """Build the SQL for a term's draw ``c * exp(-r * (step - beta + 1))`` in one sample.

    ``r`` and ``c`` are Gamma(2, 1), each the negative logarithm of a product of two uniform
    variates, and ``beta`` is uniform. All are derived from hashes of the term, so they are
    consistent across texts. ``step`` is ``floor(ln(weight) / r + beta)``.
    """

    def uniform_sql(index: int) -> str:
        bits = f"xxhash64(term ^ {2 * sample + index // 4}L)"
        return (
            f"(((shiftright({bits}, {16 * (index % 4)}) & 65535) + 0.5D) * {2**-16}D)"
        )

    exp_minus_r, exp_minus_c = (
        f"({uniform_sql(n)} * {uniform_sql(n + 1)})" for n in (0, 2)
    )
    beta = uniform_sql(4)
    step = f"IF(log_weight = 0, 0, floor(log_weight / -ln({exp_minus_r}) + {beta}))"
    draw = f"-ln({exp_minus_c}) * exp(ln({exp_minus_r}) * ({step} - {beta} + 1))"
    # Logarithms dominate the runtime, so prune with a lower bound that avoids them:
    # draw * weight >= c * exp(-r) and -ln(x) >= 2 * (1 - x) / (1 + x).
    is_candidate = (
        f"2 * (1 - {exp_minus_c}) * {exp_minus_r} < reach * (1 + {exp_minus_c})"
    )
    return f"IF({is_candidate}, float({draw}), NULL)"


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the generalised Jaccard similarity as the fraction of matching samples."""
    matches = zip_with(left, right, lambda a, b: a == b)
    return size(array_remove(matches, False)) / size(matches)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string with eight hexadecimal digits per sample."""
    hex_samples = transform(
        fingerprint,
        lambda sample: lpad(F.hex(sample.bitwiseAND(lit(2**32 - 1))), 8, "0"),
    )
    return lower(array_join(hex_samples, ""))
