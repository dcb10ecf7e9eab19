"""Queries that run the corpus operators on a directory of tables. Each takes (spark, data_dir).

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url). Long outputs are returned as digests, so that two runs are
cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, crc32, expr, lit, sha2, size

from cashloom.llm import bpe
from cashloom.llm.corpus import read_table
from cashloom.llm.decontamination import find_leaks
from cashloom.llm.language_model import fit_language_model, score_documents
from cashloom.llm.minhash import SimilarityConfig
from cashloom.llm.near_duplicates import find_duplicate_groups
from cashloom.llm.personal_data import BASE_KINDS, sanitise
from cashloom.llm.secret_scan import BASE_RULES, BlobLedger
from cashloom.llm.spans import format_spans
from cashloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cashloom.llm.url_filter import (
    UrlRule,
    fit_templates,
    match_longest_rule,
    contains_any_word,
    extract_host,
    classify_urls,
    extract_path,
)
from cashloom.llm.vocabulary import Vocabulary
from cashloom.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Keywords that suggest gambling, drug or adult spam when they appear in a host or path.
SPAM_WORDS = "casino poker bets betting jackpot pills viagra cialis porn xxx".split()


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``n_folds`` is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, with their word-level edit distance."""
    documents = read_table(spark, data_dir, "documents")
    return find_leaks(documents, read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity, and whether it is kept."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the documents into a new ledger and report the credential spans in each.

    The counts and ``base_sha256`` cover the three base rules. ``spans`` covers all rules.
    """
    ledger = BlobLedger(spark, new_scratch_path(spark, "ledger"))
    findings = ledger.findings(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, [rule.kind for rule in BASE_RULES])


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) spans in each document.

    The counts and ``base_sha256`` cover the regex matches. ``spans`` also includes the terms that
    could disclose them.
    """
    return _build_span_report(
        sanitise(read_table(spark, data_dir, "documents")), BASE_KINDS
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the corpus, holding out the labels of a fifth of the ids."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, and whether its label was ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its path template.

    The templates are trained on one label per URL: the verdict of its matching rule or, if there
    is none, whether it contains any of the `SPAM_WORDS`. A keyword match is only a weak label and
    never blocks a page by itself.
    """
    pages = read_table(spark, data_dir, "pages")
    url = col("url")
    host, path = extract_host(url), extract_path(url)
    is_blocked = match_longest_rule(host, path, URL_RULES)["verdict"] == "block"
    has_spam_word = contains_any_word(concat(host, path), SPAM_WORDS)
    tree = fit_templates(
        pages.select("url", coalesce(is_blocked, has_spam_word).alias("bad"))
    )
    return classify_urls(pages, tree, URL_RULES)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    encoded = bpe.encode(
        documents, Vocabulary.load(TOKENIZER_FILE), with_decoded=True, packed=True
    )
    return encoded.select(
        "doc_id",
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on the corpus.

    A seventh of the ids is ``held_out`` from training.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = fit_language_model(
        documents.filter(~held_out), new_scratch_path(spark, "ngrams")
    )
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
