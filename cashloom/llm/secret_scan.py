"""Incrementally scan every version of every file for credentials, deduplicating by content.

A file version's text is a *blob*, identified by its SHA-256. A ledger records which rule versions
have run on each blob and where they matched. A scan processes only the (blob, rule version) pairs
missing from the ledger, so copies, reverts and reruns only need hashing, and a changed rule needs
one pass of that rule. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from cashloom.llm.corpus import materialize_for_join, clean_text_column
from cashloom.llm.spans import find_spans, sort_spans, replace_spans
from cashloom.operators.joins import skew_aware_join
from cashloom.sources.filesystem import Folder


@dataclass(frozen=True)
class SecretRule:
    """Matches a Java regex ``pattern`` whose ``group`` has at least ``min_length`` characters.

    ``hint`` is a literal that every match contains. It is only used as a fast prefilter.
    """

    kind: str
    pattern: str
    hint: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def findings(self, text: Column) -> Column:
        """Return the rule's matches as an array of (rule, kind, start, end) structs."""

        def meets_min_length(match: Column) -> Column:
            secret = (
                regexp_extract(match, self.pattern, self.group) if self.group else match
            )
            return length(secret) >= self.min_length

        rule_fields = lit(self.version).alias("rule"), lit(self.kind).alias("kind")
        return transform(
            find_spans(text, self.pattern, meets_min_length, self.hint),
            lambda span: struct(
                *rule_fields, span["start"].alias("start"), span["end"].alias("end")
            ),
        )


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", hint="AKIA", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus published key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]+-----)?",
        hint="PRIVATE KEY-----",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*", hint=".eyJ"
    ),
    SecretRule("bearer", r"Bearer +[A-Za-z0-9._~+/-]{20,}=*", hint="Bearer "),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", hint="://"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}", hint="_"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
)

_LEDGER_SCHEMA = """blob binary, rules array<string>,
            findings array<struct<rule: string, kind: string, start: int, end: int>>"""


def _blob_hash() -> Column:
    return unhex(sha2(clean_text_column(), 256)).alias("blob")


class BlobLedger:
    """An append-only Parquet table of scan results, stored at ``path``.

    Each entry holds a blob hash, the rule versions one scan ran on it, and their findings. These
    are written as one row, so an interrupted or repeated scan cannot lose or duplicate a finding.

    ``file_versions`` is any DataFrame with a ``text`` column, such as (path, commit, text). Null
    text is treated as the empty blob. Every input row gets a result, including duplicates and rows
    whose other columns are null.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._spark = spark
        self._folder = path
        self._rules = tuple(rules)
        Folder(spark, path).create()

    def entries(self) -> DataFrame:
        """Read all ledger entries as (blob, rules, findings)."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def scan(self, file_versions: DataFrame) -> None:
        """Run each rule on the blobs it has not scanned yet and append the results."""
        texts = file_versions.select(_blob_hash(), clean_text_column().alias("text"))
        pending_blobs = materialize_for_join(
            self._unseen(texts.select("blob").distinct())
        )

        def filter_pending(rule_columns: Iterable[Column]) -> Column:
            is_pending = (
                substring("due", i + 1, 1) == "1" for i in range(len(self._rules))
            )
            return array_compact(array(*map(when, is_pending, rule_columns)))

        rule_versions = filter_pending(lit(rule.version) for rule in self._rules)
        findings = flatten(
            filter_pending(rule.findings(col("text")) for rule in self._rules)
        )
        new_entries = (
            texts.join(pending_blobs, "blob")
            .dropDuplicates(["blob"])
            .select("blob", rule_versions.alias("rules"), findings.alias("findings"))
        )
        new_entries.write.mode("append").parquet(self._folder)

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return blobs with pending rules. ``due`` has one flag per rule: 1 if pending, else 0."""
        scanned_blobs = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        scanned_flags = (array_contains("seen", rule.version) for rule in self._rules)
        pending_mask = concat(
            *(when(flag, "0").otherwise("1") for flag in scanned_flags)
        )
        return (
            blobs.join(scanned_blobs, "blob", "left")
            .select("blob", pending_mask.alias("due"))
            .filter(col("due").contains("1"))
        )

    def findings(
        self, file_versions: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Run an incremental scan and return each row's ``keys`` with its ``spans``.

        Spans are (kind, start, end), sorted by start and then by rule order. Findings from earlier
        versions of a rule stay in the ledger but are not reported.
        """
        hashed_rows = file_versions.select(struct(*keys).alias("row"), _blob_hash())
        return self._with_spans(hashed_rows, file_versions).select("row.*", "spans")

    def redact(self, file_versions: DataFrame) -> DataFrame:
        """Run an incremental scan and return the rows with findings replaced by ``[SECRET]``."""
        rows_with_spans = self._with_spans(
            file_versions.select(struct("*").alias("row"), _blob_hash()), file_versions
        )
        text = make_valid_utf8(col("row.text").cast("string"))
        redacted_text = replace_spans(text, col("spans"), lambda _: lit("[SECRET]"))
        return rows_with_spans.select(
            col("row").withField("text", redacted_text).alias("row")
        ).select("row.*")

    def _with_spans(
        self, hashed_rows: DataFrame, file_versions: DataFrame
    ) -> DataFrame:
        self.scan(file_versions)
        spans = collect_set(struct("kind", "start", "end"))
        spans_by_blob = (
            self.entries()
            .select("blob", inline("findings"))
            .filter(col("rule").isin([rule.version for rule in self._rules]))
            .groupBy("blob")
            .agg(sort_spans(spans, [rule.kind for rule in self._rules]).alias("spans"))
        )
        joined = skew_aware_join(
            hashed_rows, materialize_for_join(spans_by_blob, size("spans")), "blob"
        )
        return joined.withColumn("spans", coalesce("spans", array()))
