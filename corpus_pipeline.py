"""Training corpus preprocessing pipeline, from raw documents to token IDs.

``sf_dir`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage consumes the previous stage's output, and all but the last preserve the input columns,
including extra ones. Null text is treated as empty and passes every filter. The second stage
deduplicates repeated rows. Null IDs are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from cashloom.llm import bpe
from cashloom.llm.corpus import read_table
from cashloom.llm.decontamination import drop_contaminated
from cashloom.llm.near_duplicates import drop_near_duplicates
from cashloom.llm.queries import TOKENIZER_FILE, toxicity_model
from cashloom.llm.secret_scan import BlobLedger
from cashloom.llm.toxicity import drop_toxic
from cashloom.llm.vocabulary import Vocabulary
from cashloom.session import as_scratch_table, new_scratch_path, apply_runtime_defaults

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless already configured.

    Batches are buffered off-heap on the executor. A worker needs many times the batch size and
    retains that memory in later stages. Batches split on row boundaries, so no text is truncated.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, _BATCH_BYTES)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in ``sf_dir``."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID."""
    _limit_arrow_batch_size(apply_runtime_defaults(spark))
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker and recompute ``n_chars``. No document is dropped."""
    redacted_df = BlobLedger(
        apply_runtime_defaults(spark), new_scratch_path(spark, "ledger")
    ).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, token_ids, decoded, n_tokens), where ``decoded`` is the detokenized text."""
    _limit_arrow_batch_size(spark)
    encoded_df = bpe.encode(docs, Vocabulary.load(TOKENIZER_FILE), with_decoded=True)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read back.

    The session's Arrow batch size is restored afterwards. A stage called on its own leaves the
    limit set, because its result is evaluated lazily.
    """
    docs = read_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(_BATCH_BYTES_OPTION, None)
    try:
        for _, stage in STAGES:
            docs = as_scratch_table(stage(spark, docs, sf_dir))
    finally:
        if original_batch_bytes is None:
            spark.conf.unset(_BATCH_BYTES_OPTION)
    return docs
