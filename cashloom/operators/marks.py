"""Row bitmaps for excluding many rows from a large table without shuffling it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr

from cashloom.operators.joins import force_shuffle_join
from cashloom.session import materialize_with_metrics

# Maximum number of bitmap blocks to broadcast, covering about half a billion rows.
MAX_BROADCAST_BLOCKS = 500_000

_WORDS_PER_BLOCK = 16
_BLOCK_INDEX_SQL = f"position div {64 * _WORDS_PER_BLOCK}"
_WORD_INDEX_SQL = f"int(position div 64 % {_WORDS_PER_BLOCK})"
_BIT_MASK_SQL = "shiftleft(1L, int(position % 64))"


@dataclass(frozen=True)
class Marks:
    """A bitmap of rows identified by ``file_no`` and ``position``, stored in 1,024-bit blocks."""

    blocks: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Marks":
        """Build a bitmap from ``rows``, which may contain duplicates."""
        words = (
            expr(f"bit_or(IF({_WORD_INDEX_SQL} = {n}, {_BIT_MASK_SQL}, 0))")
            for n in range(_WORDS_PER_BLOCK)
        )
        # Repartition first: partial aggregation would shuffle nearly empty blocks from every task.
        blocks, metrics = materialize_with_metrics(
            rows.selectExpr("file_no", "position", f"{_BLOCK_INDEX_SQL} AS block")
            .repartition("file_no", "block")
            .groupBy("file_no", "block")
            .agg(array(*words).alias("words")),
            count=F.count("*"),
        )
        return cls(blocks, **metrics)

    @property
    def files(self) -> DataFrame:
        """The distinct ``file_no`` values with at least one marked row."""
        return self.blocks.select("file_no").distinct()

    def unmarked(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that are not set in the bitmap."""
        can_broadcast = self.count <= MAX_BROADCAST_BLOCKS
        blocks = (
            broadcast(self.blocks) if can_broadcast else force_shuffle_join(self.blocks)
        )
        return (
            rows.withColumn("block", expr(_BLOCK_INDEX_SQL))
            .join(blocks, ["file_no", "block"], "left")
            .filter(
                f"words IS NULL OR (words[{_WORD_INDEX_SQL}] & {_BIT_MASK_SQL}) = 0"
            )
            .select(*rows.columns)
        )
