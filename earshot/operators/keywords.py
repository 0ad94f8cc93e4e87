"""Keyword matching for text columns.

Keywords match as case-insensitive literal substrings, so ``velk`` matches ``TravelKit``. Testing every keyword
against every text would require a cross join. Instead, the byte n-gram (anchor) at each position of a text is
equi-joined to the keyword prefixes, and only those candidates are compared in full. The cost therefore scales
with the amount of text and is nearly independent of the number of keywords.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    least,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    startswith,
    substring,
    unhex,
)

from earshot.functions.columns import ColumnOrName
from earshot.functions.text import is_filled, query_hash
from earshot.operators.frames import with_column_evaluated_once
from earshot.operators.joins import MAX_BROADCAST_ROWS, collect_if_small

ANCHOR_BYTES = 4


class KeywordIndex:
    """Reusable prefix index over distinct, lowercase keywords.

    An index of up to ``max_broadcast`` keywords is broadcast to avoid a shuffle. Larger indexes use a shuffle join.
    """

    def __init__(
        self, keywords: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
    ) -> None:
        size = octet_length("keyword")
        index = keywords.filter(is_filled("keyword")).select(
            "keyword",
            query_hash("keyword").alias("query_hash"),
            size.alias("_size"),
            _anchor(col("keyword").cast("binary"), lit(1), lit(ANCHOR_BYTES)).alias(
                "_anchor"
            ),
        )
        collected_index = collect_if_small(index, max_broadcast)
        self._broadcast = collected_index is not None
        if self._broadcast:
            self._index = broadcast(
                keywords.sparkSession.createDataFrame(collected_index, index.schema)
            )
            keyword_sizes = collected_index["_size"].unique().to_pylist()
        else:
            self._index = index
            keyword_sizes = index.agg(collect_set("_size")).first()[0]
        self._longest = max(keyword_sizes, default=1)
        self._widths = sorted({min(size, ANCHOR_BYTES) for size in keyword_sizes}) or [
            ANCHOR_BYTES
        ]

    def match(self, df: DataFrame, text: ColumnOrName = "text") -> DataFrame:
        """Return one row per input row and matching keyword, adding ``keyword`` and its ``query_hash``."""
        lowercased = with_column_evaluated_once(df, "_text", lower(text)).filter(
            is_filled("_text")
        )
        matches = (
            self._match_in_place(lowercased)
            if self._broadcast
            else self._match_by_shuffle(lowercased)
        )
        return matches.select(*df.columns, "keyword", "query_hash")

    def _positions(self, texts: DataFrame) -> DataFrame:
        """Explode each text into one row per byte position and anchor width that fits at that position."""
        with_bytes = texts.withColumn("_bytes", col("_text").cast("binary"))
        with_widths = with_bytes.withColumn("_width", explode(lit(self._widths)))
        last_start = length("_bytes") - col("_width") + 1
        positions = with_widths.filter(last_start > 0).withColumn(
            "_at", explode(sequence(lit(1), last_start))
        )
        return positions.withColumn(
            "_anchor", _anchor(col("_bytes"), col("_at"), col("_width"))
        )

    def _candidates(self, positions: DataFrame) -> DataFrame:
        return positions.join(self._index, "_anchor").filter(
            col("_width") == least("_size", lit(ANCHOR_BYTES))
        )

    def _match_in_place(self, texts: DataFrame) -> DataFrame:
        is_match = (
            substring("_bytes", col("_at"), col("_size"))
            .cast("string")
            .startswith(col("keyword"))
        )
        # Keep only the first occurrence of each keyword to avoid a deduplication shuffle.
        is_first = octet_length(expr("substring_index(_text, keyword, 1)")) + 1 >= col(
            "_at"
        )
        return self._candidates(self._positions(texts)).filter(is_match & is_first)

    def _match_by_shuffle(self, texts: DataFrame) -> DataFrame:
        # For each position, shuffle a digest and a substring as long as the longest keyword instead of the whole row.
        with_digest = texts.withColumn("_digest", unhex(sha2("_text", 256)))
        lookahead = substring("_bytes", col("_at"), self._longest).alias("_ahead")
        positions = self._positions(with_digest.select("_digest", "_text").distinct())
        candidates = self._candidates(
            positions.select("_digest", "_anchor", "_width", lookahead)
        )
        matches = candidates.filter(startswith("_ahead", col("keyword").cast("binary")))
        return with_digest.join(
            matches.select("_digest", "keyword", "query_hash").distinct(), "_digest"
        )


def _anchor(data: Column, start: Column, width: Column) -> Column:
    # Spark probes an integer join key several times faster than a binary one.
    return F.hash(substring(data, start, width))
