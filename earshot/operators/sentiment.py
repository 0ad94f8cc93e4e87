"""Lexicon-based sentiment scoring for DataFrame text columns."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    from_json,
    get,
    isnull,
    last,
    lit,
    lower,
    map_from_entries,
    sha2,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from earshot.functions.columns import ColumnOrName
from earshot.functions.sentiment import (
    RULES_VERSION,
    UNKNOWN,
    Lookup,
    compound_score,
    label_of,
    overall_sentiment,
    token_effect,
)
from earshot.functions.text import is_blank, short_digest, tokens
from earshot.operators.frames import with_column_evaluated_once
from earshot.operators.joins import collect_if_small, lookup_join
from earshot.operators.skew import SALT_COLUMN, HotKeys
from earshot.schemas import PRODUCT_KEY

MAX_INLINE_TOKENS = 50_000

# A post's text columns, in order of precedence for its overall sentiment.
POST_TEXT_COLUMNS = ("title", "text", "description")
_LABEL_TO_TEXT_COLUMN = {f"{name}_sentiment": name for name in POST_TEXT_COLUMNS}


class Lexicon:
    """A ``(token, kind, valence)`` table, prepared once and reused across scoring calls.

    A lexicon of up to ``max_inline`` tokens is inlined as a literal in the query plan, which avoids a join and a
    shuffle. A larger one is joined to the distinct tokens of each text. Duplicate tokens keep their maximum entry:
    words take precedence over modifiers, then the highest valence wins.
    """

    def __init__(self, table: DataFrame, max_inline: int = MAX_INLINE_TOKENS) -> None:
        effect = F.max(token_effect(col("kind"), col("valence"))).alias("effect")
        self._effects = table.dropna(subset="token").groupBy("token").agg(effect)
        collected = collect_if_small(
            self._effects.withColumn("hash", F.hash("token")), max_inline
        )
        self._lookup = None if collected is None else self._inline(collected)

    @cached_property
    def version(self) -> str:
        """A fingerprint of the lexicon entries and the rules version, independent of row order."""
        entry_hash = xxhash64(to_json(struct("token", "effect")))
        return f"{RULES_VERSION}-{self._effects.agg(F.hex(zeroifnull(bit_xor(entry_hash)))).first()[0]}"

    def score(
        self, df: DataFrame, texts: Sequence[ColumnOrName], output_column: str
    ) -> DataFrame:
        """Add ``output_column``, an array with the compound score of each text."""
        prepared, lookup = (
            (df, self._lookup)
            if self._lookup
            else self._joined(df, concat_ws(" ", *texts))
        )
        scores = transform(array(*texts), lambda text: compound_score(text, lookup))
        return with_column_evaluated_once(prepared, output_column, scores).drop(
            "_effects"
        )

    def _inline(self, effects: pa.Table) -> Lookup:
        # Spark map lookups are linear scans, so hash-bucket the tokens into many small maps.
        mask = 2 ** effects.num_rows.bit_length() - 1
        buckets = defaultdict(dict)
        for entry in effects.to_pylist():
            effect = {
                name: value
                for name, value in entry["effect"].items()
                if value is not None
            }
            buckets[entry["hash"] & mask][entry["token"]] = effect
        effect_type = self._effects.schema["effect"].dataType.simpleString()
        buckets_json = json.dumps(
            [buckets.get(bucket_id) for bucket_id in range(mask + 1)]
        )
        buckets_literal = from_json(
            lit(buckets_json), f"array<map<string, {effect_type}>>"
        )
        return lambda word: get(buckets_literal, F.hash(word).bitwiseAND(mask))[word]

    def _joined(self, df: DataFrame, text: Column) -> tuple[DataFrame, Lookup]:
        keyed = df.withColumn("_digest", sha2(text, 256))
        words = keyed.select("_digest", explode(tokens(text)).alias("word"))
        matched_tokens = (
            words.select("_digest", lower("word").alias("token"))
            .distinct()
            .join(self._effects, "token")
        )
        effects = map_from_entries(collect_list(struct("token", "effect"))).alias(
            "_effects"
        )
        joined = lookup_join(
            keyed, matched_tokens.groupBy("_digest").agg(effects), ["_digest"]
        )
        return (
            joined.select(*df.columns, "_effects"),
            lambda word: col("_effects")[word],
        )


def with_sentiment_compound(
    df: DataFrame, text: ColumnOrName, lexicon: Lexicon, output_column: str = "compound"
) -> DataFrame:
    """Add the compound sentiment score of a text, from -1 to 1, or null if the text is blank."""
    return lexicon.score(df, [text], output_column).withColumn(
        output_column, col(output_column)[0]
    )


def with_sentiment_labels(
    df: DataFrame, texts: Mapping[str, ColumnOrName], lexicon: Lexicon
) -> DataFrame:
    """Add one label column per ``name: text`` pair, scoring each text independently."""
    scored = lexicon.score(df, list(texts.values()), "_scores")
    labels = {name: label_of(col("_scores")[index]) for index, name in enumerate(texts)}
    return scored.withColumns(labels).drop("_scores")


def fill_unknown(df: DataFrame) -> DataFrame:
    """Fill null strings with ``'unknown'`` to match the dashboards. Numbers, timestamps and arrays stay null."""
    return df.fillna(UNKNOWN)


def score_posts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a label for each text column and the overall ``sentiment``, then fill null strings."""
    return _finalize_scored_posts(
        with_sentiment_labels(posts, _LABEL_TO_TEXT_COLUMN, lexicon)
    )


def with_digest(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``digest`` of the post's key, its text columns and the lexicon version, for change detection."""
    return posts.withColumn(
        "digest",
        short_digest(lit(lexicon.version), "source", "uri", *POST_TEXT_COLUMNS),
    )


def score_changed_posts(
    posts: DataFrame, previous: DataFrame, lexicon: Lexicon, hot_products: HotKeys
) -> DataFrame:
    """Like :func:`score_posts`, but reuse the labels of ``previous`` posts with the same product and ``digest``.

    Uses a union and a window instead of a join, which leaves the rows partitioned by product, ready for the write.
    """
    previous_labels = previous.select(
        *PRODUCT_KEY, "digest", struct("digest", *_LABEL_TO_TEXT_COLUMN).alias("known")
    )
    combined = hot_products.salt(
        posts.unionByName(previous_labels, allowMissingColumns=True), by=["digest"]
    )
    window = Window.partitionBy(*PRODUCT_KEY, SALT_COLUMN).orderBy(
        "digest", isnull("known")
    )
    last_known_labels = last("known", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = combined.withColumn("nearest", last_known_labels).filter(
        isnull("known")
    )

    is_new = ~col("nearest.digest").eqNullSafe(col("digest"))
    scored = with_sentiment_labels(
        forward_filled,
        {
            label: when(is_new, col(text))
            for label, text in _LABEL_TO_TEXT_COLUMN.items()
        },
        lexicon,
    )
    labels = (
        when(is_new, col(label)).otherwise(col("nearest")[label]).alias(label)
        for label in _LABEL_TO_TEXT_COLUMN
    )
    return _finalize_scored_posts(scored.select(*posts.columns, *labels))


def _finalize_scored_posts(labelled: DataFrame) -> DataFrame:
    return fill_unknown(
        labelled.withColumn("sentiment", overall_sentiment(*_LABEL_TO_TEXT_COLUMN))
    )


def with_overall_sentiment(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the same ``sentiment`` as :func:`score_posts`, scoring only the first non-blank text column.

    This skips the captions of videos that have a title. Captions make up most of the text volume.
    """
    primary_text = coalesce(
        *(when(~is_blank(name), col(name)) for name in POST_TEXT_COLUMNS)
    )
    return with_sentiment_labels(posts, {"sentiment": primary_text}, lexicon)
