"""Parse SRT captions into cues and find timestamped product mentions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    substr,
    substring,
)

from earshot.operators.frames import with_column_evaluated_once
from earshot.operators.joins import broadcast_if_small
from earshot.operators.sentiment import Lexicon, with_sentiment_labels
from earshot.schemas import PRODUCT_KEY

_TIME = r"\d\d:\d\d:\d\d,\d{3}"
_BEFORE_CUE = rf"\n(?={_TIME} --> {_TIME}(?:\n|\z))"
_BLANK_LINE = r"\n[\p{IsWhite_Space}&&[^\n]]*(?:\n|\z)"
_TIME_CHARS, _TIMING_CHARS = 12, 29
# (offset, length, milliseconds per unit) for each component of an SRT timestamp.
_TIME_PARTS = ((0, 2, 3_600_000), (3, 2, 60_000), (6, 2, 1000), (9, 3, 1))


def explode_caption_cues(videos: DataFrame, captions_col: str = "text") -> DataFrame:
    """Explode captions into one row per cue, with a 1-based ``cue_no``, ``start_ms``, ``end_ms`` and ``cue_text``.

    Cues are split on timing lines because SRT sequence numbers may be wrong or missing. The cue text consists of the
    lines up to the next blank line or cue, joined with spaces. The captions column is dropped.
    """
    normalized_text = concat(lit("\n"), replace(captions_col, lit("\r\n"), lit("\n")))
    other_columns = videos.drop(captions_col).columns
    cues = videos.select(
        *other_columns,
        posexplode(split(normalized_text, _BEFORE_CUE)).alias("cue_no", "cue"),
    ).filter("cue_no > 0")
    cue_text = substr(split("cue", _BLANK_LINE, 2)[0], lit(_TIMING_CHARS + 2))
    timed_cues = cues.withColumns(
        {
            "start_ms": _parse_milliseconds(1),
            "end_ms": _parse_milliseconds(_TIMING_CHARS - _TIME_CHARS + 1),
        }
    )
    return with_column_evaluated_once(
        timed_cues, "cue_text", replace(cue_text, lit("\n"), lit(" "))
    ).drop("cue")


def caption_mentions(videos: DataFrame, plan: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the cues in each product's videos that contain any of its ``keywords``, with a per-cue ``sentiment``."""
    tracked_keywords = plan.groupBy(*PRODUCT_KEY).agg(
        sort_array(collect_set("keyword")).alias("tracked")
    )
    cues = explode_caption_cues(videos.select(*PRODUCT_KEY, "uri", "text"))
    cues_with_keywords = with_column_evaluated_once(
        cues, "lowered", lower("cue_text")
    ).join(broadcast_if_small(tracked_keywords), list(PRODUCT_KEY))
    matched_keywords = F.filter(
        "tracked", lambda keyword: col("lowered").contains(keyword)
    )
    mentions = with_column_evaluated_once(
        cues_with_keywords, "keywords", matched_keywords
    ).filter(size("keywords") > 0)
    projected = mentions.select(
        *PRODUCT_KEY, "uri", "cue_no", "start_ms", "end_ms", "keywords", "cue_text"
    )
    return with_sentiment_labels(projected, {"sentiment": "cue_text"}, lexicon)


def _parse_milliseconds(start_pos: int) -> Column:
    parts = (
        substring("cue", start_pos + offset, length).try_cast("bigint") * ms_per_unit
        for offset, length, ms_per_unit in _TIME_PARTS
    )
    return sum(parts)
