"""Column functions for file paths and sizes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    concat,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    substring_index,
    try_element_at,
    when,
)

from earshot.functions.columns import ColumnOrName, as_column

SIZE_UNITS = ("B", "KB", "MB", "GB", "TB")

# MIME types of the media stored in the lake, by file extension.
MIME_TYPES = {"jpg": "image/jpeg", "mp4": "video/mp4", "mp3": "audio/mpeg"}

# Maps each attachment column to its product subdirectory and file extension.
ATTACHMENTS = {
    "video_attachments": ("videos", "mp4"),
    "image_attachments": ("images", "jpg"),
    "audio_attachments": ("audios", "mp3"),
}


def base_name(path: ColumnOrName) -> Column:
    return substring_index(path, "/", -1)


def extension(path: ColumnOrName) -> Column:
    """Return the lowercase text after the last dot in the base name, or an empty string if there is no dot."""
    return lower(regexp_extract(path, r"\.([^./]*)\z", 1))


def mime_type(path: ColumnOrName) -> Column:
    """Return the MIME type for the file extension, or ``'unknown'``."""
    mime_type_map = map_from_arrays(
        lit(list(MIME_TYPES)), lit(list(MIME_TYPES.values()))
    )
    return coalesce(try_element_at(mime_type_map, extension(path)), lit("unknown"))


def human_size(size_bytes: ColumnOrName) -> Column:
    """Format a byte count as a human-readable size in powers of 1024: ``'0B'``, ``'500.0 B'``, ``'1.12 KB'``."""
    size = as_column(size_bytes)
    formatted = when(size == 0, "0B")
    for power, unit in reversed(list(enumerate(SIZE_UNITS))):
        amount = bround(size / 1024**power, 2).cast("string")
        formatted = formatted.when(size >= 1024**power, concat(amount, lit(f" {unit}")))
    return formatted


def attachment_paths(root: Column, video_id: ColumnOrName) -> dict[str, Column]:
    """Map each attachment column to a single-element array with the video's media path under the product directory."""
    return {
        column: array(
            concat(root, lit(f"/{folder}/youtube/"), video_id, lit(f".{suffix}"))
        )
        for column, (folder, suffix) in ATTACHMENTS.items()
    }
