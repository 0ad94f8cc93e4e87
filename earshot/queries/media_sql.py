"""DuckDB SQL equivalents of the media queries."""

from earshot.queries.catalog_sql import LISTED_KEYWORDS, TRACKING_PLAN
from earshot.queries.zones_sql import UNIFY_PRODUCT_POSTS


def _stored_files_sql(downloads: str) -> str:
    return rf"""(
    SELECT 'buffer/youtube-' || query_hash || '/' || kind || '/' || file_name AS path, query_hash, kind,
           split_part(file_name, '/', -1) AS base_name, octet_length(content) AS size_bytes, sha256(content) AS sha256,
           '/youtube-' || query_hash || '/' || kind || '/' || base_name AS flat_path
    FROM {downloads}
    WHERE content IS NOT NULL AND regexp_full_match(query_hash, '[0-9a-f]{{8}}')
      AND kind IN ('videos', 'thumbnails', 'audios') AND length(file_name) <= 200
      AND regexp_full_match(file_name, '([A-Za-z0-9_-]+/)*[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, download_id DESC) = 1)"""


def _filter_by_target_count(files: str, count_condition: str) -> str:
    return f"(FROM {files} QUALIFY count(*) OVER (PARTITION BY flat_path) {count_condition})"


def _published_files_sql(landed_files: str) -> str:
    return f"""
    SELECT concat_ws('/', 'exploitation', company_id, product_id, if(kind = 'thumbnails', 'images', kind), 'youtube',
                     base_name) AS path,
           company_id, product_id, query_hash, size_bytes, sha256
    FROM {landed_files} JOIN ({LISTED_KEYWORDS}) USING (query_hash)
    SEMI JOIN (FROM ({TRACKING_PLAN}) WHERE network = 'youtube') USING (company_id, product_id, keyword)
    QUALIFY row_number() OVER (PARTITION BY company_id, product_id, kind, base_name
                               ORDER BY entry_no DESC, product_index DESC, keyword_index DESC) = 1"""


def _lake_files_sql(buffered_files: str, landed_files: str) -> str:
    return f"""(
    SELECT path, size_bytes, sha256 FROM {_filter_by_target_count(buffered_files, "> 1")}
    UNION ALL SELECT unnest(['landing', 'trusted']) || flat_path, size_bytes, sha256 FROM {landed_files}
    UNION ALL SELECT path, size_bytes, sha256 FROM ({_published_files_sql(landed_files)}))"""


_STORED_FILES = _stored_files_sql("media_blobs")
_LANDED_FILES = _filter_by_target_count(_STORED_FILES, "= 1")

STORE_MEDIA_FILES = f"SELECT path, size_bytes, sha256 FROM {_STORED_FILES}"

MOVE_MEDIA_TO_LANDING = f"""
    SELECT path AS source_path, 'landing' || flat_path AS target_path,
           if(count(*) OVER (PARTITION BY flat_path) > 1, 'collision', 'moved') AS status, size_bytes, sha256
    FROM {_STORED_FILES}"""

COPY_MEDIA_TO_TRUSTED = f"""
    SELECT zone || flat_path AS path, zone, size_bytes, sha256
    FROM (SELECT *, unnest(['landing', 'trusted']) AS zone FROM {_LANDED_FILES})"""

PUBLISH_PRODUCT_MEDIA = _published_files_sql(_LANDED_FILES)

INCREMENTAL_MEDIA_RUN = f"""
    WITH first_wave AS {_stored_files_sql("(FROM media_blobs WHERE epoch_us(fetched_at) < epoch_us(DATE '2025-03-23'))")},
    second_wave AS {_stored_files_sql("(FROM media_blobs WHERE epoch_us(fetched_at) >= epoch_us(DATE '2025-03-22'))")},
    first_landed AS {_filter_by_target_count("first_wave", "= 1")},
    buffered AS (
        FROM second_wave UNION ALL FROM {_filter_by_target_count("first_wave", "> 1")} ANTI JOIN second_wave USING (path)),
    moved AS {_filter_by_target_count("buffered", "= 1")},
    landed AS (FROM moved UNION ALL FROM first_landed ANTI JOIN moved USING (flat_path))
    SELECT path, split_part(path, '/', 1) AS zone, now.size_bytes, now.sha256,
           CASE now.sha256 = was.sha256 WHEN true THEN 'unchanged' WHEN false THEN 'changed' ELSE 'new' END AS change
    FROM {_lake_files_sql("buffered", "landed")} now LEFT JOIN {_lake_files_sql("first_wave", "first_landed")} was USING (path)"""

ATTACHMENT_AUDIT = f"""
    SELECT company_id, product_id, kind, count(*) AS attachments,
           count(*) FILTER (named NOT IN (SELECT path FROM ({PUBLISH_PRODUCT_MEDIA}))) AS missing
    FROM (SELECT *, unnest(['video_attachments', 'image_attachments', 'audio_attachments']) AS kind,
                 unnest(video_attachments || image_attachments || audio_attachments) AS named
          FROM ({UNIFY_PRODUCT_POSTS}) WHERE source = 'youtube')
    GROUP BY ALL"""

FOLDER_LISTING = f"""
    SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY NOT is_folder, name) AS place
    FROM (SELECT DISTINCT if(level = 1, '', array_to_string(parts[:level - 1], '/') || '/') AS prefix,
                 parts[level] AS name, level < len(parts) AS is_folder, if(is_folder, NULL, size) AS size_bytes
          FROM (SELECT size_bytes AS size, string_split(path, '/') AS parts, generate_subscripts(parts, 1) AS level
                FROM {_STORED_FILES}))"""
