"""DuckDB SQL fragments shared by the reference queries.

The reference queries are deliberately simple and import nothing from the Spark code, so that they provide an
independent check of its results.
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def blank(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, '{WHITESPACE_PATTERN}*'), true)"


def slugify(text: str) -> str:
    trimmed = f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
    return f"lower(regexp_replace({trimmed}, '{WHITESPACE_PATTERN}+', '_', 'g'))"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_iso_timestamp(text: str) -> str:
    iso_pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?"
    )
    local_timestamp = (
        rf"try_cast(regexp_extract({text}, '^.{{19}}(\.\d{{1,6}})?') AS TIMESTAMP)"
    )
    offset_sign = f"CASE ({text})[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 END"
    offset_minutes = f"{offset_sign} * (60 * try_cast(({text})[-5:-4] AS INT) + try_cast(({text})[-2:] AS INT))"
    return f"CASE WHEN regexp_full_match({text}, '{iso_pattern}') THEN {local_timestamp} - to_minutes(coalesce({offset_minutes}, 0)) END"


def parse_json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def desc_nulls_last(columns: str) -> str:
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns.split())


def score(label: str) -> str:
    return f"CASE {label} WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1 END"


def sentiments(text_query: str) -> str:
    """Build SQL returning ``(scored_text, compound, label)`` for each distinct non-blank text in a one-column query."""
    return f"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS id, text, upper(text) = text AND lower(text) <> text AS shouted,
               [w FOR w IN [regexp_replace(p, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
                            FOR p IN regexp_split_to_array(text, '{WHITESPACE_PATTERN}+')] IF w <> ''] AS words
        FROM (SELECT DISTINCT text FROM ({text_query}) given(text) WHERE NOT {blank("text")})),
    tokens AS (SELECT id, shouted, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM texts),
    looked_up AS (
        SELECT *, CASE kind WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END AS degree
        FROM tokens LEFT JOIN sentiment_lexicon ON token = lower(word)),
    in_context AS (
        SELECT id, kind, pos, coalesce(valence, 0) AS valence,
               (upper(word) = word AND lower(word) <> word AND NOT shouted)::INT AS stressed,
               lag(degree, 1, 0) OVER w + 0.95 * lag(degree, 2, 0) OVER w + 0.9 * lag(degree, 3, 0) OVER w AS boost,
               count(*) FILTER (kind = 'negator') OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS negators,
               min(pos) FILTER (lower(word) = 'but') OVER (PARTITION BY id) AS but
        FROM looked_up WINDOW w AS (PARTITION BY id ORDER BY pos)),
    sums AS (
        SELECT id, round(sum((valence + sign(valence) * (0.733 * stressed + 0.293 * boost)) * pow(-0.74, negators)
                             * CASE WHEN pos < but THEN 0.5 WHEN pos > but THEN 1.5 ELSE 1 END), 9) AS total
        FROM in_context WHERE kind = 'word' GROUP BY id),
    emphasized AS (
        SELECT text, coalesce(total + sign(total) * 0.292 * least(len(text) - len(replace(text, '!', '')), 4), 0) AS s
        FROM texts LEFT JOIN sums USING (id))
    SELECT text AS scored_text, round(s / sqrt(s * s + 15), 4) AS compound,
           CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative' ELSE 'neutral' END AS label
    FROM emphasized"""


def with_sentiment(query: str, text_column: str = "text") -> str:
    """Build SQL that adds the sentiment ``compound`` and ``label`` of ``text_column`` to the rows of ``query``."""
    return f"""
    WITH unlabelled AS MATERIALIZED ({query})
    SELECT unlabelled.*, compound, coalesce(label, 'unknown') AS label
    FROM unlabelled LEFT JOIN ({sentiments(f"SELECT {text_column} FROM unlabelled")}) ON scored_text = {text_column}"""
