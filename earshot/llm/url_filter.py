"""URL allowlist and blocklist matching with DataFrame equi-joins.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are joined to the rules on
a four-byte SHA-256 prefix, and candidate matches are verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
    when,
)

from earshot.functions.text import ascii_lower
from earshot.llm.joins import salted_join
from earshot.operators.joins import bloom_prefilter
from earshot.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
    bare_hosts: bool = False,
) -> DataFrame:
    """Return the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each row's ``page_id`` and ``url``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest rule takes precedence, then the one with the longer host, then a block rule. If
    none matches, ``rule`` is null and ``default`` applies. An empty rule host matches every host, and a null or empty
    rule path matches every path. Rules with a null host or an unknown verdict are ignored.

    The host is the text after the first ``://`` up to ``/``, ``?`` or ``#``, including the port, with ASCII letters
    lowercased. With ``bare_hosts``, user info, port and trailing dots are stripped and an empty path becomes ``/``, so
    these variants cannot bypass a rule. A null URL, or one without ``://``, has an empty host and path.
    Duplicate rows get the same verdict. Other columns are ignored, and empty input produces empty output.
    """
    rules = materialize(_prepare_rules(rules, prefix_bytes), "rules")
    parsed = pages.select(
        "page_id",
        *_extract_host_and_path(
            coalesce(col("url").cast("string"), lit("")), bare_hosts
        )
    )
    page = struct("page_id", "host", "path").alias("page")

    expressions = _with_hash_prefix(
        _expand_url_expressions(parsed.select(page), rules), prefix_bytes
    ).select("page", "digest", "prefix")
    candidates = materialize(bloom_prefilter(expressions, rules, "prefix"), "suspects")
    rule_hashes = rules.select(
        "prefix", col("digest").alias("rule_digest"), "precedence"
    )
    matches = salted_join(candidates, rule_hashes, ["prefix"], "page", "inner").filter(
        col("digest") == col("rule_digest")
    )
    best_matches = matches.groupBy("page").agg(F.max("precedence").alias("winner"))
    verdict = coalesce("winner.verdict", lit(default))
    return (
        parsed.select(page)
        .join(best_matches, "page", "left")
        .select("page.*", "winner.rule", verdict.alias("verdict"))
    )


def _extract_host_and_path(url: Column, bare_hosts: bool) -> tuple[Column, Column]:
    host = regexp_extract(url, "://([^/?#]*)", 1)
    path = regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    if bare_hosts:
        path = when((host != "") & (path == ""), "/").otherwise(path)
        host = rtrim(
            regexp_replace(substring_index(host, "@", -1), r":\d*\z", ""), lit(".")
        )
    return ascii_lower(host).alias("host"), path.alias("path")


def _prepare_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    valid = rules.filter(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
    normalized = valid.select(
        ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    name = concat("host", "path")
    precedence = struct(
        F.length(name),
        F.length("host"),
        col("verdict") == BLOCK,
        "verdict",
        name.alias("rule"),
    )
    return _with_hash_prefix(normalized.distinct(), prefix_bytes).withColumn(
        "precedence", precedence
    )


def _expand_url_expressions(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each page into the ``host`` suffixes and ``path`` prefixes that could match a rule.

    Only host label counts and path lengths that occur in the rules are used, so even a very long URL yields few
    expressions. If all rules of a given length end in a slash, that prefix is generated only if it also ends in one.
    """
    label_count = when(col("host") == "", 0).otherwise(size(split("host", r"\.")))
    path_length = F.length("path")
    rule_stats = rules.agg(
        *map(
            collect_set,
            (label_count, path_length, when(~col("path").endswith("/"), path_length)),
        )
    ).first()
    depths, prefix_lengths, non_slash_lengths = (
        lit(sorted(values)).cast("array<int>") for values in rule_stats
    )

    host = col("page.host")
    path = col("page.path")

    def is_candidate_length(length: Column) -> Column:
        return (length <= F.length(path)) & (
            (substring(path, length, 1) == "/")
            | array_contains(non_slash_lengths, length)
        )

    suffixes = array_distinct(
        transform(
            depths, lambda n: call_function("substring_index", host, lit("."), -n)
        )
    )
    prefixes = transform(
        F.filter(prefix_lengths, is_candidate_length), lambda length: left(path, length)
    )
    return pages.withColumn("path", explode(prefixes)).withColumn(
        "host", explode(suffixes)
    )


def _with_hash_prefix(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    # A URL's host and path cannot contain "?", so this separator keeps the concatenation unambiguous.
    digest = unhex(sha2(concat_ws("?", "host", "path"), 256))
    return expressions.withColumn("digest", digest).withColumn(
        "prefix", substring("digest", 1, prefix_bytes)
    )
