"""Cluster each product's posts into topics such as battery, price or delivery.

Topics are fitted per product. Short posts on the same subject often share no words, so topics are seeded from clusters
of the product's frequent words that co-occur more often than expected by chance. Assignment and centroid updates then
alternate: a topic's centroid is its share of each word's occurrences, and a post is assigned to its highest-scoring
topic. This step needs no word frequency cutoffs, and a word used equally by all topics has no effect.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    lower,
    map_from_entries,
    map_keys,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from earshot.functions.sentiment import sentiment_score
from earshot.functions.text import tokens
from earshot.operators.joins import broadcast_if_small, lookup_join
from earshot.operators.ranking import top_n_per_group
from earshot.operators.sentiment import POST_TEXT_COLUMNS
from earshot.schemas import PRODUCT_KEY
from earshot.sources.scratch import materialize

NUM_TOP_WORDS = 6
SEED_WORDS_PER_TOPIC = 8
GROUPING_PASSES, PLACING_PASSES = 2, 3
# Minimum ratio of observed to expected co-occurrence for seed words to be clustered together.
MIN_LIFT = 1.4
# Down-weight unclustered seed words so that they only get posts that match no cluster.
SINGLETON_SEED_WEIGHT = 0.001
# Minimum score to reassign a post, as a fraction of the score from one word exclusive to the topic.
MIN_EVIDENCE = 0.25

# Extra stop words that express an opinion or a time rather than a subject.
FILLER_WORDS = """
    seem seems seemed look looks looked feel feels felt stay stays stayed turn turns turned get gets got
    think thought well hmm honestly fwiw imo tbh lol today tonight yesterday tomorrow last next""".split()

_WORD_KEYS = [*PRODUCT_KEY, "word"]
_TOPIC_KEYS = [*PRODUCT_KEY, "topic"]


def assign_topics(
    posts: DataFrame, ignored_words: DataFrame, max_topics: int = 16
) -> DataFrame:
    """Replace each post's text columns with its ``topic``, numbered per product, and the ``words`` used to assign it.

    ``ignored_words`` has a ``word`` column, typically product names and opinion words. Posts that match no topic are
    kept with a null topic.
    """
    words = array_distinct(tokens(lower(concat_ws(" ", *POST_TEXT_COLUMNS))))
    tokenized = posts.withColumns(
        {"post": monotonically_increasing_id(), "words": words}
    ).drop(*POST_TEXT_COLUMNS)
    tokenized = materialize(tokenized, "posts")
    is_content_word = col("word").rlike(r"\p{L}") & ~col("word").isin(
        StopWordsRemover.loadDefaultStopWords("english") + FILLER_WORDS
    )
    post_words = tokenized.select(
        *PRODUCT_KEY, "post", explode("words").alias("word")
    ).filter(is_content_word)
    post_words = post_words.join(broadcast_if_small(ignored_words), "word", "left_anti")
    post_words = materialize(
        post_words.withColumn("length", count("*").over(Window.partitionBy("post"))),
        "uses",
    )

    assignments = _assign_to_centroids(
        post_words, _seed_centroids(post_words, max_topics)
    )
    for _ in range(PLACING_PASSES - 1):
        assignments = _assign_to_centroids(
            post_words, _compute_centroids(post_words.join(assignments, "post", "left"))
        )
    post_topics = (
        post_words.groupBy("post")
        .agg(collect_list("word").alias("words"))
        .join(assignments, "post")
    )
    result = tokenized.drop("words").join(post_topics, "post", "left").drop("post")
    return materialize(result.withColumn("words", coalesce("words", array())), "topics")


def _assign_to_centroids(
    post_words: DataFrame, centroids: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Assign each post to the topic with the highest total word weight, adjusted for topic size.

    If ``previous`` is given, a post that scores below the threshold for every topic keeps its previous assignment.
    """
    grouped = (
        lookup_join(post_words, centroids, _WORD_KEYS, "inner")
        .repartition("post")
        .groupBy("post", "topic", "share", "length")
    )
    scores = grouped.agg(
        F.round(F.sum("weight") - col("share") * col("length"), 9).alias("score")
    )
    if previous is not None:
        above_threshold = scores.filter(
            col("score") >= MIN_EVIDENCE * (1 - col("share"))
        )
        scores = above_threshold.unionByName(previous, allowMissingColumns=True)
    best_topic = max_by("topic", struct("score", -col("topic"))).alias("topic")
    return materialize(scores.groupBy("post").agg(best_topic), "placed")


def _compute_centroids(assigned_words: DataFrame) -> DataFrame:
    """Compute each topic's fraction of a word's occurrences (``weight``) and of all the product's words (``share``)."""
    counts = assigned_words.groupBy(*_WORD_KEYS, "topic").count()
    sizes = counts.groupBy(*_TOPIC_KEYS).agg(F.sum("count").alias("count"))
    shares = sizes.select(
        *_TOPIC_KEYS, _share_of_total("count", *PRODUCT_KEY).alias("share")
    )
    # Smooth by adding one to the denominator, so that words seen only once or twice are not overweighted.
    weight = col("count") / (F.sum("count").over(Window.partitionBy(*_WORD_KEYS)) + 1)
    return lookup_join(
        counts.withColumn("weight", weight), shares, _TOPIC_KEYS, "inner"
    )


def _seed_centroids(post_words: DataFrame, max_topics: int) -> DataFrame:
    """Cluster the most frequent words into initial centroids. Capping the seeds bounds all windows and lists over them."""
    counts = post_words.groupBy(*_WORD_KEYS).count()
    top_words = top_n_per_group(
        counts, PRODUCT_KEY, [desc("count"), "word"], max_topics * SEED_WORDS_PER_TOPIC
    )
    seeds = materialize(top_words.withColumnRenamed("place", "group"), "seeds")

    seed_occurrences = lookup_join(post_words, seeds, _WORD_KEYS, "inner")
    post_seeds = seed_occurrences.groupBy(*PRODUCT_KEY, "post").agg(
        collect_list("group").alias("all")
    )
    cooccurrences = (
        post_seeds.withColumn("group", explode("all"))
        .withColumn("other", explode("all"))
        .filter("group != other")
    )
    pairs = cooccurrences.groupBy(*PRODUCT_KEY, "group", "other").agg(
        F.sum(1 / (size("all") - 1)).alias("together")
    )
    for _ in range(GROUPING_PASSES):
        pairs = materialize(pairs, "pairs")
        merges = materialize(_find_cluster_merges(pairs), "moves")
        seeds = _apply_cluster_merges(seeds, merges, "group")
        merged_pairs = _apply_cluster_merges(
            _apply_cluster_merges(pairs, merges, "group"), merges, "other"
        )
        pairs = merged_pairs.groupBy(*PRODUCT_KEY, "group", "other").agg(
            F.sum("together").alias("together")
        )

    cluster_window = Window.partitionBy(*PRODUCT_KEY, "group")
    seed_stats = seeds.repartition(*PRODUCT_KEY).withColumns(
        {
            "is_lone": count("*").over(cluster_window) == 1,
            "uses": F.sum("count").over(cluster_window),
        }
    )
    topic = (
        dense_rank().over(
            Window.partitionBy(*PRODUCT_KEY).orderBy("is_lone", desc("uses"), "group")
        )
        - 1
    )
    weight = when(col("is_lone"), SINGLETON_SEED_WEIGHT).otherwise(1.0)
    centroids = seed_stats.select(
        *_WORD_KEYS,
        topic.alias("topic"),
        weight.alias("weight"),
        lit(0.0).alias("share")
    )
    return centroids.filter(col("topic") < max_topics)


def _find_cluster_merges(pairs: DataFrame) -> DataFrame:
    """Link each seed cluster to its most strongly associated larger cluster, if any, and return its resulting root."""

    def sum_cooccurrences(*keys: str) -> Column:
        return F.round(
            F.sum("together").over(Window.partitionBy(*PRODUCT_KEY, *keys)), 6
        )

    totals = {
        "size": sum_cooccurrences("group"),
        "other_size": sum_cooccurrences("other"),
        "all": sum_cooccurrences(),
    }
    with_totals = pairs.repartition(*PRODUCT_KEY).withColumns(totals)
    expected = col("size") * col("other_size") / col("all")
    edges = with_totals.filter("group != other").filter(
        F.round(col("together") / expected, 6) >= MIN_LIFT
    )
    edges = edges.withColumn(
        "tie", F.round((col("together") - expected) / sqrt(expected), 6)
    )
    with_max_score = edges.withColumn(
        "closest", F.max("tie").over(Window.partitionBy(*PRODUCT_KEY, "group"))
    )
    candidates = with_max_score.filter(
        "2 * tie >= closest AND (other_size > size OR other_size = size AND other < group)"
    )
    parent_edges = candidates.groupBy(*PRODUCT_KEY, "group").agg(
        max_by("other", struct("tie", "other")).alias("parent")
    )
    parents = map_from_entries(collect_list(struct("group", "parent")))
    forests = parent_edges.groupBy(*PRODUCT_KEY).agg(parents.alias("parents"))
    root = aggregate(
        map_keys("parents"),
        col("moving"),
        lambda node, _: coalesce(col("parents")[node], node),
    )
    return forests.withColumn("moving", explode(map_keys("parents"))).select(
        *PRODUCT_KEY, "moving", root.alias("to")
    )


def _apply_cluster_merges(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = df.join(
        merges.withColumnRenamed("moving", column), [*PRODUCT_KEY, column], "left"
    )
    return joined.withColumn(column, coalesce("to", column)).drop("to")


def _share_of_total(column: str, *keys: str) -> Column:
    return col(column) / F.sum(column).over(Window.partitionBy(*keys))


def _get_top_words(assignments: DataFrame) -> DataFrame:
    """Return the words that are frequent in each topic and rare in the product's other topics."""
    counts = (
        assignments.select(*_TOPIC_KEYS, explode("words").alias("word"))
        .groupBy(*_TOPIC_KEYS, "word")
        .count()
    )
    weighted = counts.withColumn(
        "weight", _share_of_total("count", *_WORD_KEYS) * col("count")
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    top_words = top_n_per_group(
        weighted, _TOPIC_KEYS, [desc("weight"), "word"], NUM_TOP_WORDS
    )
    return top_words.groupBy(*_TOPIC_KEYS).agg(sorted_words.alias("leading_words"))


def summarize_topics(assignments: DataFrame) -> DataFrame:
    """Return each product's topics with their ``leading_words``, post count, post share and mean ``sentiment`` score."""
    topic_stats = assignments.groupBy(*_TOPIC_KEYS).agg(
        count("*").alias("posts"), avg(sentiment_score("sentiment")).alias("avg_score")
    )
    leading_words = coalesce("leading_words", array()).alias("leading_words")
    return topic_stats.join(_get_top_words(assignments), _TOPIC_KEYS, "left").select(
        *_TOPIC_KEYS,
        leading_words,
        "posts",
        _share_of_total("posts", *PRODUCT_KEY).alias("post_share"),
        "avg_score"
    )
