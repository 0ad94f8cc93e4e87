"""Score the influence of Bluesky accounts using PageRank over the liker-to-author graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from earshot.operators.joins import held_in_place
from earshot.operators.skew import HotKeys
from earshot.sources.scratch import IterationCheckpointer, materialize

DAMPING_FACTOR = 0.85
LINKS_PER_ROW = 10_000


def build_like_edges(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Return the distinct ``(liker, author)`` edges, excluding self-likes."""
    authors = (
        posts.select(col("uri").alias("post_uri"), col("author_did").alias("author"))
        .dropna()
        .distinct()
    )
    post_likers = likes.select("post_uri", col("actor_did").alias("liker")).dropna()
    likes_with_authors = HotKeys(likes, ["post_uri"]).join(post_likers, authors)
    return (
        likes_with_authors.filter(col("liker") != col("author"))
        .select("liker", "author")
        .distinct()
    )


def rank_accounts(
    edges: DataFrame, iterations: int = 10, links_per_row: int = LINKS_PER_ROW
) -> DataFrame:
    """Return each ``account`` in the graph with its ``likers`` count and PageRank ``influence``. Scores sum to 1.

    Accounts get numeric IDs, and their outgoing edges are packed into adjacency lists of up to roughly
    ``links_per_row`` entries. The lists are shuffled once, so each iteration shuffles only the scores, and an author's
    incoming contributions are partially aggregated within each task.
    """
    edges = materialize(edges, "links")
    accounts = materialize(_assign_account_ids(edges), "accounts")
    num_accounts, num_likers = accounts.agg(
        count("*"), count_if(col("liked") > 0)
    ).first()
    adjacency = materialize(
        _build_adjacency_lists(edges, accounts, links_per_row), "outgoing"
    )

    # Each score is a common base rank plus the account's incoming contributions, so only authors need a row.
    base_rank = 1 / max(num_accounts, 1)
    incoming_rank = accounts.select("id", lit(0.0).alias("received")).limit(0)
    checkpointer = IterationCheckpointer("influence")
    with held_in_place(adjacency, ["id"]) as cached_adjacency:
        for _ in range(iterations if num_likers else 0):
            contribution = (
                DAMPING_FACTOR * (base_rank + zeroifnull("received")) / col("liked")
            )
            contributions = cached_adjacency.join(incoming_rank, "id", "left").select(
                explode("authors").alias("id"), contribution.alias("share")
            )
            incoming_rank = checkpointer.store(
                contributions.groupBy("id").agg(F.sum("share").alias("received"))
            )
            # Redistribute the rank lost to damping and dangling nodes evenly across all accounts.
            base_rank = (
                1 - incoming_rank.agg(F.sum("received")).first()[0]
            ) / num_accounts

    influence = base_rank + zeroifnull("received")
    return accounts.join(incoming_rank, "id", "left").select(
        "account", "likers", influence.alias("influence")
    )


def _assign_account_ids(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        posexplode(array("liker", "author")).alias("end", "account")
    )
    degrees = endpoints.groupBy("account").agg(
        count_if(col("end") == 0).alias("liked"),
        count_if(col("end") == 1).alias("likers"),
    )
    # Sort so that IDs are deterministic across task retries.
    return degrees.sortWithinPartitions("account").withColumn(
        "id", monotonically_increasing_id()
    )


def _build_adjacency_lists(
    edges: DataFrame, accounts: DataFrame, links_per_row: int
) -> DataFrame:
    likers = accounts.filter(col("liked") > 0).select(
        col("account").alias("liker"), "id", "liked"
    )
    authors = accounts.filter(col("likers") > 0).select(
        col("account").alias("author"), col("id").alias("to")
    )
    bucket = pmod(xxhash64("to"), ceil(col("liked") / links_per_row))
    edges_with_ids = edges.join(authors, "author").join(likers, "liker")
    return edges_with_ids.groupBy("id", "liked", bucket.alias("piece")).agg(
        collect_list("to").alias("authors")
    )
