"""Traverse reply trees in the post archive, allowing for deleted parents, very deep chains and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    lit,
    struct,
    when,
)

from earshot.operators.frames import union_all
from earshot.operators.joins import held_in_place, lookup_join
from earshot.operators.ranking import with_row_number, top_n_per_group
from earshot.operators.skew import MIN_ROWS_PER_SPLIT, SALT_COLUMN, HotKeys
from earshot.sources.scratch import materialize

# Traversal state of a post during root resolution. The status is null until the root is found.
_WALK = ("uri", "root_uri", "depth", "status")


def get_conversation_replies(posts: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the replies addressed to each conversation's root author, ranked newest first."""
    join_keys = ["conversation_id", "reply_to_author"]
    is_root = col("uri") == col("conversation_id")
    roots = posts.filter(is_root).select(
        "conversation_id", col("author").alias("reply_to_author")
    )
    replies_to_author = posts.filter(~is_root).join(roots, join_keys, "left_semi")
    replies = replies_to_author.select(
        col("conversation_id").alias("root_uri"), "uri", "author", "created_at"
    )

    order = [desc_nulls_last("created_at"), "uri"]
    if limit is None:
        return with_row_number(replies, ["root_uri"], order)
    return top_n_per_group(replies, ["root_uri"], order, limit)


def post_thread(
    posts: DataFrame,
    anchors: DataFrame,
    depth: int,
    parent_height: int,
    min_piece_rows: int = MIN_ROWS_PER_SPLIT,
) -> DataFrame:
    """Return the thread of each anchor ``uri``: replies at levels 1 to ``depth``, ancestors at -1 to ``-parent_height``.

    Runs a breadth-first search from all anchors at once, with one join per level. The edges are read and shuffled
    once, with hot parents salted, so each level shuffles only the frontier. A post reached more than once through a
    cycle gets the level closest to 0.
    """
    join_keys = ["uri", "step"]
    # Step 0 is a self-edge on each archived post, used to check which anchors exist.
    raw_edges = posts.selectExpr(
        "stack(3, uri, 0, uri, uri, -1, parent_uri, parent_uri, 1, uri) AS (uri, step, next)"
    )
    edges = materialize(raw_edges.dropna(), "links")
    hot_parents = HotKeys(edges.filter(col("step") == 1), join_keys, min_piece_rows)

    with held_in_place(
        hot_parents.salt(edges), [*join_keys, SALT_COLUMN]
    ) as partitioned_edges:

        def expand_frontier(nodes: DataFrame) -> DataFrame:
            neighbors = hot_parents.join_salted(partitioned_edges, nodes).select(
                "anchor_uri", col("next").alias("uri"), "step"
            )
            return materialize(neighbors, "thread")

        start_nodes = expand_frontier(
            anchors.selectExpr("uri AS anchor_uri", "uri", "0 AS step").distinct()
        )
        levels, frontier = [
            start_nodes.withColumn("distance", lit(0))
        ], start_nodes.withColumn("step", explode(lit([-1, 1])))
        for distance in range(1, max(depth, parent_height) + 1):
            active_steps = [
                step
                for step, max_distance in ((1, depth), (-1, parent_height))
                if distance <= max_distance
            ]
            frontier = expand_frontier(frontier.filter(col("step").isin(active_steps)))
            if frontier.isEmpty():
                break
            levels.append(frontier.withColumn("distance", lit(distance)))

    shortest_paths = (
        union_all(levels)
        .groupBy("anchor_uri", "uri")
        .agg(F.min(struct("distance", "step")).alias("way"))
    )
    level = (col("way.distance") * col("way.step")).alias("level")
    return shortest_paths.join(posts, "uri").select(
        "anchor_uri", "uri", level, "parent_uri", "author"
    )


def resolve_thread_roots(posts: DataFrame) -> DataFrame:
    """Resolve every post to the root of its reply tree, with its ``depth`` and the thread size.

    ``status`` is ``'complete'``, ``'orphan'`` if the root replies to a post that is not archived, or ``'loop'`` if
    the ancestor chain contains a cycle. Uses pointer jumping: each iteration doubles the distance an unresolved post
    has covered, so a chain of n replies takes log2(n) iterations. If an iteration resolves nothing, all remaining
    posts lead into cycles.
    """
    pointers = materialize(_init_ancestor_pointers(posts), "roots")
    resolved, reachable = [], pointers
    while True:
        resolved.append(pointers.filter(col("status").isNotNull()).select(*_WALK))
        pending = pointers.filter(col("status").isNull())
        total_count, resolved_count = pointers.agg(count("*"), count("status")).first()
        if resolved_count in (0, total_count):
            break
        pointers = materialize(_advance_ancestor_pointers(pending, reachable), "roots")
        # A jump can only target a post that some pointer already referenced. Carry forward only those previously
        # resolved posts, so an iteration's cost scales with the pending posts rather than the whole archive.
        resolved_ancestors = (
            pointers.filter(col("status").isNotNull()).select("via.*").distinct()
        )
        reachable = pointers.select(*_WALK).unionByName(resolved_ancestors)

    resolved_posts = union_all(resolved)
    with_thread_size = lookup_join(
        resolved_posts,
        resolved_posts.groupBy("root_uri").agg(count("*").alias("thread_size")),
        ["root_uri"],
    )
    cyclic_posts = pending.select("uri", lit("loop").alias("status"))
    all_posts = with_thread_size.unionByName(cyclic_posts, allowMissingColumns=True)
    return all_posts.select("uri", "root_uri", "depth", "thread_size", "status")


def _init_ancestor_pointers(posts: DataFrame) -> DataFrame:
    """Point each post at its parent if the parent is archived. Mark all other posts as resolved roots."""
    # Exclude non-replies from the join, where their null keys would all be shuffled to one task.
    is_reply = col("parent_uri").isNotNull()
    parents = posts.select(col("uri").alias("parent_uri"), col("uri").alias("parent"))
    replies = (
        posts.filter(is_reply)
        .select("uri", "parent_uri")
        .join(parents, "parent_uri", "left")
    )
    all_posts = replies.unionByName(
        posts.filter(~is_reply).select("uri"), allowMissingColumns=True
    )
    return all_posts.select(
        "uri",
        coalesce("parent", "uri").alias("root_uri"),
        col("parent").isNotNull().cast("bigint").alias("depth"),
        when(~is_reply, "complete")
        .when(col("parent").isNull(), "orphan")
        .alias("status"),
    )


def _advance_ancestor_pointers(pending: DataFrame, reachable: DataFrame) -> DataFrame:
    """Replace each pending post's pointer with that of its current ancestor, keeping the ancestor's state in ``via``."""
    ancestors = reachable.select(
        col("uri").alias("root_uri"), struct(*_WALK).alias("via")
    )
    joined = pending.select("uri", "root_uri", "depth").join(ancestors, "root_uri")
    return joined.select(
        "uri",
        "via.root_uri",
        (col("depth") + col("via.depth")).alias("depth"),
        "via.status",
        "via",
    )
