"""Comment threads: attaching comments to posts and walking parent links.

Comments name their post directly (``post_id``) and their parent through
``parent_id``: ``t3_<post>`` for a top-level comment, ``t1_<comment>`` for a
reply. Attaching comments to posts is therefore an equi-join on ``post_id``;
one post (a megathread) may hold a large share of all comments, so the join
is written to be splittable (see ``joins``).

Depth and root are resolved by pointer jumping: every unresolved comment
repeatedly replaces its pointer by its pointer's pointer, so a chain of
length d resolves in about log2(d) join rounds, whatever the thread size.
Subtree sizes double the levels they cover in every round, so they need as few
rounds. Every round's state is checkpointed
to the cluster's checkpoint folder so lineage stays short and a lost executor
only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.operators.joins import MAX_BROADCAST_ROWS, skew_safe_join
from brandpulse.session import checkpoint_root, scratch_location

OPEN, DONE, ORPHAN = 0, 1, 2


def thread_expand(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments (latest fetch) whose post was crawled, with the post's community and title."""
    p = posts.select("post_id", "community", "title")
    c = comments.select("comment_id", "post_id", "body", "author", "score")
    return skew_safe_join(c, p, "post_id").select("comment_id", "post_id", "community", "title", "body",
                                       "author", "score")


def _parent_comment(parent_id: str = "parent_id"):
    return F.when(F.col(parent_id).startswith("t1_"), F.substring(parent_id, 4, 1 << 30))


def _parent_post(parent_id: str = "parent_id"):
    return F.when(F.col(parent_id).startswith("t3_"), F.substring(parent_id, 4, 1 << 30))


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def resolve_depth(comments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Depth and root post of every comment by following parent links.

    ``comments`` holds one row per ``comment_id`` with ``parent_id``. A
    ``t3_X`` parent gives depth 1 and root X; a ``t1_Y`` parent gives Y's depth
    plus one and Y's root. A comment whose chain reaches an absent comment or
    never reaches a post (a cycle) is an orphan, as are its descendants.
    Returns ``comment_id, root_post_id, depth, orphan`` and the columns named in ``keep``.

    Settled comments are appended once to a run table; each round rewrites
    only the comments still open, which shrink as chains resolve.
    """
    spark = comments.sparkSession
    settled_path = f"{scratch_location(spark, 'comment_depth')}/settled"
    state = _checkpoint(comments.select(
        *keep, F.col("comment_id").alias("id"),
        _parent_comment().alias("ptr"),
        F.lit(1).alias("dist"),
        F.when(_parent_post().isNotNull(), F.lit(1)).alias("depth"),
        _parent_post().alias("root"),
        F.when(_parent_post().isNotNull(), F.lit(DONE))
         .when(_parent_comment().isNotNull(), F.lit(OPEN))
         .otherwise(F.lit(ORPHAN)).alias("status")))
    state.where(F.col("status") != OPEN).write.mode("append").parquet(settled_path)
    open_rows = state.where(F.col("status") == OPEN)
    open_count = open_rows.count()
    while open_count > 0:
        settled = spark.read.parquet(settled_path)
        target = settled.unionByName(open_rows).drop(*keep).select(
            F.col("id").alias("ptr"), F.col("ptr").alias("p_ptr"), F.col("dist").alias("p_dist"),
            F.col("depth").alias("p_depth"), F.col("root").alias("p_root"),
            F.col("status").alias("p_status"))
        ps = F.col("p_status")
        if open_count <= MAX_BROADCAST_ROWS:
            # Few comments are left to settle: only those they point to are shuffled.
            target = target.join(F.broadcast(open_rows.select("ptr").distinct()), "ptr", "left_semi")
        stepped = _checkpoint(open_rows.join(target, "ptr", "left").select(
            *keep, "id",
            F.when(ps == OPEN, F.col("p_ptr")).alias("ptr"),
            F.when(ps == OPEN, F.col("dist") + F.col("p_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(ps == DONE, F.col("dist") + F.col("p_depth")).alias("depth"),
            F.when(ps == DONE, F.col("p_root")).alias("root"),
            F.when(ps.isNull() | (ps == ORPHAN), F.lit(ORPHAN))
             .when(ps == DONE, F.lit(DONE)).otherwise(F.lit(OPEN)).alias("status")))
        stepped.where(F.col("status") != OPEN).write.mode("append").parquet(settled_path)
        open_rows = stepped.where(F.col("status") == OPEN)
        still_open = open_rows.count()
        if still_open == open_count:
            # No chain made progress: the remaining ones circle without reaching a post.
            open_rows.withColumn("status", F.lit(ORPHAN)).write.mode("append").parquet(settled_path)
            break
        open_count = still_open
    state = spark.read.parquet(settled_path)
    return state.select(
        *keep, F.col("id").alias("comment_id"),
        F.when(F.col("status") == DONE, F.col("root")).alias("root_post_id"),
        F.when(F.col("status") == DONE, F.col("depth")).cast("int").alias("depth"),
        (F.col("status") != DONE).alias("orphan"))


def _doubled(nodes: DataFrame) -> DataFrame:
    """One round of doubling: ``up`` leads twice as far, ``size`` covers twice as many levels.

    ``size`` counts the comments fewer than 2^k levels below, the comment itself
    included; those exactly 2^k levels below bring what they have counted so far.
    """
    linked = nodes.where("up is not null")
    further = linked.select(F.col("id").alias("at"), F.col("up").alias("next"))
    below = linked.groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("more"))
    # Comments without a parent look up themselves and find nothing; null keys would share one task.
    return _checkpoint(
        nodes.join(further, F.coalesce(nodes.up, nodes.id) == further["at"], "left").drop("at")
        .join(below, "id", "left")
        .select("id", F.col("next").alias("up"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")))


def _tree_sizes(links: DataFrame) -> tuple[DataFrame, int]:
    """Comments in the tree below each comment, itself included, from ``id, up``.

    Also returns how many comments lie on or under a parent cycle: these keep a
    non-null ``up`` and have no valid size.
    """
    nodes = _checkpoint(links.select("id", "up", F.lit(1).cast("long").alias("size")))
    linked = nodes.where("up is not null").count()
    while linked:
        nodes = _doubled(nodes)
        before, linked = linked, nodes.where("up is not null").count()
        # Every chain that ends has some comment that reaches its end in this round.
        if linked == before:
            break
    return nodes, linked


def _cycles(links: DataFrame) -> DataFrame:
    """``id, cycle`` for the comments on a parent cycle; ``cycle`` is the smallest id on it.

    ``links`` (``id, up``) holds only comments on or under cycles. After enough
    steps up the links everybody stands on a cycle, and everyone on one is stood on.
    """
    state = _checkpoint(links.select("id", "up", F.col("id").alias("least")))
    reached = -1
    while True:
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("least").alias("ahead"))
        stepped = _checkpoint(state.join(ahead, "up").select(
            "id", F.col("next").alias("up"), F.least("least", "ahead").alias("least"),
            (F.col("ahead") < F.col("least")).alias("moved")))
        before, (reached, moved) = reached, stepped.agg(F.countDistinct("up"), F.max("moved")).first()
        state = stepped.drop("moved")
        if reached == before and not moved:
            return state.join(state.select(F.col("up").alias("id")).distinct(), "id", "left_semi") \
                .select("id", F.col("least").alias("cycle"))


def subtree_sizes(comments: DataFrame) -> DataFrame:
    """Direct replies and all descendants of every comment.

    Descendants are the comments that reach it by following parent links one or
    more times, each once; on a parent cycle a comment therefore counts itself,
    the rest of the cycle and all that hangs off it. Links to absent comments are
    ignored, so such comments start trees of their own.
    Returns ``comment_id, replies, descendants``.
    """
    ids = comments.select(F.col("comment_id").alias("up"), F.lit(True).alias("present"))
    named = comments.select(F.col("comment_id").alias("id"), _parent_comment().alias("up"))
    links = _checkpoint(named.where("up is not null").join(ids, "up", "left")
                        .select("id", F.when(F.col("present"), F.col("up")).alias("up"))
                        .unionByName(named.where("up is null")))
    sizes, circling = _tree_sizes(links)
    below = sizes.where("up is null").select("id", (F.col("size") - 1).alias("descendants"))
    if circling:
        rest = _checkpoint(links.join(sizes.where("up is not null").select("id"), "id", "left_semi"))
        cycles = _cycles(rest)
        # Cut at the cycles, what is left are trees again.
        cut = rest.join(cycles, "id", "left").select("id", F.when(F.col("cycle").isNull(), F.col("up")).alias("up"))
        trees = _tree_sizes(cut)[0].select("id", "size").join(cycles, "id", "left")
        whole = trees.where("cycle is not null").groupBy("cycle").agg(F.sum("size").alias("all"))
        below = below.unionByName(trees.join(whole, "cycle", "left").select(
            "id", F.coalesce("all", F.col("size") - 1).alias("descendants")))
    replies = links.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.count(F.lit(1)).alias("replies"))
    return below.join(replies, "id", "left").select(
        F.col("id").alias("comment_id"), F.coalesce("replies", F.lit(0)).cast("long").alias("replies"), "descendants")


def author_influence(comments: DataFrame) -> DataFrame:
    """Per author, comments written and replies drawn at any depth, whoever wrote them.

    A reply below two comments of one author counts for both. Comments without an
    author count as replies only. Returns ``author, comments, replies_drawn``.
    """
    drawn = subtree_sizes(comments.select("comment_id", "parent_id"))
    return (comments.where("author is not null").select("comment_id", "author").join(drawn, "comment_id")
            .groupBy("author").agg(F.count(F.lit(1)).alias("comments"), F.sum("descendants").alias("replies_drawn")))
