"""Friend and friend-of-friend queries. Self-payments count as friendships (self-loops) here."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from vouchgraph.functions.payments import explode_directions
from vouchgraph.graph.index import friend_edges
from vouchgraph.operators.ordering import limit_per_key, with_slice_no
from vouchgraph.operators.skew import fits_broadcast, skew_join
from vouchgraph.sources.keys import KeySet, filter_by_keys
from vouchgraph.sources.scratch import materialize

FRIENDS_SHOWN = 7


def friends_of(friendships: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Return distinct ``(user_id, friend_id)`` rows for all users, or for those in ``only``."""
    if only is None:
        return friend_edges(friendships, self_loops=True).toDF("user_id", "friend_id")
    user_keys = KeySet(only, "user_id")
    candidates = friendships.filter(user_keys.cover("src") | user_keys.cover("dst"))
    directed = candidates.select(explode_directions("src", "dst")).toDF(
        "user_id", "friend_id"
    )
    return user_keys.pick(directed).distinct()


def friend_list_chunks(friendships: DataFrame) -> DataFrame:
    """Return each user's friend ids as comma-separated chunks for :func:`concat_chunks`."""
    friends = materialize(friends_of(friendships))
    return _build_text_chunks(friends, col("friend_id").cast("string"), ",")


def concat_chunks(
    chunks: DataFrame, separator: str, output_col: str, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Concatenate each group's chunks in order into ``output_col`` and sum ``n_friends``."""
    return chunks.groupBy(*by).agg(
        F.sum("n_friends").alias("n_friends"),
        _concat_sorted("slice_no", col("piece"), separator).alias(output_col),
    )


def _build_text_chunks(friends: DataFrame, text: Column, separator: str) -> DataFrame:
    """Sort and concatenate long lists per slice, so the final task only has to merge strings."""
    chunk = when(count(text) > 0, _concat_sorted("friend_id", text, separator))
    slices = with_slice_no(friends, ["user_id"], ["friend_id"]).groupBy(
        "user_id", "slice_no"
    )
    return slices.agg(count("*").alias("n_friends"), chunk.alias("piece"))


def _concat_sorted(sort_col: str, text: Column, separator: str) -> Column:
    sorted_items = sort_array(collect_list(struct(sort_col, text.alias("text"))))
    return array_join(sorted_items["text"], separator)


def connections(
    friendships: DataFrame,
    users: DataFrame,
    limit: int | None = FRIENDS_SHOWN,
    only: DataFrame | None = None,
) -> DataFrame:
    """List the friends of all users, or of those in ``only``, with each friend's friends by name.

    Both hops exclude friends missing from ``users`` and keep up to ``limit`` friends, lowest ids
    first.
    """
    names = users.select("user_id", "username").toDF("friend_id", "friend_name")

    def get_friends(user_ids: DataFrame | None) -> DataFrame:
        friends = materialize(friends_of(friendships, user_ids))
        name_lookup = names
        if user_ids is not None and not fits_broadcast(names):
            name_lookup = materialize(filter_by_keys(names, friends, "friend_id"))
        named_friends = skew_join(friends, name_lookup, "friend_id", "inner")
        if limit is not None:
            named_friends = limit_per_key(
                named_friends, ["user_id"], ["friend_id"], limit
            )
        return materialize(named_friends.select("user_id", "friend_id", "friend_name"))

    hop1 = get_friends(only)
    hop2 = (
        hop1 if only is None else get_friends(hop1.select("friend_id").toDF("user_id"))
    )
    chunks = _build_text_chunks(hop2, col("friend_name"), ", ")
    friend_chunks = chunks.withColumnRenamed("user_id", "friend_id")
    if limit is None:
        # Join before concatenating, so a high-degree user's list stays chunked through the join.
        joined_chunks = skew_join(hop1, materialize(friend_chunks), "friend_id")
        friend_lists = concat_chunks(
            joined_chunks, ", ", "their_friends", by=hop1.columns
        )
    else:
        limited_lists = concat_chunks(
            friend_chunks, ", ", "their_friends", by=["friend_id"]
        )
        friend_lists = skew_join(hop1, limited_lists, "friend_id")
    return friend_lists.select(
        *hop1.columns,
        coalesce("n_friends", lit(0)).alias("n_their_friends"),
        coalesce("their_friends", lit("")).alias("their_friends"),
    )


def friends_of_friends(friendships: DataFrame, only: DataFrame) -> DataFrame:
    """Count two-hop paths from each user in ``only`` by destination, and flag direct friends."""
    hop1 = materialize(friends_of(friendships, only))
    hop2 = materialize(
        friends_of(friendships, hop1.select("friend_id").toDF("user_id"))
    )
    path_counts = (
        skew_join(hop2.toDF("friend_id", "reached_id"), hop1, "friend_id", "inner")
        .groupBy("user_id", "reached_id")
        .agg(count("*").alias("n_via"))
    )
    direct = hop1.toDF("user_id", "reached_id").withColumn("is_friend", lit(True))
    return path_counts.join(direct, ["user_id", "reached_id"], "left").fillna(
        {"is_friend": False}
    )
