"""Multi-source shortest paths: find each user's nearest source, with no hop limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from vouchgraph.graph.index import FriendGraph, message_group_columns
from vouchgraph.sources.scratch import (
    materialize,
    get_observed_metric,
    release,
    count_rows,
)

_USER_COLUMNS = ["user_id", "degree"]


def find_nearest_source(
    graph: FriendGraph, sources: DataFrame, plain_steps: int = 12
) -> DataFrame:
    """Return each user's nearest ``source_id`` and ``hops`` to it, breaking ties by smallest id.

    Both are null if no source is reachable. The search expands from all sources at once, and only
    users updated in the previous iteration send messages. A search that runs past ``plain_steps``
    iterations is assumed to be traversing long chains, so each further iteration adds shortcut
    edges twice as long as the previous ones.
    """
    seeds = graph.users.join(sources.select("user_id"), "user_id", "left_semi")
    state = update_search_state(
        None,
        seeds.selectExpr(*_USER_COLUMNS, "0L AS hops", "user_id AS source_id"),
        _USER_COLUMNS,
    )
    longest_edges = graph.edges().filter(col("user_id") != col("friend.id"))
    length = 1
    shortcuts, n_steps = None, 0
    with graph.pinned() as pinned:
        while get_observed_metric(state, "n_new"):
            n_steps += 1
            if n_steps > plain_steps and length < count_rows(graph.users):
                longest_edges, length = (
                    materialize(_shortcut_degree_two_nodes(longest_edges)),
                    2 * length,
                )
                new_shortcuts = longest_edges.withColumn("length", lit(length))
                shortcuts = (
                    new_shortcuts
                    if shortcuts is None
                    else shortcuts.unionByName(new_shortcuts)
                )

            frontier = state.filter("is_new")
            messages = pinned.send(frontier).withColumn("length", lit(1))
            if shortcuts is not None:
                messages = messages.unionByName(frontier.join(shortcuts, "user_id"))
            hops = expr("hops + length AS hops")
            state = update_search_state(
                state,
                messages.select(*message_group_columns(), hops, "source_id"),
                _USER_COLUMNS,
            )

    distances = state.select("user_id", col("hops").cast("int"), "source_id")
    return graph.users.select("user_id").join(distances, "user_id", "left")


def update_search_state(
    previous_state: DataFrame | None, candidates: DataFrame, keys: list[str]
) -> DataFrame:
    """Merge ``candidates`` into the search state, keeping the minimum value for each key.

    Materializes the new state and releases ``previous_state``. ``is_new`` flags the rows that were
    added or improved, and the ``n_new`` metric counts them.
    """
    value_columns = [column for column in candidates.columns if column not in keys]
    combined = candidates.withColumn("is_new", lit(True))
    if previous_state is not None:
        combined = combined.unionByName(previous_state.withColumn("is_new", lit(False)))
    min_per_key = combined.groupBy(keys).agg(
        F.min(struct(*value_columns, "is_new")).alias("best")
    )
    state = materialize(min_per_key.select(*keys, "best.*"), n_new=count_if("is_new"))
    if previous_state is not None:
        release(previous_state)
    return state


def _shortcut_degree_two_nodes(edges: DataFrame) -> DataFrame:
    """Connect the two neighbours of each degree-two node. The row count never increases."""
    neighbours = edges.groupBy("user_id").agg(
        count("*").alias("n"),
        F.min("friend").alias("one"),
        F.max("friend").alias("other"),
    )
    symmetric_edges = [
        struct(col(f"{src}.id").alias("user_id"), col(dst).alias("friend"))
        for src, dst in (("one", "other"), ("other", "one"))
    ]
    return (
        neighbours.filter(col("n") == 2)
        .select(inline(array(*symmetric_edges)))
        .distinct()
    )
