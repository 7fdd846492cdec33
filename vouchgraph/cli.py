"""Verify payments, maintain the stored tables and publish reports."""

import argparse
import csv
import dataclasses
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vouchgraph import schemas
from vouchgraph.functions.times import timestamp_lit, to_micros
from vouchgraph.graph.hops import MAX_HOPS, verification_graph
from vouchgraph.graph.index import FriendGraph
from vouchgraph.jobs import live, load, maintenance, publishing, reports, scoring
from vouchgraph.jobs.pages import PageStore
from vouchgraph.models.fraud import FraudModel
from vouchgraph.operators import ingest
from vouchgraph.operators.connections import FRIENDS_SHOWN
from vouchgraph.operators.history import PAGE_LENGTH
from vouchgraph.plans.catalog import find_queries, parameters_of
from vouchgraph.session import build_session
from vouchgraph.sources.archive import DailyFiles, read_lines
from vouchgraph.sources.database import Database
from vouchgraph.sources.dataset import Dataset
from vouchgraph.sources.keys import KeySet
from vouchgraph.sources.store import Store, open_quarantine_table
from vouchgraph.sources.topics import Topic
from vouchgraph.streaming import alerts, dashboards, routing
from vouchgraph.streaming.runner import consume

MONITORS = {
    "burst-alerts": alerts.BurstAlerts,
    "sessions": alerts.SenderSessions,
    "forwarded-payments": alerts.ForwardedPayments,
    "event-time-counts": dashboards.EventTimeCounts,
    "first-deliveries": routing.FirstDeliveries,
}

PAGE_READERS = {
    "history": reports.read_history,
    "connections": reports.read_connections,
    "friend-lists": reports.read_friend_lists,
}

ARGUMENTS = {
    "pattern": {
        "help": "path pattern of JSON-lines archive files, such as 'archive/2016*'"
    },
    "archive": {"help": "folder that holds the archive's month folders"},
    "month": {"help": "month folder, such as 2017_01"},
    "store": {"help": "folder of the users, friendships and ledger tables"},
    "dataset": {"help": "folder that holds each table as <name>.parquet"},
    "source": {"help": "folder of deliveries, or kafka://host:port/topic[,topic]"},
    "output": {"help": "folder to write to"},
    "progress": {"help": "folder in which the stream saves its progress"},
    "counters": {
        "help": "output folder of the live path, or with --lists exported counter lists"
    },
    "lists": {"help": "Parquet export of counter lists"},
    "labels": {"help": "Parquet table of analysts' findings"},
    "cutoff": {"help": "UTC time before which the model may learn"},
    "name": {"help": "a name that the command 'queries' lists"},
    "report": {"choices": PAGE_READERS},
    "published": {"help": "folder that the report was published to"},
    "user_ids": {"type": int, "nargs": "+"},
    "--require-known-users": {
        "action": "store_true",
        "help": "leave a payment that introduces a user unverified, and make no friendship of it",
    },
    "--until-caught-up": {
        "action": "store_true",
        "help": "stop when the source has nothing new",
    },
    "--every": {"default": "1 second", "help": "time between micro-batches"},
    "--max-per-batch": {
        "type": int,
        "help": "most files or messages in one micro-batch",
    },
    "--max-hops": {
        "type": int,
        "default": MAX_HOPS,
        "help": "longest walk that verifies",
    },
    "--dashboards": {
        "action": "store_true",
        "help": "publish series and rankings with each batch",
    },
    "--monitor": {
        "action": "append",
        "default": [],
        "choices": MONITORS,
        "help": "also keep this",
    },
    "--fraud-model": {"help": "score unverified deliveries with the model saved here"},
    "--kafka": {
        "help": "route to the brokers at kafka://host:port instead of to folders"
    },
    "--history": {
        "help": "also keep every user's latest payments current in this folder"
    },
    "--pages": {
        "action": "store_true",
        "help": "also keep all pages ready for 'user-page'",
    },
    "--days": {
        "type": int,
        "nargs": 2,
        "default": (1, 31),
        "metavar": ("FIRST", "LAST"),
    },
    "--limit": {"type": int, "help": "most rows or friends per user; 0 for no limit"},
    "--users": {"type": int, "nargs": "+", "help": "refresh only these users' pages"},
    "--as-of": {"help": "UTC time at which the report ends; now by default"},
    "--lists": {"action": "store_true", "help": "read exported counter lists"},
    "--output": {
        "dest": "result_folder",
        "help": "new folder to write the result to as Parquet, instead of showing it",
    },
    "--set": {"action": "append", "default": [], "metavar": "PARAMETER=VALUE"},
}

_PATH_ARGS = ("source", "store", "output", "progress")
_TRIGGER_ARGS = ("--until-caught-up", "--every", "--max-per-batch")
_VERIFIER_ARGS = ("--max-hops", "--dashboards", "--monitor", "--fraud-model", "--kafka")

Command = Callable[[SparkSession, Namespace], DataFrame | None]
_commands: dict[str, tuple[Command, Sequence[str], dict]] = {}


def _register_command(
    name: str, *arguments: str, **defaults
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = handler, arguments, defaults
        return handler

    return register


@_register_command("import-tables", "dataset", "store")
def _import_tables(spark: SparkSession, args: Namespace) -> None:
    """Import existing users, friendships and payments into a new store."""
    dataset = Dataset(spark, args.dataset)
    Store(spark, args.store).import_tables(
        dataset.users, dataset.friendships, dataset.ledger
    )


@_register_command("load", "pattern", "store", "--require-known-users")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load archive files into a new or existing store and print a load summary."""
    summary = load.load_archive(
        Store(spark, args.store), args.pattern, args.require_known_users
    )
    print(json.dumps(dataclasses.asdict(summary)))


@_register_command("flatten", "pattern", "output")
def _flatten(spark: SparkSession, args: Namespace) -> None:
    """Flatten complete archive records into a typed payments table."""
    load.flatten_lines(read_lines(spark, args.pattern), args.output)


@_register_command("quarantine", "pattern", "output")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine invalid archive lines by rejection reason."""
    rejected_df = ingest.rejected(
        ingest.classify_lines(read_lines(spark, args.pattern))
    )
    load.quarantine(open_quarantine_table(spark, args.output), rejected_df)


@_register_command("verify", *_PATH_ARGS, *_TRIGGER_ARGS, *_VERIFIER_ARGS)
def _verify(spark: SparkSession, args: Namespace) -> None:
    """Verify, count and route streaming payments."""
    graph = _graph(spark, args)
    options = _build_verifier_options(spark, args)
    live.verify_and_route(
        _create_source_topic(spark, args), graph, args.output, args.progress, **options
    )


@_register_command(
    "store-verdicts", "source", "store", "progress", *_TRIGGER_ARGS, "--history"
)
def _store_verdicts(spark: SparkSession, args: Namespace) -> None:
    """Append payments from both verdict topics to the ledger."""
    live.store_verdicts(
        _create_source_topic(spark, args),
        Store(spark, args.store),
        args.progress,
        args.history,
    )


@_register_command("live", *_PATH_ARGS, *_TRIGGER_ARGS, *_VERIFIER_ARGS, "--pages")
def _live(spark: SparkSession, args: Namespace) -> None:
    """Run the full streaming pipeline: verify, count, route and store."""
    store = Store(spark, args.store)
    options = _build_verifier_options(spark, args) | {"pages": args.pages}
    live.run_live_path(
        _create_source_topic(spark, args), store, args.output, args.progress, **options
    )


@_register_command("verify-growing", *_PATH_ARGS, *_TRIGGER_ARGS)
def _verify_growing(spark: SparkSession, args: Namespace) -> None:
    """Verify streaming payments, immediately adding a graph edge for each new user pair."""
    sink = routing.GrowingGraph(Store(spark, args.store), args.output)
    consume(_create_source_topic(spark, args), [sink], args.progress)


@_register_command(
    "verify-files",
    "archive",
    "month",
    "store",
    "output",
    "progress",
    *_TRIGGER_ARGS,
    "--days",
)
def _verify_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Verify and route payments from a month's daily files as they arrive."""
    trigger_options = (args.max_per_batch, _get_trigger_interval(args))
    source = DailyFiles(spark, args.archive, args.month, *args.days, *trigger_options)
    return live.verify_daily_files(
        source, _graph(spark, args), args.output, args.progress
    )


@_register_command("watch-feed", "source", "output", "progress", *_TRIGGER_ARGS)
def _watch_feed(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of per-minute rejection and delay metrics for the feed."""
    dashboards.monitor_feed_health(
        spark, _create_source_topic(spark, args), args.output, args.progress
    )


@_register_command(
    "run-all", "pattern", *_PATH_ARGS, "--max-per-batch", until_caught_up=True
)
def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the archive, process the live feed's backlog, and show the fraud report."""
    lines_df = read_lines(spark, args.pattern)
    store = Store(spark, args.store)
    report_df = live.run_end_to_end(
        lines_df, _create_source_topic(spark, args), store, args.output, args.progress
    )
    return report_df.orderBy("side", "rank_no")


@_register_command(
    "history", "store", "output", "--limit", "--users", limit=PAGE_LENGTH
)
def _publish_history(spark: SparkSession, args: Namespace) -> None:
    """Publish users' latest payments."""
    store = Store(spark, args.store)
    user_ids_df = _create_user_ids_df(spark, args.users)
    ledger_df = store.ledger.read()
    users_df = store.users.read()
    reports.publish_history(
        ledger_df, users_df, args.output, args.limit or None, user_ids_df
    )


@_register_command(
    "connections", "store", "output", "--limit", "--users", limit=FRIENDS_SHOWN
)
def _publish_connections(spark: SparkSession, args: Namespace) -> None:
    """Publish users' friends and the names of their friends."""
    store = Store(spark, args.store)
    user_ids_df = _create_user_ids_df(spark, args.users)
    friendships_df = store.friendships.read()
    users_df = store.users.read()
    reports.publish_connections(
        friendships_df, users_df, args.output, args.limit or None, user_ids_df
    )


@_register_command("friend-lists", "store", "output")
def _publish_friend_lists(spark: SparkSession, args: Namespace) -> None:
    """Publish the full list of friend ids for each user."""
    reports.publish_friend_lists(
        Store(spark, args.store).friendships.read(), args.output
    )


@_register_command("page", "report", "published", "user_ids", "--output")
def _read_page(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a published report's rows for the given users."""
    user_keys = KeySet(_create_user_ids_df(spark, args.user_ids), "user_id")
    return PAGE_READERS[args.report](spark, args.published, user_keys)


@_register_command("user-page", "store", "output", "user_ids", "--as-of", "--output")
def _read_user_page(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the given users' current payments and friends from the output of 'live --pages'."""
    as_of = timestamp_lit(to_micros(args.as_of or datetime.now(timezone.utc)))
    requests_df = _create_user_ids_df(spark, args.user_ids).withColumn(
        "asked_at", as_of
    )
    pages_df = PageStore(Store(spark, args.store), args.output).answer(requests_df)
    return pages_df.orderBy("user_id", "section", "rank_no")


@_register_command("volume", "counters", "--as-of", "--lists", "--output")
def _report_volume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show total and verified payment counts per second for the last 21 seconds."""
    as_of = args.as_of or datetime.now(timezone.utc)
    if args.lists:
        volume_df = reports.volume_report_from_lists(
            _read_counter_entries(spark, args.counters), as_of
        )
    else:
        volume_df = reports.volume_report(spark, args.counters, as_of)
    return volume_df.orderBy("second_start")


@_register_command("fraud", "counters", "--as-of", "--lists", "--output")
def _report_fraud(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the top senders and receivers by unverified payment count in the last six minutes."""
    as_of = args.as_of or datetime.now(timezone.utc)
    if args.lists:
        rankings_df = reports.fraud_report_from_lists(
            _read_counter_entries(spark, args.counters), as_of
        )
    else:
        rankings_df = reports.fraud_report(spark, args.counters, as_of)
    return rankings_df.orderBy("side", "rank_no")


@_register_command("import-counters", "lists", "output")
def _import_counters(spark: SparkSession, args: Namespace) -> None:
    """Convert exported counter lists to count tables."""
    maintenance.compact_counter_lists(
        _read_counter_entries(spark, args.lists), args.output
    )


@_register_command("reverify", "store")
def _reverify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mark unverified payments as verified if their parties are now connected via other users."""
    return (
        maintenance.reverify_ledger(Store(spark, args.store)).groupBy("changed").count()
    )


@_register_command("refresh-graph", "store")
def _refresh_graph(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing users and friendships from the ledger."""
    maintenance.refresh_graph_from_ledger(Store(spark, args.store))


@_register_command("revoke-fraud", "store", "labels")
def _revoke_fraud(spark: SparkSession, args: Namespace) -> DataFrame:
    """Revoke friendships of users whose payments analysts labeled as fraud."""
    result_df = maintenance.revoke_fraud_friendships(
        Store(spark, args.store), _read_fraud_labels(spark, args)
    )
    return result_df.groupBy("revoked").count()


@_register_command("compact", "store", "output")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the streaming pipeline's tables. Stop the pipeline first."""
    for table in live.get_compactable_tables(Store(spark, args.store), args.output):
        table.compact()


@_register_command("publish-database", "store")
def _publish_database(spark: SparkSession, args: Namespace) -> None:
    """Copy new rows of the store to the database named by spark.vouchgraph.jdbc.url."""
    store = Store(spark, args.store)
    table_dfs = (
        table.read() for table in (store.users, store.friendships, store.ledger)
    )
    publishing.publish_tables(Database.from_settings(spark), *table_dfs)


@_register_command("store-verdicts-in-database", "source", "progress", *_TRIGGER_ARGS)
def _store_verdicts_in_database(spark: SparkSession, args: Namespace) -> None:
    """Insert payments from both verdict topics into the published database."""
    publishing.store_verdicts(
        _create_source_topic(spark, args), Database.from_settings(spark), args.progress
    )


@_register_command("look-up", "user_ids", "--output")
def _look_up_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up users in the published database."""
    return publishing.look_up_users(
        Database.from_settings(spark), _create_user_ids_df(spark, args.user_ids)
    )


@_register_command("score-fraud", "store", "labels", "cutoff", "output")
def _score_fraud(spark: SparkSession, args: Namespace) -> None:
    """Train and save a fraud model, score post-cutoff payments, and report evaluation metrics."""
    ledger_df = Store(spark, args.store).ledger.read()
    scoring.score_later_payments(
        ledger_df, _read_fraud_labels(spark, args), args.cutoff, args.output
    )


@_register_command("predict-links", "store", "cutoff", "output")
def _predict_links(spark: SparkSession, args: Namespace) -> None:
    """Predict which user pairs will transact for the first time and evaluate the predictions."""
    scoring.predict_links(
        Store(spark, args.store).ledger.read(), args.cutoff, args.output
    )


@_register_command("query", "name", "dataset", "--output", "--set")
def _run_query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query on a dataset."""
    query = find_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"there is no query {args.name!r}; the command 'queries' lists them"
        )
    defaults = parameters_of(query)
    overrides = _parse_key_values(args.set)
    if not overrides.keys() <= defaults.keys():
        raise SystemExit(
            f"the parameters of {args.name} are: {', '.join(defaults) or 'none'}"
        )
    parameters = {
        name: type(defaults[name])(raw_value) for name, raw_value in overrides.items()
    }
    return query(spark, args.dataset, **parameters)


def _parse_key_values(settings: list[str]) -> dict[str, str]:
    return dict(setting.partition("=")[::2] for setting in settings)


def _create_source_topic(spark: SparkSession, args: Namespace) -> Topic:
    return Topic(spark, args.source, args.max_per_batch, _get_trigger_interval(args))


def _get_trigger_interval(args: Namespace) -> str | None:
    return None if args.until_caught_up else args.every


def _graph(spark: SparkSession, args: Namespace) -> FriendGraph:
    return verification_graph(Store(spark, args.store).friendships.read())


def _build_verifier_options(spark: SparkSession, args: Namespace) -> dict:
    sinks = [MONITORS[name](spark, args.output) for name in dict.fromkeys(args.monitor)]
    if args.fraud_model:
        sinks.append(
            alerts.FraudScores(spark, args.output, FraudModel(args.fraud_model))
        )
    return {
        "more_sinks": sinks,
        "max_hops": args.max_hops,
        "dashboards": args.dashboards,
        "kafka": args.kafka,
    }


def _create_user_ids_df(
    spark: SparkSession, user_ids: list[int] | None
) -> DataFrame | None:
    return user_ids and spark.createDataFrame(pa.table({"user_id": user_ids}))


def _read_fraud_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.FRAUD_LABELS).parquet(args.labels)


def _read_counter_entries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.COUNTER_ENTRIES).parquet(path)


def _print_rows(df: DataFrame) -> None:
    """Print all rows as TSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    string_df = df.select([df[name].cast("string") for name in df.columns])
    writer.writerows(string_df.toLocalIterator())


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="vouchgraph", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments, defaults) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.set_defaults(run=handler, result_folder=None, **defaults)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in find_queries().items():
            defaults = [
                f"[{key}={value}]" for key, value in parameters_of(query).items()
            ]
            print(f"{name:28}", query.__doc__.splitlines()[0], *defaults)
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master, _parse_key_values(args.conf))
    result_df = args.run(spark, args)
    if args.result_folder:
        result_df.write.parquet(args.result_folder)
    elif result_df is not None:
        _print_rows(result_df)
