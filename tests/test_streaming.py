"""Streaming jobs give the same results regardless of batch boundaries, failures or event order."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    START_TIME,
    assert_same_rows,
    timestamp_at,
    connect_duckdb,
    create_df,
    make_payload,
    collect_rows,
)
from vouchgraph import schemas
from vouchgraph.graph.hops import verification_graph
from vouchgraph.jobs import live
from vouchgraph.jobs.pages import PageStore
from vouchgraph.models.training import area_under_roc
from vouchgraph.plans import streams, streams_sql
from vouchgraph.sources.archive import DailyFiles
from vouchgraph.sources.dataset import Dataset
from vouchgraph.sources.store import Store
from vouchgraph.sources.topics import (
    Replay,
    Topic,
    from_kafka_records,
    build_kafka_read_options,
    build_kafka_write_options,
    to_kafka_records,
)
from vouchgraph.streaming import dashboards
from vouchgraph.streaming.runner import Sink, verify_stream


class CrashOnEveryBatch(Sink):
    """Sink that fails the first attempt of each batch, after the other sinks have written it."""

    def __init__(self):
        self.seen = set()

    def write(self, batch):
        if batch.label not in self.seen:
            self.seen.add(batch.label)
            raise RuntimeError("crashed on purpose")


def run_with_restarts(job) -> int:
    """Restart ``job(crash_sink)`` until it completes and return the number of crashes."""
    crash_sink = CrashOnEveryBatch()
    while True:
        try:
            job(crash_sink)
            return len(crash_sink.seen)
        except StreamingQueryException as error:
            assert "crashed on purpose" in str(error)


def assert_matches_sql(df, data: Dataset, sql: str) -> None:
    assert_same_rows(
        df.toArrow(), connect_duckdb(data.folder).sql(sql).to_arrow_table()
    )


@pytest.fixture
def data(spark, awkward_dataset):
    return Dataset(spark, awkward_dataset)


@pytest.fixture(scope="module")
def graph(spark, awkward_dataset):
    return verification_graph(Dataset(spark, awkward_dataset).friendships)


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("topic", "output", "progress")]


@pytest.fixture
def store(spark, data, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    return store.import_tables(data.users, data.friendships, data.ledger)


def test_page_store_is_idempotent_across_restarts(data, graph, store, folders):
    topic_dir, output_dir, checkpoint_dir = folders
    page_store = PageStore(store, output_dir).fill()
    source = Replay(data.feed, topic_dir, 2)
    assert (
        run_with_restarts(
            lambda crash_sink: verify_stream(
                source, graph, [page_store, crash_sink], checkpoint_dir
            )
        )
        == 2
    )
    assert_matches_sql(
        page_store.answer(data.watchlist), data, streams_sql.STREAM_USER_PAGES
    )
    assert set(
        collect_rows(page_store.payments.read(), "user_id", "payment_id").values()
    ) == {1}


def test_only_new_daily_files_are_read_after_a_restart(spark, tmp_path, folders):
    _, output_dir, checkpoint_dir = folders
    month_dir = tmp_path / "archive" / "2017_01"
    month_dir.mkdir(parents=True)
    graph = verification_graph(create_df(spark, [(1, 2)], schemas.FRIENDSHIPS))
    source = DailyFiles(spark, str(month_dir.parent), "2017_01", 1, 27)
    for days in ([1, 28], [3]):
        for day in days:
            lines = [
                make_payload(1, 1, 2),
                make_payload(1, 1, 2),
                make_payload(2, 1, 3),
                "",
            ]
            (month_dir / f"payments_2017_01_{day:02d}.json").write_text(
                "\n".join(lines) + "\n"
            )
        counts_df = live.verify_daily_files(source, graph, output_dir, checkpoint_dir)
    expected = {(f"2017_01/payments_2017_01_0{day}.json", 3, 2, 1): 1 for day in (1, 3)}
    assert collect_rows(counts_df) == expected


def test_feed_health_counts_late_deliveries(spark, folders):
    topic_dir, output_dir, checkpoint_dir = folders
    for arrival_seconds in ([0, 7_200], [1]):
        deliveries = [
            (second, timestamp_at(second), make_payload()) for second in arrival_seconds
        ]
        create_df(spark, deliveries, schemas.DELIVERIES).write.mode("append").parquet(
            topic_dir
        )
        source = Topic(spark, topic_dir)
        health_table = dashboards.monitor_feed_health(
            spark, source, output_dir, checkpoint_dir
        )
    minute_counts = collect_rows(health_table.read(), "minute_start", "n_complete")
    assert sorted(minute_counts) == [(START_TIME, 2), (timestamp_at(7_200), 1)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_kafka_records_keep_their_payload_and_get_distinct_ids(spark):
    payload = make_payload(message="\U0001f355").replace("\\ud83c\\udf55", "\U0001f355")
    kafka_df = create_df(
        spark,
        [
            (payload.encode(), "True", *partition_offset, START_TIME)
            for partition_offset in [(0, 0), (0, 1), (1, 0), (1, 1)]
        ],
        "value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    deliveries_df = from_kafka_records(kafka_df)
    assert len(collect_rows(deliveries_df, "delivery_id")) == 4
    assert collect_rows(to_kafka_records(deliveries_df)) == {("True", payload): 4}


def test_builds_kafka_options_from_url():
    assert build_kafka_write_options("kafka://a:1,b:2/") == {
        "kafka.bootstrap.servers": "a:1,b:2"
    }
    assert build_kafka_read_options("kafka://a:1/True,False", max_per_batch=50) == {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "True,False",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50",
    }
    for invalid_url in ("kafka://a:1", "kafka:///payments", "folder/payments"):
        with pytest.raises(ValueError):
            build_kafka_read_options(invalid_url)


def test_recovery_drill_injects_failure_when_all_deliveries_arrive_at_once(
    spark, store, folders, tmp_path
):
    topic_dir, output_dir, checkpoint_dir = folders
    deliveries = [(i, START_TIME, make_payload(10**9 + i)) for i in range(9)]
    feed_df = create_df(spark, deliveries, schemas.DELIVERIES)
    counts_df = live.run_recovery_drill(
        Replay(feed_df, topic_dir, n_batches=3), store, output_dir, checkpoint_dir
    )
    assert collect_rows(counts_df, "n_counted", "n_stored") == {(9, 9): 1}
    with pytest.raises(RuntimeError, match="nothing has failed"):
        live.run_recovery_drill(
            Topic(spark, topic_dir), store, output_dir, f"{tmp_path}/other"
        )


def test_streaming_fraud_scores_exceed_auc_threshold(spark, datasets):
    dataset_dir = datasets / "sf0.01"
    labels_df = spark.read.parquet(f"{dataset_dir}/feed_labels.parquet").dropna()
    scored_df = streams.stream_fraud_scores(spark, str(dataset_dir)).join(
        labels_df, "delivery_id"
    )
    assert area_under_roc(scored_df, "is_fraud", "score").first().auc > 0.75
