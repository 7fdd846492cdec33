"""Generate a small edge-case dataset. All data, including the corrupted lines, is synthetic.

The data is skewed: one account appears in a third of all payments. Timestamps use coarse intervals
so that ties and gaps of exactly one window are common. The dataset also includes self-payments,
nulls, duplicates and maximum-value IDs.
"""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import (
    TABLE_SCHEMAS,
    create_arrow_table,
    make_person,
    make_record,
    without_key,
)

HOT, SECOND_HUB, LARGEST_ID = 7, 11, 2**63 - 1
USER_IDS = [*range(90), 5_000_000_001, LARGEST_ID]
NAMES = ["ann", "Ann", " ann", "o'b, c", "é", "\U0001f355", "￮", "", None]
MESSAGES = ["rent", "", None, "café \U0001f355", "a\nb", "é" * 10 + "a" * 300]
EDGE_CASE_IDS = [3, "003", 3.0, " 3", "3\n", 2**63, None]
FRAUD_LABEL_VALUES = [True, False, False, None]


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), ddl),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    ledger = _generate_ledger(rng)
    requested_at = _utc(2017, 2, 1)
    return {
        "payment_ledger": ledger,
        "friendships": _generate_friendships(rng),
        "app_users": [
            (user, rng.choice(NAMES)) for user in USER_IDS if rng.random() < 0.8
        ],
        "payment_archive": _generate_archive(rng),
        "payment_feed": _generate_feed(rng, 400),
        "verdict_feed": [
            (
                delivery_id,
                arrived_at,
                rng.choice(["True", "False", "False", "true"]),
                line,
            )
            for delivery_id, arrived_at, line in _generate_feed(rng, 120)
        ],
        "counter_entries": _generate_counter_entries(rng),
        "fraud_labels": [
            (
                payment_id,
                rng.choice(FRAUD_LABEL_VALUES),
                _utc(2015, rng.randint(6, 12), 1),
            )
            for payment_id in rng.sample(range(len(ledger) + 9), 40)
        ],
        "watchlist": [
            (user, requested_at) for user in (HOT, HOT, 0, 3, 40, 88, 999, LARGEST_ID)
        ],
    }


def _utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def _random_user_pair(rng: Random) -> tuple[int, int]:
    user_pool = rng.choice([USER_IDS, USER_IDS, range(4, 10), range(80, 86)])
    user_a = rng.choice(user_pool)
    user_b = rng.choice(user_pool)
    return rng.choices(
        [(user_a, HOT), (HOT, user_a), (user_a, user_a), (user_a, user_b)],
        [5, 2, 1, 12],
    )[0]


def _generate_friendships(rng: Random) -> list[tuple]:
    edges = [(HOT, user) for user in rng.sample(range(50), 24)]
    edges += [(user, SECOND_HUB) for user in rng.sample(range(50), 14)]
    edges += [(user, user + rng.randint(0, 4)) for user in rng.choices(range(55), k=70)]
    edges += [(user, user + 1) for user in range(60, 72)]
    edges += [
        (user, friend) for user in (73, 74, LARGEST_ID) for friend in range(75, 80)
    ]
    edges += [(81, 81), (0, 0), (HOT, HOT)]
    return edges + [(dst, src) for src, dst in edges if rng.random() < 0.7] + edges[::9]


def _generate_ledger(rng: Random) -> list[tuple]:
    days = [_utc(2015, 1, 30), _utc(2015, 5, 1), _utc(2015, 9, 29), _utc(2015, 11, 29)]
    rows = []
    for payment_id in rng.sample(range(700), 700):
        sender, receiver = _random_user_pair(rng)
        ts = rng.choice(days) + timedelta(
            days=rng.randint(0, 2),
            hours=rng.choice([0, 0, 0, 1, 23]),
            minutes=rng.choice([0, 0, 3, 6]),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        names = rng.choices(NAMES, [9, 1, 1, 1, 1, 1, 1, 1, 1], k=2)
        created_at = None if rng.random() < 0.05 else ts
        message = rng.choice(MESSAGES)
        verified = rng.random() < 0.3
        rows.append(
            (
                payment_id,
                sender,
                names[0],
                receiver,
                names[1],
                created_at,
                message,
                5,
                verified,
            )
        )
    return rows


def _generate_json_line(rng: Random, created_at: datetime) -> str:
    sender, receiver = (
        make_person(user, username=rng.choice(NAMES)) for user in _random_user_pair(rng)
    )
    record = make_record(
        rng.randint(650, 900),
        made=created_at,
        actor=sender,
        transactions=[{"target": receiver}],
        message=rng.choice(MESSAGES),
        type=rng.choice(["payment", "charge", "Charge", None]),
    )
    text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.7:
        return text
    targets = [
        receiver,
        "x",
        make_person(3, is_business=True),
        {"id": 4},
        make_person("-1"),
        make_person(5),
    ]
    mutated_records = [
        without_key(record, rng.choice(list(record))),
        record | {"actor": without_key(sender, rng.choice(list(sender)))},
        record
        | {"actor": sender | {"is_business": rng.choice([True, "true", None, 1])}},
        record | {"actor": sender | {"id": rng.choice(EDGE_CASE_IDS)}},
        record | {"transactions": rng.choice([[], None, {}, ["x"], [{"target": "x"}]])},
        record | {"transactions": [*({"target": target} for target in targets), None]},
        record | {"payment_id": rng.choice(["0777", -5, "", True, [1], None])},
        record
        | {"created_time": rng.choice(["2016-02-30T00:00:00Z", "2016-03-01", 5, None])},
        record | {"Message": {"nested": [1.5]}, "a.b c": False},
    ]
    corrupted_lines = [
        "",
        "null",
        "[]",
        "timed out",
        text[:-9],
        text + text,
        f"{text} x",
        f"  {text} ",
    ]
    return (
        json.dumps(rng.choice(mutated_records))
        if rng.random() < 0.8
        else rng.choice(corrupted_lines)
    )


def _generate_archive(rng: Random) -> list[tuple]:
    days = [_utc(2015, 12, 31), _utc(2016, 1, 1), _utc(2016, 2, 29), _utc(2016, 12, 31)]
    days += [_utc(2017, 1, 1), _utc(2017, 1, 27), _utc(2017, 1, 28)]
    lines = [
        (
            f"{day:%Y_%m/payments_%Y_%m_%d}.json",
            _generate_json_line(rng, rng.choice(days)),
        )
        for day in rng.choices(days, k=400)
    ]
    return lines + lines[::7]


def _generate_feed(rng: Random, n_deliveries: int) -> list[tuple]:
    rows = []
    for delivery_id in rng.sample(range(n_deliveries), n_deliveries):
        arrived_at = _utc(2017, 2, 1, 23, 52) + timedelta(
            seconds=20 * rng.randint(0, 45), microseconds=rng.choice([0, 0, 0, 1])
        )
        created_at = arrived_at - timedelta(seconds=rng.choice([-5, 2, 60, 61, 10**8]))
        rows.append(
            (
                delivery_id,
                arrived_at,
                None if rng.random() < 0.02 else _generate_json_line(rng, created_at),
            )
        )
    return [*rows, (n_deliveries, _utc(2017, 2, 2, 0, 9), "last, and not routable")]


def _generate_counter_entries(rng: Random) -> list[tuple]:
    keys = [f"2017-02-01 23:30:{second:02d}" for second in (9, 10, 20, 30, 31, 61)]
    keys += [f"2017-02-01 23:{minute}" for minute in (24, 25, 25, 28, 30, 30, 31)]
    keys += [
        "2017-02-01T23:28",
        "2017-02-01 23:28 ",
        "2017-02-30 23:28",
        "2017-02-02 00:00",
        "x",
    ]
    entries = ["True", "True", "False", "true", "", "None", "007", "-7", str(2**63)]
    entries += [str(user) for user in range(30)]
    return [
        (rng.randint(0, 3), rng.choice(keys), rng.choice(entries)) for _ in range(2_000)
    ]
