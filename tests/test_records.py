"""Tests for parsing raw lines. All records, including the malformed ones, are synthetic."""

import json
import re
from random import Random

import pytest

from tests.support import (
    START_TIME,
    create_df,
    make_payload,
    make_person,
    make_record,
    collect_rows,
    without_key,
)
from vouchgraph.functions.payments import clean_message, placeholder_amount
from vouchgraph.operators import ingest


def make_payload_with_actor(**overrides) -> str:
    return make_payload(actor=make_person(1, **overrides))


# Case name -> (raw line, ledger rejection reason, verifier rejection reason).
CASES = {
    "plain": (make_payload(), None, None),
    "padded": (f"\t {make_payload()}  ", None, None),
    "business": (make_payload_with_actor(is_business=True), "business", "business"),
    "flag as text": (make_payload_with_actor(is_business="true"), None, None),
    "null flag": (make_payload_with_actor(is_business=None), None, None),
    "null picture": (make_payload_with_actor(picture=None), None, None),
    "null message": (make_payload(message=None), None, None),
    "no flag": (
        make_payload(actor=without_key(make_person(1), "is_business")),
        "missing_field",
        "missing_field",
    ),
    "no picture": (
        make_payload(actor=without_key(make_person(1), "picture")),
        "missing_field",
        None,
    ),
    "no message": (
        json.dumps(without_key(make_record(), "message")),
        "missing_field",
        None,
    ),
    "no target": (make_payload(transactions=[]), "missing_field", "missing_field"),
    "text as target": (
        make_payload(transactions=[{"target": "x"}]),
        "missing_field",
        "missing_field",
    ),
    "actor as JSON text": (
        make_payload(actor=json.dumps(make_person(1))),
        "missing_field",
        "missing_field",
    ),
    "id as number": (make_payload_with_actor(id=1), None, None),
    "id with many zeros": (make_payload_with_actor(id="0" * 30 + "1"), None, None),
    "largest id": (make_payload_with_actor(id=2**63 - 1), None, None),
    "overlong id": (make_payload_with_actor(id=str(2**63)), "bad_id", "bad_id"),
    "id with a fraction": (make_payload_with_actor(id=1.0), "bad_id", "bad_id"),
    "signed id": (make_payload_with_actor(id="+1"), "bad_id", "bad_id"),
    "id with a line break": (make_payload_with_actor(id="1\n"), "bad_id", "bad_id"),
    "id in other digits": (make_payload_with_actor(id="١"), "bad_id", "bad_id"),
    "null id": (make_payload_with_actor(id=None), "bad_id", "bad_id"),
    "bad payment id": (make_payload(payment_id="x"), "bad_id", None),
    "impossible day": (
        make_payload(created_time="2015-02-29T00:00:00Z"),
        "bad_timestamp",
        None,
    ),
    "hour 24": (
        make_payload(created_time="2016-01-01T24:00:00Z"),
        "bad_timestamp",
        None,
    ),
    "time with an offset": (
        make_payload(created_time="2016-01-01T00:00:00+00"),
        "bad_timestamp",
        None,
    ),
    "text as second target": (
        make_payload(transactions=[{"target": make_person(2)}, "x"]),
        None,
        None,
    ),
    "single quotes": (make_payload().replace('"', "'"), "bad_json", "bad_json"),
    "not a number": (make_payload(likes=float("nan")), "bad_json", "bad_json"),
    "bad escape elsewhere": (
        make_payload(via="?").replace("?", r"\x"),
        "bad_json",
        "bad_json",
    ),
    "cut": (make_payload()[:-1], "bad_json", "bad_json"),
    "run together": (make_payload() * 2, "bad_json", "bad_json"),
    "two records": (f"{make_payload()},{make_payload()}", "bad_json", "bad_json"),
    "stray bracket": (f"{make_payload()}]", "bad_json", "bad_json"),
    "reopened list": (make_payload() + '],"x":[', "bad_json", "bad_json"),
    "second list": (make_payload() + '], "more": [1', "bad_json", "bad_json"),
    "closed early": (
        make_payload() + '],"end_of_line":true} junk',
        "bad_json",
        "bad_json",
    ),
    "guessed mark": (
        make_payload() + ',{"mark":"guess"}]} junk',
        "bad_json",
        "bad_json",
    ),
    "restarted": ('1],"line":[{},' + make_payload(), "bad_json", "bad_json"),
    "own mark": (make_payload(mark=[1]), None, None),
    "list": (f"[{make_payload()}]", "bad_json", "bad_json"),
    "empty": ("", "bad_json", "bad_json"),
    "null": (None, "bad_json", "bad_json"),
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, line) for name, (line, _, _) in CASES.items()]
    return create_df(spark, rows, "name string, payload string")


@pytest.fixture(scope="module")
def classified(lines):
    return {
        row["name"]: row for row in ingest.classify_lines(lines).toArrow().to_pylist()
    }


@pytest.mark.parametrize("name", CASES)
def test_rejection_reasons(classified, name):
    assert (classified[name]["reason"], classified[name]["routing_reason"]) == CASES[
        name
    ][1:]


def test_parses_all_fields_of_valid_record(classified):
    fields = [classified["plain"][name] for name in ingest.PAYMENT_COLUMNS]
    assert fields == [1, 1, "u1", 2, "u2", START_TIME, "lunch"]


def test_parse_parties_accepts_exactly_the_routable_lines(lines):
    accepted = {name for (name,) in collect_rows(ingest.parse_parties(lines), "name")}
    assert accepted == {
        name for name, (_, _, reason) in CASES.items() if reason is None
    }


def parties_by_plain_python(line: str) -> tuple[int, int] | None:
    try:
        record = json.loads(line)
        parties = [record["actor"], record["transactions"][0]["target"]]
        raw_ids = [
            str(party["id"]) for party in parties if party["is_business"] is not True
        ]
    except (ValueError, LookupError, TypeError):
        return None
    valid_ids = [int(raw_id) for raw_id in raw_ids if re.fullmatch("[0-9]+", raw_id)]
    return tuple(valid_ids) if len(valid_ids) == 2 else None


def test_parse_parties_matches_python_reference_on_fuzzed_lines(spark):
    rng = Random(0)
    valid_line = make_payload(
        likes={"count": 1.5, "data": [make_person(3), None]}, message="é \U0001f355"
    )
    lines = []
    for _ in range(6_000):
        start = rng.randrange(len(valid_line) + 1)
        insertion = rng.choice(
            ['"', "\\", "\0", "\ufeff", "null", "", *"{}[],:. \t0e-'/"]
        )
        lines.append(
            valid_line[:start]
            + insertion
            + valid_line[start + rng.choice([0, 1, 1, 5, 60]) :]
        )
    tokens = [*"{}[],: 1", "],", '"x":', '"line":', '"mark":', "null"]
    for _ in range(3_000):
        prefix, suffix = (
            "".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "ab"
        )
        lines += [valid_line + suffix, prefix + valid_line + suffix]
    parsed = ingest.parse_parties(
        create_df(spark, enumerate(lines), "n bigint, payload string")
    )
    expected = enumerate(map(parties_by_plain_python, lines))
    assert set(collect_rows(parsed)) == {
        (n, *parties) for n, parties in expected if parties
    }


def test_pathological_records_do_not_fail_job(spark):
    duplicate_key = make_payload(message={"a": 1, "b": 2}).replace('"b"', '"a"')
    deeply_nested = make_payload(message="?").replace('"?"', "[" * 5_000 + "]" * 5_000)
    huge_number = make_payload(payment_id="?").replace('"?"', "9" * 5_000)
    lines = create_df(
        spark, zip([duplicate_key, deeply_nested, huge_number]), "payload string"
    )
    assert len(ingest.classify_lines(lines).collect()) == 3


def test_clean_message_strips_non_ascii_before_truncating(spark):
    messages = ["café \U0001f355x", "é" * 10 + "a" * 300, None]
    cleaned = create_df(spark, zip(messages), "value string").select(
        clean_message("value")
    )
    assert set(collect_rows(cleaned)) == {("caf x",), ("a" * 250,), (None,)}


def test_placeholder_amounts_cover_full_range(spark):
    amounts = collect_rows(spark.range(-2000, 2000).select(placeholder_amount("id")))
    assert set(amounts) == {(amount,) for amount in range(5, 76)}
