"""Compare the client jobs that normalize text with a pure Python reference implementation."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import plain_clients as plain
from tests.plain_clients import pick
from tests.support import assert_rows_equal, read_table
from weirlake.plans.clients import (
    changes,
    dead_letters,
    ingest,
    publish,
    records,
    snapshot,
    stages,
)
from weirlake.plans.live.clients import stream_signup_conversion
from weirlake.plans.live.totals import stream_client_reject_rate

LOG_POSITION_COLUMNS = ("source_topic", "partition_no", "log_offset")
INVALID_REASONS = ("invalid_email", "invalid_client_id", "invalid_name")


@pytest.fixture
def messages(data_dir):
    return plain.messages(data_dir)


@pytest.mark.parametrize(
    "job", [ingest.clients_processed_zone, records.exported_processed_rows]
)
def test_accepted_messages_are_normalized(spark, data_dir, messages, job):
    assert_rows_equal(job(spark, data_dir), plain.processed(messages))


@pytest.mark.parametrize(
    "job", [ingest.clients_dead_letter_zone, stages.rejected_messages]
)
def test_rejected_messages_preserve_original_values(spark, data_dir, messages, job):
    assert_rows_equal(job(spark, data_dir), plain.dead_letters(messages))


@pytest.mark.parametrize("job", [ingest.clients_ingest_run, stages.upserted_snapshot])
def test_snapshot_contains_latest_record_per_client(spark, data_dir, messages, job):
    expected = plain.latest(
        read_table(data_dir, "client_snapshot") + plain.processed(messages)
    )
    assert_rows_equal(job(spark, data_dir), expected)


def test_latest_accepted_records_use_log_only(spark, data_dir, messages):
    assert_rows_equal(
        stages.latest_accepted_records(spark, data_dir),
        plain.latest(plain.processed(messages)),
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (stages.normalized_names, lambda m: pick(m, "name", "clean_name")),
        (stages.normalized_emails, lambda m: pick(m, "email", "clean_email")),
        (
            stages.email_checks,
            lambda m: pick(m, "clean_email")
            | {"passes": plain.is_email(m["clean_email"])},
        ),
        (
            stages.name_checks,
            lambda m: pick(m, "clean_name") | {"passes": bool(m["clean_name"])},
        ),
        (stages.failure_reasons, lambda m: pick(m, "event_id", "invalid_reason")),
        (
            stages.unaccented_messages,
            lambda m: {
                name: plain.strip_accents(m[name]) for name in ("name", "email")
            },
        ),
    ],
)
def test_individual_stages_match_reference(spark, data_dir, messages, job, columns):
    assert_rows_equal(
        job(spark, data_dir),
        [
            pick(message, *LOG_POSITION_COLUMNS) | columns(message)
            for message in messages
        ],
    )


def test_files_are_written_only_for_topics_with_accepted_rows(
    spark, data_dir, messages
):
    counts = Counter(row["source_topic"] for row in plain.processed(messages))
    expected = [
        {
            "source_topic": topic,
            "row_count": counts[topic],
            "has_files": counts[topic] > 0,
        }
        for topic in records.TOPICS.values()
    ]
    assert_rows_equal(stages.writes_per_topic(spark, data_dir), expected)


def test_accents_are_stripped_from_selected_columns(spark, data_dir):
    text_columns = ("name", "email", "new_value", "reason")
    expected = [
        pick(row, "event_id", "client_id")
        | {name: plain.strip_accents(row[name]) for name in text_columns}
        for row in read_table(data_dir, "client_outbox")
    ]
    assert_rows_equal(stages.strip_accents_columns(spark, data_dir), expected)


def test_merge_with_wider_schema_fills_missing_columns_with_nulls(
    spark, data_dir, messages
):
    legacy_rows = read_table(data_dir, "client_snapshot_legacy")
    columns = [*legacy_rows[0], "source_topic", "year", "month", "day"]
    candidates = [
        pick(row, *columns) for row in legacy_rows + plain.processed(messages)
    ]
    merged_df = snapshot.snapshot_merge_padded_schema(spark, data_dir)
    assert merged_df.columns == columns
    assert_rows_equal(merged_df, plain.latest(candidates))
    assert_rows_equal(stages.merge_candidates(spark, data_dir), candidates)


def test_change_feed_excludes_unchanged_records(spark, data_dir, messages):
    before = {row["client_id"]: row for row in read_table(data_dir, "client_snapshot")}
    expected = []
    for new in plain.latest([*before.values(), *plain.processed(messages)]):
        old = before.get(new["client_id"], {})
        if pick(old, "name", "email") != pick(new, "name", "email"):
            change = pick(new, "client_id", "event_id") | {
                "change_type": "changed" if old else "inserted"
            }
            for name in ("name", "email"):
                change |= {f"old_{name}": old.get(name), f"new_{name}": new[name]}
            expected.append(change)
    assert_rows_equal(snapshot.snapshot_change_feed(spark, data_dir), expected)


def test_backfill_replay_overwrites_previous_replay(spark, data_dir, messages):
    groups = defaultdict(list)
    for message in messages:
        groups[message["source_topic"], message["invalid_reason"] or "accepted"].append(
            message
        )
    expected = []
    for (topic, outcome), group in groups.items():
        client_ids, times = (
            {message[name] for message in group} - {None}
            for name in ("client_id", "event_timestamp")
        )
        counts = {
            "source_topic": topic,
            "outcome": outcome,
            "row_count": len(group),
            "client_count": len(client_ids),
        }
        expected.append(
            counts
            | {
                "first_event": min(times, default=None),
                "last_event": max(times, default=None),
            }
        )
    assert_rows_equal(ingest.clients_backfill_replay(spark, data_dir), expected)


def test_validation_rule_outcomes(spark, data_dir, messages):
    counts = Counter()
    for message in messages:
        email_check = {True: "pass", False: "fail", None: "unknown"}[
            plain.is_email(message["clean_email"])
        ]
        outcome = message["invalid_reason"] or "accepted"
        checks = (
            email_check,
            message["client_id"] is not None,
            bool(message["clean_name"]),
        )
        counts[
            message["source_topic"],
            *checks,
            outcome,
            "invalid_email" if email_check == "unknown" else outcome,
        ] += 1
    columns = (
        "source_topic",
        "email_check",
        "id_ok",
        "name_ok",
        "outcome",
        "strict_outcome",
        "messages",
    )
    expected = [dict(zip(columns, (*key, count))) for key, count in counts.items()]
    assert_rows_equal(dead_letters.client_rule_outcomes(spark, data_dir), expected)


def test_redrive_accepts_numeric_string_ids(spark, data_dir):
    expected = []
    reject_counts = Counter(
        (row["source_topic"], row["value"])
        for row in read_table(data_dir, "client_rejects")
    )
    for (topic, value), copies in reject_counts.items():
        body = plain.parse_body(value)
        if (
            isinstance(raw_id := body.get("client_id"), str)
            and raw_id.isascii()
            and raw_id.isdigit()
        ):
            body["client_id"] = int(raw_id)
        message = plain.validate_message(body)
        expected.append(
            {
                "source_topic": topic,
                "value": value,
                "copies": copies,
                **pick(message, "event_id", "client_id"),
            }
            | {"name": message["clean_name"], "email": message["clean_email"]}
            | {"outcome": message["invalid_reason"] or "recovered"}
        )
    assert_rows_equal(dead_letters.dead_letter_redrive(spark, data_dir), expected)


def test_apply_changes_matches_sequential_replay(spark, data_dir, messages):
    clients = {
        row["client_id"]: pick(row, "client_id", "name", "email")
        | {"last_event_id": row["event_id"]}
        for row in read_table(data_dir, "client_snapshot")
    }
    topics = list(records.TOPICS.values())
    field_rules = {
        "name": (plain.clean_name, bool),
        "email": (plain.clean_email, plain.is_email),
    }

    def sort_key(message):
        rank = topics.index(message["topic"])
        return plain.nulls_first_key(
            message["event_timestamp"],
            rank,
            message["partition_no"],
            message["log_offset"],
        )

    for message in sorted(messages, key=sort_key):
        client_id = message["client_id"]
        action = message["topic"].split(".")[1]
        id_fields = {"client_id": client_id, "last_event_id": message["event_id"]}
        if action == "create" and not message["invalid_reason"]:
            clients[client_id] = {
                "name": message["clean_name"],
                "email": message["clean_email"],
                **id_fields,
            }
        elif (
            action == "update"
            and client_id in clients
            and message["changed_field"] in field_rules
        ):
            normalize, is_valid = field_rules[message["changed_field"]]
            if is_valid(value := normalize(message["new_value"])):
                clients[client_id] |= {message["changed_field"]: value, **id_fields}
        elif action == "delete":
            clients.pop(client_id, None)
    assert_rows_equal(changes.clients_apply_changes(spark, data_dir), clients.values())


def test_outbox_rows_are_upserted_into_snapshot(spark, data_dir):
    published = [
        plain.validate_message(
            row | {"timestamp": row["occurred_at"] and row["occurred_at"].timestamp()}
        )
        | {"source_topic": "clients.create.v1"}
        for row in read_table(data_dir, "client_outbox")
        if row["event_action"] == "create"
    ]
    expected = plain.latest(
        read_table(data_dir, "client_snapshot") + plain.processed(published)
    )
    assert_rows_equal(publish.clients_outbox_to_snapshot(spark, data_dir), expected)


def test_reject_rate_counts_each_message_in_six_sliding_windows(
    spark, data_dir, messages
):
    windows = defaultdict(list)
    for message in messages:
        hour = message["timestamp"].replace(minute=0, second=0, microsecond=0)
        for offset in range(6):
            windows[hour - timedelta(hours=offset), message["source_topic"]].append(
                message["invalid_reason"]
            )
    expected = [
        {"window_start": start, "source_topic": topic, "messages": len(reasons)}
        | {"reject_rate": 1 - reasons.count(None) / len(reasons)}
        | {reason: reasons.count(reason) for reason in INVALID_REASONS}
        for (start, topic), reasons in windows.items()
    ]
    assert_rows_equal(stream_client_reject_rate(spark, data_dir), expected)


def test_signup_conversion_counts_sales_within_72_hours(spark, data_dir, messages):
    known_ids = {row["client_id"] for row in read_table(data_dir, "client_snapshot")}
    signup_events = [
        m
        for m in messages
        if not m["invalid_reason"] and m["client_id"] not in known_ids
    ]
    signup_events.sort(key=lambda event: event["timestamp"], reverse=True)
    signups = {event["client_id"]: event["timestamp"] for event in signup_events}
    sales = [
        (record["timestamp"], plain.parse_body(record["value"]))
        for record in read_table(data_dir, "sale_log")
        if record["topic"] == "sales.create.v1"
    ]
    expected = []
    for client_id, signed_up_at in signups.items():
        early_sales = [
            (sale_time, body.get("sale_id"))
            for sale_time, body in sales
            if body.get("client_id") == client_id
            and signed_up_at <= sale_time <= signed_up_at + timedelta(hours=72)
        ]
        expected.append(
            {"client_id": client_id, "signed_up_at": signed_up_at}
            | {
                "first_sale_at": min(
                    (sale_time for sale_time, _ in early_sales), default=None
                )
            }
            | {"early_sales": len({sale_id for _, sale_id in early_sales} - {None})}
        )
    assert_rows_equal(stream_signup_conversion(spark, data_dir), expected)
