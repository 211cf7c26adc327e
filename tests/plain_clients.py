"""Row-by-row Python reference implementation of the client rules, for normalization that DuckDB does not support."""

import json
import re
import unicodedata
from datetime import UTC, datetime

from tests.support import read_table

RUN_TIME = datetime(2024, 2, 1, tzinfo=UTC)


def strip_accents(text):
    return text and "".join(
        c for c in unicodedata.normalize("NFKD", text) if unicodedata.combining(c) == 0
    )


def clean_email(text):
    return text and strip_accents(text.strip(" ")).lower()


def clean_name(text):
    return text and re.sub(
        "(?<![^ ])[^ ß]", lambda match: match[0].upper(), clean_email(text)
    )


def is_email(text):
    return (
        None
        if text is None
        else bool(
            re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+(\r\n|\r|\n)?", text, re.ASCII)
        )
    )


def as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def parse_body(value):
    try:
        body = json.loads(value or "")
    except ValueError:
        return {}
    return body if isinstance(body, dict) else {}


def validate_message(body):
    client_id = body.get("client_id")
    epoch_seconds = body.get("timestamp")
    message = {
        name: as_text(body.get(name))
        for name in ("event_id", "name", "email", "changed_field", "new_value")
    }
    message["client_id"] = (
        client_id if type(client_id) is int and -(2**31) <= client_id < 2**31 else None
    )
    message["event_timestamp"] = (
        float(epoch_seconds) if type(epoch_seconds) in (int, float) else None
    )
    message["clean_name"], message["clean_email"] = clean_name(
        message["name"]
    ), clean_email(message["email"])
    failures = {
        "invalid_email": is_email(message["clean_email"]) is False,
        "invalid_client_id": message["client_id"] is None,
        "invalid_name": not message["clean_name"],
    }
    return message | {
        "invalid_reason": next(
            (reason for reason, failed in failures.items() if failed), None
        )
    }


def messages(data_dir):
    return [
        {
            **record,
            **validate_message(parse_body(record["value"])),
            "source_topic": record["topic"],
        }
        for record in read_table(data_dir, "client_log")
        if record["topic"]
        in ("clients.create.v1", "clients.update.v1", "clients.delete.v1")
    ]


def pick(record, *columns):
    return {name: record.get(name) for name in columns}


def _processing_time_fields(run_time):
    return {
        "processed_at": run_time,
        "year": f"{run_time:%Y}",
        "month": f"{run_time:%m}",
        "day": f"{run_time:%d}",
    }


def processed(validated_messages, run_time=RUN_TIME):
    return [
        pick(message, "event_id", "client_id", "event_timestamp", "source_topic")
        | {
            "name": message["clean_name"],
            "email": message["clean_email"],
            **_processing_time_fields(run_time),
        }
        for message in validated_messages
        if not message["invalid_reason"]
    ]


def dead_letters(validated_messages, run_time=RUN_TIME):
    return [
        pick(
            message,
            "event_id",
            "client_id",
            "name",
            "email",
            "invalid_reason",
            "source_topic",
        )
        | {
            "value": None if message["value"] is None else message["value"].decode(),
            **_processing_time_fields(run_time),
        }
        for message in validated_messages
        if message["invalid_reason"]
    ]


def nulls_first_key(*values):
    return [(value is not None, value) for value in values]


def latest(records):
    sort_columns = (
        "processed_at",
        "event_timestamp",
        "event_id",
        "name",
        "email",
        "source_topic",
    )
    sorted_records = sorted(
        records,
        key=lambda record: nulls_first_key(*pick(record, *sort_columns).values()),
    )
    return list({record["client_id"]: record for record in sorted_records}.values())
