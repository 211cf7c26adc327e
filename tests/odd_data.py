"""Generate a small synthetic edge-case dataset with intentionally corrupted messages.

Values are sampled from short lists so that nulls, ties, duplicate rows, reused IDs and boundary cases occur together.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import write_table
from weirlake.plans.clients.records import (
    DEAD_LETTER_FIELDS,
    PROCESSED_FIELDS,
    RAW_FIELDS,
)
from weirlake.plans.sales.events import EVENT_FIELDS
from weirlake.sources.logs import ENVELOPE_FIELDS

ABSENT = object()

NAMES = [
    "  joão DA silva ",
    "ANA",
    "ana",
    "josé-maría d'ávila",
    "Søren ﬁlho",
    "\tbo",
    "ｂｅｎ",
    "लीलू",
    "한 글",
    " x",
]
EMAILS = [
    " JOÃO@Example.COM ",
    "a@b.example",
    "A@b.example",
    "c@d.example\n",
    "e@f.example",
]
EMAILS += ["x@y@z.example", "a b@c.d"]
CLEAN_EMAILS = [
    None,
    "",
    "none@x.invalid",
    "no-at-sign",
    "a@b@c.example",
    *(f"u{n}@x.example" for n in range(40)),
]
PRICES = [None, 0.0, -5.25, 1.005, 10.0, 10.0, 99.99, 120.5, 2500.0]
REASONS = [None, "", "  ", "Refused", " refused ", "não", "x" * 3000]
MALFORMED_PAYLOADS = [
    b"",
    b"{bad",
    b'{"event_id": "cut',
    b'{"event_id": "e", "sale_id": 1',
    b'[{"sale_id": 1}]',
    b"7",
    b"null",
]
MALFORMED_PAYLOADS += [
    b'"text"',
    b'{"client_id": 1, "name": "A"} tail',
    b'{"client_id": 1}{"name": "B"}',
    b"{'client_id': 1}",
]
GAPS = [
    timedelta(0),
    timedelta(0),
    timedelta(milliseconds=1),
    timedelta(minutes=30),
    timedelta(hours=1),
]
GAPS += [
    timedelta(hours=1, minutes=30, milliseconds=1),
    timedelta(hours=24),
    timedelta(hours=72),
    timedelta(hours=168),
]

HISTORY_DAYS = [
    datetime(2023, *parts)
    for parts in [(10, 31, 23, 30), (11, 5, 1), (11, 15), (12, 31)]
]
LOG_DAYS = [
    datetime(2024, 1, day, hour, tzinfo=UTC)
    for day, hour in [(1, 0), (15, 23), (30, 23)]
]


class _EdgeCaseGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.2 else default

    def key(self, cardinality):
        return 1 if self.random() < 1 / 3 else self.randrange(cardinality)

    def event_id(self):
        return self.mostly(f"e{self.randrange(300)}", None, "", "é")

    def moment(self, base_times):
        return self.choice(base_times) + self.choice(GAPS) + self.choice(GAPS)

    def seconds(self):
        return self.moment(LOG_DAYS).timestamp() - self.pick(0, 0, 0.0004, 3600)

    def with_copies(self, records):
        return records + self.choices(records, k=len(records) // 5)

    def encode(self, fields):
        present_fields = [
            (name, value) for name, value in fields.items() if value is not ABSENT
        ]
        self.shuffle(present_fields)
        return json.dumps(
            dict(present_fields), ensure_ascii=self.pick(True, False)
        ).encode()

    def client_message(self, action):
        fields = {
            "event_id": self.mostly(self.event_id(), ABSENT, 12),
            "client_id": self.mostly(
                self.key(60),
                ABSENT,
                None,
                "12",
                "007",
                "-3",
                12.0,
                -4,
                2**31,
                -(2**31),
                [1],
            ),
            "timestamp": self.mostly(
                self.seconds(), ABSENT, None, "noon", "NaN", 1704067200
            ),
            "extra": self.mostly(
                ABSENT, {"name": "nested"}, [1, {"client_id": 5}], True, 10**30, 'a:"'
            ),
        }
        if action == "create" or self.random() < 0.1:
            fields["name"] = self.mostly(
                self.choice(NAMES), ABSENT, None, "", "  ", "́", 5, True
            )
            fields["email"] = self.mostly(self.choice(EMAILS), ABSENT, None, "")
        if action == "update":
            fields["changed_field"] = self.mostly(
                self.pick("name", "email"), None, "NAME", "phone"
            )
            fields["new_value"] = self.mostly(
                self.choice(NAMES + EMAILS), None, "", " "
            )
        return (
            self.choice([None, b"{}", *MALFORMED_PAYLOADS])
            if self.random() < 0.08
            else self.encode(fields)
        )

    def sale_message(self, action, well_formed):
        fields = {
            "event_id": self.mostly(self.event_id(), ABSENT),
            "sale_id": self.mostly(self.key(60), ABSENT, None, -70000, 2**31 - 1),
            "timestamp": self.mostly(self.seconds(), ABSENT, None, 1704067200, -0.0015),
            "raw_timestamp_sec": self.mostly(ABSENT, None, self.seconds()),
            "price": (
                self.choice(PRICES)
                if action == "create"
                else self.mostly(ABSENT, "not read here")
            ),
            "client_id": (
                self.mostly(self.key(60), None) if action == "create" else ABSENT
            ),
            "items": self.pick(None, 0, 1, 3) if action == "create" else ABSENT,
            "changed_field": (
                self.pick("price", "price", "items", "PRICE", None)
                if action == "update"
                else ABSENT
            ),
            "new_value": (
                self.pick(120.5, 80.0, 3, "4", "1,5", None)
                if action == "update"
                else ABSENT
            ),
            "reason": self.choice(REASONS) if action == "delete" else ABSENT,
        }
        if not well_formed and self.random() < 0.4:
            fields[self.choice(list(fields))] = self.pick(
                "12", 1.0, 2**31, True, "", {}
            )
        if not well_formed and self.random() < 0.15:
            return self.choice(MALFORMED_PAYLOADS)
        return (
            self.pick(None, b" { } ") if self.random() < 0.04 else self.encode(fields)
        )

    def log(self, messages):
        offsets = {}
        for topic, value in self.with_copies(messages):
            topic_partition = topic, self.randrange(2)
            offsets[topic_partition] = offsets.get(
                topic_partition, 65500
            ) + self.mostly(1, 2, 5, 70000)
            yield {
                "topic": topic,
                "partition_no": topic_partition[1],
                "log_offset": offsets[topic_partition],
                "key": self.mostly(None, b"k"),
                "value": value,
                "timestamp": self.moment(LOG_DAYS),
            }

    def client_log(self):
        actions = self.choices(["create", "update", "delete"], [6, 3, 1], k=500)
        topic_templates = (
            "clients.{}.v1",
            "clients.{}.v1.retry",
            "x.clients.{}.v1",
            "clients-{}-v1",
        )
        sampled_templates = [self.mostly(*topic_templates) for _ in actions]
        return self.log(
            [
                (template.format(action), self.client_message(action))
                for template, action in zip(sampled_templates, actions)
            ]
        )

    def sale_log(self):
        actions = self.choices(["create", "update", "delete"], [5, 3, 2], k=400)
        messages = [
            (f"sales.{action}.v1", self.sale_message(action, True))
            for action in actions
        ]
        extra_topics = {
            "sales.cancel.v1": "delete",
            "sales.create.v2": "create",
            "sales": "create",
            "sales.x.v1": "delete",
        }
        messages += [
            (topic, self.sale_message(action, False))
            for topic, action in extra_topics.items()
            for _ in range(50)
        ]
        return self.log([*messages, ("sales.update.v1.retry", None)])

    def processed(self, client_id):
        processed_at = self.moment([*HISTORY_DAYS, datetime(2024, 2, 1)]).replace(
            tzinfo=UTC
        )
        return {
            "event_id": self.event_id(),
            "client_id": client_id,
            "name": self.pick("Ana", "Ana", "Ben"),
            "email": self.mostly(
                CLEAN_EMAILS[client_id % len(CLEAN_EMAILS)],
                None,
                "a@b.example",
                *CLEAN_EMAILS[:9],
            ),
            "event_timestamp": self.mostly(
                self.moment(HISTORY_DAYS).replace(tzinfo=UTC).timestamp(), None
            ),
            "processed_at": processed_at,
            "source_topic": self.mostly("clients.create.v1", "clients.update.v1"),
            "ingestion_date": processed_at.date(),
            **dict(
                zip(("year", "month", "day"), processed_at.strftime("%Y %m %d").split())
            ),
        }

    def dead_letter(self):
        value = self.client_message(self.pick("create", "create", "update"))
        return {
            **self.processed(0),
            "client_id": self.mostly(self.key(60), None),
            "value": None if value is None else value.decode(),
            "invalid_reason": self.pick(
                "invalid_email", "invalid_client_id", "invalid_name"
            ),
        }

    def sale_event(self):
        event_type = self.pick("CREATE", "CREATE", "UPDATE", "UPDATE", "DELETE")
        event = {
            "event_id": self.event_id(),
            "sale_id": self.mostly(self.key(90), None, self.randrange(2**40)),
            "event_type": event_type,
            "timestamp": self.mostly(
                self.moment(HISTORY_DAYS),
                None,
                datetime(1969, 12, 31, 23, 59, 59, 999000),
            ),
        }
        if event_type == "CREATE" or self.random() < 0.05:
            event |= {
                "client_id": self.mostly(self.key(60), None),
                "price": self.choice(PRICES),
            }
            event["items"] = self.pick(None, 0, 1, 1, 3)
        if event_type == "UPDATE" or self.random() < 0.05:
            event["changed_field"] = self.pick("price", "price", "items", "PRICE", None)
            numeric_edge_cases = ("7\n", "1,5", "1e3", ".5", "1234567890", "٣")
            event["new_value"] = self.pick(
                "120.505", "-3", "7", "007", *numeric_edge_cases, None
            )
        if event_type == "DELETE" or self.random() < 0.05:
            event["reason"] = self.choice(REASONS)
        return event

    def outbox_row(self, index, new_values):
        return {
            "event_id": f"o{index}",
            "event_action": self.mostly(
                self.pick("create", "create", "update", "delete"), "CREATE", "archive"
            ),
            "client_id": self.mostly(self.key(60), None, -4),
            "sale_id": self.mostly(self.key(60), None),
            "name": self.mostly(self.choice(NAMES), None, "", 'quote " and \\ and 🌿'),
            "email": self.mostly(self.choice(EMAILS), None, ""),
            "price": self.choice(PRICES),
            "items": self.pick(None, 1, 3),
            "changed_field": self.pick("price", None),
            "new_value": self.choice(new_values),
            "reason": self.choice(REASONS),
            "occurred_at": self.mostly(
                self.moment(LOG_DAYS) + timedelta(microseconds=self.pick(0, 1, 999)),
                None,
            ),
        }


def _drop_fields(fields, *names):
    return {name: data_type for name, data_type in fields.items() if name not in names}


def write_edge_case_tables(data_dir, seed=0):
    generator = _EdgeCaseGenerator(seed)
    partition_columns = ("year", "month", "day")
    outbox_fields = {
        "event_id": "string",
        "event_action": "string",
        "client_id": "bigint",
        "changed_field": "string",
    }
    outbox_fields |= {"reason": "string", "occurred_at": "timestamp"}
    declared_fields = {
        "event_id": "string",
        "client_id": "integer",
        "timestamp": "number",
        "never_sent": "string",
    }
    tables = {
        "client_log": (ENVELOPE_FIELDS, generator.client_log()),
        "sale_log": (ENVELOPE_FIELDS, generator.sale_log()),
        "client_snapshot": (
            {"client_id": "bigint", **PROCESSED_FIELDS},
            map(generator.processed, range(0, 90, 2)),
        ),
        "client_snapshot_legacy": (
            {
                "client_id": "bigint",
                **_drop_fields(PROCESSED_FIELDS, "source_topic", *partition_columns),
                "ingestion_date": "date",
            },
            map(generator.processed, range(0, 90, 3)),
        ),
        "client_history": (
            _drop_fields(PROCESSED_FIELDS, *partition_columns),
            generator.with_copies(
                [generator.processed(generator.key(70)) for _ in range(250)]
            ),
        ),
        "client_rejects": (
            _drop_fields(DEAD_LETTER_FIELDS, *partition_columns),
            generator.with_copies([generator.dead_letter() for _ in range(150)]),
        ),
        "sale_history": (
            EVENT_FIELDS,
            generator.with_copies([generator.sale_event() for _ in range(700)]),
        ),
        "client_outbox": (
            {
                **outbox_fields,
                "name": "string",
                "email": "string",
                "new_value": "string",
            },
            [generator.outbox_row(index, [None, *NAMES]) for index in range(80)],
        ),
        "sale_outbox": (
            {
                **outbox_fields,
                "sale_id": "bigint",
                "price": "double",
                "items": "int",
                "new_value": "double",
            },
            [generator.outbox_row(index, PRICES) for index in range(80)],
        ),
        "topic_fields": (
            {"topic": "string", "field_name": "string", "json_type": "string"},
            [
                {"topic": topic, "field_name": name, "json_type": json_type}
                for topic in ("clients.create.v1", "sales.create.v1")
                for name, json_type in declared_fields.items()
            ],
        ),
        "client_archive": (
            RAW_FIELDS,
            generator.with_copies(
                [
                    row | {"ingest_ts": row["processed_at"]}
                    for row in map(generator.processed, range(60))
                ]
            ),
        ),
    }
    for name, (fields, records) in tables.items():
        write_table(f"{data_dir}/{name}.parquet", fields, records)
