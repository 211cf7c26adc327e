"""Test column functions on edge cases. Names, addresses and malformed messages are synthetic."""

import random
import unicodedata
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests import plain_clients as plain
from weirlake.functions import text, times
from weirlake.functions.payloads import field_types, parse_tagged_fields
from weirlake.plans.clients.records import check, parse_values


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_strip_accents_matches_unicodedata(spark):
    assigned_chars = [
        c
        for c in map(chr, range(0x30000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    samples = [
        None,
        "",
        *(
            "".join(assigned_chars[start : start + 50])
            for start in range(0, len(assigned_chars), 50)
        ),
    ]
    assert apply(spark, text.strip_accents, samples) == [
        plain.strip_accents(sample) for sample in samples
    ]


def test_normalize_name_trims_only_spaces_and_capitalizes_words(spark):
    cases = {
        " ana-maría D'ÁVILA": "Ana-maria D'avila",
        "Søren  ﬁlho": "Søren  Filho",
        "\tbo": "\tbo",
        "ßeta GROß m²": "ßeta Groß M2",
        " li": " Li",
        None: None,
    }
    assert_maps(spark, text.normalize_name, cases)


def test_is_email_allows_single_trailing_newline(spark):
    cases = {
        "a@b.c": True,
        "a@b.c\n": True,
        "a@b.c\n\n": False,
        "a@b": False,
        "a@@b.c": False,
        "": False,
        None: None,
    }
    assert_maps(spark, text.is_email, cases)


def test_large_pathological_inputs_are_fully_validated(spark):
    email_prefix = "a@" + "b." * 500_000
    assert apply(
        spark,
        text.is_email,
        [email_prefix + "c", email_prefix + " c", email_prefix + "@"],
    ) == [True, False, False]
    truncated_json = '{"a":"' + '\\"' * 500_000
    assert apply(
        spark,
        lambda value: field_types(value, parse_tagged_fields(value)),
        [truncated_json],
    ) == [None]


def test_invalid_reason_reports_first_failed_check(spark):
    cases = {
        '{"client_id":3,"name":"Ana"}': None,
        ' {"client_id":-3,"name":"\\t","timestamp":"noon"}\r\n': None,
        '{"client_id":4,"name":"Ana","email":""}': "invalid_email",
        '{"name":"","email":"a@b"}': "invalid_email",
        '{"client_id":"12","name":"Ana"}': "invalid_client_id",
        '{"client_id":12.0,"name":"Ana"}': "invalid_client_id",
        '{"client_id":3000000000,"name":"Ana"}': "invalid_client_id",
        '{"Client_Id":1,"name":"Ana"}': "invalid_client_id",
        '{"client_id":1,"name":"Ana",}': "invalid_client_id",
        '{"client_id":1,"name":"Ana"}}': "invalid_client_id",
        '{"client_id":1,"name":"Ana","__end_of_object":true} tail': "invalid_client_id",
        '{"client_id":1,"name":"Ana","more":{}': "invalid_client_id",
        '{"client_id":1,"name":"Ana","timestamp":NaN}': "invalid_client_id",
        '{"client_id":1,"name":"A\\qna"}': "invalid_client_id",
        None: "invalid_client_id",
        '{"client_id":5,"name":"   "}': "invalid_name",
        '{"client_id":8,"reason":"User request"}': "invalid_name",
    }
    validated_df = check(
        parse_values(
            spark.createDataFrame([(value,) for value in cases], "value string")
        )
    )
    assert {row.value: row.invalid_reason for row in validated_df.collect()} == cases


def test_fuzzed_message_parsing_matches_python_reference(spark):
    rng = random.Random(6)

    def mutate(message):
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(message))
            message = (
                message[:index]
                + rng.choice(["", *'{}[]",:\\ \n0.-e'])
                + message[index + rng.randrange(2) :]
            )
        return message

    valid_json = '{"event_id":"e","more":{"a":[1,null]},"client_id":12,"name":"An\\u00e9","timestamp":17.5}'
    fuzzed_df = spark.createDataFrame(
        [(mutate(valid_json),) for _ in range(5000)], "value string"
    )
    columns = ("client_id", "event_timestamp", "name")
    for row in parse_values(fuzzed_df).collect():
        assert plain.pick(row.asDict(), *columns) == plain.pick(
            plain.validate_message(plain.parse_body(row.value)), *columns
        ), row


def test_field_types_are_inferred_from_json_literals(spark):
    def format_field_types(value):
        fields = field_types(value, parse_tagged_fields(value))
        return F.array_join(
            F.transform(
                fields,
                lambda field: F.concat_ws(":", field["name"], field["json_type"]),
            ),
            " ",
        )

    cases = {
        '{"a":12,"b":12.0,"c":1e2,"d":"12","e":1'
        + "0" * 50
        + "}": "a:integer b:number c:number d:string e:integer",
        '{"a":"{","b":{"x":1,"x":2},"c":[],"d":null,"e":false}': "a:string b:object c:array d:null e:boolean",
        '{"\\"":"\\\\","":"true","a":"'
        + 'x\\"' * 50_000
        + '"}': '":string :string a:string',
        '{"a":12,"b":12.0,"c":1e2,"d":"12","a":{}}': "a:integer b:number c:number d:string a:object",
        '{"a":[1],"b":null,"c":true}': "a:array b:null c:boolean",
        "{}": "",
        '{"a":1}{"b":2}': None,
        "[1]": None,
    }
    assert_maps(spark, format_field_types, cases)


def test_event_time_is_truncated_towards_zero(spark):
    cases = {
        1704067199.9999: datetime(2023, 12, 31, 23, 59, 59, 999000),
        1.001: datetime(1970, 1, 1, 0, 0, 1),
        -0.0015: datetime(1969, 12, 31, 23, 59, 59, 999000),
        1e300: None,
        None: None,
    }
    assert_maps(spark, times.event_time, cases, "double")


def test_time_functions_ignore_session_time_zone_and_dst(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert_maps(
        spark,
        times.hour_start,
        {dst_gap_time: datetime(2024, 3, 10, 2)},
        "timestamp_ntz",
    )
    assert_maps(
        spark, times.epoch_micros, {dst_gap_time: 1710037800 * 10**6}, "timestamp_ntz"
    )
    assert_maps(
        spark,
        times.utc_date,
        {datetime(2024, 2, 1, tzinfo=UTC): date(2024, 2, 1)},
        "timestamp",
    )
