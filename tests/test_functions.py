"""Test column functions against hand-computed values. The malformed inputs are synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from gatetally.functions import draws, frames, json_objects, text, times
from gatetally.session import session_settings
from tests.builders import make_df, seconds


@pytest.fixture
def check(spark):
    """Assert that a single-column function maps each key of ``expected`` to its value."""

    def assert_mapping(func, dtype, expected):
        rows = (
            make_df(spark, [(value,) for value in expected], f"value {dtype}")
            .select(func("value"))
            .collect()
        )
        assert dict(zip(expected, (row[0] for row in rows), strict=True)) == expected

    return assert_mapping


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_epoch_seconds_format_as_utc_regardless_of_session_config(
    spark, check, zone, ansi
):
    timestamps = [
        "0001-01-01T00:00:00",
        "1582-10-10T12:00:00",
        "1969-12-31T23:59:59",
        "1994-12-31T10:00:00",
    ]
    timestamps += ["2022-01-01T00:00:00", "2023-03-12T02:30:00", "9999-12-31T23:59:59"]
    invalid = dict.fromkeys(
        [
            None,
            times.MIN_EPOCH_SECONDS - 1,
            times.MAX_EPOCH_SECONDS + 1,
            -(2**63),
            2**63 - 1,
        ]
    )
    with session_settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        expected_iso = {seconds(ts): f"{ts}Z" for ts in timestamps}
        check(
            lambda name: times.format_iso_timestamp(times.epoch_to_timestamp(name)),
            "bigint",
            expected_iso | invalid,
        )
        expected_months = {seconds(ts): ts[:7] for ts in timestamps}
        check(
            lambda name: times.month_label(times.epoch_to_date(name)),
            "bigint",
            expected_months | invalid,
        )


def test_epoch_unit_is_not_inferred(check):
    def make_date_converter(unit):
        return lambda name: times.timestamp_to_date(
            times.epoch_to_timestamp(name, unit)
        )

    check(
        make_date_converter("s"),
        "bigint",
        {1_640_995_200: date(2022, 1, 1), 1_640_995_200_000: None},
    )
    check(
        make_date_converter("ms"),
        "bigint",
        {1_640_995_200: date(1970, 1, 19), -1: date(1969, 12, 31), 2**63 - 1: None},
    )
    with pytest.raises(ValueError, match="unit"):
        times.epoch_to_timestamp("value", "ns")


def test_timestamp_to_date_uses_given_time_zone(check):
    def to_new_york_date(name):
        return times.timestamp_to_date(
            times.epoch_to_timestamp(name), "America/New_York"
        )

    expected = {
        seconds("2022-01-01T04:59:59"): date(2021, 12, 31),
        seconds("2022-07-01T04:00:00"): date(2022, 7, 1),
    }
    check(to_new_york_date, "bigint", expected)


def test_text_to_date_ignores_time_and_utc_offset(check):
    valid = {
        "2022-01-31T23:30:00-05:00": date(2022, 1, 31),
        "2022-3": date(2022, 3, 1),
        "\t2022 ": date(2022, 1, 1),
        "2022-3-4 whenever": date(2022, 3, 4),
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "junk",
            "2022-02-30T00:00:00Z",
            "1640995200",
            "0000",
            "2022-03T01",
            "-2022",
        ]
    )
    check(times.text_to_date, "string", valid | invalid)


def test_text_to_epoch_seconds_applies_utc_offset(check):
    valid = {
        "2022-01-31T23:30:00-05:00": seconds("2022-02-01T04:30:00"),
        "2022-01-01T00:00:00-00:30": seconds("2022-01-01T00:30:00"),
        " 1969-12-31 23:59:59.999 ": -1,
        "2023-03-12T02:30:00": seconds("2023-03-12T02:30:00"),
    }
    invalid = dict.fromkeys(
        [
            None,
            "2022-01-31",
            "2022-02-30T00:00:00Z",
            "2022-01-01T24:00:00",
            "2022-01-01T00:00Z",
        ]
    )
    check(times.text_to_epoch_seconds, "string", valid | invalid)


def test_user_labels(check):
    check(text.user_label, "bigint", {7: "user7", -2: "user-2", None: None})
    check(
        text.user_number,
        "string",
        {"user7": 7, "user007": 7, "user2147483648": None, "User7": None, "7": None},
    )


def test_browser_family_lowercases_only_ascii(check):
    check(
        text.browser_family,
        "string",
        {" Edge /12/3": "edge", "SAFÄRI": "safÄri", "/1": "", None: None},
    )


def test_place_normalizes_case_whitespace_and_unicode(check):
    check(
        text.place,
        "string",
        {" SPAIN ": "spain", "Grönland": "grönland", "ДАНИЯ": "дания", None: None},
    )
    check(
        text.names_a_place,
        "string",
        {"Spain": True, " NULL ": False, " ": False, None: None},
    )


def test_frame_parsing_rejects_truncated_payloads(check):
    valid = b"\x00\xff\xff\xff\xfebody"
    truncated = b"\x00\x00\x03"
    errors = {
        None: "missing",
        b"": "short",
        truncated: "short",
        b"\x01\x00\x00\x00\x03": "bad_magic",
        valid: None,
    }
    check(frames.frame_fault, "binary", errors)
    check(frames.frame_schema_id, "binary", {valid: 2**32 - 2, truncated: None})
    check(
        frames.frame_body, "binary", {valid: b"body", valid[:5]: b"", truncated: None}
    )
    check(frames.magic_byte, "binary", {b"\xfe": 254, b"": None})


def test_json_must_be_exactly_one_object(check):
    valid = {
        b'{"a": "x"}': ("x",),
        b'{"a": "\\u00e9\\""}': ('é"',),
        b' {"b": [{"a": 1}], "a": 7}\n': ("7",),
        b'{"a": "x", "a": "y"}': ("y",),
        b'{"A": "x"}': (None,),
    }
    invalid = [None, b"", b"null", b'[{"a": 1}]', b"{'a': 1}", b'{"a": "\xff"}']
    invalid += [
        b'{"a": 1}' + suffix
        for suffix in (
            b"x",
            b"]",
            b" ] x",
            b"}",
            b",{}",
            b',"b":{}',
            b"{}",
            b'}],"v":[{}',
        )
    ]
    check(
        lambda name: json_objects.json_members(name, ["a"]),
        "binary",
        valid | dict.fromkeys(invalid),
    )


def test_json_numeric_literals_are_preserved(check):
    values = [
        "1e3",
        "1.50",
        "1675209600.5",
        "12345678901234567890.123",
        "1e400",
        "-0",
        '[1.0,{"k":2E+1},"3,"]',
    ]
    expected = {
        f'{{"b": "1.0,", "a": {value} }}': value for value in [*values, "9" * 1200]
    }
    malformed = dict.fromkeys(
        f'{{"a": {value}}}' for value in ("01", "1.", "-", "1e", "--1", "{1: 2}", "1 2")
    )
    check(
        lambda name: json_objects.json_members(name, ["a"])["a"],
        "string",
        expected | malformed,
    )


@pytest.mark.parametrize("read", [json_objects.json_members, json_objects.json_values])
def test_oversized_json_field_does_not_affect_other_fields(check, read):
    valid = [
        '"x": ' + "[" * 1200 + "]" * 1200,
        '"x": ' + '{"k": [1, ' * 700 + '"]"' + "]}" * 700,
    ]
    valid += ['"x": ' + "1" * 1200, '"' + "n" * 60_000 + '": 1']
    malformed = [
        '"x": ' + "[" * 1200 + "1," + "]" * 1200,
        '"x": ' + "[" * 1200 + "]" * 1199 + "}",
    ]
    malformed += ['"x": 0' + "1" * 1200, '"' + "n" * 60_000 + '\\q": 1']
    expected = {
        f'{{{field}, "a": "kept"}}': "kept" if field in valid else None
        for field in valid + malformed
    }
    check(lambda name: read(name, ["a"])["a"].cast("string"), "string", expected)


def test_json_accessors_do_not_coerce_types(check):
    def extract_typed_values(name):
        value = json_objects.json_values(name, ["a"])["a"]
        return F.struct(
            json_objects.json_string(value), json_objects.json_integer(value)
        )

    other_types = {
        f'{{"a": {value}}}': (None, None)
        for value in ("7.0", "1e2", 2**63, "true", "null", "[7]")
    }
    check(
        extract_typed_values,
        "string",
        {'{"a": "7"}': ("7", None), '{"a": -7}': (None, -7)} | other_types,
    )


def test_fuzzed_json_parsing_matches_stdlib(spark):
    rng = random.Random(1)
    valid_payloads = [
        '{"a": "x", "b": "y"}',
        '{"b": -12, "a": "\\u00e9\\n", "c": [1.5e3, {"a": null}]}',
        '{"a": {"k": [true, "}]"], "l": 2}, "b": 0}',
        '{"c": "\\"", "b": [{"k": 1, "k": 2}], "a": "", "b": 7}',
    ]
    payloads = []
    for payload in rng.choices(valid_payloads, k=20_000):
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(payload) + 1)
            inserted = rng.choice([*'{}[]",:\\ \t0-.ek', "", ""])
            payload = payload[:pos] + inserted + payload[pos + rng.choice([0, 1]) :]
        payloads.append(payload)

    def parse_with_stdlib(payload):
        try:
            members = json.loads(payload)
            text, number = members.get("a"), members.get("b")
        except (ValueError, AttributeError):
            return (False, None, None)
        return (
            True,
            text if isinstance(text, str) else None,
            number if type(number) is int else None,
        )

    members, values = (
        parse("text", ["a", "b"])
        for parse in (json_objects.json_members, json_objects.json_values)
    )
    parsed_df = make_df(
        spark, [(payload,) for payload in payloads], "text string"
    ).select(
        "text",
        members.isNotNull(),
        json_objects.json_string(values["a"]),
        json_objects.json_integer(values["b"]),
    )
    assert [
        tuple(row)
        for row in parsed_df.collect()
        if row[1:] != parse_with_stdlib(row.text)
    ] == []


def test_random_int_has_inclusive_bounds_and_ignores_partitioning(spark):
    def generate_values(num_partitions, label):
        ids = spark.range(200, numPartitions=num_partitions)
        return [
            row[0]
            for row in ids.select(draws.random_int("id", 1, label, 3, 6)).collect()
        ]

    assert set(generate_values(1, "a")) == {3, 4, 5, 6}
    assert generate_values(1, "a") == generate_values(7, "a") != generate_values(1, "b")
