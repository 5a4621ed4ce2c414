"""Tests for the Avro operators against known bytes, the Avro library and a pure-Python reference decoder.

All corrupt payloads are synthetic.
"""

import io
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from gatetally.operators import avro, avro_logins
from gatetally.sources.registry import RecordSchema, Registry
from tests.awkward import MALFORMED_AVRO, PADDED_AVRO
from tests.builders import (
    FOREIGN_ID,
    KEY_ID,
    LATEST_ID,
    MIDDLE_ID,
    OLDEST_ID,
    REGISTRY,
    make_df,
    framed,
    make_record_schema,
)

FIELDS = ["user_id", "timestamp", "browser_info", "country"]
LOGIN_SCHEMA = "user_id bigint, timestamp bigint, browser_info string, country string"
LATEST_SCHEMA = REGISTRY.latest("logins-value")

KNOWN_BODIES = {
    (1, 1640995200, "chrome", "US"): "0280E6FC9C0C0C6368726F6D65045553",
    (
        64,
        1643673599,
        "safari",
        "Finland",
    ): "8001FEDFC39F0C0C7361666172690E46696E6C616E64",
    (
        500,
        1672444800,
        "edge",
        "South Korea",
    ): "E80780EEFBBA0C086564676516536F757468204B6F726561",
    (-1, 2**63 - 1, "", ""): "01FEFFFFFFFFFFFFFFFF010000",
    (63, -(2**63), "", ""): "7EFFFFFFFFFFFFFFFFFF010000",
}
KNOWN_PAYLOADS = [
    framed(LATEST_ID, bytes.fromhex(body)) for body in KNOWN_BODIES.values()
]


def encode(spark, records):
    return [
        row.msg_value
        for row in avro.encode(
            make_df(spark, records, LOGIN_SCHEMA), LATEST_SCHEMA, "msg_value"
        ).collect()
    ]


def decode(spark, payloads, columns=FIELDS, registry=REGISTRY, strict=False):
    messages_df = make_df(
        spark, [(payload,) for payload in payloads], "msg_value binary"
    )
    decoded_df = avro.decode_by_id(messages_df, registry, "logins-value", strict=strict)
    return [tuple(row) for row in decoded_df.select(columns).collect()]


def decode_login_manually(payload):
    """Decode a login byte by byte. All fields are None unless the payload is exactly one valid record."""
    body = io.BytesIO(payload)

    def read_varint(bits):
        zigzag = 0
        for shift in range(0, bits, 7):
            (byte,) = body.read(1)
            zigzag += (byte % 128) << shift
            if byte < 128 and zigzag < 2**bits:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise ValueError("oversized number")

    def read_string():
        length = read_varint(64)
        if not 0 <= length <= len(payload) - body.tell():
            raise ValueError("bad length")
        return body.read(length).decode()

    readers = {
        "int": lambda: read_varint(32),
        "long": lambda: read_varint(64),
        "string": read_string,
    }
    try:
        writer_schema = {
            framed(schema.schema_id): schema
            for schema in REGISTRY.versions("logins-value")
        }[body.read(5)]
        record = {"country": "null"} | {
            field.name: readers[field.kind]() for field in writer_schema.fields
        }
    except (KeyError, ValueError):
        record = {}
    return (None,) * len(FIELDS) if body.read(1) else tuple(map(record.get, FIELDS))


def test_encodes_to_known_bytes(spark):
    assert encode(spark, KNOWN_BODIES) == KNOWN_PAYLOADS


def test_decodes_known_bytes(spark):
    assert decode(spark, KNOWN_PAYLOADS) == list(KNOWN_BODIES)


def test_avro_library_reads_encoded_records(spark):
    jvm_avro = spark._jvm.org.apache.avro
    reader = jvm_avro.generic.GenericDatumReader(
        jvm_avro.Schema.Parser().parse(LATEST_SCHEMA.text)
    )
    records = [
        (-(2**31), 2**56, "ブラウザ" * 50, "Grönland"),
        (2**31 - 1, -(2**35), "", "a\x00b"),
    ]
    for record, payload in zip(records, encode(spark, records), strict=True):
        decoded = reader.read(
            None, jvm_avro.io.DecoderFactory.get().binaryDecoder(payload[5:], None)
        )
        assert tuple(str(decoded.get(name)) for name in FIELDS) == tuple(
            map(str, record)
        )


def test_varints_of_every_width_round_trip(spark):
    numbers = [
        sign * 2**bits + delta
        for bits in range(63)
        for sign in (1, -1)
        for delta in (-1, 0)
    ]
    records = [(number % 2**31, number, "x" * (number % 300), "") for number in numbers]
    payloads = encode(spark, records)
    assert payloads == [framed(LATEST_ID, *record) for record in records]
    assert decode(spark, payloads) == records


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**31), 2**31 - 1),
            st.integers(-(2**63), 2**63 - 1),
            st.text(),
            st.text(),
        ),
        min_size=30,
    )
)
def test_any_login_round_trips(spark, records):
    assert decode(spark, encode(spark, records)) == records


def test_decoding_corrupt_payloads_matches_reference_decoder(spark):
    rng = random.Random(1)
    legacy_payloads = [
        framed(OLDEST_ID, 9, 5, "é"),
        framed(MIDDLE_ID, 2**30, 5, "é", -7, "😀"),
    ]
    valid_payloads = [*KNOWN_PAYLOADS, *PADDED_AVRO, *legacy_payloads]
    payloads = [*valid_payloads, *MALFORMED_AVRO]
    for payload in rng.choices(valid_payloads, k=20_000):
        offset = rng.randrange(4, len(payload))
        num_removed = rng.choice([0, 1, 1, 1, 2])
        inserted = bytes(
            rng.choices(
                [0, 1, 2, 0x0F, 0x10, 0x7F, 0x80, 0xC3, 0xFF],
                k=rng.choice([0, 1, 1, 2]),
            )
        )
        payloads.append(payload[:offset] + inserted + payload[offset + num_removed :])
    expected = [decode_login_manually(payload or b"") for payload in payloads]
    assert 2_000 < sum(record[0] is not None for record in expected) < 18_000
    assert decode(spark, payloads) == expected


def test_decode_reports_failure_reasons(spark):
    reasons = {
        None: "missing",
        b"\x00\x00": "short",
        b"\x01\x00\x00\x00\x02": "bad_magic",
        framed(12345): "unknown_schema",
        framed(FOREIGN_ID, "north", 1): "foreign_schema",
        framed(OLDEST_ID, 1): "bad_body",
        framed(OLDEST_ID, 1, 2, "edge"): None,
    }
    assert decode(spark, reasons, ["reason"]) == [
        (reason,) for reason in reasons.values()
    ]


def test_older_versions_resolve_to_latest_schema(spark):
    payloads = [
        framed(OLDEST_ID, 1, 2, "edge"),
        framed(MIDDLE_ID, 1, 2, "edge", 99, "Spain"),
    ]
    expected = [(1, 1, 2, "edge", "null"), (2, 1, 2, "edge", "Spain")]
    assert decode(spark, payloads, ["schema_version", *FIELDS]) == expected


def test_fields_are_matched_by_name_and_ints_widen(spark):
    old_schema = RecordSchema(
        1, "logins-value", 1, make_record_schema(("b", "string"), ("a", "int"))
    )
    new_schema = RecordSchema(
        2,
        "logins-value",
        2,
        make_record_schema(("a", {"type": "long"}), ("c", "int", 5), ("b", "string")),
    )
    payloads = [framed(1, "x", 7), framed(2, 2**40, 6, "y")]
    assert decode(
        spark, payloads, ["a", "b", "c"], Registry((old_schema, new_schema))
    ) == [(7, "x", 5), (2**40, "y", 6)]


@pytest.mark.parametrize(
    ("field", "complaint"),
    [
        (("a", "string"), "is no string"),
        (("b", "int"), "no default"),
        (("a", ["null", "int"]), "spark-avro"),
    ],
)
def test_incompatible_or_unsupported_schemas_fail_before_reading_data(
    spark, field, complaint
):
    schema_texts = enumerate(
        [make_record_schema(("a", "int")), make_record_schema(field)], start=1
    )
    registry = Registry(
        tuple(
            RecordSchema(version, "logins-value", version, text)
            for version, text in schema_texts
        )
    )
    with pytest.raises(ValueError, match=complaint):
        decode(spark, [], registry=registry)


def test_decode_with_schema_skips_header(spark):
    payloads = [(b"junk!" + KNOWN_PAYLOADS[0][5:],), (framed(OLDEST_ID, 1, 2, "edge"),)]
    decoded_df = avro.decode_with_schema(
        make_df(spark, payloads, "msg_value binary"), LATEST_SCHEMA
    )
    assert [(row.country, row.reason) for row in decoded_df.collect()] == [
        ("US", None),
        (None, "bad_body"),
    ]


def test_strict_decoding_fails_even_if_no_field_is_selected(spark):
    assert decode(spark, KNOWN_PAYLOADS, strict=True) == list(KNOWN_BODIES)
    with pytest.raises(SparkRuntimeException, match="undecodable Avro at .*msg_value"):
        decode(spark, [b"\x01\x02"], ["msg_value"], strict=True)


def test_drops_messages_with_undecodable_key_or_value(spark):
    key, value = framed(KEY_ID, ""), KNOWN_PAYLOADS[0]
    key_value_pairs = [(key, value), (None, value), (key, None), (value, key)]
    messages_df = make_df(spark, key_value_pairs, "msg_key binary, msg_value binary")
    complete_df = avro_logins.drop_incomplete(
        avro_logins.decode_messages(messages_df, REGISTRY)
    )
    assert [(row.key_country, row.country) for row in complete_df.collect()] == [
        ("", "US")
    ]


def test_schema_violation_reports_invalid_field(spark):
    records_df = make_df(
        spark,
        [
            (None, 1, "e", "s"),
            (2**31, 1, "e", "s"),
            (1, 1, None, "s"),
            (1, 1, "e", None),
        ],
        LOGIN_SCHEMA,
    )
    reasons = [
        row[0]
        for row in records_df.select(
            avro.schema_violation(LATEST_SCHEMA, records_df)
        ).collect()
    ]
    assert reasons == ["missing_user_id", "bad_user_id", "missing_browser_info", None]


def test_loads_schema_from_file(tmp_path):
    path = tmp_path / "login.avsc"
    path.write_text(LATEST_SCHEMA.text)
    assert (
        RecordSchema.from_file(str(path), LATEST_ID, "logins-value", 3) == LATEST_SCHEMA
    )
