"""Synthetic edge-case tables. Malformed records are intentional."""

from __future__ import annotations

import json
import random
from pathlib import Path

from tests.builders import (
    FOREIGN_ID,
    KEY_ID,
    LATEST_ID,
    MIDDLE_ID,
    OLDEST_ID,
    SCHEMA_VERSIONS,
    add_file,
    framed,
    epoch_to_datetime,
    login,
    make_message,
    seconds,
)

START = seconds("2023-01-30")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
BROWSERS = [
    "edge",
    "Edge/12",
    " EDGE ",
    "safari",
    "SAFÄRI/1/2",
    "/7",
    "",
    'a"b\\c\n\t',
    "ブラウザ😀",
    "x" * 9000,
]
COUNTRIES = ["Spain", " spain ", "SPAIN", "Grönland", "Grönland", "ÅLAND", "åland"]
COUNTRIES += ["", "null", "NULL", "\tSpain"]
BOUNDARY_EPOCH_SECONDS = [
    *(LONG_MIN, LONG_MAX, -1, 0, 2**31, START * 1000 + 999),
    *(-62_135_596_801, -62_135_596_800 + 7200, 253_402_300_799 - 7200, 253_402_300_800),
    *map(
        seconds,
        [
            "1582-10-10",
            "1899-12-31T23:59:59",
            "1900-01-01",
            "2999-12-31T23:59:59",
            "2022-12-01",
        ],
    ),
    *map(
        seconds,
        [
            "2023-03-12T02:30:00",
            "2023-11-05T06:30:00",
            "2023-07-01T03:59:59",
            "2023-06-30T23:59:59",
        ],
    ),
]

MALFORMED_AVRO = [
    None,
    b"",
    b"\x00\x00\x00",
    b"\x01" + framed(LATEST_ID, 1, START, "edge", "Spain")[1:],
    b'{"user_id": "user1"}',
    framed(LATEST_ID),
    framed(2**32 - 1, 1, START, "edge", "Spain"),
    framed(KEY_ID, "Spain"),
    framed(FOREIGN_ID, "north", 5),
    framed(LATEST_ID, 1, START, "edge", "Spain")[:-1],
    framed(LATEST_ID, 1, START, "edge", "Spain", b"\x00"),
    framed(LATEST_ID, 1, START, "edge"),
    framed(OLDEST_ID, 1, START, "edge", "Spain"),
    framed(LATEST_ID, 2**31, START, "edge", "Spain"),
    framed(LATEST_ID, b"\x82\x80\x80\x80\x80\x00", START, "edge", "Spain"),
    framed(LATEST_ID, 1, 2**63, "edge", "Spain"),
    framed(LATEST_ID, 1, b"\x80" * 10 + b"\x00", "edge", "Spain"),
    framed(LATEST_ID, 1, START, -1, "Spain"),
    framed(LATEST_ID, 1, START, LONG_MAX, "Spain"),
    framed(LATEST_ID, 1, START, 2**32, "Spain"),
    framed(LATEST_ID, 1, START, b"\x04\xc3\x28", "Spain"),
    framed(LATEST_ID, 1, START, "edge", b"\x06\xed\xa0\x80"),
    framed(LATEST_ID, 1, START, "edge", b"\x04\xc0\x80"),
    framed(LATEST_ID, 1, START, "edge", b"\x80"),
    framed(MIDDLE_ID, 1, START, "edge", -(2**31) - 1, "Spain"),
]
PADDED_AVRO = [
    framed(
        LATEST_ID,
        b"\x82\x80\x80\x80\x00",
        b"\x82" + b"\x80" * 8 + b"\x00",
        "edge",
        "Spain",
    ),
    framed(LATEST_ID, 1, START, b"\x82" + b"\x80" * 8 + b"\x00e", b"\x80\x00"),
]

TIMESTAMP_STRINGS = [
    *(
        "2023",
        "2023-2",
        "2023-2-3",
        "2023-02-03T",
        "2023-02-03 then\nsome",
        " \t2023-02-03\r\n",
        "2023-02T01",
    ),
    *(
        "2023-02-30",
        "2024-02-29T00:00:00Z",
        "2023-02-29T00:00:00Z",
        "0000-01-01T00:00:00",
        "12023-01-01",
        "+2023",
    ),
    *(
        "2023-01-31T23:30:00-05:00",
        "2023-02-01T01:00:00.123456789+05:30",
        "2023-02-01 01:00:00",
        "2023-13",
        "2023-",
    ),
    *(
        "2023-02-01T24:00:00Z",
        "2023-02-01T23:59:60Z",
        "2023-02-01t01:00:00z",
        "2023-02-01T01:00:00+0530",
        "２０２３",
    ),
    *(
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:59:59-01:00",
        "1582-10-10T00:00:00Z",
        " 2023",
        "",
        "soon",
    ),
    *(2023, 1675209600, None, True, ["2023"], {"at": "2023"}),
]
USER_LABELS = [
    "user007",
    "user2147483647",
    "user2147483648",
    "user-1",
    "User1",
    "user1\n",
    "user",
    "user٣",
    7,
    None,
]
JSON_BROWSERS = [
    *BROWSERS,
    "7",
    "true",
    "[x]",
    "}]",
    7,
    False,
    None,
    [1],
    {"name": "edge"},
]
EDGE_CASE_JSON = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"42",
        b"[]",
        b"{}",
        b'"2023"',
        b"\x00\x00\x00\x00\x02\x02",
    ),
    b'[{"timestamp": "2023"}]',
    b'{"timestamp": "2023"} trailing',
    b'{"timestamp": "2023"}]',
    b'{"timestamp": "2023"}}',
    b'{"timestamp": "2023"},{"timestamp": "2024"}',
    b'{"timestamp": "2023",}',
    b"{'timestamp': '2023'}",
    b'{"timestamp": "2023", "score": NaN}',
    b'{"timestamp": "2023", "note": "\xff"}',
    b'{"timestamp": "2023", "browser_info": "ed',
    b'{"user_id": "user1", "timestamp": "2023", "browser_info": "raw\ttab"}',
    b'{"Timestamp": "2023"}',
    b'{"timestamp": "2021", "timestamp": "2022"}',
    b'{"timestamp": "2021", "timestamp": null}',
    b'{"t\\u0069mestamp": "202\\u0030"}',
    b' \n{"client": {"timestamp": "2001"}, "hops": [{"n": 1}], "timestamp": "2019"}\t',
]
DOCUMENTS = [
    *(
        None,
        "",
        "[]",
        "{}",
        '{"month": "2023-01", "total_logins": 4',
        '{"total_logins": 4} x',
    ),
    *(
        f'{{"month": "2023-01", "total_logins": {total}}}'
        for total in ("1.0", "1e2", '"7"', "null", "true", -3)
    ),
    *(
        f'{{"month": {month}, "total_logins": {LONG_MAX}}}'
        for month in ('"é"', '"Z"', 202301, "null")
    ),
    f'{{"month": "2023-01", "total_logins": {LONG_MAX + 1}}}',
    '{"month": "2023-01", "total_logins": 9, "total_logins": 2, "extra": [{"total_logins": 5}]}',
]


def write_tables(data_dir: Path) -> None:
    """Write each table as two Parquet files of shuffled rows."""
    for name, rows in tables().items():
        add_file(data_dir, name, rows[::2])
        add_file(data_dir, name, rows[1::2])


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    avro_topic = _make_avro_topic(rng)
    rows_by_table = {
        "login_events": _make_login_events(rng),
        "avro_topic": avro_topic,
        "json_topic": _make_json_topic(rng),
        "schema_versions": list(SCHEMA_VERSIONS),
        "delivery_reports": _make_delivery_reports(rng, avro_topic),
        "offset_commits": _make_offset_commits(rng, avro_topic),
        "index_docs": _make_index_docs(rng),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _make_login_events(rng: random.Random) -> list[tuple]:
    def make_random_login(
        user_id: int | None, event_time: int | None, received: float
    ) -> tuple:
        return login(
            user_id,
            event_time,
            rng.choice([*BROWSERS, None]),
            rng.choice([*COUNTRIES, None]),
            received,
        )

    user_ids = [1, 1, 1, 2, 3, -4, 2**31 - 1, 2**31, LONG_MIN, LONG_MAX, None]
    rows = [
        make_random_login(user_id, event_time, START + 0.5)
        for event_time in [*BOUNDARY_EPOCH_SECONDS, None]
        for user_id in (1, 5, None)
    ]
    event_time = START
    for _ in range(700):
        event_time += rng.choice(
            [0, 0, 1, 299, 300, 1800, 1801, 3600, 3601, 86_400, 7 * 86_400]
        )
        delay = rng.choice(
            [
                -30,
                -0.5,
                0,
                0.25,
                5,
                86_400,
                2 * 86_400 - event_time % 86_400,
                40 * 86_400,
            ]
        )
        rows.append(
            make_random_login(rng.choice(user_ids), event_time, event_time + delay)
        )
    rows += [
        make_random_login(6, START + 240 + 5 * step, START + 600) for step in range(26)
    ]
    # Simultaneous logins: a chain of accounts, three with identical activity, and a pair that co-occurs
    # at only two timestamps.
    account_groups = [((10 + link, 11 + link), 3) for link in range(9)] + [
        ((30, 31, 32), 4),
        ((40, 41), 2),
    ]
    for group_index, (accounts, num_timestamps) in enumerate(account_groups):
        events = [
            (START + 1000 * group_index + step, browser)
            for step in range(num_timestamps)
            for browser in BROWSERS[:2]
        ]
        rows += [login(account, *event) for account in accounts for event in events]
    return rows + rng.sample(rows, 60)


def _make_messages(
    rng: random.Random, payloads: list[tuple[bytes | None, bytes | None]]
) -> list[tuple]:
    offsets = {0: 0, 3: 2**16 - 20, 7: 2**32 - 20, -1: -30}
    rows = []
    for key, value in payloads:
        partition = rng.choice([0, 0, 0, 3, 7, -1])
        sent_at = START + rng.randrange(70 * 86_400) + 0.125
        rows.append(make_message(offsets[partition], value, key, partition, sent_at))
        offsets[partition] += rng.choice([1] * 20 + [2, 2**16, 2**49])
    return rows


def _make_avro_topic(rng: random.Random) -> list[tuple]:
    payloads = [
        (framed(KEY_ID, "Spain"), value) for value in MALFORMED_AVRO + PADDED_AVRO
    ]
    for event_time in BOUNDARY_EPOCH_SECONDS + [
        START + 43_200 * step for step in range(150)
    ]:
        fields = (
            rng.choice([1, 7, 64, -1, 2**31 - 1, -(2**31)]),
            event_time,
            rng.choice(BROWSERS),
        )
        country = rng.choice(COUNTRIES)
        extra_fields_by_schema = {
            OLDEST_ID: (),
            MIDDLE_ID: (5, country),
            LATEST_ID: (country,),
        }
        values = [
            framed(schema_id, *fields, *extra_fields)
            for schema_id, extra_fields in extra_fields_by_schema.items()
        ]
        keys = [
            framed(KEY_ID, country),
            framed(KEY_ID, "India"),
            None,
            b"Spain",
            framed(KEY_ID, b"\x08ab"),
            values[0],
        ]
        payloads.append(
            (
                rng.choices(keys, [9, 1, 1, 1, 1, 1])[0],
                rng.choices(values, [1, 1, 3])[0],
            )
        )
    payloads += [
        (None, framed(LATEST_ID, 7, START + step, "edge", "Spain")) for step in range(5)
    ]
    payloads += rng.sample(payloads, 20)
    rng.shuffle(payloads)
    return [
        *_make_messages(rng, payloads),
        make_message(5, framed(LATEST_ID, 1, START, "edge", "US"), partition=9),
    ]


def _make_json_topic(rng: random.Random) -> list[tuple]:
    field_values = [("user1", timestamp, "edge") for timestamp in TIMESTAMP_STRINGS]
    field_values += [(label, "2023-02-01T00:00:00Z", "edge") for label in USER_LABELS]
    field_values += [
        ("user2", "2023-03-01T00:00:00Z", browser) for browser in JSON_BROWSERS
    ]
    field_values += [
        ("user7", f"2023-01-30T02:00:0{step}+02:00", "edge") for step in range(3, 8)
    ]
    records = [
        dict(zip(("user_id", "timestamp", "browser_info"), values, strict=True))
        for values in field_values
    ]
    values = [json.dumps(record, ensure_ascii=False).encode() for record in records]
    values += [
        json.dumps(record, sort_keys=True, indent=1).encode() for record in records
    ]
    return _make_messages(rng, [(None, value) for value in values + EDGE_CASE_JSON])


def _make_delivery_reports(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    rows = []
    for report_id, (offset, partition, _, _, value, sent_at, _) in enumerate(
        rng.choices(messages, k=250)
    ):
        position = rng.choice(
            [(partition, offset)] * 7
            + [(partition, None), (None, offset), (99, offset)]
        )
        error = rng.choice([None] * 8 + ["timed_out", "Timed_Out", ""])
        reported_at = sent_at.timestamp() + rng.choice(
            [-0.001, 0, 0.0005, 1, 1.001, 120, 120.001]
        )
        rows.append(
            (
                report_id,
                *position,
                error,
                rng.choice([value] * 6 + [None, b""]),
                epoch_to_datetime(reported_at),
            )
        )
    return rows + rng.choices(rows, k=40)


def _make_offset_commits(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    rows = [(-1, "elsewhere", 99, 5, epoch_to_datetime(START))]
    for commit_id, (offset, partition, *_) in enumerate(rng.choices(messages, k=40)):
        consumer_group = rng.choice(
            ["monthly_counter", "Monthly_Counter", "archiver", ""]
        )
        committed_offset = rng.choice([offset, offset, offset + 1, offset - 1, None])
        rows.append(
            (
                commit_id,
                consumer_group,
                partition,
                committed_offset,
                epoch_to_datetime(START + rng.randrange(10**7)),
            )
        )
    return rows


def _make_index_docs(rng: random.Random) -> list[tuple]:
    months = [
        "2022-11",
        "2022-12",
        "2023-0",
        "2023-06x",
        *(f"2023-{month:02d}" for month in range(1, 13)),
    ]
    writes = [("monthly", f"odd{i}", source) for i, source in enumerate(DOCUMENTS)]
    for _ in range(300):
        month = rng.choice(months)
        source = json.dumps({"month": month, "total_logins": rng.randrange(9)})
        doc_key = rng.choice(
            [("monthly", month), ("user_monthly", f"{rng.choice([1, 8, -4])}:{month}")]
        )
        writes.append(
            (*doc_key, source if rng.random() < 0.8 else rng.choice(DOCUMENTS))
        )
    rows, seq_no = [], -(2**20)
    for write in writes:
        seq_no += rng.choice([1, 1, 2**15, 2**31, 2**47])
        rows.append((seq_no, *write, epoch_to_datetime(START - rng.randrange(10**6))))
    return rows
