"""Tests for pattern-based and context-based PII detection. All addresses, numbers and handles are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatetally.llm.personal_data import find_personal_data, redact, redact_documents
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_numbered_rows,
    make_edge_case_rows,
    generate_text,
    table,
)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_FORMATS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def well_formed(text):
    return tuple(
        sorted(
            (*match.span(), kind)
            for kind, (pattern, is_valid) in PII_FORMATS.items()
            if kind != "email" or "@" in text
            for match in re.finditer(pattern, text)
            if is_valid(match[0], list(map(int, re.findall("[0-9]", match[0]))))
        )
    )


def collect_inferred_spans(pii_df):
    return {
        (row.text[span.start : span.end], span.kind)
        for row in pii_df.collect()
        for span in row.spans
        if not span.well_formed
    }


def make_fuzz_rows():
    rng = random.Random(14)
    parts = [*" .-+@_(\n", "😀", "é", "ab", "7", "256", "a@b.example", "10.0.0.255"]
    parts += ["4111 1111-1111 1111", "+1 (555) 010-0199"]
    return make_numbered_rows(
        "".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)
    )


@pytest.mark.parametrize(
    "rows",
    [
        make_fuzz_rows(),
        [
            *make_edge_case_rows(),
            *[(None, "x a@b.example", None), (1, "0000000000001.2.3.4", "web")] * 2,
        ],
        [],
    ],
    ids=["jumbled", "odd", "empty"],
)
def test_well_formed_spans_match_reference_regexes(spark, rows):
    results = find_personal_data(documents(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, tuple(span[:3] for span in row.spans if span.well_formed))
        for row in results
    )
    assert actual == Counter(
        (doc_id, well_formed(text or "")) for doc_id, text, _ in rows
    )


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + " 1",
        "1" * 300_000,
        "1 " * 150_000,
        "a." * 150_000 + "@",
        "a@b.example " * 20_000,
    ]
    counts_df = find_personal_data(
        documents(spark, make_numbered_rows(texts))
    ).selectExpr("doc_id", "size(spans)")
    assert dict(counts_df.collect()) == {0: 0, 1: 0, 2: 0, 3: 0, 4: 20_000}


def make_texts_with_handle_cues():
    rng = random.Random(15)
    handles = [f"heron_{number}" for number in range(8)]
    lines = [f"Reach me on +1 555 010 01{number:02}." for number in range(30)]
    lines += [f"reach me on: {handle}" for handle in handles]
    lines += [f"My nickname is {handle}," for handle in [*handles, "otter_99"]]
    lines += [
        f"It is on shelf{number} and that is all, and so on." for number in range(60)
    ]
    lines += ["Mirror at 192.0.2.1 today"] * 20 + ["Mirror at rack_17"]
    return [
        f"{generate_text(rng, 9)} {line} {generate_text(rng, 9)}" for line in lines
    ], handles


@pytest.mark.parametrize(("rounds", "later"), [(1, []), (3, ["otter_99"])])
def test_bootstrapping_infers_new_identifiers_across_rounds(spark, rounds, later):
    texts, handles = make_texts_with_handle_cues()
    pii_df = find_personal_data(
        documents(spark, make_numbered_rows(texts)), rounds=rounds
    )
    assert collect_inferred_spans(pii_df) == {
        (handle, "phone") for handle in handles + later
    }


def test_custom_seeds_propagate_their_pii_kind(spark):
    numbers = [f"PX-40{number}" for number in range(6)]
    seeds_df = table(
        spark,
        [(number, "passport") for number in numbers[:5]],
        value=pa.string(),
        kind=pa.string(),
    )
    rows = make_numbered_rows(
        [*(f"Passport no. {number} seen" for number in numbers), "Part PX-999 seen"]
    )
    assert collect_inferred_spans(
        find_personal_data(documents(spark, rows), seeds_df, rounds=1)
    ) == {(n, "passport") for n in numbers}


def test_redaction_merges_overlapping_spans(spark):
    texts = ["😀 a@b.example, from 192.0.2.1.", "root@192.0.2.1!", "nothing", None]
    redacted_df = find_personal_data(
        documents(spark, make_numbered_rows(texts)), rounds=0
    ).select("doc_id", redact())
    assert dict(redacted_df.collect()) == {
        0: "😀 [email], from [ip].",
        1: "[email]!",
        2: "nothing",
        3: "",
    }


def redact_spans(text, spans):
    parts, cursor = [], 0
    for start, end, kind, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def make_long_fuzz_rows():
    texts = [text for _, text, _ in make_fuzz_rows()]
    return make_numbered_rows(
        ("é😀\n" * count).join(texts[count * 10 : count * 10 + 10])
        for count in range(150)
    )


@pytest.mark.parametrize(
    "rows", [make_long_fuzz_rows() + make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_redact_documents_preserves_rows_and_columns(spark, rows):
    redacted_df = redact_documents(documents(spark, rows), rounds=0)
    assert redacted_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMN_NAMES,
    ]
    spans = {
        row.text: row.spans
        for row in find_personal_data(documents(spark, rows), rounds=0).collect()
    }
    extras = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    expected = [
        (doc_id, text and redact_spans(text, spans[text]), source, *extras)
        for doc_id, text, source in rows
    ]
    assert Counter(map(tuple, redacted_df.collect())) == Counter(expected)


def test_redacts_long_list_of_email_addresses(spark):
    def make_span(start):
        return F.struct(
            start.alias("start"),
            (start + 11).alias("end"),
            F.lit("email").alias("kind"),
        )

    count = 200_000
    spans = F.transform(F.sequence("id", F.lit(13 * count - 1), F.lit(13)), make_span)
    df = spark.range(1).select(
        F.repeat(F.lit("a@b.example é"), count).alias("text"), spans.alias("spans")
    )
    assert df.select(redact() == F.repeat(F.lit("[email] é"), count)).first()[0]
