"""Test tokenization against the reference tokenizer, and sequence packing against a sequential deficit round-robin."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gatetally.llm.packing import CREDITS_PER_TOKEN, assemble_sequences, pack_documents
from gatetally.llm.tokens import Vocabulary
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, table


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def make_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


def make_mixed_source_rows():
    rng = random.Random(11)
    sources = rng.choices(["web", "books", "code", "rare"], [60, 25, 14, 1], k=400)
    return [
        (doc_id, generate_text(rng, rng.randint(1, 90)), source)
        for doc_id, source in enumerate(sources)
    ]


def in_order(segments_df):
    return sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(12)
    fragments = [
        *" \n\t.,'  \x85\x1c",
        "  ",
        "\n\n",
        "...",
        "'s",
        "The",
        "é",
        "7",
        "漢",
        "😀",
        "<|endoftext|>",
    ]
    fragments += [*'!"#-(?ßªΩ', "'ll", "word"]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randint(0, 25))),) for _ in range(3000)
    ]
    reference_encoder = make_encoder(vocabulary)
    for text, ids in (
        table(spark, texts, text=pa.string()).select("text", vocabulary.ids()).collect()
    ):
        assert np.frombuffer(ids, "<u2").tolist() == reference_encoder(text), repr(text)


@pytest.mark.parametrize(
    "rows",
    [make_mixed_source_rows(), make_edge_case_rows(), []],
    ids=["mixed", "odd", "empty"],
)
def test_each_token_is_packed_once_without_gaps(spark, vocabulary, rows):
    actual, num_packed = Counter(), 0
    for segment in in_order(
        pack_documents(documents(spark, rows), vocabulary, window=256)
    ):
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert (segment.sequence_id, segment.offset) == divmod(num_packed, 256)
        assert 0 < segment.length == len(ids) <= 256 - segment.offset
        actual.update(
            (segment.doc_id, segment.doc_tokens, position, token_id)
            for position, token_id in enumerate(ids, segment.start)
        )
        num_packed += segment.length
    encoded = zip(
        rows, map(make_encoder(vocabulary), (text for _, text, _ in rows)), strict=True
    )
    assert actual == Counter(
        (row[0], len(ids), position, token_id)
        for row, ids in encoded
        for position, token_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    "weights", [None, {"web": 1, "books": 2, "code": 1, "rare": 0.01}]
)
def test_token_order_matches_sequential_deficit_round_robin(spark, vocabulary, weights):
    segments_df = pack_documents(
        documents(spark, make_mixed_source_rows()).repartition(5),
        vocabulary,
        window=256,
        weights=weights,
    )
    token_sources = [
        segment.source
        for segment in in_order(segments_df)
        for _ in range(segment.length)
    ]

    remaining = Counter(token_sources)
    deficits = defaultdict(int)
    expected = []
    weights = weights or dict(remaining)
    quanta = {
        source: math.ceil(
            weights[source] / sum(weights.values()) * 256 * CREDITS_PER_TOKEN
        )
        for source in weights
    }
    while remaining := +remaining:
        for source in sorted(remaining):
            deficits[source] += quanta[source]
            token_allowance = deficits[source] // CREDITS_PER_TOKEN
            num_tokens = min(
                remaining[source],
                token_allowance if quanta[source] >= 16 * CREDITS_PER_TOKEN else 16,
            )
            if num_tokens <= token_allowance:
                expected += [source] * num_tokens
                remaining[source] -= num_tokens
                deficits[source] -= num_tokens * CREDITS_PER_TOKEN
    assert token_sources == expected


def test_every_window_has_the_target_proportions(spark, vocabulary):
    segments = in_order(
        pack_documents(
            documents(spark, make_mixed_source_rows()),
            vocabulary,
            window=512,
            shortest_turn=1,
        )
    )
    token_sources = [
        segment.source for segment in segments for _ in range(segment.length)
    ]
    for start in range(0, len(token_sources) - 512, 512):
        for source, total in Counter(token_sources).items():
            assert token_sources[start : start + 512].count(source) == pytest.approx(
                512 * total / len(token_sources), abs=4
            )


def test_sequences_are_assembled_and_padded(spark, vocabulary):
    text = "one two three four five"
    segments_df = pack_documents(
        documents(spark, [(1, text, "web")]), vocabulary, window=4
    )
    sequences = sorted(assemble_sequences(segments_df, window=4, pad_id=9).collect())
    ids = make_encoder(vocabulary)(text)
    assert [row.length for row in sequences] == [4, 2]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        ids[:4],
        [*ids[4:], 9, 9],
    ]


def test_missing_source_weight_raises(spark, vocabulary):
    with pytest.raises(Exception, match="no weight for source:books"):
        pack_documents(
            documents(spark, [(1, "a", "web"), (2, "b", "books")]),
            vocabulary,
            weights={"web": 1},
        )
