"""Pack documents into training sequences that each mix the sources in target proportions.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In each
round a queue is credited its share of one window, emits as many whole tokens as that covers, and carries
the remainder as its deficit. The rounds are concatenated and split into windows.

Documents can be split at any token, so the deficit before any round is the fractional-token remainder of
``rounds * quantum``. Each task can therefore compute its starting deficits without waiting for the
previous task, and only the final window can be partially filled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.columns import null_safe_join_key
from gatetally.llm.batches import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    slice_bounds,
)
from gatetally.llm.corpus import HOT_KEY_ROWS, Corpus, int_divide, stored, with_offsets
from gatetally.llm.tokens import Vocabulary
from gatetally.operators.skew import salted_join

# Fixed-point scale: quanta and deficits are integer credits, so rounding errors do not accumulate.
CREDITS_PER_TOKEN = 1 << 16

_PIECE_COLUMNS = ["start", "length", "sequence_id", "offset"]
_TOKENS_PER_BATCH = 1 << 20


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    shortest_turn: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of ``window`` tokens, mixing sources in each.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``start`` in the document, ``length``,
    ``sequence_id``, ``offset`` in the sequence, and token ``ids`` as little-endian 32-bit integers.

    ``weights`` must give every source a positive weight; an exhausted queue's share goes to the others. By
    default sources are weighted by token count, so they all finish together. A source allotted fewer than
    ``shortest_turn`` tokens per round accumulates credit until it can take a turn of that length.

    A NULL or empty text encodes to just the end token, and a long text spans multiple sequences. Every row
    is packed, including duplicates and rows with a NULL id; each source is shuffled using ``seed``. NULL is
    treated as a separate source. Other columns are ignored, and empty input gives empty output.
    """
    if (
        window < 1
        or shortest_turn < 1
        or any(weight <= 0 for weight in (weights or {}).values())
    ):
        raise ValueError("window, shortest_turn and all weights must be positive")
    corpus = Corpus.of(documents)
    encoded = corpus.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        vocabulary.ids().alias("ids"),
    )
    encoded = stored(encoded.withColumn("doc_tokens", vocabulary.count("ids")))
    doc_sizes = encoded.select(
        "key", "doc_tokens", null_safe_join_key("source").alias("queue")
    )
    doc_sizes = doc_sizes.withColumn("block", corpus.random_block(seed))
    queues = stored(_build_queues(doc_sizes, window, weights))
    queued_docs = with_offsets(
        doc_sizes,
        "queued_at",
        "doc_tokens",
        ["queue"],
        [F.xxhash64("key", F.lit(seed)), "key"],
    )
    queued_docs = stored(
        salted_join(
            queued_docs, queues, ["queue"], "documents", rows_per_slice=HOT_KEY_ROWS
        )
    )

    num_rounds = (
        queues.agg(F.max(int_divide("credits", F.col("quantum")))).first()[0] or 0
    )
    turns = _schedule_turns(queued_docs, shortest_turn).withColumn(
        "block", int_divide("round", math.isqrt(num_rounds) // 4 + 1)
    )
    scheduled_pieces = with_offsets(
        turns, "sent_at", "length", [], ["round", "queue", "queued_at", "start"]
    )
    layout = (
        _split_at_window_boundaries(scheduled_pieces, window)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct(*_PIECE_COLUMNS))).alias("pieces"))
    )
    id_bytes = vocabulary.id_bytes
    return encoded.join(stored(layout), "key").mapInArrow(
        lambda batches: _attach_token_ids(batches, id_bytes),
        "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, sequence_id bigint, "
        "offset bigint, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``length``, the start ``offsets`` of its pieces, and padded ``ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sorted_pieces["offset"].alias("offsets"),
        F.rpad(concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )


def _build_queues(
    doc_sizes: DataFrame, window: int, weights: Mapping[str | None, float] | None
) -> DataFrame:
    """Compute each queue's document count, total token cost in ``credits``, and per-round ``quantum``."""
    weight = F.col("tokens")
    if weights is not None:
        weight_cases = [
            F.when(F.col("queue") == null_safe_join_key(F.lit(name)), float(value))
            for name, value in weights.items()
        ]
        weight = F.coalesce(
            *weight_cases,
            F.raise_error(F.concat(F.lit("no weight for source"), "queue")),
        )
    totals = doc_sizes.groupBy("queue").agg(
        F.count("*").alias("documents"), F.sum("doc_tokens").alias("tokens")
    )
    share = weight / (totals.agg(F.sum(weight)).first()[0] or 1)
    return totals.select(
        "queue",
        "documents",
        (F.col("tokens") * CREDITS_PER_TOKEN).alias("credits"),
        F.ceil(share * (window * CREDITS_PER_TOKEN)).alias("quantum"),
    )


def _schedule_turns(queued_docs: DataFrame, shortest_turn: int) -> DataFrame:
    """Split each document into one piece per turn of its queue, and assign each turn its ``round``."""
    turn_cost = F.greatest("quantum", F.lit(shortest_turn * CREDITS_PER_TOKEN))
    doc_start = F.col("queued_at")
    turn = F.col("turn")
    doc_end = doc_start + F.col("doc_tokens")

    def get_turn_index(token_count: Column) -> Column:
        return int_divide(token_count * CREDITS_PER_TOKEN - 1, turn_cost)

    def get_turn_offset(turn_index: Column) -> Column:
        accrued_credits = turn_index * turn_cost
        deficit = accrued_credits % CREDITS_PER_TOKEN
        return int_divide(accrued_credits - deficit, CREDITS_PER_TOKEN)

    start = F.greatest(doc_start, get_turn_offset(turn))
    stop = F.least(doc_end, get_turn_offset(turn + 1))
    round_index = int_divide(
        F.least((turn + 1) * turn_cost, F.col("credits")) - 1, F.col("quantum")
    )
    turns = F.explode(
        F.sequence(get_turn_index(doc_start + 1), get_turn_index(doc_end))
    )
    piece_columns = {
        "round": round_index,
        "start": start - doc_start,
        "length": stop - start,
    }
    return (
        queued_docs.withColumn("turn", turns)
        .withColumns(piece_columns)
        .select("key", "queue", "queued_at", *piece_columns)
    )


def _split_at_window_boundaries(scheduled_pieces: DataFrame, window: int) -> DataFrame:
    piece_start = F.col("sent_at")
    window_start = F.col("sequence_id") * window
    piece_end = piece_start + F.col("length")
    start = F.greatest(piece_start, window_start)
    stop = F.least(piece_end, window_start + window)
    sequence_ids = F.explode(
        F.sequence(int_divide(piece_start, window), int_divide(piece_end - 1, window))
    )
    return scheduled_pieces.withColumn("sequence_id", sequence_ids).withColumns(
        {
            "start": F.col("start") + start - piece_start,
            "length": stop - start,
            "offset": start - window_start,
        }
    )


def _attach_token_ids(
    batches: Iterator[pa.RecordBatch], id_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Attach token ids to each piece. Pieces are sorted and cover their document, so only the offsets change."""
    for batch in batches:
        for start, stop in slice_bounds(
            batch["doc_tokens"].to_numpy(), _TOKENS_PER_BATCH
        ):
            batch_slice = batch[start:stop]
            pieces = batch_slice["pieces"].flatten()
            parent_docs = batch_slice.select(["doc_id", "source", "doc_tokens"]).take(
                pc.list_parent_indices(batch_slice["pieces"])
            )
            ids_uint32 = (
                flatten_bytes(batch_slice["ids"])[0]
                .view(f"<u{id_bytes}")
                .astype(np.dtype("<u4"))
            )
            ids = binary_array(
                ids_uint32, sizes_to_offsets(pieces.field("length").to_numpy())
            )
            yield pa.record_batch(
                [*parent_docs.columns, *pieces.flatten(), ids],
                [*parent_docs.column_names, *_PIECE_COLUMNS, "ids"],
            )
