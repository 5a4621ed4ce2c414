"""Encode texts as token ids using a pretrained ``tokenizers`` file."""

from __future__ import annotations

import itertools
import json
import os
import re
from array import array
from dataclasses import dataclass
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gatetally.functions.columns import ColumnOrName
from gatetally.llm.batches import binary_array, flatten_bytes, iter_text_slices
from gatetally.llm.corpus import int_divide, text_or_empty

_DEFAULT_FILE = "byte_bpe_50k.json"
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64

# Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.array(
    [
        (
            0x100 + _NON_PRINTABLE_BYTES.index(byte)
            if byte in _NON_PRINTABLE_BYTES
            else byte
        )
        for byte in range(256)
    ],
    "<u2",
)

# The byte-level pre-tokenizer never splits words matching this pattern, so they can go directly to the BPE model.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]+$"
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,-.:;?'))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task, and its end-of-document token id."""

    definition: str
    end_id: int
    id_bytes: int
    wordwise: bool

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 1) -> Vocabulary:
        """Load a tokenizer file, defaulting to the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            definition,
            end_id,
            2 if max_id < 1 << 16 else 4,
            _uses_byte_level_split(json.loads(definition)),
        )

    def ids(self, text: ColumnOrName = "text") -> Column:
        """Encode a text as token ids followed by ``end_id``.

        Ids are packed as little-endian integers of ``id_bytes`` bytes each. NULL is treated as empty.
        """

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _CachingEncoder(self)
            for texts in batches:
                yield pa.concat_arrays(
                    [encoder.encode(chunk) for chunk in iter_text_slices(texts)]
                )

        return encode(text_or_empty(text))

    def count(self, ids: ColumnOrName) -> Column:
        """Return the number of tokens in a value produced by ``ids``."""
        return int_divide(F.length(ids), self.id_bytes)


class _CachingEncoder:
    """Caches token ids per word within a task, which is several times faster than encoding whole texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._dtype = np.dtype(f"<u{vocabulary.id_bytes}")
        self._known: dict[bytes, bytes] = {}
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _word_ends(data)
            if self._vocabulary.wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)

        encodings = np.array(list(map(self._known.get, distinct_words)), object)
        cache_misses = np.flatnonzero(np.equal(encodings, None))
        encodings[cache_misses] = self._encode_new(words.dictionary.take(cache_misses))
        if len(self._known) < _MAX_CACHED_WORDS:
            cacheable = cache_misses[
                pc.binary_length(words.dictionary).to_numpy()[cache_misses]
                <= _MAX_CACHED_WORD_LENGTH
            ]
            self._known.update(
                zip(distinct_words[cacheable], encodings[cacheable], strict=True)
            )

        ids, starts = flatten_bytes(
            pa.array(encodings, pa.large_binary()).take(words.indices)
        )
        doc_offsets = (
            starts[np.searchsorted(word_offsets, offsets)] // self._dtype.itemsize
        )
        terminated_ids = np.insert(
            ids.view(self._dtype), doc_offsets[1:], self._vocabulary.end_id
        )
        return binary_array(terminated_ids, doc_offsets + np.arange(len(doc_offsets)))

    def _encode_new(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        raw_bytes = data.tobytes()
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        plain_mask = (
            np.asarray(pc.match_substring_regex(words.cast(pa.string()), _PLAIN_WORD))
            & self._vocabulary.wordwise
        )
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode_batch_fast
        ids_per_word = (
            (
                [token.id for token in tokenize(byte_level_text[start:stop])]
                if is_plain
                else encode([raw_bytes[start:stop].decode()], add_special_tokens=False)[
                    0
                ].ids
            )
            for (start, stop), is_plain in zip(
                itertools.pairwise(offsets.tolist()), plain_mask.tolist(), strict=True
            )
        )
        typecode = self._dtype.char
        return np.fromiter(
            (array(typecode, ids).tobytes() for ids in ids_per_word), object, len(words)
        )


def _uses_byte_level_split(definition: dict) -> bool:
    """Check for standard byte-level pre-tokenization, where no token crosses a ``_word_ends`` boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens_are_plain = all(
        re.fullmatch(r"<[\w|/]+>", token["content"])
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in definition["added_tokens"]
    )
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return is_standard and definition["normalizer"] is None and added_tokens_are_plain


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets between a visible character and a space or newline, or a letter and punctuation."""
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    # There are no whitespace characters from U+00C0 to U+07FF.
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = (before | 0x20 >= ord("a")) & (before | 0x20 <= ord("z"))
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_word_end[1:-1] |= is_letter & _IS_PUNCTUATION.take(after)
    return is_word_end
