"""Lempel-Ziv phrase fingerprints for estimating compression-based text similarity.

Based on Raff and Nicholas, "An alternative to NCD for large sequences, Lempel-Ziv Jaccard distance"
(KDD 2017). A text is parsed by repeatedly taking the shortest unseen phrase. Its signature is a bottom-k
sketch of the phrase hashes, and comparing two signatures estimates the phrase sets' Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.columns import ColumnOrName
from gatetally.llm.corpus import text_or_empty

SIGNATURE_SIZE = 128


def extract_lz_phrases(text: str) -> set[str]:
    """Return the text's Lempel-Ziv phrase dictionary. An incomplete trailing phrase is already in the set."""
    seen: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    return seen


def with_signatures(
    df: DataFrame, text_cols: Sequence[str] = ("text",), size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add ``<name>_signature`` for each text column, holding its ``size`` smallest phrase hashes in ascending order.

    Identical texts, including duplicate rows, get identical signatures and are parsed once per batch,
    even across columns. NULL and empty texts get an empty signature, and long texts are not truncated.
    Other columns pass through unless a signature column overwrites them. Empty input gives empty output.
    """

    @F.arrow_udf("array<array<int>>")
    def compute_signatures(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        sketches = pa.array(
            [_signature(text.as_py(), size) for text in encoded.dictionary],
            pa.list_(pa.int32()),
        )
        indices = encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(indices) + 1, len(columns), np.int32),
            sketches.take(indices),
        )

    signatures = compute_signatures(*map(text_or_empty, text_cols))
    return df.withColumns(
        {f"{name}_signature": signatures[index] for index, name in enumerate(text_cols)}
    )


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two signatures' phrase sets. Returns 1 if both are empty.

    The smallest hashes of the union are a uniform sample of it. The estimate is the fraction found in both.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    intersection_size = F.size(
        F.array_intersect(sample, F.array_intersect(left, right))
    )
    return F.coalesce(F.try_divide(intersection_size, F.size(sample)), F.lit(1.0))


def fingerprint(signature: ColumnOrName) -> Column:
    """Encode a signature as a string with eight lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0")), ""
        )
    )


def _signature(text: str, size: int) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, extract_lz_phrases(text))),
        np.uint64,
    )
    hashes = np.sort((hashes >> 33).astype(np.int32))
    return hashes[np.diff(hashes, prepend=-1) != 0][:size].copy()
