"""Build suffix arrays for individual text shards and merge them across shards.

Follows Larsson and Sadakane, "Faster suffix sorting" (2007), and Kasai et al., "Linear-time
longest-common-prefix computation in suffix arrays and its applications" (2001).
"""

from __future__ import annotations

import numpy as np

from gatetally.llm.batches import expand_counts, is_run_start, windows

_WORD_BYTES = 8
_LANE = 32


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, in lexicographic order of the suffixes.

    Uses prefix doubling, starting from groups that share their first eight bytes. Each round sorts a
    group by the ranks of the suffixes ``depth`` bytes ahead, and skips groups that are already sorted.
    """
    size = len(data)
    order = np.arange(size)
    group_rank = np.empty(size, np.int64)
    unsorted = np.arange(size)
    keys = _read_words(data, ">u8")[:size]
    depth = _WORD_BYTES
    while len(unsorted):
        key_order = np.argsort(keys)
        suffixes = order[unsorted][key_order]
        is_group_start = is_run_start(keys[key_order])
        order[unsorted] = suffixes
        group_rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, unsorted, 0)
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unsorted = unsorted[is_tied]
        suffixes = suffixes[is_tied]
        # Among suffixes that end within ``depth`` bytes, shorter ones sort first.
        next_pos = suffixes + depth
        next_rank = np.where(
            next_pos < size,
            size + group_rank.take(next_pos, mode="clip"),
            size - 1 - suffixes,
        )
        keys = group_rank[suffixes] * 2 * size + next_rank
        depth = depth * 2
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor, up to ``limit``.

    The LCP at text position ``i`` is at least the LCP at ``i - 1`` minus one, so comparison resumes from
    there. The text is split into lanes to vectorize these steps, comparing eight bytes at a time.
    """
    size, words = len(data), _read_words(data, "<u8")
    predecessors = np.full(size, size)
    lcp = np.zeros(size, np.int64)
    predecessors[order[1:]] = order[:-1]
    for step in range(min(_LANE, size)):
        pos = np.arange(step, size, _LANE)
        prev_pos = predecessors[step::_LANE]
        max_len = np.minimum(limit, size - np.maximum(pos, prev_pos))
        match_len = (
            np.maximum(lcp[pos - 1] - 1, 0) if step else np.zeros(len(pos), np.int64)
        )
        lanes = np.flatnonzero(match_len < max_len)
        while len(lanes):
            diff_bits = (
                words[pos[lanes] + match_len[lanes]]
                ^ words[prev_pos[lanes] + match_len[lanes]]
            )
            match_len[lanes] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            lanes = lanes[(diff_bits == 0) & (match_len[lanes] < max_len[lanes])]
        lcp[step::_LANE] = np.minimum(match_len, max_len)
    return lcp[order]


class MergedShards:
    """Sorted index of the distinct fixed-length substrings in the shards added so far, each with its minimum rank."""

    def __init__(self, length: int) -> None:
        self._length = length
        self._strings = np.empty(0, f"S{length}")
        self._ranks = np.empty(0, np.int64)

    def add(
        self, data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Merge a shard of passages into the index. Its ranks must not be lower than any in earlier shards.

        Returns a mask over the passages' substrings, in text order, marking those that also occur at a lower rank.
        """
        passage_idx, shift = expand_counts(np.diff(offsets) - self._length + 1)
        substring_idx = np.full(len(data), -1)
        substring_idx[offsets[passage_idx] + shift] = np.arange(len(passage_idx))

        order = suffix_array(data)
        group_ids = np.cumsum(lcp_array(data, order, self._length) < self._length)
        is_within_passage = substring_idx[order] >= 0
        order = order[is_within_passage]
        is_group_start = is_run_start(group_ids[is_within_passage])
        substring_ranks = ranks[passage_idx[substring_idx[order]]]
        distinct_substrings = windows(data, self._strings.dtype)[order[is_group_start]]
        min_ranks = self._merge(
            distinct_substrings,
            np.minimum.reduceat(substring_ranks, np.flatnonzero(is_group_start)),
        )

        is_duplicate = np.empty(len(passage_idx), bool)
        is_duplicate[substring_idx[order]] = (
            min_ranks[np.cumsum(is_group_start) - 1] < substring_ranks
        )
        return is_duplicate

    def _merge(self, substrings: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Merge sorted substrings into the index by binary search and return their minimum ranks."""
        positions = np.searchsorted(self._strings, substrings)
        exists = positions < len(self._strings)
        exists[exists] = self._strings[positions[exists]] == substrings[exists]
        ranks[exists] = self._ranks[positions[exists]]
        self._strings = np.insert(
            self._strings, positions[~exists], substrings[~exists]
        )
        self._ranks = np.insert(self._ranks, positions[~exists], ranks[~exists])
        return ranks


def _read_words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a 64-bit word at every byte offset, zero-padding past the end."""
    return windows(np.pad(data, (0, _WORD_BYTES)), dtype).astype(np.uint64)
