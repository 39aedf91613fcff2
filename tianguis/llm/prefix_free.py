"""Suffix array construction for repetitive text using prefix-free parsing.

A rolling hash selects trigger strings, and each phrase extends from one trigger through the next. No
phrase suffix longer than a trigger can be a proper prefix of another such suffix. Text suffixes can
therefore be ordered by their phrase suffixes, with ties broken by the rest of the parse. Only the
distinct phrases are sorted byte by byte.

See Boucher et al., "Prefix-free parsing for building big BWTs", 2019.
"""

import numpy as np
from numpy.lib.stride_tricks import as_strided

from tianguis.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    sorted_distinct,
)
from tianguis.llm.texts import Texts

TRIGGER_BYTES = 8
MEAN_PHRASE_BYTES = 32


def _read_uint64_windows(raw: bytes) -> np.ndarray:
    """Read the eight bytes at every offset as a little-endian integer, zero-padding past the end."""
    padded = np.frombuffer(raw + bytes(16 - len(raw) % 8), "<u8")
    return as_strided(padded, (len(raw) + 1,), (1,), writeable=False)


def rolling_hashes(raw: bytes, width: int) -> np.ndarray:
    """Compute a polynomial hash of every window of ``width`` bytes. Only the high bits are well mixed."""
    hashed_bytes = min(width, 8)
    hashes = (
        _read_uint64_windows(raw)[: max(0, len(raw) - hashed_bytes + 1)]
        << np.uint64(64 - 8 * hashed_bytes)
    ) * GOLDEN_GAMMA
    hashes ^= hashes >> np.uint64(32)
    while hashed_bytes < width:
        step = min(hashed_bytes, width - hashed_bytes)
        hashes = (
            hashes[:-step]
            * np.uint64(pow(int(GOLDEN_GAMMA), hashed_bytes + 1, 1 << 64))
            + hashes[step:]
        )
        hashed_bytes += step
    return hashes


def _remaining_bytes(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(values)) * run_start_mask(values))


def suffix_ranks(
    keys: np.ndarray, suffix_lengths: np.ndarray, prefix_length: int, depth: int
) -> np.ndarray:
    """Rank suffixes by prefix doubling. Suffixes with the same first ``depth`` symbols share a rank.

    ``keys`` are the sort keys for the first ``prefix_length`` symbols of each suffix.
    """
    n = len(keys)
    tied = np.argsort(keys)
    keys = keys[tied]
    prev_rank = np.zeros(n, np.int64)
    rank = np.empty(n, np.int64)
    while True:
        rank[tied] = prev_rank + _run_starts(keys) - _run_starts(prev_rank)
        is_boundary = np.append(run_start_mask(keys), True)
        tied = tied[
            ~(is_boundary[:-1] & is_boundary[1:])
            & (suffix_lengths[tied] >= prefix_length)
        ]
        if prefix_length >= depth or not len(tied):
            return rank
        step = min(prefix_length, depth - prefix_length)
        keys = rank[tied] * (n + 1) + np.where(
            suffix_lengths[tied] > step, rank.take(tied + step, mode="clip") + 1, 0
        )
        order = np.argsort(keys, kind="stable")
        tied, keys = tied[order], keys[order]
        prev_rank = keys // (n + 1)
        prefix_length += step


def _byte_suffix_ranks(strings: Texts, depth: int) -> np.ndarray:
    """Compute ``suffix_ranks`` for byte strings. The initial key packs up to seven bytes and their count."""
    suffix_lengths = _remaining_bytes(strings.bounds)
    prefix_length = min(depth, 7)
    key_lengths = np.minimum(suffix_lengths, prefix_length).astype(np.uint64)
    unused_bits = np.uint64(64) - np.uint64(8) * key_lengths
    keys = (
        _read_uint64_windows(strings.raw)[:-1].byteswap() >> unused_bits << unused_bits
        | key_lengths
    )
    return suffix_ranks(keys, suffix_lengths, prefix_length, depth)


def _common_prefix_lengths(
    raw: bytes, a: np.ndarray, b: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length at each pair of offsets ``a`` and ``b``, capped at ``limit``."""
    words = _read_uint64_windows(raw)
    lcp = np.zeros(len(a), np.int64)
    active = np.flatnonzero(limit > 0)
    while len(active):
        diff_bits = words[a[active] + lcp[active]] ^ words[b[active] + lcp[active]]
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        active = active[(diff_bits == 0) & (lcp[active] < limit[active])]
    return np.minimum(lcp, limit)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, default: int
) -> np.ndarray:
    """Return the minimum of ``values[start:stop]`` for each range, using two overlapping power-of-two spans."""
    minima = np.full(len(starts), default)
    span = 1
    active = np.flatnonzero(stops > starts)
    while len(active):
        is_covered = stops[active] - starts[active] < 2 * span
        resolved = active[is_covered]
        active = active[~is_covered]
        minima[resolved] = np.minimum(
            values[starts[resolved]], values[stops[resolved] - span]
        )
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return minima


class PrefixFreeParse:
    """Texts encoded as a phrase dictionary and a parse, with the suffixes of both sorted up to ``depth`` bytes."""

    def __init__(
        self,
        texts: Texts,
        depth: int,
        trigger_bytes: int = TRIGGER_BYTES,
        modulus: int = MEAN_PHRASE_BYTES,
    ):
        self._texts = texts
        self._depth = depth
        self._trigger_bytes = trigger_bytes

        triggers = np.flatnonzero(
            rolling_hashes(texts.raw, trigger_bytes)
            <= np.iinfo(np.uint64).max // modulus
        )
        triggers = triggers[
            triggers + trigger_bytes <= texts.bounds[texts.text_of(triggers) + 1]
        ]
        boundaries = sorted_distinct(np.concatenate([triggers, texts.bounds]))
        self._starts = boundaries[:-1]
        self._text_ends = texts.bounds[texts.text_of(self._starts) + 1]
        self._stops = np.minimum(boundaries[1:] + trigger_bytes, self._text_ends)

        lengths = self._stops - self._starts
        phrases = to_binary_array(
            texts.data[concat_ranges(self._starts, lengths)],
            lengths_to_offsets(lengths),
        ).dictionary_encode()
        self.dictionary = Texts.of(phrases.dictionary)
        self.parse = phrases.indices.to_numpy()

        self._dictionary_rank = _byte_suffix_ranks(self.dictionary, depth)
        self._entries = self.dictionary.bounds[self.parse]
        remaining_phrases = np.searchsorted(self._starts, self._text_ends) - np.arange(
            len(self.parse)
        )
        self._parse_rank = suffix_ranks(
            self._dictionary_rank[self._entries], remaining_phrases, 1, depth
        )

    def _parse_lcp(self) -> np.ndarray:
        """Return the LCP length in bytes between adjacent suffixes in the parse's suffix array."""
        order = np.argsort(self._parse_rank)
        starts = self._starts[order]
        lengths = np.minimum(self._text_ends[order] - starts, self._depth)
        return _common_prefix_lengths(
            self._texts.raw,
            starts[:-1],
            starts[1:],
            np.minimum(lengths[:-1], lengths[1:]),
        )

    def suffix_array(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort positions by their next ``depth`` bytes, which must lie within a single text.

        Returns the sorted positions and, for all but the first, whether their bytes match the previous position's.
        """
        phrase_idx = np.searchsorted(self._starts, positions, "right") - 1
        head_rank = self._dictionary_rank[
            self._entries[phrase_idx] + positions - self._starts[phrase_idx]
        ]
        tail_rank = self._parse_rank.take(phrase_idx + 1, mode="clip")
        order = np.argsort(head_rank * len(self.parse) + tail_rank)
        positions = positions[order]
        phrase_idx = phrase_idx[order]
        head_rank = head_rank[order]
        tail_rank = tail_rank[order]

        matches_prev = head_rank[1:] == head_rank[:-1]
        head_bytes = (self._stops[phrase_idx] - positions)[1:]
        unresolved = np.flatnonzero(matches_prev & (head_bytes < self._depth))
        tail_bytes = _range_minima(
            self._parse_lcp(),
            tail_rank[unresolved],
            tail_rank[unresolved + 1],
            self._depth,
        )
        matches_prev[unresolved] = (
            head_bytes[unresolved] - self._trigger_bytes + tail_bytes >= self._depth
        )
        return positions, matches_prev


def classify_windows(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start positions of the repeated and the distinct windows of ``width`` bytes.

    The first array holds every occurrence of each repeated window, and the second the first occurrence of
    each distinct window. Windows never span texts. At least one text must have ``width`` bytes or more.
    """
    window_starts = concat_ranges(
        texts.bounds[:-1], np.maximum(np.diff(texts.bounds) - width + 1, 0)
    )
    positions, matches_prev = PrefixFreeParse(texts, width).suffix_array(window_starts)
    repeated = positions[
        np.append(matches_prev, False) | np.append(False, matches_prev)
    ]
    distinct = np.minimum.reduceat(
        positions, np.flatnonzero(np.append(True, ~matches_prev))
    )
    return np.sort(repeated), np.sort(distinct)
