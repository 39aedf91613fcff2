"""Convert texts to templates by replacing possible question parameters with typed placeholders (slots)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tianguis.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
    concat_ranges,
    mix64,
)

GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))

# A word's kind is stored in the low bits of its hash.
PLAIN, NUMBER, UNIT, NAME, PRONOUN = range(5)
KIND_BITS = np.uint64(7)

# Each view masks all kinds up to and including its own value. Names are detected by capitalisation, so the
# views that leave names unmasked still match a text whose case was changed.
VIEWS = (PLAIN, UNIT, PRONOUN)

# English number words, measurement and currency units, personal pronouns, and common sentence starters.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen half twice""".split()
UNIT_SYMBOLS = "mm cm km ft yd mg kg lb lbs oz ml mph kph sec min hr hrs usd eur percent feet inches".split()
UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile gram
    kilogram ounce pound ton liter litre gallon cup second minute hour day week month year degree cent dollar euro
    peso""".split()
PRONOUNS = "he him his she her hers".split()
SENTENCE_STARTERS = """a after an and at but each find for from given how i if in is it on suppose that the then there they this
    to we what when where which who why you""".split()

KINDS = (
    dict.fromkeys(SENTENCE_STARTERS, PLAIN)
    | dict.fromkeys(NUMBER_WORDS, NUMBER)
    | dict.fromkeys(
        [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)], UNIT
    )
    | dict.fromkeys(PRONOUNS, PRONOUN)
)


def typed_hash(word: bytes) -> int:
    """Hash the case-folded word and store its kind in the low bits."""
    decoded = word.decode(errors="replace")
    casefolded = decoded.casefold()
    kind = KINDS.get(
        casefolded,
        NAME if decoded[0].isupper() else NUMBER if decoded[0].isdigit() else PLAIN,
    )
    return xxhash.xxh3_64_intdigest(casefolded.encode()) >> 3 << 3 | kind


@dataclass(frozen=True)
class Templates:
    """One template view of a text batch. Consecutive masked words of the same kind, such as ``3.5``, share a slot.

    For each token, ``symbols`` holds its template symbol (shared by all slots of a kind), ``values`` its content
    hash, and ``words_before`` its word offset. ``bounds`` holds the token offsets of the texts.
    """

    view: int
    symbols: np.ndarray
    values: np.ndarray
    is_slot: np.ndarray
    words_before: np.ndarray
    bounds: np.ndarray

    @classmethod
    def views(
        cls, hashes: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator["Templates"]:
        """Yield each template view of the texts, given the ``typed_hash`` of every word."""
        kinds = (hashes & KIND_BITS).astype(np.uint8)
        values = hashes & ~KIND_BITS
        for view in VIEWS:
            slot_kinds = kinds * (kinds <= view)
            is_token_start = np.append(
                (slot_kinds == PLAIN) | run_start_mask(slot_kinds), True
            )
            is_token_start[text_offsets] = True
            word_offsets = np.flatnonzero(is_token_start)
            token_values = values[is_token_start[:-1]]
            token_kinds = slot_kinds[is_token_start[:-1]]
            continuation_idx = np.flatnonzero(~is_token_start)
            np.add.at(
                token_values,
                word_offsets.searchsorted(continuation_idx) - 1,
                mix64(values[continuation_idx]),
            )
            is_slot = token_kinds != PLAIN
            symbols = np.where(is_slot, token_kinds, token_values)
            yield cls(
                view,
                symbols,
                token_values,
                is_slot,
                word_offsets,
                word_offsets.searchsorted(text_offsets),
            )

    @cached_property
    def _plain_before(self) -> np.ndarray:
        return lengths_to_offsets(~self.is_slot)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums for the polynomial rolling hash, and the inverse powers that make it position-independent."""
        prefix_sums = np.zeros(len(self.symbols) + 1, np.uint64)
        np.cumsum(
            self.symbols * np.full(len(self.symbols), GOLDEN_GAMMA).cumprod(),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.full(len(prefix_sums), GOLDEN_INVERSE).cumprod()

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash the symbols of each window in constant time, regardless of its width."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def n_plain(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Count the non-slot tokens in each window."""
        return self._plain_before[stops] - self._plain_before[starts]

    def slot_heavy(self, width: int) -> np.ndarray:
        """Flag the sliding windows that are more than half slots, and so too generic to match on their own."""
        return 2 * (self._plain_before[width:] - self._plain_before[:-width]) < width

    def widened(
        self, starts: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (starts, stops) of slot-heavy windows, expanded to contain ``ceil(width / 2)`` plain words.

        Each window is expanded once to the right and once to the left, since a question may end on either side.
        """
        plain_idx = np.flatnonzero(~self.is_slot)
        min_plain = (width + 1) // 2
        last = self._plain_before[starts] + min_plain - 1
        first = self._plain_before[starts + width] - min_plain
        yield starts[last < len(plain_idx)], plain_idx[last[last < len(plain_idx)]] + 1
        yield plain_idx[first[first >= 0]], starts[first >= 0] + width

    def windows(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Build columns for the windows contained in a single text. Only the plain view emits slot-free windows."""
        row = self.bounds.searchsorted(starts, "right") - 1
        n_slots = stops - starts - self.n_plain(starts, stops)
        is_valid = (stops <= self.bounds[row + 1]) & (
            (n_slots > 0) | (self.view == PLAIN)
        )
        starts = starts[is_valid]
        stops = stops[is_valid]
        row = row[is_valid]
        token_idx = concat_ranges(starts, stops - starts)
        text_start = self.words_before[self.bounds[row]]
        return {
            "row": row,
            "view": np.full(len(row), self.view),
            "width": stops - starts,
            "window": self.hashes(starts, stops).view(np.int64),
            "place": starts - self.bounds[row],
            "slots": to_list_array(
                self.values[token_idx[self.is_slot[token_idx]]].view(np.int64),
                lengths_to_offsets(n_slots[is_valid]),
            ),
            "first_word": self.words_before[starts] - text_start,
            "last_word": self.words_before[stops] - text_start - 1,
            "n_words": self.words_before[self.bounds[row + 1]] - text_start,
        }
