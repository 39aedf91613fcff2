"""Text batches stored as flat byte or word arrays to avoid per-word Python overhead."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tianguis.llm.arrays import to_binary_array, lengths_to_offsets


def byte_class(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a 256-entry lookup table with 1 for bytes that satisfy ``predicate`` and 0 otherwise."""
    return bytes(predicate(bytes([value])) for value in range(256))


NOT_WHITE_SPACE = byte_class(lambda byte: not byte.isspace())
# All non-ASCII characters are treated as letters.
LETTERS_AND_DIGITS = byte_class(lambda byte: byte.isalnum() or not byte.isascii())

# Latin-1 no-break space and punctuation, plus dashes, quotes and spaces from the General Punctuation block.
TYPOGRAPHIC_MARKS = re.compile(rb"\xc2[\xa0\xa1\xab\xbb\xbf]"), re.compile(
    rb"\xe2\x80[\x80-\xbf]"
)
DOUBLE_QUOTES = {quote.encode() for quote in "«»“”„"}


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a text batch. ``codes`` are indices into the batch's ``vocabulary``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    first_bytes: np.ndarray

    def each(
        self, func: Callable[[bytes], object], dtype: np.dtype | type
    ) -> np.ndarray:
        """Map ``func`` over all words, evaluating it once per distinct word."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(func, distinct_words), dtype, len(distinct_words))[
            self.codes
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.each(xxhash.xxh3_64_intdigest, np.uint64)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as one contiguous UTF-8 buffer with offsets."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        """The buffer as a ``uint8`` array."""
        return np.frombuffer(self.raw, np.uint8)

    def split(self) -> list[bytes]:
        """Split the buffer into individual texts."""
        return [self.raw[start:stop] for start, stop in pairwise(self.bounds.tolist())]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def with_plain_marks(self) -> "Texts":
        """Convert typographic double quotes to ASCII and other typographic marks to spaces, preserving byte offsets."""
        raw = self.raw
        for pattern in TYPOGRAPHIC_MARKS:
            raw = pattern.sub(
                lambda match: (b'"' if match[0] in DOUBLE_QUOTES else b"").ljust(
                    len(match[0])
                ),
                raw,
            )
        return Texts(raw, self.bounds)

    def is_in(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def words(self, word_bytes: bytes) -> EncodedWords:
        """Tokenize into maximal runs of bytes in a ``byte_class``. Words never cross text boundaries."""
        is_word_byte = self.is_in(word_bytes)
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        stops = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        word_buffer = self.raw.translate(
            None, bytes(value for value in range(256) if not word_bytes[value])
        )
        encoded = to_binary_array(
            word_buffer, lengths_to_offsets(stops - starts)
        ).dictionary_encode()
        return EncodedWords(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, self.bounds),
            starts,
        )
