"""Encode text batches as token ids using a ``tokenizers`` JSON file."""

import codecs
import json
import os
import re
from itertools import repeat
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tianguis.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tianguis.llm.texts import Texts, byte_class

MAX_CACHE_BYTES = 6 << 20

SPACE_OR_NEWLINE = byte_class(lambda byte: byte in b" \n")
VISIBLE_ASCII = byte_class(lambda byte: b"!" <= byte <= b"~")
ASCII_LETTER = byte_class(bytes.isalpha)
PUNCTUATION = byte_class(lambda byte: b"!" <= byte <= b"~" and not byte.isalnum())
# UTF-8 lead bytes for U+00C0 to U+07FF, a range of two-byte characters that contains no whitespace.
TWO_BYTE_LETTER = byte_class(lambda byte: b"\xc3" <= byte <= b"\xdf")
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level BPE maps visible bytes to their Latin-1 characters, and all others to U+0100 onwards.
INVISIBLE_BYTES = [
    value for value in range(256) if chr(value) == " " or not chr(value).isprintable()
]
BYTE_TO_UNICODE = "".join(
    chr(256 + INVISIBLE_BYTES.index(value) if value in INVISIBLE_BYTES else value)
    for value in range(256)
)


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def _splits_at_words(config: dict) -> bool:
    """Check for standard byte-level BPE, which never merges a visible character with the whitespace after it."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in config["added_tokens"])
    )


def _word_bounds(texts: Texts) -> np.ndarray:
    """Return byte offsets that are always byte-level BPE token boundaries, regardless of the surrounding text."""
    is_visible = texts.is_in(VISIBLE_ASCII)
    ends_visible_char = is_visible.copy()
    ends_visible_char[1:] |= texts.is_in(TWO_BYTE_LETTER)[:-1]
    is_boundary = np.zeros(len(texts.raw) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & texts.is_in(SPACE_OR_NEWLINE)[1:]
    is_boundary[1:-1] |= (
        is_boundary[:-2] & (texts.data[:-1] == ord("\n")) & is_visible[1:]
    )
    is_boundary[1:-1] |= texts.is_in(ASCII_LETTER)[:-1] & texts.is_in(PUNCTUATION)[1:]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Batch encoder that adds no special tokens and treats special-token strings in the input as ordinary text.

    Byte-level BPE encodes each word independently, so its token ids are cached per word. This
    produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(tokenizer_json))
        self._forget()

    def _forget(self) -> None:
        self._entries: dict[bytes, int] = {}
        self._ids, self._bounds, self._n_bytes = (
            np.zeros(0, np.int32),
            np.zeros(1, np.int64),
            0,
        )

    def _learn(self, words: list[bytes]) -> None:
        tokenize = self._tokenizer.model.tokenize
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        ids, stops = [], []
        for word in words:
            text = word.decode()
            if LATIN_WORD.fullmatch(text):
                ids += [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(word, "strict", BYTE_TO_UNICODE)[0]
                    )
                ]
            else:
                ids += [
                    token.id
                    for piece, _ in pre_tokenize(text)
                    for token in tokenize(piece)
                ]
            stops.append(len(ids))
        self._entries.update(
            zip(
                words,
                range(len(self._entries), len(self._entries) + len(words)),
                strict=True,
            )
        )
        self._bounds = np.append(self._bounds, len(self._ids) + np.array(stops))
        self._ids = np.append(self._ids, np.array(ids, np.int32))
        self._n_bytes += sum(map(len, words))

    def _encode_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        word_offsets = _word_bounds(texts)
        words = to_binary_array(texts.raw, word_offsets).dictionary_encode()

        if self._n_bytes > MAX_CACHE_BYTES:
            self._forget()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        cache_idx = np.fromiter(
            map(self._entries.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = np.flatnonzero(cache_idx < 0)
        if len(cache_misses):
            cache_idx[cache_misses] = len(self._entries) + np.arange(len(cache_misses))
            self._learn(distinct_words[cache_misses].tolist())

        codes = words.indices.to_numpy()
        starts = self._bounds[cache_idx][codes]
        lengths = (self._bounds[cache_idx + 1] - self._bounds[cache_idx])[codes]
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, texts.bounds)],
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        if self._by_word:
            return self._encode_words(texts)
        decoded_texts = [text.decode() for text in texts.split()]
        encodings = self._tokenizer.encode_batch_fast(
            decoded_texts, add_special_tokens=False
        )
        ids = [np.array(encoding.ids, np.int32) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )
