"""Encode text with a ``tokenizers`` file, caching token ids so each word is encoded only once."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stargauge.llm.arrays import lengths_to_offsets
from stargauge.llm.texts import to_utf8_bytes, to_binary_array, flatten_bytes

ID_TYPE = np.dtype("<u4")

_DEFAULT_FILE = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 32 << 20
# Any byte-level tokenizer treats a match as one word: these are letters in every Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
_WORDS_PER_CALL = 32
# The NUL byte and its representation in a byte-level vocabulary.
_SEPARATOR, _SEPARATOR_TOKEN = "\0", "\u0100"

# Bit flags that classify a character by its first UTF-8 byte. Four lead bytes are excluded because
# they may start non-ASCII whitespace.
_LETTER = 1
_ASCII_OTHER = 2
_WHITE = 4
_BREAK = 8
_VISIBLE = 16
_BYTE_CLASSES = np.array(
    [
        (_LETTER if char.isalpha() else _ASCII_OTHER * char.isascii())
        | (_WHITE | _BREAK * (char != b" ")) * char.isspace()
        | _VISIBLE
        * (b" " < char < b"\x7f" or char >= b"\xc2" and char not in b"\xc2\xe1\xe2\xe3")
        for char in (bytes([byte]) for byte in range(256))
    ],
    np.uint8,
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, by default the byte-level BPE in ``$TOKENIZER_DIR``.

    The contents are serialized with the job, so only the driver needs the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)).read_text(
        "utf-8"
    )


class Encoder:
    """A caching, several times faster ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across words, so texts are split at boundaries where
    the tokenizer is guaranteed to split too, and each segment's token ids are cached. Texts are
    encoded unsplit with any other tokenizer, or if they contain a special token.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._splits_words = _is_plain_byte_level(config)
        self._special_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        data, offsets = flatten_bytes(texts)
        boundaries = self._cuts(texts, data, offsets)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        id_offsets = (
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize
        )
        ids = np.insert(ids.view(np.uint32), id_offsets[1:], end_id).astype(
            ID_TYPE, copy=False
        )
        return ids, id_offsets + np.arange(len(id_offsets))

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets of the segment boundaries.

        Splits after a run of letters and before the last whitespace character preceding a word.
        Also splits after that character unless it is a space.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_words and len(data):
            byte_classes = _BYTE_CLASSES.take(data)
            before = byte_classes[:-1]
            after = byte_classes[1:]
            is_visible = (after & _VISIBLE) > 0
            is_boundary[1:-1] = ((before & _LETTER) > 0) & ((after & _ASCII_OTHER) > 0)
            is_boundary[1:-1] |= ((before & _BREAK) > 0) & is_visible
            is_boundary[:-2] |= ((before & _WHITE) > 0) & is_visible
            for token in self._special_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
            # Trailing whitespace must not be split as if it preceded the next text's first word.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return each distinct segment's token ids as a binary value, encoding any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._pieces, self._ids = self._pieces[:0], self._ids[:0]
        cache_indices = (
            pc.index_in(segments, self._pieces).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        texts = segments.take(misses).view(pa.large_string())
        is_word = pc.and_(
            pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN), self._splits_words
        )
        is_word = is_word.to_numpy(zero_copy_only=False)
        ids = self._encode_words(texts.filter(is_word)), self._encode_whole(
            texts.filter(~is_word)
        )
        misses = np.append(misses[is_word], misses[~is_word])
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, segments.take(misses)])
        self._ids = pa.concat_arrays([self._ids, *ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Batch-encode words without regex splitting, delimited by a byte that BPE never merges."""
        words = words.to_pylist()
        starts = range(0, len(words), _WORDS_PER_CALL)
        batches = [
            _SEPARATOR.join(words[i : i + _WORDS_PER_CALL]) + _SEPARATOR for i in starts
        ]
        ids = np.fromiter(
            chain.from_iterable(_encode_sequentially(self._unsplit, batches)), np.uint32
        )
        is_separator = ids == self._unsplit.token_to_id(_SEPARATOR_TOKEN)
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return to_binary_array(ids[~is_separator], np.append(0, end_offsets))

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
        id_lists = list(_encode_sequentially(self._tokenizer, decoded))
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return to_binary_array(
            ids, lengths_to_offsets([len(text_ids) for text_ids in id_lists])
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if _SEPARATOR_TOKEN in token]
        == [_SEPARATOR_TOKEN]
    )


def _encode_sequentially(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    """Encode one text at a time so that ``tokenizers`` uses only the task's single core."""
    for text in texts:
        yield tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
