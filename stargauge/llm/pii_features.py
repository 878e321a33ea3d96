"""Tokenization and feature extraction for candidate PII segments.

Each segment has opening, closing and whole-segment features. Opening and closing features depend
only on one token and its neighbours, so they are computed per token rather than per segment.
"""

from collections.abc import Sequence

import numpy as np

from stargauge.llm.arrays import lengths_to_offsets, offsets_to_run_ids, concat_ranges
from stargauge.llm.crf import Lattice, encode_feature_columns
from stargauge.llm.pii_patterns import luhn_remainder
from stargauge.llm.pii_words import WORD_LISTS
from stargauge.llm.texts import hash_runs

MAX_ENTITY_TOKENS = 16
N_OPENING, N_CLOSING, N_WHOLE = 13, 8, 8

_MAX_ENTITY_GAPS = 8
# Padding positions between texts, so context features never cross a text boundary.
_CONTEXT_PADDING = 4
# Long tokens are hashed by prefix only, so API keys with a fixed prefix share a feature.
_LONG_TOKEN, _PREFIX = 20, 4
_SPACE, _LETTER, _SIGN = range(3)
# Bit offsets of the character-class counters packed into one integer per token.
_DIGIT, _UPPER, _NOT_HEX = 0, 21, 42


class Tokens:
    """The word, symbol and newline tokens of a batch of texts, indexed consecutively.

    ``starts`` and ``ends`` are code point offsets within each token's own text.
    """

    def __init__(self, texts: Sequence[str]):
        self._text = " ".join([*texts, ""])
        code_points = np.frombuffer(self._text.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        char_class, lowercased, counts = (
            table.take(code_points) for table in _build_character_tables(code_points)
        )
        continues_word = (char_class[1:] == _LETTER) & (char_class[:-1] == _LETTER)
        starts = np.flatnonzero(
            (char_class != _SPACE) & ~np.append(False, continues_word)
        )
        ends = (
            np.flatnonzero((char_class != _SPACE) & ~np.append(continues_word, False))
            + 1
        )

        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(starts, text_starts)
        self.text_of = offsets_to_run_ids(self.offsets)
        self._shift = text_starts.take(self.text_of)
        self.starts, self.ends = starts - self._shift, ends - self._shift
        self._places = np.arange(len(starts)) + _CONTEXT_PADDING * (self.text_of + 1)

        def pad(values: np.ndarray, fill_value: int = 0) -> np.ndarray:
            padded = np.full(
                len(starts) + _CONTEXT_PADDING * (len(texts) + 1),
                fill_value,
                values.dtype,
            )
            padded[self._places] = values
            return padded

        lengths, is_word, sums = (
            ends - starts,
            char_class.take(starts) == _LETTER,
            lengths_to_offsets(counts),
        )
        sums = sums.take(ends) - sums.take(starts)
        n_digits, n_upper, n_non_hex = (
            sums >> shift & 2**_UPPER - 1 for shift in (_DIGIT, _UPPER, _NOT_HEX)
        )
        is_number = n_digits == lengths
        starts_upper = counts.take(starts) >> _UPPER & 1
        case = np.where(
            n_upper > starts_upper, 2 + (n_upper + n_digits == lengths), starts_upper
        )
        shape = np.where(is_number, 20 + n_digits.clip(0, 20), 1 + case)
        shape += ((n_digits > 0) & ~is_number) * (4 + 4 * (n_non_hex == 0))
        shape = np.where(is_word, shape, 100 + code_points.take(starts))
        word_hashes = hash_runs(
            lowercased, starts, np.where(lengths < _LONG_TOKEN, ends, starts + _PREFIX)
        )
        capitalised = np.flatnonzero(case == 1)
        for list_index, list_hashes in enumerate(_WORD_LIST_HASHES):
            shape[
                capitalised[
                    np.isin(word_hashes.view(np.int64)[capitalised], list_hashes)
                ]
            ] = (50 + list_index)

        self._word = pad(np.where(is_number, shape, word_hashes.view(np.int64)))
        self._shape = pad(shape)
        self._is_word = pad(is_word, fill_value=True)
        self._sizes = pad(lengths * is_word)
        self._digits = pad(n_digits)
        self._gap = pad(starts != np.roll(ends, 1), fill_value=True)
        self._outline = self._shape * 2 + self._gap
        suffix_hashes = _combine_hashes(
            *(lowercased.take(ends - offset, mode="clip") for offset in (1, 2, 3))
        )
        self._ending = pad(suffix_hashes * (starts_upper & (lengths > 5)))
        positions = np.arange(len(self._word))
        self._word_before = np.append(
            0, np.maximum.accumulate(positions * self._is_word)[:-1]
        )

    def __len__(self) -> int:
        return len(self.starts)

    def segments(self, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token indices of all candidate segments ending at ``last``."""
        last, extent = last.repeat(MAX_ENTITY_TOKENS), np.tile(
            range(MAX_ENTITY_TOKENS), len(last)
        )
        in_text = last - extent >= self.offsets[self.text_of[last]]
        first, last = (last - extent)[in_text], last[in_text]
        first_pos, last_pos = self._places[first], self._places[last]
        is_valid_start = self._is_word[first_pos] | np.isin(
            self._shape[first_pos], [100 + ord(c) for c in "+("]
        )
        is_valid = (first == last) | is_valid_start & self._is_word[last_pos]
        first, last, first_pos, last_pos = (
            array[is_valid] for array in (first, last, first_pos, last_pos)
        )
        within_gap_limit = (
            _totals(first_pos, last_pos, self._gap)[0] - self._gap[first_pos]
            <= _MAX_ENTITY_GAPS
        )
        return first[within_gap_limit], last[within_gap_limit]

    def lattice(self) -> Lattice:
        """Build the lattice of candidate segments and features. Every text must have a token."""
        first, last = self.segments(np.arange(len(self)))
        return Lattice(self.offsets, first, last, self.features(first, last).T)

    def features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return a matrix with one row per feature template and one column per segment."""
        return np.vstack(
            [self.opening(first), self.closing(last), self._whole(first, last)]
        )

    def opening(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the boundary features of segments that start at the given tokens."""
        positions = self._places.take(token_indices)
        word, shape, outline = (
            _make_neighbour_getter(x, positions)
            for x in (self._word, self._shape, self._outline)
        )
        prev_pos = self._word_before.take(positions)
        prev2_pos = self._word_before.take(prev_pos)
        prev_word = self._word.take(prev_pos)
        prev2_word = self._word.take(prev2_pos)
        token_shape = shape(0)
        right_context = _combine_hashes(shape(0), outline(1), outline(2))
        features = [
            (word(0), token_shape),
            (token_shape, self._size_class(positions)),
            (self._ending.take(positions),),
            (prev_word,),
            (prev_word, token_shape),
            (prev_word, word(-1)),
            (prev2_word, prev_word),
            (prev2_word, token_shape),
            (self._word.take(self._word_before.take(prev2_pos)),),
            (shape(-1), outline(0)),
            (right_context,),
            (right_context, outline(3), outline(4)),
            (
                np.where(self._is_word.take(positions + 1), word(1), word(2)),
                token_shape,
            ),
        ]
        return encode_feature_columns(
            [_combine_hashes(*parts) for parts in features], 0
        )

    def closing(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the boundary features of segments that end at the given tokens."""
        positions = self._places.take(token_indices)
        word, shape, outline = (
            _make_neighbour_getter(x, positions)
            for x in (self._word, self._shape, self._outline)
        )
        token_shape = shape(0)
        left_context = _combine_hashes(outline(0), outline(-1))
        features = [
            (word(0), token_shape),
            (token_shape, self._size_class(positions)),
            (left_context, shape(-2)),
            (left_context, outline(-2), outline(-3), shape(-4)),
            (self._word.take(self._word_before.take(positions)), token_shape),
            (token_shape, outline(1)),
            (outline(1), self._gap.take(positions + 2)),
            (
                np.where(
                    self._is_word.take(positions + 1),
                    word(1),
                    _combine_hashes(word(1), shape(2), shape(3)),
                ),
            ),
        ]
        return encode_feature_columns(
            [_combine_hashes(*parts) for parts in features], N_OPENING
        )

    def _whole(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        first_pos = self._places[first]
        last_pos = self._places[last]
        extent = last - first
        n_gaps, n_digits, n_chars = _totals(
            first_pos, last_pos, self._gap, self._digits, self._sizes
        )
        n_gaps = n_gaps - self._gap[first_pos]
        is_number = n_digits == n_chars
        positions = concat_ranges(first_pos, extent + 1)
        offsets = lengths_to_offsets(extent + 1)
        n_at, n_dot = (
            np.diff(
                lengths_to_offsets(np.isin(self._word[positions], _hash_words(*words)))[
                    offsets
                ]
            )
            for words in ((b"@", b"at"), (b".", b"dot"))
        )
        shape_hash = self._shape[first_pos]
        for step in range(1, extent.max(initial=0) + 1):
            extended_hash = _combine_hashes(
                shape_hash, self._outline.take(first_pos + step, mode="clip")
            )
            shape_hash = np.where(step <= extent, extended_hash, shape_hash)

        number_class = np.zeros(len(first), np.int64)
        for i in np.flatnonzero(
            is_number & ((n_digits >= 13) & (n_digits <= 19) | (n_dot == 3))
        ):
            start, end = self._shift[first[i]] + [
                self.starts[first[i]],
                self.ends[last[i]],
            ]
            number_class[i] = _classify_number(self._text[start:end])
        features = [
            (shape_hash,),
            (shape_hash, self._word[self._word_before[first_pos]]),
            (extent, n_gaps),
            (self._shape[first_pos], self._shape[last_pos], extent > 0),
            (is_number, n_digits.clip(0, 24)),
            (n_chars // 4, n_gaps > 0, n_digits > 0),
            (number_class,),
            (n_at, n_dot, n_gaps),
        ]
        return encode_feature_columns(
            [_combine_hashes(*parts) for parts in features], N_OPENING + N_CLOSING
        )

    def _size_class(self, positions: np.ndarray) -> np.ndarray:
        return np.minimum(self._sizes.take(positions) >> 2, 12)


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build lookup tables from code point to character class, lowercase byte and packed counts."""
    unique_code_points = np.flatnonzero(np.bincount(code_points, minlength=1))
    char_class, lowercased, counts = (
        np.zeros(code_points.max(initial=0) + 1, dtype) for dtype in ("u1", "u1", "i8")
    )
    for code_point in unique_code_points.tolist():
        char = chr(code_point)
        lower = ord(chr(code_point).lower()[0])
        if char.isalnum() or char == "_":
            char_class[code_point] = _LETTER
        elif char == "\n" or not char.isspace():
            char_class[code_point] = _SIGN
        lowercased[code_point] = lower if lower < 128 else 128 + lower % 128
        is_digit = char in "0123456789"
        is_hex = char in "0123456789abcdefABCDEF"
        counts[code_point] = (
            is_digit << _DIGIT | char.isupper() << _UPPER | (not is_hex) << _NOT_HEX
        )
    return char_class, lowercased, counts


def _classify_number(number: str) -> int:
    """Classify a dotted quad as invalid (1) or valid (2) IPv4, others by Luhn (3 fail, 4 pass)."""
    octets = number.split(".")
    if len(octets) == 4:
        return 1 + all(
            octet.isdigit() and len(octet) <= 3 and int(octet) <= 255
            for octet in octets
        )
    return 3 + (luhn_remainder(number) == 0)


def _make_neighbour_getter(values: np.ndarray, positions: np.ndarray):
    return lambda offset: values.take(positions + offset)


def _totals(
    first_pos: np.ndarray, last_pos: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    positions = concat_ranges(first_pos, last_pos - first_pos + 1)
    offsets = lengths_to_offsets(last_pos - first_pos + 1)
    return [
        np.diff(lengths_to_offsets(column.take(positions))[offsets])
        for column in columns
    ]


def _hash_words(*words: bytes) -> np.ndarray:
    offsets = lengths_to_offsets([len(word) for word in words])
    return hash_runs(
        np.frombuffer(b"".join(words), np.uint8), offsets[:-1], offsets[1:]
    ).view("i8")


def _combine_hashes(value: np.ndarray, *parts: np.ndarray) -> np.ndarray:
    value = value.astype(np.int64, copy=False)
    for part in parts:
        value = value * 0x5851F42D4C957F2D + part
    return value


_WORD_LIST_HASHES = [
    _hash_words(*(word.lower().encode("latin-1") for word in words))
    for words in WORD_LISTS.values()
]
