"""Tokenize batches of texts into words and word shingles, represented as platform-independent 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aeromart.llm.arrays import lengths_to_offsets, ranges, splitmix64, to_utf8_bytes

SHINGLE_WORDS = 5
STEM_LETTERS = 4

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Byte length of a UTF-8 character, indexed by its lead byte.
_CHARACTER_BYTES = 1 + np.digitize(np.arange(256), [0xC0, 0xE0, 0xF0])
# Lead byte range for U+3000 to U+9FFF, which covers kana and the common Han characters.
_UNSPACED_FIRST_BYTES = ("\xe3", "\xe9")
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Words:
    """A ragged array of word `hashes` per text, with each word's byte span in `data`."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def stems(self) -> np.ndarray:
        """Hash the first `STEM_LETTERS` characters of each word. Stem hashes are distinct from whole-word hashes."""
        ends = self.starts
        for _ in range(STEM_LETTERS):
            ends = ends + _CHARACTER_BYTES[self.data.take(ends, mode="clip")]
        return ~_hash_spans(self.data, self.starts, np.minimum(ends, self.ends))

    def spans(
        self, text_indices: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges (`first` to `last`, inclusive) to start and end code point offsets within each text."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [self.text_bounds[text_indices], self.starts[first], self.ends[last]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace."""
    data, bounds = to_utf8_bytes(pc.ascii_lower(texts))
    return _hash_runs(
        data, bounds, (data != ord(" ")) & ~_between(data, "\t", "\r"), bounds
    )


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercase runs of letters and digits in any script, preserving code point offsets.

    Chinese and Japanese do not use spaces between words, so each of their characters is treated as a word.
    """
    data, bounds = to_utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " ")
    )
    cjk_starts = np.flatnonzero(_between(data, *_UNSPACED_FIRST_BYTES))
    breaks = np.concatenate(
        [bounds, cjk_starts, cjk_starts + _CHARACTER_BYTES[data[cjk_starts]]]
    )
    return _hash_runs(
        data,
        bounds,
        _between(data, "a", "z") | _between(data, "0", "9") | (data > 0x7F),
        breaks,
    )


def shingles(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's `width`-word shingles, in order, as a ragged array.

    A text with fewer than `width` words produces one shingle, and a text with no words produces none.
    """
    word_counts = np.diff(words.bounds)
    factors = odd_factors(width)
    # Zero-pad each text so shingles never cross text boundaries and short texts still fill one shingle.
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width), 0)
    length = max(0, len(padded) - width)
    sums = sum(
        padded[shift : shift + length] * factors[shift] for shift in range(width)
    )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return splitmix64(
        sums[
            ranges(
                words.bounds[:-1] + width * np.arange(len(word_counts)), shingle_counts
            )
        ]
    ), lengths_to_offsets(shingle_counts)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sort and deduplicate hashes. Much faster than `np.unique` for document-sized arrays."""
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def odd_factors(count: int) -> np.ndarray:
    """Return deterministic pseudo-random odd multipliers. Each defines a permutation of the 64-bit integers."""
    return splitmix64(
        np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO
    ) | np.uint64(1)


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def _hash_runs(
    data: np.ndarray, text_bounds: np.ndarray, in_word: np.ndarray, breaks: np.ndarray
) -> Words:
    """Find and hash contiguous runs of word bytes, also splitting at the offsets in `breaks`."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[breaks] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        _hash_spans(data, starts, ends),
        np.searchsorted(starts, text_bounds),
        data,
        text_bounds,
        starts,
        ends,
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Most words fit in a single chunk."""
    lengths = ends - starts
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    sums = (uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    ) * _GOLDEN_RATIO

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_chunks)
    offsets = 8 * ranges(np.ones_like(extra_chunks), extra_chunks)
    tails = (
        uint64_view[starts[span_indices] + offsets]
        & _LOW_BYTES[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        sums, span_indices, splitmix64(tails + offsets.view(np.uint64) * _GOLDEN_RATIO)
    )
    return splitmix64(sums)
