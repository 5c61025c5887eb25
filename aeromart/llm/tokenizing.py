"""Encode batches of text into token ids, exactly as defined by a `tokenizers` file."""

import json
import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from aeromart.llm.arrays import lengths_to_offsets, ranges, to_utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Large enough that most words in a text slice are duplicates.
ENCODE_SLICE_BYTES = 4 << 20

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)
_LONGEST_PLAIN_WORD = 256


def default_tokenizer_path() -> str:
    """Return the default tokenizer's path in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes texts without adding special tokens. With `escape_special`, their spellings are ordinary text.

    Byte-level BPE never merges a word with the space behind it. For such a tokenizer the texts are cut there, each
    distinct word of a batch is encoded once, and the ordinary ones go through `tiktoken` in a single call. The ids
    are the same, at a small fraction of the cost.
    """

    def __init__(self, path: str, escape_special: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = escape_special
        self._allowed_special = set() if escape_special else "all"
        self._merger, self._token_bytes = _build_tiktoken_encoding(
            json.loads(self._tokenizer.to_str())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uint32 token ids of each text as a ragged array of (values, offsets)."""
        if self._merger is None:
            return self._encode_one_by_one(texts)
        data, offsets = to_utf8_bytes(texts)
        spaces = np.flatnonzero(data[1:] == ord(" ")) + 1
        is_split = np.zeros(len(data) + 1, bool)
        is_split[spaces[_ends_with_non_whitespace(data, spaces)]] = is_split[
            offsets
        ] = True
        splits = np.flatnonzero(is_split)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids, starts, lengths = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        return (
            ids[ranges(starts[codes], lengths[codes])],
            lengths_to_offsets(lengths[codes])[np.searchsorted(splits, offsets)],
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = to_utf8_bytes(words)
        sizes = np.diff(offsets)
        # These words are safe to concatenate because no token can span two of them.
        is_plain = (
            (data[offsets[:-1]] == ord(" "))
            & _ends_with_non_whitespace(data, offsets[1:])
            & (sizes <= _LONGEST_PLAIN_WORD)
        )
        concatenated = data[np.repeat(is_plain, sizes)].tobytes().decode()
        ids = self._merger.encode_to_numpy(
            concatenated, allowed_special=self._allowed_special, disallowed_special=()
        )
        plain_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(sizes[is_plain]),
        )
        fallback_ids, fallback_offsets = self._encode_one_by_one(
            words.filter(~is_plain)
        )
        starts, lengths = np.empty((2, len(words)), np.int64)
        starts[is_plain], lengths[is_plain] = plain_offsets[:-1], np.diff(plain_offsets)
        starts[~is_plain], lengths[~is_plain] = len(ids) + fallback_offsets[
            :-1
        ], np.diff(fallback_offsets)
        return np.concatenate([ids, fallback_ids]), starts, lengths

    def _encode_one_by_one(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


@cache
def load_encoder(path: str, escape_special: bool = False) -> Encoder:
    """Load an encoder, cached per file and worker process. The file must exist at the same path on every executor."""
    return Encoder(path, escape_special)


def _ends_with_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character ending at each position is guaranteed not to be whitespace."""
    last_byte = data[positions - 1]
    return (last_byte > ord(" ")) & (
        (last_byte < 0x80)
        | ~np.isin(data[np.maximum(positions - 2, 0)], _WIDE_SPACE_BYTES)
    )


def _build_tiktoken_encoding(
    spec: dict,
) -> tuple[tiktoken.Encoding | None, np.ndarray | None]:
    """Convert a plain byte-level BPE tokenizer to a `tiktoken` encoding and the byte length of each token.

    Return (None, None) for any other kind of tokenizer.
    """
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    is_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    if (
        not is_byte_level
        or model["type"] != "BPE"
        or spec["normalizer"]
        or not all(map(_is_plain_special, added_tokens))
    ):
        return None, None
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    if merged_ids != sorted(merged_ids):
        return None, None

    # The vocabulary represents printable bytes as themselves and other bytes as code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_map = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    special = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        word.translate(byte_map).encode("latin-1"): i
        for word, i in model["vocab"].items()
        if word not in special
    }
    encoding = tiktoken.Encoding(
        "bytes", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )
    return encoding, np.array(
        [len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)]
    )


def _is_plain_special(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return token["special"] and not is_context_sensitive and " " not in token["content"]
