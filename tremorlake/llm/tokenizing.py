"""Tokenize texts with a ``tokenizers`` vocabulary file, caching token ids to avoid re-encoding repeated words."""

import codecs
import json
import os
from itertools import pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tremorlake.llm.arrays import (
    to_binary_column,
    sizes_to_offsets,
    flatten_bytes,
    iter_bounded_slices,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_CACHED_WORDS = 500_000
ID_BYTES = 4

_BYTES_PER_CALL = 2048
# Byte lookup tables: bytes that cannot end a whitespace character, letters, space/newline (_GAP), punctuation (_STOP).
_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_IS_NON_WHITESPACE = np.array(
    [byte not in _WHITESPACE_LAST_BYTES for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_GAP, _STOP = np.isin(np.arange(256), list(b" \n")), np.isin(
    np.arange(256), list(b".,;:!?#$%&*+-/=@()[]")
)
# Latin, Greek or Cyrillic letters with an optional leading space. The byte-level pre-tokenizer never splits these.
_PLAIN_WORD_PATTERN = r"^ ?[^\P{L}\x{530}-\x{10FFFF}]+$"
# Byte-level vocabularies map visible bytes to their Latin-1 characters, and all others to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def read_vocabulary(path: str | None = None) -> str:
    """Read a vocabulary file, defaulting to the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
    ).read_text(encoding="utf-8")


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, as little-endian uint32.

    Byte-level BPE tokens never cross from non-whitespace to a space or newline, from a letter to punctuation, or from
    a single newline to a letter. Texts are split at these boundaries, and the ids of the resulting words are cached.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[bytes, bytes] = {}
        self._token_bytes = self._byte_level_sizes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into one binary value. Null text produces no tokens."""
        if self._token_bytes is None:
            return pa.array(
                [self._ids(text or "").tobytes() for text in texts.to_pylist()],
                pa.binary(),
            )
        data, offsets = flatten_bytes(texts)
        splits = _safe_split_mask(data)
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        words = to_binary_column(data, splits).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_binary_column(ids, word_offsets[np.searchsorted(splits, offsets)])

    def _byte_level_sizes(self) -> np.ndarray | None:
        """Return token byte lengths indexed by id, or None if texts cannot be safely split for this tokenizer."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        config = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        is_supported = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }.items() <= config.items()
        unsafe_flags = [
            token.lstrip
            or token.rstrip
            or token.single_word
            or not token.content.isascii()
            for token in added_tokens
        ] + [_safe_split_mask(token.content.encode()).any() for token in added_tokens]
        if (
            not is_supported
            or any(unsafe_flags)
            or self._tokenizer.normalizer is not None
        ):
            return None
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        cache_keys = words.to_numpy(zero_copy_only=False)
        encoded = np.array(list(map(self._remembered.get, cache_keys)), object)
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        encoded[cache_misses] = self._encode_words(words.take(cache_misses))
        to_cache = cache_misses[: MAX_CACHED_WORDS - len(self._remembered)]
        self._remembered.update(zip(cache_keys[to_cache], encoded[to_cache]))
        return pa.array(encoded, pa.binary())

    def _encode_words(self, words: pa.Array) -> np.ndarray:
        """Encode words, passing plain ones directly to the tokenizer's model. Others that start with a space or newline
        and end in non-whitespace cannot merge with each other, so they are concatenated and encoded in batches.
        """
        data, offsets = flatten_bytes(words)
        byte_values = np.frombuffer(data, np.uint8)
        encoded = np.empty(len(words), object)
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        encoded[is_plain] = self._merge_words(words.filter(is_plain))
        is_batchable = (
            ~is_plain
            & _GAP[byte_values[offsets[:-1]]]
            & _IS_NON_WHITESPACE[byte_values[offsets[1:] - 1]]
        )
        for i in np.flatnonzero(~is_plain & ~is_batchable):
            encoded[i] = self._ids(data[offsets[i] : offsets[i + 1]].decode()).tobytes()
        if is_batchable.any():
            data, offsets = flatten_bytes(words.filter(is_batchable))
            batch_slices = iter_bounded_slices(np.diff(offsets), _BYTES_PER_CALL)
            ids = np.concatenate(
                [
                    self._ids(data[offsets[s.start] : offsets[s.stop]].decode())
                    for s in batch_slices
                ]
            )
            id_offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), offsets
            )
            encoded[is_batchable] = to_binary_column(
                ids, id_offsets * ID_BYTES
            ).to_numpy(zero_copy_only=False)
        return encoded

    def _merge_words(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        symbols = codecs.charmap_decode(data, "strict", _BYTE_SYMBOLS)[0]
        tokenize = self._tokenizer.model.tokenize
        ids = []
        id_offsets = [0]
        get_id = attrgetter("id")
        for start, end in pairwise(offsets.tolist()):
            ids += map(get_id, tokenize(symbols[start:end]))
            id_offsets.append(len(ids))
        return to_binary_column(
            np.array(ids, "<u4"), np.array(id_offsets) * ID_BYTES
        ).to_numpy(zero_copy_only=False)


def _safe_split_mask(data: bytes) -> np.ndarray:
    """Return a mask over all ``len(data) + 1`` byte boundaries, marking split points that no token can span."""
    end_flags = (_IS_NON_WHITESPACE + 2 * _IS_LETTER).astype(np.uint8)
    start_flags = (_GAP + 2 * _STOP).astype(np.uint8)
    before, after = (
        np.frombuffer(data.translate(table.tobytes()), np.uint8)
        for table in (end_flags, start_flags)
    )
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = before[:-1] & after[1:]
    newlines = np.flatnonzero(np.frombuffer(data, np.uint8)[:-1] == ord("\n"))
    mask[newlines + 1] = mask[newlines] & (before[newlines + 1] >= 2)
    return mask
