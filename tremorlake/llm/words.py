"""Vectorized word tokenization for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tremorlake.llm.arrays import to_binary_column, sizes_to_offsets, flatten_bytes

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_BYTE_MASK = bytes(byte not in _SEPARATORS for byte in range(256))
_LOWER_CASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text ``i`` has the words ``terms[ids[bounds[i]:bounds[i + 1]]]``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null text has no words.
    """

    terms: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts into words."""
        data, text_offsets = flatten_bytes(texts)
        is_word_byte = np.frombuffer(data.translate(_WORD_BYTE_MASK), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        words = to_binary_column(
            data.translate(_LOWER_CASE_TABLE, _SEPARATORS),
            sizes_to_offsets(ends - starts + 1),
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def caseless(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts after Unicode-aware lowercasing."""
        return cls.of(pc.utf8_lower(texts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return pd.util.hash_array(
            self.terms.to_numpy(zero_copy_only=False), categorize=False
        )[self.ids]
