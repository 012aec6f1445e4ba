"""Executor-side tokenization and shingling (word n-grams) for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and their row indices."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), tokens.value_lengths())
    return (
        tokens.flatten().filter(is_word),
        rows[is_word.to_numpy(zero_copy_only=False)],
    )


@dataclass(frozen=True)
class Shingles:
    """The shingles of a batch in order, each stored as a row index and vocabulary indices.

    A text shorter than the shingle size yields one shingle, padded with the index
    ``len(vocabulary)``. A text without words yields none.
    """

    n_texts: int
    vocabulary: pa.Array
    rows: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> Shingles:
        """Build single-word shingles (unigrams) from a batch of texts."""
        words, rows = split_words(texts)
        words = words.dictionary_encode()
        return cls(len(texts), words.dictionary, rows, [words.indices.to_numpy()])

    def in_runs(self, n_words: int) -> Shingles:
        """Combine unigrams into shingles of ``n_words`` consecutive words."""
        pad_id, n = len(self.vocabulary), len(self.rows)
        word_ids = np.append(self.words[0], np.full(n_words, pad_id, np.int32))
        row_ids = np.append(self.rows, np.full(n_words, -1, np.int32))
        slices = (slice(shift, shift + n) for shift in range(n_words))
        columns = [
            np.where(row_ids[s] == self.rows, word_ids[s], pad_id) for s in slices
        ]
        is_start = (columns[-1] != pad_id) | (np.roll(row_ids, 1)[:n] != self.rows)
        return replace(
            self, rows=self.rows[is_start], words=[col[is_start] for col in columns]
        )

    def codes(self) -> np.ndarray:
        """Encode shingles as small, collision-free integers, valid only within this batch."""
        codes = self.words[0]
        for column in self.words[1:]:
            codes = np.unique(
                codes.astype(np.int64) << 32 | column, return_inverse=True
            )[1]
        return codes

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle count per text and their codes, flattened in text order."""
        keys = np.sort(self.rows.astype(np.int64) << 32 | self.codes())
        keys = keys[np.diff(keys, prepend=-1) != 0]
        return np.bincount(keys >> 32, minlength=self.n_texts), keys & 0xFFFFFFFF

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across batches."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, [*words, b""]), np.uint64)
        hashes = np.zeros(len(self.rows), np.uint64)
        for column in self.words:
            hashes += word_hashes[column]
            for multiplier in _HASH_MULTIPLIERS:
                hashes *= multiplier
                hashes ^= hashes >> 31
        return hashes
