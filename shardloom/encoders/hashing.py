"""``hash-64`` and ``hash-768``: lexical encoders that need no weights.

Both use signed feature hashing (Weinberger et al., 2009): each term adds +1 or -1 to one
component, and the sum is divided by the term count. They truncate input like a neural encoder,
so they can replace one when developing, testing or benchmarking a job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from hashlib import md5
from itertools import chain

import numpy as np

HASH_64 = "hash-64"
HASH_768 = "hash-768"
MAX_INPUT_TOKENS = 512

_TERM = re.compile(r"[^\W_]+")


@lru_cache(maxsize=1 << 18)
def _term_hash(term: str) -> int:
    return int.from_bytes(md5(term.encode(), usedforsecurity=False).digest()[:4], "big")


def terms_of(text: str) -> list[str]:
    return _TERM.findall(text.lower())


def term_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated term hashes and the term count per text, after truncation."""
    terms = [terms_of(text)[:MAX_INPUT_TOKENS] for text in texts]
    counts = np.fromiter(map(len, terms), np.int64, len(terms))
    return np.fromiter(map(_term_hash, chain.from_iterable(terms)), np.int64), counts


class HashingEncoder:
    device = "cpu"

    def __init__(self, dimension: int = 64) -> None:
        self._dimension = dimension

    def sums_and_counts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors as exact fractions: integer-valued sums and term counts."""
        (hashes, counts), dimension = term_hashes(texts), self._dimension
        flat_indices = (
            np.repeat(np.arange(len(texts)) * dimension, counts) + hashes % dimension
        )
        signs = 1 - 2 * (hashes // dimension % 2)
        sums = np.bincount(flat_indices, signs, minlength=len(texts) * dimension)
        return sums.reshape(len(texts), dimension), counts

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        sums, counts = self.sums_and_counts(texts)
        return sums / np.maximum(counts, 1)[:, None]

    def count_tokens(self, texts: Sequence[str]) -> np.ndarray:
        return np.array([min(len(terms_of(text)), MAX_INPUT_TOKENS) for text in texts])
