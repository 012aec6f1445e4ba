"""A trainable encoder that embeds a text as the L2-normalized sum of its term embeddings."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from shardloom.encoders.hashing import terms_of
from shardloom.runtime import storage
from shardloom.runtime.batches import to_matrix

# Stores the term table's path, relative to the model directory, and the embedding dimension.
SETTINGS_FILE = "term_table.json"
# Number of most frequent terms stored first in the table and cached on every worker (32 MiB at
# 64 dimensions). The remaining terms are sorted and stored in small row groups.
COMMON_TERMS = 1 << 16
ROW_GROUP_BYTES = 1 << 20


def normalize_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their scale factors. Zero rows get a factor of 0."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    scale_factors = 1 / np.where(norms > 0, norms, np.inf)
    return vectors * scale_factors, scale_factors


class _RowGroup(NamedTuple):
    location: str
    footer: pq.FileMetaData
    number: int

    def may_hold(self, sorted_terms: list[str]) -> slice:
        column_index = self.footer.schema.names.index("term")
        stats = self.footer.row_group(self.number).column(column_index).statistics
        if stats is None or not stats.has_min_max:
            return slice(None)
        start = bisect_left(sorted_terms, stats.min)
        return slice(start, bisect_right(sorted_terms, stats.max))

    def read(self, *columns: str) -> pa.Table:
        with storage.open_read(self.location) as file:
            parquet_file = pq.ParquetFile(file, metadata=self.footer)
            return parquet_file.read_row_group(
                self.number, list(columns), use_threads=False
            )


class TermTableEncoder:
    """Encodes texts without truncation, ignoring out-of-vocabulary terms.

    The leading row groups are cached in memory. Lookups for other terms prune row groups by their
    min/max statistics, which leaves at most one row group per term in a sorted table.
    """

    device = "cpu"

    def __init__(
        self, folder: str, float16: bool, cache_size: int = COMMON_TERMS
    ) -> None:
        settings = storage.read_json(storage.join(folder, SETTINGS_FILE))
        self._dimension = settings["dimension"]
        self._precision = np.float16 if float16 else np.float32
        cached_tables, n_cached, self._stored = [], 0, []
        for group in _iter_row_groups(storage.join(folder, settings["table"])):
            if n_cached < cache_size:
                cached_tables.append(group.read("term", "embedding"))
                n_cached += len(cached_tables[-1])
            else:
                self._stored.append(group)
        self._held = [pa.concat_tables(cached_tables)] if cached_tables else []

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        terms = pa.array(map(terms_of, texts), pa.list_(pa.string()))
        encoded_terms = terms.flatten().dictionary_encode()
        vectors = self._vectors_of(encoded_terms.dictionary)
        ids_by_text = np.split(
            encoded_terms.indices.to_numpy(), terms.offsets.to_numpy()[1:-1]
        )
        return normalize_rows(
            np.array([vectors[ids].sum(axis=0) for ids in ids_by_text])
        )[0]

    def count_tokens(self, texts: Sequence[str]) -> np.ndarray:
        return np.array([len(terms_of(text)) for text in texts])

    def _vectors_of(self, terms: pa.Array) -> np.ndarray:
        vectors = np.zeros((len(terms), self._dimension))
        is_missing = np.ones(len(terms), bool)

        def fill_vectors(table: pa.Table, term_ids: np.ndarray) -> None:
            match_indices = pc.index_in(table["term"], value_set=terms.take(term_ids))
            if len(found_ids := term_ids[match_indices.drop_null().to_numpy()]):
                embeddings = table["embedding"].filter(match_indices.is_valid())
                vectors[found_ids], is_missing[found_ids] = (
                    to_matrix(embeddings, self._precision),
                    False,
                )

        for table in self._held:
            fill_vectors(table, np.arange(len(terms)))
        missing_ids = np.flatnonzero(is_missing)
        missing_ids = missing_ids[pc.sort_indices(terms.take(missing_ids)).to_numpy()]
        sorted_terms = terms.take(missing_ids).to_pylist()
        for group in self._stored if sorted_terms else ():
            if len(candidate_ids := missing_ids[group.may_hold(sorted_terms)]):
                if pc.any(
                    pc.is_in(group.read("term")["term"], terms.take(candidate_ids))
                ).as_py():
                    fill_vectors(group.read("term", "embedding"), candidate_ids)
        return vectors


def _iter_row_groups(table_dir: str) -> Iterator[_RowGroup]:
    for entry in storage.list_directory(table_dir):
        if entry.name.endswith(".parquet"):
            location = storage.join(table_dir, entry.name)
            with storage.open_read(location) as file:
                footer = pq.read_metadata(file)
            yield from (
                _RowGroup(location, footer, n) for n in range(footer.num_row_groups)
            )
