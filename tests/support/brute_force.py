"""Plain single-process versions of what the jobs compute."""

from __future__ import annotations

import hashlib
import io
import json
import math
import tarfile
import unicodedata
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import onnxruntime
import pyarrow.parquet as pq
from tokenizers import Tokenizer

MALFORMED = object()


def read_rows(tables_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()


def parse_json(text: str) -> object:
    def refuse(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=refuse)
    except ValueError:
        return MALFORMED


def parse_document(content: bytes) -> tuple[str, str] | None:
    try:
        record = parse_json(content.decode())
    except UnicodeDecodeError:
        return None
    fields = (
        (record.get("url"), record.get("text")) if isinstance(record, dict) else (None,)
    )
    return fields if all(isinstance(field, str) for field in fields) else None


def read_tar(content: bytes) -> list[tuple[str, bytes | None]] | None:
    """The name and bytes of each member, or None if the archive cannot be read."""
    try:
        with tarfile.open(fileobj=io.BytesIO(content)) as archive:
            return [
                (m.name, archive.extractfile(m).read() if m.isreg() else None)
                for m in archive
            ]
    except (tarfile.TarError, EOFError):
        return None


def get_content_offsets(content: bytes) -> list[int | None]:
    """Where the content of each regular file starts in the uncompressed archive."""
    with tarfile.open(fileobj=io.BytesIO(content)) as archive:
        return [member.offset_data if member.isreg() else None for member in archive]


def is_shard_name(name: str) -> bool:
    return name.startswith("data") and name.endswith(".tar")


def terms(text: str | None) -> list[str]:
    runs = groupby(
        (text or "").lower(), lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(run) for is_term, run in runs if is_term]


def hash_embed(text: str | None, dimension: int) -> list[float]:
    used = terms(text)[:512]
    vector = np.zeros(dimension)
    for term in used:
        code = int(hashlib.md5(term.encode()).hexdigest()[:8], 16)
        vector[code % dimension] += 1 - 2 * (code // dimension % 2)
    return (vector / max(len(used), 1)).astype(np.float32).tolist()


def hash_embed_64(text: str | None) -> list[float]:
    return hash_embed(text, 64)


def read_model_files(tables_dir: str | Path) -> dict[str, bytes]:
    return {
        row["file_path"]: row["content"]
        for row in read_rows(tables_dir, "encoder_files")
    }


def encode_unbatched(
    tables_dir: str | Path, texts: list[str | None]
) -> tuple[list[int], np.ndarray]:
    """The number of tokens and the mini-64 vector of each text, without batches or padding."""
    files = read_model_files(tables_dir)
    tokenizer = Tokenizer.from_buffer(files["mini-64/tokenizer.json"])
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    model = onnxruntime.InferenceSession(files["mini-64/model.onnx"], options)
    tokens = [np.array([tokenizer.encode(text or "").ids]) for text in texts]
    feeds = ({"input_ids": ids, "attention_mask": np.ones_like(ids)} for ids in tokens)
    return [ids.size for ids in tokens], np.array(
        [model.run(None, f)[0][0, 0] for f in feeds]
    )


def longest_first_costs(n_tokens: list[int], budget: int) -> list[int]:
    """The cost of each batch if a batch is closed only when the next text does not fit."""
    batches = []
    for n in sorted(n_tokens, reverse=True):
        if not batches or (len(batches[-1]) + 1) * batches[-1][0] > budget:
            batches.append([])
        batches[-1].append(n)
    return [len(batch) * batch[0] for batch in batches]


def read_shard_documents(
    tables_dir: str | Path,
) -> dict[tuple[str, int], tuple[str, str]]:
    """The url and text of each document among the members, by shard and position."""
    return {
        (row["shard"], row["member_pos"]): fields
        for row in read_rows(tables_dir, "shard_members")
        if row["is_file"] and (fields := parse_document(row["content"] or b""))
    }


def _is_valid_vector(vector: list | None) -> bool:
    return len(vector or ()) == 64 and all(
        x is not None and math.isfinite(x) for x in vector
    )


def _to_matrix(by_id: dict[int, list]) -> tuple[np.ndarray, np.ndarray]:
    ids = sorted(by_id)
    return np.array(ids, np.int64), np.array([by_id[i] for i in ids], float).reshape(
        -1, 64
    )


def read_document_vectors(tables_dir: str | Path) -> tuple[np.ndarray, np.ndarray]:
    """Ascending doc ids, and the newest usable vector of each."""
    rows = [
        row
        for row in read_rows(tables_dir, "doc_vectors")
        if _is_valid_vector(row["embedding"])
    ]
    rows.sort(key=lambda row: (row["embedded_at"], row["vector_id"]))
    return _to_matrix({row["doc_id"]: row["embedding"] for row in rows})


def read_query_vectors(tables_dir: str | Path) -> tuple[np.ndarray, np.ndarray]:
    rows = read_rows(tables_dir, "search_queries")
    return _to_matrix(
        {
            r["query_id"]: r["embedding"]
            for r in rows
            if _is_valid_vector(r["embedding"])
        }
    )


def sq_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids]
    ).T


def run_lloyd_kmeans(
    points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ten iterations from the first points: centroids, assignments and squared distances."""
    centroids = points[:k].copy()
    for _ in range(10):
        nearest = sq_distances(points, centroids).argmin(axis=1)
        for index in np.unique(nearest):
            centroids[index] = points[nearest == index].mean(axis=0)
    distances = sq_distances(points, centroids)
    return centroids, distances.argmin(axis=1), distances.min(axis=1)


class NormalizedTfidf:
    """The corpus's matrix of unit-length TF-IDF weights, with a row per ascending doc id."""

    def __init__(self, tables_dir: str | Path) -> None:
        docs = sorted(
            read_rows(tables_dir, "corpus_docs"), key=lambda doc: doc["doc_id"]
        )
        numbers: dict[str, int] = {}
        entries = [
            (row, numbers.setdefault(term, len(numbers)), count)
            for row, doc in enumerate(docs)
            for term, count in Counter(terms(doc["text"])).items()
        ]
        self.ids = np.array([doc["doc_id"] for doc in docs], np.int64)
        self.n_terms = len(numbers)
        self._rows, self._columns, counts = np.array(entries, np.int64).reshape(-1, 3).T
        weights = counts * np.log(
            (len(docs) + 1) / (np.bincount(self._columns)[self._columns] + 1)
        )
        lengths = np.sqrt(np.bincount(self._rows, weights**2))[self._rows]
        self._values = weights / np.where(lengths > 0, lengths, 1)

    def sum_of_rows(self, shares: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._values * shares[self._rows], self.n_terms
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * vector[self._columns], len(self.ids)
        )

    def cosines_with(self, row: int) -> np.ndarray:
        return self.times(self.sum_of_rows(np.arange(len(self.ids)) == row))

    def leading_singular_values(self) -> np.ndarray:
        """Exact for few documents; for more, from a Krylov space, in which the first converge."""
        if len(self.ids) <= 1000:
            basis = np.eye(len(self.ids))
        else:
            basis = np.empty((0, len(self.ids)))
            vector = np.random.default_rng(0).standard_normal(len(self.ids))
            for _ in range(150):
                for _ in range(2):
                    vector -= basis @ vector @ basis
                basis = np.vstack([basis, vector / np.linalg.norm(vector)])
                vector = self.times(self.sum_of_rows(basis[-1]))
        image = np.array([self.sum_of_rows(row) for row in basis])
        return np.sqrt(np.linalg.eigvalsh(image @ image.T).clip(0))[::-1]
