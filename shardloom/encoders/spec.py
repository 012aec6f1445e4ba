"""Encoder registration, selection and configuration."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache, partial
from importlib.util import find_spec
from typing import Protocol

import numpy as np

from shardloom.encoders.hashing import HASH_64, HASH_768, HashingEncoder
from shardloom.encoders.pretrained import (
    OnnxEncoder,
    SentenceTransformerEncoder,
    find_onnx_graph,
)
from shardloom.encoders.term_table import SETTINGS_FILE, TermTableEncoder
from shardloom.runtime import storage
from shardloom.runtime.storage import Location

DEFAULT_MODEL = "multi-qa-mpnet-base-dot-v1"
DEFAULT_BATCH_SIZE = 128


class Encoder(Protocol):
    device: str

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """Return an embedding matrix with one row per text."""

    def count_tokens(self, texts: Sequence[str]) -> np.ndarray:
        """Count the tokens ``encode`` uses for each text. Only required with a token budget."""


EncoderFactory = Callable[[bool], Encoder]

_factories: dict[str, EncoderFactory] = {
    HASH_64: lambda float16: HashingEncoder(64),
    HASH_768: lambda float16: HashingEncoder(768),
}


def register_encoder(name: str, factory: EncoderFactory) -> None:
    """Register an encoder under ``name``. Tasks call ``factory`` with the ``float16`` flag."""
    _factories[name] = factory


def _find_factory(name: str, model_dir: Location | None) -> EncoderFactory:
    if model_dir is not None:
        folder = storage.join(model_dir, name)
        if find_onnx_graph(folder):
            return partial(OnnxEncoder, folder)
        if storage.stat(storage.join(folder, SETTINGS_FILE)):
            return partial(TermTableEncoder, folder)
        raise ValueError(f"unknown model {name!r}: {folder} holds no model")
    if name in _factories:
        return _factories[name]
    if name != DEFAULT_MODEL:
        available = ", ".join(sorted([*_factories, DEFAULT_MODEL]))
        raise ValueError(
            f"unknown model {name!r}: choose from {available}, or give a model folder"
        )
    if find_spec("sentence_transformers") is None:
        raise ImportError(
            f"{name} needs sentence-transformers, or a folder with an ONNX export"
        )
    return partial(SentenceTransformerEncoder, name)


def _hash_model_files(folder: str) -> str:
    """Hash a model's files. For a term table, the settings suffice: they name an immutable table."""
    files = [
        name
        for name, is_dir, _ in storage.list_directory(folder, recursive=True)
        if not is_dir
    ]
    digest = hashlib.sha256()
    for name in [SETTINGS_FILE] if SETTINGS_FILE in files else files:
        digest.update(name.encode())
        with storage.open_read(storage.join(folder, name)) as file:
            while block := file.read(1 << 20):
                digest.update(block)
    return digest.hexdigest()[:16]


@dataclass(frozen=True)
class EncoderSpec:
    """Encoder configuration. Construction fails fast if the model is unavailable.

    If ``model_dir`` is set, the model is loaded from its ``model_name`` subdirectory. There is never
    a fallback to another model. ``float16`` runs the model at half precision where supported, and
    always rounds the vectors to half precision. With a ``token_budget``, texts are batched by length
    so that each padded batch fits the budget; ``batch_size`` then only controls logging frequency.
    """

    model_name: str = DEFAULT_MODEL
    batch_size: int = DEFAULT_BATCH_SIZE
    float16: bool = False
    model_dir: Location | None = None
    token_budget: int | None = None
    _factory: EncoderFactory = field(init=False, repr=False, compare=False)
    # Makes the worker cache key unique, since the files or factory behind a name can change.
    _token: uuid.UUID = field(init=False, repr=False, default_factory=uuid.uuid4)

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError("batch_size must be positive")
        if self.token_budget is not None and self.token_budget < 1:
            raise ValueError("token_budget must be positive")
        object.__setattr__(
            self, "_factory", _find_factory(self.model_name, self.model_dir)
        )

    @cached_property
    def label(self) -> str:
        """The model and precision identifier. Vectors with different labels must not be mixed."""
        label = self.model_name
        if self.model_dir is not None:
            label += (
                f"@{_hash_model_files(storage.join(self.model_dir, self.model_name))}"
            )
        return f"{label} (float16)" if self.float16 else label

    def load(self) -> Encoder:
        """Load the encoder. Each Python worker caches it for reuse across tasks."""
        return _load_encoder(self)


@lru_cache(maxsize=1)
def _load_encoder(spec: EncoderSpec) -> Encoder:
    return spec._factory(spec.float16)
