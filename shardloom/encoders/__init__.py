"""Text encoders, selected by name on the driver and loaded on executors."""

from shardloom.encoders.hashing import HASH_64, HASH_768
from shardloom.encoders.spec import (
    DEFAULT_MODEL,
    Encoder,
    EncoderSpec,
    register_encoder,
)

__all__ = [
    "DEFAULT_MODEL",
    "HASH_64",
    "HASH_768",
    "Encoder",
    "EncoderSpec",
    "register_encoder",
]
