"""Ways to make tasks fail, and to see what they did. Each returns a closure that tasks can run."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path

from shardloom.encoders import EncoderSpec, register_encoder
from shardloom.encoders.hashing import HashingEncoder


def fail_once(marker: Path) -> Callable[[], None]:
    """A function that raises the first time that any task calls it."""

    def fail() -> None:
        try:
            marker.touch(exist_ok=False)
        except FileExistsError:
            return
        raise RuntimeError("failure made up for the test")

    return fail


def make_spy_encoder(
    log_dir: Path, on_text: Callable[[str], None] | None = None
) -> EncoderSpec:
    """hash-64, leaving a file in ``log_dir`` for each text that it encodes."""

    class Spy(HashingEncoder):
        def encode(self, texts):
            for text in texts:
                if on_text:
                    on_text(text)
                (log_dir / uuid.uuid4().hex).write_text(text)
            return HashingEncoder.encode(self, texts)

    log_dir.mkdir()
    register_encoder("spy", lambda float16: Spy())
    return EncoderSpec("spy", batch_size=2)


def read_encoded_texts(log_dir: Path) -> list[str]:
    return sorted(path.read_text() for path in log_dir.iterdir())
