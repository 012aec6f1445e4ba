"""Executor-side batch encoding and decoding for SentencePiece BPE models.

BPE produces the unique token sequence in which every adjacent pair is compatible, meaning that
running BPE on just the pair's characters reproduces the pair. The sequence can therefore be found
left to right by backtracking: try the longest matching token first, then its prefixes. If none is
compatible with the previous token, mark the position as failed and pop that token.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from shardloom.llm.piece_model import PieceType, PieceModel

SPACE_MARK = "▁"

_NO_TOKEN = -1
_FRAGMENT_CACHE_SIZE = 1 << 18
_PAIR_CACHE_SIZE = 1 << 17
# During decoding, lone surrogates are placeholders for raw bytes and control tokens.
_CONTROL = "\ud800"
_RAW_BYTES = re.compile("[\udc80-\udcff]+")
_SURROGATE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class Encoder:
    def __init__(self, model: PieceModel) -> None:
        vocab = {
            p.text: token
            for token, p in enumerate(model.pieces)
            if p.kind == PieceType.NORMAL
        }
        self._texts = [piece.text for piece in model.pieces]
        self._lengths = [len(text) for text in self._texts]
        self._scores = {
            text: model.pieces[token].score for text, token in vocab.items()
        }
        self._shorter = [_longest_prefix(text, vocab) for text in self._texts]
        self._byte_tokens = {
            int(piece.text[1:-1], 16): token
            for token, piece in enumerate(model.pieces)
            if piece.kind == PieceType.BYTE
        }
        self._prefix = SPACE_MARK.encode() if model.leading_space else b""
        self._automaton = ahocorasick.Automaton()
        # Never split before a UTF-8 continuation byte.
        self._may_join = np.tile(np.arange(256) >> 6 == 2, (256, 1))
        for text, token in vocab.items():
            self._automaton.add_word(text, (len(text) - 1, token))
            for pair in pairwise(text.encode()):
                self._may_join[pair] = True
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)
        self._fragment_ids = lru_cache(_FRAGMENT_CACHE_SIZE)(self._encode_fragment)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Texts must be valid UTF-8.

        Texts are first split between every pair of adjacent bytes that appears in no token. No
        merge can cross such a boundary, so each distinct fragment is encoded only once.
        """
        marker = SPACE_MARK.encode()
        escaped = [
            text and self._prefix + text.replace(b" ", marker)
            for text in texts.to_pylist()
        ]
        text_offsets = np.cumsum([0, *map(len, escaped)])
        data = np.frombuffer(b"".join(escaped), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        distinct = fragments.dictionary_encode()
        encoded = [*map(self._fragment_ids, np.asarray(distinct.dictionary))]
        ids = pa.array(encoded, pa.list_(pa.int32())).take(distinct.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
        )

    def _encode_fragment(self, fragment: bytes) -> tuple[int, ...]:
        text = fragment.decode()
        longest_matches = [_NO_TOKEN] * (len(text) + 1)
        # Matches are ordered by end position, so the longest match at each start is written last.
        for last_pos, (last_offset, token) in self._automaton.iter(text):
            longest_matches[last_pos - last_offset] = token
        ids, start = [], 0
        while start < len(text):
            end = longest_matches.index(_NO_TOKEN, start)
            ids += self._backtrack(longest_matches[start : end + 1])
            if end < len(text):
                ids += [self._byte_tokens[byte] for byte in text[end].encode()]
            start = end + 1
        return tuple(ids)

    def _backtrack(self, longest_matches: list[int]) -> list[int]:
        """Tokenize a span of in-vocabulary characters, given the longest match at each position."""
        lengths = self._lengths
        prefix_tokens = self._shorter
        is_compatible = self._compatible
        end = len(longest_matches) - 1
        failed = bytearray(end // 8 + 1)
        stack = [_NO_TOKEN]
        pos = 0
        token = longest_matches[0]
        while pos < end:
            if token == _NO_TOKEN:
                failed[pos >> 3] |= 1 << (pos & 7)
                prev_token = stack.pop()
                pos -= lengths[prev_token]
                token = prefix_tokens[prev_token]
                continue
            next_pos = pos + lengths[token]
            if not failed[next_pos >> 3] >> (next_pos & 7) & 1 and is_compatible(
                stack[-1], token
            ):
                stack.append(token)
                pos, token = next_pos, longest_matches[next_pos]
            else:
                token = prefix_tokens[token]
        return stack[1:]

    def _survive_merging(self, left: int, right: int) -> bool:
        """Check whether BPE, merging by highest score first, reproduces this pair of tokens."""
        pieces = [self._texts[token] for token in (left, right) if token != _NO_TOKEN]
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == pieces


def _longest_prefix(text: str, vocab: dict[str, int]) -> int:
    prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
    return next((vocab[prefix] for prefix in prefixes if prefix in vocab), _NO_TOKEN)


class Decoder:
    def __init__(self, model: PieceModel) -> None:
        def to_surface_form(text: str, kind: PieceType) -> str:
            if kind == PieceType.BYTE:
                return bytes([int(text[1:-1], 16)]).decode(errors="surrogateescape")
            special_surfaces = {
                PieceType.CONTROL: _CONTROL,
                PieceType.UNKNOWN: model.unknown_surface,
            }
            return special_surfaces.get(kind, text.replace(SPACE_MARK, " "))

        self._surfaces = np.array(
            [to_surface_form(p.text, p.kind) for p in model.pieces], object
        )
        self._unknown = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)
        self._added_space = [
            model.leading_space and p.text[0] == SPACE_MARK for p in model.pieces
        ]

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0))
        return pa.array(
            [*map(self._decode, np.split(ids, end_offsets)[:-1])], pa.string()
        )

    def _decode(self, ids: np.ndarray) -> str:
        joined = "".join(self._surfaces[ids].tolist())
        text = joined.lstrip(_CONTROL)
        if text and self._added_space[ids[len(joined) - len(text)]]:
            text = text[1:]
        return _RAW_BYTES.sub(_decode_raw_bytes, text).replace(_CONTROL, "")


def _decode_raw_bytes(run: re.Match) -> str:
    raw = run[0].encode(errors="surrogateescape")
    return raw.decode(errors="surrogateescape").translate(_SURROGATE_REPLACEMENTS)
