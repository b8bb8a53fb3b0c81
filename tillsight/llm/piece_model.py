"""A SentencePiece vocabulary as a table of pieces, with the attributes needed for lattice search.

For a unigram model, each piece has a log probability. BPE scores only rank merges, so the path with the highest
total score is not the BPE segmentation. Each BPE piece instead has a merge condition: when its merge is applied,
the text before its right part must still end with its left part as a token. The best path to a position then
ends with the longest piece whose condition holds, and matches the BPE token ids exactly.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillsight.llm import ragged
from tillsight.llm.words import Words, split_at

# SentencePiece whitespace marker.
SPACE = "\u2581"
# This chunk size keeps the working arrays in the CPU cache.
_CHARACTERS_PER_CHUNK = 2**15


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with byte fallback for out-of-vocabulary characters.

    ``pieces`` has the columns ``piece``, ``id``, and either ``score`` or those from ``_build_merge_conditions``.
    ``surfaces`` holds the bytes that each id decodes to.
    """

    serialized: bytes
    pieces: pa.Table
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        serialized = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=serialized)
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte pieces, so it cannot encode every text"
            )
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(n): n
            for n in range(len(model))
            if not any(check(n) for check in special_token_checks)
        }
        scores = {piece: model.get_score(n) for piece, n in ids.items()}
        # Infer the model type: BPE merge ranks are integers, while unigram log probabilities are not.
        if all(score.is_integer() for score in scores.values()):
            piece_attrs = _build_merge_conditions(scores)
        else:
            piece_attrs = {piece: {"score": score} for piece, score in scores.items()}
        pieces = pa.Table.from_pylist(
            [
                {"piece": piece, "id": ids[piece]} | attrs
                for piece, attrs in piece_attrs.items()
            ]
        )
        surfaces = {n: piece.replace(SPACE, " ").encode() for piece, n in ids.items()}
        surfaces |= {n: bytes([byte]) for byte, n in enumerate(byte_ids)}
        return cls(
            serialized,
            pieces,
            byte_ids,
            [surfaces.get(n, b"") for n in range(len(model))],
        )

    @property
    def is_unigram(self) -> bool:
        return "score" in self.pieces.column_names

    @property
    def adds_space(self) -> bool:
        """Whether encoding adds a leading space that decoding must strip."""
        return (
            SentencePieceProcessor(model_proto=self.serialized)
            .normalize("a")
            .startswith(SPACE)
        )


class _Merge(NamedTuple):
    rank: float
    left: str
    right: str


def _find_last_merge(piece: str, scores: Mapping[str, float]) -> _Merge | None:
    """Return a piece's final BPE merge, ranked no earlier than the merges it depends on, or None if there is none."""
    parts, merge = list(piece), None
    while len(parts) > 1:
        candidates = [
            (-scores[pair], i)
            for i, pair in enumerate(map("".join, pairwise(parts)))
            if pair in scores
        ]
        if not candidates:
            return None
        rank, i = min(candidates)
        merge = _Merge(max(rank, merge.rank) if merge else rank, *parts[i : i + 2])
        parts[i : i + 2] = [merge.left + merge.right]
    return merge


def _build_merge_conditions(scores: Mapping[str, float]) -> dict[str, dict[str, int]]:
    """Map each piece to the row range ``low`` to ``high`` of pieces that may end ``back`` positions before its end.

    These are its left part and any piece built from that part by merges ranked after the piece's own. Indexing
    the merge tree in preorder, latest merge first, makes them a contiguous range. A single character may follow
    any piece.
    """
    merges = {
        piece: merge for piece in scores if (merge := _find_last_merge(piece, scores))
    }
    children = defaultdict(list)
    for piece in sorted(merges, key=merges.get, reverse=True):
        children[merges[piece].right].append(piece)
    indices, subtree_ends = {}, {}

    def index_subtree(piece: str) -> None:
        indices[piece] = len(indices)
        for child in children[piece]:
            index_subtree(child)
        subtree_ends[piece] = len(indices) - 1

    for character in (piece for piece in scores if len(piece) == 1):
        index_subtree(character)

    def build_condition(piece: str) -> dict[str, int]:
        if piece not in merges:
            return {"back": 1, "low": 0, "high": len(indices)}
        rank, left, right = merges[piece]
        later_subtree_ends = (
            subtree_ends[child] for child in children[left] if merges[child].rank > rank
        )
        return {
            "back": len(right),
            "low": indices[left],
            "high": max(later_subtree_ends, default=indices[left]),
        }

    return {piece: build_condition(piece) for piece in indices}


class PreTokenizer:
    """Normalises texts and splits them between any two characters that are never adjacent within a piece."""

    def __init__(self, model: PieceModel):
        self._normaliser = SentencePieceProcessor(model_proto=model.serialized)
        bigrams = {
            pair
            for piece in model.pieces["piece"].to_pylist()
            for pair in pairwise(map(ord, piece))
        }
        alphabet, bigram_indices = np.unique(
            np.array(sorted(bigrams), np.int64).reshape(-1, 2), return_inverse=True
        )
        # Index 0 is reserved for characters that do not appear in any bigram.
        self._numbers = np.zeros(alphabet.max(initial=0) + 2, np.intp)
        self._numbers[alphabet] = np.arange(1, len(alphabet) + 1)
        self._apart = np.ones((len(alphabet) + 1,) * 2, np.bool_)
        self._apart[tuple(bigram_indices.T + 1)] = False

    def cut(self, texts: pa.Array) -> Words:
        normalised = [
            self._normaliser.normalize(text)
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        data, offsets = ragged.from_binary(
            pa.array(normalised, pa.large_binary()), np.uint8
        )
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<i4")
        is_boundary = np.ones(len(code_points), np.bool_)
        for start in range(1, len(code_points), _CHARACTERS_PER_CHUNK):
            indices = self._numbers.take(
                code_points[start - 1 : start + _CHARACTERS_PER_CHUNK], mode="clip"
            )
            is_boundary[start : start + _CHARACTERS_PER_CHUNK] = self._apart.take(
                indices[:-1] * len(self._apart) + indices[1:]
            )
        split_mask = (data & 0xC0) != 0x80
        split_mask[split_mask.copy()] = is_boundary
        return split_at(data, offsets, split_mask)
