"""Lookup tables for a SentencePiece model: pieces, lattice weights and word boundaries.

Pieces are stored with a plain space in place of SentencePiece's whitespace marker.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from quotemill.llm.merging import PairRanks, compute_merge_steps

SPACE_MARK = "▁"

# A weight packs a merge's rank, offset in the word and follow-up merge order, from high to low bits.
POSITION_WEIGHT = 2**32
_RANK_WEIGHT = 2**40

# A label is greater than any weight and packs a piece's offset in the word, length and token id.
LABEL, LENGTH_WEIGHT = 2**62, 2**24

_PROBE_TEXT = "  The  ﬁrst\tunbelievably\nuntokenizable 2025 cafés Ａ\U00010348 <s> "


@dataclass(frozen=True)
class PieceModel:
    """A lossless BPE model with byte fallback, as used by most LLMs."""

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    size: int

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a ``.model`` file, encoding a probe text to detect and reject unsupported models."""
        sp = SentencePieceProcessor(model_file=path)
        special_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
        token_ids = list(range(sp.vocab_size()))
        is_special = np.any([check(token_ids) for check in special_checks], axis=0)
        token_ids = np.flatnonzero(~is_special).tolist()
        pieces = [piece.replace(SPACE_MARK, " ") for piece in sp.id_to_piece(token_ids)]
        ranks = np.unique(-np.array(sp.get_score(token_ids)), return_inverse=True)[1]
        model = cls(
            dict(zip(pieces, token_ids)),
            dict(zip(pieces, ranks.tolist())),
            sp.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]),
            sp.vocab_size(),
        )
        if model.merged(f" {_PROBE_TEXT}", model.pair_ranks()) != sp.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{path} is not a lossless byte-pair model with a space prefix"
            )
        return model

    def pair_ranks(self) -> PairRanks:
        """Return the merge rank of every pair of strings that concatenate to a piece."""
        return {
            (piece[:split_idx], piece[split_idx:]): rank
            for piece, rank in self.ranks.items()
            for split_idx in range(1, len(piece))
        }

    def merged(self, word: str, pair_ranks: PairRanks) -> list[int]:
        """Encode a word to token ids by direct merging, for words too long for a lattice row."""
        merged_offsets = {
            right for _, _, right in compute_merge_steps(word, pair_ranks)
        }
        ids = []
        for start, end in pairwise(
            i for i in range(len(word) + 1) if i not in merged_offsets
        ):
            if (piece := word[start:end]) in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.byte_ids[byte] for byte in piece.encode()]
        return ids

    def piece_table(self) -> pa.Table:
        """Return each ``piece`` reachable by merging, with its merge ``weights`` and its label.

        A segmentation is the result of BPE when some boundaries cannot be crossed. It applies the
        same merges as unconstrained BPE until it has to skip one for a later one. The correct
        lattice path is therefore the one with the lexicographically smallest sorted weight list.
        """
        pair_ranks = self.pair_ranks()
        steps = {piece: compute_merge_steps(piece, pair_ranks) for piece in self.ids}
        reachable = (
            piece
            for piece, merges in steps.items()
            if len(merges) == len(piece) - 1 > 0
        )
        cascades = {piece: _group_merge_cascades(steps[piece]) for piece in reachable}
        followups = sorted(
            {followup for groups in cascades.values() for _, _, followup in groups}
        )
        followup_order = {followup: index for index, followup in enumerate(followups)}

        def compute_weights(piece: str) -> list[int]:
            merge_weights = (
                rank * _RANK_WEIGHT
                + offset * POSITION_WEIGHT
                + followup_order[followup]
                for rank, offset, followup in cascades[piece]
            )
            return [
                *merge_weights,
                LABEL + len(piece) * LENGTH_WEIGHT + self.ids[piece],
            ]

        return pa.table(
            {"piece": list(cascades), "weights": list(map(compute_weights, cascades))}
        )

    def joined_bytes(self) -> np.ndarray:
        """Return a mask of the byte pairs that can be adjacent within a piece or a character."""
        pair_mask = np.zeros((256, 256), bool)
        pair_mask[:, 0x80:0xC0] = True
        pairs = {pair for piece in self.ids for pair in pairwise(piece.encode())}
        pair_mask[*zip(*pairs)] = True
        return pair_mask

    def spellings(self) -> pa.Array:
        """Return each token's bytes, indexed by token id. Control tokens map to empty bytes."""
        bytes_by_id = {token_id: piece.encode() for piece, token_id in self.ids.items()}
        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self.byte_ids)
        }
        return pa.array(
            [bytes_by_id.get(i, b"") for i in range(self.size)], pa.binary()
        )


def split_words(texts: pa.Array, joined_bytes: np.ndarray) -> pa.ListArray:
    """Prefix non-empty UTF-8 texts with a space and split at every boundary no piece can span."""
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    prefixes = pc.if_else(pc.equal(pc.binary_length(texts), 0), b"", b" ")
    texts = pc.binary_join_element_wise(prefixes, texts, b"")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(content, np.uint8, offsets[-1])

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joined_bytes.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), content]
    )
    return pa.ListArray.from_arrays(np.searchsorted(bounds, offsets), words)


def _group_merge_cascades(
    steps: list[tuple[int, int, int]],
) -> list[tuple[int, int, tuple]]:
    """Return merges in increasing (rank, offset) order, each with the follow-up merges it enables.

    A follow-up sorts no later than the merge that enables it. Follow-ups are rare and occur when
    pieces share a rank, as runs of spaces do.
    """
    cascades = []
    for rank, offset, _ in steps:
        if cascades and (rank, offset) <= cascades[-1][:2]:
            cascades[-1][2].append((rank, offset - cascades[-1][1]))
        else:
            cascades.append((rank, offset, []))
    return [
        (rank, offset, (*followup, (math.inf, 0)))
        for rank, offset, followup in cascades
    ]
