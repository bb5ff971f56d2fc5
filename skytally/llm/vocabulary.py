"""Load the vocabulary of a pretrained SentencePiece model."""

import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character that represents a space in a model file.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The id and score of each piece (with plain spaces), and the ids of the 256 byte tokens.

    In a unigram model, scores are log probabilities. If `merges` is true, the model uses byte-pair
    encoding (BPE), and scores only rank the pieces by merge order.
    """

    pieces: dict[str, tuple[int, float]]
    first_byte_id: int
    merges: bool

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id. Control tokens map to empty bytes."""
        bytes_by_id = {
            piece_id: piece.encode() for piece, (piece_id, _) in self.pieces.items()
        }
        bytes_by_id |= {self.first_byte_id + byte: bytes([byte]) for byte in range(256)}
        return [
            bytes_by_id.get(piece_id, b"") for piece_id in range(max(bytes_by_id) + 1)
        ]

    def boundaries(self) -> np.ndarray:
        """Return a 256 x 256 mask of the byte pairs that no piece or UTF-8 character spans.

        The text on either side of such a boundary can be encoded independently.
        """
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self.pieces for pair in pairwise(piece.encode())
        }:
            is_boundary[pair] = False
        return is_boundary

    def last_merges(self) -> dict[str, tuple[str, str]]:
        """Map each piece that BPE can build from its characters to the pair in its final merge."""
        merge_by_piece = {
            piece: self._last_merge(piece) for piece in self.pieces if len(piece) > 1
        }
        return {piece: parts for piece, parts in merge_by_piece.items() if parts}

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        parts = list(piece)
        while len(parts) > 2:
            pairs = enumerate(map("".join, pairwise(parts)))
            candidates = [
                (-self.pieces[pair][1], index)
                for index, pair in pairs
                if pair in self.pieces
            ]
            if not candidates:
                return None
            _, index = min(candidates)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts[0], parts[1]


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

    The model must be lossless: it uses byte fallback, and normalization only prepends a space.
    """
    model = SentencePieceProcessor(
        model_file=model_file or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    first_byte_id = model.piece_to_id("<0x00>")
    sample_text = "ﬁ  Ａ\n"
    preserves_text = (
        model.normalize(sample_text).replace(SPACE_MARK, " ") == f" {sample_text}"
    )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = list(range(len(model)))
    entries = zip(
        ids,
        model.id_to_piece(ids),
        model.get_score(ids),
        *(check(ids) for check in special_checks),
    )
    pieces = {
        piece.replace(SPACE_MARK, " "): (piece_id, score)
        for piece_id, piece, score, *special_flags in entries
        if not any(special_flags)
    }
    spans_words = any(" " in piece.lstrip(" ") for piece in pieces)
    if not preserves_text or not model.is_byte(first_byte_id) or spans_words:
        raise ValueError(
            "the model must keep text intact, fall back to bytes and split at spaces"
        )
    return Vocabulary(
        pieces, first_byte_id, all(score.is_integer() for _, score in pieces.values())
    )
