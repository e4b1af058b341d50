"""Load a SentencePiece model as a vocabulary table with its normalisation and decoding rules."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker. We use literal spaces instead, so it never occurs in normalised text.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# A merge is encoded as its rank, left-shifted by this many bits, plus its position in the word.
POSITION_BITS = 24
# Unigram penalty for an unknown character, added to the cost of the rarest piece.
_UNKNOWN_PENALTY = 10.0


def load_processor(path: str | None = None) -> SentencePieceProcessor:
    """Load a local model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return SentencePieceProcessor(model_proto=model_path.read_bytes())


def _get_bpe_merges(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the BPE merges that build ``piece`` from its characters, or None if it is unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while len(boundaries) > 2:
        pairs = (piece[start:stop] for start, stop in zip(boundaries, boundaries[2:]))
        candidates = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return None
        rank, index = min(candidates)
        merges.append((rank << POSITION_BITS) + boundaries[index])
        del boundaries[index + 1]
    return sorted(merges)


class PieceModel:
    """A BPE or unigram model without user-defined symbols. Memory use scales with the vocabulary size.

    ``pieces`` has the columns ``(piece, id, cost)``. A unigram piece's cost is its negated score. A BPE
    piece's cost is the list of merges that build it. BPE never skips an available merge, so it produces
    the segmentation whose merge list, sorted by rank and position, is lexicographically smallest.
    """

    def __init__(self, path: str | None = None):
        self._processor = load_processor(path)
        model = sentencepiece_model_pb2.ModelProto.FromString(
            self._processor.serialized_model_proto()
        )
        trainer = model.trainer_spec
        piece_type = model.SentencePiece
        if (
            trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "Only BPE and unigram models that put spaces before words are supported"
            )
        if any(
            entry.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for entry in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused symbols are not supported"
            )
        self.is_bpe = trainer.model_type == trainer.BPE
        self.unknown_id = next(
            i
            for i, entry in enumerate(model.pieces)
            if entry.type == piece_type.UNKNOWN
        )
        self.byte_ids = {
            int(entry.piece[1:-1], 16): i
            for i, entry in enumerate(model.pieces)
            if entry.type == piece_type.BYTE
        }
        self._added_prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""

        ids = [
            i for i, entry in enumerate(model.pieces) if entry.type == piece_type.NORMAL
        ]
        texts = [model.pieces[i].piece.replace(SPACE_MARK, " ") for i in ids]
        costs = -np.array([model.pieces[i].score for i in ids])
        self.longest = max(map(len, texts))
        self.unknown_cost = float(costs.max()) + _UNKNOWN_PENALTY
        if self.is_bpe:
            ranks = dict(zip(texts, np.unique(costs, return_inverse=True)[1].tolist()))
            costs = pa.array(
                [_get_bpe_merges(text, ranks) for text in texts], pa.list_(pa.int64())
            )
        self.pieces = pa.table(
            {"piece": texts, "id": pa.array(ids, pa.int32()), "cost": costs}
        ).drop_null()

        piece_bytes = [text.encode() for text in texts]
        # joinable[256 * a + b] is True if any piece contains byte a immediately followed by byte b.
        self.joinable = np.zeros(2**16, bool)
        self.joinable[
            [256 * a + b for piece in piece_bytes for a, b in zip(piece, piece[1:])]
        ] = True
        surfaces = dict(zip(ids, piece_bytes)) | {
            i: bytes([byte]) for byte, i in self.byte_ids.items()
        }
        surfaces[self.unknown_id] = trainer.unk_surface.encode()
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(model.pieces))], pa.binary()
        )
        self.sizes = pc.binary_length(self._surfaces).to_numpy()

    def normalise(self, texts: Sequence[bytes]) -> list[bytes]:
        """Apply the model's normalisation to each text, which may prepend a space."""
        return [
            self._processor.normalize(text).replace(SPACE_MARK.encode(), b" ")
            for text in texts
        ]

    def encode_whole(self, words: Sequence[str]) -> list[list[int]]:
        """Encode normalised words with the native SentencePiece encoder; used for words too long for a lattice."""
        if not words:
            return []
        model = sentencepiece_model_pb2.ModelProto.FromString(
            self._processor.serialized_model_proto()
        )
        identity_options = {
            "add_dummy_prefix": False,
            "remove_extra_whitespaces": False,
        }
        model.normalizer_spec.CopyFrom(
            sentencepiece_model_pb2.NormalizerSpec(**identity_options)
        )
        processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        return [processor.encode(word) for word in words]

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each id list to text. Control ids are skipped; null and out-of-range ids decode as unknown."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        pieces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown_id)
        )
        offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).to_pylist()],
            dtype=np.int32,
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces), b""
        ).to_pylist()
        return [
            text.removeprefix(self._added_prefix).decode(errors="replace")
            for text in joined
        ]
