"""A SentencePiece vocabulary, and texts cut where none of its pieces can reach over.

No piece of the supported vocabularies has a space after another character or
a line break beside another character. Texts can therefore be cut before each
run of spaces and around each line break, every distinct part be handled once
for a whole block of texts, and the results be put together again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

from clickflow.llm.words import utf8

SPACE = "▁"
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass
class Parts:
    """Distinct parts of a block of texts, and where they occur.

    A part that follows a space or starts a text begins with a space, as the
    encoder puts one before each text. ``first[r]:first[r + 1]`` are the
    places of row r in ``index``.
    """

    distinct: list[str]
    index: np.ndarray
    first: np.ndarray


class PieceModel:
    """The pieces of a model file's bytes."""

    def __init__(self, data: bytes):
        self.data = data
        self.spec = proto.ModelProto()
        self.spec.ParseFromString(data)
        rules = self.spec.normalizer_spec
        plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        if not plain or rules.precompiled_charsmap or not self.spec.trainer_spec.byte_fallback:
            raise ValueError("only models with byte fallback that leave texts as they are can be used")
        crossing = [p for p in self.words if SPACE in p.lstrip(SPACE) or "\n" in p and len(p) > 1]
        if crossing:
            raise ValueError(f"pieces reach over spaces or line breaks: {crossing[:3]}")

    @staticmethod
    def load(path: str) -> "PieceModel":
        with open(path, "rb") as file:
            return PieceModel(file.read())

    @cached_property
    def words(self) -> dict[str, int]:
        """Id of each ordinary piece."""
        return {p.piece: i for i, p in enumerate(self.spec.pieces) if p.type in (_NORMAL, _USER_DEFINED)}

    @cached_property
    def bytes(self) -> list[int]:
        """Ids of the 256 byte pieces, by byte."""
        found = {int(p.piece[3:-1], 16): i for i, p in enumerate(self.spec.pieces) if p.type == _BYTE}
        return [found[b] for b in range(256)]

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.data)


def split_parts(column: pa.Array) -> Parts:
    """Cut the texts of a column into parts; null and empty texts have none."""
    data, borders = utf8(column)
    if SPACE.encode() in data.tobytes():
        text = pa.array([x and x.replace(SPACE, " ") for x in column.to_pylist()], pa.large_string())
        data, borders = utf8(text)
    rows = np.flatnonzero(np.diff(borders))
    heads = borders[:-1][rows]
    space, line = data == 32, data == 10
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = line
    cut[1:] |= line
    cut[1:-1] |= space[1:] & ~space[:-1]
    cut[:-1] |= space & np.append(False, line[:-1])
    cut[heads] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(data)).astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = parts.dictionary_encode()
    distinct = [x.decode() for x in coded.dictionary.to_pylist()]
    index = coded.indices.to_numpy().astype(np.int64)
    place = {}
    for at in np.searchsorted(starts, heads).tolist():
        own = " " + distinct[index[at]]
        index[at] = place.setdefault(own, len(distinct))
        if index[at] == len(distinct):
            distinct.append(own)
    return Parts(distinct, index, np.searchsorted(starts, borders))
