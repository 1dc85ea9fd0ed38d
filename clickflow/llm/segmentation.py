"""Encode texts into their N best SentencePiece segmentations, and decode them.

All ways to cover a text with vocabulary pieces form a lattice. A forward
Viterbi pass gives the best score of reaching each position; a backward A*
search from the end then uses these scores as exact estimates of what remains,
so it meets complete segmentations in order of score. No piece reaches over a
space or a line break, so the search runs once for each distinct part of a
block of texts, and the N best of a text are put together from the parts whose
alternatives cost least.

Pieces of a unigram model have log-probabilities as scores. Pieces of a BPE
model only have merge ranks; their log-probabilities are estimated by Zipf's
law, as frequent pieces are merged first. Characters without a piece of their
own become byte pieces.
"""

from __future__ import annotations

import gc
import heapq
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.pieces import SPACE, PieceModel, model_path, split_parts
from clickflow.llm.words import after_id, blocks, lists, pieces_of
from clickflow.sources.tables import read_table

_BPE = 2
#: How much less likely a character in bytes is than the rarest piece, in nats.
_BYTES_PENALTY = 10.0
_BLOCK_BYTES = 2 << 20
#: Pieces decoded at a time.
_DECODED_PIECES = 1 << 20
#: Parts that a task remembers, about 0.5 kB each.
_CACHED_PARTS = 200_000
#: What a character has that no piece begins with.
_NO_PIECE = ((), {})
Segmentation = tuple[float, tuple[int, ...]]


class Lattice:
    """Finds the best segmentations of one part of a text."""

    def __init__(self, model: PieceModel):
        spec = model.spec
        if spec.trainer_spec.model_type == _BPE:
            rank = {p: n for n, p in enumerate(sorted(model.words, key=lambda p: -spec.pieces[model.words[p]].score))}
            total = math.log(sum(1 / (n + 2) for n in rank.values()))
            scores = {p: -math.log(n + 2) - total for p, n in rank.items()}
        else:
            scores = {p: spec.pieces[i].score for p, i in model.words.items()}
        #: Score and id of each piece that a text may begin with.
        self.beginnings: dict[str, tuple] = {p.replace(SPACE, " "): (scores[p], (i,)) for p, i in model.words.items()}
        #: By character: the piece that ends with it, empty if there is none, and the characters that may follow.
        self.first: dict[str, list] = {}
        for text, piece in self.beginnings.items():
            follow = self.first
            for char in text:
                step = follow.setdefault(char, [(), {}])
                follow = step[1]
            step[0] = piece
        self.floor = min(scores.values(), default=0.0) - _BYTES_PENALTY
        self.bytes = model.bytes
        #: The text looked at last, with the arcs that end at each of its positions and the pieces that reach over it.
        self.text, self.arcs, self.begun = "", [[]], [[]]

    def forward(self, text: str) -> list[list[tuple]]:
        """The arcs that end at each position of a text, best first.

        An arc is (score of the best way through it, start, piece). The first of
        those that end at a position gives the best score of reaching it. What
        the text before it begins with too is not looked at again, so texts in
        alphabetical order take the least time.
        """
        first, arcs, begun, at = self.first, self.arcs, self.begun, 0
        for char, last in zip(text, self.text):
            if char != last:
                break
            at += 1
        del arcs[at + 1 :], begun[at + 1 :]
        here, open_pieces = arcs[at], begun[at]
        for at in range(at, len(text)):
            char = text[at]
            before = here[0][0] if at else 0.0
            here, reaching = [], []
            for start, score, follow in open_pieces:
                if char in follow:
                    piece, more = follow[char]
                    if piece:
                        here.append((score + piece[0], start, piece))
                    if more:
                        reaching.append((start, score, more))
            piece, more = first.get(char, _NO_PIECE)
            if not piece:
                piece = (self.floor, tuple(self.bytes[b] for b in char.encode()))
            here.append((before + piece[0], at, piece))
            if more:
                reaching.append((at, before, more))
            if len(here) > 1:
                here.sort(reverse=True)
            arcs.append(here)
            begun.append(reaching)
            open_pieces = reaching
        self.text = text
        return arcs

    def best(self, text: str, n: int) -> list[Segmentation]:
        """The n best segmentations with their scores, best first.

        The search goes from the end to the start. What remains is known
        exactly, so an open path stands for a segmentation of just its
        estimated score: the best one is followed to the start, and the other
        arcs on its way are kept as openings for the next.
        """
        arcs = self.forward(text)
        found: list[Segmentation] = []
        # An opening: estimated score, arc, score and pieces of what follows it.
        openings = [(arc[0], arc, 0.0, ()) for arc in arcs[-1]]
        while openings and len(found) < n:
            best = max(openings)
            openings.remove(best)
            _, (_, start, (score, own)), done, ids = best
            missing = n - len(found)
            while True:
                done += score
                ids = own + ids
                if not start:
                    break
                here = arcs[start]
                if missing > 1 and len(here) > 1:
                    openings += [(arc[0] + done, arc, done, ids) for arc in here[1:missing]]
                _, start, (score, own) = here[0]
            found.append((done, ids))
        return found


def _combine(options: list[tuple[int, list[Segmentation]]], best: float, n: int) -> list[dict]:
    """The 2nd to n-th best segmentations of a text from alternatives of its parts.

    ``options`` holds (place, N best) of the parts that alternatives may come
    from. Each result lists only the parts that differ from the best one.
    """
    found: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
    for place, choices in options:
        more = [(loss + choices[0][0] - choices[k][0], (*used, (place, k))) for loss, used in found for k in range(1, len(choices))]
        found = heapq.nsmallest(n, found + more)
    own = dict(options)
    return [
        {"score": best - loss, "changes": [{"part": place, "ids": list(own[place][k][1])} for place, k in used]}
        for loss, used in found[1:]
    ]


_OTHERS_SQL = "others array<struct<score: double, changes: array<struct<part: int, ids: array<int>>>>>"
ENCODED = f"ids array<int>, score double, {_OTHERS_SQL}"
_CHANGES = pa.list_(pa.struct([("part", pa.int32()), ("ids", pa.list_(pa.int32()))]))
_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("changes", _CHANGES)]))


@contextmanager
def _no_cycle_search() -> Iterator[None]:
    """Arcs and pieces form no cycles, and looking for some among them takes a fifth of the time."""
    searching = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if searching:
            gc.enable()


class Encoder:
    """Encodes columns of texts, and remembers the parts it has segmented."""

    def __init__(self, model: PieceModel, n_best: int):
        self.lattice, self.n_best = Lattice(model), n_best
        self.known: dict[str, list[Segmentation]] = {}

    def _segment(self, parts: list[str]) -> list[list[Segmentation]]:
        new = {part: self.lattice.best(part, self.n_best) for part in sorted(set(parts).difference(self.known))}
        self.known.update((part, found) for part, found in new.items() if len(part) < 32)
        own = [self.known.get(part) or new[part] for part in parts]
        if len(self.known) > _CACHED_PARTS:
            # What this block had too includes all that is frequent.
            self.known = {part: found for part, found in zip(parts, own) if len(part) < 32}
        return own

    @_no_cycle_search()
    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """The columns of ``ENCODED``."""
        parts, n = split_parts(texts), self.n_best
        own = self._segment(parts.distinct)
        scores = np.array([x[0][0] for x in own])
        losses = np.array([x[0][0] - x[1][0] if len(x) > 1 else np.inf for x in own])
        sizes = np.fromiter((len(x[0][1]) for x in own), np.int64, len(own))
        flat = np.fromiter(chain.from_iterable(x[0][1] for x in own), np.int32, int(sizes.sum()))
        table = lists(flat, sizes).take(pa.array(parts.index))
        pieces = np.concatenate([[0], np.cumsum(sizes[parts.index])])[parts.first]
        total, others = [], []
        for a, b in zip(parts.first, parts.first[1:]):
            index = parts.index[a:b]
            total.append(float(scores[index].sum()))
            loss = losses[index]
            near = np.argpartition(loss, n - 2)[: n - 1] if b - a >= n else np.arange(b - a)
            near = near[np.isfinite(loss[near])]
            others.append(_combine([(int(p), own[index[p]]) for p in sorted(near)], total[-1], n))
        return [lists(table.flatten(), np.diff(pieces)), pa.array(total, pa.float64()), pa.array(others, _OTHERS)]


class Decoder:
    """Turns columns of piece ids back into texts."""

    def __init__(self, model: PieceModel):
        table = [b""] * len(model.spec.pieces)
        for piece, i in model.words.items():
            table[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(model.bytes):
            table[i] = bytes([byte])
        self.table = pa.array(table, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts without the space that the encoder puts first; null stays null."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        pieces = self.table.take(ids.flatten().cast(pa.int64()))
        data = pieces.buffers()[2]
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(pieces).to_numpy())])[np.concatenate([[0], np.cumsum(sizes)])]
        data = memoryview(data)[: ends[-1]] if data else b""
        texts = [str(data[a + 1 : b], "utf-8", "replace") for a, b in zip(ends.tolist(), ends[1:].tolist())]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


def _shared_model(frame: DataFrame, model_file: str) -> Callable[[], PieceModel]:
    shared = frame.sparkSession.sparkContext.broadcast(PieceModel.load(model_file).data)
    return lambda: PieceModel(shared.value)


def encode(docs: DataFrame, model_file: str, n_best: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, text, ``ids``, ``score`` and ``others``.

    ``ids`` is the best segmentation of the whole text. ``others`` holds the
    next ones, up to ``n_best`` in all, each as its score and the parts in
    which it differs from the best. Null and empty texts have no pieces.
    Repeated rows are encoded each.
    """
    model = _shared_model(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model(), n_best)
        for batch in blocks(batches, "text", _BLOCK_BYTES):
            columns = [*batch.columns, *encoder.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "ids", "score", "others"])

    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(run, after_id(source, f"text string, {ENCODED}")).withColumnsRenamed({"id": doc_id, "text": text})


def _borders(column: pa.ListArray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])


def decode(encoded: DataFrame, model_file: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text that a column of piece ids stands for.

    Null gives null. Bytes that are not valid UTF-8 become replacement characters.
    """
    model = _shared_model(encoded, model_file)
    kept = [c for c in encoded.columns if c != to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model())
        for batch in (part for whole in batches for part in pieces_of(whole, _borders(whole.column(ids)), _DECODED_PIECES)):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), decoder.decode(batch.column(ids))], [*kept, to])

    frame = encoded.select(*kept)
    return frame.mapInArrow(run, frame.withColumn(to, F.lit("")).schema)


def encode_and_check(docs: DataFrame, model_file: str, n_best: int = 2) -> DataFrame:
    """Piece ids of each document, its next best segmentation, and whether decoding gives the text back.

    One step encodes a block of texts and decodes it again, so the texts and
    the model are held once and only the result leaves the worker.
    """
    model = _shared_model(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model()
        encoder, decoder = Encoder(pieces, n_best), Decoder(pieces)
        del pieces
        for batch in blocks(batches, "text", _BLOCK_BYTES):
            ids, score, others = encoder.encode(batch.column("text"))
            text = pc.replace_substring(batch.column("text").fill_null(""), SPACE, " ")
            columns = [batch.column("id"), ids.value_lengths().cast(pa.int64()), score, ids, others, pc.equal(decoder.decode(ids), text)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_pieces", "score", "ids", "others", "round_trip"])

    source = docs.select(F.col("doc_id").alias("id"), "text")
    schema = after_id(source, f"n_pieces long, score double, ids array<int>, {_OTHERS_SQL}, round_trip boolean")
    return source.mapInArrow(run, schema).withColumnRenamed("id", "doc_id")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two best segmentations of every document into pieces, decoded again as proof."""
    return encode_and_check(read_table(spark, base_dir, "documents"), model_path())
