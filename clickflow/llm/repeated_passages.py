"""Remove passages that occurred earlier in a corpus.

A window is a run of consecutive words of one text. Each word covered by a
window whose words also start earlier, in a text with a smaller id or earlier
in the same text, is removed; the first occurrence stays.

Most windows of a corpus occur once, and need not be compared at all. A first
pass over the texts fills a count-min sketch per task; the merged sketch never
counts a window too low. The second pass sends only windows counted twice or
more to an exact grouping by 128 bits of hashes.

The sketch counts anchors instead of windows. Among the short word runs inside
a window, its anchor is the one with the smallest hash. Equal windows have
equal anchors at different places, so an anchor that occurs once proves that
its windows do too, and neighbouring windows mostly share an anchor, which
leaves about a seventh as much to count.

Null texts have no words. Ids are compared as 64-bit integers; a null id comes
last. Of texts with the same id, the order of their hashes decides which is
earlier. Repeated rows, equal in id and text, count as one and give equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import PLAIN, Words, after_id, blocks, cover, find_words, sliding, windows
from clickflow.sources.tables import read_table

WINDOW = 20
ANCHOR = 8
#: Bits of the largest sketch: 2 ** 30 counters in each of two rows, 256 MB once
#: merged. A corpus beyond about 10 GB of text fills it further, and then more
#: single windows pass on to the exact grouping; none is lost.
MOST_BITS = 30
#: Bytes of text whose repeated windows are compared in one group.
TEXT_IN_SHARD = 8 << 20
_ROWS = 2
_CELLS = 1 << 16
#: Values or windows gathered in a task before they are sent on.
_GATHERED = 2_000_000


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts of whole windows, anchor hash of each, hashes of all places that are anchors)."""
    room = words.room()
    whole = room >= size
    if not whole.any():
        none = np.zeros(0, np.uint64)
        return np.zeros(0, np.int64), none, none
    short = windows(words.hashes(), ANCHOR)
    span = size - ANCHOR + 1
    least = sliding(short, span, np.minimum)
    starts = np.flatnonzero(whole)
    reached = np.zeros(len(short) + span - 1, np.uint64)
    reached[starts + span - 1] = least[starts]
    return starts, least[starts], short[sliding(reached, span, np.maximum) == short]


def _cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """The counter of each anchor in each row of the sketch, numbered through all rows."""
    mixed = anchors * np.uint64(0x9FB21C651E98DF25)
    return [((x >> np.uint64(64 - bits)) + np.uint64(row << bits)).astype(np.int64) for row, x in enumerate((anchors, mixed))]


def merged_sketch(docs: DataFrame, size: int, bits: int) -> Broadcast:
    """A bit for each counter of the sketch: whether it reached two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sketch(cells: list[np.ndarray]) -> pa.RecordBatch:
            # A counter stands for itself once or twice: more does not matter.
            cells = np.sort(np.concatenate(cells))
            cells = cells[np.append([True, True], cells[2:] != cells[:-2])[: len(cells)]]
            block, counts = np.unique(cells // _CELLS, return_counts=True)
            offsets = np.concatenate([[0], np.cumsum(2 * counts)]).astype(np.int32)
            data = pa.py_buffer((cells % _CELLS).astype(np.uint16))
            held = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(offsets), data])
            return pa.RecordBatch.from_arrays([pa.array(block), held], ["block", "cells"])

        held, n = [], 0
        for batch in blocks(batches, "text"):
            anchors = _anchors(find_words(batch.column("text"), PLAIN), size)[2]
            held += _cells(anchors, bits)
            n += len(anchors)
            if n >= _GATHERED:
                yield sketch(held)
                held, n = [], 0
        if n:
            yield sketch(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist()):
                own = counters.setdefault(block, np.zeros(_CELLS, np.uint8))
                own[:] = np.minimum(own + np.bincount(np.frombuffer(cells, np.uint16), minlength=_CELLS), 2)
        for block, own in counters.items():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([np.packbits(own >= 2).tobytes()])], ["block", "bits"])

    sketches = docs.select("text").mapInArrow(count, "block long, cells binary")
    merged = sketches.repartition("block").mapInArrow(merge, "block long, bits binary").toArrow()
    bitmap = np.zeros((max(1, (_ROWS << bits) // _CELLS), _CELLS // 8), np.uint8)
    for block, own in zip(merged["block"].to_pylist(), merged["bits"].to_pylist()):
        bitmap[block] = np.frombuffer(own, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _repeated(bitmap: np.ndarray, anchors: np.ndarray, bits: int) -> np.ndarray:
    found = np.ones(len(anchors), bool)
    for cells in _cells(anchors, bits):
        found &= (bitmap[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return found


@dataclass
class _Places:
    """Windows and where they start. Equal windows have equal anchors and codes."""

    anchor: np.ndarray
    code: np.ndarray
    doc: np.ndarray
    row: np.ndarray
    start: np.ndarray

    def take(self, which: np.ndarray) -> "_Places":
        return _Places(*(getattr(self, f.name)[which] for f in fields(self)))

    def is_later(self) -> np.ndarray:
        """Which windows have an equal one at an earlier place."""
        order = np.lexsort((self.start, self.row, self.doc, self.code, self.anchor))
        x = self.take(order)
        new = np.append(True, (x.anchor[1:] != x.anchor[:-1]) | (x.code[1:] != x.code[:-1]))[: len(order)]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        out = np.zeros(len(order), bool)
        out[order] = (x.doc != x.doc[first]) | (x.row != x.row[first]) | (x.start != x.start[first])
        return out

    def spans(self, size: int) -> np.ndarray:
        """The stretches of words that the windows cover, each as doc, row, first, last."""
        x = self.take(np.lexsort((self.start, self.row, self.doc)))
        new = np.append(True, (x.doc[1:] != x.doc[:-1]) | (x.row[1:] != x.row[:-1]) | (x.start[1:] > x.start[:-1] + size))[: len(x.doc)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new))[: len(first)] - 1
        return np.stack([x.doc[first], x.row[first], x.start[first], x.start[last].astype(np.int64) + size], axis=1)

    def packed(self, shards: int, spans: np.ndarray) -> pa.RecordBatch:
        """One row per shard; any one of them also takes the spans.

        Neighbouring windows with one anchor need its hash and their place once.
        """
        mixed = self.anchor * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)
        shard = (mixed * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((self.start, self.row, self.doc, shard))
        x, shard = self.take(order), shard[order]
        same = (x.anchor[1:] == x.anchor[:-1]) & (x.doc[1:] == x.doc[:-1]) & (x.row[1:] == x.row[:-1])
        heads = np.flatnonzero(np.append(True, ~(same & (x.start[1:] == x.start[:-1] + 1))))
        counts = np.diff(np.append(heads, len(shard))).astype(np.int32)
        used, at = np.unique(shard, return_index=True)
        ends, run = np.append(at[1:], len(shard)), np.searchsorted(heads, np.append(at, len(shard)))
        runs = [x.anchor[heads], x.doc[heads], x.row[heads], x.start[heads], counts]
        columns = [[c[i:j].tobytes() for i, j in zip(run, run[1:])] for c in runs]
        codes = [x.code[i:j].tobytes() for i, j in zip(at, ends)]
        carried = [b""] * len(used)
        carried[int(shard.sum()) % len(used)] = spans.tobytes()
        return pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c, pa.binary()) for c in (codes, *columns, carried))], _PACKED)

    @staticmethod
    def unpacked(table: pa.Table) -> "_Places":
        kinds = zip(_PACKED[1:-1], (np.uint64, np.uint64, np.int64, np.int32, np.int32, np.int32))
        code, anchor, doc, row, start, counts = (np.frombuffer(b"".join(table[k].to_pylist()), kind) for k, kind in kinds)
        within = np.arange(len(code)) - np.repeat(np.cumsum(counts) - counts, counts)
        anchor, doc, row, start = (np.repeat(c, counts) for c in (anchor, doc, row, start))
        return _Places(anchor, code, doc, row, (start + within).astype(np.int32))


_PACKED = ["shard", "code", "anchor", "doc", "row", "start", "counts", "spans"]


def _later_spans(docs: DataFrame, sketch: Broadcast, size: int, bits: int, shards: int) -> DataFrame:
    """Stretches of words covered by windows that start earlier elsewhere.

    A task first compares its own windows and sends on the earliest of equal
    ones, so a passage that very many texts share leaves it once, not once for
    each text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send(held: list[_Places]) -> pa.RecordBatch:
            places = _Places(*(np.concatenate([getattr(x, f.name) for x in held]) for f in fields(_Places)))
            later = places.is_later()
            return places.take(~later).packed(shards, places.take(later).spans(size))

        held, n = [], 0
        for batch in blocks(batches, "text"):
            words = find_words(batch.column("text"), PLAIN)
            starts, anchors, _ = _anchors(words, size)
            maybe = _repeated(sketch.value, anchors, bits)
            starts = starts[maybe]
            if not len(starts):
                continue
            rows = words.rows()[starts]
            doc, row = (batch.column(k).to_numpy(zero_copy_only=False)[rows] for k in ("doc", "row"))
            codes = windows(words.hashes(1), size, 1)[starts]
            held.append(_Places(anchors[maybe], codes, doc, row, (starts - words.first[rows]).astype(np.int32)))
            n += len(starts)
            if n >= _GATHERED:
                yield send(held)
                held, n = [], 0
        if n:
            yield send(held)

    def settle(table: pa.Table) -> pa.Table:
        places = _Places.unpacked(table)
        known = np.frombuffer(b"".join(table["spans"].to_pylist()), np.int64).reshape(-1, 4)
        spans = np.concatenate([known, places.take(places.is_later()).spans(size)])
        return pa.Table.from_arrays([pa.array(c.astype(t)) for c, t in zip(spans.T, (np.int64, *(np.int32,) * 3))], ["doc", "row", "first", "last"])

    packed = docs.select("doc", "row", "text").mapInArrow(find, "shard long, " + ", ".join(f"{k} binary" for k in _PACKED[1:]))
    return packed.groupBy("shard").applyInArrow(settle, "doc long, row int, first int, last int")


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(
        F.col(doc_id).alias("id"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.hash(text).alias("row"),
        F.col(text).alias("text"),
    )


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WINDOW, sketch_bits: int | None = None
) -> DataFrame:
    """Per document: id, ``n_words``, ``n_removed`` and ``kept``, its other words joined by spaces.

    The sketch grows with the text, to about four counters for each anchor,
    unless ``sketch_bits`` sets its size.
    """
    if size < ANCHOR:
        raise ValueError(f"a window has {ANCHOR} words at least")
    docs = _keyed(docs, doc_id, text)
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = sketch_bits or min(MOST_BITS, max(16, int(volume // 10).bit_length()))
    later = _later_spans(docs, merged_sketch(docs, size, bits), size, bits, int(volume // TEXT_IN_SHARD) + 1)
    spans = later.groupBy("doc", "row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = find_words(batch.column("text"), PLAIN)
            spans = batch.column("spans")
            base = np.repeat(words.first[:-1], spans.value_lengths().fill_null(0).to_numpy())
            first, last = (spans.flatten().field(k).to_numpy() + base for k in (0, 1))
            gone = cover(len(words), first, last - first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(words.counts.astype(np.int64)),
                    pa.array(words.per_row(gone).astype(np.int64)),
                    words.joined(~gone),
                ],
                ["id", "n_words", "n_removed", "kept"],
            )

    joined = docs.join(spans, ["doc", "row"], "left").select("id", "text", "spans")
    return joined.mapInArrow(cut, after_id(docs, "n_words long, n_removed long, kept string")).withColumnRenamed("id", doc_id)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what stays."""
    kept = remove_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
