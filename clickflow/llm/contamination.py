"""Find benchmark passages inside training documents and take them out.

Benchmark texts are cut into windows of consecutive words. Their hashes are
broadcast, every window of every document is looked up in them, and each hit
is verified by a second, independent hash of the same words. A document word
inside any verified window is hit.

Words are runs of digits, ASCII letters (in either case) and characters beyond
ASCII, so punctuation and case do not hide a passage. An item with fewer words
than a window counts as one window; an item without words is never found. Null
texts have no words. Every input row gives one output row, repeated rows and
null ids included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import ALPHANUMERIC, Words, blocks, cover, find_words, lists, windows
from clickflow.sources.tables import read_table

#: Consecutive words that make a benchmark passage recognisable.
WINDOW = 13
#: Windows broadcast at a time, about 30 bytes each; more are scanned for in turn.
BROADCAST_WINDOWS = 2_000_000
#: A document is contaminated from this share of hit words on.
SHARE = 0.05
_FILTER_BITS = 22
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """One row per distinct window of an item: size, code, proof, item.

    An item without an id is listed as the empty string.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = find_words(batch.column("text"), ALPHANUMERIC)
            for n in np.unique(np.minimum(words.counts, size)).tolist():
                if not n:
                    continue
                whole = np.minimum(words.counts, size)[words.rows()] == n
                starts = np.flatnonzero(whole & (words.room() >= n))
                codes = [windows(words.hashes(lane), n, lane)[starts].view(np.int64) for lane in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(starts), n, np.int32)),
                        *map(pa.array, codes),
                        batch.column("item").take(pa.array(words.rows()[starts])),
                    ],
                    ["size", "code", "proof", "item"],
                )

    source = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    return source.mapInArrow(cut, "size int, code long, proof long, item string").distinct()


class _Known:
    """Benchmark windows of one size, sorted by hash, with the items they come from."""

    def __init__(self, code: np.ndarray, proof: np.ndarray, item: np.ndarray):
        order = np.lexsort((proof, code))
        self.code, self.proof, self.item = code[order], proof[order], item[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[code >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, words: Words, size: int, hashes: list[np.ndarray], room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, item) of every window of the words that an item has too."""
        codes = windows(hashes[0], size)
        near = np.flatnonzero(self.maybe[codes >> np.uint64(64 - _FILTER_BITS)])
        near = near[room[near] >= size]
        low, high = (np.searchsorted(self.code, codes[near], side) for side in ("left", "right"))
        near, low, count = near[high > low], low[high > low], (high - low)[high > low]
        if not len(near):
            return near, near
        if len(hashes) == 1:
            hashes.append(words.hashes(1))
        starts = np.repeat(near, count)
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(starts))
        right = self.proof[at] == windows(hashes[1], size, 1)[starts]
        return starts[right], self.item[at[right]]


def _scan(known: dict[int, _Known], names: pa.Array) -> Callable:
    """Add the hits of these benchmark windows to those found so far."""

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"), ALPHANUMERIC)
        hashes, room = [words.hashes()], words.room()
        found = [(size, *k.find(words, size, hashes, room)) for size, k in known.items()] if len(words) else []
        hit = np.zeros(len(words), bool)
        for size, starts, _ in found:
            hit |= cover(len(words), starts, size)
        spans, items = batch.column("spans"), batch.column("items")
        earlier = spans.flatten()
        if len(earlier):
            base = np.repeat(words.first[:-1], spans.value_lengths().to_numpy())
            first, last = (earlier.field(k).to_numpy() + base for k in (0, 1))
            hit |= cover(len(words), first, last - first)
        first, last = words.runs(hit)
        row = words.rows()[first]
        base = words.first[row]
        spans = pa.StructArray.from_arrays([pa.array((x - base).astype(np.int32)) for x in (first, last)], ["first", "last"])
        rows = np.concatenate([[], *(words.rows()[starts] for _, starts, _ in found)]).astype(np.int64)
        pairs = np.unique(np.stack([rows, np.concatenate([[], *(item for _, _, item in found)]).astype(np.int64)]), axis=1)
        if len(items.flatten()):
            own = items.to_pylist()
            for r, i in pairs.T.tolist():
                own[r].append(names[i].as_py())
            items = pa.array([sorted(set(x)) for x in own], pa.list_(pa.string()))
        else:
            items = lists(names.take(pa.array(pairs[1])), np.bincount(pairs[0], minlength=batch.num_rows))
        return pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("text"),
                pa.array(words.counts.astype(np.int64)),
                pa.array(words.per_row(hit).astype(np.int64)),
                lists(spans, np.bincount(row, minlength=batch.num_rows)),
                items,
            ],
            ["id", "text", "n_words", "n_hit", "spans", "items"],
        )

    return scan


def find_passages(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WINDOW, at_once: int = BROADCAST_WINDOWS
) -> DataFrame:
    """Per document: its id and text, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` are the runs of hit words (first word, one past the last);
    ``items`` the sorted ids of the items found. The benchmark windows are
    counted before they are broadcast: beyond ``at_once`` they are split by
    hash, and the documents pass one scan for each part.
    """
    spark = docs.sparkSession
    grams = benchmark_windows(items, size=size).persist()
    parts = max(1, -(-grams.count() // at_once))
    frame = docs.select(
        F.col(doc_id).alias("id"),
        F.col(text).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.expr("cast(array() as array<struct<first: int, last: int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = frame.schema
    for part in range(parts):
        table = grams.where(F.pmod(F.col("code"), F.lit(parts)) == part).toArrow()
        names = table["item"].combine_chunks().dictionary_encode()
        order = np.argsort(np.array(names.dictionary.to_pylist(), object)) if len(names.dictionary) else np.zeros(0, np.int64)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        sizes, item = table["size"].to_numpy(), rank[names.indices.to_numpy()]
        code, proof = (table[k].to_numpy().view(np.uint64) for k in ("code", "proof"))
        shared = spark.sparkContext.broadcast(
            ({int(n): (code[sizes == n], proof[sizes == n], item[sizes == n]) for n in np.unique(sizes)}, names.dictionary.take(pa.array(order)))
        )

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            arrays, names = shared.value
            scan = _scan({n: _Known(*columns) for n, columns in arrays.items()}, names)
            yield from map(scan, blocks(batches, "text"))

        frame = frame.mapInArrow(run, schema)
    grams.unpersist()
    return frame.withColumnsRenamed({"id": doc_id, "text": text})


def is_contaminated(share: float = SHARE):
    """True for documents with hit words of at least this share of all words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share).cast("decimal(10,6)") * F.col("n_words"))


def cut_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """The result of ``find_passages`` with the runs of hit words cut out of the texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            words = find_words(batch.column(text), ALPHANUMERIC)
            texts = batch.column(text).to_pylist()
            for r, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    raw, at, kept = texts[r].encode(), 0, []
                    for span in spans:
                        kept.append(raw[at : words.starts[words.first[r] + span["first"]] - words.borders[r]])
                        at = words.ends[words.first[r] + span["last"] - 1] - words.borders[r]
                    texts[r] = b"".join([*kept, raw[at:]]).decode()
            yield batch.set_column(batch.schema.get_field_index(text), text, pa.array(texts, pa.string()))

    return found.mapInArrow(cut, found.schema)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and which items."""
    found = find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "items",
        "spans",
    )
