"""Score texts with a word model learned from the corpus itself.

The model is a weighted backoff automaton. Its states are the words that can
stand before the next one; an arc (state, word) carries the log-probability of
a word pair seen in training, and a failure arc leads from each state to the
root, which knows single words. One walk over a text, left to right, carries
the state and adds up the weights.

Pair counts of a large corpus fit on no single machine, so the automaton is
never built whole. Documents are dealt into blocks. Each block asks for the
counts of just the words and pairs it holds; the counts of all blocks meet by
hash, are added up, and go back to the blocks that asked. A block then builds
the part of the automaton that its own texts can reach, which gives the same
scores as the whole.

Probabilities are smoothed after Witten and Bell: a state seen C times leaves
T / (C + T) to single words, T being the number of different words after it.
T is taken from Heaps' law, C ** b, where b is the corpus's own exponent. What
the root leaves is shared evenly by all known words and one unknown word.

Texts are lower-cased (A-Z) and split at white space; one end follows the last
word and also is the state before the first. Null texts are empty: just an end.
Every input row gives one output row; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import FOLDED, after_id, blocks, find_words, windows
from clickflow.sources.tables import read_table

#: Bytes of text in a block of documents.
TEXT_IN_BLOCK = 6 << 20
#: Different words that a task gathers before it sends them on.
_GATHERED = 4_000_000
_ANSWER = pa.schema([("block", pa.int64()), ("kind", pa.string()), ("places", pa.binary()), ("counts", pa.binary())])
_END = np.uint64(0x5A17E9D3C4B28F61)


@dataclass(frozen=True)
class Corpus:
    """Tokens and different tokens in training."""

    tokens: int
    types: int

    @property
    def growth(self) -> float:
        """The exponent of Heaps' law: types = tokens ** growth."""
        return float(np.log(max(self.types, 1)) / np.log(max(self.tokens, 2)))


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each row's words, and the row borders."""
    words = find_words(column, FOLDED)
    return np.insert(words.hashes(), words.first[1:], _END), words.first + np.arange(len(words.first))


def _pairs(tokens: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """A hash for each token and the one before it; an end comes before each text."""
    return windows(np.concatenate([[_END], tokens]).astype(np.uint64), 2) if len(tokens) else tokens


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys, the sum of counts of each, and the place of each key among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64), place


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers with their bytes held by significance: the high ones hardly differ and compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packed(block: int, kind: str, keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """Sorted keys and their counts dealt to shards by the keys' high bits, one row per shard.

    ``first`` is the place of a row's first key among all keys.
    """
    shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    used, first = np.unique(shard, return_index=True)
    ends = np.append(first[1:], len(keys))
    parts = [_planes(keys[a:b]) for a, b in zip(first, ends)]
    columns = {
        "block": np.full(len(used), block),
        "kind": pa.array([kind] * len(used), pa.string()),
        "shard": used,
        "first": first,
        "keys": pa.array(parts, pa.binary()),
        "counts": pa.array([_planes(counts[a:b].astype(np.uint32)) for a, b in zip(first, ends)], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


_PACKED = "block long, kind string, shard long, first long, keys binary, counts binary"


def _unpacked(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    return [_numbers(x, np.uint64) for x in table["keys"].to_pylist()], [_numbers(x, np.uint32) for x in table["counts"].to_pylist()]


def corpus_size(docs: DataFrame, shards: int) -> Corpus:
    """Count tokens and different tokens of the rows whose ``train`` is true."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in blocks(batches, "text"):
            own = _tokens(batch.column("text"))[0]
            keys, counts, _ = _counted(np.concatenate([keys, own]), np.concatenate([counts, np.ones(len(own))]))
            if len(keys) > _GATHERED:
                yield _packed(0, "word", keys, counts, shards)
                keys, counts = keys[:0], counts[:0]
        if len(keys):
            yield _packed(0, "word", keys, counts, shards)

    def add(table: pa.Table) -> pa.Table:
        keys, counts = map(np.concatenate, _unpacked(table))
        return pa.table({"tokens": [int(counts.sum())], "types": [len(np.unique(keys))]})

    packed = docs.where("train").select("text").mapInArrow(gather, _PACKED)
    row = packed.groupBy("shard").applyInArrow(add, "tokens long, types long").agg(F.sum("tokens"), F.sum("types")).first()
    return Corpus(row[0] or 0, row[1] or 0)


class Automaton:
    """The part of the model that a block of texts can reach.

    ``words`` and ``pairs`` are counts in training; pair k consists of the
    words ``heads[k]`` and ``tails[k]``.
    """

    def __init__(self, corpus: Corpus, words: np.ndarray, pairs: np.ndarray, heads: np.ndarray, tails: np.ndarray):
        types = max(corpus.types, 1)
        single = (words + types / (types + 1)) / (corpus.tokens + types)
        followers = np.where(words > 0, np.maximum(words, 1) ** corpus.growth, 1.0)
        fall = followers / (words + followers)
        seen = np.flatnonzero(pairs)
        heads, tails = heads[seen], tails[seen]
        weight = (pairs[seen] + followers[heads] * single[tails]) / (words[heads] + followers[heads])
        self.size = len(words)
        self.arcs = dict(zip((heads * self.size + tails).tolist(), np.log10(weight).tolist()))
        self.root = np.log10(single).tolist()
        self.fall = np.log10(fall).tolist()

    def score(self, text: list[int], state: int) -> float:
        """Log-probability of the words of a text that follow a state."""
        arcs, root, fall, size, total = self.arcs.get, self.root, self.fall, self.size, 0.0
        for word in text:
            weight = arcs(state * size + word)
            total += fall[state] + root[word] if weight is None else weight
            state = word
        return total


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``train``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``base_score`` takes words alone, with one added to each count; ``score`` is
    the automaton's. Both are log10 probabilities. ``n_known`` counts the
    tokens that occur in training. Null ``train`` counts as false.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(volume // TEXT_IN_BLOCK) + 1
    corpus = corpus_size(docs, shards)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(shards)))

    def counts_of(table: pa.Table) -> tuple:
        tokens, borders = _tokens(table["text"].combine_chunks())
        own = np.repeat(table["train"].to_numpy().astype(np.int64), np.diff(borders))
        return tokens, borders, _counted(tokens, own), _counted(_pairs(tokens, borders), own)

    def ask(table: pa.Table) -> pa.Table:
        _, _, words, pairs = counts_of(table)
        block = table["block"][0].as_py()
        asked = (("word", *words), ("pair", *pairs))
        return pa.Table.from_batches([_packed(block, kind, keys, counts, shards) for kind, keys, counts, _ in asked])

    def answer(table: pa.Table) -> pa.Table:
        keys, counts = _unpacked(table)
        _, total, place = _counted(np.concatenate(keys), np.concatenate(counts))
        out, at = [], 0
        for block, kind, first, known in zip(*(table[k].to_pylist() for k in ("block", "kind", "first")), counts):
            full = total[place[at : at + len(known)]]
            at += len(known)
            news = np.flatnonzero(full != known)
            if len(news):
                # Steps from place to place are small, so they take little room.
                steps = np.diff(first + news, prepend=0).astype(np.uint32)
                out.append({"block": block, "kind": kind, "places": _planes(steps), "counts": _planes(full[news])})
        return pa.Table.from_pylist(out, _ANSWER)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.Table.from_pylist([], result)
        tokens, borders, (word_keys, words, word_at), (_, pairs, pair_at) = counts_of(table)
        held = {"word": words, "pair": pairs}
        for kind, places, counts in zip(*(answers[k].to_pylist() for k in ("kind", "places", "counts"))):
            held[kind][np.cumsum(_numbers(places, np.uint32), dtype=np.int64)] = _numbers(counts, np.int64)
        end = int(np.searchsorted(word_keys, _END))
        before = np.concatenate([[end], word_at[:-1]])
        heads, tails = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        heads[pair_at], tails[pair_at] = before, word_at
        model = Automaton(corpus, words, pairs, heads, tails)
        seen = words[word_at]
        base = np.log10((seen + 1) / (corpus.tokens + corpus.types + 1))
        sums = [np.add.reduceat(x, borders[:-1]) for x in (base, (seen > 0).astype(np.int64))]
        scores = [model.score(word_at[a:b].tolist(), end) for a, b in zip(borders, borders[1:])]
        columns = [table["id"], table["train"], np.diff(borders), sums[1], np.full(table.num_rows, corpus.tokens), sums[0], scores]
        return pa.Table.from_arrays([x if isinstance(x, pa.ChunkedArray) else pa.array(x) for x in columns], names=list(names))

    names = ("id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    schema = f"train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    asked = docs.groupBy("block").applyInArrow(ask, _PACKED)
    answers = asked.groupBy("shard").applyInArrow(answer, "block long, kind string, places binary, counts binary")
    scored = docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, after_id(docs, schema))
    return scored.withColumnRenamed("id", doc_id)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read_table(spark, base_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), *scored.columns[2:])
