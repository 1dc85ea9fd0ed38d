"""Rank all documents for many short queries by the words they share.

The words of all queries are broadcast. One scan over the texts keeps, per
document, its number of terms and how often it holds each query word: an index
that later steps read instead of the texts. Query words are then scored one at
a time, rarest first. A document gets an accumulator at its first query word,
until the words that are left can't lift a new document to the k-th best score
known so far. From then on only documents with an accumulator are updated, so
their scores are exact and no document of the result is missed. Each task hands
on the best k of its documents per query, and these are merged.

Terms are runs of digits, ASCII letters (A-Z as a-z) and characters beyond
ASCII; they are compared by 64-bit hashes. A term's weight is
floor(1000 ln((2N + 2) / (2 df + 1))). A document's score adds up, over the
query's distinct terms, weight * (10^9 tf div (1000 tf + 20 m)), where m grows
with its length from 50, and is 100 at average length. Only positive scores
count; equal scores are ordered by document id.

Documents without an id take no part. Null and empty texts have no terms and are
not counted among the N documents. Repeated document rows are ranked each.
Repeated query rows count once; a query without terms finds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.totals import add_up
from clickflow.llm.words import ALPHANUMERIC, blocks, find_words, lists
from clickflow.sources.tables import read_table

#: Documents returned for each query.
BEST = 50
#: Bytes of query text broadcast at a time; more are searched for in turn.
QUERY_BYTES = 32 << 20
#: The best of each query are merged in this many groups before the last merge.
GROUPS = 32
_SCALE = 1_000_000_000


class _Queries:
    """The distinct terms of each query, as places in one sorted vocabulary."""

    def __init__(self, texts: pa.ChunkedArray):
        words = find_words(texts.combine_chunks(), ALPHANUMERIC)
        self.vocabulary, place = np.unique(words.hashes(), return_inverse=True)
        pairs = np.unique(np.stack([words.rows(), place]), axis=1) if len(words) else np.zeros((2, 0), np.int64)
        self.terms = np.split(pairs[1], np.searchsorted(pairs[0], np.arange(1, len(texts))))


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: its id, number of terms, and the query terms in it with their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = find_words(batch.column("text"), ALPHANUMERIC)
            hashes, rows = words.hashes(), words.rows()
            place = np.searchsorted(vocabulary, hashes)
            place[place == len(vocabulary)] = 0
            known = vocabulary[place] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
            keys, times = np.unique(rows[known] * len(vocabulary) + place[known], return_counts=True)
            row, term = np.divmod(keys, max(len(vocabulary), 1))
            found = np.bincount(row, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words.counts), lists(term.astype(np.int32), found), lists(times.astype(np.int32), found)],
                ["id", "n_terms", "terms", "times"],
            )

    return docs.mapInArrow(run, "id long, n_terms long, terms array<int>, times array<int>")


def _statistics(index: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each query term."""

    def measure(batch: pa.RecordBatch) -> np.ndarray:
        n = batch.column("n_terms").to_numpy()
        holding = np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        return np.concatenate([[np.count_nonzero(n), n.sum()], holding]).astype(np.int64)

    total = add_up(index, measure, terms + 2, "long")
    return int(total[0]), int(total[1]), total[2:]


def _merge(best: tuple[np.ndarray, np.ndarray], ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    ids, scores = np.concatenate([best[0], ids]), np.concatenate([best[1], scores])
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _best_of_block(terms, borders, rows, gains, scores: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block that may be among the best k of one query, and their exact scores.

    ``terms`` come rarest first; ``least`` is the k-th best score known from
    earlier blocks. ``scores`` is a block-long array of zeros, and is left so.
    """
    most = np.array([gains[borders[t] : borders[t + 1]].max(initial=0) for t in terms])
    left = np.cumsum(most[::-1])[::-1]
    touched, creating = [], True
    for t, reachable in zip(terms, left):
        row, gain = rows[borders[t] : borders[t + 1]], gains[borders[t] : borders[t + 1]]
        # Below the k-th score even with all that is left: no new document can enter.
        creating = creating and reachable >= least
        if not creating:
            held = scores[row] > 0
            row, gain = row[held], gain[held]
        else:
            touched.append(row)
        scores[row] += gain
        if creating and sum(map(len, touched)) >= k:
            # Partial scores only grow, so their k-th best is a bound already.
            least = max(least, int(np.partition(scores, -k)[-k]))
    found = np.unique(np.concatenate(touched)) if touched else np.zeros(0, np.int64)
    result = scores[found]
    scores[found] = 0
    good = (result >= least) & (result > 0)
    return found[good], result[good]


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best k documents of each task for each query: number, item_id, id, score."""
    table = items.toArrow()
    queries = _Queries(table["text"])
    # Written to shared storage: the texts are scanned once, also when an executor is lost.
    index = _index(docs, queries.vocabulary).checkpoint()
    n_docs, all_terms, holding = _statistics(index, len(queries.vocabulary))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    ordered = [terms[np.argsort(holding[terms], kind="stable")] for terms in queries.terms]
    shared = docs.sparkSession.sparkContext.broadcast((ordered, weights, table["item_id"].combine_chunks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered, weights, names = shared.value
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(ordered)
        for batch in batches:
            ids = batch.column("id").to_numpy()
            term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            row = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
            m = 50 + 50 * batch.column("n_terms").to_numpy() * n_docs // max(all_terms, 1)
            gain = weights[term] * (_SCALE * times // (1000 * times + 20 * m[row]))
            row, term, gain = row[gain > 0], term[gain > 0], gain[gain > 0]
            order = np.argsort(term, kind="stable")
            row, gain = row[order], gain[order]
            borders = np.searchsorted(term[order], np.arange(len(weights) + 1))
            scores = np.zeros(len(ids), np.int64)
            for i, terms in enumerate(ordered):
                least = int(best[i][1][-1]) if len(best[i][1]) == k else 0
                found, value = _best_of_block(terms, borders, row, gain, scores, k, least)
                if len(found):
                    best[i] = _merge(best[i], ids[found], value, k)
        number = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        if len(number):
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), names.take(pa.array(number)), *(pa.array(np.concatenate([b[c] for b in best])) for c in (0, 1))],
                ["number", "item_id", "id", "score"],
            )

    number, *rest = T.StructType.fromDDL("number long, id long, score long")
    return index.mapInArrow(run, T.StructType([number, items.schema["item_id"], *rest]))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST, at_once: int = QUERY_BYTES) -> DataFrame:
    """The k best documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    The size of the queries is measured before they are broadcast: beyond
    ``at_once`` bytes they are split by hash and the documents are searched
    once for each part.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    items = items.where("text is not null").select("item_id", "text").distinct()
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0) // at_once))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = reduce(DataFrame.unionByName, [_search(docs, items.where(part == p), k).withColumn("part", F.lit(p)) for p in range(parts)])
    query = ["part", "number", "item_id"]
    order = F.desc("score"), F.asc("id")
    # First in groups of documents: no task sorts what all tasks found for a query.
    group = Window.partitionBy(*query, F.pmod(F.xxhash64("id"), F.lit(GROUPS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*query).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def benchmark_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents nearest in wording to each benchmark item."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
