"""Approximate nearest neighbours by inner product, from one proximity graph per shard.

Vectors are dealt at random to shards of a few thousand. One task builds the
graph of a shard (:mod:`clickflow.llm.proximity_graph`); graphs are stored as
flat arrays, one row each. Every query walks the graph of every shard, in parts of
bounded size, and the nearest of all shards are merged. What the walks find is
scored again in double precision.

Equal vectors are one node of a graph, so a vector that occurs very often costs
no more than others. Of its ids the k + 1 smallest are kept: with equal scores the
smaller id comes first, so no other can be among the k nearest of any query.

Rows without an id and vectors that are null, empty, zero or hold null or
non-finite components take no part. Of rows that share an id, the greatest vector
stands. Only vectors of equal width are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.proximity_graph import Graph, build_graph, search_graph
from clickflow.llm.words import lists
from clickflow.sources.tables import read_table

#: Neighbours returned for each query.
NEAREST = 20
#: Distinct vectors in a shard, on average.
SHARD_ROWS = 16_384
#: Queries that one task answers from one shard, on average.
QUERIES_AT_ONCE = 65_536
_SHARD = "shard int, width int, vectors array<double>, ids array<long>, copies array<int>, links array<int>, levels array<int>"


def _floats(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _flat(rows: list[np.ndarray]) -> pa.ListArray:
    return lists(np.concatenate(rows), np.array([len(r) for r in rows]))


def _build(table: pa.Table) -> pa.Table:
    """The shard's graph as one row of flat arrays."""
    table = table.combine_chunks()
    width = table["width"][0].as_py()
    order = np.random.default_rng(5).permutation(table.num_rows)
    table = table.take(pa.array(order))
    vectors = _floats(table["vector"].combine_chunks(), width)
    graph = build_graph(vectors)
    ids = table["ids"].combine_chunks()
    columns = [vectors.ravel(), ids.flatten().to_numpy(), ids.value_lengths().to_numpy()]
    columns += [np.concatenate([x.ravel() for x in graph.links]), np.array([x.shape for x in graph.links], np.int32).ravel()]
    return pa.table([table["shard"][:1], table["width"][:1], *(_flat([c]) for c in columns)], ["shard", "width", "vectors", "ids", "copies", "links", "levels"])


def _load(row: pa.Table) -> tuple[Graph, np.ndarray, np.ndarray, np.ndarray]:
    """The graph, its vectors, their ids and where the ids of each vector begin."""
    flat = {c: row[c].combine_chunks().flatten().to_numpy() for c in ("vectors", "ids", "copies", "links", "levels")}
    vectors = flat["vectors"].reshape(len(flat["copies"]), -1)
    shapes = flat["levels"].reshape(-1, 2)
    cuts = np.cumsum(shapes.prod(1))[:-1]
    links = [part.reshape(shape) for part, shape in zip(np.split(flat["links"], cuts), shapes)]
    return Graph.over(vectors, links), vectors, flat["ids"], np.concatenate([[0], np.cumsum(flat["copies"])])


def _answer(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k nearest rows of a shard for each query: query_id, vec_id, score."""
    empty = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]).empty_table()
    if not shard.num_rows or not queries.num_rows:
        return empty
    graph, vectors, ids, first = _load(shard)
    asked = _floats(queries["vector"].combine_chunks(), vectors.shape[1])
    own = queries["id"].to_numpy()
    # One more than k: the query's own vector may be among them.
    found = search_graph(graph, asked, k + 1)
    query, at = np.nonzero(found >= 0)
    node = found[query, at]
    score = np.einsum("ij,ij->i", vectors[node], asked[query])
    copies = np.diff(first)[node]
    place = np.repeat(first[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    query, score, other = np.repeat(query, copies), np.repeat(score, copies), ids[place]
    order = np.lexsort((other, -score, query))
    query, score, other = (x[order][other[order] != own[query[order]]] for x in (query, score, other))
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return pa.table([own[query[rank < k]], other[rank < k], score[rank < k]], schema=empty.schema)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = NEAREST, shard_rows: int = SHARD_ROWS, queries_at_once: int = QUERIES_AT_ONCE
) -> DataFrame:
    """For each row of ``vectors`` (id, vector) that ``is_query`` names: its k nearest others.

    Columns: query_id, rank (from 1), vec_id and score, nearest first and equal
    scores by id. Fewer than k other vectors are all returned.
    """
    real = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & F.exists("vector", lambda c: c != 0)
    rows = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(F.col("id").isNotNull() & real)
    rows = rows.groupBy("id").agg(F.max("vector").alias("vector")).checkpoint()
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = rows.withColumn("place", smallest).where(F.col("place") <= k + 1)
    nodes = nodes.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("width", F.size("vector"))
    queries = rows.where(is_query).withColumn("width", F.size("vector"))
    shards = max(1, round(rows.count() / shard_rows))
    parts = -(-queries.count() // queries_at_once)
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    # Graphs are built once and stored where every executor can read them.
    graphs = nodes.groupBy("shard", "width").applyInArrow(_build, _SHARD).checkpoint()
    # Each graph meets each part of the queries; a part is bounded, so that any number can be asked.
    graphs = graphs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))))
    queries = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(max(parts, 1))).cast("int"))
    queries = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    key = ["shard", "width", "part"]
    found = graphs.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(lambda g, q: _answer(g, q, k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of each embedding whose id is divisible by 20."""
    rows = read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(rows, F.col("id") % 20 == 0)
