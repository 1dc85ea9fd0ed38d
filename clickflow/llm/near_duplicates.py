"""Group documents that share most of their word shingles.

Each document is a set of hashed runs of consecutive words; its sketch is the
``k`` smallest hashes. Documents with the same set form a class, and one of
each class stands for all. Inverted lists from sketch values to documents then
give the pairs worth a look, the sketch of a pair's union estimates how similar
the two are, and the full sets decide.

A document is listed only under its rarest values, as many as any similar
document must share at least one of; a passage that many documents quote is
frequent and drops out. Long lists do not give all pairs. The members of a list
are first compared with its leaders, those whose values are the most common, as
the values of an original are among its edited copies. This joins most of a
large group. Members that are still apart are then all compared with each other
by longer sketches, tile by tile: a task holds two tiles of a list and gives
the pairs that may be similar and are needed to connect its members.

Null texts and texts without words have an empty set and link with nothing. A
text with fewer words than a shingle is one shingle. Rows that share an id count
as one document. A row without an id joins others only by an equal set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import FOLDED, after_id, blocks, find_words, lists, windows
from clickflow.operators.components import connected_components
from clickflow.sources.tables import read_table

SHINGLE = 5
#: Percent of the union of two sets that must be in both.
SIMILAR = 75
#: Values in a sketch. Of the 32 smallest of a union, a pair at the limit shares
#: 24 on average, and fewer than SHARED of them about twice in 100,000.
SKETCH = 32
SHARED = 14
#: Leaders of each size of set that the members of a list are first compared with.
LEADERS = 2
#: Members of a list in one tile, and values in the sketches that tiles compare.
#: A pair at the limit shares 384 of 512 on average, and fewer than LEAST percent
#: of them about once in 100,000.
TILE = 1024
LONG_SKETCH = 512
LEAST = 67
#: By how much the shared part of a long sketch can miss that of the sets: five
#: standard deviations at the limit.
DOUBT = 0.08


def _shingles(column: pa.Array, size: int, lane: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct shingles of a block of texts, sorted."""
    words = find_words(column, FOLDED)
    hashes, rows = words.hashes(lane), words.rows()
    starts = np.flatnonzero(words.room() >= size)
    found = [(rows[starts], windows(hashes, size)[starts])] if len(starts) else []
    for short in range(1, size):
        own = np.flatnonzero(words.counts == short)
        if len(own):
            found.append((own, windows(hashes, short)[words.first[own]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows, hashes = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))
    return rows[new], hashes[new]


def sketches(docs: DataFrame, size: int = SHINGLE, k: int = SKETCH) -> DataFrame:
    """Per row: id, ``n_shingles``, two hashes of the whole set, and its ``k`` smallest values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows, hashes = _shingles(batch.column("text"), size)
            n = np.bincount(rows, minlength=batch.num_rows)
            first = np.cumsum(n) - n
            sums = np.zeros((2, batch.num_rows), np.uint64)
            for sum_, factor in zip(sums, (0xA0761D6478BD642F, 0xE7037ED1A0B428DB)):
                mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(factor)
                sum_[n > 0] = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), first[n > 0]) if len(rows) else 0
            least = np.arange(len(rows)) - first[rows] < k
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(n.astype(np.int64)),
                    *(pa.array(x.view(np.int64)) for x in sums),
                    # With the top bit turned, signed numbers have the order of the hashes.
                    lists((hashes[least] ^ np.uint64(1 << 63)).view(np.int64), np.minimum(n, k)),
                ],
                ["id", "n_shingles", "code", "proof", "sketch"],
            )

    return docs.mapInArrow(run, after_id(docs, "n_shingles long, code long, proof long, sketch array<long>"))


def inverted_lists(classes: DataFrame) -> DataFrame:
    """Each class under its rarest sketch values: value, id, centre, scale."""
    places = classes.select("id", F.explode("sketch").alias("value"))
    shared = places.groupBy("value").agg(F.count("*").alias("frequency")).where("frequency > 1")
    # Of n values, a similar document shares this many, so one of the rarest others too.
    # Sets of up to this size are only similar to sets that fit into a sketch as a whole.
    whole = SKETCH * SIMILAR // 100
    must_share = F.when(F.col("n_shingles") <= whole, F.ceil(F.size("values") * SIMILAR / 100)).otherwise(SHARED)
    return (
        places.join(shared, "value", "left")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("frequency", F.lit(1)).alias("frequency"), "value"))).alias("values"))
        .join(classes.select("id", "n_shingles"), "id")
        .select(
            "id",
            F.expr("aggregate(values, 0L, (s, x) -> s + x.frequency) / size(values)").alias("centre"),
            # Similar sets are at most one step of this scale apart.
            F.floor(F.log(100 / SIMILAR, F.col("n_shingles"))).alias("scale"),
            F.explode(F.slice("values", F.lit(1), (F.size("values") - must_share + 1).cast("int"))).alias("rare"),
        )
        .where("rare.frequency > 1")
        .select("id", "centre", "scale", F.col("rare.value").alias("value"))
        .checkpoint()
    )


def candidates(lists_: DataFrame, classes: DataFrame, leaders: int = LEADERS) -> DataFrame:
    """Pairs (high, low) of a leader and a member of its list whose sketches say that they may be similar."""
    rank = F.expr("row_number() over (partition by value, scale order by centre desc, id)")
    led = lists_.withColumn("rank", rank).where(F.col("rank") <= leaders)
    led = led.select("value", F.col("id").alias("leader"), F.col("scale").alias("led"))
    pairs = (
        lists_.join(led, "value")
        .where("id != leader and abs(scale - led) <= 1")
        .select(F.greatest("id", "leader").alias("high"), F.least("id", "leader").alias("low"))
        .distinct()
    )
    own = classes.select("id", "sketch")
    pairs = pairs.join(own.toDF("high", "a"), "high").join(own.toDF("low", "b"), "low")
    union = F.slice(F.array_sort(F.array_union("a", "b")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("a", "b")))
    return pairs.where(both * SKETCH >= SHARED * F.size(union)).select("high", "low")


def _shared(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` rows share."""
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    common = count > 1
    place = np.cumsum(common) - 1
    rows, column = rows[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int(common.sum()), 2 * TILE):
        part = slice(*np.searchsorted(column, [start, start + 2 * TILE]))
        has = np.zeros((n, 2 * TILE), np.float32)
        has[rows[part], column[part] - start] = 1
        shared += has @ has.T
    return shared


def _forest(linked: np.ndarray, component: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """As few of the links as connect all components that they connect, and the group of each member."""
    _, own = np.unique(component, return_inverse=True)
    order = np.argsort(own, kind="stable")
    members = np.split(order, np.searchsorted(own[order], np.arange(1, own.max(initial=0) + 1)))
    group, links = np.full(len(members), -1), []
    for start in range(len(members)):
        if group[start] >= 0:
            continue
        group[start], reached = start, members[start].tolist()
        while reached:
            member = reached.pop()
            near = np.flatnonzero(linked[member])
            new, first = np.unique(own[near][group[own[near]] < 0], return_index=True)
            if len(new):
                links += [(member, int(other)) for other in near[group[own[near]] < 0][first]]
                group[new] = start
                reached += np.concatenate([members[c] for c in new]).tolist()
    return links, group[own]


def _tile_pairs(members: pa.Table) -> pa.Table:
    """Pairs (high, low) of the members of two tiles, or of one, that may be similar and still matter.

    Pairs that are similar beyond doubt only serve to connect, so no more are
    given than that takes, however many members are copies of each other. Of
    the others all between groups that stay apart are given, each by the first
    of the lists that have both members.
    """
    ids, component, tile, n = (members[c].to_numpy() for c in ("id", "component", "tile", "n_shingles"))
    listed, sizes = members["values"].combine_chunks().flatten().to_numpy(), members["values"].combine_chunks().value_lengths()
    before = listed < members["value"][0].as_py()
    met = _shared(np.repeat(np.arange(len(ids)), sizes)[before], listed[before], len(ids)) > 0
    kept = np.minimum(n, LONG_SKETCH)
    shared = _shared(np.repeat(np.arange(len(ids)), kept), members["sketch"].combine_chunks().flatten().to_numpy(), len(ids))
    # Sets that fit into their sketches are known in full.
    full, two_tiles = n == kept, members["first"][0] != members["second"][0]
    similar, sure = np.empty(shared.shape, bool), np.empty(shared.shape, bool)
    # Row by row, as whole tables of these numbers would take most of a task's memory.
    for row, both in enumerate(shared):
        whole, limit, larger = full & full[row], SIMILAR * (n + n[row]), np.maximum(n, n[row])
        near = 100 * both >= LEAST * np.minimum(kept, kept[row])
        near &= ~whole | ((100 + SIMILAR) * both >= limit)
        near &= component != component[row]
        if two_tiles:
            near &= tile != tile[row]
        # What the larger set's sketch shows of the common values holds for all of the set.
        common, doubt = both / np.minimum(larger, LONG_SKETCH), np.where(whole, 0, DOUBT)
        near &= whole | ((100 + SIMILAR) * (common + doubt) * larger >= limit)
        similar[row], sure[row] = near, near & ((100 + SIMILAR) * (common - doubt) * larger >= limit)
    links, group = _forest(sure, component)
    one, other = np.nonzero(similar & ~met & (group[:, None] != group) & (ids[:, None] > ids))
    one, other = (np.concatenate([x, np.array([link[i] for link in links], np.int64)]) for i, x in enumerate((one, other)))
    swap = ids[one] < ids[other]
    one, other = np.where(swap, other, one), np.where(swap, one, other)
    return pa.table({"high": members["id"].take(one), "low": members["id"].take(other)})


def remaining(lists_: DataFrame, docs: DataFrame, leaders: int = LEADERS) -> DataFrame:
    """Pairs (high, low) still apart in lists with more members than leaders."""
    mixed = lists_.groupBy("value").agg(
        F.ceil(F.count("*") / TILE).cast("int").alias("tiles"),
        F.count("*").alias("members"),
        F.min("component").alias("least"),
        F.max("component").alias("most"),
    )
    mixed = mixed.where((F.col("members") > leaders) & (F.col("least") != F.col("most"))).select("value", "tiles")
    members = lists_.join(mixed, "value").select("value", "tiles", "id", "component").checkpoint()
    id_type = docs.schema["id"].dataType.simpleString()
    own = sketches(with_ids(docs, members), k=LONG_SKETCH)
    own = own.join(members.groupBy("id").agg(F.collect_set("value").alias("values")), "id")
    return (
        members.withColumn("tile", F.expr("cast(pmod(xxhash64(id), tiles) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
        .join(own.select("id", "n_shingles", "sketch", "values"), "id")
        .withColumn("first", F.least("tile", "other"))
        .withColumn("second", F.greatest("tile", "other"))
        .groupBy("value", "first", "second")
        .applyInArrow(_tile_pairs, f"high {id_type}, low {id_type}")
        .distinct()
    )


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` that may have one of the ids, and few others, found without a shuffle of texts.

    A bit stands for each of 2**27 hashes of an id, so what is broadcast has at
    most 16 MB. Joins on the ids must follow.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 27))
    bits = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, (bit % 8).cast("int")).bitwiseAND(1) == 1
    return docs.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("bucket")).where(is_set).select(*docs.columns)


def verified(pairs: DataFrame, docs: DataFrame, size: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """The pairs whose full sets share ``similar`` percent of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(iter([whole]), "a"):
                sets = [_shingles(batch.column(side), size) for side in ("a", "b")]
                rows, hashes = (np.concatenate(x) for x in zip(*sets))
                order = np.lexsort((hashes, rows))
                rows, hashes = rows[order], hashes[order]
                twice = (rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])
                both = np.bincount(rows[1:][twice], minlength=batch.num_rows)
                union = np.bincount(rows, minlength=batch.num_rows) - both
                yield batch.select(["high", "low"]).filter(pa.array((both > 0) & (100 * both >= similar * union)))

    pairs = pairs.checkpoint()
    texts = with_ids(docs.select("id", "text"), pairs.select(F.explode(F.array("high", "low")).alias("id")))
    joined = pairs.join(texts.toDF("high", "a"), "high").join(texts.toDF("low", "b"), "low").select("high", "low", "a", "b")
    return joined.mapInArrow(run, pairs.schema)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that the document reaches over links,
    itself included; ``kept`` marks the document that has it.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sets = sketches(docs).checkpoint()
    key = ["n_shingles", "code", "proof"]
    classes = (
        sets.where("n_shingles > 0")
        .groupBy(*key)
        .agg(F.min(F.struct("id", "sketch")).alias("least"), F.min("id").alias("id"))
        .select(*key, "id", F.col("least.sketch").alias("sketch"))
        .checkpoint()
    )
    known = classes.where("id is not null")
    listed = inverted_lists(known)
    links = verified(candidates(listed, known), docs).checkpoint()
    joined = connected_components(links).withColumnRenamed("node", "id")
    apart = listed.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    components = connected_components(links.union(verified(remaining(apart, docs), docs)))
    reached = classes.join(components, classes["id"] == components["node"], "left").select(
        *key, F.coalesce("component", "id").alias("component")
    )
    return (
        sets.select("id", *key)
        .join(reached, key, "left")
        .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
        .withColumnRenamed("id", doc_id)
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one stays."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
