"""Find personal data in texts, and the terms that give it away.

Addresses, numbers and cards have a form and are found by patterns. Other words
can reveal them too: a name that stands only beside one address identifies its
owner even when the address is gone. How much a term reveals is estimated from
the corpus: the pointwise mutual information of term and entity, as a share of
the information in the entity itself, is 1 if the term never occurs without it
and about 0 if it occurs anywhere. Terms beside an entity that exceed the
threshold are found as well, and all of it can be replaced by what it is. What
few texts tell counts less, but an entity that occurs once has terms too.

Null texts are empty. Every input row gives one output row.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import FOLDED, after_id, blocks, find_words
from clickflow.sources.tables import read_table

#: Words on either side of an entity that can reveal it.
REACH = 5
#: Texts that each term is taken to occur in besides its own, with entities as frequent as anywhere.
PRIOR = 0.5
#: Share of an entity's information that a term may disclose.
DISCLOSURE = 0.9
#: Bits of the filter of terms, and bytes of it that come from one group.
_FILTER, _FILTER_PART = 1 << 27, 4096
#: Terms counted in a task before their counts are sent on.
_COUNTED = 1_000_000
_TERM = re.compile(r"[^\W\d_]{2,}")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


#: Kind, a character every match has, pattern, and the test that a match must pass.
#: Runs that could start a match are taken whole, with the rest as a group, so that
#: long runs without a match are read once.
KINDS: list[tuple[str, str, re.Pattern, Callable[[re.Match], bool]]] = [
    ("email", "@", re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"), lambda m: bool(m[1])),
    (
        "ip",
        ".",
        re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
        lambda m: bool(m[1]) and all(len(x := part.lstrip("0")) < 4 and int(x or 0) < 256 for part in m[0].split(".")),
    ),
    ("card", "", re.compile(r"[0-9](?:[ -]?[0-9])+"), lambda m: 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)),
    ("phone", "+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda m: 9 <= len(_digits(m[0])) <= 15),
]
_DIGIT = re.compile(r"[0-9]")
_SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_entities(text: str) -> list[dict]:
    """Spans of entities by kind and start, in code points."""
    found, digits = [], _DIGIT.search(text)
    for kind, sign, pattern, passes in KINDS:
        if sign in text and (digits or kind == "email"):
            found += [{"kind": kind, "start": m.start(), "end": m.end()} for m in pattern.finditer(text) if passes(m)]
    return found


def _entities(found: DataFrame) -> DataFrame:
    """The different entities of each text: doc (a hash of the row), entity."""
    own = F.transform("spans", lambda s: F.lower(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return found.select("doc", F.explode(F.array_distinct(own)).alias("entity"))


def _words_beside(text: str, at: int, step: int) -> list[str]:
    """Up to ``REACH`` whole words before (step -1) or after (step 1) a place of a text."""
    size = 100
    while True:
        size *= 2
        near = text[max(0, at - size) : at] if step < 0 else text[at : at + size]
        words = near.split()
        # The outermost word may be cut, so one more than needed is read.
        if len(words) > REACH or len(near) < size:
            return words[-REACH:] if step < 0 else words[:REACH]


def _neighbours(found: DataFrame) -> DataFrame:
    """Terms near entities: entity, term, once for each text; ``first`` is 1 for one of a term's rows in a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                near = set()
                for span in spans:
                    a, b = span["start"], span["end"]
                    beside = " ".join([*_words_beside(text, a, -1), "|", *_words_beside(text, b, 1)]).lower()
                    near |= {(text[a:b].lower(), term) for term in _TERM.findall(beside)}
                one = {term: entity for entity, term in near}
                out += [(entity, term, int(one[term] == entity)) for entity, term in near]
            columns = [pa.array([x[i] for x in out], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["entity", "term", "first"])

    return found.select("text", "spans").mapInArrow(run, "entity string, term string, first long")


def _filter(terms: DataFrame) -> Callable[[], Callable[[str], bool]]:
    """A test, for use in tasks, that all of the terms pass and few others do.

    It is one bitmap of fixed size. Each part of it is put together where its
    terms are, so the driver receives the bits and not the terms.
    """
    places = terms.select((F.pmod(F.crc32("term"), F.lit(_FILTER)) + 1).alias("place"))
    # Places travel first, as they are smaller than the bitmaps that each task would make of them.
    places = places.withColumn("part", F.bitmap_bucket_number("place")).repartition("part")
    parts = places.groupBy("part").agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = bytearray(_FILTER // 8)
    for row in parts.collect():
        first = (row["part"] - 1) * _FILTER_PART
        bits[first : first + _FILTER_PART] = row["bits"]
    shared = terms.sparkSession.sparkContext.broadcast(bytes(bits))

    def read() -> Callable[[str], bool]:
        bits = shared.value

        def wanted(term: str) -> bool:
            at = zlib.crc32(term.encode()) % _FILTER
            return bool(bits[at >> 3] >> (at & 7) & 1)

        return wanted

    return read


def _frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many texts of the whole corpus each term occurs: term, texts.

    A bitmap of fixed size spares most other words the way; those that it lets
    through are dropped by the join. Each task adds up its own counts first.
    """
    read = _filter(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, known = read(), {}
        total: Counter[str] = Counter()

        def send() -> pa.RecordBatch:
            columns = [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())]
            total.clear()
            return pa.RecordBatch.from_arrays(columns, ["term", "texts"])

        for batch in blocks(batches, "text"):
            words = find_words(batch.column("text"), FOLDED)
            distinct, place = words.distinct()
            if len(known) > 300_000:
                known = {}
            for word in distinct:
                if word not in known:
                    known[word] = [t for t in _TERM.findall(word.decode().lower()) if wanted(t)]
            numbers: dict[str, int] = {}
            held = [[numbers.setdefault(t, len(numbers)) for t in known[word]] for word in distinct]
            if not numbers:
                continue
            sizes, flat = np.array([len(x) for x in held]), np.array([t for x in held for t in x])
            n = sizes[place]
            at = np.repeat((np.cumsum(sizes) - sizes)[place] - np.cumsum(n) + n, n) + np.arange(n.sum())
            pairs = np.unique(np.repeat(words.rows(), n) * len(numbers) + flat[at])
            counts = np.bincount(pairs % len(numbers), minlength=len(numbers))
            total.update(dict(zip(numbers, counts.tolist())))
            if len(total) > _COUNTED:
                yield send()
        yield send()

    counted = docs.select("text").mapInArrow(run, "term string, texts long")
    return counted.groupBy("term").agg(F.sum("texts").alias("texts")).join(terms.select("term").distinct(), "term")


def revealing_terms(docs: DataFrame, found: DataFrame, texts: int, disclosure: float = DISCLOSURE) -> DataFrame:
    """Terms that disclose an entity: entity, term, disclosed."""
    entities = _entities(found).groupBy("entity").agg((F.count("*") / F.lit(float(max(texts, 2)))).alias("share"))
    # What is in every text holds no information that a term could disclose.
    together = _neighbours(found).groupBy("entity", "term").agg(F.count("*").alias("both"), F.sum("first").alias("first"))
    together = together.join(entities.where("share < 1"), "entity").checkpoint()

    def disclosed(texts: str) -> Column:
        likely = F.least(F.lit(1.0), (F.col("both") + PRIOR * F.col("share")) / (F.col(texts) + PRIOR))
        return 1 - F.log2(likely) / F.log2("share")

    # A term is in at least the texts that have it near an entity. Those that are too
    # common by this alone, as most ordinary words are, need no count of all texts.
    near = together.groupBy("term").agg(F.sum("first").alias("near"))
    possible = together.join(near, "term").where(disclosed("near") >= disclosure).drop("near", "first").checkpoint()
    scored = possible.join(_frequencies(docs, possible), "term")
    return scored.select("entity", "term", disclosed("texts").alias("disclosed")).where(F.col("disclosed") >= disclosure)


def _told(found: DataFrame, terms: DataFrame) -> DataFrame:
    """The terms in each text that disclose one of its entities: doc, told.

    Terms meet texts by the term, not by the entity: an entity in many texts has
    many terms, most of them in one text only.
    """
    read = _filter(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = read()
        for batch in batches:
            docs, held = [], []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                own = [t for t in {t.lower() for t in _TERM.findall(text)} if wanted(t)]
                docs += [doc] * len(own)
                held += own
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(held, pa.string())], ["doc", "term"])

    mentions = found.select("doc", "text").mapInArrow(run, "doc long, term string").join(terms, "term")
    return mentions.join(_entities(found).distinct(), ["doc", "entity"]).groupBy("doc").agg(F.collect_set("term").alias("told"))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``spans`` of entities and ``terms`` of words that reveal them.

    Only texts with an entity are carried on and compared with what the corpus
    tells about it, so the bulk of the texts never moves.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = batch.column("text").to_pylist()
            spans = [find_entities(x) for x in texts]
            held = pa.array([x if s else None for x, s in zip(texts, spans)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), held, pa.array(spans, _SPAN_TYPE)], ["id", "text", "spans"])

    scanned = docs.mapInArrow(scan, after_id(docs, f"text string, spans {_SPANS}"))
    scanned = scanned.withColumn("doc", F.xxhash64("id", "text")).checkpoint()
    found = scanned.where("text is not null")
    own = _told(found, revealing_terms(docs, found, scanned.count()).checkpoint())

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, told in zip(batch.column("text").to_pylist(), batch.column("told").to_pylist()):
                told = set(told or ())
                matches = _TERM.finditer(text) if told else ()
                out.append([{"kind": "term", "start": m.start(), "end": m.end()} for m in matches if m[0].lower() in told])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("spans"), pa.array(out, _SPAN_TYPE)], ["id", "spans", "terms"])

    schema = after_id(docs, f"spans {_SPANS}, terms {_SPANS}")
    marked = found.join(own, "doc", "left").select("id", "text", "spans", "told").mapInArrow(mark, schema)
    clean = scanned.where("text is null").select("id", "spans", F.expr(f"cast(array() as {_SPANS})").alias("terms"))
    return clean.union(marked).withColumnRenamed("id", doc_id)


def replace_spans(frame: DataFrame, spans: str = "spans", text: str = "text") -> DataFrame:
    """The frame with each span of its texts replaced by its kind, as in ``<email>``.

    Spans that overlap become one, named after the first. Null spans leave a text as it is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for r, own in enumerate(batch.column(spans).to_pylist()):
                if not own or texts[r] is None:
                    continue
                kept, at = [], 0
                for span in sorted(own, key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= at:
                        kept += [texts[r][at : span["start"]], f"<{span['kind']}>"]
                    at = max(at, span["end"])
                texts[r] = "".join([*kept, texts[r][at:]])
            yield batch.set_column(batch.schema.get_field_index(text), text, pa.array(texts, pa.string()))

    return frame.mapInArrow(run, frame.schema)


def _listed(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind, *_ in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("spans"), 256).alias("base_sha256"), _listed(F.concat("spans", "terms")).alias("spans"))
