"""Prepare a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, base_dir)``, where ``docs`` has the columns of
the ``documents`` table, and returns what the next one works on. Between two
stages the documents are written as Parquet and read again, so a stage never
repeats the work of those before it.

Null texts have no language and end with the first stage. Empty tables pass
through all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import contamination, languages, near_duplicates, personal_data, segmentation
from clickflow.llm.pieces import model_path
from clickflow.sources.tables import read_table
from clickflow.workspace import fresh_dir


def _whole(docs: DataFrame) -> DataFrame:
    """Documents with their text, and all other columns as one in place of an id, so that no join brings them back."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "text")


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of documents again, from what ``_whole`` made of them."""
    return [F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]


def _keyed(docs: DataFrame) -> DataFrame:
    """The same with a key of id and text, as ids may be null or repeated."""
    return _whole(docs).withColumn("key", F.xxhash64("doc.doc_id", "text", F.col("text").isNull()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a language."""
    found = languages.identify_languages(docs.select(F.struct("*").alias("doc")), docs, doc_id="doc", text="doc.text")
    return found.where(F.col("lang_pred") != languages.UNKNOWN).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of repeated rows.

    A document without an id stays only if none of its group has one.
    """
    columns, docs = _columns(docs), _keyed(docs)
    found = near_duplicates.near_duplicates(docs, doc_id="key").select("key", "component_id").distinct()
    ids = docs.select("key", "doc.doc_id").groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    members = found.join(ids, "key").checkpoint()
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    groups = members.groupBy("component_id").agg(least["key"].alias("kept"), F.count("*").alias("members")).where("members > 1")
    copies = members.join(groups, "component_id").where("key != kept").select("key")
    repeated = members.where("rows > 1").join(copies, "key", "left_anti").select("key")
    single = docs.join(copies.union(repeated), "key", "left_anti")
    return single.union(docs.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = contamination.find_passages(_whole(docs), read_table(spark, base_dir, "benchmark"), doc_id="doc")
    return found.where(~contamination.is_contaminated()).select(*_columns(docs))


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put the kind of personal data in the place of the data itself."""
    keyed = _keyed(docs)
    found = personal_data.find_personal_data(keyed, doc_id="key").select("key", F.concat("spans", "terms").alias("spans"))
    found = found.where(F.size("spans") > 0).dropDuplicates(["key"])
    marked = keyed.join(found, "key", "left")
    changed = personal_data.replace_spans(marked.select("doc", "text", "spans"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return changed.select(*[n_chars if c == "n_chars" else column for c, column in zip(docs.columns, _columns(docs))])


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the texts into vocabulary pieces, ready for training."""
    return segmentation.encode_and_check(docs, model_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("contamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, folder = read_table(spark, base_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
