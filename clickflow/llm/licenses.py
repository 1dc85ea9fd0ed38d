"""Recognise licences by the digest of their canonical text.

A text and each of its lines are brought into one spelling: lower case, no
punctuation, no copyright lines, no difference between "licence" and "license"
or between "v. 2.0" and "version 2". Their digests are then joined with those
of known licences. Equal digests mean equal texts, so a text that only speaks
about a licence is not taken for one. Full texts of licences are also found
inside longer texts, however their lines are wrapped.

Null texts have no licence. Rows that share an id share their findings, and
every input row gives one output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.license_texts import LICENSE_TEXTS
from clickflow.sources.tables import read_table

#: Spellings that mean the same, applied in this order to lower-case text.
SPELLINGS = [
    (r"\blicence", "license"),
    (r"\b(?:version|v)\b[. ]*(?=\d)", "version "),
    (r"(\d)\.0\b", "$1"),
    (r"(?:https?://)?www\.", ""),
    (r"\bcreative\s+commons\b", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon-?commercial\b", "nc"),
    (r"\bshare-?alike\b", "sa"),
]


def canonical(text: Column) -> Column:
    """A text with its lines kept apart, in the spelling that digests are made of."""
    text = F.regexp_replace(F.lower(text), r"(?m)^\W*(?:copyright|\(c\)|©)\s*(?:\(c\)|©|\d).*$", "")
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, pattern, spelling)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _flat(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence texts: digest, license, and text for those of several lines, which may stand inside others."""
    frame = spark.createDataFrame(LICENSE_TEXTS if texts is None else texts, "license string, text string")
    flat = frame.select("license", F.contains("text", F.lit("\n")).alias("full"), _flat(canonical(F.col("text"))).alias("text"))
    return flat.select(F.sha2("text", 256).alias("digest"), "license", F.when(F.col("full"), F.col("text")).alias("text")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``license`` if the whole text is one, and ``notices``, the licences that it holds or that lines of it name."""
    frame = docs.select(F.col(doc_id).alias("id"), canonical(F.col(text)).alias("text")).withColumn("flat", _flat(F.col("text")))
    full = known.where("text is not null").select("digest", "text").distinct().collect()
    known = known.select("digest", "license").distinct()

    def part(whole: bool, digest: Column) -> Column:
        return F.struct(F.lit(whole).alias("whole"), digest.alias("digest"))

    padded = F.concat(F.lit(" "), "flat", F.lit(" "))
    inside = [F.when(F.contains(padded, F.lit(f" {x['text']} ")), F.lit(x["digest"])) for x in full]
    parts = F.concat(
        F.array(part(True, F.sha2("flat", 256))),
        F.transform(F.split("text", "\n"), lambda x: part(False, F.sha2(_flat(x), 256))),
        F.transform(F.array_compact(F.array(*inside).cast("array<string>")), lambda x: part(False, x)),
    )
    found = (
        frame.select("id", F.explode(parts).alias("part"))
        .select("id", "part.whole", "part.digest")
        .join(known, "digest")
        .groupBy("id")
        .agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("license"), F.array_sort(F.collect_set("license")).alias("notices"))
    )
    ids = docs.select(F.col(doc_id).alias("id"))
    joined = ids.join(found.withColumnRenamed("id", "found"), ids["id"].eqNullSafe(F.col("found")), "left")
    empty = F.expr("cast(array() as array<string>)")
    return joined.select(F.col("id").alias(doc_id), "license", F.coalesce("notices", empty).alias("notices"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that documents consist of or carry notices of."""
    return find_licenses(read_table(spark, base_dir, "documents"), known_licenses(spark))
