"""Count the tokens of texts without encoding every word.

Most words of a text are single tokens. Which vocabulary strings encode alone
as one token is proved once, by encoding each of them; parts of a text that
match one of these count directly, and only the other distinct parts of a
block of texts go through the tokenizer's merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.pieces import SPACE, PieceModel, model_path, split_parts
from clickflow.llm.words import after_id, blocks
from clickflow.sources.tables import read_table

#: Tokens that fit into one training sequence.
CONTEXT = 4096
_BLOCK_BYTES = 8 << 20


def part_lengths(model: PieceModel, parts: list[str]) -> list[int]:
    """Tokens of each part as the library gives them in the middle of a text.

    The library puts a space before each text. A part that begins with one is
    encoded without it; one that follows a line break is encoded with that
    break, which gives two tokens more: the space's and its own.
    """
    encoded = model.library.encode([p[1:] if p[0] == " " else "\n" + p for p in parts], num_threads=1)
    return [
        len(tokens) - 2 * (part[0] != " ") if part != " " else 1 for part, tokens in zip(parts, encoded)
    ]


def whole_tokens(model: PieceModel) -> set[str]:
    """Vocabulary strings, as they stand in texts, that encode alone as one token."""
    parts = [p.replace(SPACE, " ") for p in model.words]
    return {part for part, n in zip(parts, part_lengths(model, parts)) if n == 1}


def count_tokens(
    docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: id, ``n_bytes`` of UTF-8 and ``n_tokens`` without special tokens.

    Null texts count as empty, and empty texts have no tokens. Every input row
    gives one output row.
    """
    model = PieceModel.load(model_file)
    shared = docs.sparkSession.sparkContext.broadcast((model.data, whole_tokens(model)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, whole = shared.value
        model = PieceModel(data)
        for batch in blocks(batches, "text", _BLOCK_BYTES):
            parts = split_parts(batch.column("text"))
            lengths = np.ones(len(parts.distinct), np.int64)
            rest = [i for i, part in enumerate(parts.distinct) if part not in whole]
            lengths[rest] = part_lengths(model, [parts.distinct[i] for i in rest])
            total = np.concatenate([[0], np.cumsum(lengths[parts.index])])[parts.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(np.diff(total))], ["id", "n_bytes", "n_tokens"]
            )

    source = docs.select(
        F.col(doc_id).alias("id"),
        F.col(text).alias("text"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
    )
    return source.mapInArrow(count, after_id(source, "n_bytes long, n_tokens long")).withColumnRenamed("id", doc_id)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds one training sequence."""
    counted = count_tokens(read_table(spark, base_dir, "documents"), model_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
