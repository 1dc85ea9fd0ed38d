"""Tell the language of texts by how few phrases of known text they are made of.

For each language, a suffix automaton holds the words of labelled texts. A new
text is parsed against it word by word: the longest stretch that occurs in the
labelled text makes one phrase, and the next begins after it. The number of
phrases times the bits it takes to point into the labelled text, for each
letter, estimates the cross entropy; the language that needs least wins.

Only letters count, in lower case. A text that is null or has no letter is
``und``; number signs such as ½ are no letters. Learning takes all words of a
bounded sample of labelled texts, ``TEXTS`` for each language, picked by the
hashes of the texts. Rows without a label or without letters teach nothing; with no
labelled text at all every text is ``und``. Of equally good languages the first
in the alphabet wins. Every input row gives one output row.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import PLAIN, blocks, find_words
from clickflow.sources.tables import read_table

UNKNOWN = "und"
#: Labelled texts sampled for each language.
TEXTS = 40
_LETTERS = re.compile(r"[^\W\d_]+")
#: Words that a task remembers.
_CACHED_WORDS = 300_000
_BLOCK_BYTES = 2 << 20


class SuffixAutomaton:
    """All stretches of some words, each reached by following its characters from state 0."""

    def __init__(self, words: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self._link, self._length = [-1], [0]
        for word in words:
            last = 0
            for char in word:
                last = self._extend(last, char)
        del self._link, self._length
        #: Bits that point to a place in the words, each with a space after it.
        self.bits = math.log2(sum(map(len, words)) + len(words) + 1)

    def _extend(self, last: int, char: str) -> int:
        """The state of a word's beginning with one more character, given the state without it."""
        if char in self.next[last]:
            return self._own(last, char)
        state = self._add({}, self._length[last] + 1)
        while last >= 0 and char not in self.next[last]:
            self.next[last][char] = state
            last = self._link[last]
        self._link[state] = self._own(last, char) if last >= 0 else 0
        return state

    def _own(self, last: int, char: str) -> int:
        """The state after a character, split off from that of longer stretches."""
        onward = self.next[last][char]
        if self._length[onward] == self._length[last] + 1:
            return onward
        copy = self._add(dict(self.next[onward]), self._length[last] + 1)
        self._link[copy], self._link[onward] = self._link[onward], copy
        while last >= 0 and self.next[last].get(char) == onward:
            self.next[last][char] = copy
            last = self._link[last]
        return copy

    def _add(self, arcs: dict[str, int], size: int) -> int:
        self.next.append(arcs)
        self._link.append(0)
        self._length.append(size)
        return len(self.next) - 1

    def phrases(self, word: str) -> int:
        """Phrases that a word falls into; a character never seen is one."""
        state, count, arcs = 0, 1, self.next
        for char in word:
            onward = arcs[state].get(char)
            if onward is None:
                count += state != 0
                onward = arcs[0].get(char, 0)
                count += onward == 0
            state = onward
        return count - (state == 0)


def letter_runs(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    found = _LETTERS.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    # The pattern also takes numbers that aren't digits.
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def sampled_words(labelled: DataFrame, texts: int = TEXTS) -> DataFrame:
    """The different words of a sample of each language: lang, word.

    ``labelled`` has columns lang and text. Rows are ranked by hash within
    each task before any are moved, and only the hashes are; one limit per
    language then picks the texts where they are.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    rank = F.expr("row_number() over (partition by lang order by hash)")
    hashes = known.select("lang", "hash").withColumn("rank", rank).where(F.col("rank") <= texts)
    limit = hashes.groupBy("lang").agg(F.max("hash").alias("most"))
    sample = known.join(F.broadcast(limit), "lang").where("hash <= most")
    return sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''").distinct()


@dataclass
class _Model:
    """One automaton per language, and the letters and costs of the words measured so far."""

    automata: dict[str, SuffixAutomaton]
    known: dict[bytes, int] = field(default_factory=dict)
    costs: np.ndarray | None = None

    def measure(self, word: bytes) -> list[float]:
        found = letter_runs(word.decode())
        return [sum(map(len, found)), *(m.bits * sum(map(m.phrases, found)) for m in self.automata.values())]

    def table(self, words: list[bytes]) -> np.ndarray:
        """Per word: its letters, and its cost in each language."""
        if self.costs is None or len(self.known) > _CACHED_WORDS:
            self.known, self.costs = {}, np.zeros((0, len(self.automata) + 1))
        known, first = self.known, len(self.costs)
        new = [word for word in words if word not in known]
        known.update(zip(new, range(first, first + len(new))))
        self.costs = np.concatenate([self.costs, np.array([*map(self.measure, new)]).reshape(len(new), -1 if new else self.costs.shape[1])])
        return self.costs[[known[word] for word in words]]


def identify_languages(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``lang_pred`` and ``score``.

    ``score`` is the share by which the runner-up needs more than the winner:
    0 for a tie, towards 1 the clearer it is; 1 if only one language is known.
    """
    vocabulary: dict[str, list[str]] = {}
    for lang, word in sampled_words(labelled).orderBy("lang", "word").collect():
        vocabulary.setdefault(lang, []).append(word)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    # Takes the texts alone, so that the columns beside them never leave Spark.
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Built for each task, in less than a second: a worker that kept it would hold it in later jobs too.
        model = _Model({k: SuffixAutomaton(v) for k, v in shared.value.items()})
        names = np.array([*model.automata, UNKNOWN], object)
        for batch in blocks((pa.RecordBatch.from_arrays([x], ["text"]) for x in texts), "text", _BLOCK_BYTES):
            words = find_words(batch.column("text"), PLAIN)
            distinct, place = words.distinct()
            table = model.table(distinct)
            total = np.stack([np.diff(np.concatenate([[0], np.cumsum(column[place])])[words.first]) for column in table.T])
            letters, cost = total[0], np.sort(total[1:], axis=0)
            best = np.argmin(total[1:], axis=0) if len(model.automata) else np.full(batch.num_rows, -1)
            best[letters < 0.5] = -1
            score = 1 - cost[0] / np.maximum(cost[1], 1e-9) if len(model.automata) > 1 else np.ones(batch.num_rows)
            score = np.where(best < 0, 0.0, np.clip(score, 0, 1))
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    return docs.select(doc_id, predict(text).alias("found")).select(doc_id, "found.lang_pred", "found.score")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, from which nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, base_dir, "documents")
    found = identify_languages(docs, docs.where(~is_held_out()))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
