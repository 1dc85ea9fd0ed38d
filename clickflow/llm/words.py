"""Words of many texts at once, as positions and hashes in numpy arrays.

Operators that look at word windows would spend most of their time making one
Python string per word. Here a whole block of texts is one byte array: word
borders, word hashes and window hashes are computed for all of its words
together, and strings are made only for the few words that need them.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handled at a time; a longer text makes a block of its own.
BLOCK_BYTES = 4 << 20
_LANES = 2


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _random(seed: int, n: int) -> np.ndarray:
    """n fixed odd 64-bit numbers, the same on every machine."""
    with np.errstate(over="ignore"):
        counter = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return _mix(counter + np.uint64(seed * 0x2545F491)) | np.uint64(1)


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and which bytes count as equal.

    ``codes[lane]`` holds a random number for each byte value; 0 marks a
    separator.
    """

    codes: np.ndarray

    @staticmethod
    def of(separators: bytes, fold_case: bool) -> "WordRule":
        codes = np.stack([_random(lane + 1, 256) for lane in range(_LANES)])
        if fold_case:
            codes[:, ord("A") : ord("Z") + 1] = codes[:, ord("a") : ord("z") + 1]
        codes[:, list(separators)] = 0
        return WordRule(codes)


WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Runs of anything but ASCII white space, unchanged.
PLAIN = WordRule.of(WHITE_SPACE, fold_case=False)
#: The same, with A-Z and a-z equal.
FOLDED = WordRule.of(WHITE_SPACE, fold_case=True)
#: Runs of digits, ASCII letters in either case, and anything beyond ASCII.
ALPHANUMERIC = WordRule.of(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``first[r]:first[r + 1]`` are the words of row r; ``starts``, ``ends`` and
    the row borders ``borders`` are byte positions in ``data``.
    """

    data: np.ndarray
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    rule: WordRule

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lane: int = 0) -> np.ndarray:
        """A 64-bit hash per word; two lanes are independent of each other."""
        if not len(self):
            return np.zeros(0, np.uint64)
        at = int(self.starts[0])
        longest = int((self.ends - self.starts).max())
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(longest + 1, _random(97 + lane, 1)[0]), dtype=np.uint64)
            lengths = np.diff(np.append(self.starts, len(self.data)))
            place = np.arange(at, len(self.data), dtype=np.int64) - np.repeat(self.starts, lengths)
            np.minimum(place, longest, out=place)
            values = self.rule.codes[lane][self.data[at:]]
            values *= powers[place]
            return _mix(np.add.reduceat(values, self.starts - at))

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.ends[word]].tobytes()

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """The different words, and the place of each word among them."""
        if not len(self):
            return [], np.zeros(0, np.int64)
        # Binary values may not overlap gaps, so a word is held with the separators after it.
        offsets = pa.py_buffer(np.append(self.starts, len(self.data)).astype(np.int64))
        coded = pa.Array.from_buffers(pa.large_binary(), len(self), [None, offsets, pa.py_buffer(self.data)]).dictionary_encode()
        spaces = bytes(np.flatnonzero(self.rule.codes[0] == 0).tolist())
        return [x.strip(spaces) for x in coded.dictionary.to_pylist()], coded.indices.to_numpy().astype(np.int64)

    def per_row(self, marked: np.ndarray) -> np.ndarray:
        """How many words of each row are marked."""
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[self.first])

    def runs(self, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and one past last word of each unbroken run of marked words in a row."""
        before, after = np.zeros(len(self), bool), np.zeros(len(self), bool)
        before[1:], after[:-1] = marked[:-1], marked[1:]
        heads = self.first[:-1][self.counts > 0]
        before[heads], after[heads[1:] - 1] = False, False
        return np.flatnonzero(marked & ~before), np.flatnonzero(marked & ~after) + 1

    def joined(self, kept: np.ndarray) -> pa.Array:
        """The kept words of each row, joined by one space."""
        starts, ends, count = self.starts[kept], self.ends[kept], self.per_row(kept)
        sizes = ends - starts + 1
        out = np.cumsum(sizes)
        place = np.arange(out[-1] if len(out) else 0) + np.repeat(starts - out + sizes, sizes)
        data = np.append(self.data, np.uint8(32))[place]
        data[out - 1] = 32
        borders = np.concatenate([[0], out])[np.concatenate([[0], np.cumsum(count)])]
        # Each row ends with a space too many: keep it out by cutting the rows' last bytes.
        last = np.ones(len(data), bool)
        last[borders[1:][count > 0] - 1] = False
        borders = borders - np.concatenate([[0], np.cumsum(count > 0)])
        return pa.Array.from_buffers(
            pa.large_string(), len(count), [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data[last])]
        ).cast(pa.string())


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The pick (np.minimum or np.maximum) of each run of ``size`` values, by its start."""
    done, out = 1, values
    while done * 2 <= size:
        out = pick(out[:-done], out[done:])
        done *= 2
    return pick(out[: len(out) - size + done], out[size - done :]) if done < size else out


def cover(n: int, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Which of n words lie in any window of the given starts and sizes."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + sizes, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column: the values in order, ``counts`` of them in each row."""
    borders = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(borders), values if isinstance(values, pa.Array) else pa.array(values))


def windows(hashes: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
    """A hash for each run of ``size`` consecutive hashes, by its start.

    Runs may reach over the end of a text: callers select starts by
    ``Words.room``. The result is ``size - 1`` shorter than the input.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = _random(1009 + 31 * size + lane, size)
    with np.errstate(over="ignore"):
        total = hashes[:n] * factors[0]
        for j in range(1, size):
            total += hashes[j : j + n] * factors[j]
        return _mix(total)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the row borders in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, borders, data = column.buffers()
    borders = np.frombuffer(borders, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[borders[0] : borders[-1]], borders - borders[0]


def find_words(column: pa.Array, rule: WordRule) -> Words:
    data, borders = utf8(column)
    inside = (rule.codes[0] != 0)[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = borders[(borders > 0) & (borders < len(data))]
    before[cuts], after[cuts - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, borders, starts, ends, np.searchsorted(starts, borders), rule)


def pieces_of(batch: pa.RecordBatch, borders: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece spans about ``limit`` between its borders, or is one row."""
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(borders, borders[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def release_memory() -> None:
    """Give freed memory back to the system, as Spark uses a Python worker again for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches of about ``limit`` bytes of text each; a longer text is one of its own.

    What earlier tasks and this one have freed is given back before and after.
    """
    release_memory()
    for batch in batches:
        yield from pieces_of(batch, utf8(batch.column(text))[1], limit)
    release_memory()


def after_id(source: DataFrame, columns: str) -> T.StructType:
    """The schema of a result: the source's ``id`` of whatever type, then the given columns."""
    return T.StructType([source.schema["id"], *T.StructType.fromDDL(columns)])
