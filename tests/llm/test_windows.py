"""Repeated passages, near copies and benchmark passages against plain versions."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from clickflow.llm import contamination, near_duplicates, repeated_passages, words
from tests.llm.brute import PASSAGE, frame, odd_documents


def test_repeated_passages(docs, none):
    seen, expected = set(), {}
    for doc_id, text, _ in sorted(odd_documents()[:-2], key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    got = repeated_passages.remove_repeats(docs).collect()
    assert len(got) == docs.count()
    assert all(tuple(r[1:]) == expected[r[0]] for r in got)
    assert repeated_passages.remove_repeats(none).count() == 0


def test_a_full_sketch_loses_nothing(docs):
    roomy = repeated_passages.remove_repeats(docs)
    full = repeated_passages.remove_repeats(docs, sketch_bits=16)
    assert roomy.exceptAll(full).count() == 0


def _shingles(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def test_near_duplicates(docs, none):
    sets = {doc_id: _shingles(text) for doc_id, text, _ in odd_documents()}
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(none).count() == 0


@pytest.mark.parametrize("at_once", [5, 1_000_000])
def test_contamination(spark, docs, none, at_once):
    items = spark.createDataFrame([("q1", PASSAGE), ("q2", "One, two"), (None, "no such words"), ("q3", None), ("q4", "...")], "item_id string, text string")
    found = {r["doc_id"]: r for r in contamination.find_passages(docs, items, at_once=at_once).collect()}
    assert found[3]["n_hit"] == found[3]["n_words"] == 24 and found[3]["items"] == ["q1"]
    assert (found[4]["n_words"], found[4]["n_hit"], found[4]["spans"]) == (28, 24, [(2, 26)])
    assert found[5]["n_hit"] == 24 and found[6]["n_hit"] == 72
    assert found[9]["items"] == found[10]["items"] == ["q2"]
    assert not any(found[i]["n_hit"] for i in (0, 1, 2, 7, 8, 11))
    assert contamination.find_passages(none, items).count() == 0
    assert contamination.find_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_passages_are_cut_out(spark, docs):
    items = spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string")
    cut = {r["doc_id"]: r["text"] for r in contamination.cut_passages(contamination.find_passages(docs, items)).collect()}
    assert cut[4] == "Before it.  After it." and cut[3] == "" and cut[9] == "one two" and cut[0] is None


def test_no_link_of_a_long_list_is_lost(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 16)
    rnd = random.Random(11)
    base = [f"w{i}" for i in range(70)]
    rows = []
    for i in range(250):
        edited = list(base)
        for place in rnd.sample(range(70), rnd.randrange(1, 5)):
            edited[place] = f"e{rnd.randrange(9)}"
        rows.append((i, " ".join(edited), None))
    sets = {i: _shingles(text) for i, text, _ in rows}
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert len(set(component.values())) > 10
    got = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == component


def test_short_texts_meet_longer_copies(spark):
    rows = []
    for i in range(120):
        words = [f"w{i}x{j}" for j in range(46 - i % 2)]
        rows += [(2 * i, " ".join(words[: len(words) - 10]), None), (2 * i + 1, " ".join(words), None)]
    got = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert {r["n_shingles"] for r in got} == {31, 32, 41, 42}
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in got)


def test_only_the_first_common_list_gives_a_pair():
    shared, n = np.arange(0, 900 * 7, 7), 1000
    # Two sets that share 900 of 1100 values: their sketches leave it open whether they are similar.
    sets = [np.sort(np.append(shared, np.arange(100) * 63 + i)) for i in (1, 2)]
    members = {
        "id": [1, 2], "component": [1, 2], "tile": [0, 0], "n_shingles": [n, n], "first": [0, 0], "second": [0, 0],
        "sketch": [x[: near_duplicates.LONG_SKETCH].tolist() for x in sets], "values": [[5, 8, 3], [8, 5]],
    }
    pairs = [near_duplicates._tile_pairs(pa.table(members | {"value": [v, v]})).to_pylist() for v in (5, 8)]
    assert pairs == [[{"high": 2, "low": 1}], []]


def test_freed_memory_is_given_back_around_a_task(monkeypatch):
    given_back = []
    monkeypatch.setattr(words, "release_memory", lambda: given_back.append(True))
    batch = pa.record_batch({"text": ["one two", None, "three"]})
    assert sum(b.num_rows for b in words.blocks(iter([batch]), "text", 4)) == 3
    assert len(given_back) == 2
