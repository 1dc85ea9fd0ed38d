"""Token counts against the library; segmentations against all possible ones, and back to text."""

import itertools

import pyarrow as pa
import sentencepiece

from clickflow.llm import segmentation, token_counts
from clickflow.llm.pieces import PieceModel
from tests.llm.brute import odd_documents


def test_counts_equal_the_library(docs, none, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    expected = {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in odd_documents()}
    got = token_counts.count_tokens(docs, model_file).collect()
    assert len(got) == docs.count() and {r[0]: tuple(r[1:]) for r in got} == expected
    assert token_counts.count_tokens(none, model_file).count() == 0


def test_best_segmentations_of_a_word(model_file):
    lattice = segmentation.Lattice(PieceModel.load(model_file))
    for word in (" the", " river", "aé", " "):
        scores = []
        for cuts in itertools.product([False, True], repeat=len(word) - 1):
            borders = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
            parts = [lattice.beginnings.get(word[a:b]) for a, b in zip(borders, borders[1:])]
            if all(parts):
                scores.append(sum(p[0] for p in parts))
        found = [score for score, _ in lattice.best(word, 4)]
        assert len(found) == min(4, len(scores))
        assert all(abs(a - b) < 1e-9 for a, b in zip(found, sorted(scores, reverse=True)))


def test_common_beginnings_are_looked_at_once(model_file):
    model = PieceModel.load(model_file)
    lattice = segmentation.Lattice(model)
    before = list(lattice.forward(" rivers"))
    after = lattice.forward(" riverbed")
    assert all(a is b for a, b in zip(before[:7], after[:7]))
    for word in (" riverbed", " river", " rivers", "rivers", " r", " rivers"):
        assert lattice.best(word, 3) == segmentation.Lattice(model).best(word, 3)


def test_frequent_parts_stay_when_many_are_known(model_file, monkeypatch):
    monkeypatch.setattr(segmentation, "_CACHED_PARTS", 3)
    encoder = segmentation.Encoder(PieceModel.load(model_file), 2)
    encoder.encode(pa.array(["the river bed"]))
    encoder.encode(pa.array(["the river mouth"]))
    assert set(encoder.known) == {"the", " the", " river", " mouth"}


def test_texts_come_back(docs, none, model_file):
    encoded = segmentation.encode(docs, model_file, n_best=3)
    for row in segmentation.decode(encoded, model_file).collect():
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")
        assert [x["score"] for x in row["others"]] == sorted((x["score"] for x in row["others"]), reverse=True)
        assert all(x["score"] <= row["score"] for x in row["others"])
    assert segmentation.encode(none, model_file).count() == 0
