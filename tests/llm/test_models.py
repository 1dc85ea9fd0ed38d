"""Operators that learn: language model, languages, quality rules, personal data, licences, and the pipeline."""

import math
import random
import re
import textwrap
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from clickflow.llm import language_model, languages, licenses, personal_data, quality_rules
from clickflow.llm.license_texts import LICENSE_TEXTS
from clickflow.sources.tables import read_table
from tests.llm.brute import frame, odd_documents


def test_scores_equal_one_whole_model(docs, none, monkeypatch):
    monkeypatch.setattr(language_model, "TEXT_IN_BLOCK", 2000)
    tokens = [(i, [*re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split(), None]) for i, t, _ in odd_documents()]
    words, pairs = Counter(), Counter()
    for i, text in tokens:
        if i % 5:
            words.update(text)
            pairs.update(zip([None, *text], text))
    n, v = sum(words.values()), len(words)
    growth = math.log(v) / math.log(n)

    def score(text):
        total = 0.0
        for state, word in zip([None, *text], text):
            left = words[state] ** growth if words[state] else 1.0
            total += math.log10((pairs[state, word] + left * (words[word] + v / (v + 1)) / (n + v)) / (words[state] + left))
        return total

    expected = {i: (i % 5 > 0, len(t), sum(words[w] > 0 for w in t), n, sum(math.log10((words[w] + 1) / (n + v + 1)) for w in t), score(t)) for i, t in tokens}
    got = language_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(got) == docs.count()
    for row in got:
        assert tuple(row[1:]) == pytest.approx(expected[row[0]])
    assert language_model.score_texts(none, F.lit(True)).count() == 0


def test_unseen_words_score_below_known_ones(spark):
    # The words, garbled ones included, are made up for the test.
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rnd.choices(words, k=20)), None) for i in range(201)]
    rows.append((201, " ".join(f"qz{i}vx" for i in range(20)), None))
    found = {r["doc_id"]: r for r in language_model.score_texts(frame(spark, rows), F.col("doc_id") < 200).collect()}
    assert found[201]["n_known"] == 1 and found[200]["n_known"] == found[200]["n_tokens"] == found[201]["n_tokens"]
    assert found[201]["score"] < found[200]["score"]


def test_languages_of_held_out_documents(spark, data_root):
    found = languages.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    labels = read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "lang")
    right = found.join(labels.where("lang is not null"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_rows(docs, none):
    found = {r["doc_id"]: r for r in languages.identify_languages(docs, docs).collect()}
    assert [found[i]["lang_pred"] for i in (0, 1, 2, 3, 11)] == ["und", "und", "und", "en", "ja"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in languages.identify_languages(docs, none).collect()} == {"und"}
    assert languages.identify_languages(none, docs).count() == 0


def test_texts_without_letters_have_no_language(spark):
    known = frame(spark, [(1, "the old mill and the river", "en"), (2, "die alte Mühle und der Fluss", "de")])
    rows = [(1, "½ ² ③", None), (2, "Ⅷ 12 ... __", None), (3, "③ the river", None), (4, "the½river", None)]
    found = {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(frame(spark, rows), known).collect()}
    assert found == {1: "und", 2: "und", 3: "en", 4: "en"}


def test_phrases_of_words():
    words = ["abcab", "cabba", "bab", *("a" * n for n in range(1, 40))]
    made = languages.SuffixAutomaton(words)
    # A stretch that many words share is held once.
    assert len(made.next) < 80
    held = {word[i:j] for word in words for i in range(len(word)) for j in range(i + 1, len(word) + 1)}
    pick = random.Random(5)
    for word in ("".join(pick.choices("abcx", (4, 4, 3, 1), k=pick.randint(1, 12))) for _ in range(500)):
        count, at = 0, 0
        while at < len(word):
            at = max((end for end in range(at + 1, len(word) + 1) if word[at:end] in held), default=at + 1)
            count += 1
        assert made.phrases(word) == count, word


def test_only_texts_are_handed_over_for_their_language(spark, docs):
    plan = corpus_pipeline.keep_known_languages(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"ArrowEvalPython \[predict\((\w+)#\d+\)#\d+\]", plan) == ["text"] and "MapInArrow" not in plan


def test_quality_rules(spark, docs, none):
    good = [(i, " ".join(f"word{i}x{j}" for j in range(30)), None) for i in range(300)]
    bad = [(1000 + i, " ".join(f"#{i}$x{j}%" for j in range(30)), None) for i in range(100)]
    labels = spark.createDataFrame([*((i, 1) for i, *_ in good), *((i, 0) for i, *_ in bad), (5000, 0), (3, None)], "doc_id long, quality int")
    judged = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(frame(spark, good + bad), labels).collect()}
    assert all(judged[i] == (i < 1000) for i in judged)
    measured = {r["doc_id"]: r for r in quality_rules.judge_quality(docs, labels.limit(0)).collect()}
    assert (measured[6]["n_words"], measured[6]["n_dup_lines"], measured[6]["n_repeat_words"], measured[6]["kept"]) == (72, 2, 72, False)
    assert measured[0]["n_words"] == 0 and measured[0]["base_failed"] and measured[3]["kept"]
    assert quality_rules.judge_quality(none, labels).count() == 0


def test_personal_data(spark, none):
    # Names, addresses and numbers are made up for the test.
    rows = [(i, f"{w} mail Jane Quimby at jq@x.org about {w}", None) for i, w in enumerate("red green blue black white".split())]
    rows += [(50 + i, "they mail it at noon about lunch", None) for i in range(100)]
    rows += [(200, "+1 (555) 010-9999 and 10.0.0.300, 10.0.0.3; 4111 1111 1111 1111", None), (201, None, None)]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(frame(spark, rows)).collect()}
    text = rows[0][1]
    assert [text[s["start"] : s["end"]] for s in found[0]["spans"]] == ["jq@x.org"]
    assert [text[s["start"] : s["end"]] for s in found[0]["terms"]] == ["Jane", "Quimby"]
    assert [s["kind"] for s in found[200]["spans"]] == ["ip", "card", "phone"]
    assert not found[50]["spans"] and not found[50]["terms"] and not found[201]["spans"] and len(found) == len(rows)
    assert personal_data.find_personal_data(none).count() == 0


def _plain_spans(text):
    """Entities by the plain patterns and rules, one kind after the other."""
    def digits(match):
        return re.sub("[^0-9]", "", match)

    def luhn(number):
        pairs = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d // 10 + d % 10 for d in pairs) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(float(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, passes) in kinds.items() for m in re.finditer(pattern, text) if passes(m[0])]


def test_entities_equal_the_plain_patterns():
    # Random pieces of addresses and numbers, made up for the test.
    rnd = random.Random(9)
    pieces = ["a.b", "@", "x-y", ".org", ".", "255", "256", "1", "00", "+", " ", "-", "(", ")", "4111", "1111 1111", "1111", "\n", "é", "%", "79927398713"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randrange(1, 40))) for _ in range(4000)]
    texts += ["0" * 5000 + "1.2.3.4", "1." * 3000, "9" * 6000 + "@x.y", "+" + "1 " * 3000]
    for text in texts:
        assert [(s["kind"], s["start"], s["end"]) for s in personal_data.find_entities(text)] == _plain_spans(text), text[:200]


def test_long_words_beside_an_address_are_read_whole():
    long = "n" * 700
    assert personal_data._words_beside(f"a b c d e f {long} ", 713, -1) == ["c", "d", "e", "f", long]
    assert personal_data._words_beside(f"x {long} b", 1, 1) == [long, "b"]


def test_names_beside_addresses_that_occur_once(spark):
    # Names and addresses are made up for the test.
    names = ["Quimby", "Zandor", "Okpara"]
    rows = [(i, f"please write to {name} at box{i}@x.org about the lunch", None) for i, name in enumerate(names)]
    rows += [(10 + i, "Orla Venn, box@y.org, sales office", None) for i in range(3)]
    rows += [(50 + i, "please write about the lunch to the sales office at noon", None) for i in range(300)]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(frame(spark, rows)).collect()}
    terms = {i: [text[s["start"] : s["end"]] for s in found[i]["terms"]] for i, text, _ in rows}
    assert [terms[i] for i in range(3)] == [[name] for name in names]
    assert all(terms[10 + i] == ["Orla", "Venn"] for i in range(3))
    assert not any(terms[50 + i] for i in range(300))


def test_licenses(spark, none):
    # The copyright holder is made up for the test.
    mit = "The MIT Licence (MIT)\nCopyright (c) 2020 Some One\n\n" + LICENSE_TEXTS[0][1].upper()
    rows = [(1, mit, None), (2, "A tale.\nLicensed under the apache licence, version 2", None), (3, None, None), (4, "", None), (5, "He has a licence.", None)]
    found = {r["doc_id"]: (r["license"], r["notices"]) for r in licenses.find_licenses(frame(spark, rows), licenses.known_licenses(spark)).collect()}
    assert found == {1: ("MIT", ["MIT"]), 2: (None, ["Apache-2.0"]), 3: (None, []), 4: (None, []), 5: (None, [])}
    assert licenses.find_licenses(none, licenses.known_licenses(spark)).count() == 0


def test_full_texts_of_licenses(spark):
    # The documents around the licences are made up for the test.
    long = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"]
    full = {name: max((t for n, t in LICENSE_TEXTS if n == name), key=len) for name in [*long, "MIT"]}
    rows = [(i, full[name], None) for i, name in enumerate(long)]
    rows += [(100 + i, f"Our tool.\n{textwrap.fill(full[name], 50)}\nThe end.", None) for i, name in enumerate(["MIT", "BSD-3-Clause"])]
    rows += [(200, full["MIT"][:-20], None)]
    found = {r["doc_id"]: (r["license"], r["notices"]) for r in licenses.find_licenses(frame(spark, rows), licenses.known_licenses(spark)).collect()}
    assert [found[i][0] for i in range(len(long))] == long
    assert found[100] == (None, ["MIT"]) and found[101] == (None, ["BSD-3-Clause"]) and found[200] == (None, [])


def test_pipeline_stages(spark, docs, none, data_root):
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, f"{data_root}/sf0.001")
        assert stage(spark, none, f"{data_root}/sf0.001").count() == 0
        if name != "pieces":
            assert made.columns == docs.columns and 0 < made.count() <= docs.count()


def test_pipeline_with_null_and_repeated_ids(spark):
    # The addresses are made up for the test.
    rows = [(None, "write to ann@x.org soon", None), (None, "or ask bob@y.org", None), (7, "eve@z.org is away", None), (7, "today mail kim@x.org again", None)]
    made = corpus_pipeline.replace_personal_data(spark, frame(spark, rows), "")
    assert sorted(r["text"] for r in made.collect()) == ["<email> is away", "or ask <email>", "today mail <email> again", "write to <email> soon"]
    text = " ".join(f"w{i}" for i in range(60))
    others = [" ".join(f"{c}{i}" for i in range(30)) for c in "abc"]
    rows = [(None, text, None), (None, text, None), (None, text + " more", None), (8, text + " yet", None), (5, text, None), (5, text, None)]
    rows += [(9, others[0], None), (9, others[1], None), (None, others[2], None), (None, others[2], None)]
    made = corpus_pipeline.keep_one_of_near_copies(spark, frame(spark, rows), "")
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in made.collect())) == [(0, others[2]), (5, text), (9, others[0]), (9, others[1])]
