"""Small rows, odd ones included, and plain versions of what operators compute."""

import random

#: doc_id, text. The texts, numbers and addresses are made up for the tests.
PASSAGE = "the old mill by the river was sold in spring to a baker who wanted its wheel and stones for his own new house"


def odd_documents():
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    base = rnd.choices(words, k=80)
    rows = [
        (0, None, None),
        (1, "", "en"),
        (2, " \n\t ", None),
        (3, PASSAGE, "en"),
        (4, f"Before it. {PASSAGE} After it.", "en"),
        (5, PASSAGE.upper(), None),
        (6, f"{PASSAGE}\n{PASSAGE}\n{PASSAGE}", "en"),
        (7, "x" * 5000, "en"),
        (8, " ".join(rnd.choices(words, k=6000)), "en"),
        (9, "one two", "en"),
        (10, "One  TWO", "en"),
        (11, "日本語 の テキスト ▁ é ß 😀\x00 <s> </s>", "ja"),
    ]
    for i in range(12, 40):
        edited = list(base)
        for _ in range(rnd.randrange(4)):
            edited[rnd.randrange(80)] = rnd.choice(words)
        rows.append((i, " ".join(edited), rnd.choice(["en", None])))
    return [*rows, rows[3], rows[0]]


def frame(spark, rows=None):
    """Rows as documents, with columns whose names operators use inside."""
    schema = "doc_id long, text string, lang string, id string, row string, spans int, source string, n_chars long"
    rows = odd_documents() if rows is None else rows
    return spark.createDataFrame([(*r, "a", None, 3, "s", 1) for r in rows], schema)
