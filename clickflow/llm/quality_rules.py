"""Learn readable rules that tell low-quality texts, and apply them.

Each text is measured with SQL functions alone. Sequential covering then learns
a decision list from labelled texts: a rule grows by the threshold that gains
most until it covers hardly any good text, is pruned on rows it has not seen,
and is kept if it holds there too; the next rule learns from what is left. All
that learning needs are counts per measure and threshold, which Spark adds up.
The list becomes one conditional expression in the order of its rules.

Words are runs of anything but ASCII white space. Null texts have none, and all
their measures are 0. Labels that are null or name no document teach nothing;
without labels there are no rules, and only the fixed limits reject texts.
Every input row gives one output row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sources.tables import read_table

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when it occurs twice.
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.30
#: What rules can test: measures that do not depend on the length of a text.
SHARES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "different_words": "n_different / greatest(n_words, 1)",
    "words": "n_words",
}
#: Thresholds tried for each measure, and conditions in a rule.
STEPS = 24
CONDITIONS = 3
RULES = 8
#: Share of low-quality texts that a rule must reach on rows it has not seen.
PRECISION = 0.95
LEAST_COVERED = 5


def _count_of(characters: str) -> Column:
    return F.length("text") - F.length(F.translate("text", characters, ""))


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and more counts."""
    frame = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spaced = F.translate("text", _SPACES, " " * len(_SPACES))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, _SPACES, "")) > 0)
    frame = frame.select("id", "text", F.array_remove(F.split(spaced, " "), "").alias("words"), lines.alias("lines"))
    starts = F.sequence(F.lit(1), F.size("words") - WINDOW + 1)
    windows = F.when(F.size("words") > WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    frame = frame.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - _count_of(_SPACES)).cast("long").alias("word_chars"),
        _count_of(_SYMBOLS).cast("long").alias("n_symbols"),
        _count_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_different"),
        F.coalesce(windows, F.expr("cast(array() as array<bigint>)")).alias("windows"),
    )
    # Most texts repeat no window; only the others are sorted.
    placed = F.array_sort(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    frame = frame.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    repeated = F.expr(
        "array_sort(transform(filter(sorted, (x, i) -> x.hash <=> get(sorted, i - 1).hash or x.hash <=> get(sorted, i + 1).hash), x -> x.at))"
    )
    frame = frame.withColumn("repeated", repeated)
    # Each repeated window adds the words up to the next one, the last one all its words.
    covered = F.expr(
        f"aggregate(zip_with(slice(repeated, 2, size(repeated)), slice(repeated, 1, size(repeated) - 1), (b, a) -> least(b - a, {WINDOW})), {WINDOW}, (s, x) -> s + x)"
    )
    return frame.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "sorted", "repeated")


@dataclass(frozen=True)
class Condition:
    """A measure that is at least, or below, a threshold."""

    measure: str
    at_least: bool
    threshold: float

    def expression(self) -> Column:
        value, limit = F.expr(SHARES[self.measure]), F.lit(self.threshold)
        return value >= limit if self.at_least else value < limit


Rule = tuple[Condition, ...]


def _matches(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.expression()
    return out


def _step(value: Column, steps: list[float]) -> Column:
    """How many of the thresholds a value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, steps)), lambda step: value >= step))


def _counts(rows: DataFrame, limits: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """Low-quality and good rows that meet each single condition."""
    tests = F.array(*[F.struct(F.lit(k).alias("measure"), _step(F.expr(SHARES[k]), steps).alias("step")) for k, steps in limits.items()])
    found = rows.select("bad", F.explode(tests).alias("test")).groupBy("test.measure", "test.step").agg(F.sum("bad"), F.count("*")).collect()
    out = {}
    for name, steps in limits.items():
        own = {step: (bad, n - bad) for measure_, step, bad, n in found if measure_ == name}
        for i, limit in enumerate(steps):
            for above in (True, False):
                picked = [x for step, x in own.items() if (step > i) == above]
                out[Condition(name, above, limit)] = (sum(x[0] for x in picked), sum(x[1] for x in picked))
    return out


def _grow(rows: DataFrame, limits: dict[str, list[float]]) -> Rule:
    """Add the condition with the best information gain until no good row is covered."""
    rule: Rule = ()
    bad, good = rows.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count("*") - F.coalesce(F.sum("bad"), F.lit(0))).first()
    while good and bad and len(rule) < CONDITIONS:
        before = math.log2(bad / (bad + good))
        counts = _counts(rows.where(_matches(rule)), limits)
        gains = {c: p * (math.log2(p / (p + n)) - before) for c, (p, n) in counts.items() if p >= LEAST_COVERED}
        best = max(gains, key=gains.get, default=None)
        if best is None or gains[best] <= 0:
            break
        rule, (bad, good) = (*rule, best), counts[best]
    return rule


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules for low-quality texts, in order.

    ``labelled`` has the columns of ``measure`` and ``bad``, 1 for low quality.
    """
    steps = [i / (STEPS + 1) for i in range(1, STEPS + 1)]
    quantiles = labelled.groupBy("bad").agg(*[F.percentile_approx(F.expr(v).cast("double"), steps).alias(k) for k, v in SHARES.items()]).collect()
    limits = {k: sorted({x for row in quantiles for x in row[k] or []}) for k in SHARES}
    fold = F.pmod(F.xxhash64("id"), F.lit(3))
    rules: list[Rule] = []
    left = labelled
    while quantiles and len(rules) < RULES:
        rule = _grow(left.where(fold > 0), limits)
        if not rule:
            break
        ends = range(1, len(rule) + 1)
        tests = [F.struct(F.sum(F.when(_matches(rule[:n]), F.col("bad"))), F.count(F.when(_matches(rule[:n]), 1))) for n in ends]
        seen = left.where(fold == 0).agg(*tests).first()
        worth = {n: (2 * (bad or 0) - all_) / all_ if all_ else -1.0 for n, (bad, all_) in zip(ends, seen)}
        n = max(worth, key=lambda k: (round(worth[k], 2), -k))
        if (worth[n] + 1) / 2 < PRECISION:
            break
        rules.append(rule[:n])
        left = left.where(~_matches(rule[:n]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """False where a rule rejects a text, else true."""
    out = F.when(F.lit(False), False)
    for rule in rules:
        out = out.when(_matches(rule), False)
    return out.otherwise(True)


def fails_limits() -> Column:
    """Texts too short to judge, or mostly repetition of themselves."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words"))


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the measures, ``base_failed`` and ``kept``.

    ``labels`` has the id and ``quality``: 1 good, 0 low.
    """
    measured = measure(docs, doc_id, text).checkpoint()
    known = labels.where("quality is not null").select(F.col(doc_id).alias("id"), (1 - F.col("quality")).cast("long").alias("bad"))
    rules = learn_rules(measured.where(~fails_limits()).join(known, "id").checkpoint())
    judged = measured.withColumn("base_failed", fails_limits()).withColumn("kept", ~F.col("base_failed") & verdict(rules))
    return judged.withColumnRenamed("id", doc_id)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether it is good enough to train on."""
    judged = judge_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
