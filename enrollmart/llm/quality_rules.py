"""Text statistics as Spark expressions, and decision lists learned over them.

Everything that touches a document is a built-in expression.  Fitting takes
a bounded sample of labelled statistics and returns rules that a reader can
check, such as ``symbols_per_word > 0.31 AND n_words > 20``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import about

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Labelled documents used for fitting, at most about this many.
FIT_ROWS = 8000

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs at least twice."""
    def positions(ordered: Column) -> Column:
        """Places of the windows whose hash a neighbour shares."""
        same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))
        found = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def covered(hashes: Column) -> Column:
        entries = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return let(
            let(F.sort_array(entries), positions),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))),
    )
    none = F.lit(0).cast("long")
    # Most texts repeat no window, which is cheap to tell.
    found = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h)))
    return F.when(F.size(words) > WINDOW_WORDS, found).otherwise(none)


def text_statistics(text: Column) -> Column:
    """A struct of ``STATISTICS`` (long) and ``n_capitals`` for a text; null counts as empty.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line.
    """
    text = F.coalesce(text, F.lit(""))

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            ).alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        )

    return let(F.filter(F.split(text, SPACE), lambda word: word != ""), of)


def features(stats: Column) -> dict[str, Column]:
    """What rules may test, from the struct of ``text_statistics``."""
    words = F.greatest(stats["n_words"], F.lit(1))
    return {
        "n_words": stats["n_words"].cast("double"),
        "chars_per_word": stats["word_chars"] / words,
        "symbols_per_word": stats["n_symbols"] / words,
        "capitals_per_char": stats["n_capitals"] / F.greatest(stats["word_chars"], F.lit(1)),
        "repeat_share": stats["n_repeat_words"] / words,
        "n_dup_lines": stats["n_dup_lines"].cast("double"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(next(iter(rows.values()))), bool), *(c.holds(rows) for c in rule)])


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition with the largest information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while (inside & ~bad).any() and len(rule) < most:
        p0, n0 = np.count_nonzero(inside & bad), np.count_nonzero(inside)
        best, gain = None, 1e-9
        for name, values in rows.items():
            for threshold in np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, 21), method="lower")):
                for above in (True, False):
                    for cut in (threshold, np.nextafter(threshold, -np.inf)):
                        condition = Condition(name, above, float(cut))
                        now = inside & condition.holds(rows)
                        p, n = np.count_nonzero(now & bad), np.count_nonzero(now)
                        found = p * (np.log2(p / n) - np.log2(p0 / n0)) if p else 0
                        if found > gain:
                            best, gain = condition, found
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def learn_rules(
    rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, most_rules: int = 12, most_conditions: int = 4
) -> list[Rule]:
    """An ordered list of conjunctions that cover bad rows, by sequential covering.

    Each rule is grown on two thirds of the rows that no earlier rule covers
    and pruned on the last third. Learning ends when a rule would reach less
    than ``precision`` there. Without rows of both kinds the list is empty.
    """
    rules: list[Rule] = []
    part = np.random.default_rng(0).random(len(bad)) < 2 / 3
    open_ = np.ones(len(bad), bool)
    while len(rules) < most_rules:
        grow, prune = open_ & part, open_ & ~part
        if not (bad[grow].any() and bad[prune].any() and (~bad[grow]).any()):
            break
        rule = _grow({k: v[grow] for k, v in rows.items()}, bad[grow], most_conditions)
        held = {k: v[prune] for k, v in rows.items()}

        def worth(candidate: Rule) -> tuple[float, int]:
            inside = _covers(candidate, held)
            p, n = np.count_nonzero(inside & bad[prune]), np.count_nonzero(inside)
            return ((2 * p - n) / n if n else -1.0, p)

        best = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        if not best or worth(best)[0] < 2 * precision - 1:
            break
        rules.append(best)
        open_ &= ~_covers(best, rows)
    return rules


def rules_column(rules: list[Rule], stats: Column) -> Column:
    """The number of the first rule that holds, from 1, or null: one ordered conditional expression."""
    values = features(stats)
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column(values)
        found = F.when(test, number).otherwise(found)
    return found


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[Rule]:
    """Rules for documents with ``labels.quality`` 0, from about ``FIT_ROWS`` labelled documents at most."""
    chosen = about(labels.where("quality is not null").select(id_col, "quality"), FIT_ROWS, id_col)
    named = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
    measured = named.select("quality", text_statistics(F.col("text")).alias("s"))
    values = features(F.col("s"))
    found = measured.select("quality", *(v.alias(k) for k, v in values.items())).collect()
    table = {k: np.array([row[k] for row in found], float) for k in values}
    return learn_rules(table, np.array([row["quality"] == 0 for row in found], bool))


def base_failed(stats: Column) -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """``docs`` with columns ``statistics``, ``base_failed``, ``rule`` (the first learned rule that holds) and ``kept``.

    Existing columns with these names are replaced. Null and empty texts have
    no words, so they fail the base test.
    """
    stats = F.col("statistics")
    return (
        docs.withColumn("statistics", text_statistics(F.col(text_col)))
        .withColumn("base_failed", base_failed(stats))
        .withColumn("rule", rules_column(rules, stats))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )
