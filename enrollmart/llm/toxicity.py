"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: accents go, digits and signs used in place of letters
become those letters, and everything that is no letter separates words.  Words
of any script stay; only in words that mix Latin with other letters do the
look-alikes among these become Latin.  Lexicon entries are word beginnings,
matched by one Aho-Corasick automaton; words and pairs of words in which an
entry proved harmless are exceptions.  The sum of the matched weights and the
same sum for each thousand words give the score through a logistic function.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import about
from .workspace import Workspace

#: Labelled documents used for fitting, at most about this many.
FIT_ROWS = 12_000
#: Harmless documents that must hold a word or pair of words before it can be an exception.
LEAST_HARMLESS = 3
SHORTEST, LONGEST = 4, 14

# Letters of other scripts that look like Latin ones, and signs that stand in for letters.
_ALIKE = str.maketrans("авеиклмнорстухіјѕԁԛԝαβεικνορτυχγ", "abeuklmhopctyxijsdqwabeikvoptuxy")
_SIGNS = dict(zip("013457@$!|", "oieasta" + "s" + "il"))
_LATIN = re.compile("[a-z]")


def _is_ideograph(letter: str) -> bool:
    return "\u3400" <= letter <= "\u9fff" or letter >= "\U00020000"


class _Folding(dict):
    """A table for ``str.translate`` that works out each character when it first occurs.

    ``signs`` says what becomes of digits and signs that stand in for letters.
    """

    def __init__(self, signs: dict[str, str]) -> None:
        super().__init__()
        self.signs = signs

    def _letter(self, c: str) -> str:
        if c in self.signs:
            return self.signs[c]
        if _is_ideograph(c):
            return f" {c} "  # a word of its own, as there are no spaces between words
        return c if c.isalpha() or unicodedata.category(c).startswith("M") else " "

    def __missing__(self, code: int) -> str:
        base = unicodedata.normalize("NFKD", chr(code)).lower().replace("ß", "ss")
        self[code] = "".join(self._letter(c) for c in base if not unicodedata.combining(c))
        return self[code]


_FOLDING = _Folding(_SIGNS)
_SIGNS_KEPT = _Folding({sign: sign for sign in _SIGNS})


def folded(text: str) -> str:
    """Lower-case words with one space before each and one at the end."""
    plain = text.translate(_FOLDING)
    if not plain.isascii():
        # Signs wait until it is known which words hold Latin letters.
        words = text.translate(_SIGNS_KEPT).split()
        plain = " ".join(w.translate(_ALIKE) if not w.isascii() and _LATIN.search(w) else w for w in words).translate(_FOLDING)
    return f" {' '.join(plain.split())} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of entries such as `` scum`` (a beginning) or `` low `` (a word), harmless exceptions, and the curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float]

    def automaton(self):
        import ahocorasick

        made = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            made.add_word(entry, (len(entry), weight))
        for entry in self.exceptions:
            made.add_word(entry, (len(entry), 0.0))
        if len(made):
            made.make_automaton()
        return made


def measure(automaton, text: str) -> tuple[float, float]:
    """The weights of the entries in a text, summed, and the same for each thousand words."""
    text = folded(text)
    found: list[tuple[int, float]] = []
    excused = -1
    for end, (length, weight) in automaton.iter(text) if len(automaton) else ():
        start = end - length + 1
        if not weight:  # an exception takes back what was found inside it
            excused = end
            while found and found[-1][0] >= start:
                found.pop()
        elif end > excused:
            if found and found[-1][0] == start:  # of entries that begin together the heaviest counts
                weight = max(weight, found.pop()[1])
            found.append((start, weight))
    total = sum(weight for _, weight in found)
    return total, 1000 * total / max(1, text.count(" ") - 1)


def score(measures: np.ndarray, curve: tuple[float, float, float]) -> np.ndarray:
    """Probabilities for rows (sum, sum for each thousand words)."""
    z = curve[0] + np.log1p(np.maximum(measures, 0)) @ np.array(curve[1:])
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _beginnings(text: str) -> set[str]:
    """Each word of a folded text and each beginning of a word."""
    entries = set()
    for word in set(text.split()):
        entries.add(f" {word} ")
        entries.update(f" {word[:k]}" for k in range(SHORTEST, min(len(word), LONGEST) + 1))
    return entries


def _surroundings(automaton, text: str) -> set[str]:
    """Each word of a folded text that an entry matches, alone and with either neighbour."""
    phrases = set()
    for end, (length, _) in automaton.iter(text):
        start = end - length + 1
        stop = text.index(" ", start + 1)
        before, after = text.rfind(" ", 0, start), text.find(" ", stop + 1)
        phrases.add(text[start : stop + 1])
        if before >= 0:
            phrases.add(text[before : stop + 1])
        if after >= 0:
            phrases.add(text[start : after + 1])
    return phrases


def document_counts(rows: DataFrame, entries_of: Callable[[], Callable[[str], Iterable[str]]]) -> DataFrame:
    """(entry, bad, good): how many toxic and other documents of ``rows`` (text, toxic) hold each entry.

    ``entries_of`` is called once in each task and returns the function that finds a folded text's distinct entries.
    """

    def run(batches):
        find = entries_of()
        toxic, other = Counter(), Counter()

        def counted():
            names = list(toxic.keys() | other.keys())
            counts = [pa.array([held[n] for n in names], pa.int64()) for held in (toxic, other)]
            toxic.clear()
            other.clear()
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *counts], ["entry", "bad", "good"])

        for batch in batches:
            for text, is_toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if is_toxic else other).update(find(folded(text or "")))
                if len(other) > 2_000_000:
                    yield counted()
        yield counted()

    return rows.mapInArrow(run, "entry string, bad long, good long").groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))


def chance_limit(tested: int) -> float:
    """The likelihood ratio that chance gives to none of ``tested`` entries."""
    return 2 * math.log(max(tested, 2)) + 6


def likelihood_ratio(b: int, g: int, bad: int, good: int) -> float:
    """How far b of ``bad`` toxic and g of ``good`` other documents are from equal shares."""
    parts = ((b, bad), (g, good), (bad - b, bad), (good - g, good))
    sums = (b + g, b + g, bad + good - b - g, bad + good - b - g)
    return 2 * sum(x * math.log(x * (bad + good) / (n * s)) for (x, n), s in zip(parts, sums) if x)


def choose_entries(found: list[tuple[str, int, int]], bad: int, good: int, tested: int) -> dict[str, float]:
    """Entries that tell toxic documents apart beyond chance, with their weights.

    ``found`` holds (entry, toxic documents, other documents). An entry needs
    a likelihood ratio that chance would not give to any of the ``tested``
    ones. The strongest comes first, and those that extend or shorten a chosen
    one add nothing.
    """

    def weight(b: int, g: int) -> float:
        return math.log((b + 0.5) / (bad + 1)) - math.log((g + 0.5) / (good + 1))

    limit = chance_limit(tested)
    strong = [(likelihood_ratio(b, g, bad, good), len(e), e, weight(b, g)) for e, b, g in found if weight(b, g) > 1.5]
    chosen: dict[str, float] = {}
    for value, _, entry, w in sorted(strong, reverse=True):
        if value < limit:
            break
        if not any(entry.startswith(c) or c.startswith(entry.rstrip()) for c in chosen):
            chosen[entry] = w
    return chosen


def fit_curve(measures: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the labels on the logarithms of both measures, slightly pulled to zero."""
    x = np.c_[np.ones(len(toxic)), np.log1p(np.maximum(measures, 0))]
    w, pull = np.zeros(3), np.diag([1e-3, 1e-1, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (toxic - p) - pull @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def fit_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Lexicon:
    """A lexicon from ``labels.toxic``, using about ``FIT_ROWS`` labelled documents at most.

    Without labels of both kinds it has no entries and scores every text alike.
    """
    chosen = about(labels.where("toxic is not null").select(id_col, "toxic"), FIT_ROWS, id_col)
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("text", "toxic")
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return Lexicon({}, (), (3.0 if bad else -3.0, 0.0, 0.0))
    work = Workspace(docs.sparkSession, "lexicon")
    entries = work.write(document_counts(rows, lambda: _beginnings))
    tested = entries.count()
    # Entries in fewer toxic documents than this cannot pass the test, even if no other document holds them.
    least = next((b for b in range(1, bad + 1) if likelihood_ratio(b, 0, bad, good) >= chance_limit(tested)), bad + 1)
    able = entries.where((F.col("bad") >= least) & (F.col("bad") * good > 4 * F.col("good") * bad))
    weights = choose_entries([tuple(r) for r in able.collect()], bad, good, tested)
    work.drop(entries)
    exceptions: tuple[str, ...] = ()
    if weights:
        plain = Lexicon(weights, (), (0.0, 0.0, 0.0))
        phrases = document_counts(rows, lambda: partial(_surroundings, plain.automaton()))
        harmless = (F.col("good") >= LEAST_HARMLESS) & ((F.col("bad") + 0.5) * good < (F.col("good") + 0.5) * bad)
        exceptions = tuple(sorted(r["entry"] for r in phrases.where(harmless).collect()))
    draft = Lexicon(weights, exceptions, (0.0, 0.0, 0.0))
    kinds = "total double, dense double, toxic int"
    measured = rows.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(_measures(draft), kinds).collect()
    table = np.array([tuple(r) for r in measured], float).reshape(-1, 3)
    return Lexicon(weights, exceptions, fit_curve(table[:, :2], table[:, 2]))


def _measures(lexicon: Lexicon):
    def run(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            found = [measure(automaton, text or "") for text in batch.column(0).to_pylist()]
            total, dense = np.array(found, float).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(total), pa.array(dense), batch.column(1)], ["total", "dense", "toxic"])

    return run


def score_texts(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row; null and empty texts score like a text without any entry."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            found = [measure(automaton, text or "") for text in batch.column(1).to_pylist()]
            values = score(np.array(found, float).reshape(-1, 2), lexicon.curve)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {id_type}, score double")
