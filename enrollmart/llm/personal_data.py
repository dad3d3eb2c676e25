"""Personal data in texts: fixed rules, and a learned judge for everything that only looks like it.

Fixed rules find well-formed e-mail and IP addresses, payment cards and
international phone numbers.  Generators with high recall then propose
further stretches, which may overlap: spelled-out addresses, national phone
numbers, cards with unusual separators.  Boosted trees judge each proposal by
its format and the words around it, and each kind has a threshold that was
calibrated for precision on examples kept out of the fit.

There are no hand-labelled spans to learn from.  The examples are what the
fixed rules find in a sample of the corpus, rewritten in looser formats, and
the same stretches with their format broken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import BoostedTrees, boost
from .sampling import about
from .spans import Span, digest, listed

KINDS = ("email", "ip", "card", "phone")
#: Documents and examples used for fitting, at most about this many.
FIT_DOCS = 20_000
FIT_EXAMPLES = 20_000
PRECISION = 0.98

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried once, from its start, so long ones take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]")

_SPELLED_AT = re.compile(r"\x20?[(\[{]\x20?at\x20?[)\]}]\x20?[A-Za-z0-9-]+(?:(?:\.|\x20?[(\[{]\x20?dot\x20?[)\]}]\x20?)[A-Za-z0-9-]+)+", re.I)
_LOOSE = {
    "phone": re.compile(r"\(?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20./-]?[0-9]{3,4}(?![0-9])"),
    "card": re.compile(r"[0-9]{4}(?:[._/\x20-]{1,2}[0-9]{3,6}){2,4}(?![0-9])"),
    "ip": re.compile(r"[0-9]{1,3}(?:\[\.\][0-9]{1,3}|\x20?\.\x20?[0-9]{1,3}){3}(?![0-9])"),
}
_HINTS = [re.compile(p, re.I) for p in ("mail|contact|write", r"\b(?:ip|host|server|address)", "card|visa|credit|pay", "phone|tel|call|fax|mobile")]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    values = [int(d) for d in digits[::-1]]
    return sum(values[::2]) % 10 == -sum(d // 5 + 2 * d % 10 for d in values[1::2]) % 10


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _around(text: str, sign: re.Pattern, kind: str) -> Iterator[Span]:
    """Addresses found by their sign and domain, and then extended to the left over the local part."""
    at = before = 0
    while found := sign.search(text, at):
        start = found.start()
        while start > before and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < found.start():
            yield kind, start, found.end()
            at = before = found.end()
        else:
            at = found.start() + 1


def base_spans(text: str) -> list[Span]:
    """Well-formed personal data: leftmost and not overlapping within a kind."""
    spans = list(_around(text, _AT, "email")) if "@" in text else []
    if _DIGITS.search(text):
        for found in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
                spans.append(("ip", *found.span()))
        for found in _CARD.finditer(text):
            digits = _digits(found[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *found.span()))
        for found in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(_digits(found[0])) <= 15:
                spans.append(("phone", *found.span()))
    return spans


def proposals(text: str) -> list[Span]:
    """Stretches that might be personal data; they may overlap each other and those of the fixed rules."""
    spans = list(_around(text, _SPELLED_AT, "email")) if "at" in text or "AT" in text else []
    if _DIGITS.search(text):
        spans += [(kind, *found.span()) for kind, pattern in _LOOSE.items() for found in pattern.finditer(text)]
    return spans


def traits(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a stretch, as the trees see it."""
    body, digits = text[start:end], _digits(text[start:end])
    parts = re.findall("[0-9]+", body)
    signs = re.findall(r"[^0-9A-Za-z]+", body)
    before, after = text[max(0, start - 1) : start], text[end : end + 1]
    context = text[max(0, start - 40) : start]
    return [
        KINDS.index(kind), len(body), len(digits), len(parts), max(map(len, parts), default=0), min(map(len, parts), default=0),
        max((int(p) for p in parts if len(p) < 5), default=0), len(signs), len(set(signs)),
        bool(digits) and luhn(digits), "(" in body, before.isalnum(), after.isalnum(), before in "#$/.-_=:" and before != "",
        *(bool(hint.search(context)) for hint in _HINTS),
    ]


def _impossible(kind: str, body: str) -> bool:
    """Whether a proposal cannot be what its kind says, whatever stands around it."""
    digits = _digits(body)
    if kind == "ip":
        return any(int(part) > 255 for part in re.findall("[0-9]+", body))
    if kind == "card":
        return not (14 <= len(digits) <= 19 and luhn(digits))
    return kind == "email" and body.rstrip()[-1:].isdigit()


def _rewritten(kind: str, body: str) -> Iterator[tuple[str, int]]:
    """Looser spellings of a true stretch (1), and the same with what makes it valid broken (0)."""
    digits = _digits(body)
    if kind == "email":
        yield body.replace("@", " (at) "), 1
        yield body.replace("@", "[at]").replace(".", "[dot]"), 1
        yield re.sub("@.*", " (at) 10.30", body), 0
    elif kind == "ip":
        yield body.replace(".", "[.]"), 1
        yield re.sub(r"^[0-9]+", "999", body).replace(".", " . "), 0
        yield "1 . 2 . 3 . 4", 0
    elif kind == "card":
        for sign in (".", "/", "_"):
            yield sign.join(digits[i : i + 4] for i in range(0, len(digits), 4)), 1
            wrong = digits[:-1] + str((int(digits[-1]) + 3) % 10)
            yield sign.join(wrong[i : i + 4] for i in range(0, len(wrong), 4)), 0
    else:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        yield f"({a}) {b}-{c}", 1
        yield f"{a}-{b}-{c}", 1
        yield f"{c}-{a}-{b}", 0
        yield f"{a}.{b}{c}", 0
        yield f"{c} {b} {c}", 0


def _examples(batches):
    for batch in batches:
        rows, truth = [], []
        for text in batch.column(0).to_pylist():
            text = text or ""
            base = base_spans(text)
            for kind, start, end in base:
                for body, label in _rewritten(kind, text[start:end]):
                    rows.append(traits(text[:start] + body + text[end:], kind, start, start + len(body)))
                    truth.append(label)
            for kind, start, end in proposals(text):
                # Real data that the fixed rules miss is what the trees shall find, so only failed formats count as wrong.
                if _impossible(kind, text[start:end]) and not any(a < end and start < b for _, a, b in base):
                    rows.append(traits(text, kind, start, end))
                    truth.append(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(map(float, r)) for r in rows], pa.list_(pa.float64())), pa.array(truth, pa.int64())], ["traits", "truth"]
        )


@dataclass(frozen=True)
class Judge:
    """Trees and, for each kind, the probability from which a proposal counts."""

    trees: BoostedTrees | None
    thresholds: dict[str, float]

    def accepted(self, text: str, base: list[Span]) -> list[Span]:
        """Proposals that pass and touch neither a fixed rule's stretch nor a likelier proposal."""
        maybe = [s for s in proposals(text) if not any(a < s[2] and s[1] < b for _, a, b in base)] if self.trees else []
        if not maybe:
            return []
        likely = self.trees.predict(np.array([traits(text, *span) for span in maybe], float))
        taken: list[Span] = []
        for i in np.argsort(-likely, kind="stable"):
            span = maybe[i]
            if likely[i] >= self.thresholds[span[0]] and not any(a < span[2] and span[1] < b for _, a, b in taken):
                taken.append(span)
        return taken


def fit_judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Judge:
    """A judge from about ``FIT_DOCS`` documents at most; without examples of both sorts it accepts nothing."""
    sample = about(docs, FIT_DOCS, id_col).select(text_col)
    examples = sample.mapInArrow(_examples, "traits array<double>, truth long")
    # A hash decides which examples are taken, so the model does not depend on how files are split.
    found = examples.orderBy(F.xxhash64("traits", "truth"), "truth").limit(FIT_EXAMPLES).toPandas()
    if found["truth"].nunique() < 2:
        return Judge(None, {})
    x, y = np.array(found["traits"].tolist(), float), found["truth"].to_numpy()
    fitted = np.random.default_rng(0).random(len(y)) < 2 / 3
    if len(set(y[fitted])) < 2:
        return Judge(None, {})
    trees = boost(x[fitted], y[fitted])
    likely, truth, kind = trees.predict(x[~fitted]), y[~fitted], x[~fitted, 0]
    thresholds = {}
    for number, name in enumerate(KINDS):
        order = np.argsort(-likely[kind == number])
        scores, right = likely[kind == number][order], truth[kind == number][order]
        good = np.flatnonzero(np.cumsum(right) >= PRECISION * np.arange(1, len(right) + 1))
        thresholds[name] = max(0.5, float(scores[good[-1]])) if len(good) else 2.0
    return Judge(trees, thresholds)


def find(docs: DataFrame, judge: Judge, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, one count for each kind, base_sha256, spans) for every row.

    Counts and digest cover what the fixed rules find; ``spans`` also lists
    the accepted proposals. A null text is empty. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            counts, digests, lists = {kind: [] for kind in KINDS}, [], []
            for text in batch.column(1).to_pylist():
                base = base_spans(text or "")
                for kind, column in counts.items():
                    column.append(sum(span[0] == kind for span in base))
                digests.append(digest(base, KINDS))
                lists.append(listed(base + judge.accepted(text or "", base), KINDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in counts.values()), pa.array(digests, pa.string()), pa.array(lists, pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
            )

    kinds = ", ".join(f"n_{kind} long" for kind in KINDS)
    return rows.mapInArrow(run, f"doc_id {id_type}, {kinds}, base_sha256 string, spans string")
