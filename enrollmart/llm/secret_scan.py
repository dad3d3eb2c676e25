"""Credentials in texts, found by one automaton for all rules.

A single pass over a text's bytes tells which rules have a match anywhere.
Only for those, in the few texts that have one, the rule's own table gives
the exact stretches: leftmost, longest, and not overlapping within a kind.
A private key's stretch goes on from its first line over the whole key.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .automata import Automaton
from .spans import Span, digest, listed, redacted


@dataclass(frozen=True)
class Rule:
    """``hint`` matches inside every stretch that ``pattern`` and ``accepted`` let pass; ``rest`` continues the stretch."""

    kind: str
    pattern: str
    hint: str
    accepted: Callable[[bytes], bool]
    rest: re.Pattern[bytes] | None = None


def _long_value(found: bytes) -> bool:
    """The value of an assignment has 12 characters or more."""
    sign = min(i for i in (found.find(b":"), found.find(b"=")) if i >= 0)
    value = found[sign + 1 :].lstrip(b" ")
    return len(value) - (value[:1] in (b'"', b"'")) >= 12


_KEY = r"(?i:password|passwd|secret|token|api_?key)"
_VALUE = "[A-Za-z0-9+/_.=-]"
_ASSIGN = rf"""{_KEY}["']?\x20*[:=]\x20*["']?{_VALUE}"""

# What follows the first line of a private key. Its lines may be indented, quoted, commented or joined by escaped line
# ends, as in source code and JSON. Possessive repeats keep the search linear.
_BREAK = rb"(?:\\+[nr]|[\r\n])"
_MARK = rb"""(?:\\+[nrt]|[\s"'`,;<>()#*|&%\\]|(?://|\+)(?=\s)|-(?!----[BE]))"""
_FIELDS = rb"(?:" + _MARK + rb"*+[A-Za-z][A-Za-z-]*+:[^\r\n\\]{0,200}+)*+"
_BASE64 = rb"[A-Za-z0-9+/=]"
_KEY_REST = re.compile(
    _FIELDS
    + rb"(?:"
    # Up to the END line, whatever the length of the lines.
    + rb"(?:" + _MARK + rb"|" + _BASE64 + rb")*+-----END [A-Z ]*+-----"
    # Without one, over full lines, and over shorter ones that are base64 as a whole or cut off by the text's end.
    + rb"|(?:" + _MARK + rb"*+" + _BASE64 + rb"{40,}+"
    + rb"|[^\S\r\n]*+[\"']?" + _BREAK + _MARK + rb"*+(?:(?:" + _BASE64 + rb"{4})++(?=[^\S\r\n]*+(?:[\"']|" + _BREAK + rb"|\Z))|" + _BASE64 + rb"++\Z))++"
    + rb")"
)

BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule("assign", _ASSIGN + "+", _ASSIGN, _long_value),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]", lambda found: len(found) >= 18),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{16}", lambda found: len(found) >= 16),
    # Formats with a fixed prefix, which leave no doubt about what they are.
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]", lambda found: len(found) >= 40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9]", lambda found: len(found) >= 20),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r"\.eyJ[A-Za-z0-9_-]", lambda found: len(found) >= 40),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN ", lambda found: True, _KEY_REST),
)
KINDS = tuple(rule.kind for rule in RULES)


class Scanner:
    """The compiled rules. Each task makes its own, which takes well under a second."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        self.any = Automaton([rule.hint for rule in rules], anchored=False).linked()
        self.each = [Automaton([rule.pattern], anchored=True) for rule in rules]

    def hits(self, data: bytes) -> int:
        """Bit i is set when rule i has a match somewhere: one pass over the bytes."""
        row, found = self.any, 0
        for byte in data:
            row = row[byte]
            if row[256]:
                found |= row[256]
        return found

    def spans(self, text: str) -> list[Span]:
        data = text.encode()
        hits = self.hits(data)
        found = []
        for i, (rule, automaton) in enumerate(zip(self.rules, self.each)):
            if not hits >> i & 1:
                continue
            at, first, dead = 0, automaton.rows[0], automaton.dead
            while at < len(data):
                end = automaton.longest(data, at) if first[data[at]] != dead else -1
                if end > at and rule.accepted(data[at:end]):
                    rest = rule.rest and rule.rest.match(data, end)
                    end = rest.end() if rest else end
                    found.append((rule.kind, at, end))
                at = max(end, at + 1)
        if len(data) == len(text):
            return found
        places, point, last = {}, 0, 0
        for at in sorted({x for span in found for x in span[1:]}):
            point += len(data[last:at].decode())
            places[at], last = point, at
        return [(kind, places[a], places[b]) for kind, a, b in found]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, one count for each base kind, base_sha256, spans) for every row.

    ``spans`` lists all stretches and ``base_sha256`` is the digest of those of
    the base kinds. A null text is empty. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches):
        scanner = Scanner()
        for batch in batches:
            counts, digests, lists = {kind: [] for kind in BASE_KINDS}, [], []
            for text in batch.column(1).to_pylist():
                spans = scanner.spans(text or "")
                base = [span for span in spans if span[0] in BASE_KINDS]
                for kind, column in counts.items():
                    column.append(sum(span[0] == kind for span in base))
                digests.append(digest(base, KINDS))
                lists.append(listed(spans, KINDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in counts.values()), pa.array(digests, pa.string()), pa.array(lists, pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in counts), "base_sha256", "spans"],
            )

    kinds = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return rows.mapInArrow(run, f"doc_id {id_type}, {kinds}, base_sha256 string, spans string")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every credential in ``text_col`` replaced by its kind in brackets; all rows and columns stay."""

    def run(batches):
        scanner = Scanner()
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [text and redacted(text, scanner.spans(text)) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
