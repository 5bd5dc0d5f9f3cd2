"""Secrets in texts: known token shapes, and literals assigned to sensitive names.

Two searches run over every text. Fixed patterns find assignments to telling names,
access keys and long hexadecimal strings. An assignment lexer reads configuration and
source syntax as pairs of a name and a value: ``name = "literal"``, ``"name": 'literal'``,
``name: str = '''literal'''``, ``name := "one half" + "other half"`` and keys below a key, in braces
or by indentation. What a name says about its value also holds for the names in that value,
and for theirs in turn, so ``auth_token = blob`` finds the literal given to ``blob`` anywhere in the
text. Each value is scored by what these names say and by how random its literals look together.

Offsets count code points, ends are exclusive. Null and empty texts have no findings. Each
row has its own result, repeated rows too; an empty table gives none.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, id_text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

# a name with its assignment sign, perhaps with a type between, or a brace
ASSIGNED = re.compile(r"""(?<![\w.$-])([A-Za-z_$][\w.$-]*+)["'\]]{0,2}[\x20\t]*+"""
                      r"""(?::(?:[\x20\t]*[A-Za-z][\w.\[\]]*+[\x20\t]*)?=(?![=~>])|=>|=(?![=~>])|:(?![:/]))|[{}]""", re.A)
QUOTED = (r"""[rbfuRBFU]{0,2}(?:\"{3}(?P<a>(?s:.*?))\"{3}|'{3}(?P<b>(?s:.*?))'{3}|"(?P<c>(?:[^"\\\n]|\\.)*+)"|'(?P<d>(?:[^'\\\n]|\\.)*+)')""")
# the whole value when nothing but a comment, a sign of its own or the end of the line follows
NAMED = r"""(?P<name>[A-Za-z_$][\w.$]*+)(?=[\x20\t]*(?:[\n\r;,)}\]+#]|//|$))"""
FIRST = re.compile(rf"""[\x20\t]*+(?:\(\s*+)?(?:{QUOTED}|{NAMED}|(?P<bare>[^\s"'`,;(){{}}\[\]<>]+))""", re.A)
COMMENT = r"""(?:\#|//)[^\n]*+\n|/\*(?:[^*/]|\*(?!/)|/(?!\*))*+\*/"""
# joined by a sign, or one string straight after another that is no name itself
NEXT = re.compile(rf"""(?:\s|\\\n|{COMMENT})*+(?:(?P<sign>\+|\.{{1,2}}(?=\s))(?:\s|{COMMENT})*+(?:{QUOTED}|{NAMED})|{QUOTED.replace("?P<", "?P<x")}(?![\x20\t]*[:=]))""", re.A)
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 3, "apikey": 3, "credential": 3,
             "credentials": 3, "bearer": 3, "private": 2, "auth": 2, "access": 1, "key": 2, "pass": 2, "signature": 2,
             "pin": 1, "salt": 1, "cert": 1}
PLACEHOLDER = re.compile(r"(?i)^(?:true|false|null|none|nil|undefined|changeme|example.*|your.*|test|dummy|x+|\*+|\.+|\$\{?.*|%.*|https?:.*)$")
THRESHOLD = 5.0
WEAK = 0.1  # one word such as "access" needs a very random value beside it


class Finding(NamedTuple):
    start: int
    kind: int
    end: int
    value: int  # where the secret itself begins

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def name_score(name: str) -> float:
    """How strongly a name says that its value is secret."""
    score = min(4, sum(SENSITIVE.get(p.lower(), 0) for p in NAME_PARTS.findall(name)))
    return WEAK if score == 1 else score


def literal_score(value: str) -> float:
    """How much a literal looks like a generated or chosen secret rather than a word."""
    if len(value) < 6 or PLACEHOLDER.match(value) or " " in value:
        return 0.0
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(entropy, 4.0) / 2 + min(n, 24) / 12 + (kinds - 1) * 0.75


class Value(NamedTuple):
    """What a name is given: spans of literals, spans of what may be names, and how telling the keys above the name are."""

    name: str
    literals: list[tuple[int, int]]
    names: list[tuple[int, int]]
    above: float


def read_value(text: str, at: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]], int]:
    """Literals and possible names of the value at ``at``, and where it ends."""
    literals, names = [], []
    part = FIRST.match(text, at)
    while part:
        at = part.end()
        group = part.lastgroup
        if group != "sign":
            (names if group == "name" else literals).append(part.span(group))
        part = None if group == "bare" else NEXT.match(text, at)
    return literals, names, at


def assignments(text: str) -> Iterator[Value]:
    """All assignments of ``text`` in order."""
    braces: list[float] = []  # how telling the key of each open brace is, those around it included
    indents: list[tuple[int, float]] = []  # the same for keys with an indented block below them
    at = last = 0
    opened = (0, 0.0)  # end and telling of the last key without a value
    while m := ASSIGNED.search(text, at):
        if m[0] == "{":
            outer = braces[-1] if braces else 0
            braces.append(max(outer, opened[1] if not text[opened[0]:m.start()].strip() else 0))
        elif m[0] == "}":
            if braces:
                braces.pop()
        else:
            line = text.rfind("\n", last, m.start())
            if line >= 0 or last == 0:
                column = m.start() - line - 1
                while indents and indents[-1][0] >= column:
                    indents.pop()
            above = max(braces[-1] if braces else 0, indents[-1][1] if indents else 0)
            literals, names, end = read_value(text, m.end())
            if literals or names:
                # a key above counts a little less, and only for names that say nothing themselves
                yield Value(m[1], literals, names, 0 if name_score(m[1]) else max(above - 1, 0))
                at = last = end
                continue
            opened = m.end(), max(above, name_score(m[1]))
            if (line >= 0 or last == 0) and text[m.end():m.end() + 1] in ("\n", "\r"):
                indents.append((column, opened[1]))
        at = last = m.end()


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, by assignment or through other names."""
    values = list(assignments(text))
    defined = {v.name for v in values}
    telling: dict[str, float] = {}
    given: dict[str, set[str]] = {}
    constants: dict[str, list[tuple[int, int]]] = {}
    waiting = []

    def tell(name: str, score: float) -> None:
        if telling.get(name, 0) < score:
            telling[name] = score
            waiting.append(name)

    read = []
    for v in values:
        # what no assignment defines is a literal without quotes
        names = [text[a:b] for a, b in v.names if text[a:b] in defined]
        literals = v.literals + [(a, b) for a, b in v.names if text[a:b] not in defined]
        read.append((v.name, literals, names, v.above))
        given.setdefault(v.name, set()).update(names)
        if literals:
            constants[v.name] = literals
        tell(v.name, name_score(v.name))
        for other in names:
            tell(other, v.above)
    while waiting:
        name = waiting.pop()
        for other in given.get(name, ()):
            tell(other, telling[name])
    found = set()
    for name, literals, names, above in read:
        named = max(telling.get(name, 0), above)
        if named > 0 and (literals or len(names) > 1):
            # constants in a sum belong to the secret; a constant alone is judged where it is defined
            parts = sorted({*literals, *(span for n in set(names) for span in constants.get(n, ()))})
            if named + literal_score("".join(text[a:b] for a, b in parts)) >= THRESHOLD:
                found.update(span for span in parts if span[0] < span[1])
    return sorted(found)


def find_secrets(text: str) -> list[Finding]:
    """All findings of ``text`` by start, then kind."""
    found = [Finding(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Finding(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [Finding(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = sorted(found)
        starts, reach = [f.start for f in known], list(accumulate((f.end for f in known), max, initial=0))
        found += [Finding(a, 3, b, a) for a, b in assigned_literals(text) if reach[bisect_right(starts, a)] < b]
    return sorted(found)


def redact(text: str, findings: list[Finding], mark: str = "[secret]") -> str:
    """``text`` with each secret value replaced by ``mark``; names stay."""
    out, at = [], 0
    for start, end in sorted((f.value, f.end) for f in findings):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_assign, n_access, n_hex, n_literal,
    base_sha256 (of the pattern findings), spans (all findings) and redacted_text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for text in batch.column(1).to_pylist():
                found = find_secrets(text)
                counts = Counter(f.kind for f in found)
                base = ",".join(str(f) for f in found if f.kind < 3)
                row = [counts[0], counts[1], counts[2], counts[3], hashlib.sha256(base.encode()).hexdigest(),
                       ",".join(map(str, found)), redact(text, found) if found else text]
                for column, value in zip(columns, row):
                    column.append(value)
            types = [pa.int64()] * 4 + [pa.string()] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    schema = ("doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, n_literal bigint, base_sha256 string, "
              "spans string, redacted_text string")
    names = [c.split()[0] for c in schema.split(", ")]
    return id_text(docs, id_col, text_col).mapInArrow(run, schema)


def redact_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, n_chars and more) with secrets in its texts replaced; all rows stay."""
    change = F.udf(lambda t: redact(t, find_secrets(t)) if t else t, "string", useArrow=True)
    text = change("text")
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the whole ``documents`` table; see ``scan``."""
    return scan(documents(spark, folder)).drop("redacted_text")
