"""Secrets in texts: known credential formats, and literals assigned to sensitive names.

Besides the fixed patterns, source and configuration syntax is read as pairs of
a name and a literal (``name = "x"``, ``name: x``, ``name => 'x'``,
``name: str = "x"``, ``$name = 'x'``), as are strings in triple quotes or in
several parts, block values of YAML and attributes such as
``key="name" value="x"``.  A name that stands for an earlier literal, also as
``$NAME`` or ``${NAME}``, passes it on, and each literal is scored by how
sensitive the names it ends up under are and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame

from starsieve.llm.spans import scan_texts

KINDS = ("assign", "access", "hex", "literal")
LEAST_SCORE = 0.5
LEAST_LENGTH = 8
PHRASE_SENSITIVITY, PHRASE_WORDS = 0.9, 4  # how sensitive a name must be, and how many words a pass phrase has

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = ("passw", "secret", "token", "key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# A declared type between name and "=": "name: str | None = ...", "name: String? = ...", "name string = ...".
_TYPE = r"""[\x20\t]*+:[\x20\t]*+(&?(?:'\w++[\x20])?[A-Za-z_][\w.]*+(?:\[[^\]\n=]*+\]|<[^>\n=]*+>)*+[?!]?(?:[\x20]?\|[\x20]?[A-Za-z_][\w.]*+)*+)|[\x20\t]++string"""
_PAIR = re.compile(
    r"""(?<![\w.$-])(?:\$(?:(?:env|script|global|local|private):)?)?([A-Za-z_][\w.-]*+)["'\]]{0,2}(?:(?:""" + _TYPE + r""")(?=[\x20\t]*+=[^=>]))?"""
    r"""[\x20\t]*+(?::=|=>|[:=])[\x20\t]*+(?:"([^"\n]*)"|'([^'\n]*)'|(\$\{\w++\}|[^\s"',;(){}\[\]<>]+))""")
_PART = r"""(?:"([^"\n]*)"|'([^'\n]*)')"""
# The next part of a string: behind a plus sign, a line break or nothing; a name with quotes is none.
_NEXT_PART = re.compile(r"""[\x20\t]*+(?:\+[\x20\t]*+)?(?:\\?\n[\x20\t]*+)?(?:\+[\x20\t]*+)?""" + _PART + r"""(?![\x20\t]*+[:=\]])""")
_TRIPLE = re.compile(r"""([A-Za-z_][\w.-]*+)[\x20\t]*+[:=][\x20\t]*+(?:\"{3}((?:[^"]|"(?!""))*+)\"{3}|'{3}((?:[^']|'(?!''))*+)'{3})""")
_BLOCK = re.compile(r"""([A-Za-z_][\w.-]*+)["']?[\x20\t]*+:[\x20\t]*+[|>][+-]?[0-9]?[\x20\t]*+\n(?=([\x20\t]++)\S)((?:\2[^\n]*+(?:\n|\Z))++)""")
_ATTRIBUTES = re.compile(
    r"""(?:key|name)["']?[\x20\t]*+[=:][\x20\t]*+["']([A-Za-z_][\w.:-]*+)["'],?\s*+["']?value["']?[\x20\t]*+[=:][\x20\t]*+""" + _PART, re.IGNORECASE)
_REFERENCE = re.compile(r"\$(?:\{(\w+)\}|(\w+))")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# How much each part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0, "token": 0.8, "apikey": 1.0, "credential": 0.9,
    "credentials": 0.9, "private": 0.5, "auth": 0.5, "key": 0.5, "signing": 0.4, "encryption": 0.4, "bearer": 0.8, "cookie": 0.4, "session": 0.3,
    "api": 0.3, "access": 0.3, "client": 0.1, "db": 0.1,
}


def sensitivity(name: str) -> float:
    """0 to 1: the chance that at least one part of the name marks a secret."""
    clear = 1.0
    for part in _NAME_PARTS.findall(name):
        clear *= 1 - SENSITIVE.get(part.lower(), 0.0)
    return 1 - clear


def randomness(value: str) -> float:
    """0 to 1: entropy per character, against 4 bits."""
    counts = Counter(value)
    return min(1.0, -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values()) / 4)


def _score(name: str, value: str) -> float:
    """How surely a literal under this name is a secret; one of several words only as a pass phrase."""
    sensitive = sensitivity(name)
    if any(c.isspace() for c in value):
        words = value.split()
        # Prompts and messages about passwords have full stops, colons or the word itself.
        if sensitive < PHRASE_SENSITIVITY or len(words) < PHRASE_WORDS or not all(w.isalnum() and w.lower() not in SENSITIVE for w in words):
            return 0.0
    return sensitive * randomness(value) if len(value) >= LEAST_LENGTH else 0.0


def assigned_secrets(text: str) -> list[tuple]:
    """Literals whose own name, or a name they are passed on to, is sensitive."""
    literals: dict[str, tuple[int, int]] = {}
    values: dict[tuple[int, int], str] = {}
    scores: dict[tuple[int, int], float] = {}

    def judge(name: str, where: tuple[int, int]) -> None:
        if (score := _score(name, values[where])) >= LEAST_SCORE:
            scores[where] = max(score, scores.get(where, 0.0))

    for m in _PAIR.finditer(text):
        group = m.lastindex
        value, where = m[group], m.span(group)
        passed = _REFERENCE.fullmatch(value) if group != 4 else None  # single quotes keep a $ as it is
        name = passed[passed.lastindex] if passed else value
        if (passed or group == 5) and name in literals:
            where = literals[name]
        elif group == 5 and (value.startswith("${") or not re.search(r"\d", value)):
            continue  # a bare word without digits is a name or prose
        elif group != 5 and value:
            end = m.end()
            while part := _NEXT_PART.match(text, end):
                value, end = value + part[part.lastindex], part.end()
                where = where[0], part.end(part.lastindex)
        values.setdefault(where, value)
        literals[m[1]] = where
        # In "note: password = ..." the word read as a type may be the telling one.
        for name in filter(None, (m[1], m[2])):
            judge(name, where)
    for pattern, mark in ((_TRIPLE, ('"""', "'''")), (_BLOCK, ("|", ">")), (_ATTRIBUTES, ("value", "Value", "VALUE"))):
        if any(x in text for x in mark):
            for m in pattern.finditer(text):
                value = m[m.lastindex].strip()
                start = m.start(m.lastindex) + m[m.lastindex].find(value)
                values[start, start + len(value)] = value
                judge(m[1], (start, start + len(value)))
    return [("literal", start, end, False, score) for (start, end), score in scores.items()]


def secrets_in(text: str) -> list[tuple]:
    """All spans of a text as (kind, start, end, base, score), by start and then kind."""
    spans = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        spans += [("assign", *m.span(), True, 1.0) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_LENGTH]
    spans += [("access", *m.span(), True, 1.0) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span(), True, 1.0) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += assigned_secrets(text)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id and spans of the kinds assign, access, hex (base) and literal.

    A null text is empty and has no spans.  Repeated documents each get a row.
    """
    return scan_texts(docs, lambda texts: [secrets_in(t) for t in texts], id_col, text_col)
