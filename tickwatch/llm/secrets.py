"""Find credentials in documents with regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query over trigrams that every
match must contain. Blocks of documents get an inverted index of those
trigrams; intersecting and merging posting lists leaves the few documents a
rule can match, and only these are searched. Rules without mandatory trigrams
search every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwatch.llm.text_arrays import lower_ascii, utf8, with_text_columns

SECRETS_DDL = "secrets array<struct<kind:string,start:bigint,end:bigint>>"
_MOST_STRINGS = 48


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    least: int = 0


#: Assigned passwords and keys, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.ASCII | re.IGNORECASE, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Credentials with a fixed prefix: private keys, signed web tokens and common services' keys.
PREFIX_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("git_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
)


def trigram_query(pattern: str, flags: int = 0) -> list[list[frozenset[bytes]]]:
    """What any match contains: for every entry, all trigrams of at least one of its sets.

    Trigrams are of lower-cased UTF-8 text. An empty list means that no trigram is mandatory.
    """
    query: list[list[frozenset[bytes]]] = []

    def flush(strings: set[str]) -> set[str]:
        grams = [frozenset(b[i:i + 3] for i in range(len(b) - 2)) for b in (s.lower().encode() for s in strings)]
        if all(grams):
            query.append([g for g in set(grams) if not any(other < g for other in grams)])
        return {""}

    def literal(nodes) -> set[str] | None:
        """The strings that the nodes match, if these are few."""
        found = {""}
        for op, arg in nodes:
            if op is ops.LITERAL:
                nxt = {chr(arg)}
            elif op is ops.IN and all(o is ops.LITERAL for o, _ in arg):
                nxt = {chr(a) for _, a in arg}
            elif op is ops.SUBPATTERN:
                nxt = literal(arg[3])
            elif op is ops.BRANCH:
                parts = [literal(x) for x in arg[1]]
                nxt = None if None in parts else set().union(*parts)
            elif op is ops.MAX_REPEAT and arg[:2] == (0, 1):
                inner = literal(arg[2])
                nxt = None if inner is None else inner | {""}
            else:
                nxt = None
            if nxt is None or len(found) * len(nxt) > _MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, nxt)}
        return found

    def walk(nodes) -> None:
        strings = {""}
        for node in nodes:
            more = literal([node])
            if more is not None and len(strings) * len(more) <= _MOST_STRINGS:
                strings = {a + b for a, b in product(strings, more)}
                continue
            strings = flush(strings)
            op, arg = node
            if more is not None:
                strings = more
            elif op is ops.SUBPATTERN:
                walk(arg[3])
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[0] > 0:
                walk(arg[2])
        flush(strings)

    walk(regex_parser.parse(pattern, flags))
    return query


class TrigramIndex:
    """Posting lists of chosen trigrams over a block of texts."""

    def __init__(self, trigrams: list[bytes]) -> None:
        self.number = {t: i + 1 for i, t in enumerate(trigrams)}
        self.table = np.zeros(1 << 24, np.uint16)
        for t, i in self.number.items():
            self.table[int.from_bytes(t, "big")] = i
        self.postings: list[np.ndarray] = []

    def build(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Index the lower-cased bytes of a block."""
        wide = data.astype(np.uint32)
        found = self.table[(wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]] if len(data) > 2 else np.zeros(0, np.uint16)
        at = np.flatnonzero(found)
        rows = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 3 <= offsets[rows + 1]
        at, rows = at[inside], rows[inside]
        self.postings = [np.unique(rows[found[at] == i]) for i in range(len(self.number) + 1)]

    def search(self, query: list[list[frozenset[bytes]]], n: int) -> np.ndarray:
        """Texts that satisfy the query, out of ``n``."""
        left = np.arange(n)
        for choices in query:
            some = [np.zeros(0, np.int64)]
            for grams in choices:
                both = left
                for p in sorted((self.postings[self.number[g]] for g in grams), key=len):
                    both = np.intersect1d(both, p, assume_unique=True)
                some.append(both)
            left = np.unique(np.concatenate(some))
        return left


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + PREFIX_RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (in characters, end exclusive) of each match.

    Matches of one rule do not overlap, those of different rules may. They are
    sorted by start, then in the order of ``rules``. Null and empty texts have
    none. A column named secrets is replaced.
    """
    def prepare() -> Callable[[pa.Array], list]:
        searches = [(r, re.compile(r.pattern, r.flags), trigram_query(r.pattern, r.flags)) for r in rules]
        index = TrigramIndex(sorted({g for *_, query in searches for choices in query for grams in choices for g in grams}))

        def scan(texts: pa.Array) -> list:
            data, offsets = utf8(texts)
            index.build(lower_ascii(data), offsets)
            strings = texts.to_pylist()
            found: list[list] = [[] for _ in strings]
            for order, (rule, pattern, query) in enumerate(searches):
                for i in index.search(query, len(strings)).tolist():
                    for m in pattern.finditer(strings[i] or ""):
                        if len(m[rule.group]) >= rule.least:
                            found[i].append((m.start(), order, m.end()))
            return [[[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(x)] for x in found]]

        return scan

    return with_text_columns(docs, text_col, SECRETS_DDL, prepare)
