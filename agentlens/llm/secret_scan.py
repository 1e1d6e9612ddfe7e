"""Credentials in documents, found by automata that each search for several rules at once."""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.llm.automaton import Rule, Scanner

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

ASSIGNED = re.compile(rb"[^:=]*[:=] *[\"']?")


def _long_value(match: bytes) -> bool:
    return len(match) - ASSIGNED.match(match).end() >= 6


def _at_least(length: int):
    return lambda match: len(match) >= length


#: How the first and last line of a private key go on. A key without a last line ends where its signs do.
KEY_NAME = "[A-Z0-9 ]*PRIVATE KEY( BLOCK)?-----"
#: A value given to a name like `password`, an access key id, and a long hexadecimal number; then the
#: access tokens of some well-known services by how they begin, JSON web tokens, and private keys.
RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\ *[:=]\ *["']?[A-Za-z0-9+/_.=-]+""", True, _long_value),
    Rule("access", r"AKIA[A-Z0-9]+", valid=_at_least(20)),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("service", r"(gh[opsur]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]+", valid=_at_least(30)),
    Rule("service", r"(github_pat_|glpat-)[A-Za-z0-9_-]+", valid=_at_least(26)),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*"),
    Rule("private_key", f"-----BEGIN {KEY_NAME}([A-Za-z0-9+/=\r\n\\\\]*|(-?[A-Za-z0-9+/=:,.()@<> \t\r\n\\\\])*-----END {KEY_NAME})"),
]
#: Rules that share an automaton: each further one in it multiplies its states.
GROUPS = [range(4), range(4, len(RULES))]


def secret_spans():
    """A function of a string column that gives all matches of RULES: `kind`, `start` and `end` (code points, end exclusive).

    They are sorted by start, then in the order of the rules. Matches of one rule don't overlap; those of several may. A
    null text gives an empty list.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        scanners = _scanners()
        return pa.array([_spans(scanners, x.as_py() or "") for x in texts], SPANS_ARROW)

    return spans


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Put `[kind]` in the place of every secret in `text`. Other columns stay, and so does a null text."""
    return docs.withColumn("text", mask_spans()("text", secret_spans()("text")))


def mask_spans():
    """A function of a text and its spans that puts `[kind]` in their place; of overlapping ones the first is named."""

    def mask(text: str | None, spans: list[dict] | None) -> str | None:
        parts, done = [], 0
        for x in spans or []:
            if x["start"] >= done:
                parts += [text[done : x["start"]], f"[{x['kind']}]"]
            done = max(done, x["end"])
        return "".join([*parts, text[done:]]) if parts else text

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(list(map(mask, texts.to_pylist(), spans.to_pylist())), pa.string())

    return masked


@cache
def _scanners() -> list[Scanner]:
    return [Scanner([RULES[i] for i in group]) for group in GROUPS]


def _spans(scanners: list[Scanner], text: str) -> list[dict]:
    data, place = text.encode(), {}
    found = [(a, group[rule], b) for scanner, group in zip(scanners, GROUPS, strict=True) for a, b, rule in scanner.spans(data)]
    done = points = 0
    for at in sorted({x for a, _, b in found for x in (a, b)}):
        points += len(data[done:at].decode())
        done, place[at] = at, points
    return [{"kind": RULES[rule].kind, "start": place[a], "end": place[b]} for a, rule, b in sorted(found)]
