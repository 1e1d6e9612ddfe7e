"""Find benchmark passages in training documents, and take them out."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.llm.rows import free_name

#: Benchmark windows that are broadcast at a time, at about 200 bytes each; a larger benchmark is looked for in blocks.
BLOCK_WINDOWS = 500_000

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: By byte: lower case for A-Z, a space for what is in no word.
FOLD = bytes(b if WORD.match(bytes([b])) else 32 for b in range(256)).lower()
FOUND = "struct<n_words: bigint, spans: array<struct<first: bigint, end: bigint>>, items: array<string>>"
FOUND_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, into: str, window: int = 10) -> DataFrame:
    r"""Add the struct column `into` that says where a document repeats a benchmark item.

    Words are `[^\x00-\x2F\x3A-\x60\x7B-\x7F]+` after A-Z are put in lower case. An item (`item_id`, `text`) is cut into
    all windows of `window` consecutive words; a shorter item is one window. Fields: `n_words`; `spans`, the ranges of
    words (end exclusive, apart and in order) that lie in any occurrence of a window; `items`, the sorted ids, as
    strings, of the items with such a window. A null text has no words, an item without words never occurs, and one
    without id goes by the empty string. All rows and columns of `docs` stay, and nothing is shuffled.
    """
    found, scanned = docs.withColumn(into, F.lit(None).cast(FOUND)), False
    for block in _blocks(benchmark, window):
        found = found.checkpoint() if scanned else found  # so that no task holds two blocks
        scan = _scanner(docs.sparkSession.sparkContext.broadcast(block), window)
        found, scanned = found.withColumn(into, scan(F.col("text").cast("binary"), F.col(into))), True
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Keep the documents in which no benchmark window occurs, with all columns of `docs`."""
    into = free_name(docs, "found")
    return find_benchmark(docs, benchmark, into, window).where(F.size(F.col(into)["spans"]) == 0).drop(into)


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Keep all documents, but take the words of benchmark windows, with what stands between them, out of `text`."""
    into = free_name(docs, "found")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array(list(map(_without, texts.to_pylist(), found.to_pylist())), pa.string())

    found = find_benchmark(docs, benchmark, into, window)
    text = F.when(F.size(F.col(into)["spans"]) == 0, F.col("text")).otherwise(cut("text", F.col(into)["spans"]))
    return found.withColumn("text", text).drop(into)


def _blocks(benchmark: DataFrame, window: int) -> Iterator[tuple[dict, dict]]:
    """The benchmark's windows with the ids of their items, and by first word the lengths of windows below `window`."""
    grams: dict[bytes, set[str]] = defaultdict(set)
    short: dict[bytes, set[int]] = defaultdict(set)
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = bytes(row[1] or b"").translate(FOLD).split()
        for i in range(max(min(len(words), 1), len(words) - window + 1)):
            grams[b" ".join(words[i : i + window])].add(row[0] or "")
        if 0 < len(words) < window:
            short[words[0]].add(len(words))
        if len(grams) >= BLOCK_WINDOWS:
            yield dict(grams), dict(short)
            grams.clear(), short.clear()
    yield dict(grams), dict(short)


def _scanner(block: Broadcast, window: int):
    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, known: pa.Array) -> pa.Array:
        grams, short = block.value
        return pa.array([_scan(x.as_py(), k, grams, short, window) for x, k in zip(texts, known.to_pylist(), strict=True)], FOUND_ARROW)

    return scan


def _scan(text: bytes | None, known: dict | None, grams: dict, short: dict, window: int) -> dict:
    words = (text or b"").translate(FOLD).split()
    line, ends = b" ".join(words), [x - 1 for x in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(x + 1 for x in ends)]
    hits = [(i, i + window) for i, (a, b) in enumerate(zip(starts, ends[window - 1 :], strict=False)) if line[a:b] in grams]
    if short:
        first = [i for i, w in enumerate(words) if w in short]
        hits += [(i, i + n) for i in first for n in short[words[i]] if i + n <= len(words) and line[starts[i] : ends[i + n - 1]] in grams]
    items = set().union(*(grams[line[starts[a] : ends[b - 1]]] for a, b in hits))
    if known:
        items.update(known["items"])
        hits += [(x["first"], x["end"]) for x in known["spans"]]
    spans: list[dict] = []
    for a, b in sorted(hits):
        if spans and a <= spans[-1]["end"]:
            spans[-1]["end"] = max(b, spans[-1]["end"])
        else:
            spans.append({"first": a, "end": b})
    return {"n_words": len(words), "spans": spans, "items": sorted(items)}


def _without(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    data = text.encode()
    at, kept, done = [m.span() for m in WORD.finditer(data)], [], 0
    for x in spans:
        kept.append(data[done : at[x["first"]][0]])
        done = at[x["end"] - 1][1]
    return b"".join([*kept, data[done:]]).decode()
