"""Near-duplicate documents by SimHash and a self-join of binary tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.llm.components import connected_components

BITS = 64
#: Fingerprints that one task joins at most; larger groups are dealt out in chunks, each pair of which is joined.
GROUP_ROWS = 20_000
#: Node pairs, or pairs of fingerprints, that a task holds at a time.
PAIR_ROWS = 500_000
SHINGLES_AT_ONCE = 1 << 17


def near_duplicate_documents(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group the documents whose SimHash fingerprints are linked by small Hamming distances.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns one row per row of `docs`:
    `doc_id`, `fingerprint` (bigint with the 64 bits) and `component_id`, the smallest doc_id that can
    be reached over links of at most `max_distance` differing bits. A null, empty or blank text has the
    fingerprint 0, which is linked like any other. Rows with one doc_id each get the row of their own
    text. A null doc_id is never the smallest unless the whole component has none.
    """
    simhash = fingerprint_column(shingle_words)
    prints = docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint")).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = nodes.checkpoint()
    roots = connected_components(linked_fingerprints(nodes, max_distance))
    reached = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", "copies", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = reached.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("rows"))
    groups = (
        reached.join(smallest.where("rows > 1"), "root").select(F.col("fingerprint").alias("linked"), "component_id")
    )
    return prints.join(groups, F.col("fingerprint") == F.col("linked"), "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest doc_id, with all columns of `docs`.

    Rows that repeat a doc_id are one document: they stay or go together. Rows without doc_id stay.
    """
    groups = near_duplicate_documents(docs, shingle_words, max_distance)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def fingerprint_column(shingle_words: int):
    """A function of a binary column with UTF-8 text, giving its SimHash as a bigint."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(x.as_py(), shingle_words) if x.is_valid else 0 for x in texts], pa.int64())

    return simhash


def _fingerprint(text: bytes, width: int) -> int:
    """Bit i is set if it is set in over half the XXH64 hashes of the text's word shingles, repeats counted."""
    words = text.lower().split()  # of bytes, both keep to ASCII
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for k in range(0, len(ends), SHINGLES_AT_ONCE):
        spans = zip(starts[k : k + SHINGLES_AT_ONCE].tolist(), ends[k : k + SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([digest(line[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<i8")[0])


def linked_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links `a, b` that connect all distinct `fingerprint`s at most `max_distance` bits apart.

    Two fingerprints that differ in k bits agree wholly in one of k + 1 blocks of bits. So there are k + 1
    tries, each with another block on top, where the join allows no error. Below each value of that block, a
    task walks the rest of the trie in pairs of nodes. It returns each fingerprint with the smallest that it can
    reach there, so a dense cluster of n fingerprints costs n rows, not n squared.
    """
    blocks = max_distance + 1
    size = BITS // blocks
    rotated = nodes.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(i).alias("trie"), F.expr(_rotated("fingerprint", i * size)).alias("bits"))
                for i in range(blocks)
            ])
        ).alias("x")
    ).select("x.trie", "x.bits", F.shiftrightunsigned("x.bits", BITS - size).alias("top"))
    # one row per value of a block: at most blocks * 2 ** size rows
    parts = rotated.groupBy("trie", "top").agg(F.count("*").alias("rows")).where("rows > 1").select(
        "trie", "top", F.ceil(F.col("rows") / GROUP_ROWS).cast("int").alias("chunks")
    )
    parts = F.broadcast(parts) if size <= 16 else parts
    chunk = F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int")
    others = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda j: (j != chunk) | (F.col("chunks") == 1)),
        lambda j: F.struct(F.least(j, chunk).alias("low"), F.greatest(j, chunk).alias("high")),
    )
    dealt = rotated.join(parts, ["trie", "top"]).select("trie", "top", "bits", F.explode(others).alias("pair"))
    key = F.xxhash64("trie", "top", "pair.low", "pair.high").alias("part")
    dealt = dealt.select(key, "trie", "bits").repartition("part").sortWithinPartitions("part", "trie", "bits")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, trie, bits in _whole_parts(batches):
            high, low = _spanning_links(part, bits, size, max_distance)
            for i in range(blocks):
                own = trie[high] == i
                ends = [_turned_back(bits[x[own]], i * size).view(np.int64) for x in (high, low)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    return dealt.mapInArrow(join, "a bigint, b bigint")


def _rotated(column: str, by: int) -> str:
    return f"shiftleft({column}, {by}) | shiftrightunsigned({column}, {BITS - by})" if by else column


def _turned_back(bits: np.ndarray, by: int) -> np.ndarray:
    return (bits >> np.uint64(by)) | (bits << np.uint64(BITS - by)) if by else bits


def _whole_parts(batches: Iterator[pa.RecordBatch], rows: int = 500_000) -> Iterator[tuple[np.ndarray, ...]]:
    """The sorted columns in pieces of about `rows` rows that end where a part ends."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        held.append((batch["part"].to_numpy(), batch["trie"].to_numpy(), batch["bits"].to_numpy().view(np.uint64)))
        if sum(len(x[0]) for x in held) >= rows:
            part, trie, bits = map(np.concatenate, zip(*held, strict=True))
            cut = int(np.searchsorted(part, part[-1]))
            if cut:
                yield part[:cut], trie[:cut], bits[:cut]
            held = [(part[cut:], trie[cut:], bits[cut:])]
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _spanning_links(part: np.ndarray, bits: np.ndarray, depth: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs (high, low) that span the components of each part. Rows are sorted by part and bits.

    A node is a range of rows with one prefix. From each root, pairs of nodes go down together, one bit at a
    time; a pair whose prefixes differ in more than `budget` bits is dropped with all below it. Pairs of small
    nodes are compared row by row.
    """
    labels = np.arange(len(part))
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    ends = np.r_[starts[1:], len(part)]
    roots = ends - starts > 1
    pairs = np.stack([starts[roots], ends[roots]] * 2 + [np.zeros(roots.sum(), np.int64)])
    todo = [(depth, pairs)]
    ones: dict[int, np.ndarray] = {}
    while todo:
        level, pairs = todo.pop()
        if pairs.shape[1] > PAIR_ROWS:
            half = pairs.shape[1] // 2
            todo += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        a, a_end, b, b_end, _ = pairs
        small = ((a_end - a) * (b_end - b) <= 256) | (level == BITS)
        _compare(labels, bits, pairs[:, small], budget)
        a, a_end, b, b_end, errors = pairs[:, ~small]
        if not len(a):
            continue
        if level not in ones:
            ones[level] = np.r_[0, np.cumsum((bits >> np.uint64(BITS - 1 - level)) & np.uint64(1)).astype(np.int64)]
        a_mid, b_mid = (y - (ones[level][y] - ones[level][x]) for x, y in ((a, a_end), (b, b_end)))
        below = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, errors]),
                np.stack([a_mid, a_end, b_mid, b_end, errors]),
                np.stack([a, a_mid, b_mid, b_end, errors + 1]),
                np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, a != b],  # of a node with itself, once
            ],
            axis=1,
        )
        filled = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
        todo.append((level + 1, below[:, filled & ~((below[0] == below[2]) & (below[1] - below[0] == 1))]))
    high = np.flatnonzero(labels != np.arange(len(labels)))
    return high, labels[high]


def _compare(labels: np.ndarray, bits: np.ndarray, pairs: np.ndarray, budget: int) -> None:
    a, a_end, b, b_end, _ = pairs
    counts = (a_end - a) * (b_end - b)
    cuts = np.searchsorted(np.cumsum(counts), np.arange(PAIR_ROWS, counts.sum() + PAIR_ROWS, PAIR_ROWS), "right") + 1
    for k, end in zip(np.r_[0, cuts[:-1]], cuts, strict=True) if len(a) else ():
        n, wide = counts[k:end], (b_end - b)[k:end]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        wide = np.repeat(wide, n)
        i, j = np.repeat(a[k:end], n) + at // wide, np.repeat(b[k:end], n) + at % wide
        near = np.bitwise_count(bits[i] ^ bits[j]) <= budget
        _unite(labels, i[near], j[near])


def _unite(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked rows one label, the smallest row that each can reach."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up
