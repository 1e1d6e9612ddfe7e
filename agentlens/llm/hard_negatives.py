"""Hard negatives: the vectors of other labels that are nearly as close to an anchor as its own label's."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens.llm.rows import stored

#: Vectors in a pack, which one task holds at a time, and in each of its length buckets.
PACK_ROWS, BUCKET_ROWS = 8192, 1024
#: Coordinates of an anchor, the largest ones, whose feasible ranges a candidate must meet.
FOCUS = 5
#: Components are cut to what 32 bits hold.
LARGEST = (1 << 31) - 1

PACK = "ids binary, labels binary, vectors binary, limits binary"
PACK_ARROW = pa.schema([(x, pa.binary()) for x in ("ids", "labels", "vectors", "limits")])
MATCHES = "array<struct<anchor_id: bigint, place: int, other_id: bigint, score: bigint>>"
MATCHES_ARROW = pa.list_(pa.struct([("anchor_id", pa.int64()), ("place", pa.int32()), ("other_id", pa.int64()), ("score", pa.int64())]))


def scaled_vectors(rows: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """The usable rows of `vec_id, label` and an array column `vector`, with its components as whole numbers floor(scale * x).

    Rows with a null vec_id, label or vector, or with a null or non-finite component, are left out. Of several rows with one
    vec_id the one with the smallest label and vector counts.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))  # NaN is greater than all
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    whole = F.transform(vector, lambda x: F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    rows = rows.select(F.col("vec_id").cast("bigint"), F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Find for each anchor its closest `positives` and, for each of these, the closest hard `negatives`.

    `vectors` has the columns of `scaled_vectors`; `anchor` says which rows are anchors. The score of two vectors is their
    inner product (missing components are zero). Positives are the other rows of the anchor's label with the highest scores, negatives rows of
    other labels that score at most as high as the positive, and at least `least_percent` of that; of equal scores
    the smaller vec_id comes first. Returns `anchor_id, positive_id, rank` (from 1), `negative_id, positive_score,
    negative_score`; a positive without negatives has no row. Scores beyond 64 bits are cut to them.

    Vectors are packed in the order of their length, and each pack of anchors meets each pack of vectors once, in a task of
    its own. There, buckets of similar length hold a sorted list for each coordinate. The lowest score that still counts
    gives the range that a candidate's coordinates can have; only those in range for all of the anchor's largest
    coordinates are compared in full. That leaves no match out.
    """
    vectors = stored(vectors)
    packs, anchors = stored(_packed(vectors)), vectors.where(anchor)
    none = F.array().cast("array<bigint>")
    best = _matches(anchors.withColumn("limits", none), packs, positives, least_percent)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    best = stored(best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives))

    limits = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "score")))["score"].alias("limits"))
    found = _matches(anchors.join(limits, anchors.vec_id == limits.anchor_id).drop("anchor_id"), packs, negatives, least_percent)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    found = found.select("anchor_id", "place", "rank", F.col("other_id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = best.select("anchor_id", "place", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return named.join(found, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _packed(vectors: DataFrame) -> DataFrame:
    """Packs of PACK_ROWS vectors at most, from the longest on."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, PACK_ROWS):
                piece = batch.slice(start, PACK_ROWS)
                if sum(x.num_rows for x in held) + piece.num_rows > PACK_ROWS:
                    yield _pack(held)
                    held = []
                held.append(piece)
        if held:
            yield _pack(held)

    if "limits" not in vectors.columns:
        vectors = vectors.withColumn("limits", F.array().cast("array<bigint>"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = vectors.select("vec_id", "label", "vector", "limits", (-squares).alias("order"), F.xxhash64("vec_id").alias("draw"))
    rows = rows.repartitionByRange("order", "draw").sortWithinPartitions("order", "draw")
    return rows.select("vec_id", "label", "vector", "limits").mapInArrow(pack, PACK)


def _pack(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(rows)
    ids, labels = (table[x].to_numpy().astype(np.int64) for x in ("vec_id", "label"))
    vectors, limits = (_matrix(table[x].combine_chunks(), kind) for x, kind in (("vector", np.int32), ("limits", np.int64)))
    return pa.RecordBatch.from_pylist([dict(zip(PACK_ARROW.names, (x.tobytes() for x in (ids, labels, vectors, limits))))], PACK_ARROW)


def _matrix(lists: pa.ListArray, kind: type) -> np.ndarray:
    """One row for each list; short ones are filled up, limits with what no score reaches and vectors with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.full((len(lists), sizes.max(initial=0)), 0 if kind is np.int32 else np.iinfo(np.int64).min, kind)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _matches(anchors: DataFrame, packs: DataFrame, count: int, least_percent: int) -> DataFrame:
    """The best `count` matches in each pack for each anchor and each of its limits, or of its own label if it has no limits.

    No pack is copied before it meets another, so what Spark sends to all tasks is never more than the anchors themselves.
    """
    anchors = stored(_packed(anchors))

    @F.arrow_udf(MATCHES)
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([_compared(a.as_py(), b.as_py(), count, least_percent) for a, b in zip(left, right, strict=True)], MATCHES_ARROW)

    pairs = packs.select(F.struct("*").alias("b")).crossJoin(anchors.select(F.struct("*").alias("a")))
    return pairs.select(F.explode(compare("a", "b")).alias("match")).select("match.*")


def _unpacked(pack: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (np.frombuffer(pack[x], np.int64) for x in ("ids", "labels"))
    vectors, limits = (np.frombuffer(pack[x], kind).reshape(len(ids), -1) for x, kind in (("vectors", np.int32), ("limits", np.int64)))
    return ids, labels, vectors, limits


def _compared(left: dict[str, bytes], right: dict[str, bytes], count: int, least_percent: int) -> list[tuple[int, int, int, int]]:
    """For each anchor of `left`: its id, the place of a limit, and the id and score of each match in `right`."""
    anchor_ids, anchor_labels, anchors, limits = _unpacked(left)
    ids, labels, vectors, _ = _unpacked(right)
    width = min(anchors.shape[1], vectors.shape[1])
    buckets = [Bucket(ids[i : i + BUCKET_ROWS], labels[i : i + BUCKET_ROWS], vectors[i : i + BUCKET_ROWS, :width]) for i in range(0, len(ids), BUCKET_ROWS)]
    out = []
    for anchor, label, vector, tops in zip(anchor_ids, anchor_labels, anchors[:, :width], limits.tolist(), strict=True):
        same = not tops
        # Of a negative top, no score is at least so many percent and at most all.
        tops = [None] if same else [x for x in tops if x >= 0]
        if not tops:
            continue
        ranges = [(None, None) if x is None else (-(-least_percent * x // 100), x) for x in tops]
        best: list[list[tuple[int, int]]] = [[] for _ in tops]  # (-score, id)
        for bucket in buckets:
            # Where a range has all its matches, only higher scores than the last of them count.
            lowest = [-found[-1][0] if len(found) == count else low for found, (low, _) in zip(best, ranges, strict=True)]
            least = None if None in lowest else min(lowest)
            scores, found_ids = bucket.candidates(vector, least, anchor, label, same)
            for k, (low, top) in enumerate(ranges):
                first = 0 if top is None else np.searchsorted(-scores, -top)
                some = zip((-scores[first : first + count]).tolist(), found_ids[first : first + count].tolist(), strict=True)
                best[k] = sorted([*best[k], *(x for x in some if low is None or -x[0] >= low)])[:count]
        out += [(int(anchor), k + 1, other, -score) for k, found in enumerate(best) for score, other in found]
    return out


class Bucket:
    """Vectors of similar length, with a sorted list of each coordinate's share of the length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.float64)
        lengths = np.sqrt((self.vectors**2).sum(axis=1))
        self.longest = lengths.max(initial=0.0)
        shares = self.vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(shares, axis=0)
        self.sorted = np.take_along_axis(shares, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, least: int | None, own_id: int, label: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the vectors with a score of `least` or more, the best first, of the same or of other labels."""
        anchor = anchor.astype(np.float64)
        rows = self._feasible(anchor, least)
        rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != own_id)]
        scores = self._scores(rows, anchor)
        if least is not None:
            rows, scores = rows[scores >= least], scores[scores >= least]
        order = np.lexsort((self.ids[rows], -scores))
        return scores[order], self.ids[rows[order]]

    def _feasible(self, anchor: np.ndarray, least: int | None) -> np.ndarray:
        """The rows whose coordinates allow a score of `least`.

        With q and p as the anchor and a row at length 1, the score needs a cosine of `least` over both lengths. The part
        of the inner product that coordinate f doesn't give is sqrt(1 - q_f^2) * sqrt(1 - p_f^2) at most, which bounds p_f.
        """
        length = np.sqrt(anchor @ anchor)
        if least is None or least <= 0 or not length * self.longest:
            return np.arange(len(self.ids)) if least is None or least <= 0 else np.arange(0)
        cosine = least / (length * self.longest) - 1e-9
        if cosine > 1:
            return np.arange(0)
        hits = np.zeros(len(self.ids), np.int8)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        for f in focus:
            q = anchor[f] / length
            spread = np.sqrt(max(0.0, (1 - cosine**2) * (1 - q**2)))
            low = -1.0 if q <= -cosine else q * cosine - spread
            high = 1.0 if q >= cosine else q * cosine + spread
            first, end = np.searchsorted(self.sorted[:, f], (low - 1e-9, high + 1e-9))
            hits[self.order[first:end, f]] += 1
        return np.flatnonzero(hits == len(focus))

    def _scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        if np.sqrt(anchor @ anchor) * self.longest < 1 << 52:  # so far, floating-point sums of whole numbers are exact
            return (self.vectors[rows] @ anchor).astype(np.int64)
        exact = [sum(int(x) * int(y) for x, y in zip(self.vectors[i], anchor, strict=True)) for i in rows]
        return np.array([max(-(1 << 63) + 1, min(x, (1 << 63) - 1)) for x in exact], np.int64)
