"""A reproducible shuffle of a corpus into shards, computed for each row by itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.llm.rows import free_name, numbered

ROUNDS = 6


def shard_documents(docs: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Add `shard` (from 0) and `slot` (gapless from 0 in each shard) to the rows of `docs`.

    Rows are numbered in the order of the columns `order`, which should tell rows apart, and a keyed permutation
    moves each number to its place in the shuffled corpus. Places are dealt to shards in turn, so shards differ by
    one row at most, however the rows or their keys are distributed. With the same rows, order, seed and number of
    shards the result is the same, and `row_number_at` tells which row a slot holds. Rows that tie in all columns of
    `order`, like repeated rows, may change places. Columns of these names that `docs` has already are replaced.
    """
    docs = docs.drop("shard", "slot")
    number = free_name(docs, "row_number")
    rows, count = numbered(docs, order, number)

    @F.arrow_udf("bigint")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), count, seed))

    at = free_name(docs, "place")
    return rows.withColumn(at, place(number)).select(
        *docs.columns, (F.col(at) % shards).cast("int").alias("shard"), F.floor(F.col(at) / shards).alias("slot")
    )


def row_number_at(shard: int, slot: int, count: int, shards: int, seed: int = 0) -> int:
    """The row number, out of `count`, that stands in a slot."""
    return int(permuted(np.array([slot * shards + shard]), count, seed, back=True)[0])


def permuted(numbers: np.ndarray, count: int, seed: int, back: bool = False) -> np.ndarray:
    """Where a keyed permutation of range(count) takes each number; with `back`, which number it takes there.

    A Feistel network permutes all numbers of 2h bits, of which there are fewer than 4 * count. Those that leave
    the range go through it again until they are back: following its cycle makes it a permutation of the range.
    """
    half = max(1, ((count - 1).bit_length() + 1) // 2)
    rounds = range(ROUNDS)[:: -1 if back else 1]
    out = numbers.astype(np.uint64)
    away = np.ones(len(out), bool)
    while away.any():
        out[away] = _feistel(out[away], half, seed, rounds, back)
        away = out >= count
    return out.astype(np.int64)


def _feistel(x: np.ndarray, half: int, seed: int, rounds: range, back: bool) -> np.ndarray:
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    left, right = x >> bits, x & mask
    for k in rounds:
        if back:
            left, right = right ^ (_mixed(left, seed, k) & mask), left
        else:
            left, right = right, left ^ (_mixed(right, seed, k) & mask)
    return (left << bits) | right


def _mixed(x: np.ndarray, seed: int, k: int) -> np.ndarray:
    """A 64-bit hash of the numbers for one round (multiply and xor-shift, wrapping around)."""
    x = x + np.uint64((seed * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for by, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(by))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))
