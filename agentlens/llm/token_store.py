"""A corpus as token ids: one long array of ids, and where each document ends in it.

The store is a Parquet table, so it can lie wherever Spark writes, and its tasks commit or are repeated as any other's.
Each row is a block of some million ids of consecutive documents:

- `part`, `before`: blocks are in the order of part, then of `before`, the number of ids of the part before the block;
- `doc_ids`: the ids of the documents, ascending;
- `ids`: the token ids of all documents, one after the other, `id_bytes` little-endian bytes each;
- `low_bits`, `low`, `high`, `marks`: the ends of the documents in `ids`, in Elias-Fano code. Of each end, the lowest
  `low_bits` bits stand in `low`. The i-th bit that is set in `high` (from 0) is bit i + h, where h is the rest of the
  i-th end. `marks` (little-endian, 4 bytes) has the place of every 256th of them. That is about 2 + log2(ids / documents)
  bits for each document.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Token ids in a block; a longer document has a block of its own.
BLOCK_IDS = 1 << 22
MARK_EVERY = 256
#: Distinct words whose ids a worker remembers.
KNOWN_WORDS = 400_000

STORE = """part int, before bigint, doc_ids array<bigint>, n_ids bigint, id_bytes int, ids binary,
    low_bits int, low binary, high binary, marks binary"""


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode the whole text of every document, add `end_id` to each, and write them in ascending order of doc_id.

    `docs` needs `doc_id` and `text`; a null text counts as empty. Documents without doc_id come first. Those that
    share one stand side by side in either order. `tokenizer_file` is a file of the tokenizers library that drops
    white space and never joins what stands on either side of it.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end, names, texts, size = np.array([end_id], "<u4").tobytes(), [], [], 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                names.append(name)
                texts.append(encode(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield _block(part, before, names, texts)
                    names, texts, before, size = [], [], before + size, 0
        if names:
            yield _block(part, before, names, texts)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, STORE).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: `doc_id`, `start` (ids of all documents before it) and `ids` (4 little-endian bytes each)."""
    blocks, start, starts = spark.read.schema(STORE).parquet(path), 0, []
    for part, n_ids in sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect()):  # a row for each task of the writer
        starts.append((part, start))
        start += n_ids
    starts = spark.createDataFrame(starts, "part int, part_start bigint")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}").astype("<u4").tobytes()
                ends = document_ends(block)
                at = np.r_[0, ends].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(at[:-1] + block["part_start"] + block["before"]),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(at[:-1], ends, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return blocks.join(F.broadcast(starts), "part").mapInArrow(unpack, "doc_id bigint, start bigint, ids binary")


def document_ends(block: dict) -> np.ndarray:
    """Where all documents of a block end in its `ids`."""
    high = np.flatnonzero(np.unpackbits(np.frombuffer(block["high"], np.uint8), bitorder="little"))
    ends, width = high - np.arange(len(high)), block["low_bits"]
    return (ends << width) | _low(block["low"], width, np.arange(len(high)))


def document_end(block: dict, i: int) -> int:
    """Where document i of a block ends, read from a few bytes of the code."""
    marks = np.frombuffer(block["marks"], "<u4")
    first = int(marks[i // MARK_EVERY])
    last = int(marks[i // MARK_EVERY + 1]) if i // MARK_EVERY + 1 < len(marks) else 8 * len(block["high"])
    bits = np.unpackbits(np.frombuffer(block["high"][first // 8 : last // 8 + 1], np.uint8), bitorder="little")
    place = first + int(np.flatnonzero(bits[first % 8 :])[i % MARK_EVERY])
    return (place - i) << block["low_bits"] | int(_low(block["low"], block["low_bits"], np.array([i]))[0])


def _block(part: int, before: int, names: list, texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    id_bytes = 2 if ids.max() < 1 << 16 else 4
    values = [part, before, names, len(ids), id_bytes, ids.astype(f"<u{id_bytes}").tobytes()]
    values += _elias_fano(np.cumsum([len(x) // 4 for x in texts]))
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary(), pa.int32(), *[pa.binary()] * 3]
    keys = ["part", "before", "doc_ids", "n_ids", "id_bytes", "ids", "low_bits", "low", "high", "marks"]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], keys)


def _elias_fano(ends: np.ndarray) -> list:
    width = max(0, int(ends[-1] // len(ends)).bit_length() - 1)
    places = (ends >> width) + np.arange(len(ends))
    high = np.zeros(int(places[-1]) + 1, np.uint8)
    high[places] = 1
    low = (ends[:, None] >> np.arange(width)) & 1
    packed = [np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes() for x in (low, high)]
    return [width, *packed, places[::MARK_EVERY].astype("<u4").tobytes()]


def _low(packed: bytes, width: int, rows: np.ndarray) -> np.ndarray:
    at = rows[:, None] * width + np.arange(width)
    bits = (np.frombuffer(packed or b"\0", np.uint8)[at // 8] >> (at % 8)) & 1
    return (bits.astype(np.int64) << np.arange(width)).sum(axis=1)


class _Letters(dict):
    """How the tokenizer writes single letters for its model; empty for those that it takes apart."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def pieces(self, text: str) -> list[str]:
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def __missing__(self, letter: str) -> str:
        pieces = self.pieces(letter)
        self[letter] = found = pieces[0] if len(pieces) == 1 else ""
        return found


class _WordIds(dict):
    """The ids of words, 4 bytes each, encoded when they are first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.letters = tokenizer, _Letters(tokenizer)
        #: Whether a word of letters is written letter by letter and parted from a comma; then it can go to the model at once.
        self.plain = self.letters.pieces("Abc,") == ["abc", ","]

    def __missing__(self, word: str) -> bytes:
        core = word[:-1] if word[-1:] in (",", ".") else word
        if self.plain and core.isalpha() and is_normalized("NFC", core):
            written = [core.lower()] if core.isascii() else list(map(self.letters.__getitem__, core))
            if all(written):
                found = _packed([x.id for x in self.tokenizer.model.tokenize("".join(written))])
                return self._keep(word, found if core is word else found + self[word[-1]])
        return self._keep(word, _packed(self.tokenizer.encode(word, add_special_tokens=False).ids))

    def _keep(self, word: str, ids: bytes) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def _encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, 4 bytes each. White space parts words for good, so each word is encoded once."""
    known = _WordIds(Tokenizer.from_file(tokenizer_file))
    return lambda text: b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))
