"""Near, equal and line duplicates against plain versions over all pairs."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest
import xxhash

from agentlens.llm import simhash
from agentlens.llm.components import connected_components
from agentlens.llm.exact_duplicates import exact_duplicates
from tests.llm.corpora import documents, with_copies


def smallest_reached(nodes, links) -> dict:
    """The smallest node that each can reach."""
    parent = {x: x for x in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in nodes}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, seed=42) for x in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_rings(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (203, 203)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)]
    links = links * 2 + [(None, 5)]
    draw.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    real = [x for x in links if x[0] is not None]
    want = smallest_reached({x for link in real for x in link}, real)
    assert found == {x: y for x, y in want.items() if x != y}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()


def test_near_duplicates_match_all_pairs(spark):
    texts = with_copies(random.Random(2), 60)
    rows = simhash.near_duplicate_documents(documents(spark, texts)).collect()
    prints = [plain_fingerprint(x) for x in texts]
    near = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 4]
    want = smallest_reached(range(len(texts)), near)
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], want[i]) for i in want}
    assert len(rows) == len(texts)


@pytest.mark.parametrize("group_rows", [7, 20_000])
def test_trie_join_links_all_that_are_near(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for x in list(prints)[:40]:
        for _ in range(6):
            for _ in range(draw.randint(1, 6)):
                x ^= 1 << draw.randrange(64)
            prints.add(x)
    prints = sorted(prints)
    nodes = spark.createDataFrame([(x - 2**64 if x >> 63 else x,) for x in prints], "fingerprint bigint")
    found = [(r.a % 2**64, r.b % 2**64) for r in simhash.linked_fingerprints(nodes, 4).collect()]
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 4]
    assert smallest_reached(prints, found) == smallest_reached(prints, near)


def test_one_near_duplicate_stays_with_all_columns(spark):
    texts = ["a b c d e f"] * 3 + ["something else that is said here", None]
    docs = documents(spark, texts, ids=[5, 3, 3, 8, None])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 3), (False, 3), (False, 8), (True, None)]


def test_equal_texts_match_a_dictionary(spark):
    texts = with_copies(random.Random(4), 50) + ["y" * 70_000 + "a", "y" * 70_000 + "b", "y" * 70_000 + " a"]
    rows = {r.doc_id: r for r in exact_duplicates(documents(spark, texts)).collect()}
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    assert len(rows) == len(texts)
    for text, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i in members:
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept, rows[i].text_sha256) == (keep, len(members), i == keep, digest)


def test_the_longest_row_of_a_repeated_id_stays(spark):
    rows = exact_duplicates(documents(spark, ["a b", "ab", "a  b", "ab"], ids=[1, 1, 2, 2])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == [(1, 2, 4, False)] * 2 + [(2, 2, 4, False), (2, 2, 4, True)]
