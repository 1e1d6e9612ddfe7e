"""Shards, source mix, token ids and the stages one after the other."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from agentlens.llm import mixing, queries, sharding, token_store
from tests.llm.corpora import ODD_TEXTS, documents, prose, with_copies


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000, 4097])
def test_permutation_and_its_inverse(count):
    there = sharding.permuted(np.arange(count), count, seed=5)
    assert sorted(there) == list(range(count))
    assert (sharding.permuted(there, count, seed=5, back=True) == np.arange(count)).all()


def test_shards_are_even_gapless_and_computable(spark):
    docs = documents(spark, [str(i) for i in range(101)] + [None])
    rows = sharding.shard_documents(docs, 8, ["doc_id"]).collect()
    slots = {(r.shard, r.slot): r.doc_id for r in rows}
    sizes = [sum(shard == k for shard, _ in slots) for k in range(8)]
    assert len(slots) == 102 and max(sizes) - min(sizes) <= 1
    assert all((k, slot) in slots for k in range(8) for slot in range(sizes[k]))
    assert all(sharding.row_number_at(*at, count=102, shards=8) == doc_id for at, doc_id in slots.items())
    again = sharding.shard_documents(docs.repartition(7), 8, ["doc_id"]).collect()
    assert {(r.shard, r.slot): r.doc_id for r in again} == slots


@pytest.mark.parametrize("cell_rows", [20, 4096])
def test_mix_comes_near_its_targets(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(mixing, "CELL_ROWS", cell_rows)
    draw = random.Random(1)
    sources = draw.choices(["b", "a", "ç", None, "tiny"], [50, 20, 20, 9, 1], k=800)
    texts = [prose(draw, draw.randint(1, 40)) for _ in sources] + ODD_TEXTS[:3]
    docs = documents(spark, texts, sources=[*sources, "b", "b", None])
    rows = [(r.source, r.mix) for r in mixing.mix_sources(docs).collect()]
    own = {s: sum(x.size for source, x in rows if source == s) for s in set(sources)}
    weights = dict(zip(sorted(x for x in own if x) + [None], [5, 2, 1, 5, 2], strict=True))
    target, left, open_ = {}, sum(own.values()), set(own)
    while full := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 3 * own[s]}:
        target.update({s: 3 * own[s] for s in full})
        left, open_ = left - sum(3 * own[s] for s in full), open_ - full
    target.update({s: left * weights[s] / sum(weights[x] for x in open_) for s in open_})
    assert len(rows) == len(texts)
    for s in own:
        mix = [x for source, x in rows if source == s]
        assert {x.source_size for x in mix} == {own[s]}
        assert mix[0].target == pytest.approx(target[s])
        assert abs(sum(x.size * x.copies for x in mix) - target[s]) <= 40
        assert max(x.copies for x in mix) <= 3
    taken = mixing.mixed_documents(docs)
    assert taken.columns == docs.columns
    assert taken.count() == sum(x.copies for _, x in rows)


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(documents(spark, [])).isEmpty()
    assert [r.mix.copies for r in mixing.mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]


@pytest.mark.parametrize("block_ids", [50, 1 << 22])
def test_token_ids_come_back(spark, monkeypatch, tmp_path, block_ids):
    monkeypatch.setattr(token_store, "BLOCK_IDS", block_ids)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*with_copies(random.Random(2), 40), "It's <|endoftext|> ΣΑΣ İx é, don't!?", "a b\tc"]
    ids = random.Random(3).sample(range(-1000, 1000), len(texts))
    token_store.write_token_ids(documents(spark, texts, ids=ids), str(tmp_path / "ids"), file, end_id=2)
    found = {r.doc_id: r for r in token_store.read_token_ids(spark, str(tmp_path / "ids")).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for doc_id, text in sorted(zip(ids, texts, strict=True)):
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (found[doc_id].start, zlib.crc32(found[doc_id].ids)) == (start, zlib.crc32(want))
        start += len(want) // 4
    for block in (r.asDict() for r in spark.read.parquet(str(tmp_path / "ids")).collect()):
        ends = token_store.document_ends(block)
        assert [token_store.document_end(block, i) for i in range(len(ends))] == ends.tolist()
        assert ends[-1] == block["n_ids"]


def test_pipeline_over_a_small_corpus(spark, tmp_path):
    draw = random.Random(4)
    words = {lang: [prose(draw, 1, x) for _ in range(200)] for lang, x in {"aa": "abcdefgh", "bb": "ijklmnop"}.items()}
    langs = draw.choices(["aa", "bb"], k=120)
    texts = [" ".join(draw.choices(words[lang], k=draw.randint(20, 60))) for lang in langs]
    passage = " ".join(draw.choices(words["aa"], k=15))
    texts += [texts[0], f"{texts[1]} {passage}", "12 34", None]
    docs = documents(spark, texts, langs=[*langs, "aa", "aa", None, None], sources=["s", "t"] * 62)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, gone = queries.table(spark, str(tmp_path), "documents"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, kept, str(tmp_path))
        assert after.columns == docs.columns, name
        gone.append({r.doc_id for r in kept.collect()} - {r.doc_id for r in after.collect()})
        kept = after
    assert gone == [{122, 123}, {120}, {121}]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.collect()} <= set(range(120))
