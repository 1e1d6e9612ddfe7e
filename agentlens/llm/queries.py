"""The operators applied to the tables of a folder, with their results as short columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm import (
    decontaminate,
    exact_duplicates,
    filter_audit,
    hard_negatives,
    language,
    main_text,
    mixing,
    personal_data,
    secret_scan,
    sharding,
    simhash,
    token_store,
)
from agentlens.llm.rows import shared_folder

SHARDS = 8
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """`component_id` of each document, and its SimHash as 16 hexadecimal digits."""
    found = simhash.near_duplicate_documents(table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each group of equal texts."""
    return exact_duplicates.exact_duplicates(table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of which benchmark items."""
    docs, benchmark = (table(spark, folder, x) for x in ("documents", "benchmark"))
    found = decontaminate.find_benchmark(docs.select("doc_id", "text"), benchmark, "found")
    hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["first"])
    return found.select(
        "doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in the shuffled corpus."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dealt = sharding.shard_documents(docs, SHARDS, ["doc_id", "text_crc32", "size"])
    none = F.lit(None).cast("int").alias("grown_shard")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", none)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "text", "source"))
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    found = table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans()("text").alias("spans"))
    kinds = ("assign", "access", "hex")
    return found.select("doc_id", *span_digest(kinds, F.filter("spans", lambda x: x["kind"].isin(*kinds))))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    found = table(spark, folder, "documents").select("doc_id", personal_data.personal_spans()("text").alias("spans"))
    return found.select("doc_id", *span_digest(personal_data.KINDS, F.filter("spans", lambda x: x["strict"])))


def span_digest(kinds: tuple[str, ...], base: Column) -> list[Column]:
    """The number of `base` spans of each kind, their digest, and all `spans` as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return [*map(count, kinds), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")]


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids and read it back: place, length and checksum of each document."""
    return stored_tokens(table(spark, folder, "documents"))


def stored_tokens(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    path = f"{shared_folder(spark)}/token-ids"
    token_store.write_token_ids(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    read = token_store.read_token_ids(spark, path)
    length = (F.octet_length("ids") / 4).cast("bigint")
    return read.select("doc_id", "start", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that are not held out."""
    docs = table(spark, folder, "documents")
    identify = language.language_column(known_languages(docs))
    found = docs.select("doc_id", held_out().alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def known_languages(docs: DataFrame) -> dict[str, bytes]:
    return language.language_dictionaries(docs.where(~held_out()).select("doc_id", "text", "lang"))


def held_out() -> Column:
    """A quarter of the documents, by the checksum of the doc_id as text; nothing is learned from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def filter_audit_steps(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes from each language, in every order of the five filters."""
    labels = table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    docs = table(spark, folder, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    failed = filter_audit.with_failed_filters(docs, filter_audit.text_filters(), repeated="E")
    return filter_audit.filter_interactions(failed.join(labels, "doc_id", "left"), "ABCDE")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, folder, "pages")
    text = main_text.main_text_column(main_text.learned_scores(pages))
    found = pages.select("page_id", "url", text("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector. A seventh of the vectors first gets the label after its own, as wrong labels do."""
    rows = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = hard_negatives.scaled_vectors(rows.select("vec_id", label.alias("label"), "embedding"), "embedding")
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
