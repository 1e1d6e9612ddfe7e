"""From raw documents to training tokens, in stages that each keep a Parquet table.

`run(spark, folder)` reads `documents.parquet` and `benchmark.parquet` in a folder and gives each stage what the one
before it wrote. The tables go to the folder that the session names in `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agentlens.llm import queries
from agentlens.llm.decontaminate import drop_contaminated
from agentlens.llm.language import keep_identified, language_dictionaries, least_score
from agentlens.llm.mixing import mixed_documents
from agentlens.llm.simhash import drop_near_duplicates


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents without letters and those that no language fits much better than the others."""
    dictionaries = language_dictionaries(docs)
    return keep_identified(docs, dictionaries, least_score(docs, dictionaries))


def deduplicated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat ten words in a row of a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, queries.table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source, some more than once, until the sources have their shares of the words."""
    return mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids of all documents, and list where each stands."""
    return queries.stored_tokens(docs)


STAGES = [
    ("language", identified),
    ("near_duplicates", deduplicated),
    ("benchmark", decontaminated),
    ("source_mix", mixed),
    ("token_ids", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the table of the last."""
    docs, path = queries.table(spark, folder, "documents"), queries.shared_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
