"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a written table,
so a lost executor or a restart never goes back further than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontaminate, language_id, near_duplicates, packing, quality_rules, queries
from tillroll.store import discard


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from the labels."""
    rules = quality_rules.learn_from_labels(docs, queries.read(spark, tables_dir, "labels"))
    return quality_rules.keep_good(docs, rules)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return language_id.keep_identified(docs, language_id.learn_dictionaries(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark."""
    return decontaminate.remove_leaks(docs, queries.read(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer("byte_bpe_50k.json"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", drop_low_quality),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder of tables; return the packed pieces.

    Each stage's table is removed once the next one is written.
    """
    folder = queries.new_folder(spark, "corpus")
    table = queries.read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, table, tables_dir).write.parquet(path)
        table = spark.read.parquet(path)
        if number > 1:
            discard(spark, f"{folder}/stage-{number - 1}")
    return table
