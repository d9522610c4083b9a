"""Ready-made runs of the operators over a folder of tables.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic), ``benchmark.parquet`` (item_id,
text), ``pages.parquet`` (page_id, url, html) and ``conversations.parquet``
(conv_id, turn, role, text).  Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    alignment, chat_views, collocations, decontaminate, fingerprints, html_text, language_id, near_duplicates, ngram_score, packing, quality_rules,
    token_counts, token_files)
from tillroll.llm.encode import read_tokenizer
from tillroll.sources.tables import table_location
from tillroll.store import scratch_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(tables_dir, name))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{scratch_folder(spark, name)}/new"


def tokenizer(name: str, folder: str | None = None) -> str:
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def in_fold(parts: int, fold: int) -> Column:
    """Whether a document belongs to one of ``parts`` folds, dealt by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == fold


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return read(spark, tables_dir, "pages").select("page_id", "url", html_text.visible_text(F.col("html")).alias("text"))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = read(spark, tables_dir, "documents")
    dictionaries = language_id.learn_dictionaries(docs.where(~in_fold(3, 1)))
    found = docs.select("doc_id", in_fold(3, 1).alias("held_out"),
                        language_id.identify_language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.accepted")


def render_speaker_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dialogue as training text from the view of each of its speakers."""
    return chat_views.speaker_views(read(spark, tables_dir, "conversations"))


def pack_training_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"),
                                  tokenizer("byte_bpe_50k.json", tokenizer_dir))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a test item, with the item and the overlap."""
    return decontaminate.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def count_word_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of word pieces of every document."""
    rules = tokenizer("word_bpe_49k.json", tokenizer_dir)
    pieces = token_counts.count_pieces(F.col("text"), token_counts.read_vocabulary(rules),
                                       token_counts.read_word_pattern(rules))
    return read(spark, tables_dir, "documents").select("doc_id", pieces.alias("n_pieces"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document, learned from six sevenths of them; ``held_out`` marks the rest."""
    docs = read(spark, tables_dir, "documents")
    scores = ngram_score.score_texts(docs, docs.where(~in_fold(7, 2)), new_folder(spark, "ngrams"))
    return scores.withColumn("held_out", in_fold(7, 2))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, by fixed rules and rules learned from the labels."""
    docs = read(spark, tables_dir, "documents")
    rules = quality_rules.learn_from_labels(docs, read(spark, tables_dir, "labels"))
    return quality_rules.judge_quality(docs, rules)


def write_and_read_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(read(spark, tables_dir, "documents"), path,
                                  tokenizer("word_bpe_49k.json", tokenizer_dir))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", token_files.ids_checksum(F.col("ids")).alias("ids_crc32"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    groups = near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, beside that of an edited copy and of the next document.

    The edited copy ends with the start of the document with the next smaller id.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("found", fingerprints.fingerprint(F.col("text")))
    edited = fingerprints.replace_end(F.col("text"), F.col("next.text"))
    pairs = (fingerprints.with_next_below(docs, "doc_id", ["text", "found"])
             .select("doc_id", F.char_length("text").cast("bigint").alias("n_chars"), edited.alias("edited"), "found",
                     F.col("next.found").alias("next_found"))
             .withColumn("edited_found", fingerprints.fingerprint(F.col("edited"))))
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("found")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_found")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        fingerprints.likeness(F.col("found"), F.col("next_found")).alias("near_next"))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in each language's documents."""
    return collocations.collocations(read(spark, tables_dir, "documents"), new_folder(spark, "collocations"))


def align_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers link up in every document, and how usual these links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        tokenizers = alignment.Tokenizers(tokenizer("byte_bpe_50k.json", folder), file.read())
    return alignment.weigh_links(read(spark, tables_dir, "documents"), tokenizers, new_folder(spark, "alignment"))
