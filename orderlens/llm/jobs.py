"""One ``(spark, folder)`` job per operator, over ``<folder>/<table>.parquet``.

Each job applies an operator to a whole table with production parameters.  Tokenizer files are read from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    byte_pairs,
    infilling,
    language,
    minhash,
    mixing,
    neighbours,
    packing,
    pages,
    repeats,
    toxicity,
    vector_duplicates,
    word_model,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_fold(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Whether a row is in one of several folds, by the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def tokenizer_json(name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; tasks get it with their code, so executors need no such folder."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, placed in training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_json())


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated or dropped so that large sources weigh less: shares go by the root of size."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), flatten=0.5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the ids is held out from learning."""
    return language.identify_languages(read_table(spark, folder, "documents"), id_fold(3, 1))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    return toxicity.score_toxicity(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), id_fold(5, 0))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_pages(read_table(spark, folder, "pages"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of the ids is held out from learning."""
    return word_model.score_texts(read_table(spark, folder, "documents"), id_fold(7, 2))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least 75 % alike."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document, the words it loses to passages repeated in the corpus, and a digest of the rest."""
    cleaned = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return vector_duplicates.link_vectors(read_table(spark, folder, "embeddings"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-pair tokens, and a digest of the text decoded from them."""
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return byte_pairs.decode_ids(encoded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents rearranged for fill-in-the-middle training, as digests of the new and the old text."""
    rearranged = infilling.fill_in_middle(read_table(spark, folder, "documents"))
    return rearranged.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.in_reading_order(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
