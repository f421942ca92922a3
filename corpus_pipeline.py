"""Turn a table of documents into packed training sequences.

Toxic documents go first, then all but one of each group of near-duplicates, then passages that are left in
several documents.  The sources are mixed to their target weights, and the result is tokenised and packed.
Every stage takes (spark, docs, folder), where ``docs`` is what the stage before it kept, and works on all
of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import minhash, mixing, packing, repeats, toxicity
from orderlens.llm.jobs import read_table, tokenizer_json
from orderlens.session import run_output_path


def hand_over_few_texts(spark: SparkSession) -> None:
    """Let Spark send texts to Python in batches of 1,000 rows, unless the session already takes fewer.

    Texts can be long, and an executor doesn't give back the memory that its largest batches took.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= 1000:
        spark.conf.set(setting, "1000")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents; the folder's table of labels teaches which they are."""
    hand_over_few_texts(spark)
    return toxicity.remove_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its five-word shingles."""
    hand_over_few_texts(spark)
    return minhash.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once; sizes follow the text."""
    hand_over_few_texts(spark)
    return (repeats.remove_repeats(docs, reflow=False)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources weigh by the root of their size, in random order."""
    return mixing.mix_sources(docs, flatten=0.5, copy_col=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of at most 2048 tokens."""
    hand_over_few_texts(spark)
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_output_path(spark, folder, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
