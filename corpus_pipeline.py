"""From raw documents to token ids: the stages of a training corpus, each written before the next begins.

Toxic documents go, lines that many documents share stay in one of them, near copies
leave one document each, documents with benchmark passages go, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import decontamination, line_dedup, piece_encoding, simhash, texts, toxicity
from railyard.session import read_table, scratch_path

TOKENIZER = "piece_bpe_32k.model"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier, fitted to the labelled ones, takes for civil."""
    return toxicity.remove_toxic(docs, toxicity.train_on_table(spark, sf_dir))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that a later one of three or more holds too."""
    return line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.keep_one_of_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's packed token ids and their number."""
    encoded = piece_encoding.encode_texts(docs, texts.tokenizer_file(TOKENIZER))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of what is left of `documents` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
