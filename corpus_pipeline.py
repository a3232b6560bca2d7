"""Clean a corpus and pack it: drop toxic documents and boilerplate lines, keep one document of each group of
near-duplicates, drop documents that hold benchmark questions, and place the rest in training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashflow.llm.decontamination import drop_leaks
from hashflow.llm.labelled import labelled_sample
from hashflow.llm.line_dedup import drop_boilerplate
from hashflow.llm.near_duplicates import drop_near_duplicates
from hashflow.llm.packing import pack, token_pieces
from hashflow.llm.queries import TRAINING_ROWS, read
from hashflow.llm.storage import written
from hashflow.llm.token_ids import tokenizer_file
from hashflow.llm.toxicity import drop_toxic, train_severity
from hashflow.session import fresh_path


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model learned from the labelled documents."""
    sample = labelled_sample(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), "toxic", TRAINING_ROWS)
    return drop_toxic(docs, train_severity(sample))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that a large share of their source's documents have."""
    return drop_boilerplate(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of each group whose texts share 80 % of their five-word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no question template with the benchmark."""
    return drop_leaks(docs, read(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    pieces = written(token_pieces(docs, tokenizer_file("byte_bpe_50k.json")), "token-pieces")
    return pack(pieces).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written before the next begins."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
