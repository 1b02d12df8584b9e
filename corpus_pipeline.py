"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept and is written
before the next begins, so a failure costs one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvspark.llm.decontamination import contained_items
from clvspark.llm.jobs import tokenizer_file
from clvspark.llm.line_dedup import without_repeated_lines
from clvspark.llm.packing import pack_documents
from clvspark.llm.quality import learn_quality, quality_score
from clvspark.llm.simhash_dedup import near_duplicates
from clvspark.workspace import table_path, write_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(quality_score(spark, learn_quality(docs), "text") >= 0.5)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one; a document with nothing else left goes."""
    cleaned = without_repeated_lines(docs)
    kept = cleaned.where("removed_lines = 0 or trim(text) <> ''")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = contained_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay what is left into sequences of 2,048 token ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, length=2048)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", good_documents),
    ("line dedup", fresh_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), table_path(spark, f"corpus_{name.replace(' ', '_').replace('-', '_')}"))
    return docs
