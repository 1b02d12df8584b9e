"""One ready-to-run function per corpus job, ``job(spark, data_dir)``.

``data_dir`` holds the tables ``documents``, ``embeddings``, ``pages`` and
``benchmark`` as Parquet. Jobs that need a tokenizer take its file from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvspark.llm.decontamination import contained_items
from clvspark.llm.embedding_dedup import linked_vectors
from clvspark.llm.hard_negatives import hard_negatives
from clvspark.llm.html_text import page_texts
from clvspark.llm.language import label_languages, learn_languages
from clvspark.llm.license_scan import license_notices
from clvspark.llm.line_dedup import without_repeated_lines
from clvspark.llm.packing import pack_documents
from clvspark.llm.quality import learn_quality, score_quality
from clvspark.llm.simhash_dedup import near_duplicates
from clvspark.llm.span_dedup import without_repeated_spans
from clvspark.llm.token_files import read_token_files, write_token_files
from clvspark.llm.whitening import whitened_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label that point almost the same way, with the one to keep of each group."""
    return linked_vectors(_table(spark, data_dir, "embeddings"), min_cosine=0.98)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training, by a scorer that learned from rules of thumb."""
    docs = _table(spark, data_dir, "documents")
    return score_quality(docs, learn_quality(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold the text of a benchmark item."""
    return contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier line already says."""
    return without_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the passages that stand in an earlier place."""
    return without_repeated_spans(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of each document goes in training sequences of 2,048 token ids."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1, length=2048)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, and list what the files hold of each."""
    files = write_token_files(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with almost equal fingerprints, and the group each belongs to."""
    groups = near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest measure the accuracy."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = label_languages(docs, learn_languages(docs.where(~held_out)))
    return labels.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def visible_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text that visitors of each page see."""
    return page_texts(_table(spark, data_dir, "pages"))


#: Notices that the corpus audit counts one by one, and their labels.
AUDITED_NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names, where its audited notices stand, and how much of it is licence text."""
    found = license_notices(_table(spark, data_dir, "documents"), AUDITED_NOTICES)
    base = F.filter("finds", lambda f: f.kind == "phrase")
    listed = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.flatten(F.transform(finds, lambda f: f.labels)))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda f: f.word)).alias("first_word"), F.array_max(F.transform(base, lambda f: f.word)).alias("last_word"),
        listed(base).alias("base_labels"), listed(F.col("finds")).alias("labels"), F.col("share").alias("score"), "finds",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its 16 principal components, each scaled to a variance of 1."""
    whitened = whitened_vectors(_table(spark, data_dir, "embeddings"), components=16)
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def contrastive_negatives(vectors: DataFrame) -> DataFrame:
    """Five hard negatives for each of the five nearest same-label vectors of every hundredth id."""
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0, positives=5, negatives=5, least_percent=80, scale=256)
