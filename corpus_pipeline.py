"""From raw documents to a clean, tokenized corpus, in five stages.

Each stage takes (spark, docs, tables_dir) and returns what is left of ``docs``; run() writes
every result to shared storage, where the next stage reads it. All stages but the
last return the columns of documents. They go by texts, not ids, so null and
repeated ids do no harm; an empty table passes through as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.byte_bpe import decode, encode, read_tokenizer
from sparkmeans.llm.decontaminate import benchmark_passages
from sparkmeans.llm.exact_dedup import exact_duplicates
from sparkmeans.llm.ngram_join import ngram_components
from sparkmeans.llm.storage import stored
from sparkmeans.llm.toxicity import fit_to_labels, score_toxicity
from sparkmeans.sources.tables import read_table


def with_text_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_text_key", F.xxhash64(F.coalesce("text", F.lit(""))))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labelled ones, doesn't reject."""
    model = fit_to_labels(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts the document with the largest id."""
    return exact_duplicates(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts that share most of their 5-word shingles."""
    keyed = with_text_key(docs)
    found = ngram_components(keyed, doc_id="_text_key")
    copies = found.where("component_id <> _text_key").select("_text_key").distinct()
    return keyed.join(copies, "_text_key", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    keyed = with_text_key(docs)
    found = benchmark_passages(keyed, read_table(spark, tables_dir, "benchmark"), doc_id="_text_key")
    return keyed.join(found.select("_text_key").distinct(), "_text_key", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's tokens, their number and the digest of the text they decode to."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return decode(encode(docs, tokenizer), tokenizer).select(
        "doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokenized corpus made from the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
