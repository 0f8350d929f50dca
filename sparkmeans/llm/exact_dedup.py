"""Exact duplicates, found by merging runs of text digests in a tree.

Every document belongs to one of ``runs`` runs. A run is reduced to one entry
per distinct text: its digest, the id that stays and the number of copies. In
each round, groups of ``fan_in`` neighbouring runs merge into one, until one
run is left. A text with very many copies therefore arrives at each merge as
a few entries, never as all its rows. The decision then goes back down: from
the last run to the entries of the first, and from these to the documents, so
that the copies of one text stay spread over the runs.

Two texts count as equal when SHA-256, an independent 64-bit hash and the
byte length all agree; every merge groups by all three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.sources.tables import read_table

DIGEST = ["_sha", "_check", "_bytes"]


def merge_runs(entries: DataFrame, fan_in: int, pick: str) -> DataFrame:
    """One round: runs number 0 to fan_in - 1 become run 0, the next fan_in run 1, and so on."""
    merged = F.floor(F.col("_run") / fan_in).cast("int").alias("_run")
    return entries.groupBy(merged, *DIGEST).agg(
        F.expr(f"{pick}(keep_id)").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def exact_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    keep: str = "largest",
    runs: int = 64,
    fan_in: int = 8,
) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Of equal texts, the row with the largest (or ``keep='smallest'``) id is
    kept. A null text counts as empty. A null id is never preferred to another
    one. Of repeated rows with the id that stays, exactly one is kept;
    group_size counts all rows. Input columns with the names of result columns
    are replaced, all others are returned as they are. No rows, no result.
    """
    pick = {"largest": "max", "smallest": "min"}[keep]
    content = F.coalesce(F.col(text), F.lit(""))
    results = ["keep_id", "group_size", "kept", "text_sha256"]
    others = [c for c in docs.columns if c not in results or c in (text, doc_id)]
    marked = docs.select(
        *others,
        F.unhex(F.sha2(content, 256)).alias("_sha"),
        F.xxhash64(content).alias("_check"),
        F.octet_length(content).alias("_bytes"),
        F.pmod(F.xxhash64(F.lit("run"), F.col(doc_id)), F.lit(runs)).cast("int").alias("_run"),
    )
    first = marked.groupBy("_run", *DIGEST).agg(
        F.expr(f"{pick}(`{doc_id}`)").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    last, left = first, runs
    while left > 1:
        last, left = merge_runs(last, fan_in, pick), -(-left // fan_in)
    decided = first.select("_run", *DIGEST).join(last.drop("_run"), DIGEST)
    same_row = Window.partitionBy("_run", *DIGEST, doc_id).orderBy(F.lit(0))
    stays: Column = F.col(doc_id).eqNullSafe(F.col("keep_id")) & (F.row_number().over(same_row) == 1)
    return marked.join(decided, ["_run", *DIGEST]).select(
        *others, "keep_id", "group_size", stays.alias("kept"), F.lower(F.hex("_sha")).alias("text_sha256")
    )


def mark_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays, the number of copies and its text's digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
