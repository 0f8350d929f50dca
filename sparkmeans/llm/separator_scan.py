"""Document boundaries in flat token files that carry no index.

A flat token file is one long row of token ids in which an end-of-document id
closes each document. Blocks of it are searched on their own, all at once;
where a document spans blocks, its start is found by a prefix scan over the
blocks' sums: how many tokens and documents came before, and where the last
separator was. The scan has two levels, so that no window holds more than
``GROUP`` blocks or one row per group, however long a file is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GROUP = 1024


def token_file_blocks(spark: SparkSession, path: str, block_bytes: int = 1 << 20) -> DataFrame:
    """(file, block, tokens) of the flat token files under ``path``, up to 2 GB each.

    ``block_bytes`` has to be a multiple of the bytes per token.
    """
    files = spark.read.format("binaryFile").load(path)
    last = F.greatest(F.floor((F.col("length") - 1) / block_bytes), F.lit(0))
    blocks = files.select("path", "content", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    start = (F.col("block") * block_bytes + 1).cast("int")
    return blocks.select(
        F.col("path").alias("file"), "block", F.substring("content", start, F.lit(block_bytes)).alias("tokens")
    )


def _search(blocks: DataFrame, separator: int, token_bytes: int) -> DataFrame:
    """Each block's length in tokens and the places of its separators."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for data in batch.column(2):
                raw = data.as_buffer() if data.is_valid else b""
                ids = np.frombuffer(raw, dtype=f"<u{token_bytes}", count=len(raw) // token_bytes)
                lengths.append(len(ids))
                found.append(np.flatnonzero(ids == separator))
            columns = [batch.column(0), batch.column(1), pa.array(lengths, pa.int64())]
            columns.append(pa.array(found, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["file", "block", "n", "places"])

    read = blocks.select(F.col("file").cast("string"), F.col("block").cast("long"), F.col("tokens").cast("binary"))
    return read.mapInArrow(places, "file string, block long, n long, places array<long>")


def scan_separators(blocks: DataFrame, separator: int, token_bytes: int = 2) -> DataFrame:
    """(file, document, start, n_tokens) of every document in blocks (file, block, tokens).

    ``tokens`` are little-endian unsigned ids of ``token_bytes`` bytes; ``start`` counts tokens from
    the file's beginning; the separator belongs to no document. Two separators in a row enclose an
    empty document. Tokens after the last separator form a document too. Blocks follow in order of
    number, whether or not numbers are missing; of blocks with the same file and number one counts.
    Null or empty blocks hold no tokens, null files form one file, and bytes too few for a token are
    ignored. Other columns are ignored. No blocks, no documents.
    """
    found = _search(blocks, separator, token_bytes).dropDuplicates(["file", "block"])
    found = found.withColumn("group", F.floor(F.coalesce("block", F.lit(0)) / GROUP))
    earlier = Window.partitionBy("file", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = found.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    last = F.col("before") + F.element_at("places", -1)
    within = (
        within.withColumn("last", F.when(F.size("places") > 0, last))
        .withColumn("closed_before", F.max("last").over(earlier))
        .withColumn("documents_before", F.coalesce(F.sum(F.size("places")).over(earlier), F.lit(0)))
    )
    groups = within.groupBy("file", "group").agg(
        F.sum("n").alias("group_n"), F.max("last").alias("group_last"), F.sum(F.size("places")).alias("group_documents")
    )
    ahead = Window.partitionBy("file").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("group_start", F.coalesce(F.sum("group_n").over(ahead), F.lit(0)))
    groups = groups.select(
        F.col("file").alias("_file"),
        F.col("group").alias("_group"),
        "group_start",
        F.coalesce(F.max(F.col("group_start") + F.col("group_last")).over(ahead), F.lit(-1)).alias("closed_ahead"),
        F.coalesce(F.sum("group_documents").over(ahead), F.lit(0)).alias("documents_ahead"),
        F.lead("group").over(Window.partitionBy("file").orderBy("group")).isNull().alias("last_group"),
    )
    same = F.col("file").eqNullSafe(F.col("_file")) & (F.col("group") == F.col("_group"))
    final = F.lead("block").over(Window.partitionBy("file", "group").orderBy("block")).isNull()
    placed = within.withColumn("final", final).join(groups, same)
    start = F.col("group_start") + F.col("before")
    ends = F.transform("places", lambda p: p + start)
    end_of_file = F.when(F.col("final") & F.col("last_group"), F.array(start + F.col("n"))).otherwise(F.array())
    opened = F.coalesce(F.col("group_start") + F.col("closed_before"), F.col("closed_ahead")) + 1
    bounds = placed.select(
        "file",
        (F.col("documents_ahead") + F.col("documents_before")).alias("first"),
        opened.alias("opened"),
        F.size("places").alias("closed"),
        F.concat(ends, end_of_file.cast("array<bigint>")).alias("ends"),
    )
    document = bounds.select("*", F.posexplode("ends").alias("i", "end"))
    begin = F.when(F.col("i") == 0, F.col("opened")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return (
        document.select(
            "file",
            (F.col("first") + F.col("i")).alias("document"),
            begin.alias("start"),
            (F.col("end") - begin).alias("n_tokens"),
            (F.col("i") < F.col("closed")).alias("terminated"),
        )
        .where("terminated or n_tokens > 0")
        .drop("terminated")
    )
