"""Benchmark passages in a corpus, also where some of their words have been edited.

Documents are read as word sequences. For every benchmark item, windows as
long as the item with all allowed insertions slide over them. A window within the allowed edits of an item
must keep most of its word pairs, so windows with too few known pairs are
passed over. The others are embedded by random walks in the manner of
Chakraborty, Goldenberg and Koucky: a walk copies the current word and moves on
or stays by a random bit of that word, so that after an edit two walks soon
fall into step again, and edit distance becomes Hamming distance. Keys made of
sampled places of the embedding bring windows and items together. Longer items
may have more edits, so more walks are made for them: as many as it takes to
find the share ``RECALL`` of copies with all the edits allowed. What meets is
compared by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.batches import by_size, releasing
from sparkmeans.llm.word_hashes import mix, sequence_hashes, word_hashes
from sparkmeans.sources.tables import read_table

#: Share of the copies with as many random edits as allowed that have to be found, whether these are insertions,
#: replacements, deletions or all of them; and how many copies of each sort it is measured on.
RECALL, COPIES = 0.99, 200
#: Up to this length keys are made of two places, else of one: long windows rarely have enough known pairs by chance.
SHORT = 32
#: Keys looked up and words compared at once.
BLOCK_KEYS, BLOCK_WORDS = 240_000, 4_000_000
#: Items that are sent to the executors at once.
BLOCK_ITEMS = 20_000
SLOT_SHIFT = np.uint64(44)
NOTHING = np.uint64(0x9FB21C651E98DF25)


def walk_keys(rows: np.ndarray, length: int, walks: int) -> np.ndarray:
    """A key per walk (down) and row of words (across), comparable between all rows for items of that ``length``."""
    count, width = rows.shape
    padded = np.column_stack([rows, np.full(count, NOTHING)])
    draws = np.random.default_rng(length)
    sampled = np.sort(draws.integers(0, 2 * length, (walks, 2 if length <= SHORT else 1)), axis=1)
    salts = draws.integers(0, 1 << 63, (walks, 2 * length), dtype=np.uint64)
    at, across = np.zeros((walks, count), np.int64), np.arange(count)
    keys = np.repeat(mix(np.arange(walks, dtype=np.uint64) + np.uint64(length << 16))[:, None], count, axis=1)
    for step in range(int(sampled.max()) + 1):
        word = padded[across, at]
        for walk in np.flatnonzero((sampled == step).any(axis=1)):
            keys[walk] = mix(keys[walk] * np.uint64(31) + word[walk])
        at = np.minimum(at + (mix(word ^ salts[:, step, None]) >> np.uint64(63)).astype(np.int64), width)
    return keys


def edited_copy(words: np.ndarray, edits: int, sort: int, draws: np.random.Generator) -> np.ndarray:
    """``words`` after edits at random places: insertions (0), replacements (1), deletions (2) or all of them (3)."""
    copy = words.tolist()
    for kind in draws.integers(0, 3, edits) if sort == 3 else [sort] * edits:
        at = int(draws.integers(len(copy) + 1))
        copy[at : at + int(kind > 0)] = draws.integers(0, 1 << 63, int(kind < 2), dtype=np.uint64).tolist()
    return np.array(copy, np.uint64)


@lru_cache(maxsize=None)
def walks_for(length: int, share: float) -> int:
    """How many walks find ``RECALL`` of the copies of items of that length with ``share`` of their words edited."""
    draws, edits = np.random.default_rng(length), int(share * length)
    items = draws.integers(0, 1 << 63, (4 * COPIES, length), dtype=np.uint64)
    after = draws.integers(0, 1 << 63, (4 * COPIES, length + 2 * edits), dtype=np.uint64)
    copies = [np.append(edited_copy(item, edits, n % 4, draws), after[n])[: length + edits] for n, item in enumerate(items)]
    for walks in (2**i for i in range(4, 13)):
        met = walk_keys(items, length, walks) == walk_keys(np.stack(copies), length, walks)
        found = np.logical_or.accumulate(met).reshape(walks, COPIES, 4).mean(axis=1).min(axis=1)
        if found[-1] >= RECALL:
            return int(np.argmax(found >= RECALL)) + 1
    raise ValueError(f"texts with {share:.0%} of their words edited can't be told from others")


def edit_distances(windows: np.ndarray, items: np.ndarray) -> np.ndarray:
    """For each pair of rows the fewest word edits from the item to a beginning of the window."""
    count, length = windows.shape
    above = np.repeat(np.arange(length + 1)[:, None], count, axis=1)
    for i in range(items.shape[1]):
        row = np.empty_like(above)
        row[0] = i + 1
        for j in range(length):
            swap = above[j] + (windows[:, j] != items[:, i])
            row[j + 1] = np.minimum(np.minimum(above[j + 1], row[j]) + 1, swap)
        above = row
    return above.min(axis=0)


def _by_length(items: pa.Table, share: float) -> list[tuple]:
    """Per item length: the ids, the words, the allowed edits, the number of walks and their sorted keys with their items."""
    words, starts = word_hashes(items["text"].combine_chunks())
    lengths, ids, groups = np.diff(starts), items["item_id"].to_numpy(), []
    for length in np.unique(lengths[lengths > 0]).tolist():
        chosen = np.flatnonzero(lengths == length)
        rows = words[starts[chosen][:, None] + np.arange(length)]
        edits = int(share * length)
        # Measured for the next power of two, so for few lengths.
        walks = walks_for(1 << (length - 1).bit_length(), share) if edits else 1
        keys = walk_keys(rows, length, walks)
        order = np.argsort(keys.ravel(), kind="stable")
        groups.append((ids[chosen], rows, edits, walks, keys.ravel()[order], order % len(chosen)))
    return groups


def _matches(words: np.ndarray, starts: np.ndarray, groups: list[tuple], known: np.ndarray) -> Iterator[tuple]:
    """(text, item, first word, edits) arrays of the windows within the allowed edits of an item.

    ``known`` holds, under the hash of a word pair, a bit for each length of the items that contain it.
    """
    text_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    slots = (sequence_hashes(words, 2) >> SLOT_SHIFT).astype(np.int64)
    lengths_of = np.append(known[slots], np.zeros(len(words) - len(slots), np.uint64))
    longest = max(rows.shape[1] + edits for _, rows, edits, *_ in groups)
    pairs = np.zeros(len(words) + longest, np.int32)
    np.cumsum(lengths_of > 0, out=pairs[1 : len(words) + 1])
    pairs[len(words) + 1 :] = pairs[len(words)]
    for ids, rows, edits, walks, keys, owners in groups:
        length = rows.shape[1]
        width = length + edits
        needed = length - 1 - 2 * edits
        first = np.flatnonzero(pairs[width - 1 : width - 1 + len(words)] - pairs[: len(words)] >= needed)
        first = first[starts[text_of[first] + 1] - first >= length - edits]
        own = np.zeros(len(first), np.int64)
        for i in range(width - 1):
            own += lengths_of[np.minimum(first + i, len(words) - 1)] >> np.uint64(length % 64) & np.uint64(1) > 0
        first = first[own >= needed]
        for some in np.array_split(first, len(first) * walks // BLOCK_KEYS + 1):
            if not len(some):
                continue
            places = some[:, None] + np.arange(width)
            inside = places < starts[text_of[some] + 1][:, None]
            windows = np.where(inside, words[np.minimum(places, len(words) - 1)], NOTHING)
            # Repeated passages are embedded once.
            factors = mix(np.arange(width, dtype=np.uint64)) | np.uint64(1)
            _, one, back = np.unique((windows * factors).sum(axis=1), return_index=True, return_inverse=True)
            looked_up = walk_keys(windows[one], length, walks)[:, back].ravel()
            low, high = np.searchsorted(keys, looked_up), np.searchsorted(keys, looked_up, "right")
            found = np.repeat(np.arange(len(looked_up)), high - low)
            nth = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            met = np.unique(np.stack([found % len(some), owners[low[found] + nth]]), axis=1)
            if not met.shape[1]:
                continue
            parts = np.array_split(met, met.shape[1] * width // BLOCK_WORDS + 1, axis=1)
            distance = np.concatenate([edit_distances(windows[w], rows[i]) for w, i in parts])
            close = distance <= edits
            window, item = met[:, close]
            yield text_of[some[window]], ids[item], some[window] - starts[text_of[some[window]]], distance[close]


def _search(docs: DataFrame, items: pa.Table, share: float) -> DataFrame:
    groups = _by_length(items, share)
    known = np.zeros(1 << 20, np.uint64)
    for _, rows, *_ in groups:
        for row in rows:
            known[(sequence_hashes(row, 2) >> SLOT_SHIFT).astype(np.int64)] |= np.uint64(1 << rows.shape[1] % 64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            words, starts = word_hashes(batch.column(1))
            if not len(words) or not groups:
                continue
            for text, item, first, edits in _matches(words, starts, groups, known):
                order = np.lexsort((first, edits, item, text))
                text, item, first, edits = text[order], item[order], first[order], edits[order]
                best = np.ones(len(text), bool)
                best[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
                columns = [batch.column(0).take(pa.array(text[best]))]
                columns += [pa.array(c[best].astype(np.int64)) for c in (item, first, edits)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "item_id", "first_word", "edits"])

    return docs.mapInArrow(releasing(search), "id long, item_id long, first_word long, edits long")


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", share: float = 0.2
) -> DataFrame:
    """(id, item_id, first_word, edits) for every item of ``benchmark`` (item_id, text) found in a text.

    An item is found where at most ``share`` of its words have to be inserted, deleted or replaced;
    the place with the fewest edits is given, the first of equal ones. Words are separated by ASCII
    white space and compared without regard to case. Null and empty texts hold nothing, and
    such items are found nowhere. Repeated rows are searched each; of equal items all are given.
    Other columns are ignored. The items go to the executors ``BLOCK_ITEMS`` at a time, each time
    against all documents.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("id"), F.lower(F.col(text)).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).distinct()
    blocks = items.count() // BLOCK_ITEMS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search(plain, items.where(block == i).toArrow(), share) for i in range(blocks)]
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    best = F.min(F.struct("edits", "first_word")).alias("best")
    return matches.groupBy("id", "item_id").agg(best).select(
        F.col("id").alias(doc_id), "item_id", "best.first_word", "best.edits"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, where it begins and how many words were edited."""
    docs = read_table(spark, tables_dir, "documents")
    return benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
