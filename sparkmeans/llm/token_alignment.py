"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at the
same byte, the text falls into groups, the smallest stretches that each
tokenizer spells by itself. Two tokens are linked when their bytes overlap.

Each task holds the ends of both tokenizers' tokens as ascending lists. Every
end of the shorter list gallops into the longer one: doubling steps until it is
bracketed, then a binary search. Ends found in both lists cut the groups, and
the difference of two neighbours' ranks says how many tokens a token overlaps.

How often two token ids are linked in the whole corpus tells which ids mean the
same. Pairs above a fixed share of all links are few whatever the corpus, so they
are broadcast; the others are looked up through a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from sparkmeans.llm.batches import by_size
from sparkmeans.llm.linear_bpe import WORDS, parse_ranks, read_ranks, text_encoder
from sparkmeans.llm.storage import stored
from sparkmeans.sources.tables import read_table

# A pair with more than one in this many links is broadcast, so at most this many pairs are.
COMMON_PAIRS = 100_000
# How much text a task aligns together, in bytes.
STEP = 1 << 19
LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


def read_pieces(path: str) -> bytes:
    """The content of a sentence-piece model file, which jobs carry to their executors."""
    with open(path, "rb") as file:
        return file.read()


def gallop(wanted: np.ndarray, among: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of ``wanted`` the place in the ascending ``among`` of the first value not below it.

    Each search looks at its own ``start`` first and moves away in steps that double until it has
    passed the place; a binary search between its last two steps finds it.
    """
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(among))
    at = np.clip(start, 0, len(among) - 1)
    upwards = among[at] < wanted
    left, step = np.arange(len(wanted)), 1
    while len(left):
        here = at[left]
        below = among[here] < wanted[left]
        low[left[below]] = here[below] + 1
        high[left[~below]] = here[~below]
        left = left[below == upwards[left]]
        at[left] += np.where(upwards[left], step, -step)
        left = left[(at[left] >= 0) & (at[left] < len(among))]
        step *= 2
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        below = among[middle] < wanted[left]
        low[left[below]] = middle[below] + 1
        high[left[~below]] = middle[~below]
        left = left[low[left] < high[left]]
    return low


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


class _Tools:
    """Both tokenizers, their pieces as bytes, and their ids as text with the mark that follows them."""

    def __init__(self, ranks: bytes, pieces: bytes):
        of_token = parse_ranks(ranks)
        self.first = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=of_token, special_tokens={})
        # Splitting fails there on very long white space, so texts with some go the other way to the same tokens.
        self.ranks, self.long_space = ranks, regex.compile(r"\s{1000}")
        token_of = {rank: token for token, rank in of_token.items()}
        tokens = [token_of.get(i, b"") for i in range(max(token_of) + 1)]
        self.second = SentencePieceProcessor(model_proto=pieces)
        named = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        spelled = [
            bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("\u2581", " ").encode()
            for i, name in enumerate(named)
        ]
        self.pieces = [pa.array(p, pa.large_binary()) for p in (tokens, spelled)]
        self.lengths = [pc.binary_length(p).to_numpy() for p in self.pieces]
        sizes = [len(p) for p in self.pieces]
        shown = [f"{i}{mark}" for size, marks in zip(sizes, (",|", ",;")) for i in range(size) for mark in marks]
        self.shown = pa.array(shown, pa.large_string())

    def _encode_first(self, text: str) -> list[int]:
        return text_encoder(self.ranks).encode(text) if self.long_space.search(text) else self.first.encode_ordinary(text)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer all ids end to end, and each text's number of them."""
        lists = [[self._encode_first(" " + t) if t else [] for t in texts], self.second.encode(texts, num_threads=1)]
        encoded = []
        for ids in lists:
            flat = pa.array(ids, pa.list_(pa.int32()))
            encoded.append((flat.flatten().to_numpy(), pc.list_value_length(flat).to_numpy().astype(np.int64)))
        return encoded

    def spells(self, which: int, ids: np.ndarray, counts: np.ndarray, texts: pa.LargeStringArray) -> np.ndarray:
        """For each text whether its tokens' bytes are its own."""
        joined = self.pieces[which].take(pa.array(ids))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[_starts(counts)] if len(ids) else np.zeros(len(counts) + 1, np.int64)
        wanted = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
        got, data = (np.frombuffer(a.buffers()[2] or b"", np.uint8) for a in (joined, texts))
        same = np.diff(ends) == np.diff(wanted)
        if same.all() and np.array_equal(got[: ends[-1]], data[: wanted[-1]]):
            return same
        for i in np.flatnonzero(same):
            same[i] = np.array_equal(got[ends[i] : ends[i + 1]], data[wanted[i] : wanted[i + 1]])
        return same


@lru_cache(maxsize=1)
def _tools(ranks: bytes, pieces: bytes) -> _Tools:
    return _Tools(ranks, pieces)


def _overlaps(ends: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each tokenizer, which of its tokens end where one of the other's does; and the places of all linked tokens."""
    short, long = (0, 1) if len(ends[0]) <= len(ends[1]) else (1, 0)
    # A token lies about as far along one list of its text's tokens as along the other.
    ratio = np.repeat(counts[long] / np.maximum(counts[short], 1), counts[short])
    along = np.arange(len(ends[short])) - np.repeat(_starts(counts[short])[:-1], counts[short])
    start = np.repeat(_starts(counts[long])[:-1], counts[short]) + (along * ratio).astype(np.int64)
    place = gallop(ends[short], ends[long], start)
    shared = ends[long][place] == ends[short]
    in_long = np.zeros(len(ends[long]), bool)
    in_long[place[shared]] = True
    # A token overlaps all from the one that holds its first byte to the one that holds its last.
    first = np.concatenate([[0], place[:-1] + shared[:-1]])
    linked = place - first + 1
    one = np.repeat(np.arange(len(place)), linked)
    other = np.arange(len(one)) - np.repeat(_starts(linked)[:-1] - first, linked)
    return ([shared, in_long], [one, other]) if short == 0 else ([in_long, shared], [other, one])


def _show_groups(ids: list[np.ndarray], counts: list[np.ndarray], last: list[np.ndarray], tools: _Tools) -> list[str]:
    """Each text's groups, like ``a1,a2|b1;a3|b2,b3``."""
    groups = [np.cumsum(ends) - ends for ends in last]
    before = [_starts(np.bincount(g)) for g in groups]
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    order[np.arange(len(ids[0])) + before[1][groups[0]]] = 2 * ids[0].astype(np.int64) + last[0]
    order[np.arange(len(ids[1])) + before[0][groups[1] + 1]] = 2 * (len(tools.pieces[0]) + ids[1].astype(np.int64)) + last[1]
    joined = tools.shown.take(pa.array(order))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[_starts(counts[0] + counts[1])].tolist()
    text = memoryview(joined.buffers()[2])
    return [str(text[i : j - 1], "ascii") if j > i else "" for i, j in zip(ends, ends[1:])]


def align(docs: DataFrame, ranks: bytes, pieces: bytes, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The groups and links between two tokenizers' tokens in each row of ``docs``.

    ``ranks`` is the content of a byte-level tokenizer's file of ranks and ``pieces`` that of a
    sentence-piece model, which puts a space before each text; the other is given one as well.
    Strings of special tokens are plain text. Columns: doc_id; n_a, n_b, n_groups and n_links, the
    numbers of tokens, groups and links; groups, like ``a1,a2|b1;a3|b2,b3`` in ids; links, each
    linked pair (a, b) of ids with the number n of its links in the text.

    Null and empty texts, and those whose bytes a tokenizer does not keep, have no tokens, groups
    or links. Repeated rows and ids are aligned each, ids may be null or of any type, other columns
    are ignored, and an empty table gives an empty one. Very long texts take memory in proportion.
    """
    source = docs.select(F.col(doc_id), F.col(text).cast("string"))
    counted = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, n: int>>"
    schema = docs.sparkSession.createDataFrame([], counted).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tools(ranks, pieces)
        for batch in by_size(batches, 1, STEP):
            texts = batch.column(1).fill_null("").to_pylist()
            encoded = tools.encode(texts)
            wanted = pa.array([" " + t if t else "" for t in texts], pa.large_string())
            kept = tools.spells(0, *encoded[0], wanted) & tools.spells(1, *encoded[1], wanted)
            ids = [i[np.repeat(kept, n)] for i, n in encoded]
            counts = [n * kept for _, n in encoded]
            columns = [batch.column(0), *(pa.array(n) for n in counts)]
            if not len(ids[0]):
                nothing = pa.array(np.zeros(len(batch), np.int64))
                empty = pa.array([[]] * len(batch), pa.list_(LINK))
                yield pa.RecordBatch.from_arrays([*columns, nothing, nothing, pa.array([""] * len(batch)), empty], names)
                continue
            ends = [np.cumsum(tools.lengths[i][ids[i]]) for i in (0, 1)]
            last, (a, b) = _overlaps(ends, counts)
            text_of = np.repeat(np.arange(len(batch)), counts[0])
            n_groups = np.bincount(text_of, last[0], len(batch)).astype(np.int64)
            n_links = np.bincount(text_of[a], minlength=len(batch))
            sizes = [len(p) for p in tools.pieces]
            pair = (text_of[a] * sizes[0] + ids[0][a]) * sizes[1] + ids[1][b]
            pair, n = np.unique(pair, return_counts=True)
            rest, b = np.divmod(pair, sizes[1])
            owner, a = np.divmod(rest, sizes[0])
            links = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (a, b, n)], fields=list(LINK))
            spans = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32))
            shown = pa.array(_show_groups(ids, counts, last, tools))
            columns += [pa.array(n_groups), pa.array(n_links), shown, pa.ListArray.from_arrays(spans, links)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [doc_id, *schema.names]
    return source.mapInArrow(run, StructType([source.schema[0], *schema]))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum, from how often its pairs of ids are linked in all rows together.

    count_sum adds up the counts of a row's links; n_best is the number of links whose pair has the
    highest count of all pairs with its second id, ties included. Both are 0 without links.
    ``aligned`` is read several times, so it should be a stored table.
    """
    rows = aligned.withColumn("_row", F.monotonically_increasing_id())
    counted = rows.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = stored(counted, "linked_tokens")
    # One row for each id of the second vocabulary.
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(F.broadcast(highest), "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    all_links = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    is_common = F.col("count") > all_links // COMMON_PAIRS
    links = rows.select("_row", F.inline("links")).join(F.broadcast(counts.where(is_common)), ["a", "b"], "left")
    rare = links.where("count IS NULL").select("a", "b", "_row", "n").join(counts.where(~is_common), ["a", "b"])
    sums = (
        links.where("count IS NOT NULL")
        .unionByName(rare)
        .groupBy("_row")
        .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    )
    return rows.join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut each document, and how usual its links are."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = read_ranks(f"{folder}/byte_bpe_50k.tiktoken"), read_pieces(f"{folder}/piece_bpe_32k.model")
    aligned = align(read_table(spark, tables_dir, "documents"), *tokenizers)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "links", digest)
    return with_pair_counts(stored(kept, "aligned_tokens")).select(
        F.col("doc_id").cast("long"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
