"""Byte-level BPE in time linear in the text, from a table of ranks alone.

Byte-pair encoding joins the neighbours of lowest rank until none can be
joined. Its result can be recognised from pairs: a row of tokens is what the
merges leave exactly if every two neighbours, taken by themselves, would stay
apart. So each word takes the longest token at every place, found for all
places at once by an Aho-Corasick automaton over its bytes (as Latin-1
characters), and goes back to a shorter one only where neighbours would have
merged. No place is given up twice, so even words of many megabytes take time
in proportion. Whether two tokens stay apart is worked out once and kept.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from sparkmeans.llm.batches import by_size
from sparkmeans.sources.tables import read_table

# How texts are split before merging: contractions, letters, digits, other marks, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# How many answers about words and about pairs of tokens a task remembers.
KEPT_ANSWERS = 400_000


def read_ranks(path: str) -> bytes:
    """The content of a file of ranks: on each line a token in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class PairEncoder:
    """Encodes single words; ``ranks`` must hold every byte and, as training leaves them, tokens
    that merges of lower rank lead to. Tokens that no merges lead to stand only for whole words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.shorter: dict[bytes, bytes | None] = {}
        self.edges: dict[bytes, tuple | None] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}

    def _parts(self, token: bytes) -> list[bytes]:
        """The pieces of a token before its own merge."""
        own, parts = self.ranks[token], [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [self.ranks.get(a + b, own) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == own:
                break
            at = joined.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, token: bytes) -> tuple | None:
        """What stands at the start and at the end of a token while it forms: (piece, rank of the
        merge that takes it in), smallest first. None if no merges lead to the token."""
        if token not in self.edges:
            sides = []
            for side in (0, -1):
                piece, taken, edge = token, math.inf, []
                while len(piece) > 1:
                    edge.append((piece, taken))
                    parts = self._parts(piece)
                    if len(parts) > 2:
                        self.edges[token] = None
                        return None
                    piece, taken = parts[side], self.ranks[piece]
                sides.append([*edge, (piece, taken)][::-1])
            self.edges[token] = tuple(sides)
        return self.edges[token]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the merges of both tokens' bytes side by side leave just these two."""
        if self._edges(left) is None or self._edges(right) is None:
            return False
        ends, starts = self._edges(left)[1], self._edges(right)[0]
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = ends[i], starts[j]
            # Of merges of equal rank the leftmost comes first.
            joined = self.ranks.get(a + b, math.inf)
            if joined < a_taken and joined <= b_taken:
                return False
            if a_taken == b_taken == math.inf:
                return True
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1

    def _follows(self, last: bytes | None, token: bytes) -> bool:
        if last is None:
            return self._edges(token) is not None
        pair = (last, token)
        if pair not in self.apart:
            if len(self.apart) >= KEPT_ANSWERS:
                self.apart.clear()
            self.apart[pair] = self._stay_apart(last, token)
        return self.apart[pair]

    def _next_shorter(self, token: bytes) -> bytes | None:
        """The longest token that ``token`` begins with, other than itself."""
        if token not in self.shorter:
            starts = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[token] = next((s for s in starts if s in self.ranks), None)
        return self.shorter[token]

    def encode(self, word: bytes) -> list[int]:
        if word in self.ranks:
            return [self.ranks[word]]
        longest: list[bytes] = [b""] * len(word)
        for end, token in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - len(token)] = token
        found: list[bytes] = []
        given_up = set()
        at, token = 0, longest[0] if word else None
        while at < len(word):
            last = found[-1] if found else None
            while token is not None and (at + len(token) in given_up or not self._follows(last, token)):
                token = self._next_shorter(token)
            if token is not None:
                found.append(token)
                at += len(token)
                token = longest[at] if at < len(word) else None
            elif found:
                given_up.add(at)
                at -= len(last)
                token = self._next_shorter(found.pop())
            else:
                raise ValueError("the ranks lack some single byte, or merges don't lead to them")
        return [self.ranks[token] for token in found]


class TextEncoder:
    """Encodes texts, each match of ``pattern`` by itself; words met before are looked up."""

    def __init__(self, ranks: bytes, pattern: str):
        self.coder, self.split = PairEncoder(parse_ranks(ranks)), regex.compile(pattern)
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        tokens: list[int] = []
        for word in self.split.findall(text):
            ids = self.known.get(word)
            if ids is None:
                ids = self.coder.encode(word.encode())
                if len(self.known) >= KEPT_ANSWERS:
                    self.known.clear()
                if len(word) < 100:
                    self.known[word] = ids
            tokens += ids
        return tokens


@lru_cache(maxsize=1)
def text_encoder(ranks: bytes, pattern: str = WORDS) -> TextEncoder:
    """The encoder that the tasks of a Python worker share."""
    return TextEncoder(ranks, pattern)


def encode(docs: DataFrame, ranks: bytes, pattern: str = WORDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, tokens) of each row of ``docs``: the ids of its whole text, each match of ``pattern`` by itself.

    ``ranks`` is the content of a file of ranks. There are no special tokens; their strings are
    plain text. Null and empty texts have no tokens, an empty table gives an empty one. Repeated
    rows and ids are encoded each, ids may be null or of any type, other columns are ignored.
    Very long texts and words take memory and time in proportion to their length.
    """
    source = docs.select(F.col(doc_id), F.col(text).cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = text_encoder(ranks, pattern)
        for batch in by_size(batches, 1):
            tokens, ends = [], [0]
            for value in batch.column(1):
                tokens += coder.encode(value.as_py() or "")
                ends.append(len(tokens))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(tokens, np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], [doc_id, "tokens"])

    return source.mapInArrow(run, StructType([source.schema[0], StructField("tokens", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, ranks: bytes, tokens: str = "tokens") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ids stand for.

    Null lists give no bytes, and neither do null ids and those without a token. An input column
    called ``decoded`` is replaced.
    """
    kept = encoded.drop("decoded")
    at = kept.columns.index(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = {rank: token for token, rank in parse_ranks(ranks).items()}
        none = max(token_of) + 1
        pieces = pa.array([token_of.get(i, b"") for i in range(none + 1)], pa.large_binary())
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                ids = rows.column(at).flatten().fill_null(none).to_numpy()
                joined = pieces.take(pa.array(np.where((ids < 0) | (ids > none), none, ids)))
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(rows.column(at)).fill_null(0).to_numpy())])
                # The tokens' bytes lie end to end in one buffer; a text is what lies between its ends.
                ends = np.frombuffer(joined.buffers()[1], np.int64)[ends + joined.offset]
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), joined.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*rows.columns, texts.cast(pa.binary())], [*rows.schema.names, "decoded"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("decoded", BinaryType())]))


def encode_multilingual_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of multilingual tokens, with digests of its ids and of the bytes decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode(read_table(spark, tables_dir, "documents"), ranks)
    return decode(encoded, ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
