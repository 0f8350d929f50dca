"""Toxic texts, told from ordinary ones by how well each kind's dictionary compresses them.

Two zstandard dictionaries are made of labelled texts: one of ordinary text and
one of what is typical of toxic text, the word parts that toxic texts hold much
more often than ordinary ones. Each word of a text is a window that is
compressed with either dictionary, and a longer run of characters, as in scripts
written without spaces, is several windows; how much shorter the second one makes it, and
what is left of it, is the evidence. How much a difference counts, and from
which sum on a text is toxic, is calibrated on texts that the dictionaries at
hand were not made of.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sparkmeans.llm.batches import by_size, releasing
from sparkmeans.llm.storage import stored
from sparkmeans.sources.tables import read_table

#: Most labelled texts of either kind that a model is fitted to, and bytes of the ordinary dictionary.
ORDINARY_TEXTS, TOXIC_TEXTS, ORDINARY_BYTES = 8_000, 4_000, 400_000
#: Bytes of the word parts compared between kinds, and how typical a part must be.
PART, TYPICAL = 5, 4.0
#: What every window stands behind, and both dictionaries end with. Without it, a window of one
#: word would be stored as it is.
LEAD = b"the quick brown fox jumps over the lazy dog 0123456789"
#: Successive windows of a word: at most 64 bytes each, cut between characters where there are any.
WINDOW = re.compile(rb"(?s:.{1,64}(?![\x80-\xBF])|.{1,64})")
CELLS = 10 * 256
#: Different words that are compressed at once when texts are scored.
WORDS = 20_000
#: A whole text's share of words; so many texts' shares can be added up as 64-bit numbers.
SHARE = 1 << 48


@dataclass
class Windows:
    """Compressed lengths of words under an ordinary and a toxic dictionary, as a cell number each."""

    ordinary: bytes
    toxic: bytes

    def __post_init__(self) -> None:
        self.coders = [self._coder(self.ordinary), self._coder(self.toxic)]
        self.empty = [self._lengths(c, [b""])[0] for c in self.coders]

    @staticmethod
    def _coder(content: bytes) -> zstandard.ZstdCompressor:
        size = max(10, min(19, len(content).bit_length()))
        settings = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            strategy=zstandard.STRATEGY_BTOPT,
            min_match=3,
            search_log=5,
            target_length=16,
            hash_log=size,
            chain_log=size,
            window_log=20,
            write_content_size=0,
            write_dict_id=0,
            write_checksum=0,
        )
        words = zstandard.ZstdCompressionDict(content + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

    @staticmethod
    def _lengths(coder: zstandard.ZstdCompressor, words: list[bytes]) -> np.ndarray:
        done = coder.multi_compress_to_buffer([LEAD + b" " + w + b" " for w in words])
        return np.fromiter(map(len, done), np.int64, len(words))

    def cells(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0, np.int64)
        ordinary, toxic = (self._lengths(c, words) - e for c, e in zip(self.coders, self.empty, strict=True))
        length = np.minimum(np.fromiter(map(len, words), np.int64, len(words)), 15)
        return (np.clip(ordinary - toxic, -1, 8) + 1) * 256 + np.clip(toxic, 0, 15) * 16 + length


@dataclass
class Model:
    """Dictionaries with the evidence of each cell; a score is the logistic value of (sum - limit) / width."""

    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray
    limit: float
    width: float


def _windows_of(text: bytes) -> list[bytes]:
    return [w for word in text.split() for w in WINDOW.findall(word)]


def _parts(padded: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the word parts of a text begin, and each part's bytes as one number; words stand between spaces."""
    data = np.frombuffer(padded, np.uint8)
    size = max(0, len(data) - PART + 1)
    codes, inside = np.zeros(size, np.int64), np.ones(size, bool)
    for i in range(PART):
        codes = (codes << 8) | data[i : i + size]
        if 0 < i < PART - 1:
            inside &= data[i : i + size] != 32
    begins = np.flatnonzero(inside)
    return begins, codes[begins]


def _part_counts(texts: DataFrame) -> DataFrame:
    """In how many texts of each kind and fold a word part occurs: (part, toxic, fold, n), to be added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0):
            held: dict[tuple[int, int], list[np.ndarray]] = {}
            for words, toxic, fold in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault((toxic, fold), []).append(np.unique(_parts(b" " + words + b" ")[1]))
            for (toxic, fold), parts in held.items():
                part, n = np.unique(np.concatenate(parts), return_counts=True)
                kind = [pa.array(np.full(len(part), value, np.int32)) for value in (toxic, fold)]
                yield pa.RecordBatch.from_arrays([pa.array(part), *kind, pa.array(n)], ["part", "toxic", "fold", "n"])

    return texts.select("words", "toxic", "fold").mapInArrow(releasing(count), "part long, toxic int, fold int, n long")


def _typical_parts(texts: DataFrame, sizes: dict[tuple[int, int], int]) -> list[np.ndarray]:
    """Parts that toxic texts hold much more often than ordinary ones: in either fold, and in both."""

    def number(toxic: int, folds: tuple[int, ...]) -> F.Column:
        return F.sum(F.when((F.col("toxic") == toxic) & F.col("fold").isin(*folds), F.col("n")).otherwise(0))

    learnt = [(0,), (1,), (0, 1)]
    counts = _part_counts(texts).groupBy("part").agg(
        *[number(toxic, folds).alias(f"n{toxic}_{i}") for i, folds in enumerate(learnt) for toxic in (0, 1)]
    )
    typical = []
    for i, folds in enumerate(learnt):
        ordinary, toxic = (sum(sizes.get((kind, fold), 0) for fold in folds) for kind in (0, 1))
        inside, outside = F.col(f"n1_{i}"), F.col(f"n0_{i}")
        weight = F.log(inside / toxic * (ordinary + 1) / (outside + 0.5)) * F.sqrt(inside)
        typical.append(((inside > 1) & (weight >= TYPICAL)).alias(f"typical_{i}"))
    found = counts.select("part", *typical).where("typical_0 or typical_1 or typical_2").toArrow()
    return [np.sort(found["part"].to_numpy()[found[f"typical_{i}"].to_numpy()]) for i in range(len(learnt))]


def _typical_texts(texts: DataFrame, sizes: dict[tuple[int, int], int]) -> list[bytes]:
    """What toxic texts hold more often than ordinary ones, the most frequent last: in either fold, and in both."""
    typical = _typical_parts(texts, sizes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0):
            pieces: Counter[tuple[int, bytes]] = Counter()
            for words, fold in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                padded = b" " + words + b" "
                begins, codes = _parts(padded)
                spaces = np.flatnonzero(np.frombuffer(padded, np.uint8) == 32)
                for which in (fold, 2):
                    known = np.append(typical[which], -1)
                    hits = begins[known[np.searchsorted(typical[which], codes)] == codes]
                    word, first = np.unique(np.searchsorted(spaces, hits + 1), return_index=True)
                    last = np.append(first, len(hits))[1:] - 1
                    ends = zip(spaces[word - 1], spaces[word], hits[first], hits[last] + PART, strict=True)
                    of_word = {padded[begin:end]: padded[start:stop] for begin, end, start, stop in ends}
                    pieces.update((which, piece) for piece in of_word.values())
            columns = [pa.array([w for w, _ in pieces], pa.int32()), pa.array([p for _, p in pieces], pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces.values(), pa.int64())], ["which", "piece", "n"])

    cuts = texts.where("toxic = 1").select("words", "fold").mapInArrow(releasing(cut), "which int, piece binary, n long")
    cuts = stored(cuts.groupBy("which", "piece").agg(F.sum("n").alias("n")), "pieces")
    best = [cuts.where(F.col("which") == i).orderBy(F.desc("n"), "piece").limit(1500).collect() for i in range(len(typical))]
    return [b"".join(bytes(row["piece"]) for row in reversed(rows)) for rows in best]


def _cells(texts: DataFrame, ordinary: bytes, typical: list[bytes]) -> DataFrame:
    """(toxic, cells) of each text, by dictionaries made of the other fold; cells are 16-bit numbers."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = [Windows(ordinary, typical[1]), Windows(ordinary, typical[0])]
        for batch in by_size(batches, 0, 1 << 20):
            for fold in (0, 1):
                rows = batch.filter(pc.equal(batch.column(2), fold))
                split = [words.split(b" ") for words in rows.column(0).to_pylist()]
                cells = [found.astype(np.int16).tobytes() for found in _shares(windows[fold], split)]
                yield pa.RecordBatch.from_arrays([rows.column(1), pa.array(cells, pa.binary())], ["toxic", "cells"])

    return texts.select("words", "toxic", "fold").mapInArrow(releasing(measure), "toxic int, cells binary")


def _shares(windows: Windows, texts: list[list[bytes]]) -> list[np.ndarray]:
    """The cells of each text's words."""
    words = sorted({w for text in texts for w in text})
    cell = dict(zip(words, windows.cells(words).tolist(), strict=True))
    return [np.array([cell[w] for w in text], np.int64) for text in texts]


def _cell_counts(cells: DataFrame) -> np.ndarray:
    """For either kind the sum of its texts' shares of words in each cell.

    Shares are added up as whole numbers, so that the order of the texts makes no difference.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, CELLS), np.int64)
        for batch in batches:
            for toxic, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.bincount(np.frombuffer(found, np.int16), minlength=CELLS)
                sums[toxic] += np.rint(counts / counts.sum() * SHARE).astype(np.int64)
        toxic, cell = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(toxic), pa.array(cell), pa.array(sums[toxic, cell])], ["toxic", "cell", "n"])

    found = cells.mapInArrow(releasing(add), "toxic long, cell long, n long").groupBy("toxic", "cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, CELLS))
    counts[found["toxic"].to_numpy(), found["cell"].to_numpy()] = found["n"].to_numpy() / SHARE
    return counts


def _sums(cells: DataFrame, evidence: np.ndarray) -> list[np.ndarray]:
    """Every text's sum of evidence, by kind."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [evidence[np.frombuffer(found, np.int16)].sum() for found in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.float64())], ["toxic", "total"])

    found = cells.mapInArrow(releasing(add), "toxic int, total double").toArrow()
    return [found["total"].to_numpy()[found["toxic"].to_numpy() == kind] for kind in (0, 1)]


def fit_texts(labelled: DataFrame) -> Model | None:
    """A model of labelled texts (place, toxic, text), or None if one of the kinds is missing.

    ``toxic`` is 0 or 1, and ``place`` puts the texts in order. They are read by Spark's tasks; only
    the dictionaries, counts and one number for each text are brought together.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2):
            words = [b" ".join(_windows_of(text)) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(words, pa.binary())], ["place", "toxic", "words"])

    lowered = F.lower(F.coalesce("text", F.lit(""))).cast("binary")
    texts = labelled.select("place", F.col("toxic").cast("int").alias("toxic"), lowered.alias("text"))
    texts = stored(texts.mapInArrow(releasing(split), "place long, toxic int, words binary"), "labelled").where("length(words) > 0")
    line = Window.partitionBy("toxic").orderBy("place")
    before = F.coalesce(F.sum(F.length("words") + 1).over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    folds = texts.select("toxic", "place", ((F.row_number().over(line) - 1) % 2).alias("fold"), before.alias("before"))
    texts = texts.join(F.broadcast(stored(folds, "folds")), ["toxic", "place"])
    sizes = {(r["toxic"], r["fold"]): r["count"] for r in texts.groupBy("toxic", "fold").count().collect()}
    if min(sizes.get((kind, 1), 0) for kind in (0, 1)) < 1:
        return None
    first = texts.where((F.col("toxic") == 0) & (F.col("before") < ORDINARY_BYTES)).orderBy("place")
    first = first.select(F.substring("words", 1, ORDINARY_BYTES).alias("words")).collect()
    ordinary = b" ".join(bytes(row["words"]) for row in first)[:ORDINARY_BYTES]
    typical = _typical_texts(texts, sizes)
    cells = stored(_cells(texts, ordinary, typical), "cells")
    counts = _cell_counts(cells)
    prior = counts.sum(axis=0) / counts.sum()
    rates = (counts + 2 * prior) / (counts.sum(axis=1, keepdims=True) + 2)
    ratio = np.log(np.maximum(rates[1], 1e-12) / np.maximum(rates[0], 1e-12))
    hit = (ratio > 1.5) & (prior > 0)
    missed = math.log((1 - rates[1][hit].sum()) / (1 - rates[0][hit].sum()))
    evidence = np.where(hit, ratio, missed)
    sums = _sums(cells, evidence)
    limits = np.unique(np.concatenate([*sums, [0.0]]))
    wrong = [(sums[0] >= limit).sum() + (sums[1] < limit).sum() for limit in limits]
    best = int(np.argmin(wrong))
    limit = float(limits[best] + limits[max(0, best - 1)]) / 2
    return Model(ordinary, typical[2], evidence, limit, 2.0)


def fit(texts: list[str], toxic: list[bool]) -> Model | None:
    """A model of labelled texts at hand, or None if one of the kinds is missing."""
    rows = [(place, int(kind), text) for place, (text, kind) in enumerate(zip(texts, toxic, strict=True))]
    return fit_texts(SparkSession.active().createDataFrame(rows, "place long, toxic int, text string"))


def _evidence(model: Model, windows: Windows, words: list[bytes]) -> np.ndarray:
    """Each word's evidence, summed over its windows."""
    pieces = [WINDOW.findall(w) for w in words]
    of_word = np.repeat(np.arange(len(words)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
    of_piece = model.evidence[windows.cells([p for found in pieces for p in found])]
    return np.bincount(of_word, of_piece, minlength=len(words))


def score_toxicity(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; from 0.5 on a text is more likely toxic.

    Whole texts are scored. Null texts and texts without words score 0, and so does every text if
    there is no model. An input column called ``toxicity`` is replaced.
    """
    kept = docs.drop("toxicity")
    if model is None:
        return kept.withColumn("toxicity", F.lit(0.0))
    names = kept.columns
    at = len(names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(model.ordinary, model.toxic)
        for batch in by_size(batches, at):
            words = pc.ascii_split_whitespace(batch.column(at).cast(pa.binary()).cast(pa.string()))
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.cast(pa.binary())
            parts = (distinct.slice(i, WORDS).to_pylist() for i in range(0, len(distinct), WORDS))
            evidence = np.concatenate([np.zeros(0), *(_evidence(model, windows, part) for part in parts)])
            sums = np.concatenate([[0.0], np.cumsum(evidence[coded.indices.to_numpy()])])
            counts = pc.list_value_length(words).to_numpy()
            ends = np.concatenate([[0], np.cumsum(counts)])
            sums = np.diff(sums[ends])
            scores = 1 / (1 + np.exp(-np.clip((sums - model.limit) / model.width, -30, 30)))
            blank = pc.equal(pc.binary_length(pc.ascii_trim_whitespace(batch.column(at))), 0).to_numpy(False)
            scores = np.where(blank, 0.0, scores)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(scores)], [*names, "toxicity"])

    lowered = kept.select("*", F.lower(F.coalesce(F.col(text), F.lit(""))).alias("_lowered"))
    return lowered.mapInArrow(releasing(score), StructType([*kept.schema.fields, StructField("toxicity", DoubleType())]))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: crc32 of its id as text is divisible by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_to_labels(docs: DataFrame, labels: DataFrame) -> Model | None:
    """A model of labelled documents that aren't held out.

    Of each kind at most ORDINARY_TEXTS and TOXIC_TEXTS are used, chosen by a hash of their ids. Of
    several texts with one id, the first in order counts.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.where(F.col("toxic") == kind).orderBy(*order).limit(most) for kind, most in ((0, ORDINARY_TEXTS), (1, TOXIC_TEXTS))]
    # At most ORDINARY_TEXTS + TOXIC_TEXTS ids, so that no text has to move to meet them.
    learnt = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    learnt = learnt.repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id", "toxic")
    sample = learnt.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return fit_texts(sample.select(F.xxhash64("doc_id").alias("place"), "toxic", "text"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, whether it was held out of training, and the predicted label."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_to_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs, model)
    predicted = (F.col("toxicity") >= 0.5).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))
