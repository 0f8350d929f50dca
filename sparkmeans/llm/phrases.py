"""Collocations: phrases whose words keep company more than chance would have them.

Frequent phrases are found by Toivonen's method. A sample proposes phrases; one
pass over all documents counts these exactly, together with their negative
border: phrases not proposed whose own beginnings and endings are. If some of
the border turn out frequent, their neighbours may be too, so further passes
count what now lies on the border, until none of it is frequent. The result is
exact whatever the sample; a poor one costs passes.

These passes know phrases by 64-bit codes. Which are known so far travels to the tasks as a
packed bit map of fixed size; a phrase that meets a bit of another is merely counted for nothing. A
last pass spells out the frequent phrases and counts them by their words, so codes never decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.llm.batches import by_size
from sparkmeans.llm.storage import stored
from sparkmeans.llm.word_hashes import BASE, mix
from sparkmeans.sources.tables import read_table

LONGEST = 4
BITS = 1 << 27
# Share of the documents that proposes phrases, and how often a phrase must occur there.
SAMPLE, SAMPLE_OCCURRENCES = 0.1, 2
# What one step of a task counts together, in bytes of text.
STEP = 4 << 20

SPACE = pa.scalar(b" ", pa.large_binary())
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
BETWEEN = BREAKS | np.isin(np.arange(256), list(b" \t"))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words end to end; the piece of text each is in, numbered; and for each text where its words begin."""
    column = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = LOWER[np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    inside = ~BETWEEN[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = ends[:-1][ends[:-1] < len(data)]
    begins[starts] = inside[starts]
    first = np.flatnonzero(begins)
    breaks = BREAKS[data].astype(np.int32)
    breaks[starts] += 1
    piece = np.cumsum(breaks, dtype=np.int32)[first]
    kept = np.cumsum(inside, dtype=np.int32)
    offsets = np.append(kept[first] - 1, kept[-1:]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, piece, np.searchsorted(first, ends)


def _is_known(bits: np.ndarray | None, codes: np.ndarray) -> np.ndarray:
    if bits is None:
        return np.ones(len(codes), bool)
    at = codes & np.uint64(BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _count_batch(batch: pa.RecordBatch, known: np.ndarray | None, before: np.ndarray | None, spell: bool) -> Iterator[tuple]:
    """(size, codes, counts, languages, words) of the distinct phrases of each size that are to be counted.

    A phrase is counted if its beginning and its ending, each a word shorter, are ``known``, but not if both were
    so ``before``. Single words are counted if nothing was. With ``spell`` only known phrases are, and their
    languages and the parts that they consist of are given, besides the number of all words as size 0.
    """
    languages = batch.column(0).dictionary_encode()
    words, piece, starts = _words(batch.column(1))
    if not len(words):
        return
    coded = words.dictionary_encode()
    del words
    names, word = coded.dictionary, coded.indices.to_numpy()
    language = np.repeat(languages.indices.to_numpy(), np.diff(starts))
    seeds = np.array([xxhash.xxh3_64_intdigest(name) for name in languages.dictionary.to_pylist()], np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(name) for name in names.to_pylist()], np.uint64)
    word_codes = mix(hashes[word] ^ mix(seeds)[language])

    def spelled(at: np.ndarray, codes: np.ndarray, size: int) -> tuple:
        codes, example, number, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
        first = at[example]
        # Should two phrases share a code, those unlike the first are counted one by one.
        other = np.zeros(len(at), bool)
        for i in range(size):
            other |= word[at + i] != word[first[number] + i]
        counts -= np.bincount(number[other], minlength=len(counts))
        first = np.append(first, at[other])
        parts = [names.take(pa.array(word[first + i])) for i in range(size)]
        counts = np.append(counts, np.ones(other.sum(), np.int64))
        return size, np.append(codes, codes[number[other]]), counts, languages.dictionary.take(pa.array(language[first])), parts

    # For every place the code of the phrase that begins there, and whether it is known.
    codes, now = word_codes, _is_known(known, word_codes)
    then = _is_known(before, word_codes) if before is not None else np.zeros(len(word), bool)
    if spell:
        yield 0, seeds, np.bincount(language, minlength=len(seeds)), languages.dictionary, []
        yield spelled(np.flatnonzero(now), codes[now], 1)
    elif before is None:
        yield 1, *np.unique(codes, return_counts=True), None, None
    for size in range(2, LONGEST + 1):
        if len(word) < size:
            return
        whole = piece[: 1 - size] == piece[size - 1 :]
        now, then = whole & now[:-1] & now[1:], whole & then[:-1] & then[1:]
        at = np.flatnonzero(now)
        own = mix(codes[at] * np.uint64(BASE) + word_codes[at + size - 1])
        fresh = ~then[at]
        now[at] = _is_known(known, own)
        if spell:
            yield spelled(at[now[at]], own[now[at]], size)
        else:
            yield size, *np.unique(own[fresh], return_counts=True), None, None
        if before is not None:
            then[at] &= _is_known(before, own)
        codes = np.zeros(len(now), np.uint64)
        codes[at] = own


def _unpack(maps: list[bytes | None]) -> list[np.ndarray | None]:
    return [np.frombuffer(zstandard.decompress(bits), np.uint8) if bits is not None else None for bits in maps]


def _pack(bits: np.ndarray | None) -> bytes | None:
    return zstandard.compress(bits.tobytes()) if bits is not None else None


def _count(docs: DataFrame, known: np.ndarray | None, before: np.ndarray | None, at_least: int) -> DataFrame:
    """(code, size) of the phrases that the bit maps ask for and that occur often enough."""
    maps = [_pack(known), _pack(before)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _unpack(maps)
        for batch in by_size(batches, 1, STEP):
            for size, codes, counts, _, _ in _count_batch(batch, *bits, spell=False):
                sizes = pa.array(np.full(len(codes), size, np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), sizes, pa.array(counts)], ["code", "size", "n"])

    counted = docs.mapInArrow(run, "code long, size int, n long")
    return counted.groupBy("code", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least).select("code", "size")


def _spell(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, phrase, size, n): all occurrences of the phrases in the bit map, and as size 0 of all words."""
    packed = [_pack(frequent)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (bits,) = _unpack(packed)
        for batch in by_size(batches, 1, STEP):
            for size, codes, counts, languages, words in _count_batch(batch, bits, None, spell=True):
                phrases = pc.binary_join_element_wise(*words, SPACE) if words else pa.array([b""] * len(codes), pa.large_binary())
                sizes = pa.array(np.full(len(codes), size, np.int32))
                columns = [languages, phrases.cast(pa.string()), sizes, pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    counted = docs.mapInArrow(run, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _mark(known: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """The bit map with the phrases' codes added. The maps that meet on the driver have at most BITS bits together."""
    bit = F.col("code").bitwiseAND(BITS - 1) + 1
    maps = phrases.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)))
    marked = known.copy()
    for bucket, bits in maps.toLocalIterator():
        marked[(bucket - 1) * len(bits) : bucket * len(bits)] |= np.frombuffer(bits, np.uint8)
    return marked


def frequent_phrases(docs: DataFrame, at_least: int, text: str = "text", lang: str = "lang", sample: float = SAMPLE) -> DataFrame:
    """(lang, phrase, size, n): every phrase of up to four words that occurs ``at_least`` times in its language.

    Texts fall into pieces at ``.,;:!?`` and line breaks, pieces into words at spaces and tabs; A-Z
    count as a-z, and phrases don't cross pieces. n counts all occurrences in all rows, repeated rows
    and overlaps included. The phrase of size 0 stands for all words of a language. Null languages
    are ``und``; null and empty texts have no words; an empty table gives an empty one; very long
    texts are counted whole. Other columns are ignored. The sample changes the work, not the result.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    nothing = np.zeros(BITS // 8, np.uint8)
    proposed = _count(rows.sample(sample, 1), None, None, SAMPLE_OCCURRENCES)
    before, known, frequent = None, _mark(nothing, proposed.where(F.col("size") < LONGEST)), nothing
    while before is None or not np.array_equal(before, known):
        found = stored(_count(rows, known, before, at_least), "phrase_codes")
        frequent = _mark(frequent, found)
        before, known = known, _mark(known, found.where(F.col("size") < LONGEST))
    return stored(_spell(rows, frequent).where((F.col("n") >= at_least) | (F.col("size") == 0)), "phrases")


def collocations(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the frequent phrases of two or more words that stand for themselves.

    ``phrases`` is a result of :func:`frequent_phrases`. A phrase that occurs a times falls into two
    parts that occur l and r times; it scores floor(2000000 a / (l + r)) at the cut where that is
    lowest, the first of equal ones. Left out are phrases inside a longer one that is frequent and
    makes up 80 % of their occurrences.
    """
    several = phrases.where("size > 1")
    exact = "CAST({} AS DECIMAL(20, 0))".format
    cuts = several.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - size)")})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr(f"({exact('a')} * 2000000) div ({exact('l')} + {exact('r')})").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("lowest"))
    parts = "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    inside = several.where("size > 2").withColumn("words", F.split("phrase", " ")).select("lang", F.explode(F.expr(parts)).alias("phrase"), "n")
    longer = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR {exact('longer')} * 100 < {exact('a')} * 80")
    return own.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")


def document_collocations(spark: SparkSession, tables_dir: str, at_least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language in the documents, with the number of all its words."""
    phrases = frequent_phrases(read_table(spark, tables_dir, "documents"), at_least)
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(phrases).withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= top)
    words = phrases.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
