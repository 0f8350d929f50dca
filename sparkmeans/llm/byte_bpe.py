"""Byte-level BPE over a table of distinct words.

BPE never merges across words, so a word has the same ids wherever it stands.
Spark splits the texts into words; each block of documents, of a bounded number
of bytes, keeps its own list of distinct words and, for every position, a number
into that list. The lists meet in one sorted table of words, where equal ones
are neighbours and are encoded once. The ids return to the blocks and are put in
place by position. No word has more than one row of that table for each block,
so even the most common one is a small part of it.

Decoding looks up each id's bytes in the vocabulary and joins them, without
leaving Spark's own functions.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from sparkmeans.llm.batches import by_size, released, releasing
from sparkmeans.sources.tables import read_table

#: Bytes of text in a block, and about how many words are answered at once.
BLOCK_BYTES, ANSWERS = 8 << 20, 200_000


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, which jobs carry to their executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _java_literal(text: str) -> str:
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)


def word_pattern(tokenizer: str) -> str:
    """A Java pattern for the words of a byte-level tokenizer with its usual splitting.

    Special tokens are words of their own, and other words end where one begins.
    """
    special = [_java_literal(t["content"]) for t in json.loads(tokenizer)["added_tokens"]]
    any_special = "|".join(sorted(special, key=len, reverse=True)) or "(?!)"
    space, mark = r"\p{IsWhite_Space}", r"[^\p{IsWhite_Space}\p{L}\p{N}]"
    return (
        rf"{any_special}|'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?(?:(?!{any_special}){mark})++"
        rf"|{space}+(?={any_special})|{space}+(?!\P{{IsWhite_Space}})|{space}+"
    )


def _squeeze(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed byte by byte: all lowest bytes first, which leaves the others nearly constant."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes)


def _restore(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _blocks(words: DataFrame) -> DataFrame:
    """(block, data) for every BLOCK_BYTES of (id, words, size): ids, words in each text, places in the word list, the list.

    They stay together in one column, so that both readers of the blocks share one shuffle.
    """

    def packed(batch: pa.RecordBatch) -> bytes:
        ids, lists, _ = batch.columns
        coded = lists.flatten().dictionary_encode()
        places = pa.array([_squeeze(coded.indices.to_numpy())], pa.binary())
        columns = [ids, pc.list_value_length(lists), places, coded.dictionary]
        columns = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        content = pa.RecordBatch.from_arrays(columns, ["ids", "counts", "places", "words"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, content.schema) as stream:
            stream.write_batch(content)
        return zstandard.ZstdCompressor(level=1).compress(sink.getvalue())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(by_size(batches, 2, BLOCK_BYTES)):
            yield pa.RecordBatch.from_pydict({"block": [(part << 32) + number], "data": [packed(batch)]})

    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return words.mapInArrow(releasing(pack), "block long, data binary").repartition(parts, "block")


def _unpack(data: pa.Scalar) -> pa.RecordBatch:
    with pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(data.as_buffer())) as stream:
        return stream.read_next_batch()


def _word_table(blocks: DataFrame) -> DataFrame:
    """(word, block, place) for every word of every block's list, equal words next to each other.

    The words of a block that go to the same partition travel compressed, in one row.
    """
    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for block, data in zip(*batch.columns, strict=True):
                words = _unpack(data)["words"].flatten().cast(pa.binary()).to_pylist()
                part = np.fromiter((zlib.crc32(w) % parts for w in words), np.int32, len(words))
                order = np.argsort(part, kind="stable")
                used, first = np.unique(part[order], return_index=True)
                rows = []
                for places in np.split(order, first[1:]) if len(words) else []:
                    some = [words[i] for i in places]
                    lengths = np.fromiter(map(len, some), np.uint32, len(some))
                    rows.append((_squeeze(np.diff(places, prepend=0)), _squeeze(lengths), packer.compress(b"".join(some))))
                places, lengths, spelled = zip(*rows, strict=True) if rows else ((), (), ())
                columns = [pa.array(used, pa.int32()), pa.repeat(block, len(rows))]
                columns += [pa.array(c, pa.binary()) for c in (places, lengths, spelled)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "places", "lengths", "words"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            for block, places, lengths, spelled in zip(*batch.columns[1:], strict=True):
                place = np.cumsum(_restore(places.as_py()), dtype=np.int64).astype(np.int32)
                ends = np.concatenate([[0], np.cumsum(_restore(lengths.as_py()))]).astype(np.int32)
                buffers = [pa.py_buffer(ends), pa.py_buffer(reader.decompress(spelled.as_py()))]
                columns = [pa.StringArray.from_buffers(len(place), *buffers), pa.repeat(block, len(place)), pa.array(place)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "block", "place"])

    dealt = blocks.mapInArrow(releasing(deal), "part int, block long, places binary, lengths binary, words binary")
    return dealt.repartitionById(parts, F.col("part")).mapInArrow(releasing(spell), "word string, block long, place int").sortWithinPartitions("word")


def _encode_words(table: DataFrame, tokenizer: str) -> DataFrame:
    """(asking, places, counts, tokens): the ids of words of a block's list, one word after the other, compressed."""

    def answers(block: np.ndarray, place: np.ndarray, ids: pa.ListArray) -> pa.RecordBatch:
        order = np.lexsort((place, block))
        block, place, ids = block[order], place[order], ids.take(pa.array(order))
        asking, first = np.unique(block, return_index=True)
        counts, tokens = pc.list_value_length(ids).to_numpy(), ids.flatten().to_numpy()
        at = np.concatenate([[0], np.cumsum(counts)])
        rows = []
        for start, stop in zip(first, [*first[1:], len(block)], strict=True):
            steps = np.diff(place[start:stop], prepend=0)
            rows.append([_squeeze(x) for x in (steps, counts[start:stop], tokens[at[start] : at[stop]])])
        columns = [pa.array(asking), *(pa.array(c, pa.binary()) for c in zip(*rows, strict=True))]
        return pa.RecordBatch.from_arrays(columns, ["asking", "places", "counts", "tokens"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder = Tokenizer.from_str(tokenizer)
        coder.no_truncation()
        coder.no_padding()
        last: dict[str, list[int]] = {}
        held, rows = [], 0
        for batch in batches:
            if not len(batch):
                continue
            coded = batch.column(0).dictionary_encode()
            words = coded.dictionary.to_pylist()
            new = [w for w in words if w not in last]
            ids = [f.ids for f in coder.encode_batch_fast(new, add_special_tokens=False)]
            found = last | dict(zip(new, ids, strict=True))
            lists = pa.array([found[w] for w in words], pa.list_(pa.int32())).take(coded.indices)
            last = {words[-1]: found[words[-1]]}
            held.append((batch.column(1).to_numpy(), batch.column(2).to_numpy(), lists))
            rows += len(batch)
            if rows >= ANSWERS:
                yield answers(*map(np.concatenate, list(zip(*held))[:2]), pa.concat_arrays([h[2] for h in held]))
                held, rows = [], 0
        if held:
            yield answers(*map(np.concatenate, list(zip(*held))[:2]), pa.concat_arrays([h[2] for h in held]))

    return table.mapInArrow(releasing(encode), "asking long, places binary, counts binary, tokens binary")


def _place(block: pa.Table, answers: pa.Table) -> pa.Table:
    """(id, tokens) of a block's texts, from the ids of the words in its list."""
    if not block.num_rows:
        raise ValueError("word lists came back to a block that isn't there; its input has changed meanwhile")
    content = _unpack(block["data"][0])
    ids, counts = content["ids"].flatten(), content["counts"].flatten().to_numpy()
    places = _restore(content["places"].flatten()[0].as_py())
    known = len(content["words"].flatten())
    none = [np.zeros(0, np.uint32)]
    place = np.concatenate([*none, *(np.cumsum(_restore(p), dtype=np.int64) for p in answers["places"].to_pylist())])
    lengths, tokens = (np.concatenate([*none, *map(_restore, answers[c].to_pylist())]) for c in ("counts", "tokens"))
    if len(place) != known:
        raise ValueError("a block's word list came back incomplete; its input has changed meanwhile")
    ends = pa.array(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), pa.int32())
    by_place = pa.ListArray.from_arrays(ends, pa.array(tokens.view(np.int32)))
    by_place = by_place.take(pa.array(np.argsort(place)))
    placed = by_place.take(pa.array(places))
    # A text's ids end where those of its last word do.
    ends = placed.offsets.take(pa.array(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])))
    return pa.table({"id": ids, "tokens": pa.ListArray.from_arrays(ends, placed.values)})


def encode(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(id, tokens) of each row of ``docs``: the ids of its whole text, without added special tokens.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file. Strings of special tokens in a
    text become those tokens. Null and empty texts have no tokens, an empty table gives an empty
    one; repeated rows and ids are encoded each, and ids may be null or of any type. Other columns
    are ignored. A very long text is a block of its own.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.regexp_extract_all(content, F.lit(word_pattern(tokenizer)), F.lit(0))
    source = docs.select(F.col(doc_id).alias("id"), words.alias("words"), F.octet_length(content).alias("size"))
    blocks = _blocks(source)
    answers = _encode_words(_word_table(blocks), tokenizer)
    placed = blocks.groupBy("block").cogroup(answers.groupBy("asking"))
    schema = StructType([source.schema["id"], StructField("tokens", ArrayType(IntegerType()))])
    return placed.applyInArrow(lambda block, answers: released(_place, block, answers), schema).withColumnRenamed("id", doc_id)


def vocabulary_bytes(tokenizer: str) -> list[bytes]:
    """The bytes of each id. Byte-level vocabularies write bytes as characters: printable ones as
    they are, the others, in order, as U+0100 and up."""
    content = json.loads(tokenizer)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in content["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def decode(encoded: DataFrame, tokenizer: str, tokens: str = "tokens") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ids, special tokens included.

    Ids beyond the vocabulary and null ones say nothing; bytes that aren't UTF-8 become U+FFFD. Null
    lists give empty texts. An input column called ``decoded`` is replaced.
    """
    # Bytes are written as the characters of Latin-1, and U+0100 stands between the pieces.
    spelled = "\u0100".join(piece.decode("latin-1") for piece in vocabulary_bytes(tokenizer))
    pieces = F.split(F.lit(spelled), "\u0100", -1)
    joined = F.array_join(F.transform(tokens, lambda token: F.get(pieces, token)), "")
    text = F.make_valid_utf8(F.encode(joined, "ISO-8859-1").cast("string"))
    return encoded.withColumn("decoded", F.coalesce(text, F.lit("")))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the text decoded from them."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode(read_table(spark, tables_dir, "documents"), tokenizer)
    return decode(encoded, tokenizer).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
