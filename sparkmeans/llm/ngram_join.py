"""Texts whose word n-grams overlap by a given Jaccard similarity, found without comparing all pairs.

Two sets of sizes a and b with a similarity of at least t differ in at most
(a + b)(1 - t) / (1 + t) elements. Hash the universe of n-grams into more
segments than that, and the sets must agree on at least one whole segment: the
pigeonhole principle. So a set is looked up under the hashes of its segments.

Segments depend on the size band, as larger sets may differ in more elements;
a set near the top of its band is also looked up under the next one. Which
segments to use is a matter of cost. In small sets a segment would hold a
single n-gram that hundreds of texts share, so there fewer, larger segments
are used, each also with every one element left out: agreement up to one
deletion counts for two segments. In large sets there are more segments than
needed, and each set uses its cheapest ones, in an order on which all sets
agree: first those without very common n-grams, then those with the most
n-grams. A passage that many texts share thus rarely fills a whole segment.

What agrees on a segment need not be similar. So every set has a sketch of
about one bit for each n-gram: the parities of how many n-grams fall on each
bit. Sets that differ in d elements differ in at most d bits, which rules out
nearly all pairs that are no links and none that is. What is left forms groups;
in each, the sets themselves are compared exactly, and only links that hold are
followed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.llm.batches import by_size, released, releasing
from sparkmeans.llm.components import connected_components
from sparkmeans.llm.storage import stored
from sparkmeans.llm.word_hashes import mix, shingle_sets
from sparkmeans.sources.tables import read_table

#: Largest set size of each band, and below SMALL how many segments with one-element deletions it has.
BANDS = [6, *(7 * 2**i - 1 for i in range(1, 30))]
DELETIONS = {6: 1, 13: 2}
#: Segments of larger sets, as a multiple of those needed.
SPARE = 1.4
#: Counters of the n-gram frequency sketch.
SLOTS = 1 << 22
SLOT_SHIFT = np.uint64(42)
#: Bits of the filter by which texts are found that may be candidates, kept in whole numbers of 64 bits.
FILTER_BITS = 1 << 25
#: About how many n-grams the sets have that are compared at once, and above how many a group is compared in parts.
TASK_NGRAMS, WHOLE_NGRAMS = 500_000, 3_000_000
#: Largest number of sets with the same key that are told apart by their sketches; more are all compared exactly.
SKETCHED = 1000
#: About how many n-grams the sets have whose sketches are compared at once (an eighth as many bytes).
TASK_BITS = 25_000_000


def most_different(a: int, b: int, percent: int) -> int:
    """In how many elements sets of these sizes may differ at that similarity."""
    return (a + b) * (100 - percent) // (100 + percent)


def segment_keys(ngrams: np.ndarray, cost: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set is looked up; similar sets share at least one."""
    size = len(ngrams)
    tokens = mix(ngrams ^ np.uint64(0x5851F42D4C957F2D))
    own = int(np.searchsorted(BANDS, size))
    keys = []
    for band in (own, own + 1):
        largest = min(size * 100 // percent, BANDS[band])
        if band > own and largest <= BANDS[own]:
            continue
        salt = np.uint64((band + 1) * 0x2545F4914F6CDD1D % (1 << 64))
        few = DELETIONS.get(BANDS[band])
        segments = few or int(SPARE * (most_different(BANDS[band], BANDS[band], percent) + 1))
        of = (ngrams % np.uint64(segments)).astype(np.int64)
        order = np.argsort(of, kind="stable")
        used, first = np.unique(of[order], return_index=True)
        label = mix(used.astype(np.uint64) + salt)
        sums = np.add.reduceat(tokens[order], first)
        if few:
            whole = np.zeros(segments, np.uint64)
            whole[used] = sums
            every = mix(np.arange(segments, dtype=np.uint64) + salt)
            keys.append(mix(whole + every))
            if most_different(size, largest, percent):
                keys.append(mix(whole[of] - tokens + every[of]))
            continue
        needed = most_different(size, largest, percent) + 1
        found = mix(sums + label)
        held = np.minimum(np.diff(np.append(first, size)), 15).astype(np.uint64)
        common = np.minimum.reduceat(cost[order], first).astype(np.uint64)
        rank = (common << np.uint64(58)) | ((np.uint64(15) - held) << np.uint64(54)) | (found >> np.uint64(10))
        if len(found) > needed:
            found = found[np.argpartition(rank, needed - 1)[:needed]]
        elif len(found) < needed:
            empty = np.setdiff1d(np.arange(segments), used)[: needed - len(found)]
            keys.append(mix(mix(empty.astype(np.uint64) + salt)))
        keys.append(found)
    return np.concatenate(keys)


def set_id(ngrams: np.ndarray) -> int:
    """One number for a set of n-grams, as a signed 64-bit value."""
    total = mix(np.add.reduce(mix(ngrams), keepdims=True) + np.uint64(len(ngrams)))
    return int(total.view(np.int64)[0])


def parity_sketch(ngrams: np.ndarray) -> bytes:
    """Parities of how many n-grams fall on each bit; there are 64 bits or the next power of two above their number."""
    bits = max(64, 1 << (len(ngrams) - 1).bit_length())
    falls = ((ngrams >> np.uint64(20)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(falls, minlength=bits) & 1).astype(bool), bitorder="little").tobytes()


class Sketches:
    """Parity sketches of many sets, for comparing many pairs at once."""

    def __init__(self, sketches: list[bytes], sizes: np.ndarray, percent: int) -> None:
        self.sizes, self.percent = sizes, percent
        self.words = np.frombuffer(b"".join(sketches), np.uint64)
        self.widths = np.array([len(s) // 8 for s in sketches], np.int64)
        self.begins = np.cumsum(self.widths) - self.widths

    def _read(self, which: np.ndarray, width: int) -> np.ndarray:
        """Sketches of ``width`` words or twice as many, which are folded to that width."""
        steps = np.arange(width)
        found = self.words[self.begins[which][:, None] + steps]
        wide = np.flatnonzero(self.widths[which] > width)
        found[wide] ^= self.words[self.begins[which[wide]][:, None] + width + steps]
        return found

    def may_link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """False for pairs that differ in too many elements to be links."""
        low, high = np.minimum(self.sizes[a], self.sizes[b]), np.maximum(self.sizes[a], self.sizes[b])
        passed = 100 * low >= self.percent * high
        allowed = (low + high) * (100 - self.percent) // (100 + self.percent)
        widths = np.minimum(self.widths[a], self.widths[b])
        # Below a similarity of one half, sketches may differ in width by more than one fold.
        passed_widths = passed & (np.maximum(self.widths[a], self.widths[b]) <= 2 * widths)
        for width in np.unique(widths[passed_widths]).tolist():
            rows = np.flatnonzero(passed_widths & (widths == width))
            for part in np.array_split(rows, len(rows) * width // (1 << 20) + 1):
                bits = np.bitwise_count(self._read(a[part], width) ^ self._read(b[part], width))
                passed[part] = bits.sum(axis=1, dtype=np.int64) <= allowed[part]
        return passed


def possible_links(groups: np.ndarray, sketches: Sketches) -> np.ndarray:
    """For each row a row of its group, the same for all that possible links connect.

    ``groups`` numbers the rows' groups from 0. In every step one row of each unfinished group
    is compared with all those that nothing is connected with yet.
    """
    labels, compared = np.full(len(groups), -1), np.zeros(len(groups), bool)
    rows, pivots = np.arange(len(groups)), np.empty(groups.max(initial=-1) + 1, np.int64)
    while len(rows):
        waiting = rows[~compared[rows]]
        waiting = waiting[np.lexsort((labels[waiting] < 0, groups[waiting]))]
        pivot = waiting[np.unique(groups[waiting], return_index=True)[1]]
        labels[pivot] = np.where(labels[pivot] < 0, pivot, labels[pivot])
        compared[pivot] = True
        pivots[groups[pivot]] = pivot
        free = rows[labels[rows] < 0]
        against = pivots[groups[free]]
        near = sketches.may_link(against, free)
        labels[free[near]] = labels[against[near]]
        unfinished = np.unique(groups[free[~near]])
        rows = rows[np.isin(groups[rows], unfinished)]
    return labels


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """Per text (id, n, set, hash, sketch); and per task the counters (slot, n) that stand out, with a null set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = ["id", "n", "set", "slot", "hash", "sketch"], np.zeros(SLOTS, np.int32)
        for batch in by_size(batches, 1):
            sets = shingle_sets(batch.column(1), words)
            for ngrams in sets:
                counts[(ngrams >> SLOT_SHIFT).astype(np.int64)] += 1
            ids = pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            sketches = pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.binary())
            columns = [batch.column(0), sizes, ids, pa.nulls(len(sets), pa.int64()), batch.column(2), sketches]
            yield pa.RecordBatch.from_arrays(columns, names)
        mean = counts.mean()
        slots = np.flatnonzero(counts > 1 + mean + 5 * np.sqrt(mean))
        none = pa.nulls(len(slots), pa.int64())
        columns = [none, pa.array(counts[slots].astype(np.int64)), none, pa.array(slots), none, pa.nulls(len(slots), pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)

    hashed = docs.select("id", "text", F.xxhash64("text").alias("hash"))
    return hashed.mapInArrow(releasing(read), "id long, n long, set long, slot long, hash long, sketch binary")


def _costs(summaries: DataFrame) -> np.ndarray:
    """For every counter how common its n-grams are: 0 for most, then the logarithm of the count."""
    heavy = summaries.where("slot is not null").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    costs = np.zeros(SLOTS, np.uint8)
    costs[heavy["slot"].to_numpy(np.int64)] = np.log2(heavy["n"].to_numpy(np.float64) + 1).astype(np.uint8)
    return costs


def _keys(docs: DataFrame, words: int, percent: int, costs: np.ndarray) -> DataFrame:
    """(key, set) for every key under which a set is looked up; a task gives each set once."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in by_size(batches, 1):
            ids, keys = [], []
            for ngrams in shingle_sets(batch.column(1), words):
                if len(ngrams) and (own := set_id(ngrams)) not in seen:
                    seen.add(own)
                    cost = costs[(ngrams >> SLOT_SHIFT).astype(np.int64)]
                    keys.append(np.unique(segment_keys(ngrams, cost, percent)))
                    ids.append(np.full(len(keys[-1]), own, np.int64))
            if ids:
                columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "set"])

    return docs.mapInArrow(releasing(look_up), "key long, set long")


def _candidates(keys: DataFrame, summaries: DataFrame, percent: int) -> DataFrame:
    """(a, b) that connect all sets which share a key and may be similar by their sketches."""
    same = Window.partitionBy("key")
    met = keys.select("key", "set", F.count(F.lit(1)).over(same).alias("n"), F.min("set").over(same).alias("least"))
    # Where too many sets share a key, each is a group of its own with the least of them.
    crowded = F.col("n") > SKETCHED
    met = met.where("n > 1").select("key", "set", F.when(crowded, F.col("set")).alias("own"), F.when(crowded, F.col("least")).alias("least"))
    groups = met.groupBy("key", "own").agg(F.sort_array(F.collect_set("set")).alias("sets"), F.first("least").alias("least"))
    groups = stored(groups.where("own <> least or size(sets) > 1").select("sets", "least").distinct(), "groups")

    sketches = summaries.where("set is not null").select("set", "n", "sketch").dropDuplicates(["set"])
    members = groups.where("least is null").select(F.xxhash64("sets").alias("group"), F.explode("sets").alias("set"))
    tasks = int((members.join(sketches.select("set", "n"), "set").agg(F.sum("n")).first()[0] or 0) // TASK_BITS) + 1
    parallel = max(tasks, keys.sparkSession.sparkContext.defaultParallelism)
    members = members.join(sketches, "set").withColumn("task", F.pmod("group", F.lit(parallel)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        groups = np.unique(rows["group"].to_numpy(), return_inverse=True)[1]
        labels = possible_links(groups, Sketches(rows["sketch"].tolist(), rows["n"].to_numpy(), percent))
        ids, joined = rows["set"].to_numpy(), labels != np.arange(len(rows))
        return pd.DataFrame({"a": ids[labels[joined]], "b": ids[joined]}).drop_duplicates()

    near = members.groupBy("task").applyInPandas(lambda rows: released(compare, rows), "a long, b long")
    return near.union(groups.where("least is not null").select("least", F.col("sets")[0]))


def links(sets: list[np.ndarray], groups: np.ndarray, asks: np.ndarray, percent: int) -> np.ndarray:
    """Compares the sets that ask with all others and returns labels, equal where links connect.

    There are no links between ``groups``, and a group is done once all of it is connected.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    begins = np.searchsorted(codes[order], np.arange(codes.max() + 2))
    holders, at = owner[order], np.concatenate([[0], np.cumsum(sizes)])
    labels, apart = np.arange(len(sets)), np.bincount(groups)
    for i in np.flatnonzero(asks):
        own = codes[at[i] : at[i + 1]]
        if apart[groups[i]] == 1:
            continue
        lengths = begins[own + 1] - begins[own]
        if lengths.max() < 2:
            continue
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        shared = np.bincount(holders[np.repeat(begins[own], lengths) + steps], minlength=len(sets))
        linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
        joined = np.unique(labels[linked])
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
            apart[groups[i]] -= len(joined) - 1
    return labels


def _compare(members: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) that connect the linked sets among rows (task, component, set, text, asks), task by task."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("asks", ascending=False).drop_duplicates("set")
        sets = shingle_sets(pa.array(rows["text"], pa.large_string()), words)
        ids = rows["set"].to_numpy()
        same = np.array([len(s) > 0 and set_id(s) == i for s, i in zip(sets, ids, strict=True)], bool)
        ids, sets = ids[same], [s for s, ok in zip(sets, same, strict=True) if ok]
        if len(sets) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        groups = np.unique(rows["component"].to_numpy()[same], return_inverse=True)[1]
        labels = links(sets, groups, rows["asks"].to_numpy()[same], percent)
        joined = labels != np.arange(len(sets))
        return pd.DataFrame({"a": ids[joined], "b": ids[labels[joined]]})

    members = members.select("task", "component", "set", "text", "asks")
    return members.groupBy("task").applyInPandas(lambda rows: released(compare, rows), "a long, b long")


def possible_matches(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``hash`` is among the ``wanted`` ones, and few others, found without moving any of them.

    Every task gets one bit for each remainder of a hash, however many hashes are wanted.
    """
    at = F.shiftright(F.pmod("hash", F.lit(FILTER_BITS)), 6)
    place = F.pmod("hash", F.lit(64)).cast("int")
    bits = wanted.select(at.alias("_at"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("_bit"))
    bits = F.broadcast(bits.groupBy("_at").agg(F.bit_or("_bit").alias("_bits")))
    return rows.join(bits, at == F.col("_at")).where(F.getbit("_bits", place) == 1).drop("_at", "_bits")


def similar_sets(docs: DataFrame, summaries: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, component) of the sets that have links, from docs (id, text) and their summaries."""
    keys = _keys(docs, words, percent, _costs(summaries))
    groups = connected_components(_candidates(keys, summaries, percent))

    # Ids may be null or shared by different texts, so a text is fetched by its hash, too.
    one = F.min(F.struct("id", "hash")).alias("one")
    chosen = summaries.where("set is not null").groupBy("set").agg(one, F.first("n").alias("n")).select("set", "n", "one.*")
    members = groups.withColumnRenamed("id", "set").join(chosen, "set")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / WHOLE_NGRAMS).alias("parts"))
    members = stored(members.join(sizes, "component"), "members")
    tasks = int((members.agg(F.sum("n")).first()[0] or 0) // TASK_NGRAMS) + 1
    tasks = max(tasks, docs.sparkSession.sparkContext.defaultParallelism)
    hashed = docs.select(F.col("id").alias("doc"), "text", F.xxhash64("text").alias("hash"))
    hashed = possible_matches(hashed, members).withColumnRenamed("hash", "doc_hash")
    texts = members.join(hashed, F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("doc_hash")))
    texts = stored(texts.select("component", "set", "parts", "text"), "candidates")

    def part(salt: int) -> F.Column:
        return F.pmod(F.xxhash64(F.lit(salt), "set"), F.col("parts")).cast("int")

    whole = F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("string")
    small = texts.where("parts <= 1").withColumn("task", whole).withColumn("asks", F.lit(True))
    found = stored(_compare(small, words, percent), "links")
    large = texts.where("parts > 1")
    if large.isEmpty():
        return connected_components(found)
    # Most links of a large group show when it is compared in parts, twice with other parts.
    for salt in (1, 2):
        mixed = large.withColumn("task", F.concat_ws("/", "component", part(salt))).withColumn("asks", F.lit(True))
        found = stored(found.union(_compare(mixed, words, percent)), "links")
    # What is still apart from the largest connected part of its group is compared with all of the group.
    known = connected_components(found).select(F.col("id").alias("set"), F.col("component").alias("label"))
    named = large.drop("text").join(known, "set", "left").withColumn("label", F.coalesce("label", "set"))
    counted = named.groupBy("component", "label").count()
    main = counted.groupBy("component").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    apart = named.join(main, "component").where("label <> main").select("component", "set", "parts")
    apart = stored(apart.distinct(), "apart")
    every = F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1))
    asking = apart.join(large.select("set", "text"), "set").select("*", part(3).alias("block"), F.lit(True).alias("asks"))
    blocks = apart.select("component", part(3).alias("block")).distinct()
    asked = large.join(blocks, "component").select("*", F.lit(False).alias("asks"), part(4).alias("against"))
    rest = asking.withColumn("against", every).unionByName(asked)
    rest = rest.withColumn("task", F.concat_ws("/", "component", "block", "against"))
    return connected_components(stored(found.union(_compare(rest, words, percent)), "links"))


def ngram_components(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5, percent: int = 75
) -> DataFrame:
    """The id, ``n_shingles`` and ``component_id`` of each row of ``docs``.

    Texts link when the distinct ``words``-grams they share make up at least ``percent`` percent
    of those either has; a component is what links connect, named after its smallest id. Words are
    separated by ASCII white space and compared without regard to the case of A-Z. A text of fewer
    words counts as one n-gram. Null texts and texts without words have none, link with nothing and
    are components of their own. Null ids are never the smallest unless there is no other. Repeated
    rows and equal texts share a component. Other input columns are ignored.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    summaries = stored(_summaries(plain, words), "sets")
    linked = similar_sets(plain, summaries, words, percent).withColumnRenamed("id", "set")
    rows = summaries.where("slot is null")
    sets = rows.where("set is not null").groupBy("set").agg(F.min("id").alias("least"))
    named = sets.join(linked, "set", "left").withColumn("component", F.coalesce("component", "set"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = named.join(least, "component").select("set", "component_id")
    return rows.join(of_set, "set", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its set of 5-word shingles and its near-duplicate component."""
    return ngram_components(read_table(spark, tables_dir, "documents"))
