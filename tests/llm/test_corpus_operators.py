"""Corpus operators on small made-up rows, against plain readings of what they promise."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkmeans.llm import byte_bpe, surrogates, toxicity
from sparkmeans.llm.batches import by_size, release_memory, released, releasing
from sparkmeans.llm.chat_format import rotate_perspectives
from sparkmeans.llm.decontaminate import benchmark_passages
from sparkmeans.llm.exact_dedup import exact_duplicates
from sparkmeans.llm.licenses import full_texts, license_files
from sparkmeans.llm.ngram_join import Sketches, ngram_components, parity_sketch, possible_links, possible_matches
from sparkmeans.llm.separator_scan import scan_separators, token_file_blocks
from sparkmeans.llm.surrogates import replace_personal_data
from sparkmeans.llm.url_filter import SITE_RULES, judge_urls, rule_table

DOCS = "doc_id long, text string"
# Invented texts with nulls, repeated rows and ids, white space only and non-Latin letters.
ODD = [(1, "a b"), (2, "a b"), (2, "a b"), (3, None), (4, ""), (5, " \t\n"), (None, "a b"), (6, "É é"), (6, "other")]


def plain(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def words(n: int, start: int = 0) -> list[str]:
    return [f"w{i}" for i in range(start, start + n)]


def test_exact_duplicates_keep_one_row_of_each_text(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ODD], DOCS + ", kept string")
    rows = exact_duplicates(docs).collect()
    texts = Counter(r[1] or "" for r in ODD)
    assert len(rows) == len(ODD)
    assert Counter(r["text"] or "" for r in rows if r["kept"]) == {t: 1 for t in texts}
    for r in rows:
        same = [d for d, t in ODD if (t or "") == (r["text"] or "") and d is not None]
        assert (r["keep_id"], r["group_size"]) == (max(same), texts[r["text"] or ""])
        assert r["text_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
    smallest = exact_duplicates(docs, keep="smallest").where("kept and text = 'a b'").collect()
    assert [r["doc_id"] for r in smallest] == [1]


def similar(a: set, b: set) -> bool:
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def test_ngram_components_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(5)
    rows = list(ODD)
    for i in range(60):
        text = words(int(draw.integers(1, 90)), int(draw.integers(0, 3)) * 100)
        rows.append((100 + i, " ".join(text)))
        for _ in range(int(draw.integers(0, 3))):
            text[int(draw.integers(len(text)))] = "new"
        rows.append((200 + i, "  ".join(text).upper()))
    sets = []
    for _, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if similar(sets[i], sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None]
        expected.append((doc_id, len(sets[i]), min(ids)))
    assert plain(ngram_components(spark.createDataFrame(rows, DOCS))) == sorted(expected, key=str)


def test_sketches_rule_out_no_link_and_most_other_pairs():
    draw = np.random.default_rng(8)
    sets, groups = [], []
    for group in range(40):
        size = int(draw.integers(1, 700))
        first = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        for changed in (0.0, 0.05, 0.12, 0.25, 1.0):
            new = int(size * changed)
            more = draw.integers(0, 1 << 63, new + int(draw.integers(0, size // 4 + 1)), dtype=np.uint64)
            sets.append(np.unique(np.concatenate([first[new:], more])))
            groups.append(group)
    kept = [i for i, s in enumerate(sets) if len(s)]
    sets, groups = [sets[i] for i in kept], np.array([groups[i] for i in kept])
    sketches = Sketches([parity_sketch(s) for s in sets], np.array([len(s) for s in sets]), 75)
    a, b = map(np.ravel, np.indices((len(sets), len(sets))))
    shared = np.array([len(np.intersect1d(sets[i], sets[j])) for i, j in zip(a, b, strict=True)])
    links = 100 * shared >= 75 * (sketches.sizes[a] + sketches.sizes[b] - shared)
    passed = sketches.may_link(a, b)
    assert passed[links].all()
    large = np.minimum(sketches.sizes[a], sketches.sizes[b]) > 50
    assert not passed[large & (shared == 0)].any()
    labels = possible_links(groups, sketches)
    within = passed & (groups[a] == groups[b])
    assert (labels[a[within]] == labels[b[within]]).all()
    assert (groups[labels] == groups).all()


def test_texts_to_compare_are_found_without_moving_the_others(spark):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) hash")
    found = possible_matches(rows, rows.where("id % 100 = 0"))
    ids = {r["id"] for r in found.collect()}
    assert found.columns == rows.columns
    assert ids >= set(range(0, 20_000, 100)) and len(ids) < 210
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_ngram_components_of_texts_that_share_an_id_or_have_none(spark):
    rows = [(i, " ".join(words(40, n * 100))) for n, i in enumerate([5] * 12 + [None] * 12)]
    rows += [(100 + n, text + " more") for n, (_, text) in enumerate(rows)]
    found = {r["doc_id"]: r["component_id"] for r in ngram_components(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[100 + n] for n in range(12)] == [5] * 12
    without = ngram_components(spark.createDataFrame(rows, DOCS)).where("doc_id is null").collect()
    assert sorted(r["component_id"] for r in without) == list(range(112, 124))


def test_bpe_equals_the_tokenizer_and_decodes_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [*ODD, (7, "it's <|endoftext|>  !!<|endoftext|> x\u0085 日本語 \U0001f600"), (8, "!" * 9000 + " " * 9000 + "y")]
    content = byte_bpe.read_tokenizer(path)
    found = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(rows, DOCS), content), content)
    expected = [(d, tokenizer.encode(t or "", add_special_tokens=False).ids, t or "") for d, t in rows]
    assert plain(found) == sorted(expected, key=str)


def test_edited_benchmark_passages_are_found_and_other_texts_are_not(spark):
    item = words(40)
    edited = ["x", *item[:9], "other", *item[10:25], *item[26:], "y"]
    rows = [(1, " ".join(["before", *item, "after"]).upper()), (2, " ".join(edited)), (3, " ".join(item[:15])), *ODD[3:6]]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    assert plain(benchmark_passages(spark.createDataFrame(rows, DOCS), items)) == [(1, 7, 1, 0), (2, 7, 1, 2)]


@pytest.mark.parametrize("length", [20, 59, 120])
def test_nearly_all_copies_with_every_allowed_edit_are_found(spark, length):
    draws = np.random.default_rng(length)
    items = [[f"i{n}x{w}" for w in range(length)] for n in range(150)]
    docs, expected = [], set()
    for n, item in enumerate(items):
        copy = list(item)
        for kind in draws.integers(0, 3, length // 5) if n % 3 else [0] * (length // 5):
            at = int(draws.integers(len(copy)))
            copy[at : at + int(kind > 0)] = ["new"] * int(kind < 2)
        docs.append((n, " ".join([*words(30), *copy, *words(30)])))
        # The fewest edits from the item to any part of the text, by the plain recurrence.
        text = np.array(docs[-1][1].split())
        above = np.zeros(len(text) + 1, int)
        for i, word in enumerate(item):
            row = np.minimum(above + 1, np.append(i + 1, above[:-1] + (text != word)))
            above = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
        if above.min() <= length // 5:
            expected.add((n, n))
    table = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string")
    found = {(r[0], r[1]) for r in benchmark_passages(spark.createDataFrame(docs, DOCS), table).collect()}
    assert len(expected) == 150 and found <= expected
    assert len(found) >= 0.97 * len(expected)


def test_toxicity_on_texts_that_were_not_learnt(spark):
    # Invented filler with two made-up insults.
    draw = np.random.default_rng(1)
    filler = ["".join(draw.choice(list("abdeilnorst"), 6)) for _ in range(300)]
    texts, toxic = [], []
    for i in range(300):
        text = list(draw.choice(filler, 60))
        if i % 3 == 0:
            text[5:40:9] = ["zugwump", "quaxfink", "zugwump", "quaxfink"]
        texts.append(" ".join(text))
        toxic.append(i % 3 == 0)
    model = toxicity.fit(texts[:200], toxic[:200])
    rows = [(i, texts[i]) for i in range(200, 300)] + [(-1, None), (-2, ""), (-3, " \n")]
    scores = dict(plain(toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), model).select("doc_id", "toxicity")))
    right = sum((scores[i] >= 0.5) == toxic[i] for i in range(200, 300))
    assert right >= 95
    assert [scores[-1], scores[-2], scores[-3]] == [0, 0, 0]
    assert toxicity.fit(["a"], [True]) is None


def test_toxicity_reads_all_of_a_text_without_spaces(spark):
    # Invented strings of Japanese letters with a made-up insult, always after the first 300 bytes.
    draw = np.random.default_rng(2)
    kana = [chr(c) for c in range(0x3042, 0x3082)]
    texts, toxic = [], [i % 3 == 0 for i in range(300)]
    for bad in toxic:
        text = draw.choice(kana, 300).tolist()
        for at in (110, 170, 230, 290) if bad else ():
            text[at : at + 8] = "罵倒愚鈍馬鹿野郎"
        texts.append("".join(text))
    model = toxicity.fit(texts[:200], toxic[:200])
    docs = spark.createDataFrame(list(enumerate(texts))[200:], DOCS)
    scores = dict(plain(toxicity.score_toxicity(docs, model).select("doc_id", "toxicity")))
    assert sum((scores[i] >= 0.5) == toxic[i] for i in range(200, 300)) >= 95


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.net/fr/#a": ("x.net", "/fr/", "net/fr/", "block"),
        "http://x.net/de/": ("x.net", "/de/", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "x.com/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, rule string")
    found = judge_urls(pages, rule_table(spark, SITE_RULES)).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == urls


def test_every_speaker_has_a_view_with_its_own_words_unmasked(spark):
    turns = [(1, 0, "ann", "hi <|end|>"), (1, 1, "bob", "yo"), (1, 1, "bob", "yo"), (1, 2, "system", None), (None, None, None, "x")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    learnt = {}
    for r in rows:
        at, said = 0, []
        for run in r["mask"]:
            said += [r["dialogue"][at : at + run["chars"]]] * run["train"]
            at += run["chars"]
        assert at == len(r["dialogue"])
        learnt[r["conv_id"], r["assistant"]] = "".join(said)
    end = "<|end|>\n"
    assert learnt == {(1, "ann"): "hi < |end|>" + end, (1, "bob"): ("yo" + end) * 2, (None, "unknown"): "x" + end}


def test_later_pieces_show_all_participants_what_came_before(spark):
    # Invented turns: cat speaks only once, at the start.
    turns = [(1, 0, "system", "rules"), (1, 1, "cat", "t1")] + [(1, n, ["ann", "bob"][n % 2], f"t{n}") for n in range(2, 10)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {(r["part"], r["assistant"]): r for r in rotate_perspectives(table, part_turns=4, context_turns=2).collect()}
    assert set(rows) == {(part, who) for part in range(3) for who in ("ann", "bob", "cat")}
    seen = rows[2, "ann"]
    end = "<|end|>\n"
    before = f"<|system|>rules{end}<|assistant|>t6{end}<|user|>bob: t7{end}"
    assert seen["dialogue"] == f"{before}<|assistant|>t8{end}<|user|>bob: t9{end}"
    assert sum(m["chars"] for m in seen["mask"] if m["train"]) == len("t8" + end)
    assert not any(m["train"] for m in rows[2, "cat"]["mask"]) and seen["n_turns"] == 2


@pytest.mark.parametrize("size", [2, 6, 64])
def test_separators_are_found_wherever_blocks_end(spark, tmp_path, size):
    documents = [[1, 2, 3], [], [4], list(range(10, 40)), [5, 6]]
    tokens = np.array([t for d in documents for t in [*d, 9]][:-1], "<u2")
    (tmp_path / "tokens.bin").write_bytes(tokens.tobytes())
    found = plain(scan_separators(token_file_blocks(spark, str(tmp_path), size), 9).select("document", "start", "n_tokens"))
    starts = np.cumsum([0] + [len(d) + 1 for d in documents])
    assert found == sorted(((i, int(starts[i]), len(d)) for i, d in enumerate(documents)), key=str)


def test_files_inherit_the_nearest_folders_licence(spark):
    mit, apache = "Released under the MIT License.", "x\nLicensed under the Apache License, Version 2.0.\ny"
    files = [("LICENSE", mit), ("a/b/COPYING", apache), ("a/b/c/x.py", "code"), ("a/y.py", None), ("a/b/z.py", mit), (None, "x")]
    found = {r["path"]: (r["licence"], r["inherited_from"]) for r in license_files(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a/b/c/x.py"] == ("Apache-2.0", "a/b")
    assert (found["a/y.py"], found["a/b/z.py"], found[None]) == (("MIT", ""), ("MIT", None), ("MIT", ""))


def test_full_licence_texts_and_wrapped_notices_are_recognized(spark):
    # The copyright lines and the code are invented.
    texts = dict(reversed(full_texts()))
    files = [(f"{name}/COPYING", "Copyright (c) 2020 Ann Berg\n\n" + text.replace("\n", "\r\n")) for name, text in texts.items()]
    files += [(f"{name}/sub/x.py", "code") for name in texts]
    header = "\n".join(" * " + line for line in texts["MIT"].splitlines())
    files += [("mit.c", f"/*\n * Sums.\n *\n{header}\n */\nint a;"), ("gpl.py", "\n".join("# " + t for t in dict(full_texts())["GPL-3.0"].splitlines()))]
    files += [("wrapped.txt", "Sums.\n\nThis work is licensed under the GNU\nGeneral Public License, version 3.\n\nMore.")]
    found = {r["path"]: r["licence"] for r in license_files(spark.createDataFrame(files, "path string, text string")).collect()}
    expected = {f"{name}/{file}": name for name in texts for file in ("COPYING", "sub/x.py")}
    assert found == expected | {"mit.c": "MIT", "gpl.py": "GPL-3.0", "wrapped.txt": "GPL-3.0"}


def test_surrogates_keep_identity_form_and_distinctness(spark):
    # Invented people and numbers.
    rows = [(i, f"mail p{i}@example.com or P{i}@example.com, 10.0.{i}.1 end") for i in range(200)]
    rows += [(900, "Mrs. Anna Berg and Mr Berg"), (901, None), (902, ""), (902, "")]
    found = dict(plain(replace_personal_data(spark.createDataFrame(rows, DOCS), "key").select("doc_id", "text")))
    real = {w.strip(",").lower() for _, t in rows for w in (t or "").split() if "@" in w or "10.0" in w}
    new = [[w.strip(",").lower() for w in found[i].split() if "@" in w or w.count(".") == 3] for i in range(200)]
    assert all(a == b for a, b, _ in new)
    assert len({a for a, *_ in new}) == len({n[2] for n in new}) == 200
    assert not real & {w for n in new for w in n}
    name = found[900].split()
    assert (name[0], name[3], name[4]) == ("Mrs.", "and", "Mr") and name[2] == name[5] != "Berg"
    assert found[901] is None and found[902] == ""


def test_surnames_do_not_run_out(spark, monkeypatch):
    # Invented people, more than there are names of four syllables.
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba", "den"])
    people = [(f"Mr {a}{b}son",) for a in "BCDFGH" for b in ["al", "er", "il", "on", "ur"]]
    found = surrogates.surrogate_table(spark.createDataFrame(people, "value string"), "key").collect()
    assert len({r["surrogate"] for r in found}) == len(people)


def test_given_names_are_identities_of_their_own(spark):
    # Invented people, more than there are given names to choose from.
    people = [f"Mr {a}{b} Smith" for a in "BCDFG" for b in ["al", "er", "il", "on", "ur"]]
    people += ["Mrs Anna Berg", "Mrs. Anna Berg", "Ms Anna Smith", "Mr Smith"]
    table = surrogates.surrogate_table(spark.createDataFrame([(p,) for p in people], "value string"), "key")
    found = {r["value"]: r["surrogate"].split() for r in table.collect()}
    assert len({tuple(found[p]) for p in people[:25]}) == 25
    assert found["Mrs Anna Berg"][1:] == found["Mrs. Anna Berg"][1:]
    assert found["Ms Anna Smith"][1] == found["Mrs Anna Berg"][1]
    assert found["Mr Smith"] == ["Mr", found["Mr Bal Smith"][2]]


def test_whole_names_are_replaced_and_plain_numbers_are_not(spark):
    # Invented people and numbers.
    texts = ["Mr McDonald's dog", "Frau Müller-Schmidt kam", "Mrs O'Brien left", "Mr Smith NASA"]
    plain_numbers = ["10 000 000 people", "12 500 000 people", "2019-2020 2021", "call 030 123 4567 now"]
    docs = spark.createDataFrame(list(enumerate(texts + plain_numbers)), DOCS)
    found = [t for _, t, _ in plain(replace_personal_data(docs, "key"))]
    for text, part in zip(found, ["Donald", "Schmidt", "Brien", "Smith"]):
        assert part.lower() not in text.lower()
    assert found[0].endswith("'s dog") and found[1].endswith(" kam") and found[2].endswith(" left")
    assert found[3].endswith(" NASA") and found[4:7] == plain_numbers[:3] and found[7] != plain_numbers[3]


def test_bpe_of_many_small_blocks_equals_that_of_one(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 300)
    monkeypatch.setattr(byte_bpe, "ANSWERS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(f"id {i}", " ".join(words(i % 40, i % 7)) + " \0 é") for i in range(120)]
    docs = spark.createDataFrame(rows, "name string, text string").repartition(3)
    found = byte_bpe.encode(docs, byte_bpe.read_tokenizer(path), doc_id="name")
    tokenizer = Tokenizer.from_file(path)
    assert plain(found) == sorted(((n, tokenizer.encode(t, add_special_tokens=False).ids) for n, t in rows), key=str)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (exact_duplicates(docs), ngram_components(docs), benchmark_passages(docs, items), replace_personal_data(docs, "k")):
        assert found.count() == 0


def resident_mb() -> float:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_tasks_give_their_memory_back():
    kept = []

    def use(_=None) -> float:
        """Takes 200 MB and, above them, a little that stays, so that the allocator can't shrink by itself."""
        taken = [b"x" * n for n in range(48_000, 52_000)]
        kept.append(b"x" * len(taken) * 10)
        return resident_mb()

    def task(batches):
        for batch in by_size(batches, 0):
            most.append(use())
            yield batch

    # What earlier tests have freed would otherwise be taken first.
    release_memory()
    most, before = [], resident_mb()
    batch = pa.RecordBatch.from_pydict({"text": ["a", None]})
    assert list(releasing(task)(iter([batch]))) == [batch]
    assert most[0] > before + 150 and resident_mb() < before + 50
    assert released(use, None) > before + 150 and resident_mb() < before + 50
