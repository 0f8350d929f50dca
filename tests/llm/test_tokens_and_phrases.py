"""Linear BPE, alignment of tokenizers and collocations, against plain versions over small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkmeans.llm import linear_bpe, phrases, token_alignment
from sparkmeans.llm.byte_bpe import read_tokenizer, vocabulary_bytes

DOCS = "doc_id string, text string, tokens string, links int, lang string"
# Invented texts: null, empty, white space only, special tokens' strings, other scripts, one long word.
TEXTS = [
    None,
    "",
    " \t\n ",
    "It's the 1st day, isn't it?\n\n  Yes.",
    "It's the 1st day, isn't it?\n\n  Yes.",
    "a <|endoftext|> b </s> <0x41>",
    "naïve Straße 東京都 🙂 é́ ▁ x",
    "▁",
    "ab" * 30_000 + " end",
    "tab\tand no-break space\r\n",
]


def folder(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(None if i == 3 else f"d{i}", t, "x", i, None) for i, t in enumerate(TEXTS)], DOCS)


def test_linear_bpe_encodes_words_as_merging_does():
    ranks = linear_bpe.parse_ranks(linear_bpe.read_ranks(folder("byte_bpe_multi_50k.tiktoken")))
    merging = tiktoken.Encoding("own", pat_str=linear_bpe.WORDS, mergeable_ranks=ranks, special_tokens={})
    coder, draw = linear_bpe.PairEncoder(ranks), random.Random(3)
    tokens = list(ranks)
    for i in range(6000):
        if i % 3 == 0:
            word = bytes(draw.randrange(256) for _ in range(draw.randrange(1, 40)))
        elif i % 3 == 1:
            word = b"".join(draw.choices(tokens, k=draw.randrange(1, 8)))
        else:
            word = bytes(draw.choices(b"aeinrst ", k=draw.randrange(1, 80)))
        assert coder.encode(word) == merging._core_bpe.encode_single_piece(word)


def test_linear_bpe_with_tokens_that_merges_do_not_lead_to():
    # "abc" can't be built from two tokens, so it stands only for a whole word.
    ranks = {bytes([i]): i for i in range(256)} | {b"abc": 256, b"de": 257, b"cde": 258}
    merging = tiktoken.Encoding("own", pat_str=r".+", mergeable_ranks=ranks, special_tokens={})
    coder = linear_bpe.PairEncoder(ranks)
    for word in (b"abc", b"abcabc", b"abcde", b"xabc", b"cdecde"):
        assert coder.encode(word) == merging._core_bpe.encode_single_piece(word)


def test_linear_bpe_of_texts_and_back(spark, docs):
    ranks = linear_bpe.read_ranks(folder("byte_bpe_multi_50k.tiktoken"))
    merging = tiktoken.Encoding(
        "own", pat_str=linear_bpe.WORDS, mergeable_ranks=linear_bpe.parse_ranks(ranks), special_tokens={}
    )
    rows = linear_bpe.decode(linear_bpe.encode(docs, ranks), ranks).collect()
    expected = [(None if i == 3 else f"d{i}", merging.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(TEXTS)]
    assert sorted(map(repr, expected)) == sorted(repr((r[0], r[1], bytes(r[2]))) for r in rows)
    assert linear_bpe.decode(linear_bpe.encode(docs.limit(0), ranks), ranks).collect() == []
    long = "ab" * 500_000 + " " * 2_000_000 + "end"
    assert b"".join(merging.decode_single_token_bytes(i) for i in linear_bpe.text_encoder(ranks).encode(long)) == long.encode()
    odd = spark.createDataFrame([([1, None, -5, 10**6], "old"), (None, "old")], "tokens array<int>, decoded string")
    one = next(t for t, r in linear_bpe.parse_ranks(ranks).items() if r == 1)
    assert [bytes(r["decoded"]) for r in linear_bpe.decode(odd, ranks).collect()] == [one, b""]


def test_galloping_finds_what_a_binary_search_finds():
    draw = np.random.default_rng(2)
    for size in (1, 2, 7, 100):
        among = np.unique(draw.integers(0, 150, size))
        wanted = draw.integers(0, among[-1] + 1, 60)
        for start in (np.zeros(60, np.int64), np.full(60, size + 5), draw.integers(-3, size + 3, 60)):
            assert token_alignment.gallop(wanted, among, start).tolist() == np.searchsorted(among, wanted).tolist()


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip([0, *ends], ends))


def test_alignment_equals_that_of_all_pairs_of_tokens(spark, docs):
    tokenizers = linear_bpe.read_ranks(folder("byte_bpe_50k.tiktoken")), token_alignment.read_pieces(folder("piece_bpe_32k.model"))
    # The same vocabulary in another library's format.
    same = read_tokenizer(folder("byte_bpe_50k.json"))
    first, second = Tokenizer.from_str(same), SentencePieceProcessor(model_proto=tokenizers[1])
    first.encode_special_tokens = True
    bytes_of = vocabulary_bytes(same)

    def spelled(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    short = [t for t in TEXTS if len(t or "") < 1000]
    found, counts = [], Counter()
    for text in short:
        wanted = (" " + text).encode() if text else b""
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text or "")
        if b"".join(map(spelled, b)) != wanted:
            a = b = []
        spans_a, spans_b = spans([bytes_of[i] for i in a]), spans([spelled(i) for i in b])
        links = [(x, y) for x, (p, q) in zip(a, spans_a) for y, (r, s) in zip(b, spans_b) if p < s and r < q]
        both = sorted({q for _, q in spans_a} & {q for _, q in spans_b})
        groups = [
            "|".join(",".join(str(x) for x, (p, q) in zip(i, s) if start <= p and q <= end) for i, s in ((a, spans_a), (b, spans_b)))
            for start, end in zip([0, *both], both)
        ]
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    expected = [
        (a, b, len(g), len(links), ";".join(g), sum(counts[k] == highest[k[1]] for k in links), sum(counts[k] for k in links))
        for a, b, g, links in found
    ]
    aligned = token_alignment.align(docs.where("length(text) < 1000 OR text IS NULL"), *tokenizers)
    for common_pairs in (token_alignment.COMMON_PAIRS, 20):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(token_alignment, "COMMON_PAIRS", common_pairs)
            rows = token_alignment.with_pair_counts(aligned).drop("doc_id", "links").collect()
        assert sorted(map(tuple, rows)) == sorted(expected)
    assert sum(e[0] == 0 for e in expected) == 4
    gap = spark.createDataFrame([("gap", "ab" + " " * 1_500_000 + "c")], "doc_id string, text string")
    assert token_alignment.align(gap, *tokenizers).first()["n_a"] > 1000
    long = token_alignment.align(docs.where("length(text) > 1000"), *tokenizers).first()
    assert long["n_groups"] >= 2 and long["n_links"] == long["n_a"] + long["n_b"] - long["n_groups"]
    assert token_alignment.with_pair_counts(token_alignment.align(docs.limit(0), *tokenizers)).collect() == []


def count_phrases(rows: list[tuple], at_least: int) -> dict[tuple, int]:
    """(lang, phrase, size) -> n by plain counting."""
    counts = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", "", 0] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", " ".join(words[i : i + size]), size] += 1
    return {k: n for k, n in counts.items() if n >= at_least or (k[2] == 0 and n)}


@pytest.mark.parametrize("sample", [1.0, 0.5, 0.0])
def test_frequent_phrases_are_exact_whatever_the_sample(spark, sample):
    draw = random.Random(7)
    rows = [(None, None), ("en", ""), ("en", " ,.. \t"), ("en", "A a,A a"), (None, "É é É é É é É é\x0bÉ é")]
    for i in range(150):
        some = draw.choices(["The", "new", "york", "times", "of", "los", "Über", "x"], [9, 5, 5, 3, 6, 1, 1, 1], k=30)
        rows.append((draw.choice(["en", "de", None]), " ".join(w + draw.choice(["", "", "", ",", "\t"]) for w in some)))
    rows += rows[-3:]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = phrases.frequent_phrases(docs, 4, sample=sample)
    assert {tuple(r)[:3]: r["n"] for r in found.collect() if r["n"]} == count_phrases(rows, 4)
    assert phrases.collocations(phrases.frequent_phrases(docs.limit(0), 4, sample=sample)).collect() == []


def test_collocations_choose_the_lowest_cut_and_leave_out_parts_of_longer_phrases(spark):
    big = 5 * 10**18
    counts = [("", 0, 100), ("new", 1, 50), ("york", 1, 40), ("times", 1, 45), ("new york", 2, 38), ("york times", 2, 31)]
    counts += [("new york times", 3, 31), ("a", 1, big), ("b", 1, big), ("a b", 2, big - 1)]
    table = spark.createDataFrame([("en", *c) for c in counts], "lang string, phrase string, size int, n long")
    found = {r["phrase"]: tuple(r)[2:] for r in phrases.collocations(table).collect()}
    # "york times" only occurs inside the longer phrase; 31 of 38 times is enough to leave out "new york" too.
    # Cut after one word the longer phrase scores 2000000 * 31 // (50 + 31), which is more.
    assert found == {
        "new york times": (31, 38, 45, 2_000_000 * 31 // (38 + 45)),
        "a b": (big - 1, big, big, 2_000_000 * (big - 1) // (2 * big)),
    }
