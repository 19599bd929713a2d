"""Encoding by a table of merges against the tokenizer library, and exact decoding, on texts made up here."""

import base64
import os
import random

import pytest
import regex
import tiktoken

from ledgerlake.llm import rank_bpe

TEXTS = [None, "", " \n\t", "word", "It's 2024, isn't it?  two  blanks\r\n", "é 日本語 😀 ß", "\x00\x7f�", "x" * 5000, "-" * 777,
         "aAbB" * 300, " " * 3001 + "end", "same text", "same text", "日本語のテキスト" * 40]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = rank_bpe.RankVocabulary(open(rank_file, "rb").read()).ranks
    return tiktoken.Encoding("own", pat_str=rank_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, rank_file, library):
    rng = random.Random(5)
    made_up = ["".join(rng.choice("abcdefgh ABC.,;0123äöü\n") for _ in range(rng.randrange(400))) for _ in range(60)]
    rows = [(i if i % 7 else None, text, "clash") for i, text in enumerate(TEXTS + made_up)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = rank_bpe.tokenise_by_ranks(docs, rank_file).collect()
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in got) == sorted(
        (str(i), library.encode_ordinary(text or ""), (text or "").encode()) for i, text, _ in rows)


def test_ascii_texts_split_like_all_others():
    characters = [chr(c) for c in range(128)]
    rng = random.Random(3)
    texts = [*characters, *(a + b for a in characters for b in characters)]
    texts += ["".join(rng.choice("'strevmld A9_.\t\n\x1c\x1f") for _ in range(40)) for _ in range(3000)]
    assert [rank_bpe.split_words(t) for t in texts] == [regex.findall(rank_bpe.SPLIT, t) for t in texts]


def test_words_keep_their_tokens_when_memory_is_cleared(rank_file, library, monkeypatch):
    monkeypatch.setattr(rank_bpe, "_KNOWN_WORDS", 3)
    monkeypatch.setattr(rank_bpe, "_ROWS_TOGETHER", 64)
    vocabulary = rank_bpe.RankVocabulary(open(rank_file, "rb").read())
    for text in ("unusualword anotherword", "q" * 150 + " yetanotherword", "unusualword zzyzx " + "ab" * 90):
        [ids] = vocabulary.encode_and_decode([text])[0].to_pylist()
        assert ids == library.encode_ordinary(text)


def test_order_of_merges_on_a_tiny_vocabulary():
    # Ranks under 256 are the bytes. "abc" may merge before "ab" and from the right, so order and side both matter.
    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"abc", b"ab", b"cab", b"aa", b"aaaa"]
    content = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    vocabulary = rank_bpe.RankVocabulary(content)
    library = tiktoken.Encoding("tiny", pat_str=rank_bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choice("abc") for _ in range(n)) for n in [*range(1, 60), *range(90, 400, 31)]] + ["a" * n for n in range(95, 110)]
    assert vocabulary.encode_and_decode(texts)[0].to_pylist() == [library.encode_ordinary(t) for t in texts]


def test_empty_table(spark, rank_file):
    assert rank_bpe.tokenise_by_ranks(spark.createDataFrame([], "doc_id long, text string"), rank_file).count() == 0
