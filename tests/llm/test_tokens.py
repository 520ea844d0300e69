"""Token counts and ids against the vocabularies' own libraries."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from cabtrail.llm.byte_encoding import SPLIT, ByteEncoder, encoding_round_trip, read_ranks, token_bytes
from cabtrail.llm.queries import tokenizer_file
from cabtrail.llm.token_counts import PrefixCounter, token_report

PARTS = [" ", "  ", "\n", "a", "the", "'s", "▁", "é", "日", "123", "!", " ", "\t", "  \n ", "🙂", "<s>", "Xylo", "\x00"]


def made_up_texts(n):
    """Random strings of awkward parts, made up for the test."""
    draw = random.Random(7)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 30))) for _ in range(n)] + [" " * k for k in range(40)]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))


def test_every_prefix_count_is_exact(pieces):
    counter = PrefixCounter(tokenizer_file("piece_bpe_32k.model"))
    for text in made_up_texts(400):
        want = [len(pieces.encode(text[:n])) for n in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == want
        assert counter.count(text) == want[-1]
        for budget in (0, 2, 9):
            assert counter.longest_prefix(text, budget) == max(n for n, c in enumerate(want) if c <= budget)


def test_many_words_are_counted_side_by_side(pieces):
    counter = PrefixCounter(tokenizer_file("piece_bpe_32k.model"))
    alone, count_alone = [], counter.table.prefix_tokens
    counter.table.prefix_tokens = lambda word: alone.append(word) or count_alone(word)
    # Random words of syllables, made up for the test, with blanks side by side and characters outside the vocabulary.
    draw = random.Random(5)
    words = ["".join(draw.choices(["th", "er", "ing", "tion", "que", "ó", "X", "\n", "🙂", "\u1234"], k=draw.randint(1, 8))) for _ in range(5000)]
    texts = ["".join(w + draw.choice([" ", " ", "  ", "▁   "]) for w in draw.choices(words, k=20)) for _ in range(1000)]
    totals, fits = counter.measure(pa.array([None, *texts, "", " "]), 10_000)
    assert totals.tolist() == [0, *(len(pieces.encode(t)) for t in texts), 0, len(pieces.encode(" "))]
    assert fits.tolist() == [0, *map(len, texts), 0, 1]
    assert len(alone) < 100
    assert [len(column) for column in counter.measure(pa.array([], pa.string()), 5)] == [0, 0]


def test_ids_equal_the_library_and_decode_back():
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    own = ByteEncoder(ranks)
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks), special_tokens={})
    for text in [*made_up_texts(2000), "word " * 500, "x" * 5000, " " * 5000]:
        ids = np.frombuffer(own.encode(text), np.int32)
        assert ids.tolist() == library.encode_ordinary(text)
        assert b"".join(token_bytes(ranks)[ids]) == text.encode()


def test_many_texts_are_encoded_side_by_side():
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    own = ByteEncoder(ranks)
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks), special_tokens={})

    def alone(match):
        raise AssertionError(f"{match!r} was encoded by itself")

    own.table.encode = alone
    # Random words of syllables, made up for the test: half of them need an earlier token to change.
    draw = random.Random(3)
    words = ["".join(draw.choices(["th", "er", "ing", "tion", "que", "ó", "X", "on", "'s", "\u00a0", "\x1c"], k=draw.randint(1, 8))) for _ in range(5000)]
    texts = [" ".join(draw.choices(words, k=20)) for _ in range(1000)] + made_up_texts(500)[:500]
    got = own.encode_all(pa.array([None, *texts, ""])).to_pylist()
    assert got == [[], *map(library.encode_ordinary, texts), []]


def test_another_split_pattern_cuts_whole_texts():
    ranks, pattern = tokenizer_file("byte_bpe_50k.tiktoken"), r"\w+ \w+|\s+|\S"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=read_ranks(ranks), special_tokens={})
    text = "two words in one match, then more of them"
    assert ByteEncoder(ranks, pattern).encode(text).tolist() == library.encode_ordinary(text)


def test_a_byte_without_a_token_is_an_error():
    with pytest.raises(ValueError):
        ByteEncoder(b"YQ== 0\nYg== 1\n").encode("abc")


def test_reports_over_odd_rows(spark, pieces):
    # Null, empty, repeated and long texts, and a column named like a result.
    texts = [None, "", "same text", "same text", "long text " * 3000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    counts = {r.doc_id: r for r in token_report(docs, tokenizer_file("piece_bpe_32k.model")).collect()}
    assert [counts[i].n_tokens for i in range(5)] == [len(pieces.encode(t or "")) for t in texts]
    assert [counts[i].over_limit for i in range(5)] == [False] * 4 + [True]
    rows = {r.doc_id: r for r in encoding_round_trip(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect()}
    assert [rows[i].decoded_sha256 for i in range(5)] == [hashlib.sha256((t or "").encode()).hexdigest() for t in texts]
    assert rows[0].n_tokens == 0 and rows[0].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert token_report(docs.limit(0), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_the_folder_of_vocabularies_is_a_parameter():
    assert tokenizer_file("byte_bpe_50k.tiktoken", os.environ["TOKENIZER_DIR"]) == tokenizer_file("byte_bpe_50k.tiktoken")
