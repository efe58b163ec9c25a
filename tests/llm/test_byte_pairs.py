"""Encoding and decoding against the library that publishes the vocabulary format."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderstar.llm.byte_pairs import Vocabulary, encode_and_decode

# Made up for the test: odd white space, emoji, long runs, special tokens, numbers.
TEXTS = [
    None, "", " ", "a", "Hello world, it's John's 2nd try!!", "aaaaaaaaaaaaaaaaaaaaaaaaa",
    "tab\t\tand\n\n  lines \r\n end  ", "naïve café ǅ ½ ² 一二三 ١٢٣ 👩‍👩‍👧 é", "x" * 3000 + "yz" * 900,
    "one<|endoftext|>two <|endoftext|><|endoftext|>", " nbsp em　wide \x85 \x1c\x1d sep",
    "'s 't 'RE we'll I'd", "\x00\x01\x7f", "Erth*** reed### a%%% $$$ |", "the the the the",
]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_tokens_and_texts_match_the_library(spark, path):
    rows = [(n, text, "kept") for n, text in enumerate([*TEXTS, *TEXTS])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in encode_and_decode(frame, vocabulary_path=path).collect()}
    assert len(got) == len(rows)
    for n, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[n].token_ids, "<u4").tolist() == want, text
        assert got[n].decoded_text == library.decode(want, skip_special_tokens=False)


def test_random_words_match_the_library(path):
    library, vocabulary = Tokenizer.from_file(path), Vocabulary.load(path)
    draw = np.random.default_rng(5)
    words = ["".join(draw.choice(list("aeinorstéß"), n)) for n in draw.integers(1, 60, 2000)]
    got = vocabulary.encode_words([w.encode() for w in words])
    want = library.encode_batch(words, add_special_tokens=False)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [w.ids for w in want]
    assert vocabulary.encode_words([]) == []


def test_empty_table(spark, path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_and_decode(empty, vocabulary_path=path).count() == 0
