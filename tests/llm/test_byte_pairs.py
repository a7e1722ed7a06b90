"""Byte-level BPE against the tokenizer library, and back to the text."""

import os
import random

import numpy as np
import pytest
import tiktoken

from shelfwise.llm.byte_pairs import PATTERN, BytePairs, decode_texts, encode_texts, read_ranks

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
# Made up for the test: odd white space, scripts without spaces, strings of special tokens.
TEXTS = [
    None, "", " ", "\n\n", "a", " a  b\t\tc \n", "we'll it's 'Sneh 've", "<|endoftext|>", "漢字かな" * 40, "é́  x ",
    "😀👩‍👩‍👧 1234567 ٣٤٥", "x" * 5000, "abab" * 700, "word " * 3000, "a\x00b\x1c c", "a",
]


@pytest.fixture(scope="module")
def ranks_file():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def library(ranks_file):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_file), special_tokens={})


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, ranks_file, library):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string, decoded string")
    rows = decode_texts(encode_texts(docs, ranks_file), ranks_file).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert (row.n_tokens, bytes(row.decoded).decode(), row.text) == (len(row.token_ids) // 4, text, TEXTS[row.doc_id])
    assert encode_texts(docs.limit(0), ranks_file).count() == 0


def test_random_bytes_merge_as_in_the_library(ranks_file, library):
    coder, rng = BytePairs(ranks_file), random.Random(7)
    for _ in range(2000):
        text = "".join(rng.choice("aeinrst ÀЖ漢\n'l1.") for _ in range(rng.randint(1, 60)))
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_long_texts_are_split_in_parts_without_a_trace(ranks_file, library, monkeypatch):
    text = " ".join(t for t in TEXTS if t)
    monkeypatch.setattr("shelfwise.llm.byte_pairs.AT_ONCE", 7)
    assert np.frombuffer(BytePairs(ranks_file).encode(text), "<u4").tolist() == library.encode_ordinary(text)
