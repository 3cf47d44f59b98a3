"""Token ids equal tiktoken's, and decoding restores the text."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from sluice.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    """Made-up strings: mixed scripts, white space runs, very long words, characters of new Unicode versions."""
    rng = random.Random(3)
    alphabet = "aaabcdetnr  \n\t'sé漢字кириллица123!?#  \U0001f600꟒Ᲊ\U00011de0\x1c\x85"
    yield from ("", " ", "  a", "a  ", "it's we'll", "a" * 3000, "xyz" * 700, "\n\n \n", "<|endoftext|>", "ﬁ́")
    for n in (3, 10, 40, 200, 1500):
        for _ in range(60):
            yield "".join(rng.choice(alphabet) for _ in range(n))


def test_same_ids_as_tiktoken(reference):
    with open(RANKS, "rb") as f:
        bpe = byte_bpe.Bpe(f.read())
    texts = list(odd_texts())
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text), text[:80]
        assert bpe.decode(ids) == text.encode()


def test_rows_with_nulls_and_extra_columns(spark, reference):
    rows = [(1, "it's a test", "x"), (2, None, "y"), (2, "", None), (1, "it's a test", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = {(r.doc_id, bytes(r.token_ids)) for r in byte_bpe.encode(docs, RANKS).collect()}
    assert got == {(1, np.array(reference.encode_ordinary("it's a test"), "<u4").tobytes()), (2, b"")}
    digests = byte_bpe.round_trip_digests(docs, RANKS)
    assert digests.count() == 4
    assert digests.where("doc_id = 1 and decoded_sha256 = sha2(\"it's a test\", 256)").count() == 2
    assert byte_bpe.round_trip_digests(docs.limit(0), RANKS).count() == 0
