"""Token counts equal those of the tokenizers library's unigram model over the same pieces."""

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from sluice.llm.pieces import SPACE, read_pieces
from sluice.llm.token_counts import TokenCounter, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def reference():
    pieces = read_pieces(MODEL)
    lowest = min(pieces.scores)
    vocabulary = [("<unk>", lowest), *((f"<0x{b:02X}>", lowest) for b in range(256)),
                  *zip(pieces.names, pieces.scores, strict=True)]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(SPACE, "always", True)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_same_counts_as_tokenizers(reference):
    """The texts are made up: syllables, several scripts, emoji, control characters and runs of white space."""
    rng = random.Random(5)
    parts = ["th", "er", "ing", "tion", "a", " ", " ", "  ", "\n", "é", "漢", "ß", "\U0001f600", "ї", "1", "!", SPACE, "\x03", "zq"]
    counter = TokenCounter(read_pieces(MODEL))
    texts = ["", " ", "  ", " a", "a ", "\n", "the" * 500]
    texts += ["".join(rng.choice(parts) for _ in range(n)) for n in (2, 5, 20, 100) for _ in range(150)]
    for text in texts:
        assert counter.count(text) == reference(text), repr(text[:80])


def test_equal_scores_prefer_the_earliest_start():
    from sluice.llm.pieces import Pieces

    counter = TokenCounter(Pieces((SPACE, "a", "b", "ab", SPACE + "a"), (-1.0, -1.0, -1.0, -2.0, -2.0)))
    # all ways cost 3; the last piece "ab" starts before "b"
    assert counter.count("ab") == 2


def test_rows(spark):
    docs = spark.createDataFrame([(1, "the end", 0), (2, None, 1), (1, "the end", 2)], "doc_id int, text string, n_tokens int")
    assert sorted(map(tuple, count_tokens(docs, MODEL).collect())) == [(1, 2), (1, 2), (2, 0)]
    assert count_tokens(docs.limit(0), MODEL).count() == 0
