"""Token counts under a unigram vocabulary, without forming the tokens.

For each word an Aho-Corasick automaton lists the vocabulary pieces that end at each character, and a Viterbi pass
carries only the best score and its number of tokens. The rules are those of unigram tokenizers: of equal scores the
path whose last piece starts first wins, a character that is no piece itself may stand alone at the unknown score,
and such a character counts one token for each of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.batches import map_batches, slices
from sluice.llm.pieces import SPACE, Pieces, read_pieces

REMEMBERED = 500_000


class TokenCounter:
    def __init__(self, pieces: Pieces):
        self._found = ahocorasick.Automaton()
        for name, score in zip(pieces.names, pieces.scores, strict=True):
            self._found.add_word(name, (len(name), score))
        self._found.make_automaton()
        self._single = {name for name in pieces.names if len(name) == 1}
        self._unknown = pieces.unknown
        self._met: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """``word`` begins with ``SPACE``."""
        single, unknown = self._single, self._unknown
        best, counts = [0.0], [0]
        score = None
        tokens = 0
        for end, (length, own) in self._found.iter(word):
            while len(best) <= end:  # all pieces that end before this one are known
                before = word[len(best) - 1]
                if before not in single and (score is None or best[-1] + unknown > score):
                    score, tokens = best[-1] + unknown, counts[-1] + len(before.encode())
                best.append(score)
                counts.append(tokens)
                score = None
            start = end + 1 - length
            if score is None or best[start] + own > score:
                score, tokens = best[start] + own, counts[start] + 1
        while len(best) <= len(word):
            before = word[len(best) - 1]
            if before not in single and (score is None or best[-1] + unknown > score):
                score, tokens = best[-1] + unknown, counts[-1] + len(before.encode())
            best.append(score)
            counts.append(tokens)
            score = None
        return counts[-1]

    def count(self, text: str) -> int:
        """Tokens of a text: a space belongs to the word after it, and the first word has one too."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            del words[0]
        met = self._met
        if len(met) > REMEMBERED:
            met.clear()
        for word in set(words).difference(met):
            met[word] = self.count_word(SPACE + word)
        return sum(map(met.__getitem__, words))


@lru_cache(2)
def _counter(pieces: Pieces) -> TokenCounter:
    return TokenCounter(pieces)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each row's whole text; null and empty texts have none."""
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(pieces.value)
        for batch in slices(batches, "text"):
            counts = [counter.count(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_tokens"])

    rows = docs.select("doc_id", "text")
    return map_batches(rows, work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long")
