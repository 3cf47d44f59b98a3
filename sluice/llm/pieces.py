"""The pieces of a public subword vocabulary with unigram log-probabilities."""

from __future__ import annotations

import math
from dataclasses import dataclass

import sentencepiece

#: Stands for the space before a word.
SPACE = "▁"
#: How much less likely an unknown character is than the least likely piece, as unigram tokenizers have it.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Pieces:
    """``scores``: natural logarithms of probabilities. Characters outside ``names`` become one token a byte."""

    names: tuple[str, ...]
    scores: tuple[float, ...]

    @property
    def unknown(self) -> float:
        return min(self.scores) - UNKNOWN_PENALTY


def read_pieces(model_file: str) -> Pieces:
    """The ordinary pieces of a SentencePiece model file.

    A unigram model holds log-probabilities, which are taken as they are. A BPE model holds the negative rank of
    each piece instead; Zipf's law turns rank r into a probability in proportion to 1 / (r + 2.7).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    held = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    names, scores = zip(*held, strict=True)
    if min(scores) < -1000:  # no log-probability is that low
        weights = [1 / (2.7 - score) for score in scores]
        total = math.log(sum(weights))
        scores = tuple(math.log(w) - total for w in weights)
    return Pieces(names, scores)
