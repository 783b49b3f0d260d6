"""The pieces of a SentencePiece model as a unigram vocabulary."""

from __future__ import annotations

import math
import os
from functools import cache
from typing import NamedTuple

SPACE = "▁"  # stands for a space in a piece
UNKNOWN_PENALTY = 10.0  # below the least likely piece


class Vocabulary(NamedTuple):
    pieces: dict[str, tuple[int, float]]  # id and score
    byte_ids: tuple[int, ...]  # for characters that no piece covers
    unknown_score: float


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@cache
def unigram_vocabulary(path: str) -> Vocabulary:
    """Read a model file, once per Python process.

    A unigram model's own scores are used.  A BPE model only has an order of
    merges, kept as scores of 0, -1, -2 and so on; by Zipf's law that order
    stands for log-probabilities.  These are rounded to a power of two, so that
    sums are exact and equal paths tie whatever text precedes them.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = tuple(i for i in ids if model.is_byte(i))
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(score == round(score) for score in scores.values()):
        scores = {i: -round(math.log(2 - score) * 2**20) / 2**20 for i, score in scores.items()}
    pieces = {model.id_to_piece(i): (i, scores[i]) for i in plain}
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("pieces that go across words aren't supported")
    return Vocabulary(pieces, byte_ids, min(scores.values()) - UNKNOWN_PENALTY)
