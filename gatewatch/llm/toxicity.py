"""Toxic spans by a linear-chain conditional random field.

The labels at hand mark whole documents.  The words that explain them are
found first: the word beginnings that, one after another, account for most of
the toxic documents not yet accounted for and hardly occur in clean ones.
They label the tokens on which the field is trained.  It then tags any text:
forward-backward marginals give each word its chance of being toxic, the
likely ones make up the spans, and a logistic model turns a document's
marginals into its score.

A chain's forward and backward passes are products of 2 x 2 matrices, here
taken as a parallel scan over a whole batch of documents, so that a very long
text costs no more per word than a short one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
PREFIXES = (3, 4, 5, 6)
#: How many texts go through the passes at once, which bounds their memory.
SLICE = 250
EDGE = re.compile(r"^\W+|\W+$")


def _stems(word: str) -> set[str]:
    """The word without punctuation at its ends, and its beginnings, marked by a final dash."""
    word = EDGE.sub("", word.lower())
    return {word, *(word[:n] + "-" for n in PREFIXES if len(word) >= n)} - {""}


def _cues(words: list[str], stems: dict[str, tuple[str, ...]]) -> set[str]:
    """A document's stems, and those that occur twice or three times with that number: some tell only when repeated."""
    counts = Counter(stem for word in words for stem in stems[word])
    repeated = {f"{stem} {times}" for stem, count in counts.items() if count > 1 for times in range(2, min(count, 3) + 1)}
    return repeated.union(counts)


def telling_cues(toxic: list, clean: list, cues_of: Callable[..., set[str]], least_gain: int = 5, odds: float = 20.0) -> set[str]:
    """Cues that explain the toxic documents, chosen greedily; ``cues_of`` gives a document's cues.

    A cue must be ``odds`` times as frequent in toxic as in clean documents
    and account for ``least_gain`` documents that no earlier one does, or for
    one if four times as many toxic documents have it.  One that a tenth of
    the toxic documents have counts in any case.
    """
    in_toxic = Counter(cue for doc in toxic for cue in cues_of(doc))
    in_clean = Counter(cue for doc in clean for cue in cues_of(doc) if in_toxic[cue] >= least_gain)
    telling = {cue for cue, count in in_toxic.items() if count >= least_gain
               and count / (len(toxic) + 1) >= odds * (in_clean[cue] + 0.5) / (len(clean) + 1)}
    open_ = defaultdict(set)
    for i, doc in enumerate(toxic):
        for cue in cues_of(doc) & telling:
            open_[cue].add(i)
    chosen = {cue for cue in telling if 10 * in_toxic[cue] >= len(toxic)}
    while open_:
        # Of cues that explain as much, the longest is the most specific.
        best = max(open_, key=lambda cue: (len(open_[cue]), len(cue), cue))
        explained = open_.pop(best)
        chosen.add(best)
        open_ = {cue: left for cue, docs in open_.items()
                 if len(left := docs - explained) >= (1 if in_toxic[cue] >= 4 * least_gain else least_gain)}
    return chosen


def _scan(steps: np.ndarray) -> np.ndarray:
    """All prefix products of 2 x 2 matrices, each scaled to sum to 1."""
    if len(steps) == 1:
        return steps
    scale = lambda m: m / m.sum(axis=(1, 2), keepdims=True)
    even = _scan(scale(steps[:-1:2] @ steps[1::2]))
    out = np.empty_like(steps)
    out[0] = steps[0]
    out[1::2] = even
    out[2::2] = scale(even[:len(out[2::2])] @ steps[2::2])
    return out


@dataclass
class SpanTagger:
    """The field: a weight for each hashed word feature, and for each change between clean and toxic."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    change: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    document: np.ndarray = field(default_factory=lambda: np.array([-3.0, 0.0, 0.0]))

    def __post_init__(self):
        self._known: dict[str, float] = {}

    @staticmethod
    def features(word: str) -> list[int]:
        return [zlib.crc32(stem.encode()) % FEATURES for stem in ("", *sorted(_stems(word)))]

    def evidence(self, words: list[str]) -> np.ndarray:
        """How much each word by itself speaks for toxic."""
        known = self._known
        if len(known) > 500_000:  # bounds a worker's memory
            known.clear()
        for word in set(words) - known.keys():
            known[word] = float(self.weights[self.features(word)].sum())
        return np.fromiter(map(known.__getitem__, words), float, len(words))

    def passes(self, evidence: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Step matrices, forward and backward weights of a row of chains; ``first`` marks where one begins."""
        steps = np.exp(np.repeat(self.change[None], len(evidence), axis=0))
        steps[first] = np.exp(self.change[0])  # a chain starts as if after a clean word
        steps[:, :, 1] *= np.exp(np.clip(evidence, -30, 30))[:, None]
        forward = _scan(steps)[:, 0]
        after = np.concatenate([steps[1:], np.ones((1, 2, 2))])
        backward = _scan(after[::-1].transpose(0, 2, 1))[::-1].sum(axis=1)
        return steps, forward, backward

    def marginals(self, evidence: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each word's chance of being toxic, given its whole chain."""
        _, forward, backward = self.passes(evidence, first)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1)

    def summary(self, chances: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """What the document score rests on: the likeliest word and the expected number of toxic words."""
        top = np.clip(np.maximum.reduceat(chances, starts), 1e-6, 1 - 1e-6)
        return np.column_stack([np.ones(len(starts)), np.log(top / (1 - top)), np.log1p(np.add.reduceat(chances, starts))])

    def tag(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The score of each text, and its words' chances."""
        words, starts = [], []
        for text in texts:
            starts.append(len(words))
            words += text.split()
            words.append("")  # closes the chain, and gives an empty text one word
        starts = np.array(starts)
        first = np.zeros(len(words), dtype=bool)
        first[starts] = True
        chances = self.marginals(self.evidence(words), first)
        scores = 1 / (1 + np.exp(-self.summary(chances, starts) @ self.document))
        return scores, np.split(chances, starts[1:])


def trained_tagger(texts: list[str], toxic: list[bool], importance: dict[bool, float], window: int = 80,
                   steps: int = 250, rate: float = 0.5, seed: int = 0) -> SpanTagger:
    """Fit the field on stretches of ``window`` words, then the document score on the whole texts.

    ``importance`` is how many documents each text of a label stands for.
    Without both labels among the texts, every document scores about 0.05.
    """
    tagger = SpanTagger()
    if len(set(toxic)) < 2:
        return tagger
    split = [text.split() for text in texts]
    stems = {word: tuple(_stems(word)) for word in set().union(*split)}
    telling = telling_cues([words for words, t in zip(split, toxic) if t], [words for words, t in zip(split, toxic) if not t],
                           lambda words: _cues(words, stems))

    rng = np.random.default_rng(seed)
    stretches = []
    for words, is_toxic in zip(split, toxic):
        offending = {cue.partition(" ")[0] for cue in _cues(words, stems) & telling} if is_toxic else set()
        tags = np.array([not offending.isdisjoint(stems[word]) for word in words], dtype=int)
        at = rng.choice(np.flatnonzero(tags)) if tags.any() else rng.integers(len(words) + 1)
        begin = max(0, at - rng.integers(window))
        if words[begin:begin + window]:
            stretches.append((words[begin:begin + window], tags[begin:begin + window]))
    features = {word: tagger.features(word) for words, _ in stretches for word in words}
    seen, seen_change = np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)
    batches = -(-len(stretches) // 128)
    for _ in range(-(-steps // batches)):
        for batch in np.array_split(rng.permutation(len(stretches)), batches):
            words = [word for i in batch for word in stretches[i][0]]
            tags = np.concatenate([stretches[i][1] for i in batch])
            starts = np.cumsum([0, *(len(stretches[i][0]) for i in batch[:-1])])
            first = np.zeros(len(words), dtype=bool)
            first[starts] = True
            sizes = [len(features[word]) for word in words]
            flat = np.concatenate([features[word] for word in words])
            owner = np.repeat(np.arange(len(words)), sizes)
            evidence = np.bincount(owner, tagger.weights[flat], len(words))
            steps, forward, backward = tagger.passes(evidence, first)
            both = forward * backward
            missing = tags - both[:, 1] / both.sum(axis=1)
            # Adagrad on the log-likelihood: what was observed less what the field expects.
            slope = np.bincount(flat, missing[owner], FEATURES) / len(batch)
            seen += slope ** 2
            tagger.weights += rate * slope / np.sqrt(seen)
            before = np.where(first[:, None], [1.0, 0.0], np.roll(forward, 1, axis=0))
            pairs = before[:, :, None] * steps * backward[:, None, :]
            expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            previous = np.where(first, 0, np.roll(tags, 1))
            observed = np.zeros((2, 2))
            np.add.at(observed, (previous, tags), 1)
            slope = (observed - expected) / len(batch)
            seen_change += slope ** 2
            tagger.change += rate * slope / np.sqrt(seen_change)
    tagger.weights = tagger.weights.astype(np.float32)
    tagger.document = _document_weights(tagger, texts, np.array(toxic, dtype=float), importance)
    return tagger


def _document_weights(tagger: SpanTagger, texts: list[str], toxic: np.ndarray,
                      importance: dict[bool, float]) -> np.ndarray:
    """Logistic regression by Newton's method, lightly held towards 0."""
    chances = [c for start in range(0, len(texts), SLICE) for c in tagger.tag(texts[start:start + SLICE])[1]]
    starts = np.cumsum([0, *(len(c) for c in chances[:-1])])
    x = tagger.summary(np.concatenate(chances), starts)
    weight = np.where(toxic == 1, importance[True], importance[False])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - w
        w += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + np.eye(len(w)), slope)
    return w


def spans(text: str, chances: np.ndarray, least: float = 0.5) -> list[tuple[int, int]]:
    """Character ranges of neighbouring words that are toxic with a chance of ``least`` or more."""
    found = []
    previous = False
    for word, chance in zip(re.finditer(r"\S+", text), chances):
        if chance >= least:
            found.append((found.pop()[0] if previous else word.start(), word.end()))
        previous = chance >= least
    return found


def fitted_tagger(docs: DataFrame, labels: DataFrame, per_label: int = 1500, longest: int = 10_000) -> SpanTagger:
    """Train on up to ``per_label`` toxic and as many clean documents of up to ``longest`` characters.

    ``labels`` has ``doc_id, toxic``; rows with a null are left out, and an
    id labelled both ways counts as toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {bool(r["toxic"]): r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
              for label in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # bounded by per_label
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .where(F.char_length("text") <= longest).join(chosen, "doc_id")
            .dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic").toPandas().sort_values("doc_id"))
    toxic = (rows["toxic"] == 1).tolist()
    importance = {label: counts.get(label, 0) / max(1, toxic.count(label)) for label in (False, True)}
    return trained_tagger(rows["text"].tolist(), toxic, importance)


def without_toxic(docs: DataFrame, tagger: SpanTagger, least: float = 0.3, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                scores, _ = shared.value.tag([text or "" for text in part.column(text_column).to_pylist()])
                yield part.filter(pa.array(scores < least))

    return docs.mapInArrow(keep, docs.schema)


def toxicity(docs: DataFrame, tagger: SpanTagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score, spans`` of every row: the chance that it is toxic, and the offending character ranges.

    A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # FEATURES numbers

    def tag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.iloc[start:start + SLICE]
                texts = part["text"].tolist()
                scores, chances = shared.value.tag(texts)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "score": scores,
                    "spans": [[{"start": a, "end": b} for a, b in spans(text, c)] if c.max() >= 0.5 else []
                              for text, c in zip(texts, chances)]})

    rows = docs.select(F.col(id_column).cast("string").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    scored = rows.mapInPandas(tag, "doc_id string, score double, spans array<struct<start: int, end: int>>")
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_column].dataType))
