"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled, so the tokens to learn from are labelled
first: in a toxic document, the words (or word beginnings) that occur in toxic
documents far more often than chance allows.  A two-state chain over the words
is then fitted to those token labels.  Its forward-backward marginals give the
toxic spans of any text, and together the score of the document.

Words without a learned feature all behave alike, so the chain crosses a run
of them with one power of its transition matrix.  The marginals are exact, and
the work per document beyond reading its words grows with its suspicious words
only.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.samples import held_out, labelled_texts
from quire.sources.readers import read_table

#: Documents that score this much or more count as toxic.
THRESHOLD = 0.7
#: Share of the full significance bar that a feature must pass, and how many times more toxic than clean documents hold it.
EVIDENCE, TOXIC_ODDS = 0.35, 6
#: Words are cut into training sequences of this length.
SEQUENCE = 40
_WORD = re.compile(r"[^\W\d_]+")
_HEAD = 3
_RESULT = "score double, spans array<struct<start:int,end:int,probability:double>>"


@dataclass
class Tagger:
    """A fitted chain: state 0 is clean, state 1 toxic; a text starts after a clean word."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0
    switch: tuple[float, float, float, float] = (0.0, 0.0, 0.0, 0.0)  # log weights 0->0, 0->1, 1->0, 1->1

    def __post_init__(self) -> None:
        self.heads = {k.rstrip("*")[:_HEAD] for k in self.weights}
        self.move = np.exp(np.array(self.switch).reshape(2, 2))
        plain = self.move * [1.0, math.exp(self.bias)]
        values, vectors = np.linalg.eig(plain)
        order = np.argsort(-values)
        self.ratio = float(values[order[1]] / values[order[0]])
        left, right = vectors[:, order], np.linalg.inv(vectors[:, order])
        self.stay, self.fade = np.outer(left[:, 0], right[0]), np.outer(left[:, 1], right[1])

    def cross(self, n: int) -> np.ndarray:
        """Transition over ``n`` words without features, up to a constant factor."""
        return self.stay + self.ratio**n * self.fade if n else np.eye(2)

    def marginals(self, gaps: list[int], evidence: list[float]) -> list[float]:
        """Probability of the toxic state at each word with features.

        ``gaps`` holds the number of words without features before each of
        them and after the last.
        """
        steps = [self.cross(g) @ (self.move * [1.0, math.exp(min(e, 50.0))]) for g, e in zip(gaps, evidence)]
        forward, state = [], np.array([1.0, 0.0])
        for step in steps:
            state = state @ step
            state = state / state.sum()
            forward.append(state)
        out, ahead = [0.0] * len(steps), self.cross(gaps[-1]) @ np.ones(2)
        for i in range(len(steps) - 1, -1, -1):
            both = forward[i] * ahead
            out[i] = float(both[1] / both.sum())
            ahead = steps[i] @ ahead
            ahead = ahead / ahead.sum()
        return out

    def tag(self, text: str | None) -> tuple[float, list[dict]]:
        """Score of a text, and its toxic spans as character offsets."""
        starts, ends, places, evidence, n = [], [], [], [], 0
        for n, m in enumerate(_WORD.finditer(text or ""), 1):
            word = m.group()
            if word[:_HEAD].lower() in self.heads:
                found = [self.weights[k] for k in features(word.lower()) if k in self.weights]
                if found:
                    places.append(n - 1)
                    starts.append(m.start())
                    ends.append(m.end())
                    evidence.append(self.bias + sum(found))
        if not places:
            return 0.0, []
        gaps = [b - a - 1 for a, b in zip([-1, *places], [*places, n])]
        chances = self.marginals(gaps, evidence)
        clean, spans, last = 1.0, [], -2
        for place, start, end, p in zip(places, starts, ends, chances):
            clean *= 1.0 - p
            if p >= 0.5:
                if place == last + 1:
                    spans[-1]["end"], spans[-1]["probability"] = end, max(p, spans[-1]["probability"])
                else:
                    spans.append({"start": start, "end": end, "probability": p})
                last = place
        return 1.0 - clean, spans


def features(word: str) -> list[str]:
    """A word and its longer beginnings, which stand for a stem."""
    return [word, *(f"{word[:n]}*" for n in range(_HEAD, 9) if len(word) >= n)]


def toxic_features(texts: list[tuple[str, int]]) -> list[str]:
    """Features that toxic documents hold far more often than chance lets expect.

    A feature's log-likelihood ratio must exceed a share of the logarithm of
    the number of features tried.  At a share of 1 less than one would pass by
    chance, but nothing could be learned of a language with few toxic
    documents.  So some weak features pass; the fit gives them small weights,
    and only several of them together make a text toxic.
    """
    toxic, clean = Counter(), Counter()
    n_toxic = sum(y for _, y in texts)
    for text, y in texts:
        (toxic if y else clean).update({k for w in set(_WORD.findall(text.lower())) for k in features(w)})
    if not 0 < n_toxic < len(texts):
        return []
    share = n_toxic / len(texts)
    bar = EVIDENCE * math.log(sum(1 for k, t in toxic.items() if t + clean[k] > 1) + 1)
    kept = []
    for key, t in toxic.items():
        c = clean[key]
        gain = t * math.log(t / (t + c) / share) + (c * math.log(c / (t + c) / (1 - share)) if c else 0.0)
        if t > TOXIC_ODDS * c and gain > bar:
            kept.append(key)
    return sorted(kept)


def fit(texts: list[tuple[str, int]], rounds: int = 120, rate: float = 0.3, decay: float = 0.01) -> Tagger:
    """Fit the chain to ``(text, label)`` rows by gradient ascent.

    Without toxic rows, or without clean ones, the tagger knows no toxic word
    and scores every text 0.
    """
    keys = toxic_features(texts)
    if not keys:
        return Tagger()
    number = {k: i for i, k in enumerate(keys)}
    at, which, truth, plain = [], [], [], 0
    n = 0
    for text, y in texts:
        words = _WORD.findall(text.lower())
        for start in range(0, len(words), SEQUENCE):
            found = [
                (p, number[k])
                for p, w in enumerate(words[start : start + SEQUENCE])
                for k in features(w)
                if k in number
            ]
            if found:
                at += [n * SEQUENCE + p for p, _ in found]
                which += [k for _, k in found]
                truth += [n * SEQUENCE + p for p, _ in found if y]
                n += 1
            else:
                plain += 1
    # Sequences without features are all alike: one stands for all of them.
    at, which = np.array(at), np.array(which)
    want = np.zeros((n + 1) * SEQUENCE)
    want[truth] = 1.0
    want = want.reshape(n + 1, SEQUENCE)
    count = np.append(np.ones(n), plain)[:, None]
    before = np.hstack([np.zeros((n + 1, 1)), want[:, :-1]])
    pairs = np.array([(((1 - before) if i == 0 else before) * ((1 - want) if j == 0 else want) * count).sum() for i in (0, 1) for j in (0, 1)])
    theta = np.concatenate([np.full(len(keys), 1.0), [-4.0], np.zeros(4)])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    total = count.sum()
    for step in range(1, rounds + 1):
        lift = np.bincount(at, weights=theta[which], minlength=(n + 1) * SEQUENCE).reshape(n + 1, SEQUENCE)
        chance, moves = _expected(lift + theta[-5], theta[-4:])
        miss = (want - chance) * count
        slope = np.concatenate(
            [np.bincount(which, weights=miss.ravel()[at], minlength=len(keys)), [miss.sum()], pairs - (moves * count).sum(0)]
        )
        slope = slope / total - decay * theta / math.sqrt(total)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Tagger(dict(zip(keys, theta[: len(keys)].tolist())), float(theta[-5]), tuple(theta[-4:].tolist()))


def _expected(evidence: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over equal-length sequences: toxic marginals, and expected transitions per sequence."""
    n, length = evidence.shape
    move, lift = np.exp(switch).reshape(2, 2), np.exp(np.minimum(evidence, 50.0))
    forward, backward = np.zeros((length + 1, n, 2)), np.ones((length + 1, n, 2))
    forward[0, :, 0] = 1.0
    for t in range(length):
        state = forward[t] @ move
        state[:, 1] *= lift[:, t]
        forward[t + 1] = state / state.sum(1, keepdims=True)
    for t in range(length - 1, -1, -1):
        ahead = backward[t + 1].copy()
        ahead[:, 1] *= lift[:, t]
        ahead = ahead @ move.T
        backward[t] = ahead / ahead.sum(1, keepdims=True)
    both = forward[1:] * backward[1:]
    chance = (both[..., 1] / both.sum(2)).T
    emitted = backward[1:].copy()
    emitted[..., 1] *= lift.T
    joint = forward[:-1, :, :, None] * move * emitted[:, :, None, :]
    joint /= joint.sum((2, 3), keepdims=True)
    return chance, joint.sum(0).reshape(n, 4)


def tagged(text: Column, tagger: Tagger) -> Column:
    """Struct of a text's ``score`` and toxic ``spans``; a null or empty text scores 0 and has no span."""

    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [tagger.tag(t.as_py()) for t in batch]
            yield pa.array([{"score": s, "spans": spans} for s, spans in found], RESULT_TYPE)

    return F.arrow_udf(tag, _RESULT)(text)


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])
RESULT_TYPE = pa.struct([("score", pa.float64()), ("spans", pa.list_(_SPAN))])


def learn(docs: DataFrame, labels: DataFrame) -> Tagger:
    """A tagger fitted to a bounded sample of the labelled documents outside the test fold."""
    return fit(labelled_texts(docs, labels, "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted, spans``."""
    docs = read_table(spark, folder, "documents")
    tagger = learn(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", tagged(F.col("text"), tagger).alias("found"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.col("found.spans").alias("spans"),
    )


def drop_toxic(docs: DataFrame, tagger: Tagger, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged."""
    return docs.where(tagged(F.col("text"), tagger)["score"] < threshold)
