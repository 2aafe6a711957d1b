"""Quality classifier: random-indexing word vectors and a small neural network.

Random indexing gives every vocabulary entry a fixed sparse random vector and
sums, over the training sample, the vectors of its neighbours.  A document is
the mean of its words' vectors, read from the whole text.  A two-layer network
turns that mean into a logit, and a temperature fitted on rows the network did
not see makes the probabilities honest.

Most words of a new text were never seen before, so a word outside the
vocabulary counts as its shape: its letter case and its other characters.  A
word that repeats one of the two before it also counts as a repetition.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.samples import held_out, labelled_texts
from quire.sources.readers import read_table

#: Documents that score this much or more count as good.
THRESHOLD = 0.5
DIMENSIONS = 32
HIDDEN = 16
#: Words per block while a text is pooled, which bounds the memory a long text takes.
BLOCK = 100_000
_WORD = re.compile(r"\S+")
_AGAIN, _OTHER = "<again>", "<other>"


def shape(word: str) -> str:
    """Letter case and non-letters of a word: ``Abc,`` gives ``<Aa,>`` and ``A1$$`` gives ``<A0$>``."""
    out = []
    for c in word:
        kind = ("A" if c.isupper() else "a") if c.isalpha() else "0" if c.isdigit() else c
        if not out or out[-1] != kind:
            out.append(kind)
    return f"<{''.join(out[:6])}>"


@dataclass
class Classifier:
    """Word vectors, network and temperature; ``prior`` is the score where nothing was learned."""

    rows: dict[str, int] = field(default_factory=dict)
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((1, DIMENSIONS), np.float32))
    layers: tuple[np.ndarray, ...] = ()
    temperature: float = 1.0
    prior: float = 0.5

    def __post_init__(self) -> None:
        self.known = dict(self.rows)

    def row(self, word: str) -> int:
        found = self.rows.get(shape(word), self.rows.get(_OTHER, 0))
        if len(word) <= 40 and len(self.known) < 200_000:
            self.known[word] = found
        return found

    def pool(self, text: str | None) -> np.ndarray:
        """Mean word vector of the whole text, with the logarithm of its length; zeros for no words."""
        total, n, words = np.zeros(self.vectors.shape[1]), 0, (m.group() for m in _WORD.finditer(text or ""))
        if text and len(text) < 8 * BLOCK:
            words = iter(text.split())
        again = self.rows.get(_AGAIN, 0)
        while block := list(islice(words, BLOCK)):
            rows = [r if r is not None else self.row(w) for r, w in zip(map(self.known.get, block), block)]
            counts = np.bincount(np.array(rows), minlength=len(self.vectors)) if len(rows) > 5000 else None
            total += counts @ self.vectors if counts is not None else self.vectors[rows].sum(0)
            total += repeats(block) * self.vectors[again]
            n += len(block)
        return np.append(total / max(n, 1), np.log1p(n) / 10)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        if not self.layers:
            return np.full(len(texts), self.prior)
        pooled = np.array([self.pool(t) for t in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-_logits(pooled, self.layers) / self.temperature))


def repeats(words: list[str]) -> int:
    """Words equal to one of the two before them."""
    return sum(a == b or a == c for a, b, c in zip(words[2:], words[1:], words)) + (words[:1] == words[1:2])


def word_vectors(texts: list[str], least: int = 20, seed: int = 7) -> tuple[dict[str, int], np.ndarray]:
    """Vocabulary and unit vectors by random indexing over windows of two words to either side."""
    counts = Counter(w for t in texts for w in t.split())
    rows = {w: i for i, w in enumerate([_OTHER, _AGAIN, *sorted(w for w, c in counts.items() if c >= least)])}
    for s in sorted({shape(w) for w in counts}):
        rows.setdefault(s, len(rows))
    to_row = {w: rows.get(w, rows[shape(w)]) for w in counts}
    ids = []
    for text in texts:
        words = text.split()
        for i, w in enumerate(words):
            ids.append(to_row[w])
            if w in words[max(0, i - 2) : i]:
                ids.append(rows[_AGAIN])
    ids, size = np.array(ids, np.int64), len(rows)
    draw = np.random.default_rng(seed)
    places, signs = draw.integers(0, DIMENSIONS, (size, 4)), draw.choice([-1.0, 1.0], (size, 4))
    own, near = np.zeros((size, DIMENSIONS)), np.zeros(size * DIMENSIONS)
    for k in range(4):
        own[np.arange(size), places[:, k]] += signs[:, k]
        for step in (1, 2):
            for a, b in ((ids[:-step], ids[step:]), (ids[step:], ids[:-step])):
                near += np.bincount(a * DIMENSIONS + places[b, k], weights=signs[b, k], minlength=len(near))
    near = near.reshape(size, DIMENSIONS)
    near /= np.linalg.norm(near, axis=1, keepdims=True) + 1e-9
    both = own / 2 + near
    return rows, both.astype(np.float32)


def _logits(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> np.ndarray:
    center, spread, w1, b1, w2, b2 = layers
    return np.tanh((x - center) / spread @ w1 + b1) @ w2 + b2


def fit(texts: list[tuple[str, int]], rounds: int = 400, rate: float = 0.02, decay: float = 1e-3) -> Classifier:
    """Fit vectors, network and temperature to ``(text, label)`` rows.

    Every fifth row is left to the temperature.  If only one label occurs, or
    none, every text scores the smoothed share of label 1.
    """
    labels = np.array([y for _, y in texts], float)
    prior = float((labels.sum() + 1) / (len(labels) + 2))
    if len(set(labels.tolist())) < 2:
        return Classifier(prior=prior)
    rows, vectors = word_vectors([t for t, _ in texts])
    model = Classifier(rows, vectors, prior=prior)
    x = np.array([model.pool(t) for t, _ in texts])
    apart = np.arange(len(x)) % 5 == 4
    xs, ys = x[~apart], labels[~apart]
    center, spread = xs.mean(0), xs.std(0) + 1e-3
    xs, draw = (xs - center) / spread, np.random.default_rng(11)
    net = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.25, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    for step in range(1, rounds + 1):
        hidden = np.tanh(xs @ net[0] + net[1])
        miss = (1 / (1 + np.exp(-(hidden @ net[2] + net[3]))) - ys) / len(ys)
        back = np.outer(miss, net[2]) * (1 - hidden**2)
        slopes = [xs.T @ back + decay * net[0], back.sum(0), hidden.T @ miss + decay * net[2], miss.sum(keepdims=True)]
        for p, g, m, v in zip(net, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    model.layers = (center, spread, *net)
    if apart.any():
        raw, truth = _logits(x[apart], model.layers), labels[apart]
        loss = {t: np.logaddexp(0, np.where(truth == 1, -raw, raw) / t).mean() for t in np.geomspace(0.25, 8, 41)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def scored(text: Column, model: Classifier) -> Column:
    """Score of each text from 0 to 1; a null text scores as an empty one."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.score(batch.to_pylist()), pa.float64())

    return F.arrow_udf(score, "double")(text)


def learn(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier fitted to a bounded sample of the labelled documents outside the test fold."""
    return fit(labelled_texts(docs, labels, "quality"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs, read_table(spark, folder, "labels"))
    scores = docs.select("doc_id", scored(F.col("text"), model).alias("score"))
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, model: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score ``threshold`` or more, with their columns unchanged."""
    return docs.where(scored(F.col("text"), model) >= threshold)
