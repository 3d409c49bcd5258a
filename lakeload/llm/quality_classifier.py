"""A learned quality score for documents.

Word vectors come from random indexing: every word has a fixed sparse random index
vector, and a word's vector is the sum of the index vectors of its neighbours
throughout the corpus. A document is described by the mean and spread of its words'
vectors. A network with one hidden layer turns that into a probability, whose
temperature is fitted on labelled rows kept out of its training.

Words share a vocabulary of fixed size by their hash, so the vectors are a table of
fixed size however large the corpus grows. Only the network is fitted on a sample,
of at most ``max_labelled`` labelled documents.

Null and empty texts have no words; they get the score the network gives to a
document without any. Repeated rows count as often as they occur. Without labels of
both kinds, every score is the share of good labels (0.5 without any).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tables import summed_table
from lakeload.llm.words import blocks, hash_tokens

VOCABULARY_BITS = 15
DIMENSIONS = 32
NONZEROS = 4
MAX_LABELLED = 20_000
#: Words, and runs of other visible characters.
TOKEN = re.compile(r"\w+|[^\w\s]+")


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For every vocabulary entry, the places and the signs of its nonzero values."""
    rng = np.random.default_rng(7)
    shape = (1 << VOCABULARY_BITS, NONZEROS)
    return rng.integers(0, DIMENSIONS, shape), rng.choice(np.array([-1, 1]), shape)


def token_ids(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary entries of all tokens of the texts, and the number in each text."""
    tokens = [TOKEN.findall(text) if text else [] for text in texts]
    flat = [token for one in tokens for token in one]
    ids = (hash_tokens(flat) >> np.uint64(64 - VOCABULARY_BITS)).astype(np.int64)
    return ids, np.array([len(one) for one in tokens], np.int64)


def corpus_word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors for the whole vocabulary, from the neighbours of every word."""
    entries = 1 << VOCABULARY_BITS

    def tabulate(frames: Iterator[pd.DataFrame]) -> np.ndarray | None:
        places, signs = index_vectors()
        table = None
        for frame in frames:
            if table is None:
                table = np.zeros(entries * DIMENSIONS)
            for block in blocks(frame["text"]):
                ids, lengths = token_ids(block)
                document = np.repeat(np.arange(len(lengths)), lengths)
                together = document[1:] == document[:-1]
                left, right = ids[:-1][together], ids[1:][together]
                for word, neighbour in ((left, right), (right, left)):
                    cells = (word[:, None] * DIMENSIONS + places[neighbour]).ravel()
                    table += np.bincount(cells, signs[neighbour].ravel(), len(table))
        return None if table is None else table.astype(np.int64)

    table = summed_table(docs.select(F.col(text).alias("text")), tabulate, entries * DIMENSIONS)
    vectors = table.reshape(entries, DIMENSIONS).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def describe(texts: pd.Series, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text, the mean's length, and the
    share of words whose neighbour is the same word."""
    rows = []
    for block in blocks(texts):
        ids, lengths = token_ids(block)
        end = np.cumsum(lengths)
        for start, stop in zip(end - lengths, end):
            own = ids[start:stop]
            if not len(own):
                rows.append(np.zeros(2 * DIMENSIONS + 2, np.float32))
                continue
            found = vectors[own]
            mean = found.mean(0)
            again = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0
            rows.append(np.concatenate([mean, found.std(0), [np.linalg.norm(mean), again]]))
    return np.array(rows, np.float32).reshape(len(texts), 2 * DIMENSIONS + 2)


@dataclass
class Network:
    """Two layers; ``centre`` and ``scale`` standardise the inputs."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        hidden = np.maximum((features - self.centre) / self.scale @ w1 + b1, 0)
        return (hidden @ w2 + b2)[:, 0]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def train_network(features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60) -> Network:
    """Fit the network by Adam on four fifths of the rows, its temperature on the rest."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(labels))
    held = order[: len(order) // 5]
    fit = order[len(held) :]
    x, y = features[fit].astype(np.float64), labels[fit].astype(np.float64)
    network = Network(x.mean(0), x.std(0) + 1e-3, [])
    x = (x - network.centre) / network.scale
    width = x.shape[1]
    weights = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, 1)), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        shuffled = rng.permutation(len(y))
        for rows in np.array_split(shuffled, max(1, len(y) // 128)):
            w1, b1, w2, b2 = weights
            below = x[rows] @ w1 + b1
            active = np.maximum(below, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ w2 + b2, -30, 30))) - y[rows, None]) / len(rows)
            back = (error @ w2.T) * (below > 0)
            slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(0), active.T @ error + 1e-4 * w2, error.sum(0)]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                weights[k] = weights[k] - 3e-3 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    network.weights = weights
    if len(held):
        logits, truth = network.logits(features[held]), labels[held]

        def loss(temperature: float) -> float:
            scaled = logits / temperature
            return float(np.mean(np.logaddexp(0, scaled) - truth * scaled))

        network.temperature = min(np.geomspace(0.5, 10, 60), key=loss)
    return network


@dataclass
class QualityModel:
    """Word vectors with the network, or a constant where no network could be fitted."""

    vectors: np.ndarray
    network: Network | None
    constant: float = 0.5

    def score(self, text: Column) -> Column:
        """Probability that the label of a text is 1."""
        model = text_scorer(self)
        return F.pandas_udf(model, "double")(text)


def text_scorer(model: QualityModel):
    def score(texts: pd.Series) -> pd.Series:
        if model.network is None:
            return pd.Series(np.full(len(texts), model.constant))
        return pd.Series(model.network.probabilities(describe(texts, model.vectors)))

    score.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return score


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", max_labelled: int = MAX_LABELLED
) -> QualityModel:
    """Fit word vectors on all of ``docs`` and the network on labelled ones.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1). Rows without either are left
    out; an id with both labels counts as 0. Of more than ``max_labelled`` ids, those
    with the smallest hashes are taken.
    """
    vectors = corpus_word_vectors(docs, text)
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), "label")
        .dropna()
        .groupBy("_id")
        .agg(F.min("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_labelled)
    )

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = describe(frame["text"], vectors)
            yield pd.DataFrame({"_id": frame["_id"], "label": frame["label"], "features": list(found)})

    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    rows = (
        texts.join(F.broadcast(chosen), "_id")
        .mapInPandas(features, "_id long, label int, features array<float>")
        .dropDuplicates(["_id"])
        .orderBy("_id")
        .toPandas()
    )
    known = rows["label"].to_numpy(np.int64)
    if len(set(known)) < 2:
        return QualityModel(vectors, None, float(known.mean()) if len(known) else 0.5)
    return QualityModel(vectors, train_network(np.stack(rows["features"]), known))
