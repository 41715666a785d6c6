"""Text classification by averaged subword embeddings, trained with numpy.

A document is the mean of the vectors of its words and of their character n-grams, all hashed into
one table; a linear softmax turns the mean into class probabilities.  Training is plain stochastic
gradient descent on a bounded sample.  Because both the mean and the layer above it are linear, a
trained model reduces every word to one number per class, which workers remember per word, so
scoring whole texts costs little more than splitting them.
"""

from __future__ import annotations

import itertools
import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import hashed_sample, map_texts, sample_every_label

NGRAMS = (1, 2, 3, 4)
_PRIME = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Words a worker remembers before it starts anew.
CACHE_WORDS = 300_000
# How much longer the steps of feature vectors are than those of the softmax layer.
VECTOR_STEP = 100.0
# Small samples are gone through more often, until so many steps are made.
LEAST_STEPS = 1000
# Marks a word that repeats the word before it.
REPEATED = "\x02"


def hashed_features(words: list[str], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of words, as pairs (feature numbers, number of the word each belongs to).

    A word gives one feature for itself and one for each n-gram of its characters between ``<`` and ``>``.
    The words of every pair stand in order.
    """
    marked = "".join([f"<{w}>" for w in words])
    points = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(lengths)
    word_of = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(ends, lengths) - np.arange(len(points))
    shift = np.uint64(64 - bits)
    rolling = np.zeros(len(points), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        rolling[: len(points) - n + 1] = rolling[: len(points) - n + 1] * _PRIME + points[n - 1 :]
        if n in NGRAMS:
            fits = left >= n
            yield (((rolling[fits] + np.uint64(n)) * _MIX) >> shift).astype(np.int64), word_of[fits]
    powers = np.cumprod(np.full(int(lengths.max()), _PRIME, np.uint64))
    whole = np.add.reduceat(powers[left - 1] * points, ends - lengths)
    yield ((whole * _MIX) >> shift).astype(np.int64), np.arange(len(words))


def split_words(text: str) -> list[str]:
    """Words between white space; one that repeats the word before it is marked, so that stuttering text stands out."""
    words = text.split()
    return [w if w != before else REPEATED + w for before, w in zip(["", *words], words, strict=False)]


def document_features(text: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of a whole text and the share of each; empty for a text without words."""
    counts = Counter(split_words(text))
    if not counts:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    times = np.fromiter(counts.values(), np.float64, len(counts))
    share = np.zeros(1 << bits)
    for found, word in hashed_features(list(counts), bits):
        share += np.bincount(found, weights=times[word], minlength=1 << bits)
    kinds = np.flatnonzero(share)
    return kinds, (share[kinds] / share.sum()).astype(np.float32)


@dataclass
class SubwordModel:
    """``table[f]`` holds what feature ``f`` adds to each class before the softmax."""

    classes: list
    table: np.ndarray
    bias: np.ndarray
    bits: int
    temperature: float = 1.0
    threshold: float = 0.0

    def __post_init__(self) -> None:
        self._known: dict[str, int] = {}
        self._sums = np.zeros((0, len(self.classes) + 1), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def _learn_words(self, words: list[str]) -> None:
        sums = np.zeros((len(words), len(self.classes) + 1), np.float32)
        for found, word in hashed_features(words, self.bits):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sums[word[starts], :-1] += np.add.reduceat(self.table[found], starts)
            sums[:, -1] += np.bincount(word, minlength=len(words))
        base = len(self._known)
        if base + len(words) > len(self._sums):
            self._sums = np.concatenate([self._sums[:base], np.zeros((base + 2 * len(words), sums.shape[1]), np.float32)])
        self._sums[base : base + len(words)] = sums
        self._known.update(zip(words, range(base, base + len(words)), strict=True))

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Class probabilities of whole texts; a text without words gets those of the bias alone."""
        logits = np.zeros((len(texts), len(self.classes)))
        split = [split_words(text) for text in texts]
        if len(self._known) > CACHE_WORDS:
            self.__post_init__()
        if fresh := list(set(itertools.chain.from_iterable(split)).difference(self._known)):
            self._learn_words(fresh)
        for i, words in enumerate(split):
            if words:
                rows = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
                total = self._sums[rows].sum(0, dtype=np.float64)
                logits[i] = total[:-1] / total[-1]
        return softmax((logits + self.bias) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(
    documents: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: list,
    bits: int,
    dim: int = 16,
    epochs: int = 8,
    rate: float = 1.0,
    batch: int = 32,
    seed: int = 0,
) -> SubwordModel:
    """Fit embeddings and softmax layer to ``(features, shares)`` of each document by gradient descent.

    Averaging shrinks the gradient of a feature's vector by the feature's share of the document, so
    vectors take steps ``VECTOR_STEP`` times as long as those of the layer.
    """
    rng = np.random.default_rng(seed)
    vectors = ((rng.random((1 << bits, dim)) - 0.5) / dim).astype(np.float32)
    layer = (rng.standard_normal((dim, len(classes))) / np.sqrt(dim)).astype(np.float32)
    bias = np.zeros(len(classes), np.float32)
    usable = np.array([i for i, (f, _) in enumerate(documents) if len(f)], np.int64)
    if len(usable):
        epochs = max(epochs, -(-LEAST_STEPS * batch // len(usable)))
    steps, step = max(1, epochs * -(-len(usable) // batch)), 0
    place = np.zeros(1 << bits, np.int64)
    for _ in range(epochs):
        rng.shuffle(usable)
        for at in range(0, len(usable), batch):
            chosen = usable[at : at + batch]
            found = np.concatenate([documents[i][0] for i in chosen])
            kinds = np.flatnonzero(np.bincount(found))
            place[kinds] = np.arange(len(kinds))
            shares = np.zeros((len(kinds), len(chosen)), np.float32)
            columns = np.repeat(np.arange(len(chosen)), [len(documents[i][0]) for i in chosen])
            shares[place[found], columns] = np.concatenate([documents[i][1] for i in chosen])
            means = shares.T @ vectors[kinds]
            error = softmax(means @ layer + bias).astype(np.float32)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            now = rate * (1 - step / steps) / len(chosen)
            back = error @ layer.T
            layer -= now * (means.T @ error)
            bias -= now * error.sum(0)
            vectors[kinds] -= (now * VECTOR_STEP) * (shares @ back)
            step += 1
    return SubwordModel(classes, vectors @ layer, bias, bits)


#: Documents of a rare label that training takes, beside the sample over all labels.
LEAST_ROWS = 60


def _learn(counted: pa.Table, classes: list | None, bits: int) -> tuple[SubwordModel, np.ndarray, np.ndarray]:
    """Train on four fifths of the counted documents; the logits and class numbers of the others come with the model."""
    counted = counted.sort_by([("key", "ascending"), ("content", "ascending")])
    names = counted["label"].to_pylist()
    classes = sorted(set(names)) if classes is None else [str(c) for c in classes]
    usable = [i for i, name in enumerate(names) if name in set(classes)]
    documents = [(counted["features"][i].values.to_numpy().astype(np.int64), counted["shares"][i].values.to_numpy()) for i in usable]
    labels = np.array([classes.index(names[i]) for i in usable], np.int64)
    held = np.arange(len(usable)) % 5 == 4
    model = train([d for d, h in zip(documents, held, strict=True) if not h], labels[~held], classes, bits)
    logits = [shares @ model.table[found] + model.bias for (found, shares), h in zip(documents, held, strict=True) if h]
    return model, np.array(logits, np.float64).reshape(len(logits), len(classes)), labels[held]


def fit(
    labelled: DataFrame, label: str, classes: list | None, rows: int, key: str = "doc_id", text: str = "text", bits: int = 16
) -> tuple[SubwordModel, np.ndarray, np.ndarray]:
    """Train on about ``rows`` labelled documents, chosen by the hash of ``key`` (all, if there are fewer).

    Features are counted in Spark tasks over whole texts.  The sample is bounded, so one more task trains on
    its counts, and only the model reaches the driver.  A fifth of the sample is held out of training: its
    logits and class numbers are returned for calibration.  ``classes`` are the labels to tell apart, by
    default all there are; then at least about ``LEAST_ROWS`` documents of each are in the sample, however
    rare it is.
    """
    usable = labelled.select(key, text, label).where(F.col(label).isNotNull())
    sample = hashed_sample(usable, key, rows) if classes is not None else sample_every_label(usable, key, label, rows, LEAST_ROWS)
    # Rows of equal key are in order of their content, so that the model doesn't depend on how rows arrive.
    own = [("key", pa.int64()), ("content", pa.int64()), ("label", pa.string())]
    schema = pa.schema([*own, ("features", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [document_features(x or "", bits) for x in batch.column("text").to_pylist()]
            arrays = [batch.column(name) for name, _ in own]
            arrays += [pa.array([f[i] for f in found], schema.types[len(own) + i]) for i in range(2)]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if counted := list(batches):
            yield pa.RecordBatch.from_pydict({"learned": [pickle.dumps(_learn(pa.Table.from_batches(counted), classes, bits))]})

    hashes = [F.xxhash64(key).alias("key"), F.xxhash64(text, label).alias("content")]
    rows_in = sample.select(*hashes, F.col(text).alias("text"), F.col(label).cast("string").alias("label"))
    counted = map_texts(rows_in, "text", "key long, content long, label string, features array<int>, shares array<float>", count)
    learned = counted.repartition(1).mapInArrow(learn, "learned binary").first()
    return pickle.loads(learned[0]) if learned else _learn(schema.empty_table(), classes, bits)
