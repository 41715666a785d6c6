"""Document scores from a masked language model: the pseudo-likelihood of every token given both neighbours.

Every word above a count that grows slowly with the corpus is a token of its own; rarer words are spelled out
in bytes, so no two words are taken for the same.  The model is a neural network over a window of one token
on each side.  It predicts the token between them in two steps, first its class and then the token in that class.
Classes of frequent tokens are small, and the cost of a token grows with the square root of the vocabulary.

All the network needs of a corpus are the counts of such windows.  They are dealt to shards by hash; every shard
trains on all of its windows, and the rows of the network are averaged over the shards that met them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import map_texts, raw_texts, with_text_columns
from strata.operators.ranking import materialize

# Bytes within a spelled word come first, then bytes that start one, then the edge before and after a text.
_EDGE = 512
_WORDS = _EDGE + 1
#: Words are tokens from this count on, or from the square root of the corpus' words divided by ``ROOT_SHARE``.
LEAST_COUNT = 5
ROOT_SHARE = 200
# Three tokens make one number, which leaves 21 bits for each.
_BITS = 21
_MASK = (1 << _BITS) - 1
_COUNTED_WINDOWS = 4_000_000
#: Words of the corpus for each shard of windows; a task that trains on a shard takes some 100 bytes for each.
SHARD_WORDS = 3_000_000
#: A window that occurs more often is met several times in training.
_WEIGHT = 16
_ROWS_AT_ONCE = 1 << 13
_BLOCK_ROWS = 1 << 14


def _words_of(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words with ASCII letters in lower case, and where those of each text start and end; some words may be empty."""
    lowered = pa.compute.ascii_lower(pa.array(texts, pa.binary()).view(pa.string()))
    words = pa.compute.ascii_split_whitespace(lowered)
    return words.flatten().view(pa.binary()).dictionary_encode(), words.offsets.to_numpy()


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    stops = np.cumsum(sizes)
    return np.repeat(starts - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)


def windows_of(texts: list[bytes], tokens: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The window (left, middle, right) of every token as one number, and the numbers of tokens and words of each text.

    Words without an entry in ``tokens`` are spelled in bytes.
    """
    words, ends = _words_of(texts)
    kinds, place = words.dictionary.to_pylist(), words.indices.to_numpy()
    own = np.fromiter((tokens.get(w, -1) for w in kinds), np.int64, len(kinds))
    lengths = np.fromiter(map(len, kinds), np.int64, len(kinds))
    sizes = np.where(own < 0, lengths, 1)
    # The tokens of every different word, one word after the other.
    starts, rare = np.cumsum(sizes) - sizes, own < 0
    spelled = np.zeros(sizes.sum(), np.int64)
    spelled[starts[~rare]] = own[~rare]
    spelled[_ranges(starts[rare], sizes[rare])] = np.frombuffer(b"".join([w for w, r in zip(kinds, rare.tolist(), strict=True) if r]), np.uint8)
    spelled[starts[rare & (sizes > 0)]] += 256
    row = spelled[_ranges(starts[place], sizes[place])]
    upto = np.concatenate([[0], np.cumsum(sizes[place])])[ends]
    left, right = np.full((2, len(row)), _EDGE)
    left[1:], right[:-1] = row[:-1], row[1:]
    left[upto[upto < len(row)]] = _EDGE
    right[upto[upto > 0] - 1] = _EDGE
    counts = np.concatenate([[0], np.cumsum(sizes[place] > 0)])[ends]
    return (left << 2 * _BITS) | (row << _BITS) | right, np.diff(upto), np.diff(counts)


def _numbered(words: list[bytes]) -> dict[bytes, int]:
    return {word: i for i, word in enumerate(words, _WORDS)}


def vocabulary(docs: DataFrame, text: str = "text") -> tuple[list[bytes], np.ndarray, int]:
    """The words with a token of their own and their counts, most frequent first, and the number of all words.

    ASCII letters are in lower case; ties are in order of the words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = _words_of(raw_texts(batch, "_text"))
            times = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(times, pa.int64())], ["word", "n"])

    counts = map_texts(docs.select(F.col(text).alias("_text")), "_text", "word binary, n long", count).where("word != X''").groupBy("word")
    counted = materialize(counts.agg(F.sum("n").alias("n")), "words")
    total = counted.agg(F.sum("n")).first()[0] or 0
    own = counted.where(F.col("n") >= max(LEAST_COUNT, total**0.5 / ROOT_SHARE))
    found = own.orderBy(F.desc("n"), "word").limit(_MASK + 1 - _WORDS).toArrow()
    return found["word"].to_pylist(), found["n"].to_numpy(), total


def window_counts(docs: DataFrame, words: list[bytes], shards: int, text: str = "text") -> DataFrame:
    """Windows found in the texts and how often each occurs, as arrays in binary form, by ``shard``.

    A shard may hold a window several times; no other shard holds it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, held = _numbered(shared.value), []

        def batch_of() -> pa.RecordBatch:
            kinds, times = np.unique(np.concatenate(held), return_counts=True)
            shard = _mixed(kinds) % np.uint64(shards)
            parts = [(i, np.flatnonzero(shard == i)) for i in range(shards)]
            rows = [(i, kinds[p].tobytes(), times[p].astype(np.int32).tobytes()) for i, p in parts if len(p)]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

        for batch in batches:
            held.append(windows_of(raw_texts(batch, "_text"), tokens)[0])
            if sum(map(len, held)) > _COUNTED_WINDOWS:
                yield batch_of()
                held = []
        if held:
            yield batch_of()

    schema = pa.schema([("shard", pa.int64()), ("windows", pa.binary()), ("times", pa.binary())])
    return map_texts(docs.select(F.col(text).alias("_text")), "_text", "shard long, windows binary, times binary", count)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    mixed = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed >> np.uint64(33)


def _exponentials(hidden: np.ndarray, weights: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unscaled probabilities of all outcomes in each row, their sums, and the log-probability of the ``own`` outcome."""
    odds = hidden @ weights.T
    if max(odds.max(), -odds.min()) > 60:
        odds -= odds.max(axis=1, keepdims=True)
    found = odds[np.arange(len(own)), own]
    np.exp(odds, out=odds)
    sums = odds @ np.ones(odds.shape[1], np.float32)
    return odds, sums, found - np.log(sums)


def _errors(hidden: np.ndarray, weights: np.ndarray, own: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How far the probability of each outcome is from what was met, times the weight of the row."""
    found, sums, _ = _exponentials(hidden, weights, own)
    found *= (weight / sums)[:, None]
    found[np.arange(len(own)), own] -= weight
    return found


@dataclass
class WindowNetwork:
    """Embeddings of the token on each side, and the weights of every token within its class and of every class."""

    #: The place of every token when the most frequent come first, and the places where classes start and end.
    place: np.ndarray
    bounds: np.ndarray
    #: Rows of tokens on the left, on the right, of places, and of classes; the last column is the bias of the latter two.
    rows: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, dim: int = 15, seed: int = 0) -> WindowNetwork:
        """A network that predicts every token as often as ``counts`` says, whatever its neighbours."""
        tokens, order = len(counts), np.argsort(-counts, kind="stable")
        place = np.zeros(tokens, np.int64)
        place[order] = np.arange(tokens)
        # Classes of equal sums of square roots make the mean cost of a token smallest.
        upto, classes = np.cumsum(np.sqrt(counts[order])), 1 + int(tokens**0.5 / 2)
        cuts = np.searchsorted(upto, upto[-1] * np.arange(1, classes) / classes)
        bounds = np.unique(np.concatenate([[0], cuts, [tokens]]))
        rows = np.zeros((3 * tokens + len(bounds) - 1, dim + 1), np.float32)
        rows[: 2 * tokens, :dim] = np.random.default_rng(seed).normal(0, 0.3, (2 * tokens, dim))
        sums = np.add.reduceat(counts[order], bounds[:-1])
        rows[2 * tokens : 3 * tokens, dim] = np.log(counts[order] / np.repeat(sums, np.diff(bounds)))
        rows[3 * tokens :, dim] = np.log(sums / sums.sum())
        return cls(place, bounds, rows)

    @property
    def tokens(self) -> int:
        return len(self.place)

    def _hidden(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hidden = np.tanh(self.rows[left] + self.rows[self.tokens + right])
        hidden[:, -1] = 1
        return hidden

    def _classes(self, places: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice, np.ndarray]]]:
        """The class of each of the sorted ``places``; for each class met its part of them, its rows, and the places within it."""
        own = np.searchsorted(self.bounds, places, side="right") - 1
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        within, first = places - self.bounds[own], 2 * self.tokens
        edges = zip(starts.tolist(), [*starts[1:].tolist(), len(own)], own[starts].tolist(), strict=True)
        return own, [(slice(a, b), slice(first + self.bounds[c], first + self.bounds[c + 1]), within[a:b]) for a, b, c in edges]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The log-probability of every window's middle token."""
        found = np.zeros(len(windows), np.float32)
        left, middle, right = _split(windows)
        places = self.place[middle]
        order = np.argsort(places)
        for at in range(0, len(windows), _ROWS_AT_ONCE):
            part = order[at : at + _ROWS_AT_ONCE]
            hidden = self._hidden(left[part], right[part])
            own, classes = self._classes(places[part])
            total = _exponentials(hidden, self.rows[3 * self.tokens :], own)[2]
            for some, rows, within in classes:
                total[some] += _exponentials(hidden[some], self.rows[rows], within)[2]
            found[part] = total
        return found

    def train(self, windows: np.ndarray, times: np.ndarray, rate: float = 0.1, batch: int = 8192, seed: int = 0) -> np.ndarray:
        """Meet every window in random order, weighted by how often it occurs; returns how often each row was met."""
        visits = -(-times // _WEIGHT)
        drawn = np.random.default_rng(seed).permutation(np.repeat(np.arange(len(windows), dtype=np.int32), visits))
        weights = (times / visits).astype(np.float32)
        met, squares = np.zeros(len(self.rows), np.float32), np.full(len(self.rows), 0.1, np.float32)
        top = slice(3 * self.tokens, len(self.rows))

        def step(rows: np.ndarray | slice, change: np.ndarray, count: np.ndarray | int) -> None:
            met[rows] += count
            squares[rows] += np.einsum("ij,ij->i", change, change) / change.shape[1]
            self.rows[rows] -= (rate * (1 - at / len(drawn)) / np.sqrt(squares[rows]))[:, None] * change

        for at in range(0, len(drawn), batch):
            chosen = drawn[at : at + batch]
            left, middle, right = _split(windows[chosen])
            places = self.place[middle]
            order = np.argsort(places)
            left, right, weight = left[order], right[order], weights[chosen[order]]
            hidden = self._hidden(left, right)
            own, classes = self._classes(places[order])
            errors = _errors(hidden, self.rows[top], own, weight)
            back = errors @ self.rows[top]
            step(top, errors.T @ hidden, len(own))
            for some, rows, within in classes:
                errors = _errors(hidden[some], self.rows[rows], within, weight[some])
                back[some] += errors @ self.rows[rows]
                step(rows, errors.T @ hidden[some], len(within))
            back *= 1 - hidden**2
            for side in (left, self.tokens + right):
                order = np.argsort(side)
                starts = np.flatnonzero(np.diff(side[order], prepend=-1))
                step(side[order[starts]], np.add.reduceat(back[order], starts), np.diff(starts, append=len(order)))
        return met


def _split(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return windows >> 2 * _BITS, (windows >> _BITS) & _MASK, windows & _MASK


def train_network(counted: DataFrame, network: WindowNetwork) -> WindowNetwork:
    """Train on every shard of ``window_counts`` from the same start, and average each row over the shards by how often they met it."""
    shared = counted.sparkSession.sparkContext.broadcast(network)
    width = network.rows.shape[1]

    def train(table: pa.Table) -> pa.Table:
        windows, times = (
            np.concatenate([np.frombuffer(part.as_buffer(), t) for part in table[c]]) for c, t in (("windows", np.int64), ("times", np.int32))
        )
        order = np.argsort(windows)
        windows, times = windows[order], times[order]
        first = np.flatnonzero(np.diff(windows, prepend=-1))
        windows, times = windows[first], np.add.reduceat(times, first)
        del order, first
        start = shared.value
        own = WindowNetwork(start.place, start.bounds, start.rows.copy())
        met = own.train(windows, times)
        rows = np.flatnonzero(met)
        cuts = [r for r in np.split(rows, np.flatnonzero(np.diff(rows // _BLOCK_ROWS)) + 1) if len(r)]
        shard = table["shard"][0].as_py()
        found = [
            (int(r[0]) // _BLOCK_ROWS, shard, r.astype(np.int32).tobytes(), met[r].tobytes(), (own.rows[r] - start.rows[r]).astype(np.float16).tobytes())
            for r in cuts
        ]
        names = ["block", "shard", "rows", "met", "change"]
        return pa.table([pa.array([f[i] for f in found], pa.int64() if i < 2 else pa.binary()) for i in range(5)], names)

    def average(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        total, weight = np.zeros((_BLOCK_ROWS, width)), np.zeros((_BLOCK_ROWS, 1))
        # Sums of floats depend on their order.
        for part in table.sort_by("shard").to_pylist():
            rows = np.frombuffer(part["rows"], np.int32) - block * _BLOCK_ROWS
            met = np.frombuffer(part["met"], np.float32)[:, None]
            total[rows] += met * np.frombuffer(part["change"], np.float16).reshape(-1, width)
            weight[rows] += met
        change = (total / np.maximum(weight, 1)).astype(np.float32)
        return pa.table([pa.array([block]), pa.array([change.tobytes()], pa.binary())], ["block", "change"])

    parts = counted.groupBy("shard").applyInArrow(train, "block long, shard long, rows binary, met binary, change binary")
    rows = network.rows.copy()
    for block, change in parts.groupBy("block").applyInArrow(average, "block long, change binary").toLocalIterator():
        own = rows[block * _BLOCK_ROWS : (block + 1) * _BLOCK_ROWS]
        own += np.frombuffer(change, np.float32).reshape(-1, width)[: len(own)]
    return WindowNetwork(network.place, network.bounds, rows)


@dataclass
class LanguageModel:
    words: list[bytes]
    network: WindowNetwork


def train_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Learn from every token of ``docs``; without any word all bytes stay equally likely."""
    words, counts, total = vocabulary(docs, text)
    # Spelled words have some five bytes; their bytes are learned like all other tokens.
    spelled = 1 + 5 * (total - int(counts.sum())) / 512
    # The edge of a text is never predicted.
    network = WindowNetwork.untrained(np.concatenate([np.full(_EDGE, spelled), [1e-9], counts]))
    if not total:
        return LanguageModel(words, network)
    return LanguageModel(words, train_network(window_counts(docs, words, -(-total // SHARD_WORDS), text), network))


def score_documents(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (the sum over all tokens) and ``mean_log_likelihood`` to every row.

    Whole texts are read.  ``n_tokens`` counts words; the likelihood of a spelled word is that of all its bytes.
    Null texts and texts without words have no tokens, sum 0 and a null mean.  Existing columns of these names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    held: list[dict[bytes, int]] = []

    def score(texts: list[bytes]) -> list:
        if not held:
            held.append(_numbered(shared.value.words))
        windows, sizes, words = windows_of(texts, held[0])
        kinds, place = np.unique(windows, return_inverse=True)
        upto = np.concatenate([[0.0], np.cumsum(shared.value.network.log_probabilities(kinds)[place], dtype=np.float64)])
        ends = np.cumsum(sizes)
        sums = (upto[ends] - upto[ends - sizes]).tolist()
        return [words.tolist(), sums, [s / n if n else None for s, n in zip(sums, words.tolist(), strict=True)]]

    return with_text_columns(docs, text, "n_tokens long, log_likelihood double, mean_log_likelihood double", score, keep)
