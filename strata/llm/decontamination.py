"""Benchmark passages in documents, found by SimHash over windows as long as the items.

Items are grouped by length, and every window of each group's width slides over every document.  A window
is fingerprinted from the hashes of its words; running sums give all fingerprints of a text at once.  A
fingerprint is cut into four blocks: if two fingerprints differ in at most 7 bits, one block differs in
at most one, so looking up each block among those of the items and their one-bit neighbours finds
every item within that radius.

An edit of a short item may move more bits than that, and a passage cut off by the end of its text has no
whole window.  Such passages still share most 5-word shingles with the item, so places where enough of an
item's shingles stand close together are candidates too.  Candidates are then compared exactly, by the
weighted similarity of their shingles over the item's whole length.
"""

from __future__ import annotations

import itertools
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import with_text_columns

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 7
#: Items searched in one pass over the documents; a larger benchmark takes more passes.
ITEMS_AT_ONCE = 20_000
# The longest item of a group is at most so many times as long as the shortest.
_SPREAD = 1.5
_BLOCKS = 4
_WORDS_AT_ONCE = 1 << 15
_PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(), (string.ascii_lowercase + " " * len(string.punctuation)).encode()
)


def plain_words(text: bytes) -> list[bytes]:
    """Words without ASCII punctuation, ASCII letters in lower case."""
    return text.translate(_PLAIN).split()


def _shingles(words: list[bytes]) -> Counter:
    return Counter(b" ".join(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1)))


def similarity(a: list[bytes], b: list[bytes]) -> float:
    """Weighted Jaccard similarity of 5-word shingles, repeats included; a shingle weighs as much as it is long."""
    x, y = _shingles(a), _shingles(b)
    common = sum(len(s) * n for s, n in (x & y).items())
    return common / max(1, sum(len(s) * n for s, n in (x | y).items()))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)


def window_fingerprints(hashes: np.ndarray, widths: list[int]) -> list[np.ndarray]:
    """SimHash of every window of each width over the words' hashes."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    # Sums wrap around, but differences within a window of under 2**15 words stay exact.
    sums = np.zeros((len(hashes) + 1, 64), np.int16)
    np.cumsum(bits, axis=0, dtype=np.int16, out=sums[1:])
    found = []
    for width in widths:
        if len(hashes) < width:
            found.append(np.zeros(0, np.uint64))
            continue
        ones = (sums[width:] - sums[:-width]) > width // 2
        found.append(np.packbits(ones, axis=1).view(np.uint64).ravel())
    return found


def _shingle_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of every run of ``SHINGLE`` words, from the words' hashes."""
    count = max(0, len(hashes) - SHINGLE + 1)
    mixed = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
    return mixed


def _least_common(item: list[bytes]) -> int:
    """How many shingles a passage must share with the item at least to be similar enough."""
    sizes = sorted((len(s) for s in _shingles(item).elements()), reverse=True)
    # Rounding must not ask for one more.
    return int(np.searchsorted(np.cumsum(sizes), SIMILARITY * sum(sizes) - 1e-6)) + 1


class _Anchors:
    """The shingles of all items, each with the items that hold it."""

    def __init__(self, items: list[list[bytes]]) -> None:
        own = [np.unique(_shingle_hashes(_hashes(w))) for w in items]
        keys = np.concatenate([*own, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.items = np.repeat(np.arange(len(items)), list(map(len, own)))[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.least = [_least_common(w) if len(w) >= SHINGLE else 0 for w in items]

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of words where a shingle of an item starts, and the item."""
        shingles = _shingle_hashes(hashes)
        if not len(self.keys) or not len(shingles):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, shingles), len(self.keys) - 1)
        hits = np.flatnonzero(self.keys[at] == shingles)
        count = self.count[at[hits]]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(hits, count), self.items[np.repeat(self.first[at[hits]], count) + nth]


@dataclass
class _Group:
    width: int
    items: np.ndarray
    prints: np.ndarray
    tables: np.ndarray

    def candidates(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items whose fingerprints lie within the radius."""
        near = np.zeros(len(prints), bool)
        for block in range(_BLOCKS):
            near |= self.tables[block][((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)]
        windows, found = np.flatnonzero(near), []
        for at in range(0, len(windows), 1 << 12):
            part = windows[at : at + (1 << 12)]
            w, i = np.nonzero(np.bitwise_count(prints[part][:, None] ^ self.prints[None, :]) <= RADIUS)
            found.append((part[w], self.items[i]))
        return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))


def _groups(items: list[list[bytes]]) -> list[_Group]:
    groups: list[list[int]] = []
    for i in sorted((i for i, w in enumerate(items) if w), key=lambda i: len(items[i])):
        if groups and len(items[i]) <= _SPREAD * len(items[groups[-1][0]]):
            groups[-1].append(i)
        else:
            groups.append([i])
    made = []
    for group in groups:
        width = min(len(items[group[0]]), (1 << 15) - 1)
        prints = np.concatenate([window_fingerprints(_hashes(items[i][:width]), [width])[0] for i in group])
        tables = np.zeros((_BLOCKS, 1 << 16), bool)
        for block in range(_BLOCKS):
            own = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
            for flip in (0, *(1 << b for b in range(16))):
                tables[block][own ^ flip] = True
        made.append(_Group(width, np.array(group), prints, tables))
    return made


class PassageFinder:
    """Finds the items of one block of a benchmark in many texts at a time."""

    def __init__(self, items: list[list[bytes]]) -> None:
        self.items = items
        self.groups = _groups(items)
        self.anchors = _Anchors(items)

    def _dense_starts(self, places: np.ndarray, items: np.ndarray, texts: np.ndarray, begins: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, item, start) of every passage of an item's length that holds enough of its shingles."""
        order = np.lexsort((places, texts, items))
        places, items, texts = places[order], items[order], texts[order]
        edges = np.flatnonzero((np.diff(items, prepend=-1) != 0) | (np.diff(texts, prepend=-1) != 0))
        found = set()
        for a, b in itertools.pairwise([*edges.tolist(), len(places)]):
            item, text = int(items[a]), int(texts[a])
            least, room = self.anchors.least[item], len(self.items[item]) - SHINGLE
            if b - a < least:
                continue
            first, last = places[a : b - least + 1], places[a + least - 1 : b]
            for i in np.flatnonzero(last - first <= room).tolist():
                found.update((text, item, s) for s in range(max(int(begins[text]), int(last[i]) - room), int(first[i]) + 1))
        return found

    def find(self, texts: list[bytes]) -> list[dict[int, tuple[float, int]]]:
        """For each text, the items it holds with the best similarity and the word where that match starts."""
        found: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
        split = [plain_words(t) for t in texts]
        ends = np.cumsum([len(w) for w in split])
        words = [w for ws in split for w in ws]
        widths = [g.width for g in self.groups]
        overlap = max([*widths, SHINGLE]) - 1
        begins = ends - [len(w) for w in split]
        anchors = []

        def compare(text: int, item: int, start: int) -> None:
            passage = words[start : min(start + len(self.items[item]), int(ends[text]))]
            alike, place = similarity(self.items[item], passage), start - int(begins[text])
            best, known = found[text].get(item, (0.0, 0))
            if alike >= SIMILARITY and (alike, -place) > (best, -known):
                found[text][item] = (alike, place)

        for at in range(0, len(words), _WORDS_AT_ONCE):
            hashes = _hashes(words[at : at + _WORDS_AT_ONCE + overlap])
            anchors.append([p + o for p, o in zip(self.anchors.places(hashes[: _WORDS_AT_ONCE + SHINGLE - 1]), (at, 0), strict=True)])
            prints = window_fingerprints(hashes, widths)
            for group, own in zip(self.groups, prints, strict=True):
                windows, items = group.candidates(own[:_WORDS_AT_ONCE])
                texts_of = np.searchsorted(ends, windows + at, side="right")
                for start, item, text in zip((windows + at).tolist(), items.tolist(), texts_of.tolist(), strict=True):
                    if start + group.width > ends[text]:
                        continue
                    compare(text, item, start)
        if anchors:
            places, items = (np.concatenate([p[i] for p in anchors]) for i in (0, 1))
            texts_of = np.searchsorted(ends, places, side="right")
            whole = places + SHINGLE <= ends[texts_of]
            for candidate in sorted(self._dense_starts(places[whole], items[whole], texts_of[whole], begins)):
                compare(*candidate)
        return found


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``hits``: the benchmark items (``item_id``, ``similarity``, ``start`` in words) that each whole text holds.

    ``benchmark`` has ``item_id`` and ``text``.  Items are read to the driver and searched in blocks of
    ``ITEMS_AT_ONCE``, so what is sent to tasks has a bound.  Items without a word are never found; an item
    shorter than a shingle is found where its words stand.  A null text holds nothing.  Hits are in order of
    the items; an existing column ``hits`` is replaced.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    hits = f"array<struct<item_id:{kind},similarity:double,start:int>>"
    found = docs.drop("hits") if keep is None else docs
    names = [c for c in (docs.columns if keep is None else keep) if c != "hits"]
    parts, block = [], []
    rows = benchmark.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator()

    def search(block: list) -> None:
        nonlocal found
        ids = [r[0] for r in block]
        finder = PassageFinder([plain_words((r[1] or "").encode()) for r in block])
        column = f"_hits{len(parts)}"

        def values(texts: list[bytes]) -> list:
            return [
                [[{"item_id": ids[i], "similarity": s, "start": at} for i, (s, at) in sorted(f.items())] for f in finder.find(texts)]
            ]

        found = with_text_columns(found, text, f"{column} {hits}", values, [*names, *([text] if text not in names else []), *parts])
        parts.append(column)

    for row in rows:
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            search(block)
            block = []
    if block or not parts:
        search(block)
    return found.select(*[F.col(f"`{c}`") for c in names], F.concat(*parts).alias("hits"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each document and benchmark item that it holds: ``key``, ``item_id``, ``similarity``, ``start``."""
    return with_benchmark_hits(docs, benchmark, keep=[key]).select(key, F.explode("hits").alias("h")).select(key, "h.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; all columns stay."""
    return with_benchmark_hits(docs.withColumnRenamed("hits", "_own_hits"), benchmark).where(F.size("hits") == 0).drop("hits").withColumnRenamed("_own_hits", "hits")
