"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

The 64-bit fingerprint of a document is cut into three segments.  Every 23-bit word lies within distance
3 of exactly one codeword of the binary Golay code, and two words that differ in at most 2 bits always
have a codeword within distance 4 in common.  So the indices of the codewords near a segment (one or six)
are keys that survive bit errors.  Of three segments that hold at most 2 errors together one holds none;
a key joins such an exact segment with a fuzzy index of the segment after it.  Fingerprints that meet
under a key are verified by their true distance, and links are followed to groups.

Equal fingerprints are collapsed first.  A key under which very many different fingerprints meet is not
compared pair by pair: its fingerprints are linked through the words one bit away from them, which at
most 65 fingerprints share.  Both ways are exact, so no link is lost.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import with_text_columns
from strata.operators.components import connected_components
from strata.operators.ranking import materialize

MAX_DISTANCE = 2
SEED = 42
#: Keys under which more fingerprints meet take the way of shared one-bit neighbours.
PAIRWISE_FINGERPRINTS = 64
# Bits and first bit of the three segments of a fingerprint.
_SEGMENTS = ((21, 0), (21, 21), (22, 42))
# Generator polynomial of the binary Golay code [23, 12, 7].
_GENERATOR = 0xC75
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    ASCII letters are lower-cased and words are split at ASCII white space.  A text with fewer words than
    a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - shingle + 1)]
    ends = ends[-len(starts) :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        spans = map(slice, starts[at : at + _HASHES_AT_ONCE].tolist(), ends[at : at + _HASHES_AT_ONCE].tolist())
        hashes = list(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)))
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a signed long) of every whole text; a null text counts as empty."""

    def prints(texts: list[bytes]) -> list:
        return [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)]

    return with_text_columns(docs, text, "fingerprint long", prints, keep)


def _near_errors() -> np.ndarray:
    """For each of the 2048 syndromes, the error patterns of at most 4 bits that have it; short rows repeat their first."""
    bits = [1 << i for i in range(23)]
    rows: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for chosen in itertools.combinations(bits, weight):
            rows[int(_syndromes(np.array([sum(chosen)]))[0])].append(sum(chosen))
    return np.array([r + r[:1] * (6 - len(r)) for r in rows])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the code's generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (_GENERATOR << (bit - 11))
    return rest


def fuzzy_keys(prints: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint (18 columns, with repeats): any two at most 2 bits apart have one in common."""
    bits = prints.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for n, at in _SEGMENTS]
    keys = []
    for i in range(3):
        fuzzy = parts[(i + 1) % 3]
        index = (fuzzy[:, None] ^ errors[_syndromes(fuzzy)]) >> 11
        keys.append((i << 34) | (parts[i][:, None] << 12) | index)
    return np.concatenate(keys, axis=1)


def _linked(found: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among a few fingerprints: each to the smallest of its group."""
    near = np.bitwise_count(found[:, None] ^ found[None, :]) <= distance
    group = np.arange(len(found))
    while True:
        least = np.where(near, group[None, :], len(found)).min(1)
        if (least == group).all():
            return [(int(found[i]), int(found[g])) for i, g in enumerate(group) if g != i]
        group = least


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``distance`` (0 to 2) bits apart, directly or by steps."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"fuzzy keys find distances from 0 to {MAX_DISTANCE}, not {distance}")
    errors = _near_errors()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            found = np.sort(fuzzy_keys(own, errors), axis=1)
            fresh = np.diff(found, axis=1, prepend=-1) != 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[fresh]), pa.array(np.repeat(own, fresh.sum(1)))], ["key", "fingerprint"]
            )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for x in batch.column(0) for pair in _linked(np.sort(x.values.to_numpy()), distance)]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    keyed = prints.mapInArrow(keys, "key long, fingerprint long")
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    shared = materialize(keyed.join(sizes, "key"), "fuzzy-keys")
    few = shared.where(F.col("_n") <= PAIRWISE_FINGERPRINTS).groupBy("key").agg(F.collect_list("fingerprint").alias("found"))
    links = few.select("found").mapInArrow(link, "a long, b long")
    # Two fingerprints differ in at most 2 bits exactly if they share a word at most one bit away from both.
    flips = [0] + [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    many = shared.where(F.col("_n") > PAIRWISE_FINGERPRINTS).select("fingerprint").distinct()
    near = many.select("fingerprint", F.explode(F.array(*[F.lit(x).cast("long") for x in flips])).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("word")
    )
    if distance == 2:
        hubs = near.groupBy("word").agg(F.min("fingerprint").alias("b"))
        crowded = near.join(hubs, "word").select(F.col("fingerprint").alias("a"), "b")
    else:
        others = many.withColumnRenamed("fingerprint", "b")
        crowded = near.join(others, near["word"] == others["b"]).select(F.col("fingerprint").alias("a"), "b")
        crowded = crowded.where(F.lit(distance == 1))
    return links.unionByName(crowded.where("a != b")).distinct()


def near_duplicate_groups(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint`` and ``group`` of every fingerprint; those without a near one are a group of their own."""
    distinct = materialize(prints.select("fingerprint").distinct(), "fingerprints")
    groups = connected_components(fingerprint_links(distinct, distance))
    joined = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
    return joined.select("fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def label_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = MAX_DISTANCE, key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` (the smallest key in the group) of every document.

    Null keys stay in their groups but never name one, unless a group has no other; repeated rows stay.
    """
    prints = materialize(with_fingerprints(docs, shingle, keep=[key]), "document-fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("_first"))
    groups = near_duplicate_groups(first, distance)
    named = first.join(groups, "fingerprint")
    least = named.groupBy("group").agg(F.min("_first").alias("component_id"))
    labels = named.join(least, "group").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(key, "fingerprint", "component_id")


def _row_key(key: str, text: str) -> Column:
    return F.xxhash64(key, F.coalesce(F.col(text), F.lit("")))


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = MAX_DISTANCE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest ``key``; all columns stay.

    A null key counts as the largest.  Of rows that repeat both key and text one stays, whichever.
    """
    rows = docs.select(F.col(key).alias("_key"), _row_key(key, text).alias("_row"), F.col(text).alias("_text"))
    prints = materialize(with_fingerprints(rows, shingle, "_text", keep=["_key", "_row"]), "document-fingerprints")
    order = F.struct(F.col("_key").isNull().alias("n"), F.col("_key").alias("k"), F.col("_row").alias("r"))
    first = prints.groupBy("fingerprint").agg(F.min(order).alias("_first"))
    named = first.join(near_duplicate_groups(first, distance), "fingerprint")
    winners = named.groupBy("group").agg(F.min("_first").alias("_first"))
    chosen = winners.select(F.col("_first.r").alias("_row")).distinct()
    kept = docs.withColumn("_row", _row_key(key, text)).join(chosen, "_row")
    return kept.dropDuplicates(["_row"]).select(*docs.columns)
