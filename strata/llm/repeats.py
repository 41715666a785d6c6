"""Removal of long byte strings that occur more than once in a corpus.

Every ``length``-byte window of a text is assigned to its smallest hashed ``ANCHOR``-byte substring.
Neighbouring windows mostly share this anchor and form a segment, and equal windows always share it, so
repeats can only lie between segments of one anchor.  Segments whose anchor occurs once are dropped,
equal ones are collapsed to one with a count, and what is left goes to shards by anchor.  Each shard
builds a run-length index (a run-compressed Burrows-Wheeler transform with sampled run ends), streams the
longest match of every byte and marks the windows that match in full.

An anchor shared by very many different segments, such as a line that stands in a large part of all
documents, isn't gathered in one shard: its windows are counted by hash instead, which finds the same.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import join_groups, map_texts, raw_texts
from strata.llm.run_length_index import longest_matches
from strata.operators.ranking import materialize

LENGTH = 200
ANCHOR = 32
#: Text indexed at a time by one task.
SHARD_BYTES = 4 << 20
#: Anchors with more different segments are counted window by window.
INDEXED_SEGMENTS = 5000
_BASE = 0x9E3779B97F4A7C15
_LAST = np.uint64((1 << 64) - 1)
_HALF = np.uint64(32)


@functools.cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(200).integers(0, 1 << 64, 256, dtype=np.uint64)


@functools.lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    return np.cumprod(up), np.cumprod(down)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hash_sums(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give the hash of any substring, and what to multiply a difference by."""
    size = 1 << max(16, len(text).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_byte_values()[np.frombuffer(text, np.uint8)] * up[: len(text)], out=sums[1:])
    return sums, down


def window_hashes(text: bytes, width: int) -> np.ndarray:
    """Hash of every ``width``-byte substring, in order."""
    if len(text) < width:
        return np.zeros(0, np.uint64)
    sums, down = _hash_sums(text)
    return _mixed((sums[width:] - sums[:-width]) * down[: len(sums) - width])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    padded = np.concatenate([values, np.full(-len(values) % width, _LAST)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, anchor and content hash of each segment: neighbouring windows that share one place of an anchor.

    Of equal anchors in a window the first counts, so windows that repeat within a text lie in different segments.
    """
    if len(text) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    hashes = window_hashes(text, ANCHOR)
    ranked = (hashes >> _HALF << _HALF) | np.arange(len(hashes), dtype=np.uint64)
    places = (_smallest(ranked, length - ANCHOR + 1) & np.uint64((1 << 32) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    stops = np.append(starts[1:], len(places)) + length - 1
    sums, down = _hash_sums(text)
    return starts, stops, hashes[places[starts]], _mixed((sums[stops] - sums[starts]) * down[starts])


def _ranges(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Union of half-open ranges given in order of their starts."""
    if not len(starts):
        return []
    reach = np.maximum.accumulate(stops)
    first = np.concatenate([[True], starts[1:] > reach[:-1]])
    last = np.append(np.flatnonzero(first)[1:], len(starts)) - 1
    return list(zip(starts[first].tolist(), reach[last].tolist(), strict=True))


def _row_key(key: str, text: str) -> Column:
    return F.xxhash64(key, F.coalesce(F.col(text), F.lit("")))


def _segment_table(rows: DataFrame, length: int) -> DataFrame:
    schema = "row long, start int, stop int, anchor long, content long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [segments(t, length) for t in raw_texts(batch, "_text")]
            counts = [len(f[0]) for f in found]
            columns = [pa.array(np.repeat(batch.column("_row").to_numpy(), counts))]
            for i, kind in enumerate((np.int32, np.int32, np.int64, np.int64)):
                joined = np.concatenate([f[i] for f in found])
                columns.append(pa.array(joined.view(kind) if kind == np.int64 else joined.astype(kind)))
            yield pa.RecordBatch.from_arrays(columns, ["row", "start", "stop", "anchor", "content"])

    return map_texts(rows, "_text", schema, cut)


def _with_bytes(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Cut the chosen segments (row, start, stop, anchor, content, copies) out of their texts."""
    columns = ("start", "stop", "anchor", "content", "copies")
    wanted = chosen.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("wanted"))
    joined = wanted.join(rows, wanted["row"] == rows["_row"]).select("wanted", "_text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = raw_texts(batch, "_text"), batch.column("wanted")
            flat = lists.flatten()
            owner = np.repeat(np.arange(len(texts)), pa.compute.list_value_length(lists).to_numpy())
            spans = zip(owner.tolist(), flat.field("start").to_pylist(), flat.field("stop").to_pylist(), strict=True)
            cuts = pa.array([texts[i][a:b] for i, a, b in spans], pa.binary())
            yield pa.RecordBatch.from_arrays([flat.field(c) for c in columns[2:]] + [cuts], [*columns[2:], "bytes"])

    return map_texts(joined, "_text", "anchor long, content long, copies long, bytes binary", cut)


_MARKS = "anchor long, content long, spans array<struct<a:int,b:int>>"


def _marks(anchors: list, contents: list, spans: list) -> pa.RecordBatch:
    pairs = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
    spans = [[{"a": a, "b": b} for a, b in s] for s in spans]
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors, pa.int64()), pa.array(contents, pa.int64()), pa.array(spans, pairs)], ["anchor", "content", "spans"]
    )


def _indexed_marks(found: DataFrame, length: int) -> DataFrame:
    """Spans of each segment that repeat, from a run-length index over all segments of the same anchors."""

    def marks_of(group: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        texts = [g[3] for g in group]
        matches, at, spans = longest_matches(texts), 0, []
        for _, _, copies, text in group:
            starts = np.flatnonzero(matches[at : at + len(text)] >= length)
            spans.append([(0, len(text))] if copies > 1 else _ranges(starts, starts + length))
            at += len(text) + 1
        kept = [i for i, s in enumerate(spans) if s]
        return _marks([group[i][0] for i in kept], [group[i][1] for i in kept], [spans[i] for i in kept])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[tuple[int, int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if size > SHARD_BYTES and row[0] != shard[-1][0]:
                    yield marks_of(shard)
                    shard, size = [], 0
                shard.append(row)
                size += len(row[3])
        if shard:
            yield marks_of(shard)

    together = found.select("anchor", "content", "copies", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(index, _MARKS)


def _counted_marks(found: DataFrame, length: int) -> DataFrame:
    """The same spans for segments of crowded anchors: windows are counted by their hash."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [window_hashes(t, length) for t in batch.column("bytes").to_pylist()]
            counts = [len(h) for h in hashes]
            own = [pa.array(np.repeat(batch.column(c).to_numpy(), counts)) for c in ("anchor", "content", "copies")]
            places = np.concatenate([np.arange(n, dtype=np.int32) for n in counts])
            columns = [*own, pa.array(places), pa.array(np.concatenate(hashes).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "copies", "place", "window"])

    every = found.mapInArrow(windows, "anchor long, content long, copies long, place int, window long")
    counts = every.groupBy("window").agg(F.sum("copies").alias("_n")).where("_n > 1")
    span = F.struct(F.col("place").alias("a"), (F.col("place") + length).cast("int").alias("b"))
    return every.join(counts, "window").groupBy("anchor", "content").agg(F.collect_list(span).alias("spans"))


def repeated_spans(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """``_row`` and unordered ``spans`` (from, to) of all bytes covered by a ``length``-byte string found elsewhere too.

    ``rows`` holds ``_row`` (the key of a text) and ``_text``.  Rows of equal key are copies of each other.
    """
    table = materialize(_segment_table(rows, length), "segments")
    repeated = materialize(table.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "repeated-anchors")
    # A line found in a large part of all documents gives as many segments of one anchor; those aren't gathered in one task.
    shared = materialize(join_groups(table, repeated, ["anchor"], "_n").drop("_n"), "shared-segments")
    place = F.min(F.struct("row", "start", "stop")).alias("_at")
    distinct = shared.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), place)
    distinct = distinct.select("anchor", "content", "copies", "_at.*")
    # At most one anchor in INDEXED_SEGMENTS segments can be crowded.
    crowded = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > INDEXED_SEGMENTS).select("anchor")
    found = materialize(_with_bytes(rows, distinct), "segment-bytes")
    marks = _indexed_marks(found.join(crowded, "anchor", "left_anti"), length)
    marks = marks.unionByName(_counted_marks(found.join(crowded, "anchor", "left_semi"), length))
    spans = shared.join(marks, ["anchor", "content"]).select(
        "row", F.transform("spans", lambda s: F.struct((s["a"] + F.col("start")).alias("a"), (s["b"] + F.col("start")).alias("b"))).alias("s")
    )
    return spans.groupBy("row").agg(F.flatten(F.collect_list("s")).alias("spans")).withColumnRenamed("row", "_row")


def cut_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[bytes, int]:
    """The text without the bytes of any span, and how many separate runs that removes."""
    order = np.argsort(starts, kind="stable")
    runs = _ranges(starts[order], stops[order])
    edges = [0, *[e for run in runs for e in run], len(text)]
    return b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]), len(runs)


def cut_repeats(
    docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Find every byte covered by a ``length``-byte string that starts anywhere else too, and cut it.

    Adds to the ``keep`` columns (default: all) ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (separate runs removed); existing columns of these names are replaced.  Strings are judged on
    the input, so all copies of a repeat go.  Matches may overlap and may lie in one text but never cross
    texts.  A null text counts as empty.
    """
    added = T.StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")
    names = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    schema = T.StructType([docs.schema[c] for c in names] + added.fields)
    rows = docs.select(_row_key(key, text).alias("_row"), F.col(text).alias("_text"))
    spans = repeated_spans(rows.where(F.octet_length("_text") >= length), length)
    inner = docs.select(*[F.col(f"`{c}`") for c in names], _row_key(key, text).alias("_row"), F.col(text).alias("_text"))
    joined = inner.join(spans, "_row", "left").select(*names, "_text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = raw_texts(batch, "_text"), batch.column("spans")
            counts = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            starts, stops = (lists.flatten().field(c).to_numpy(zero_copy_only=False) for c in "ab")
            ends = np.cumsum(counts)
            found = [cut_spans(t, starts[e - n : e], stops[e - n : e]) for t, e, n in zip(texts, ends, counts, strict=True)]
            columns = [batch.column(c) for c in names] + [pa.array([f[0] for f in found], pa.binary())]
            columns += [pa.array(list(map(len, texts)), pa.int64())]
            columns += [pa.array([len(t) - len(f[0]) for t, f in zip(texts, found, strict=True)], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([f[1] for f in found], pa.int64())], schema.names)

    return map_texts(joined, "_text", schema, cut)


def remove_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeats cut out of ``text``; all rows and columns stay, and a null text stays null.

    Where a cut leaves part of a character, that part goes too.
    """
    whole = F.try_validate_utf8(F.col("kept").cast("string"))
    cleaned = F.when(whole.isNotNull(), whole).otherwise(F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    found = cut_repeats(docs.withColumn("_null", F.col(text).isNull()), length, key, text)
    return found.withColumn(text, F.when(~F.col("_null"), cleaned)).select(*docs.columns)
