"""Hard negatives: for an anchor and each of its nearest rows of the same label, the best rows of other labels just below.

Scores are inner products of vectors in whole numbers.  Every vector is stored with its angles to a few
reference directions.  By the triangle inequality for angles, those of two vectors bound the angle between
them, and with both lengths their score.  Bounds are widened by more than rounding can cost, so a row is left
unscored only where its score cannot lie in the window that is searched; the results are exact.

Rows lie in cells around the nearest reference direction.  The same bounds, taken over a cell, tell which cells
an anchor has to visit.  Cells are split by a hash of the ids, and anchors are dealt to slices, so the work of a
task is bounded however many rows resemble each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import hashed_sample
from strata.operators.ranking import materialize

#: Vector components become whole numbers after multiplication with this.
SCALE = 256
REFERENCES = 32
#: References are chosen among so many rows.
SAMPLE_ROWS = 2_000
TILE_ROWS = 10_000
TILE_ANCHORS = 20_000
# Stored angles are off by less than this many radians.
_SLACK = 1e-6
_LEAST, _MOST = -(1 << 62), 1 << 62


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors**2).sum(1)), np.finfo(float).tiny)[:, None]


def _angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_directions(vectors) @ references.T, -1, 1))


def choose_references(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Directions far from each other: each is the one farthest from those before it.  Vectors of zeros have none."""
    directions = _directions(vectors[vectors.any(axis=1)])
    if not len(directions):
        return np.eye(1, vectors.shape[1])
    chosen = [0]
    nearest = directions @ directions[0]
    while len(chosen) < min(count, len(directions)):
        chosen.append(int(nearest.argmin()))
        np.maximum(nearest, directions @ directions[chosen[-1]], out=nearest)
    return directions[chosen]


def score_bounds(
    angles: np.ndarray, length: float, nearest: np.ndarray, farthest: np.ndarray, shortest: np.ndarray, longest: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest possible score of one vector with each of many, or with each of many cells.

    ``nearest`` and ``farthest`` are the angles of the others to the references, ``shortest`` and ``longest`` their
    lengths; for a single vector the two are the same.
    """
    apart = np.maximum(nearest - angles, angles - farthest).max(1)
    reach = np.minimum(angles + farthest, 2 * np.pi - angles - nearest).min(1)
    best, worst = np.cos(np.maximum(apart - _SLACK, 0)), np.cos(np.minimum(reach + _SLACK, np.pi))
    most = length * np.where(best > 0, longest, shortest) * best
    least = length * np.where(worst > 0, shortest, longest) * worst
    return least - 1 - 1e-9 * np.abs(least), most + 1 + 1e-9 * np.abs(most)


@dataclass
class Cells:
    """For each cell the range of its angles and lengths, and the number of its parts."""

    nearest: np.ndarray
    farthest: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    parts: np.ndarray


def _numbers(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)


def _batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``asks``, the vector and its angles in binary form, its ``length`` and ``cell``."""
    shared = rows.sparkSession.sparkContext.broadcast(references)
    schema = pa.schema(
        [("id", pa.int64()), ("label", pa.int64()), ("asks", pa.bool_()), ("cell", pa.int32()), ("length", pa.float64())]
        + [("vector", pa.binary()), ("angles", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        refs = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = np.array(pa.compute.list_value_length(batch.column("v")))
            vectors = np.zeros((batch.num_rows, refs.shape[1]), np.int64)
            vectors[np.arange(refs.shape[1]) < sizes[:, None]] = batch.column("v").flatten().to_numpy()
            angles = _angles(vectors.astype(float), refs)
            lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
            binary = [[row.tobytes() for row in part] for part in (vectors, angles)]
            yield _batch(schema, [*(batch.column(c) for c in ("id", "label", "asks")), angles.argmin(1), lengths, *binary])

    return rows.mapInArrow(run, "id long, label long, asks boolean, cell int, length double, vector binary, angles binary")


def measure_cells(angled: DataFrame, count: int, tile_rows: int) -> Cells:
    """Summarize every cell; what reaches the driver depends on the number of references alone."""

    def summary(parts: list[dict]) -> dict:
        low, high = (np.array([np.frombuffer(p[c]) for p in parts]) for c in ("nearest", "farthest"))
        lengths = min(p["shortest"] for p in parts), max(p["longest"] for p in parts)
        return {"nearest": low.min(0).tobytes(), "farthest": high.max(0).tobytes(), "shortest": lengths[0], "longest": lengths[1], "n": sum(p["n"] for p in parts)}

    names = ["cell", "nearest", "farthest", "shortest", "longest", "n"]
    schema = pa.schema(zip(names, [pa.int32(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.int64()], strict=True))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, dict] = {}
        for batch in batches:
            cells, lengths = batch.column("cell").to_numpy(), batch.column("length").to_numpy()
            angles = _numbers(batch.column("angles"), np.float64, len(cells))
            for cell in np.unique(cells).tolist():
                own = cells == cell
                new = {"nearest": angles[own].min(0).tobytes(), "farthest": angles[own].max(0).tobytes(), "n": int(own.sum())}
                new |= {"shortest": float(lengths[own].min()), "longest": float(lengths[own].max())}
                found[cell] = summary([new, found[cell]]) if cell in found else new
        yield pa.RecordBatch.from_pylist([{"cell": cell, **s} for cell, s in found.items()], schema)

    def together(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([{"cell": table["cell"][0].as_py(), **summary(table.to_pylist())}], schema)

    ddl = "cell int, nearest binary, farthest binary, shortest double, longest double, n long"
    cells = angled.select("cell", "length", "angles").mapInArrow(each, ddl).groupBy("cell").applyInArrow(together, ddl)
    # A cell without rows has no parts, so nothing is sent there.
    out = Cells(np.zeros((count, count)), np.zeros((count, count)), np.zeros(count), np.zeros(count), np.zeros(count, np.int64))
    for row in cells.toLocalIterator():
        at = row["cell"]
        out.nearest[at], out.farthest[at] = np.frombuffer(row["nearest"]), np.frombuffer(row["farthest"])
        out.shortest[at], out.longest[at], out.parts[at] = row["shortest"], row["longest"], -(-row["n"] // tile_rows)
    return out


def _tile(cell: Column, part: Column, slice_: Column) -> Column:
    return F.shiftleft(cell.cast("long"), 48) + F.shiftleft(part.cast("long"), 24) + slice_


def best_in_windows(angled: DataFrame, asked: DataFrame, cells: Cells, same: bool, keep: int, slices: int, home: bool = False) -> DataFrame:
    """Up to ``keep`` best rows for every window of every anchor: ``anchor``, ``window`` (its number), ``id``, ``score``.

    ``asked`` holds anchors in the form of :func:`with_angles` with the windows' bounds ``low`` and ``high``.  Rows share the
    anchor's label or, without ``same``, have another one.  ``home`` searches only the cell that the anchor lies in.
    """
    shared = angled.sparkSession.sparkContext.broadcast(cells)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_cells, places, targets = shared.value, [], []
            for i, row in enumerate(batch.select(["cell", "length", "angles", "low", "high"]).to_pylist()):
                angles = np.frombuffer(row["angles"])
                least, most = score_bounds(angles, row["length"], all_cells.nearest, all_cells.farthest, all_cells.shortest, all_cells.longest)
                open_ = (all_cells.parts > 0) & (most >= min(row["low"])) & (least <= max(row["high"]))
                found = [row["cell"]] if home else np.flatnonzero(open_).tolist()
                places += [i] * len(found)
                targets += found
            yield batch.take(pa.array(places, pa.int64())).append_column("visit", pa.array(targets, pa.int32()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor", pa.int64()), ("window", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])
        tile, held, points = None, [], None
        for batch in batches:
            groups = batch.column("tile").to_numpy()
            kinds = batch.column("low").is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(groups) != 0) | (np.diff(kinds.astype(int)) != 0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(groups)], strict=True):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if groups[a] != tile:
                    tile, held, points = groups[a], [], None
                if not kinds[a]:
                    held.append(part)
                    continue
                if points is None and held:
                    points, held = _Points(pa.Table.from_batches(held)), []
                if points is not None:
                    hits = [h for row in part.to_pylist() for h in points.best(row, same, keep)]
                    yield _batch(schema, [[h[i] for h in hits] for i in range(4)])

    columns = ["id", "label", "length", "vector", "angles"]
    parts = F.element_at(F.array(*[F.lit(max(int(p), 1)) for p in cells.parts]), F.col("cell") + 1)
    every = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    no_window = F.lit(None).cast("array<long>")
    points = angled.select("cell", F.pmod(F.xxhash64("id"), parts).alias("part"), every, *columns).select(
        _tile(F.col("cell"), F.col("part"), F.col("slice")).alias("tile"), *columns, no_window.alias("low"), no_window.alias("high")
    )
    names = [*columns, "cell", "low", "high"]
    ddl = "id long, label long, length double, vector binary, angles binary, cell int, low array<long>, high array<long>, visit int"
    sent = asked.select(*names).mapInArrow(visits, ddl)
    in_cell = F.element_at(F.array(*[F.lit(max(int(p), 1)) for p in cells.parts]), F.col("visit") + 1)
    anchors = sent.select("*", F.explode(F.sequence(F.lit(0), in_cell - 1)).alias("part")).select(
        _tile(F.col("visit"), F.col("part"), F.pmod(F.xxhash64("id"), F.lit(slices))).alias("tile"), *columns, "low", "high"
    )
    together = points.unionByName(anchors).repartition("tile").sortWithinPartitions("tile", F.col("low").isNotNull())
    found = together.mapInArrow(search, "anchor long, window int, id long, score long")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


class _Points:
    """The rows of a tile; full repeats of a row are held once."""

    def __init__(self, table: pa.Table) -> None:
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        keys = [(i, n, v) for i, n, v in zip(ids.tolist(), labels.tolist(), table["vector"].to_pylist(), strict=True)]
        first = np.array(sorted({k: at for at, k in reversed(list(enumerate(keys)))}.values()))
        self.ids, self.labels = ids[first], labels[first]
        self.vectors = _numbers(table["vector"], np.int64, len(ids))[first]
        self.angles = _numbers(table["angles"], np.float64, len(ids))[first]
        self.lengths = table["length"].to_numpy()[first]

    def best(self, anchor: dict, same: bool, keep: int) -> Iterator[tuple[int, int, int, int]]:
        angles, own = np.frombuffer(anchor["angles"]), anchor["id"]
        allowed = np.flatnonzero(((self.labels == anchor["label"]) == same) & (self.ids != own))
        near, lengths = self.angles[allowed], self.lengths[allowed]
        least, most = score_bounds(angles, anchor["length"], near, near, lengths, lengths)
        overlap = np.zeros(len(allowed), bool)
        for low, high in zip(anchor["low"], anchor["high"], strict=True):
            overlap |= (most >= low) & (least <= high)
        rows = allowed[overlap]
        scores, ids = self.vectors[rows] @ np.frombuffer(anchor["vector"], np.int64), self.ids[rows]
        for window, (low, high) in enumerate(zip(anchor["low"], anchor["high"], strict=True)):
            fit = np.flatnonzero((scores >= low) & (scores <= high))
            if len(fit) > keep:
                fit = fit[scores[fit] >= np.partition(scores[fit], -keep)[-keep]]
            for at in fit[np.lexsort((ids[fit], -scores[fit]))][:keep].tolist():
                yield own, window, int(ids[at]), int(scores[at])


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    share: tuple[int, int] = (80, 100),
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    tile_rows: int = TILE_ROWS,
    tile_anchors: int = TILE_ANCHORS,
) -> DataFrame:
    """For each row where ``anchors`` holds and each of its ``positives``, the best ``negatives`` in the window below.

    Positives are the best other rows of the anchor's label.  Negatives are the best rows of other labels that score
    from ``share[0]`` to ``share[1]`` percent of what the positive scores.  Higher scores come first, ties go to the smaller id; fewer rows
    are returned where there are no more.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    Rows with a null id or label take no part, nor do vectors that are null or hold a null or non-finite
    component, or are too long for their scores to fit 64 bits.  Shorter vectors count as followed by zeros.
    Full repeats of a row count once.
    """
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * SCALE))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < 2.0**31))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = usable.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("asks"), whole.alias("v")
    ).where(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x) < 2.0**61)
    width, asking = rows.agg(F.max(F.size("v")), F.count_if("asks")).first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not asking or not width:
        return vectors.sparkSession.createDataFrame([], result)
    padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    sample = hashed_sample(rows.select("id", padded.alias("v")), "id", SAMPLE_ROWS).select("v").collect()
    references = choose_references(np.array([r["v"] for r in sample], float).reshape(-1, width))

    angled = materialize(with_angles(rows, references), "angles")
    cells = measure_cells(angled, len(references), tile_rows)
    slices = -(-asking // tile_anchors)
    asked = angled.where("asks").dropDuplicates(["id"])
    all_scores = {"low": F.array(F.lit(_LEAST)), "high": F.array(F.lit(_MOST))}
    # The anchor's own cell shows how high a positive must score at least; most other cells cannot reach that.
    near = best_in_windows(angled, asked.withColumns(all_scores), cells, True, positives, slices, home=True)
    enough = near.where(F.col("rank") == positives).select(F.col("anchor").alias("id"), F.col("score").alias("_enough"))
    above = asked.join(enough, "id", "left").withColumns(all_scores | {"low": F.array(F.coalesce("_enough", F.lit(_LEAST)))})
    found = materialize(best_in_windows(angled, above, cells, True, positives, slices), "positives")

    part = [F.col("score").cast("decimal(20,0)") * s / 100 for s in share]
    windows = found.withColumns({"low": F.ceil(part[0]).cast("long"), "high": F.floor(part[1]).cast("long")}).groupBy("anchor").agg(
        F.array_sort(F.collect_list(F.struct("rank", "low", "high"))).alias("w")
    )
    below = asked.join(windows, asked["id"] == windows["anchor"]).withColumns({"low": F.col("w.low"), "high": F.col("w.high")})
    hard = best_in_windows(angled, below, cells, False, negatives, slices)
    pairs = hard.select("anchor", (F.col("window") + 1).alias("_positive"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = found.select("anchor", F.col("rank").alias("_positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(known, ["anchor", "_positive"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
