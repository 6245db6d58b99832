"""Hard negatives for embeddings: rows of another label that come close to an anchor, but not too close.

Vectors are compared by the inner product of their components in whole steps,
so scores are exact. Each anchor's best rows of its own label are its positives,
and for each positive the negatives are the best rows of other labels whose
score lies in a band below the positive's.

Few pairs need a score. Some vectors serve as reference directions, and every
row's angles to them are stored. The angle between two vectors lies between the
difference and the sum of their angles to any reference direction. That gives
an interval for its cosine, and multiplied by the lengths, with a margin for
rounding, one for the score. Rows are stored in the order of their nearest
direction and their angle to it, so neighbours are alike, and a window of them is
ruled out for an anchor as a whole when its interval misses what the anchor
still looks for. How many windows fall away depends on how clustered the vectors
are; results don't.

All rows are searched for a bounded number of anchors at a time, which are
broadcast. A task returns its best rows for each of them, and their number does
not depend on how many rows it has read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.session import ROW_KEY, checkpoint_root, materialize, run_id, with_row_keys

STEPS = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score in percent of the positive's.
BAND = (50, 95)

DIRECTIONS = 16
WINDOW_ROWS = 512
# Components of the anchors that are searched for at a time: 32 MB.
ANCHOR_COMPONENTS = 1 << 22
# Vectors from this length on, in steps, have scores beyond 64 bits.
LONGEST = 2.0**31
# Queries that are looked at together, and candidates that a task holds before it picks the best.
QUERY_SLICE = 2048
HELD = 1 << 18
# Rounding errors of an angle in radians stay far below this.
ANGLE_MARGIN = 1e-6

_FOUND = "query long, score long, vec_id long, key long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = len(column[0]) if len(column) else 0
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def _angles(vectors: np.ndarray, lengths: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each direction of length 1; a vector without length is at a right angle to all."""
    cosines = vectors @ directions.T / np.where(lengths > 0, lengths, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def _placed(directions: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, lengths = _matrix(batch.column("vector"), float), batch.column("length").to_numpy()
            angles = _angles(vectors, lengths, directions) if batch.num_rows else np.zeros((0, len(directions)))
            offsets = pa.array(np.arange(len(angles) + 1, dtype=np.int32) * len(directions))
            nearest = angles.argmin(axis=1)
            added = [pa.ListArray.from_arrays(offsets, pa.array(angles.ravel())), pa.array(nearest), pa.array(angles.min(axis=1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "angles", "nearest", "angle"])

    return run


def _prepared(vectors: DataFrame, vector: str, steps: int) -> DataFrame:
    """Valid rows in whole steps with their length, angles and a key, stored in the order of their directions."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(steps)) * x.cast("double")))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LONGEST / steps))
    rows = vectors.where("vec_id is not null and label is not null").where(F.coalesce(fits, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "is_anchor", whole.alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    rows = with_row_keys(rows.withColumn("length", length).where(F.col("length") < LONGEST), "negative-vectors")
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = rows.select("vec_id", "label", F.col("is_anchor"), padded.alias("vector"), "length", F.col(ROW_KEY).alias("key"))

    chosen = rows.where("length > 0").orderBy(F.xxhash64("key"), "key").limit(DIRECTIONS).select("vector", "length").toArrow()
    directions = _matrix(chosen["vector"], float) / chosen["length"].to_numpy()[:, None] if chosen.num_rows else np.eye(1, width)
    schema = "vec_id long, label long, is_anchor boolean, vector array<long>, length double, key long, angles array<double>, nearest long, angle double"
    order = ["nearest", "angle", "key"]
    placed = rows.mapInArrow(_placed(directions), schema)
    return materialize(placed.repartitionByRange(*order).sortWithinPartitions(*order), "negative-placed")


@dataclass
class Rows:
    """Some rows of the prepared table as arrays."""

    key: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    length: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> Rows:
        plain = [table.column(c).to_numpy() for c in ("key", "vec_id", "label")]
        return cls(*plain, _matrix(table.column("vector"), np.int64), table.column("length").to_numpy(), _matrix(table.column("angles"), float))

    def __getitem__(self, some) -> Rows:
        return Rows(*(values[some] for values in vars(self).values()))


@dataclass
class Queries:
    """What is looked for: the best ``k`` rows of the anchor's own or of another label with a score from ``low`` to ``high``."""

    anchors: Rows
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    own_label: bool
    k: int


def _score_bounds(anchors: Rows, window: Rows) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that any row of the window can have with each anchor."""
    nearest, farthest = window.angles.min(axis=0), window.angles.max(axis=0)
    least = np.maximum(nearest - anchors.angles, anchors.angles - farthest).max(axis=1) - ANGLE_MARGIN
    most = np.minimum(anchors.angles + farthest, 2 * np.pi - anchors.angles - nearest).min(axis=1) + ANGLE_MARGIN
    highest, lowest = np.cos(np.clip(least, 0, np.pi)), np.cos(np.clip(most, 0, np.pi))
    lengths = anchors.length * window.length.min(), anchors.length * window.length.max()
    margin = 1 + 1e-9 * lengths[1]
    return np.minimum(lowest * lengths[0], lowest * lengths[1]) - margin, np.maximum(highest * lengths[0], highest * lengths[1]) + margin


def _scores(anchors: Rows, window: Rows) -> np.ndarray:
    """Inner products in whole numbers. Floating point is exact below 2**53, and much faster."""
    if anchors.length.max() * window.length.max() < 2.0**52:
        return (anchors.vector.astype(float) @ window.vector.astype(float).T).astype(np.int64)
    return anchors.vector @ window.vector.T


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows (query, score, vec_id, key), the ``k`` best of each query."""
    query, score, vec_id, key = found
    found = found[:, np.lexsort((key, vec_id, -score, query))]
    begins = np.flatnonzero(np.r_[True, found[0][1:] != found[0][:-1]])
    rank = np.arange(found.shape[1]) - np.repeat(begins, np.diff(np.r_[begins, found.shape[1]]))
    return found[:, rank < k]


def _in_window(queries: Queries, floors: np.ndarray, window: Rows) -> Iterator[np.ndarray]:
    """Rows of the window that a query looks for and that are no worse than its floor."""
    lowest, highest = _score_bounds(queries.anchors, window)
    low = np.maximum(queries.low, floors)
    open_queries = np.flatnonzero((highest[queries.anchor] >= low) & (lowest[queries.anchor] <= queries.high))
    for at in range(0, len(open_queries), QUERY_SLICE):
        own = open_queries[at : at + QUERY_SLICE]
        used, place = np.unique(queries.anchor[own], return_inverse=True)
        anchors = queries.anchors[used]
        scores = _scores(anchors, window)
        fits = (anchors.label[:, None] == window.label) == queries.own_label
        fits &= anchors.key[:, None] != window.key
        scores, fits = scores[place], fits[place]
        query, row = np.nonzero(fits & (scores >= low[own][:, None]) & (scores <= queries.high[own][:, None]))
        yield np.stack([own[query], scores[query, row], window.vec_id[row], window.key[row]])


def _searched(shared):
    """The best rows of a task for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        floors = np.full(len(queries.anchor), np.iinfo(np.int64).min)
        held, n_held = [np.zeros((4, 0), np.int64)], 0
        for batch in batches:
            rows = Rows.of(batch)
            for at in range(0, batch.num_rows, WINDOW_ROWS):
                for found in _in_window(queries, floors, rows[at : at + WINDOW_ROWS]):
                    held.append(found)
                    n_held += found.shape[1]
                    if n_held > HELD:
                        held = [best := _best(np.concatenate(held, axis=1), queries.k)]
                        n_held = 0
                        # The last of a full list is the least that a later row must reach.
                        full = np.flatnonzero(best[0][queries.k - 1 :] == best[0][: best.shape[1] - queries.k + 1]) + queries.k - 1
                        floors[best[0][full]] = best[1][full]
        best = _best(np.concatenate(held, axis=1), queries.k)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], ["query", "score", "vec_id", "key"])

    return run


def _search(rows: DataFrame, queries: Queries) -> DataFrame:
    """``query, rank, score, vec_id, key`` of the best rows for each query."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)
    found = rows.select("key", "vec_id", "label", "vector", "length", "angles").mapInArrow(_searched(shared), _FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= queries.k)


def hard_negatives(
    vectors: DataFrame,
    vector: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band: tuple[int, int] = BAND,
    steps: int = STEPS,
    anchor_components: int = ANCHOR_COMPONENTS,
) -> DataFrame:
    """Hard negatives for each row of ``vectors(vec_id, label, <vector>, is_anchor)`` that ``is_anchor``.

    Components are scaled by ``steps`` and rounded down. Of each anchor the best
    ``positives`` other rows of its label are taken, and for each of them the best
    ``negatives`` rows of other labels with a score from ``band[0]`` to
    ``band[1]`` percent of the positive's. Higher scores come first, equal ones
    by the smaller vec_id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has
    no row. Rows with a null vec_id, label or vector, with a component that is
    null or not finite, or with a length from ``LONGEST`` steps on take no
    part. Shorter vectors are filled up with zeros. Repeated rows are rows of their
    own. A table without rows gives none.
    """
    spark = vectors.sparkSession
    rows = _prepared(vectors, vector, steps)
    anchors = rows.where("is_anchor")
    n_anchors, width = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_anchors:
        return spark.createDataFrame([], _RESULT)
    # Twice as many parts as would fit on average, so that chance doesn't overfill one.
    parts = max(1, -(-2 * n_anchors * width // anchor_components)) if n_anchors * width > anchor_components else 1
    folder = f"{checkpoint_root(spark)}/tables/negatives-{run_id()}"
    for part in range(parts):
        own = Rows.of(anchors.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).toArrow())
        if not len(own.key):
            continue
        every = np.arange(len(own.key))
        widest = np.iinfo(np.int64)
        wanted = Queries(own, every, np.full(len(every), widest.min), np.full(len(every), widest.max), True, positives)
        near = _search(rows, wanted).toArrow()
        query, score, positive_id = (near[c].to_numpy() for c in ("query", "score", "vec_id"))
        wanted = Queries(own, query, -(-band[0] * score // 100), band[1] * score // 100, False, negatives)
        pairs = pa.table({"query": np.arange(len(query)), "anchor_id": own.vec_id[query], "positive_id": positive_id, "positive_score": score})
        found = _search(rows, wanted).select("query", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        found.join(spark.createDataFrame(pairs), "query").drop("query").write.mode("errorifexists").parquet(f"{folder}/part={part}")
    return spark.read.schema(_RESULT).parquet(folder).drop("part")
