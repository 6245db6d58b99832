"""A quality score for documents, learned from labelled ones.

The score looks at a dozen statistics of a text, never at its words, source or
language. Random Fourier features approximate a Gaussian kernel over these
statistics, so that a linear fit can follow curved borders. The fit is a ridge
regression: every task adds its labelled rows to the sums of the normal
equations, and only the finished sums, whose size depends on the number of
features alone, reach the driver. Features are rounded to whole numbers, so the
sums are the same in whatever order rows arrive.

Isotonic calibration turns the raw score into a probability. It is fitted to
scores that each half of the labelled rows gets from the other half's model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.llm.words import LOWER, NOT_SPACE, byte_table, find_words, ngram_hashes, pieces, word_hashes
from pricescope.session import materialize

FEATURES = 192
KERNEL_WIDTH = 3.0
RIDGE = 3e-3
SEED = 20240607

STATISTICS = (
    "log_words", "word_chars", "distinct_words", "commonest_word", "repeated_runs", "symbols", "stops", "capitals", "digits",
    "line_words", "beyond_ascii", "bare_words",
)
RUN_WORDS = 4
# Statistics are kept in whole thousandths, features in these units.
UNIT = 1000
FEATURE_UNIT = 4096
# Standard deviations from the mean beyond which a statistic makes no more difference.
FARTHEST = 6.0
# Raw scores from LOW to HIGH are calibrated in steps.
LOW, HIGH, STEPS = -0.5, 1.5, 2000
UNKNOWN = 0.5

_CONTINUED = ~byte_table(range(0x80, 0xC0))
_CLASSES = {
    "symbols": ~byte_table(b"#*$%&|<>{}[]=_~^@\\"), "stops": ~byte_table(b"!?.,;:"), "capitals": ~byte_table(range(0x41, 0x5B)),
    "digits": ~byte_table(range(0x30, 0x3A)), "lines": ~byte_table(b"\n"), "beyond_ascii": ~byte_table(range(0xC0, 0x100)),
}
_LETTERS = ~byte_table([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)])


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each two offsets."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])


def _repetition(hashes: np.ndarray) -> tuple[float, float, float]:
    """Distinct words on a log scale, share of the commonest word, and share of runs that occurred before."""
    if not len(hashes):
        return 0.0, 0.0, 0.0
    _, counts = np.unique(hashes, return_counts=True)
    runs = ngram_hashes(hashes, RUN_WORDS)
    repeated = 1 - len(np.unique(runs)) / len(runs) if len(runs) else 0.0
    return np.log1p(len(counts)) / np.log1p(len(hashes)), counts.max() / len(hashes), repeated


def _statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text, in units of ``UNIT``; a null or empty text has zeros."""
    found = [np.zeros((0, len(STATISTICS)))]
    for piece in pieces(texts):
        data = LOWER[piece.data]
        words = find_words(piece, NOT_SPACE)
        hashes = word_hashes(data, words)
        n_words = np.maximum(words.counts, 1)
        chars = np.maximum(_sums(NOT_SPACE[piece.data] & ~_CONTINUED[piece.data], piece.offsets), 1)
        sums = {name: _sums(table[piece.data], piece.offsets) for name, table in _CLASSES.items()}
        letters = np.r_[0, np.cumsum(_LETTERS[piece.data], dtype=np.int64)]
        bare = np.r_[0, np.cumsum(letters[words.ends] == letters[words.starts], dtype=np.int64)]
        repetition = np.array([_repetition(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]).reshape(-1, 3)
        columns = [
            np.log1p(words.counts), chars / n_words, *repetition.T, sums["symbols"] / n_words, sums["stops"] / n_words,
            sums["capitals"] / chars, sums["digits"] / chars, np.log1p(n_words / (1 + sums["lines"])), sums["beyond_ascii"] / chars,
            np.diff(bare[words.first]) / n_words,
        ]
        found.append(np.column_stack(columns) * (words.counts > 0)[:, None])
    return np.rint(np.concatenate(found) * UNIT)


def _arrays(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column with one row of ``values`` in each place."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def text_statistics(docs: DataFrame) -> DataFrame:
    """The ``statistics`` of each row of ``docs(doc_id, text)``; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _arrays(_statistics(batch.column("text")), pa.int64())], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, statistics array<long>")


@dataclass
class Kernel:
    """Random Fourier features of statistics that are scaled to the labelled rows' mean and spread."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Whole-numbered features, and a constant one."""
        scaled = np.clip((statistics - self.mean) / self.spread, -FARTHEST, FARTHEST)
        waves = np.rint(FEATURE_UNIT * np.cos(scaled @ self.waves + self.phases))
        return np.column_stack([waves, np.full(len(waves), float(FEATURE_UNIT))])


@dataclass
class QualityModel:
    """A kernel, the weight of each feature, and the calibrated score at each step of the raw one."""

    kernel: Kernel
    weights: np.ndarray
    calibrated: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.calibrated[_step(self.kernel.features(statistics) @ self.weights)]


def _step(raw: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(raw, LOW, HIGH) - LOW) / (HIGH - LOW) * STEPS).astype(np.int64)


def _kernel(labelled: DataFrame, features: int, width: float, seed: int) -> Kernel:
    """A kernel for ``labelled(statistics)``; sums are exact, so that it doesn't depend on the order of rows."""
    values = [F.col("statistics")[i].cast("decimal(18,0)") for i in range(len(STATISTICS))]
    n, *sums = labelled.agg(F.count("*"), *[F.sum(v) for v in values], *[F.sum(v * v) for v in values]).first()
    first, second = np.array([float(s or 0) for s in sums]).reshape(2, -1) / max(n, 1)
    spread = np.sqrt(np.maximum(second - first**2, 0))
    random = np.random.Generator(np.random.PCG64(seed))
    waves = random.standard_normal((len(STATISTICS), features)) / width
    return Kernel(first, np.where(spread > 0, spread, UNIT), waves, random.uniform(0, 2 * np.pi, features))


def _equations(kernel: Kernel):
    """A task's sums of the normal equations for each half of the rows, one line of the matrix a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(kernel.phases) + 1
        sums = np.zeros((2, width, width + 1), np.int64)
        for batch in batches:
            features = kernel.features(_rows(batch.column("statistics"), len(STATISTICS)))
            both = np.column_stack([features, batch.column("label").to_numpy()])
            half = batch.column("half").to_numpy()
            for i in (0, 1):
                sums[i] += (features[half == i].T @ both[half == i]).astype(np.int64)
        lines = sums.reshape(2 * width, width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 * width)), _arrays(lines, pa.int64())], ["line", "sums"])

    return run


def _added(lines: pa.Table) -> pa.Table:
    sums = lines["sums"].combine_chunks()
    return pa.table({"line": lines["line"][:1], "sums": _arrays(_rows(sums, len(sums[0])).sum(axis=0)[None], pa.int64())})


def _solved(sums: np.ndarray, ridge: float) -> np.ndarray:
    """Ridge weights from the sums of the normal equations."""
    matrix, right = sums[:, :-1] / FEATURE_UNIT**2, sums[:, -1] / FEATURE_UNIT
    n = max(matrix[-1, -1], 1.0)
    return np.linalg.solve(matrix / n + ridge * np.eye(len(matrix)), right / n) / FEATURE_UNIT


def _isotonic(steps: np.ndarray, n: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The rising curve closest to the share of good rows at each step, drawn over all steps."""
    pools: list[list[float]] = []
    for step, count, hits in zip(steps, n, good):
        pools.append([step, step, count, hits])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, last, count, hits = pools.pop()
            pools[-1][1:] = [last, pools[-1][2] + count, pools[-1][3] + hits]
    if not pools:
        return np.full(STEPS + 1, UNKNOWN)
    ends = np.array([[at, hits / count] for first, last, count, hits in pools for at in (first, last)])
    return np.interp(np.arange(STEPS + 1), ends[:, 0], ends[:, 1])


def _crossed(kernel: Kernel, halves: list[np.ndarray]):
    """The step of each row's raw score by the model of the half that it isn't in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = kernel.features(_rows(batch.column("statistics"), len(STATISTICS))) @ np.column_stack(halves)
            own = raw[np.arange(len(raw)), 1 - batch.column("half").to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array(_step(own)), batch.column("label")], ["step", "label"])

    return run


def learn_quality(
    labelled: DataFrame, features: int = FEATURES, width: float = KERNEL_WIDTH, ridge: float = RIDGE, seed: int = SEED
) -> QualityModel:
    """Fit the score to all rows of ``labelled(doc_id, statistics, label)``, label being 1 for good and 0 for poor.

    Rows with a null label or without statistics are left out. Without any
    rows the model scores every text as ``UNKNOWN``.
    """
    rows = labelled.where("label is not null and statistics is not null")
    half = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2)).alias("half")
    rows = materialize(rows.select("statistics", F.col("label").cast("long").alias("label"), half), "quality-labelled")
    kernel = _kernel(rows, features, width, seed)
    # Few enough tasks that their sums stay small beside the rows.
    parts = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = rows.repartition(parts).mapInArrow(_equations(kernel), "line long, sums array<long>")
    lines = lines.groupBy("line").applyInArrow(_added, "line long, sums array<long>").toArrow().sort_by("line")
    size = features + 1
    sums = _rows(lines["sums"].combine_chunks(), size + 1).reshape(2, size, size + 1) if lines.num_rows else np.zeros((2, size, size + 1))
    halves = [_solved(own, ridge) for own in sums]
    steps = rows.mapInArrow(_crossed(kernel, halves), "step long, label long").groupBy("step").agg(F.count("*").alias("n"), F.sum("label").alias("good"))
    curve = steps.toArrow().sort_by("step")
    return QualityModel(kernel, _solved(sums.sum(axis=0), ridge), _isotonic(*(curve[c].to_numpy() for c in ("step", "n", "good"))))


def quality_scores(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that a text is good, of each row of ``text_statistics``.

    Null and empty texts are scored like any other.
    """
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(_rows(batch.column("statistics"), len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return statistics.mapInArrow(run, "doc_id long, score double")
