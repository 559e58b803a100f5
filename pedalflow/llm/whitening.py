"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the eigenvalues and eigenvectors of the scatter matrix of the
vectors it has seen. A further vector, less the mean so far, is a rank-one update:
the new eigenvalues are the roots of a secular equation, and eigenpairs that the
vector does not touch stay as they are (deflation). Two tasks' spectra are combined
by the same updates, one for each eigenpair and one for the distance of the means.

The directions found this way carry the rounding of many updates. So a last pass
over the vectors takes their covariance in that basis, and its small eigenproblem
gives the components to double precision (Rayleigh-Ritz).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Relative size below which an update, or the gap of two eigenvalues, counts as none.
TINY = 1e-15
#: Relative size of the step after which a root of the secular equation is found. Steps shrink quadratically.
PRECISE = 1e-8
#: Spectra that one task combines.
TOGETHER = 16
#: Share of the total variance below which a component has none.
FLAT = 1e-13


def secular_roots(values: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(values) + zz', and the differences values[j] - root[i].

    ``values`` ascend without ties and no entry of ``z`` is 0, so there is one root
    behind every value and before the next. Each is sought as its distance from the
    nearer of the two. Steps follow a function with the same two poles, and halve
    the bracket where they would leave it.
    """
    k, weight = len(values), z * z
    gap = np.append(np.diff(values), weight.sum())
    middle = values + gap / 2
    right = 1 + (weight / (values - middle[:, None])).sum(1) < 0  # the root is in the upper half
    right[-1] = False
    origin = np.arange(k) + right
    poles = values - values[origin][:, None]
    low, high = np.where(right, -gap / 2, 0.0), np.where(right, 0.0, gap / 2)
    high[-1] = gap[-1]
    at = (low + high) / 2
    below = np.tri(k)
    rows = np.arange(k)
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(60):
            inverse = 1 / (poles - at[:, None])
            f = 1 + inverse @ weight
            low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
            square = inverse * inverse
            both, left = square @ weight, (square * below) @ weight
            near = poles[rows, rows] - at
            far = near + gap
            c = f - near * left - far * (both - left)
            a = (near + far) * f - near * far * both
            b = near * far * f
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            new = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
            moved, at = np.abs(new - at), new
            if (moved <= PRECISE * np.abs(at)).all():
                break
    return values[origin] + at, poles - at[:, None]


class Spectrum:
    """How many vectors were seen, their mean, and the eigenpairs of their scatter matrix that are not 0, ascending."""

    def __init__(self, dims: int):
        self.n, self.mean = 0, np.zeros(dims)
        self.values, self.vectors = np.zeros(0), np.zeros((dims, 0))

    def add(self, vector: np.ndarray, times: int = 1) -> None:
        apart, total = vector - self.mean, self.n + times
        if self.n:
            self.update(apart * math.sqrt(self.n * times / total))
        self.mean = self.mean + apart * (times / total)
        self.n = total

    def merge(self, other: Spectrum) -> None:
        if other.n:
            for value, vector in zip(other.values, other.vectors.T, strict=True):
                self.update(vector * math.sqrt(value))
            self.add(other.mean, other.n)

    def update(self, v: np.ndarray) -> None:
        """Add vv' to the scatter matrix."""
        size = v @ v
        if not size:
            return
        values, vectors = self.values, self.vectors
        z = v @ vectors
        if len(values) < len(v):
            rest = v - vectors @ z
            more = rest @ vectors
            z, rest = z + more, rest - vectors @ more
            length = math.sqrt(rest @ rest)
            if length * length > TINY * size:  # a direction not seen before
                values, z = np.append(0.0, values), np.append(length, z)
                vectors = np.column_stack([rest / length, vectors])
        tiny = TINY * (values[-1] + size)
        live = np.flatnonzero(np.abs(z) * math.sqrt(size) > tiny)
        for t in np.flatnonzero(np.diff(values[live]) <= tiny):  # of two equal eigenvalues, turn one away from v
            i, j = live[t], live[t + 1]
            r = math.hypot(z[i], z[j])
            c, s = z[j] / r, z[i] / r
            vectors[:, i], vectors[:, j] = c * vectors[:, i] - s * vectors[:, j], s * vectors[:, i] + c * vectors[:, j]
            z[i], z[j] = 0.0, r
        live = live[z[live] != 0]
        own = values[live]
        roots, apart = secular_roots(own, z[live])
        # The vector for which these roots are exact keeps the eigenvectors orthogonal.
        between = own[:, None] - own
        np.fill_diagonal(between, -1.0)
        exact = np.sqrt(np.abs((apart / between).prod(0))) * np.sign(z[live])
        turn = exact / apart
        turn /= np.sqrt((turn * turn).sum(1))[:, None]
        values = values.copy()
        values[live] = roots
        if len(live) == len(values):
            vectors = vectors @ turn.T
        else:
            vectors[:, live] = vectors[:, live] @ turn.T
            order = np.argsort(values)
            values, vectors = values[order], vectors[:, order]
        self.values, self.vectors = values, vectors


@dataclass
class Whitening:
    """Fitted on ``n`` vectors with the per-dimension ``sums``: the leading components as columns, and their variances."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def scaled(self) -> np.ndarray:
        """The components over their standard deviations; not a number where there is no variance."""
        flat = self.variances <= FLAT * self.total_variance
        return self.components / np.where(flat, np.nan, np.sqrt(np.maximum(self.variances, 0)))


def finite_vector(vector: Column) -> Column:
    """Whether a vector is not null, not empty, and all its entries are finite numbers."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(math.inf), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def usual_length(vectors: DataFrame, col: str) -> int:
    """The length that most usable vectors have, the greater one of two as frequent; 0 without any."""
    lengths = vectors.where(finite_vector(F.col(col))).groupBy(F.size(col).alias("length")).count()
    return (lengths.agg(F.max(F.struct("count", "length")).alias("top")).first().top or (0, 0))[1]


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _spectra(vectors: DataFrame, dims: int) -> DataFrame:
    """One spectrum for each partition that has vectors, with their exact sums."""
    whole = isinstance(vectors.schema[0].dataType.elementType, T.IntegralType)
    sums_type = pa.int64() if whole else pa.float64()

    def rows(spectrum: Spectrum, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        if spectrum.n:
            parts = [spectrum.n], [sums.tolist()], [spectrum.mean.tolist()], [spectrum.values.tolist()], [spectrum.vectors.ravel().tolist()]
            kinds = pa.int64(), pa.list_(sums_type), *[pa.list_(pa.float64())] * 3
            names = ["n", "sums", "mean", "eigenvalues", "eigenvectors"]
            yield pa.RecordBatch.from_arrays([pa.array(p, k) for p, k in zip(parts, kinds, strict=True)], names=names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, sums = Spectrum(dims), np.zeros(dims, np.int64 if whole else float)
        for batch in batches:
            matrix = _matrix(batch.column(0), dims)
            sums += matrix.sum(0, dtype=sums.dtype)
            for vector in matrix.astype(float):
                spectrum.add(vector)
        yield from rows(spectrum, sums)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, sums = Spectrum(dims), np.zeros(dims, np.int64 if whole else float)
        for batch in batches:
            for row in batch.to_pylist():
                other = Spectrum(dims)
                other.n, other.mean, other.values = row["n"], np.array(row["mean"]), np.array(row["eigenvalues"])
                other.vectors = np.array(row["eigenvectors"]).reshape(dims, -1)
                sums += np.array(row["sums"], sums.dtype)
                spectrum.merge(other)
        yield from rows(spectrum, sums)

    kind = "bigint" if whole else "double"
    schema = f"n long, sums array<{kind}>, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"
    found, parts = vectors.mapInArrow(gather, schema), vectors.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // TOGETHER)
        found = found.repartition(parts).mapInArrow(combine, schema)
    return found


def projected_covariance(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors' coordinates in ``basis``, centred before multiplying. One pass; only sums are shuffled."""
    dims, wide = basis.shape

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((wide, wide))
        for batch in batches:
            own = (_matrix(batch.column(0), dims) - mean) @ basis
            total += own.T @ own
        upper = np.triu_indices(wide)
        yield pa.RecordBatch.from_arrays([pa.array(upper[0] * wide + upper[1], pa.int64()), pa.array(total[upper])], names=["cell", "value"])

    out = np.zeros(wide * wide)
    for cell, value in vectors.mapInArrow(gather, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value / n
    out = out.reshape(wide, wide)
    return out + np.triu(out, 1).T


def fit_whitening(rows: DataFrame, vector_col: str, components: int = 8) -> Whitening | None:
    """Fit on all vectors of ``vector_col`` (an array of numbers) that :func:`whiten` would keep; None without any.

    Repeated rows count each. Working memory is a few matrices of dimensions by
    dimensions for each task and for the driver, however many vectors there are.
    """
    vectors = rows.select(F.col(f"`{vector_col}`").alias("vector"))
    dims = usual_length(vectors, "vector")
    if not dims:
        return None
    vectors = vectors.where(finite_vector(F.col("vector")) & (F.size("vector") == dims))
    found = _spectra(vectors, dims).first()
    mean = np.array([s / found.n for s in found.sums])
    seen = np.array(found.eigenvectors).reshape(dims, -1)[:, ::-1]
    basis = np.linalg.qr(np.column_stack([seen, np.eye(dims)]))[0]  # directions without variance complete it
    covariance = projected_covariance(vectors, mean, basis, found.n)
    variances, turn = np.linalg.eigh(covariance)
    lead = np.argsort(-variances, kind="stable")[:components]
    fit = Whitening(found.n, list(found.sums), basis @ turn[:, lead], variances[lead], float(np.trace(covariance)), 0.0)
    varied = fit.scaled[:, ~np.isnan(fit.scaled[0])]
    if varied.shape[1]:
        off = projected_covariance(vectors, mean, varied, found.n) - np.eye(varied.shape[1])
        fit.identity_error = float(np.abs(off).max())
    return fit


def whiten(rows: DataFrame, fit: Whitening | None, vector_col: str, keep: list[str] | None = None, name: str = "whitened") -> DataFrame:
    """``rows`` with each vector's coordinates on the components, all of variance 1, as the array ``name``.

    Rows go whose vector is null, is empty, holds a null or a number that is not
    finite, or has another length than most. A coordinate is null where the
    vectors have no variance. An input column called ``name`` gives way to it.
    """
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() != name.lower()]
    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField(name, T.ArrayType(T.DoubleType()))])
    vector = F.col(f"`{vector_col}`")
    dims = len(fit.sums) if fit else 0
    usable = rows.where(finite_vector(vector) & (F.size(vector) == dims)).select(vector, *[F.col(f"`{c}`") for c in kept])
    mean, scaled = (fit.mean, fit.scaled) if fit else (np.zeros(0), np.zeros((0, 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = (_matrix(batch.column(0), dims) - mean) @ scaled
                values = pa.array(own.ravel(), pa.float64(), from_pandas=True)  # not a number becomes null
                edges = pa.array(np.arange(len(own) + 1, dtype=np.int32) * own.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.ListArray.from_arrays(edges, values)], names=schema.names)

    return usable.mapInArrow(run, schema)
