"""Run a batch scorer over a text column and append what it returns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes handled at once. NumPy working arrays take about 40 times as much.
SLICE_BYTES = 1 << 20


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores behind it until no column in ``taken`` is called so, whatever its case."""
    held = {c.lower() for c in taken}
    while name.lower() in held:
        name += "_"
    return name


def append_columns(
    docs: DataFrame,
    text_col: str,
    fields: Sequence[T.StructField],
    make_scorer: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with the columns that a scorer computes from ``text_col``.

    ``make_scorer`` is called once per task. The scorer takes an Arrow array of
    texts without nulls (a null text arrives as the empty string) and returns
    one array for each of ``fields``. ``keep`` names the input columns to carry
    along, all of them by default; one with the name of a new column gives way
    to it. Rows stay where they are: there is no shuffle.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([docs.schema[c] for c in kept] + list(fields))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make_scorer()
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "")
            parts = [score(texts.slice(at, n)) for at, n in slices(texts)]
            new_columns = [pa.concat_arrays(list(c)) for c in zip(*parts, strict=True)]
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new_columns], names=names)

    columns = [F.col(f"`{c}`") for c in kept]
    return docs.select(F.col(f"`{text_col}`").alias(free_name("_text", kept)), *columns).mapInArrow(run, schema)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, count) of runs of whole texts of ``most`` bytes at most; a longer text is a run of its own."""
    start = held = 0
    for i, size in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + size > most:
            yield start, i - start
            start, held = i, 0
        held += size
    if len(texts) > start:
        yield start, len(texts) - start


def whole_groups(batches: Iterator[pa.RecordBatch], key: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by the integer columns ``key`` as tables of whole groups, each with the places where its groups begin and its end."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        group = np.column_stack([held[c].to_numpy() for c in key])
        starts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]).any(1)])) if len(held) else []
        if len(starts) > 1:
            yield held.slice(0, starts[-1]).combine_chunks(), starts
            held = held.slice(starts[-1]).combine_chunks()
    if held is not None and len(held):
        yield held.combine_chunks(), np.array([0, len(held)])
