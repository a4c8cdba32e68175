"""Document frequencies of hashed features over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.rows import small_batches
from ordersight.llm.wordstream import slices

SLICE_CHARS = 1_000_000


def document_frequencies(texts: DataFrame, features: Callable, size: int) -> tuple[np.ndarray, int]:
    """In how many rows of ``texts`` each feature occurs, and the number of
    rows with any.

    ``features`` turns a list of texts into feature numbers below ``size`` and
    the bounds of each text's part.  A task sends one sum per feature.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, seen = np.zeros(size + 1, np.int64), np.zeros(size, bool)
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for a, b in slices(rows, SLICE_CHARS):
                numbers, bounds = features(rows[a:b])
                for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
                    seen[:] = False
                    seen[numbers[start:stop]] = True
                    found[:-1] += seen
                    found[-1] += stop > start
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(found[used])],
                                         ["feature", "rows"])

    sums = (small_batches(texts).select("text").mapInArrow(run, "feature int, rows long")
            .groupBy("feature").agg(F.sum("rows").alias("rows")).toPandas())
    out = np.zeros(size + 1, np.int64)
    out[sums["feature"].to_numpy(np.int64)] = sums["rows"].to_numpy(np.int64)
    return out[:-1], int(out[-1])
