"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is broadcast on request.  Lookup tables
# such as the category translation stay far below it; anything larger is
# joined by shuffle, where adaptive execution may still broadcast it when its
# measured size is small.
BROADCAST_MAX_ROWS = 100_000


# Largest stored size (bytes of the input files) of a side broadcast on
# request.  A lookup derived from its input files is no larger than them in
# rows; Parquet expands a few times in memory, so this keeps broadcasts in
# the tens of megabytes.
BROADCAST_MAX_BYTES = 16 * 1024 * 1024


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most
    ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def input_bytes(df: DataFrame) -> int | None:
    """Total size of the files ``df`` reads, from file-system metadata (no
    job); None when the plan reads no files."""
    files = df.inputFiles()
    if not files:
        return None
    sc = df.sparkSession.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    total = 0
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def is_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES,
             max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """A checked size bound: the input files' stored size when the plan reads
    files, else a bounded row count."""
    size = input_bytes(df)
    if size is not None:
        return size <= max_bytes
    return has_at_most(df, max_rows)


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``fact`` to a lookup ``dim``; broadcast ``dim`` only when its
    size is checked to be small, else a shuffle join (where adaptive
    execution may still broadcast it by measured size)."""
    side = F.broadcast(dim) if is_small(dim, max_bytes) else dim
    return fact.join(side, on, how)
