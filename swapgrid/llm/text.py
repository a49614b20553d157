"""Words of UTF-8 text, and row-wise functions over Arrow batches.

Texts travel as bytes.  ``bytes.split()`` and ``bytes.lower()`` know ASCII only,
which is the wanted rule: words are separated by the six ASCII blanks, and only
A-Z change case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = b" \t\n\r\x0b\f"
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    """Runs of characters other than ASCII blanks."""
    return text.split()


def terms(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, ASCII digits and non-ASCII characters."""
    return text.translate(_TERM_BYTES).split()


def text_bytes(df: DataFrame, key: str = "doc_id", text: str = "text", *more: str) -> DataFrame:
    """Key, further columns, and the text as ``body``: UTF-8 bytes, empty for NULL."""
    return df.select(key, *more, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"))


def map_rows(df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``function`` to each row's values; it yields the output rows of ``schema``.

    Output goes out in slices, so a row that yields many rows holds few of them.
    """
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                rows.extend(function(*values))
                if len(rows) >= 20_000:
                    yield _batch(rows, arrow)
                    rows = []
            if rows:
                yield _batch(rows, arrow)
                rows = []

    return df.mapInArrow(run, schema)


def map_arrays(df: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """Like ``map_rows``, for functions that return equally long NumPy arrays, one for each column.

    The first column of ``df`` is the key: it isn't passed on, and it is repeated
    beside the rows that the function makes of the others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns[1:]))
            parts, sizes, start = [], [], 0
            for n, values in enumerate(rows, 1):
                parts.append(function(*values))
                sizes.append(len(parts[-1][0]))
                if sum(sizes[-64:]) > 500_000 or n % 512 == 0 or n == len(batch):
                    key = batch.column(0).take(pa.array(np.repeat(np.arange(start, n), sizes)))
                    columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                    yield pa.RecordBatch.from_arrays([key, *columns], names)
                    parts, sizes, start = [], [], n

    names = [field.split()[0] for field in schema.split(",")]
    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
