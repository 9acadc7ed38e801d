"""Helpers for applying Python functions to full texts in size-limited Arrow batches.

By default Spark sends batches of up to 64 MB, and each task holds several off-heap copies. These functions therefore
lower ``spark.sql.execution.arrow.maxBytesPerBatch`` for the session, unless it is already set.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rarelens.llm.corpus import sanitized_text, expand_struct

BATCH_BYTES = 4 * 2**20

# Intermediate arrays take roughly ten times as much memory as the input text.
CHUNK_BYTES = 2 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Annotator = Callable[[pa.Array], Sequence[Sequence]]
Batches = Iterator[pa.RecordBatch]
Texts = TypeVar("Texts", pa.Array, pa.RecordBatch)


def annotate(
    docs: DataFrame, schema: str, annotator_factory: Callable[[], Annotator]
) -> DataFrame:
    """Add the fields of `annotation_struct` as columns, without a shuffle."""
    return expand_struct(
        docs, annotation_struct(docs.sparkSession, schema, annotator_factory)
    )


def annotation_struct(
    spark: SparkSession, schema: str, annotator_factory: Callable[[], Annotator]
) -> Column:
    """Build a struct column with the given ``schema``, computed from each row's text only.

    ``annotator_factory`` is called once per task. Its annotator maps an array of texts to one sequence per field.
    """
    _limit_batch_size(spark)
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = annotator_factory()
        for texts in iter_chunks(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(annotator(texts), fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    return F.arrow_udf(annotate_batches, struct_type)(sanitized_text())


def filter_texts(
    docs: DataFrame,
    predicate_factory: Callable[[], Callable[[pa.Array], Sequence[bool]]],
) -> DataFrame:
    """Keep rows whose text satisfies a predicate, which is created once per task. Columns are unchanged."""

    def create_annotator() -> Annotator:
        predicate = predicate_factory()
        return lambda texts: [predicate(texts)]

    return docs.where(
        annotation_struct(docs.sparkSession, "passes boolean", create_annotator)[
            "passes"
        ]
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``mapInArrow`` over the chunks from `iter_chunks`. The input must have a ``text`` column."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(iter_chunks(batches, chunk_bytes)), schema
    )


def iter_chunks(
    batches: Iterator[Texts], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Texts]:
    """Split each of a task's batches with `split_batch` and yield the chunks."""
    _release_free_memory()
    for batch in batches:
        yield from split_batch(batch, chunk_bytes)


def split_batch(batch: Texts, chunk_bytes: int) -> Iterator[Texts]:
    """Split a batch at row boundaries into chunks of about ``chunk_bytes`` of text. Longer texts are kept intact."""
    lengths = pc.binary_length(
        batch["text"] if isinstance(batch, pa.RecordBatch) else batch
    ).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(batch)]
    ):
        yield batch.slice(start, stop - start)


def rows_to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    """Convert a task's output rows to an Arrow table, which is empty if there are no rows."""
    return (
        pa.table(list(map(list, zip(*rows, strict=True))), schema=schema)
        if rows
        else schema.empty_table()
    )


def _limit_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def _release_free_memory() -> None:
    """Release unused memory. In a reused worker, Arrow and libc would each retain their peak from earlier tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
