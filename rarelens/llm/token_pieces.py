"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from rarelens.llm.batches import BATCH_BYTES, Batches, map_chunks, rows_to_arrow_table
from rarelens.llm.corpus import sanitized_text
from rarelens.llm.text_encoding import ID_TYPE, make_encoder

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer JSON file in ``directory`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded in full as little-endian uint32 ids, without adding special tokens, and ``eos_id`` is appended.
    Only documents longer than ``max_length`` tokens are split, into full pieces and a remainder. A null or empty text
    yields only ``eos_id``. Every row is treated as a document, even with a null or duplicate id. Other columns are
    ignored, and empty input gives empty output. The tokenizer is loaded on the driver and broadcast to the executors.
    """
    # Broadcast the tokenizer so that it is built once per worker. Each extra instance would leak megabytes there.
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path)
    )
    piece_bytes = max_length * ID_TYPE.itemsize
    packed_eos = np.array(eos_id, ID_TYPE).tobytes()

    def tokenize_and_split(batches: Batches) -> Batches:
        encode = make_encoder(tokenizer.value)
        for batch in batches:
            rows = []
            for doc_id, encoded_text in zip(
                batch["doc_id"].to_pylist(),
                encode(batch["text"]).to_pylist(),
                strict=True,
            ):
                ids = encoded_text + packed_eos
                for piece_index, start in enumerate(range(0, len(ids), piece_bytes)):
                    piece = ids[start : start + piece_bytes]
                    rows.append(
                        (
                            doc_id,
                            piece_index,
                            piece_index * max_length,
                            len(piece) // ID_TYPE.itemsize,
                            piece,
                        )
                    )
            yield from rows_to_arrow_table(rows, _PIECE_SCHEMA).to_batches()

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    return map_chunks(
        texts, tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA), BATCH_BYTES
    )
