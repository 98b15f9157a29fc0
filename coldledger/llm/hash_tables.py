"""Deal documents into blocks, and pass large sets of hashes between them in packed form.

A block holds the documents of one task. Its hashes are sorted, cut into buckets by their
leading bits and sent to the task of each bucket as differences, whose empty high bytes lie
together and compress away.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.llm.tables import text_bytes


def block_count(text_size: int, block_bytes: int) -> int:
    return max(1, -(-text_size // block_bytes))


def in_blocks(docs: DataFrame, id_col: str, text_col: str, blocks: int) -> DataFrame:
    """(block, id, text) with the text's UTF-8 bytes; ids are dealt by hash."""
    return docs.select(
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int").alias("block"),
        F.col(id_col).alias("id"),
        text_bytes(text_col).alias("text"),
    )


def planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all lowest bytes first, then all second ones, and so on."""
    return np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def packed(numbers: np.ndarray) -> bytes:
    """Rising 64-bit numbers as the planes of their differences."""
    return planes(np.diff(numbers.astype("<u8"), prepend=np.zeros(1, "<u8")))


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data), dtype=np.uint64)


def bucket_edges(hashes: np.ndarray, buckets: int, bits: int = 64) -> np.ndarray:
    """Where each bucket begins in sorted hashes of so many bits, and where the last one ends."""
    bucket = (hashes >> np.uint64(bits - 24)) * np.uint64(buckets) >> np.uint64(24)
    return np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))


def in_buckets(block: int, buckets: int, hashes: np.ndarray, bits: int = 64, **columns: np.ndarray | list[bytes]) -> pd.DataFrame:
    """Rows (block, bucket, hashes, ...) of sorted hashes and what belongs to each (numbers or texts), as bytes."""
    edges = bucket_edges(hashes, buckets, bits)
    spans = [(k, a, b) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
    return pd.DataFrame(
        {
            "block": np.full(len(spans), block, np.int32),
            "bucket": np.array([k for k, _, _ in spans], np.int32),
            "hashes": [packed(hashes[a:b]) for _, a, b in spans],
            **{name: [b"".join(v[a:b]) for _, a, b in spans] for name, v in columns.items()},
        }
    )
