"""SHA-256 digests of ordered text that is spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_digests(rows: DataFrame, key: str, line: Column, *order: str) -> DataFrame:
    """``(key, sha256)``: hex digest of each key's lines, joined by newlines, in order.

    Lines stream through the hash, so that a text of any length needs no memory.
    Null keys are one group; a null line counts as an empty one.
    """
    lines = rows.select(key, *order, F.coalesce(line, F.lit("")).alias("line_"))
    sorted_lines = lines.repartition(key).sortWithinPartitions(key, *order).select(key, "line_")
    kind = sorted_lines.schema[key].dataType.simpleString()
    return sorted_lines.mapInArrow(_digest, f"`{key}` {kind}, sha256 string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None

    def output(keys: list, digests: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], names=names)

    for batch in batches:
        names, kind = [batch.schema.names[0], "sha256"], batch.schema.types[0]
        keys, digests = [], []
        for key, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            data = line.encode("utf-8", "surrogatepass")
            if digest is not None and key == current:
                digest.update(b"\n" + data)
                continue
            if digest is not None:
                keys.append(current)
                digests.append(digest.hexdigest())
            current, digest = key, hashlib.sha256(data)
        if keys:
            yield output(keys, digests)
    if digest is not None:
        yield output([current], [digest.hexdigest()])
