"""SHA-256 digests of long joined texts, without holding them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

EMPTY = hashlib.sha256().hexdigest()


def joined_digests(pieces: DataFrame, keys: list[str], order: str, piece: str, separator: str) -> DataFrame:
    """The keys and ``digest``, that of each group's pieces in order, with ``separator`` between them.

    A digest can only be computed from front to back, so all pieces of a group
    pass through one task.  They do so as a sorted stream: the task holds one
    batch at a time.  Groups without rows have no digest; a null piece counts as empty.
    """
    between = separator.encode()
    schema = pieces.select(*keys).schema.add("digest", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []

        def finished() -> pa.RecordBatch:
            columns = zip(*done, strict=True) if done else [[] for _ in schema.names]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names=schema.names)

        for batch in batches:
            kinds = [*[x.type for x in batch.columns[: len(keys)]], pa.string()]
            for *key, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if key != current:
                    if digest:
                        done.append((*current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update((text or "").encode())
            yield finished()
            done = []
        if digest:
            done.append((*current, digest.hexdigest()))
            yield finished()

    ordered = pieces.repartition(*keys).sortWithinPartitions(*keys, order).select(*keys, piece)
    return ordered.mapInArrow(run, schema)
