"""Read-only arrays shared by an executor's Python workers through a single memory-mapped file.

A broadcast variable would be copied into every worker. A memory-mapped file only occupies the host's page cache,
and only for the pages in use, so model size does not limit the workers.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from fluewatch.plans.lineage import new_scratch_dir
from fluewatch.sources.files import HadoopDirectory

_ALIGNMENT, _PIECE_BYTES = 8, 1 << 20


@dataclass(frozen=True)
class SharedArrays:
    """A handle to a file of arrays: the file name, and each array's dtype, byte offset and length."""

    name: str
    layout: tuple[tuple[str, int, int], ...]

    @classmethod
    def of(cls, spark: SparkSession, arrays: Iterable[np.ndarray]) -> "SharedArrays":
        """Stream 1-D arrays to a file in the shared directory, where any executor can fetch them."""
        layout = []

        def iter_chunks() -> Iterator[bytes]:
            yield bytes(offset := _ALIGNMENT)
            for array in arrays:
                layout.append((array.dtype.str, offset, len(array)))
                content = np.ascontiguousarray(array).view(np.uint8)
                yield from (
                    content[start : start + _PIECE_BYTES].tobytes()
                    for start in range(0, len(content), _PIECE_BYTES)
                )
                yield bytes(padding := -len(content) % _ALIGNMENT)
                offset += len(content) + padding

        parent, _, name = new_scratch_dir(spark, "arrays").rpartition("/")
        HadoopDirectory(spark, parent).create_file(name, iter_chunks())
        spark.sparkContext.addFile(f"{HadoopDirectory(spark, parent).uri}/{name}")
        return cls(name, tuple(layout))

    def opened(self) -> list[np.ndarray]:
        buffer = np.memmap(SparkFiles.get(self.name), np.uint8, "r")
        return [
            np.frombuffer(buffer, dtype, length, offset)
            for dtype, offset, length in self.layout
        ]
