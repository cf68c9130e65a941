"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow arrays."""

import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import tapelake

_SLICE_LENGTH = 2 * 2**20

_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, unless it was loaded from an archive."""
    sc = spark.sparkContext
    package_dir = Path(tapelake.__file__).parent
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"tapelake-{uuid.uuid4().hex}.zip"
    )
    archive.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive, "x") as zip_file:
        for source in package_dir.rglob("*.py"):
            name = source.relative_to(package_dir.parent).as_posix()
            zip_file.writestr(name, source.read_bytes())
    sc.addPyFile(archive.as_uri())
    _shipped_contexts.add(sc)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func``, which maps Arrow arrays to one array of the same length, as a UDF.

    The first argument must be a binary or list array without nulls. ``func`` is called on slices
    totalling about two million bytes or list elements, or on a single row that exceeds that size.
    """
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for start, stop in _iter_slices(columns[0]):
                yield func(*(column[start:stop] for column in columns))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return lambda *columns: udf(F.struct(*columns))


def to_utf8(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets delimiting its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of ``matrix`` as one binary value."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return binary_array(matrix.ravel().view(np.uint8), offsets)


def unpack_matrix(values: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Deserialize a matrix serialized by ``pack_matrix``."""
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), width)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``. The last offset must be ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def _iter_slices(values: pa.Array) -> Iterator[tuple[int, int]]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(values).to_numpy())
    start = 0
    while start < len(values):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + _SLICE_LENGTH, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield start, stop
        start = stop
