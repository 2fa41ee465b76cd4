"""Integer array serialization for shuffles and for files that workers memory-map."""

import os
import struct
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from lotlake.session import new_work_folder
from lotlake.sources.folders import full_uri

# Header for each packed column: item size and compressed size, both in bytes.
_HEADER_FORMAT = "<BI"


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress columns of non-negative integers. Each byte plane gets its own entropy table."""
    compressor = zstandard.ZstdCompressor(1)
    parts = []
    for column in map(narrowed, columns):
        stream = compressor.compressobj(column.nbytes)
        byte_planes = (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        )
        payload = b"".join(
            stream.compress(plane.tobytes())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in byte_planes
        )
        payload += stream.flush()
        parts += [struct.pack(_HEADER_FORMAT, column.itemsize, len(payload)), payload]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of `pack`, returning each column in its smallest unsigned dtype."""
    decompressor = zstandard.ZstdDecompressor()
    columns = []
    offset = 0
    while offset < len(packed):
        itemsize, size = struct.unpack_from(_HEADER_FORMAT, packed, offset)
        offset += struct.calcsize(_HEADER_FORMAT) + size
        byte_planes = np.frombuffer(
            decompressor.decompress(packed[offset - size : offset]), np.uint8
        )
        columns.append(byte_planes.reshape(itemsize, -1).T.ravel().view(f"u{itemsize}"))
    return columns


def create_array_folder(spark: SparkSession, label: str) -> str:
    """Return the URI of a new shared folder for `write_arrays`, deleted on application exit."""
    return full_uri(spark, new_work_folder(spark, label))


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write arrays to a single Arrow file atomically, so duplicate task attempts are safe."""
    file_system, path = _resolve(uri)
    file_system.create_dir(path.rpartition("/")[0])
    list_arrays = [
        pa.LargeListArray.from_arrays([0, len(array)], array)
        for array in arrays.values()
    ]
    batch = pa.record_batch(list_arrays, list(arrays))
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    file_system.move(temp_path, path)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Memory-map the arrays in an Arrow file so workers on the same host share memory pages.

    Remote files are first downloaded to the `SparkFiles` root directory, once per executor.
    """
    file_system, path = _resolve(uri)
    if not isinstance(file_system, fs.LocalFileSystem):
        cache_path = os.path.join(
            SparkFiles.getRootDirectory(), xxhash.xxh3_128_hexdigest(uri.encode())
        )
        if not os.path.exists(cache_path):
            temp_path = os.path.abspath(f"{cache_path}.{uuid.uuid4().hex}")
            fs.copy_files(path, temp_path, source_filesystem=file_system)
            os.replace(temp_path, cache_path)
        path = cache_path
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path, mapping Hadoop's `s3a` scheme to `s3`."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
