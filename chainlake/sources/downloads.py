"""Download objects from a bucket by name.

This module is pickled by value and runs on executors, so it must not import the rest of the
package.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from typing import Any

import pyarrow as pa
from pyarrow import fs

# Small downloads are bound by latency rather than bandwidth, so each task runs them concurrently.
_REQUESTS_PER_TASK = 16
_MAX_OBJECTS_IN_MEMORY = 128

_OBJECTS_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "content": pa.binary(),
        "uploaded_at": pa.timestamp("us", "UTC"),
    }
)


def download_batches(
    bucket: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Download the objects listed in the ``object_name`` column from the ``bucket`` URI.

    Missing objects are skipped, and objects that exist but cannot be read have null content. An
    unreachable bucket fails the task.
    """
    filesystem, base_path = fs.FileSystem.from_uri(bucket)
    if filesystem.get_file_info(base_path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"{bucket} is not a bucket or folder")

    def download(name: str) -> dict[str, Any] | None:
        file_info = filesystem.get_file_info(f"{base_path.rstrip('/')}/{name}")
        if file_info.type == fs.FileType.NotFound or file_info.base_name != name:
            return None
        try:
            with filesystem.open_input_stream(
                file_info.path, compression=None
            ) as stream:
                content = stream.read()
        except OSError:
            content = None
        return {"object_name": name, "content": content, "uploaded_at": file_info.mtime}

    with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
        for batch in batches:
            for names in batched(
                batch.column("object_name").to_pylist(), _MAX_OBJECTS_IN_MEMORY
            ):
                objects = [row for row in pool.map(download, names) if row]
                yield pa.RecordBatch.from_pylist(objects, _OBJECTS_SCHEMA)
