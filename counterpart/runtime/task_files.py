"""Write files with explicit names from within tasks, which Spark's built-in writers do not support."""

import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

BUFFER_BYTES = 1 << 20

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_folder(uri: str) -> fs.FileSystem:
    """Return a PyArrow file system rooted at a fully qualified Hadoop URI."""
    if uri.startswith("file:"):
        return fs.SubTreeFileSystem(uri.removeprefix("file:"), fs.LocalFileSystem())
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, filesystem)


@contextmanager
def whole_file(folder: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file and rename it to ``path`` on success. Every task attempt must write identical bytes."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}.open")
    with folder.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        yield file
    folder.move(temp_path, path)


def write_lines(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``line`` to its ``target`` file under ``uri`` and yield the paths. Rows must be sorted by target."""
    folder = open_folder(uri)
    for target, runs in groupby(_iter_target_runs(batches), itemgetter(0)):
        folder.create_dir(posixpath.dirname(target))
        with whole_file(folder, target) as file:
            for _, lines in runs:
                file.write(
                    b"\n".join(
                        [*lines.cast(pa.binary()).to_numpy(zero_copy_only=False), b""]
                    )
                )
        yield pa.record_batch({"target": [target]})


def _iter_target_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        targets = pc.run_end_encode(batch["target"])
        for target, (start, end) in zip(
            targets.values.to_pylist(), pairwise([0, *targets.run_ends.to_pylist()])
        ):
            yield target, batch["line"][start:end]
