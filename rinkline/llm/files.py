"""Reading and writing whole files from inside tasks, on any store that Arrow can reach."""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

READ_BUFFER_BYTES = 1 << 20


def qualify_path(path: str) -> str:
    """`path` in a form that means the same in every process."""
    return path.rstrip("/") if re.match(r"\w+:/", path) else str(Path(path).absolute())


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    # Hadoop leaves local paths unescaped, and has names of its own for the S3 scheme.
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path))
    )


def open_file(path: str) -> io.BufferedReader:
    """A file opened for reading at any position."""
    system, location = _resolve_filesystem(path)
    return io.BufferedReader(system.open_input_file(location), READ_BUFFER_BYTES)


@contextmanager
def draft_file(folder: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Write a hidden file that no other attempt shares and that readers pass over. Gives its path and its stream."""
    path = f"{folder}/.attempt-{uuid.uuid4().hex}"
    system, location = _resolve_filesystem(path)
    system.create_dir(posixpath.dirname(location))
    stream = system.open_output_stream(
        location, compression=None, buffer_size=READ_BUFFER_BYTES
    )
    try:
        with stream:
            yield path, stream
    except BaseException:
        system.delete_file(location)
        raise


def commit_file(draft: str, path: str) -> None:
    """Give a finished `draft_file` its real name. Doing so again changes nothing."""
    (system, source), (_, target) = _resolve_filesystem(draft), _resolve_filesystem(
        path
    )
    if [info.type for info in system.get_file_info([source, target])] != [
        FileType.NotFound,
        FileType.File,
    ]:
        system.move(source, target)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under `path` only once it is whole, for tasks whose attempts all write the same."""
    with draft_file(posixpath.dirname(path)) as (draft, stream):
        yield stream
    commit_file(draft, path)
