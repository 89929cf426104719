"""Read and write binary files on storage shared by all tasks."""

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs


def write_file_atomically(uri: str, content: bytes | pa.Buffer) -> None:
    """Write to a unique temporary file, then rename it to the target path.

    Readers never see a partial file. Retried or failed tasks are safe as long as every attempt
    writes the same bytes.
    """
    filesystem, path = fs.FileSystem.from_uri(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def read_file(uri: str) -> bytes:
    """Return the contents of a file as bytes."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        return file.read()
