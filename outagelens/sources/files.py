"""List, open and delete files from within Spark tasks using PyArrow file systems.

Files are identified by Spark-style URIs, such as ``file:/data/a b`` or ``s3a://lake/a``.
Executors must have the libraries and configuration PyArrow needs to access that storage.
"""

import contextlib
import io
import sys
from collections.abc import Iterator

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_READ_BUFFER_BYTES = 1 << 20

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class StorageError(Exception):
    """A storage I/O failure, which does not imply that the file itself is corrupt."""


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a URI and the path within it."""
    scheme, _, remainder = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    host, _, path = remainder.removeprefix("//").partition("/")
    root_uri = f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystem_cache[root_uri]
    return filesystem, f"{base_path.rstrip('/')}/{path}"


def entries(
    folder_uri: str, recursive: bool = False
) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the URI and metadata of each entry in a folder, or nothing if it doesn't exist.

    Like Spark, this skips names that start with a dot or an underscore.
    """
    filesystem, path = resolve_filesystem(folder_uri)
    for info in filesystem.get_file_info(fs.FileSelector(path, True, recursive)):
        relative_path = info.path[len(path) :]
        if "/." not in relative_path and "/_" not in relative_path:
            yield folder_uri + relative_path, info


def open_seekable(uri: str) -> io.BufferedReader:
    """Open a file for random access, fetching byte ranges on demand."""
    filesystem, path = resolve_filesystem(uri)
    with _wrap_storage_errors():
        return io.BufferedReader(
            _SeekableFile(filesystem.open_input_file(path)), _READ_BUFFER_BYTES
        )


def remove_folder(uri: str) -> None:
    """Delete a folder created by this run. No-op if an earlier attempt already deleted it."""
    filesystem, path = resolve_filesystem(uri)
    with contextlib.suppress(FileNotFoundError):
        filesystem.delete_dir(path)


@contextlib.contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except FileNotFoundError:
        raise
    except OSError as exc:
        raise StorageError(str(exc)) from exc


class _SeekableFile(io.RawIOBase):
    def __init__(self, file):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        size = self._file.size()
        position = offset + (0, self._file.tell(), size)[whence]
        if position < 0:
            raise OSError("a position before the start of the file")
        return self._file.seek(min(position, size))

    def readinto(self, buffer) -> int:
        with _wrap_storage_errors():
            return self._file.readinto(buffer)

    def close(self) -> None:
        self._file.close()
        super().close()
