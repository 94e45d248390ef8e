"""Single files on shared storage, addressed by key. Safe to use inside tasks."""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote

from pyarrow import NativeFile, fs

#: A larger file is not read whole.
HELD_FILE_BYTES = 4 << 20
_BLOCK_BYTES = 8 << 20
_ARROW_SCHEMES = {"s3a": "s3"}
_ESCAPE_CHAR = "%"
_PENDING_MARKER = ".pending-"


def _escape_path_part(part: str) -> str:
    """Keys come from data, so no part of one may step out of the folder."""
    return (
        _ESCAPE_CHAR + part
        if part in ("", ".", "..") or part.startswith(_ESCAPE_CHAR)
        else part
    )


class AtomicFile:
    """A file that gets its name only once it is whole, so that a lost task leaves no half-written one."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        self._filesystem, self._path = filesystem, path
        self._pending = posixpath.join(
            posixpath.dirname(path), _PENDING_MARKER + uuid.uuid4().hex
        )
        filesystem.create_dir(posixpath.dirname(path))
        self.stream = filesystem.open_output_stream(self._pending, compression=None)

    def write(self, data: bytes) -> None:
        self.stream.write(data)

    def commit(self) -> None:
        self.stream.close()
        self._filesystem.move(self._pending, self._path)

    def discard(self) -> None:
        self.stream.close()
        self._filesystem.delete_file(self._pending)


class FileView:
    """A file that can be sliced like bytes, and reads only what is asked for."""

    def __init__(self, file: NativeFile):
        self._file = file

    def __len__(self) -> int:
        return self._file.size()

    def __getitem__(self, part: slice) -> memoryview:
        start, stop, _ = part.indices(len(self))
        return memoryview(self._file.read_at(stop - start, start))


class Files:
    """The files below one fully qualified folder."""

    def __init__(self, uri: str):
        scheme, _, location = uri.partition(":")
        if scheme == "file":
            self._filesystem = fs.LocalFileSystem()
            self._root = "/" + location.lstrip("/")
        else:
            arrow_uri = (
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
            )
            self._filesystem, self._root = fs.FileSystem.from_uri(arrow_uri)

    def _path(self, key: str) -> str:
        return "/".join([self._root, *map(_escape_path_part, key.split("/"))])

    def size(self, key: str) -> int | None:
        """The file's size, or ``None`` if there is no such file."""
        info = self._filesystem.get_file_info(self._path(key))
        return info.size if info.is_file else None

    def read(self, key: str) -> bytes | None:
        """The file's bytes, or ``None`` if there is no such file."""
        info = self._filesystem.get_file_info(self._path(key))
        if not info.is_file:
            return None
        with self._filesystem.open_input_file(info.path) as file:
            return file.read()

    def view(self, key: str) -> memoryview | FileView | None:
        """The file's bytes in bounded memory, or ``None`` if there is no such file."""
        if (size := self.size(key)) is None:
            return None
        whole = FileView(self._filesystem.open_input_file(self._path(key)))
        return whole[:] if size <= HELD_FILE_BYTES else whole

    def blocks(self, key: str) -> Iterator[bytes]:
        with self._filesystem.open_input_stream(
            self._path(key), compression=None
        ) as stream:
            yield from iter(lambda: stream.read(_BLOCK_BYTES), b"")

    def fingerprint(self, key: str) -> tuple[int, str] | None:
        """The file's size and SHA-256 from one read in bounded memory, or ``None`` if there is no such file."""
        if self.size(key) is None:
            return None
        size, digest = 0, hashlib.sha256()
        for block in self.blocks(key):
            size += len(block)
            digest.update(block)
        return size, digest.hexdigest()

    def copy_absent(self, source: "Files", key: str) -> bool | None:
        """Copy a file block by block unless it is here already, and tell whether it was made. ``None``: no source."""
        if source.size(key) is None:
            return None
        if absent := self.size(key) is None:
            file = self.create(key)
            for block in source.blocks(key):
                file.write(block)
            file.commit()
        return absent

    def create(self, key: str) -> AtomicFile:
        return AtomicFile(self._filesystem, self._path(key))

    def write(self, key: str, data: bytes) -> None:
        file = self.create(key)
        file.write(data)
        file.commit()

    def claim(self, key: str) -> bool:
        """Make an empty file, and tell whether this caller was the first. Only atomic on a mounted file system."""
        if not isinstance(self._filesystem, fs.LocalFileSystem):
            if first := self.size(key) is None:
                self.write(key, b"")
            return first
        self._filesystem.create_dir(posixpath.dirname(self._path(key)))
        try:
            Path(self._path(key)).touch(exist_ok=False)
        except FileExistsError:
            return False
        return True

    def delete(self, key: str) -> None:
        """Remove a file if it is still there, so that a retried task does not fail."""
        if self.size(key) is not None:
            self._filesystem.delete_file(self._path(key))

    def delete_all(self) -> None:
        if self._filesystem.get_file_info(self._root).type == fs.FileType.Directory:
            self._filesystem.delete_dir(self._root)

    def listing(
        self, key: str | None = None, recursive: bool = False
    ) -> Iterator[tuple[str, int | None]]:
        """Key and size of what lies in a subfolder, or at the top. Folders have no size."""
        folder = self._root if key is None else self._path(key)
        for info in self._filesystem.get_file_info(
            fs.FileSelector(folder, True, recursive)
        ):
            if not info.base_name.startswith(_PENDING_MARKER):
                parts = posixpath.relpath(info.path, self._root).split("/")
                yield "/".join(
                    part.removeprefix(_ESCAPE_CHAR) for part in parts
                ), info.size
