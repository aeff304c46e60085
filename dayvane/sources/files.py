"""URI-based file access that works the same on the driver and on executors."""

import errno
import os
import random
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyarrow import NativeFile, fs

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ATOMIC_RENAME_FILESYSTEMS = ("local", "hdfs", "abfs")
_MAX_LOCK_ATTEMPTS = 60


def get_scheme(uri: str) -> str:
    """Return the URI scheme, or an empty string for a bare path."""
    scheme_match = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):/", uri)
    return scheme_match[1] if scheme_match else ""


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``uri`` to a file system and a path within it."""
    scheme = get_scheme(uri)
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"\Afile:/+", "/", uri))
    store, path = fs.FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme) + uri[len(scheme) :]
    )
    return store, path.rstrip("/")


def exists(uri: str) -> bool:
    store, path = resolve_filesystem(uri)
    return store.get_file_info(path).type != fs.FileType.NotFound


def make_folder(uri: str) -> None:
    store, path = resolve_filesystem(uri)
    store.create_dir(path)


def list_names(folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    store, path = resolve_filesystem(folder)
    try:
        return sorted(
            entry.base_name for entry in store.get_file_info(fs.FileSelector(path))
        )
    except FileNotFoundError:
        return []


def read_text(uri: str) -> str:
    store, path = resolve_filesystem(uri)
    with store.open_input_file(path) as source:
        return source.read().decode()


def write_text(uri: str, text: str) -> None:
    with whole_file(*resolve_filesystem(uri)) as sink:
        sink.write(text.encode())


@contextmanager
def whole_file(store: fs.FileSystem, path: str) -> Iterator[NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success.

    This keeps failed or retried tasks from leaving partial or duplicate output.
    """
    folder = path.rpartition("/")[0]
    store.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    try:
        with store.open_output_stream(temp_path, compression=None) as sink:
            yield sink
        store.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            store.delete_file(temp_path)
        raise


class ManagedFolder:
    """A uniquely named folder owned by this library, which never deletes any other folder."""

    def __init__(self, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.uri = f"{parent}/{self.name}"

    def discard(self, child: str = "") -> None:
        """Delete the folder, or only its ``child`` subfolder if given."""
        store, path = resolve_filesystem(f"{self.uri}/{child}")
        with suppress(FileNotFoundError):
            store.delete_dir(path)

    def publish_as(self, uri: str) -> bool:
        """Move the completed folder to ``uri``. Return False if another writer published first.

        Exactly one concurrent writer succeeds. The move is atomic on file systems that support
        folder renames; plain object stores move one file at a time.
        """
        store, source_path = resolve_filesystem(self.uri)
        target_path = resolve_filesystem(uri)[1]
        if list_names(uri):
            return False
        if store.type_name not in _ATOMIC_RENAME_FILESYSTEMS:
            with _exclusive_lock(uri):
                if list_names(uri):
                    return False
                store.create_dir(target_path)
                for name in list_names(self.uri):
                    store.move(f"{source_path}/{name}", f"{target_path}/{name}")
            return True
        try:
            store.move(source_path, target_path)
        except OSError as error:
            if error.errno in (errno.ENOTEMPTY, errno.EEXIST):
                return False
            raise
        # If another writer won the race, HDFS moves this folder into the target instead of failing.
        if exists(f"{uri}/{self.name}"):
            self.uri = f"{uri}/{self.name}"
            return False
        return True


@contextmanager
def _exclusive_lock(uri: str) -> Iterator[None]:
    """Hold an exclusive write lock on ``uri``. Requires list-after-write consistency.

    A writer creates a lock marker and proceeds only if it then lists no other. When two writers
    overlap, at least one sees the other's marker, deletes its own and retries with random backoff.
    """
    parent, _, name = uri.rpartition("/")
    lock_folder = f"{parent}/.claims/{name}"
    for attempt in range(_MAX_LOCK_ATTEMPTS):
        lock_marker = ManagedFolder(lock_folder, "claim")
        try:
            write_text(f"{lock_marker.uri}/held", "")
            if list_names(lock_folder) == [lock_marker.name]:
                yield
                return
        finally:
            lock_marker.discard()
        time.sleep(random.uniform(0, 0.05 * (attempt + 1)))
    raise TimeoutError(
        f"another writer holds a claim in {lock_folder}, or was killed and left it there"
    )
