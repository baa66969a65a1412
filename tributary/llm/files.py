"""Plain files in the shared folder, written and read from inside tasks."""

from __future__ import annotations

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` (a URI or an absolute path) and the path in it."""
    return fs.FileSystem.from_uri(uri)


def names_in(uri: str) -> list[str]:
    """Names of the files right below a folder; none if there is no such folder."""
    system, path = open_store(uri)
    return sorted(f.base_name for f in system.get_file_info(fs.FileSelector(path, allow_not_found=True)) if f.is_file)


def create(uri: str, data_of):
    """Write a new file by calling ``data_of(stream)``; returns what that returns."""
    system, path = open_store(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        return data_of(out)
