"""Files as the file library sees them: listings without hidden names, and reading and moving them in tasks."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyarrow import fs as pafs


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The store that holds ``path`` and the path as this store spells it.

    Spark's scheme for object stores is unknown to the library, and local paths may come with or without ``file:``.
    """
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri("s3://" + path[len("s3a://"):] if path.startswith("s3a://") else path)


def list_folder(folder: str) -> list[tuple[str, str, int, dt.datetime]]:
    """Path, name, size and modification time of every file in ``folder``, whatever its name begins with."""
    store, inside = open_store(folder.rstrip("/"))
    found = store.get_file_info(pafs.FileSelector(inside, allow_not_found=True))
    return [(f"{folder.rstrip('/')}/{f.base_name}", f.base_name, f.size, f.mtime.replace(tzinfo=None))
            for f in found if f.type == pafs.FileType.File]


def move_once(moves: pd.DataFrame) -> pd.DataFrame:
    """Move each file from ``path`` to ``archive_path`` unless something is there.

    A target is named for one delivery, so if it exists, an earlier attempt moved the file, and what now lies at
    ``path`` is another one. Stores must rename files in one step, or finish a copy before they delete its source.
    """
    for source, target in zip(moves["path"], moves["archive_path"]):
        store, s = open_store(source)
        t = open_store(target)[1]
        if store.get_file_info(t).type == pafs.FileType.NotFound:
            store.create_dir(t.rsplit("/", 1)[0], recursive=True)
            store.move(s, t)
    return moves[["delivery"]]
