"""A sink that writes each row as a file of its own name.

``format("documents")`` takes rows (``name``, ``document``) and the option
``root``.  Tasks write the files themselves, under their final names: each is
written beside its place and then moved there, so that readers see the old
document or the new one, never a part.  A task that runs again writes the same
files again.  The commit only counts what was written.

Folders may lie on a shared disk, HDFS or an object store, as far as pyarrow
knows its address.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

#: Characters that not every store takes in a name.
UNSAFE = "".join(map(chr, [*range(0x20), 0x7F])) + "\"#%'*/:=?\\{[]^"


def escaped_name(text: Column) -> Column:
    """``text`` as one part of a path, with %XX for characters that names cannot hold; null is ``null``."""
    out = F.coalesce(text, F.lit("null"))
    for c in sorted(UNSAFE, key=lambda c: c != "%"):  # the sign itself first
        out = F.replace(out, F.lit(c), F.lit(f"%{ord(c):02X}"))
    return out


def _store(address: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address; a file has one slash or three."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", re.sub("^file:/(?!/)", "file:///", address)))


@dataclass
class Written(WriterCommitMessage):
    files: int


class DocumentWriter(DataSourceWriter):
    """Writes one file a row."""

    def __init__(self, root: str) -> None:
        self.root = root

    def write(self, rows: Iterator[Row]) -> Written:
        store, root = _store(self.root)
        folders, files = set(), 0
        for name, document in rows:
            folder, _, file = f"{root}/{name}".rpartition("/")
            if folder not in folders:
                store.create_dir(folder, recursive=True)
                folders.add(folder)
            whole = store.type_name in ("s3", "gcs", "abfs")  # there a file appears once it is complete
            place = f"{folder}/{file}" if whole else f"{folder}/.{file}.{uuid.uuid4().hex[:12]}"
            with store.open_output_stream(place) as out:
                out.write(document.encode())
            if not whole:
                store.move(place, f"{folder}/{file}")
            files += 1
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        """Nothing is left to do: every file already stands in its place."""

    def abort(self, messages: list[Written | None]) -> None:
        """Files already written stay; the next run replaces them."""


class DocumentSink(DataSource):
    """``format("documents")``."""

    @classmethod
    def name(cls) -> str:
        return "documents"

    def writer(self, schema, overwrite: bool) -> DocumentWriter:
        return DocumentWriter(self.options["root"])


def write_files(documents: DataFrame, root: str) -> None:
    """Write ``documents`` (``name``, ``document``) as files ``<root>/<name>``, replacing those of the same names."""
    documents.sparkSession.dataSource.register(DocumentSink)
    documents.select("name", "document").write.format("documents").option("root", root.rstrip("/")).mode("append").save()
