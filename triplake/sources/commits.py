"""Numbered entries that several writers may add at the same time.

An entry is a small text file named by its number. It appears whole or not at
all, and only one writer gets a number; the others are told and try the next.
So a table becomes visible, or a new version of it current, in one step, and a
writer that stops midway leaves nothing that a reader would take for an entry.

This needs a store whose rename refuses a target that exists, such as HDFS or
ABFS; on a local or mounted disk a hard link does the same.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class CommitLog:
    """The entries under one folder, by number."""

    def __init__(self, spark: SparkSession, folder: str):
        self._paths = spark._jvm.org.apache.hadoop.fs.Path
        self._codec = spark._jvm.org.apache.commons.io.IOUtils
        self._folder = self._paths(folder)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def numbers(self) -> list[int]:
        """The numbers taken so far, ascending."""
        if not self._fs.exists(self._folder):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(self._folder)]
        return sorted(int(n) for n in names if n.isdigit())

    def _path(self, number: int):
        return self._paths(self._folder, f"{number:019d}")

    def read(self, number: int) -> str:
        stream = self._fs.open(self._path(number))
        try:
            return self._codec.toString(stream, "UTF-8")
        finally:
            stream.close()

    def last(self) -> tuple[int, str] | None:
        """The highest number and its text."""
        numbers = self.numbers()
        return (numbers[-1], self.read(numbers[-1])) if numbers else None

    def add(self, number: int, text: str) -> bool:
        """Write the entry ``number``; False if another writer already has."""
        # A hidden name, so that Spark's readers do not take it for an entry either.
        draft, target = self._paths(self._folder, f"_{uuid.uuid4().hex}"), self._path(number)
        stream = self._fs.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if self._fs.getUri().getScheme() != "file":
            taken = not self._fs.rename(draft, target)
        else:
            try:
                os.link(draft.toUri().getPath(), target.toUri().getPath())
                taken = False
            except FileExistsError:
                taken = True
        self._fs.delete(draft, False)
        return not taken
