"""Landed trip files, read from their paths.

``read_trip_files`` is a Spark data source that plans its tasks from the files' sizes: small
files share a partition, a large one has several, each with the row groups that begin in
its part of the file. Spark's own reader takes one schema for all files, while
landed files differ in column order and number types; here every file is matched by name.

``land_files`` puts files that arrived as bytes into a folder, and ``copy_files`` copies
files unchanged. Both work file by file inside tasks.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from triplake.schemas import BATCH_COLUMNS, RAW_TRIP_SCHEMA
from triplake.sources.footers import located

FILE_COLUMN = "source_file"
PART_BYTES = 256 << 20
#: Opening a file counts as much as reading so many bytes.
OPEN_BYTES = 4 << 20

TRIP_FILE_SCHEMA = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField(FILE_COLUMN, T.StringType())])


class FilePart(NamedTuple):
    """The row groups of a file that begin from byte ``start`` up to ``end``."""

    name: str
    path: str
    batch: tuple[int, int]
    start: int
    end: int


class TripFileReader(DataSourceReader):
    def __init__(self, schema, files: Sequence[Sequence], part_bytes: int, tasks: int):
        self.schema, self.files, self.part_bytes, self.tasks = schema, files, part_bytes, tasks

    def partitions(self) -> list[InputPartition]:
        """Parts of files, put together in their order up to ``part_bytes``, or less where that gives fewer than ``tasks``."""
        parts = []
        for name, path, year, month in self.files:
            fs, inner = located(path)
            size = max(fs.get_file_info(inner).size or 0, 1)
            parts += [FilePart(name, path, (year, month), at, min(at + self.part_bytes, size)) for at in range(0, size, self.part_bytes)]
        costs = [part.end - part.start + OPEN_BYTES for part in parts]
        most = min(self.part_bytes, sum(costs) / self.tasks)
        shared, held = [], most
        for part, cost in zip(parts, costs):
            if held + cost > most:
                shared.append([])
                held = 0
            shared[-1].append(part)
            held += cost
        return [InputPartition(together) for together in shared]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for part in partition.value:
            yield from self._trips(part)

    def _trips(self, part: FilePart) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        schema = to_arrow_schema(self.schema)
        names = [n for n in schema.names if n not in (*BATCH_COLUMNS, FILE_COLUMN)]
        fs, inner = located(part.path)
        with fs.open_input_file(inner) as source:
            file = pq.ParquetFile(source)
            groups = [file.metadata.row_group(g) for g in range(file.num_row_groups)]
            first = [min(g.column(c).dictionary_page_offset or g.column(c).data_page_offset for c in range(g.num_columns)) for g in groups]
            mine = [g for g, at in enumerate(first) if part.start <= at < part.end]
            for batch in file.iter_batches(row_groups=mine, columns=names) if mine else ():
                constant = dict(zip((*BATCH_COLUMNS, FILE_COLUMN), (*part.batch, part.name)))
                columns = [
                    pa.repeat(pa.scalar(constant[f.name], f.type), batch.num_rows) if f.name in constant else batch.column(f.name).cast(f.type, safe=False)
                    for f in schema
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)


class TripFiles(DataSource):
    """Trips of the files given as JSON in the option ``files``: [name, path, batch year, batch month] each."""

    @classmethod
    def name(cls) -> str:
        return "trip_files"

    def schema(self) -> T.StructType:
        return TRIP_FILE_SCHEMA

    def reader(self, schema) -> TripFileReader:
        return TripFileReader(schema, json.loads(self.options["files"]), int(self.options.get("partbytes", PART_BYTES)), int(self.options.get("tasks", 1)))


def read_trip_files(spark: SparkSession, files: Sequence[Sequence], part_bytes: int = PART_BYTES) -> DataFrame:
    """The trips in ``files`` (name, path, batch year, batch month), each with its batch and the name of its file."""
    spark.dataSource.register(TripFiles)
    reader = spark.read.format("trip_files").option("files", json.dumps([list(f) for f in files]))
    return reader.option("partbytes", part_bytes).option("tasks", spark.sparkContext.defaultParallelism).load()


def _written(target: str, write: Callable[[pa.NativeFile], None]) -> None:
    """Write a file beside its target first, so that a stopped task leaves no part of it there."""
    fs, inner = located(target)
    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(f"{inner}.part") as out:
        write(out)
    fs.move(f"{inner}.part", inner)


def _for_each_file(rows: DataFrame, act: Callable[[dict], None]) -> int:
    """Do something for every row inside the tasks, several rows to a task; returns the number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                act({n: batch.column(n)[row] for n in batch.schema.names})
            yield pa.RecordBatch.from_pydict({"done": pa.array([batch.num_rows], pa.int64())})

    # Few bytes describe many files, so the number of tasks is set here and not by size.
    spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return sum(r["done"] for r in spread.mapInArrow(run, "done long").collect())


def land_files(files: DataFrame, folder: str) -> int:
    """Put files given as bytes (file_path, content) below ``folder``; those without content never arrived."""

    def put(row: dict) -> None:
        _written(f"{folder}/{row['file_path'].as_py()}", lambda out: out.write(row["content"].as_buffer()))

    return _for_each_file(files.where("content is not null").select("file_path", "content"), put)


def copy_files(paths: DataFrame) -> int:
    """Copy files unchanged, from ``source`` to ``target`` of each row."""

    def copy(row: dict) -> None:
        fs, inner = located(row["source"].as_py())

        def stream(out: pa.NativeFile) -> None:
            with fs.open_input_stream(inner) as source:
                while chunk := source.read(8 << 20):
                    out.write(chunk)

        _written(row["target"].as_py(), stream)

    return _for_each_file(paths.select("source", "target"), copy)
