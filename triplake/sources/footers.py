"""Reading Parquet footers of landed files on the executors.

The landing gate needs only metadata: does the file exist, how big is it,
which columns and types does its footer declare, how many rows. Spark's own
readers hide exactly the cases the gate must see (a zero-byte file is
skipped, a file whose name starts with ``_`` is ignored, one corrupt file
fails the whole read), so the footers are read file by file inside tasks:
a DataFrame of expected paths is mapped with ``mapInPandas`` and pyarrow
reads each footer, catching errors per file. No data pages are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.schemas import BATCH_COLUMNS, FOOTER_SCHEMA, RAW_TRIP_SCHEMA


# Hadoop's S3 connector schemes and the scheme pyarrow's file systems use for them.
HADOOP_TO_ARROW_SCHEMES = {"s3a://": "s3://", "s3n://": "s3://"}


def arrow_uri(path: str) -> str:
    """The same location as pyarrow names it (Hadoop's s3a:// and s3n:// become s3://)."""
    for hadoop, arrow in HADOOP_TO_ARROW_SCHEMES.items():
        if path.startswith(hadoop):
            return arrow + path[len(hadoop):]
    return path


def located(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path, and the path there."""
    uri = arrow_uri(path)
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), uri)


def _declared(source, pages: bool = False) -> dict:
    """What the Parquet footer of ``source`` (an open file or a buffer) declares, or why it can't be read.

    With ``pages`` the data are decoded too, since a file with a sound footer may still be damaged.
    """
    import pyarrow.parquet as pq

    try:
        file = pq.ParquetFile(source)
        schema = file.metadata.schema.to_arrow_schema()
        for _ in file.iter_batches() if pages else ():
            pass
    except Exception as exc:  # a corrupt file fails only itself
        return {"read_error": str(exc)}
    return {"column_names": list(schema.names), "column_types": [str(t) for t in schema.types], "num_rows": int(file.metadata.num_rows)}


def _footer_facts(path: str, pages: bool) -> dict:
    out = {
        "file_exists": False,
        "size_bytes": None,
        "column_names": None,
        "column_types": None,
        "num_rows": None,
        "read_error": None,
    }
    try:
        fs, inner = located(path)
        info = fs.get_file_info(inner)
    except Exception as exc:  # an unreachable path is reported, not raised
        out["read_error"] = f"{type(exc).__name__}: {exc}"
        return out
    if info.type == pafs.FileType.NotFound:
        return out
    out["file_exists"] = True
    out["size_bytes"] = int(info.size or 0)
    if out["size_bytes"] == 0:
        out["read_error"] = "file is empty"
        return out
    try:
        with fs.open_input_file(inner) as f:
            out |= _declared(f, pages)
    except Exception as exc:
        out["read_error"] = str(exc)
    return out


def read_footers(expected: DataFrame, pages: bool = False) -> DataFrame:
    """Footer facts for every (file_path, batch_year, batch_month) of ``expected``.

    Driven by the expected paths, so absent and zero-byte files appear too. With ``pages``
    a file counts as readable only if all its data can be decoded.
    """

    def facts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [{**rec._asdict(), **_footer_facts(rec.file_path, pages)} for rec in pdf.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=[f.name for f in FOOTER_SCHEMA.fields])

    paths = expected.select("file_path", "batch_year", "batch_month")
    # A list of paths is small, so it would be one task; opening files is what takes time.
    return paths.repartition(expected.sparkSession.sparkContext.defaultParallelism).mapInPandas(facts, FOOTER_SCHEMA)


def footers_of(files: DataFrame) -> DataFrame:
    """Footer facts of files given as bytes: (file_path, batch_year, batch_month, content), NULL if absent."""

    @F.udf("struct<column_names: array<string>, column_types: array<string>, num_rows: bigint, read_error: string>")
    def declared(content: bytes | None) -> dict | None:
        return _declared(pa.BufferReader(content)) if content else None

    facts = files.withColumn("facts", declared("content"))
    return facts.select(
        "file_path",
        "batch_year",
        "batch_month",
        F.col("content").isNotNull().alias("file_exists"),
        F.octet_length("content").cast("long").alias("size_bytes"),
        "facts.*",
    )


def trips_in(files: DataFrame) -> DataFrame:
    """The trips in files given as bytes, with the contract's columns by name and the batch they were landed under."""
    batch = [f for f in RAW_TRIP_SCHEMA.fields if f.name in BATCH_COLUMNS]
    names = [f.name for f in RAW_TRIP_SCHEMA.fields if f not in batch]
    schema = files.sparkSession.createDataFrame([], RAW_TRIP_SCHEMA).toArrow().schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        for files in batches:
            for k in range(files.num_rows):
                held = [files.column(b.name)[k] for b in batch]
                for part in pq.ParquetFile(pa.BufferReader(files.column("content")[k].as_buffer())).iter_batches(columns=names):
                    columns = [part.column(n).cast(schema.field(n).type, safe=False) for n in names]
                    columns += [pa.repeat(value, part.num_rows).cast(schema.field(b.name).type) for b, value in zip(batch, held)]
                    yield pa.RecordBatch.from_arrays(columns, names=[*names, *(b.name for b in batch)])

    return files.select("content", *(b.name for b in batch)).mapInArrow(rows, RAW_TRIP_SCHEMA)
