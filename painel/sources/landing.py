"""Landed report files read straight from a folder."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .addresses import open_store

# Report file endings the loaders accept.
REPORT_ENDINGS = (".csv", ".htm", ".html")

LANDED = "file string, fetched_at timestamp_ntz, http_status int, content binary, error string"


def read_landed_files(spark: SparkSession, folder: str, endings: Sequence[str] = REPORT_ENDINGS, recursive: bool = False) -> DataFrame:
    """Every report file in ``folder`` in the report layout: base file name,
    landing time (the file's modification time), no HTTP status, raw bytes.

    Spark's own file sources skip names that start with ``_`` or ``.``, and
    one unreadable file stops them.  Here the names are listed first and each
    file is read by itself; one that can't be read has no content but an
    ``error``.  A missing folder counts as empty.
    """
    store, root = open_store(folder)
    found = store.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=recursive))
    files = [(f.path, f.base_name, f.mtime.replace(tzinfo=None) if f.mtime else None)
             for f in found if f.type == fs.FileType.File and f.base_name.endswith(tuple(endings))]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = open_store(folder)
        for batch in batches:
            for path, file, landed in zip(batch["path"], batch["file"], batch["fetched_at"]):
                content, error = None, None
                try:
                    with store.open_input_stream(path, compression=None) as stream:
                        content = stream.read()
                except OSError as e:
                    error = str(e)
                yield pd.DataFrame({"file": [file], "fetched_at": [landed], "http_status": pd.array([None], "Int32"), "content": [content], "error": [error]})

    names = spark.createDataFrame(files, "path string, file string, fetched_at timestamp_ntz")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return names.repartition(tasks, F.xxhash64("path")).mapInPandas(read, LANDED)
