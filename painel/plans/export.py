"""CSV export of the browse view: ';' separated, header line, decimal comma.

Lines are formatted on the executors.  Line numbers come from a range-sorted
copy: each sorted partition is counted, and a line's number is the rows of
the earlier partitions plus its position in its own partition.  The sorted
copy is checkpointed first, so retries see the same partitions.

Where the target is a mounted folder, each task writes its partition at its own
place in the one file.  Object stores have no such writes; there one task
writes the whole file.
"""

from __future__ import annotations

import glob
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import columns as C
from ..operators.filters import BROWSE_ORDER
from ..session import ensure_checkpoint_dir
from ..sources.addresses import plain_address

EXPORT_COLUMNS = [C.ID, C.MUNICIPIO, C.CODIGO, C.UF, C.REGIAO, C.SUBGRUPO, C.PERIODO, C.QTD, C.VALOR]


def csv_field(c: Column) -> Column:
    """NULL as empty; quote fields holding ';', '"' or a line break."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    needs = s.contains(";") | s.contains('"') | s.contains("\n") | s.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s)


def export_line(df: DataFrame) -> Column:
    """The export line of a fact row."""
    amount = F.replace(F.col(C.VALOR).cast("decimal(38,2)").cast("string"), F.lit("."), F.lit(","))
    fields = []
    for c in EXPORT_COLUMNS:
        if c == C.QTD:
            fields.append(csv_field(F.col(c).cast("bigint")))
        elif c == C.VALOR:
            fields.append(csv_field(amount))
        else:
            fields.append(csv_field(F.col(c)))
    return F.concat_ws(";", *fields)


def sorted_lines(df: DataFrame) -> DataFrame:
    """The lines in browse order: ``_part`` numbers the partitions, ``_mono``
    rises within each."""
    order = [F.col(c).asc_nulls_first() for c in BROWSE_ORDER]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"), export_line(df).alias("line"))
    )
    ensure_checkpoint_dir(df.sparkSession)
    return ranged.checkpoint()


def numbered_lines(ranged: DataFrame) -> DataFrame:
    """(line_no, line) of sorted lines, numbered from 1."""
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count.
    return ranged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def write_places(ranged: DataFrame, file: str) -> None:
    """Append the sorted lines to ``file``, each partition at its own place.
    A task that is run again writes the same bytes there."""
    sizes = ranged.groupBy("_part").agg(F.sum(F.octet_length("line") + F.lit(1).cast("bigint"))).orderBy("_part").collect()
    places, end = {}, os.path.getsize(file)
    for part, size in sizes:  # one row per partition
        places[part] = end
        end += size

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(file, "r+b") as out:
            placed = False
            for batch in batches:
                if batch.num_rows and not placed:
                    out.seek(places[batch["_part"][0].as_py()])
                    placed = True
                out.write("".join(f"{line}\n" for line in batch["line"].to_pylist()).encode())
        yield pa.RecordBatch.from_pydict({"n": pa.array([], pa.int64())})

    ranged.select("_part", "line").mapInArrow(write, "n long").count()


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write one CSV file (header first, then lines in browse order) under
    ``path`` and return its (line_no, line) rows."""
    ranged = sorted_lines(df)
    lines = numbered_lines(ranged)
    header = df.sparkSession.createDataFrame([(0, ";".join(EXPORT_COLUMNS))], "line_no long, line string").coalesce(1)
    unfinished = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    header.select("line").write.mode("overwrite").options(**unfinished).text(path)
    folder = os.path.abspath(plain_address(path))
    if found := glob.glob(os.path.join(glob.escape(folder), "part-*")):
        file = Path(found[0])
        # The checksum that Spark has just written is that of the header alone.
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        write_places(ranged, str(file))
        Path(folder, "_SUCCESS").touch()
        return lines
    # It sorts by the line's number, so the order doesn't depend on which
    # partition reaches the task first.
    whole = header.unionByName(lines).repartition(1).sortWithinPartitions("line_no")
    whole.select("line").write.mode("overwrite").text(path)
    return lines
