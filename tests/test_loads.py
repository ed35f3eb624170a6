"""Load plans, streaming ingestion, export, validated writes and the serving copy."""

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from painel import columns as C
from painel.operators import ingest
from painel.plans import export, serving
from painel.sources.tables import read_fact, read_geography, read_reports

LOADED = [f.name for f in C.LOADED_FACT_SCHEMA.fields]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def inputs(spark, folder):
    reports = read_reports(spark, folder)
    return reports, read_geography(spark, folder), ingest.load_time(reports)


def rows(df):
    return [tuple(r) for r in df.select(*LOADED).collect()]


def test_export_lines_and_file(spark, scratch_dir):
    df = spark.createDataFrame(
        [(2, "B", None, "SP", "Sudeste", "S;1", "2024-01", 3, 1234.5, None),
         (1, 'A "x"', "35", None, None, "S", "2024-01", 1, 0.125, None),
         (3, "A", "35", "SP", "Sudeste", "S", "2024-02", -2, 7.0, None)],
        "id bigint, municipio string, codigo_municipio string, uf string, regiao string, "
        "subgrupo_procedimento string, periodo string, quantidade_aprovada bigint, valor_aprovado double, "
        "data_extracao timestamp_ntz",
    )
    target = os.path.join(scratch_dir, "export")
    lines = sorted(tuple(r) for r in export.export_csv(df, target).collect())
    assert lines == [
        (1, "3;A;35;SP;Sudeste;S;2024-02;-2;7,00"),
        (2, '1;"A ""x""";35;;;S;2024-01;1;0,13'),
        (3, '2;B;;SP;Sudeste;"S;1";2024-01;3;1234,50'),
    ]
    files = glob.glob(os.path.join(target, "part-*"))
    assert len(files) == 1
    content = open(files[0], encoding="utf-8").read().splitlines()
    assert content[0] == ";".join(export.EXPORT_COLUMNS) and content[1:] == [x[1] for x in lines]


def test_serving_copy_stands_in_for_an_absent_table(spark, folder, scratch_dir):
    import shutil

    from painel import jobs

    copy = os.path.join(scratch_dir, "tables")
    os.makedirs(copy)
    for name in os.listdir(folder):
        if name.startswith(C.FACT_TABLE):
            shutil.copy(os.path.join(folder, name), copy)
            table = os.path.join(copy, name)
    rows = jobs.open_fact(spark, copy).count()
    jobs.serving_extract(spark, copy)
    os.rename(table, table + ".away")
    assert jobs.open_fact(spark, copy).count() == min(rows, 50_000)


def test_export_file_starts_with_its_header_and_keeps_the_order(spark, folder, scratch_dir):
    from painel.plans.export import EXPORT_COLUMNS, export_csv

    lines = export_csv(read_fact(spark, folder).repartition(5), os.path.join(scratch_dir, "csv"))
    parts = [n for n in os.listdir(os.path.join(scratch_dir, "csv")) if n.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(scratch_dir, "csv", parts[0]), encoding="utf-8") as file:
        text = file.read()
    assert text == "\n".join([";".join(EXPORT_COLUMNS), *(r["line"] for r in lines.orderBy("line_no").collect())]) + "\n"


def test_export_is_written_by_many_tasks_into_one_file(spark, scratch_dir):
    from painel.plans import export

    df = spark.range(2000).select(
        F.col("id"), F.concat(F.lit("São "), F.col("id") % 7).alias(C.MUNICIPIO), F.lit("35").alias(C.CODIGO), F.lit("SP").alias(C.UF),
        F.lit("Sudeste").alias(C.REGIAO), F.lit("S").alias(C.SUBGRUPO), F.lit("2024-01").alias(C.PERIODO), F.col("id").alias(C.QTD), F.lit(1.5).alias(C.VALOR))
    ranged = export.sorted_lines(df)
    assert ranged.select("_part").distinct().count() > 1
    file = os.path.join(scratch_dir, "lines")
    with open(file, "w") as out:
        out.write("header\n")
    export.write_places(ranged, file)
    with open(file, encoding="utf-8") as written:
        assert written.read().splitlines() == ["header", *(r["line"] for r in export.numbered_lines(ranged).orderBy("line_no").collect())]
    export.export_csv(df, os.path.join(scratch_dir, "csv"))
    assert spark.read.text(os.path.join(scratch_dir, "csv")).count() == 2001
