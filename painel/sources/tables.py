"""Readers for the tables of a table folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import columns as C


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``; a ``.parquet`` dataset."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact rows (id, municipio, ..., data_extracao)."""
    return read_table(spark, folder, C.FACT_TABLE)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Landed report files: file, fetched_at, http_status, content."""
    return read_table(spark, folder, C.REPORTS_TABLE)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, C.LEDGER_TABLE)


def read_geography(spark: SparkSession, folder: str) -> DataFrame:
    """State and region dimension: prefixo, uf, nome_uf, codigo_regiao, regiao."""
    return read_table(spark, folder, C.GEOGRAPHY_TABLE)
