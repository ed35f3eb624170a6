"""Column names and schemas of the fact table, the load ledger and the
geography dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored table names inside a table folder.
FACT_TABLE = "producao_ambulatorial"
REPORTS_TABLE = "relatorios"
LEDGER_TABLE = "extracao_metadata"
GEOGRAPHY_TABLE = "geografia"

ID = "id"
MUNICIPIO = "municipio"
CODIGO = "codigo_municipio"
UF = "uf"
REGIAO = "regiao"
SUBGRUPO = "subgrupo_procedimento"
PERIODO = "periodo"
QTD = "quantidade_aprovada"
VALOR = "valor_aprovado"
DATA = "data_extracao"

MEASURES = (QTD, VALOR)

# Stored fact layout (as the loaders leave it).
FACT_COLUMNS = [ID, MUNICIPIO, CODIGO, UF, REGIAO, SUBGRUPO, PERIODO, QTD, VALOR, DATA]
# Business columns of a fact row, without the insert id.
BUSINESS_COLUMNS = [MUNICIPIO, CODIGO, UF, REGIAO, SUBGRUPO, PERIODO, QTD, VALOR, DATA]

AMOUNT_TYPE = T.DecimalType(18, 2)

# Fact rows produced by the ingestion jobs.
LOADED_FACT_SCHEMA = T.StructType(
    [
        T.StructField(MUNICIPIO, T.StringType()),
        T.StructField(CODIGO, T.StringType()),
        T.StructField(UF, T.StringType()),
        T.StructField(REGIAO, T.StringType()),
        T.StructField(SUBGRUPO, T.StringType()),
        T.StructField(PERIODO, T.StringType()),
        T.StructField(QTD, T.LongType()),
        T.StructField(VALOR, AMOUNT_TYPE),
        T.StructField(DATA, T.TimestampNTZType()),
    ]
)

UNKNOWN_PERIOD = "unknown"


def known(c: str | Column) -> Column:
    """A state or region is known when it is neither NULL nor ''."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def measure(m: str) -> str:
    """Validate a measure name."""
    if m not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, got {m!r}")
    return m


def blank_to_null(c: str) -> Column:
    """'' (the older loaders' sentinel) becomes NULL."""
    return F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c))
