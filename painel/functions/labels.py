"""Display labels for counts and amounts (the dashboard's number format)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pattern(d: Column, pattern: str) -> Column:
    """``format_number`` with a DecimalFormat pattern (no thousands marks)."""
    return F.call_function("format_number", d, F.lit(pattern))


def count_label(x: Column, style: str = "compact") -> Column:
    """Compact: 1.5K, 2.5M, 1.0B (one decimal), below 1000 the integer.
    Full: 1,234."""
    if style == "full":
        return F.format_number(x.cast("double"), 0)
    if style != "compact":
        raise ValueError("style must be 'compact' or 'full'")
    d = x.cast("double")
    return (
        F.when(d >= 1e9, F.concat(_pattern(d / 1e9, "0.0"), F.lit("B")))
        .when(d >= 1e6, F.concat(_pattern(d / 1e6, "0.0"), F.lit("M")))
        .when(d >= 1e3, F.concat(_pattern(d / 1e3, "0.0"), F.lit("K")))
        .otherwise(_pattern(d, "0"))
    )


def amount_label(x: Column, style: str = "compact") -> Column:
    """Compact: R$ 1.23M (two decimals), below 1000 R$ 12.50.
    Full: R$ 1,234.50."""
    d = x.cast("double")
    if style == "full":
        return F.concat(F.lit("R$ "), F.format_number(d, 2))
    if style != "compact":
        raise ValueError("style must be 'compact' or 'full'")
    body = (
        F.when(d >= 1e9, F.concat(_pattern(d / 1e9, "0.00"), F.lit("B")))
        .when(d >= 1e6, F.concat(_pattern(d / 1e6, "0.00"), F.lit("M")))
        .when(d >= 1e3, F.concat(_pattern(d / 1e3, "0.00"), F.lit("K")))
        .otherwise(_pattern(d, "0.00"))
    )
    return F.concat(F.lit("R$ "), body)


def format_report(df: DataFrame, counts: str = "total_quantidade", amounts: str = "total_valor", style: str = "compact") -> DataFrame:
    """Add ``label_qtd`` and ``label_valor`` display columns."""
    return df.withColumn("label_qtd", count_label(F.col(counts), style)).withColumn(
        "label_valor", amount_label(F.col(amounts), style)
    )
