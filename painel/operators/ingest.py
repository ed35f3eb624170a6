"""Parsing of landed crosstab reports into fact rows, as Spark jobs.

A report is one row (file, fetched_at, http_status, content).  Every step
is a column expression over that row, or over the rows exploded from it, so
files are parsed in parallel by the tasks that read them and the only
shuffles are the small per-version bookkeeping and the final merge.

Steps: scan (decode bytes) -> triage (error pages) -> payload (``<pre>``
block, HTML table or bare text) -> framing (header, footer, cells) ->
classify (row label level) -> unpivot (one row per subgroup cell) ->
normalize (number parsing) -> route (count or amount column).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import columns as C
from .consolidate import GROUP, group_of, merge_measures, merging_tasks
from .geography import enrich_geography
from ..functions.filenames import measure_from_name, period_from_name
from ..functions.numbers import parse_number
from ..session import stage
from ..functions.text import ascii_lower, clean_cell, decode_entities, split_cells, strip, strip_tags

# Error texts of the portal, matched case-sensitively.
SERVER_ERROR_MARKERS = ["EConvertError", "not a valid integer", "Tabela de conversao nao encontrada"]
TRUNCATED_MARKER = "VEJA A"

MIN_CHARS = 100
DATA_MARKER = "munic"

VERSION = ["file", "fetched_at", "_digest"]
# Levels of the rows whose cells are loaded.
UNPIVOTED = ["municipality", "uncoded"]


def computed(rows: DataFrame, keep: list[str]) -> DataFrame:
    """The same rows, whose columns other than ``keep`` are computed once.

    Spark moves a filter on a computed column below the step that computes it
    and so computes the column again, within a lambda even once per element.
    No filter on these columns moves below this step.
    """
    once = F.struct(*[F.col(c) for c in rows.columns if c not in keep])
    return rows.select(*keep, F.inline(F.array(once))).select(*rows.columns)


# -- scan and triage ------------------------------------------------------------


def decode_content(content: Column, encoding: str = "utf-8") -> Column:
    """UTF-8 with each invalid byte sequence replaced by U+FFFD, or
    ISO-8859-1 (one character per byte)."""
    enc = encoding.lower().replace("_", "-")
    if enc in ("utf-8", "utf8"):
        return F.make_valid_utf8(content.cast("string"))
    if enc in ("iso-8859-1", "latin-1", "latin1"):
        return F.decode(content, "ISO-8859-1")
    raise ValueError(f"unsupported encoding {encoding!r}")


def scan_reports(reports: DataFrame, encoding: str = "utf-8", keep_digest: bool = False) -> DataFrame:
    """Decode each landed file to text; one row per input row."""
    cols = [
        "file",
        "fetched_at",
        "http_status",
        decode_content(F.col("content"), encoding).alias("text"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
    ]
    if keep_digest:
        cols.append(F.xxhash64(F.col("content")).alias("_digest"))
    return reports.select(*cols)


def triage_status(text: Column, http_status: Column, min_chars: int = MIN_CHARS, marker: str = DATA_MARKER) -> Column:
    """First of http_error, server_error, truncated, too_short, no_marker, ok."""
    server_error = None
    for m in SERVER_ERROR_MARKERS:
        hit = text.contains(m)
        server_error = hit if server_error is None else (server_error | hit)
    return (
        F.when(http_status.isNotNull() & (http_status != 200), F.lit("http_error"))
        .when(server_error, F.lit("server_error"))
        .when(text.contains(TRUNCATED_MARKER), F.lit("truncated"))
        .when(F.length(text) < min_chars, F.lit("too_short"))
        .when(~ascii_lower(text).contains(marker.lower()), F.lit("no_marker"))
        .otherwise(F.lit("ok"))
    )


def semicolon_lines(text: Column) -> Column:
    """Lines (split at line feeds) holding at least one ';'."""
    return F.size(F.filter(F.split(text, "\n", -1), lambda line: line.contains(";"))).cast("bigint")


def triage_reports(scanned: DataFrame, min_chars: int = MIN_CHARS, marker: str = DATA_MARKER) -> DataFrame:
    """One status per landed page and its count of ';' lines."""
    return scanned.select(
        "file",
        "fetched_at",
        triage_status(F.col("text"), F.col("http_status"), min_chars, marker).alias("status"),
        semicolon_lines(F.col("text")).alias("semicolon_lines"),
    )


# -- payloads -------------------------------------------------------------------

_PRE = r"(?is)<pre(?:\s[^>]*)?>(.*?)</pre\s*>"
_TABLE = r"(?is)<table(?:\s[^>]*)?>(.*?)</table\s*>"
_TR = r"(?is)<tr(?:\s[^>]*)?>(.*?)</tr\s*>"
_TH = r"(?is)<th(?:\s[^>]*)?>(.*?)</th\s*>"
_TD = r"(?is)<td(?:\s[^>]*)?>(.*?)</td\s*>"


def _is_html(text: Column) -> Column:
    low = F.lower(text)
    return low.contains("<html") | low.contains("<pre")


def _table_cell(c: Column) -> Column:
    return F.replace(strip(decode_entities(strip_tags(c))), F.lit(";"), F.lit(","))


def table_payload(text: Column) -> Column:
    """The first HTML table as ';' lines: per row, all th cells then all td
    cells; rows without cells are skipped.  NULL without a table."""
    table = F.regexp_extract(text, _TABLE, 1)
    rows = F.regexp_extract_all(table, F.lit(_TR), 1)
    lines = F.transform(
        rows,
        lambda r: F.concat(
            F.transform(F.regexp_extract_all(r, F.lit(_TH), 1), _table_cell),
            F.transform(F.regexp_extract_all(r, F.lit(_TD), 1), _table_cell),
        ),
    )
    joined = F.transform(F.filter(lines, lambda cells: F.size(cells) > 0), lambda cells: F.array_join(cells, ";"))
    return F.when(text.rlike(_TABLE), F.array_join(joined, "\n"))


def with_payloads(scanned: DataFrame) -> DataFrame:
    """Adds ``kind`` ('text', 'pre' or 'html'), ``payload`` (text or the
    decoded pre block) and ``table_payload`` (first table of an 'html' page)."""
    text = F.col("text")
    has_pre = text.rlike(_PRE)
    kind = F.when(~_is_html(text), F.lit("text")).when(has_pre, F.lit("pre")).otherwise(F.lit("html"))
    pre = decode_entities(strip_tags(F.regexp_extract(text, _PRE, 1)))
    return (
        scanned.withColumn("kind", kind)
        .withColumn(
            "payload",
            F.when(F.col("kind") == "text", text).when(F.col("kind") == "pre", pre),
        )
        .withColumn("table_payload", F.when(F.col("kind") == "html", table_payload(text)))
    )


def extract_payloads(scanned: DataFrame) -> DataFrame:
    """kind and payload per landed page (payload NULL for kind 'html')."""
    return with_payloads(scanned).select("file", "fetched_at", "kind", "payload")


def html_table_payloads(scanned: DataFrame) -> DataFrame:
    """';' lines of the first table of each 'html' page that has one."""
    return (
        with_payloads(scanned)
        .where((F.col("kind") == "html") & F.col("table_payload").isNotNull())
        .select("file", "fetched_at", F.col("table_payload").alias("payload"))
    )


# -- framing --------------------------------------------------------------------

_MARKER = r'(?i)^\s*"?\s*(fonte|nota|obs|sele)'


def _is_header_line(line: Column) -> Column:
    return line.contains(";") & ~line.rlike(_MARKER)


def frame_lines(payloads: DataFrame, min_chars: int = MIN_CHARS, keep: list[str] | None = None) -> DataFrame:
    """Header and data lines of each payload, one row per data line.

    Header: first line with ';' that is not a footer marker line.  Data ends
    before the first later marker line with fewer cells than the header.
    Blank lines, lines without ';' and rows with an empty first cell are
    skipped.  ``line`` is the 1-based line number in the payload, ``columns``
    holds the positions of the header's subgroup columns.
    """
    keep = list(keep or [])
    lines = F.split(F.col("payload"), "\r\n|\r|\n", -1)
    framed = computed(payloads.select(*keep, "payload"), keep).where(F.col("payload").isNotNull() & (F.length("payload") >= min_chars))
    framed = framed.select(*keep, lines.alias("_lines"))
    framed = framed.withColumn("_h", F.array_position(F.transform("_lines", _is_header_line), True).cast("int"))
    framed = computed(framed, keep).where(F.col("_h") > 0).withColumn("header", split_cells(F.element_at("_lines", F.col("_h"))))
    ends = F.transform(
        "_lines",
        lambda l, i: F.when(
            (i + 1 > F.col("_h")) & l.rlike(_MARKER), F.size(split_cells(l)) < F.size("header")
        ).otherwise(F.lit(False)),
    )
    framed = framed.withColumn("_e", F.array_position(ends, True).cast("int"))
    framed = framed.withColumn("_e", F.when(F.col("_e") == 0, F.size("_lines") + 1).otherwise(F.col("_e")))
    data = F.slice("_lines", F.col("_h") + 1, F.greatest(F.col("_e") - F.col("_h") - 1, F.lit(0)))
    framed = framed.withColumn("columns", subgroup_columns(F.col("header")))
    exploded = framed.select(*keep, "header", "columns", "_h", F.posexplode(data).alias("_pos", "_text"))
    exploded = exploded.where(F.col("_text").contains(";")).select(
        *keep,
        (F.col("_h") + F.col("_pos") + 1).cast("int").alias("line"),
        "header",
        "columns",
        split_cells(F.col("_text")).alias("cells"),
    )
    return computed(exploded, keep).where(F.element_at("cells", 1) != "")


def frame_rows(payloads: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """file, fetched_at, line, header, cells for each data line."""
    return frame_lines(payloads, min_chars, keep=["file", "fetched_at"]).select(
        "file", "fetched_at", "line", "header", "cells"
    )


# -- rows and cells -------------------------------------------------------------

_CODED = r"(?U)^([0-9]+)\s+(.*)$"


def _row_label(cells: Column) -> Column:
    return strip(F.regexp_replace(F.element_at(cells, 1), r"^\.+", ""))


def row_digits(cells: Column) -> Column:
    """The digits that a row's label starts with; '' without any."""
    return F.regexp_extract(_row_label(cells), _CODED, 1)


def classify(cells: Column) -> tuple[Column, Column, Column]:
    """(level, codigo_municipio, municipio) of a row from its label cell."""
    label, digits = _row_label(cells), row_digits(cells)
    rest = strip(F.regexp_extract(label, _CODED, 2))
    coded = label.rlike(_CODED) & (rest != "")
    n = F.length(digits)
    level = (
        F.when(F.lower(label).startswith("total"), F.lit("total"))
        .when((label == "") | (label == "-"), F.lit("blank"))
        .when(coded & (n == 1), F.lit("region"))
        .when(coded & (n == 2), F.lit("state"))
        .when(coded & (n >= 3) & (n <= 5), F.lit("subtotal"))
        .when(coded & (n >= 6) & (n <= 7), F.lit("municipality"))
        .otherwise(F.lit("uncoded"))
    )
    code = F.when(level == "municipality", digits)
    name = F.when(level == "municipality", rest).when(level == "uncoded", label)
    return level, code, name


def classify_rows(framed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Level, code and name per framed row (region, state, subtotal,
    municipality, total, blank or uncoded)."""
    keep = list(keep or ["file", "fetched_at", "line"])
    level, code, name = classify(F.col("cells"))
    return framed.select(*keep, level.alias("level"), code.alias(C.CODIGO), name.alias(C.MUNICIPIO))


def subgroup_columns(header: Column) -> Column:
    """1-based-after-label positions (0 is the label) of the header's
    subgroup columns: not blank and not a 'Total' column."""
    return F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(header) - 1, F.lit(1))),
        lambda j: (j < F.size(header)) & (F.get(header, j) != "") & (F.lower(F.get(header, j)) != "total"),
    )


def present_columns(framed: DataFrame) -> Column:
    """The subgroup columns of the header for which the row has a cell."""
    columns = F.col("columns") if "columns" in framed.columns else subgroup_columns(F.col("header"))
    return F.filter(columns, lambda j: j < F.size("cells"))


def unpivot_rows(framed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per subgroup cell of each municipality or uncoded row.  Short
    rows emit only the cells they have; surplus cells are ignored."""
    level, code, name = classify(F.col("cells"))
    rows = framed.select(*keep, "header", "cells", present_columns(framed).alias("_present"), level.alias("level"),
                         code.alias(C.CODIGO), name.alias(C.MUNICIPIO))
    rows = computed(rows, keep).where(F.col("level").isin(*UNPIVOTED))
    cells = rows.select(*keep, C.CODIGO, C.MUNICIPIO, "header", "cells", F.explode("_present").alias("col"))
    return cells.select(
        *keep,
        F.col("col").cast("int").alias("col"),
        C.CODIGO,
        C.MUNICIPIO,
        F.get(F.col("header"), F.col("col")).alias(C.SUBGRUPO),
        F.get(F.col("cells"), F.col("col")).alias("raw_value"),
    )


def unpivot_cells(framed: DataFrame) -> DataFrame:
    return unpivot_rows(framed, ["file", "fetched_at", "line"])


def normalize_numbers(cells: DataFrame) -> DataFrame:
    """Adds ``value`` (decimal(38,6)) and ``parse_status`` to each cell."""
    value, status = parse_number(F.col("raw_value"))
    return cells.withColumn("value", value).withColumn("parse_status", status)


def route_measures(cells: DataFrame, loaded_at) -> DataFrame:
    """Count files: quantity truncated toward zero, amount 0.  Amount files:
    amount rounded half up to cents, quantity 0.  Stamps the load time."""
    is_count = F.col("measure") == F.lit(C.QTD)
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if not isinstance(loaded_at, Column) else loaded_at
    return (
        cells.withColumn(C.QTD, F.when(is_count, F.col("value").cast("bigint")).otherwise(F.lit(0).cast("bigint")))
        .withColumn(
            C.VALOR,
            F.when(is_count, F.lit(0).cast(C.AMOUNT_TYPE)).otherwise(F.round(F.col("value"), 2).cast(C.AMOUNT_TYPE)),
        )
        .withColumn(C.DATA, stamp)
    )


# -- versions -------------------------------------------------------------------


def spread(reports: DataFrame) -> DataFrame:
    """Deal report rows evenly to tasks, as one input file may hold them all
    and parsing is the expensive part."""
    return reports.repartition(int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def deal_lines(framed: DataFrame, n_cells: int) -> DataFrame:
    """Bring the lines of each municipality and month to one task, so that
    their ``n_cells`` cells can be merged there.

    A line holds a cell of every subgroup and shares its header with its
    neighbours, so it takes a fraction of the room that its cells would take.
    It travels as text: cells hold no line feeds, so these can stand between
    them, and take less room than the arrays' offsets and padding.
    """
    level, code, name = classify(F.col("cells"))
    tasks = merging_tasks(framed, n_cells)
    arrays = ["header", "cells"]
    packed = framed.where(level.isin(*UNPIVOTED)).withColumns(
        {GROUP: group_of(F.coalesce(code, name), tasks)} | {c: F.array_join(c, "\n") for c in arrays})
    dealt = packed.repartition(tasks, C.PERIODO, GROUP).withColumns({c: F.split(c, "\n", -1) for c in arrays})
    return computed(dealt, [c for c in dealt.columns if c not in arrays])


def report_cells(framed: DataFrame) -> DataFrame:
    """The parsed cells of the given report lines, with their version."""
    dealt = [GROUP] if GROUP in framed.columns else []
    cells = normalize_numbers(unpivot_rows(framed, VERSION + dealt + [C.PERIODO, "measure", "line"]))
    return cells.select(*VERSION, *dealt, C.PERIODO, "measure", "line", "col", C.CODIGO, C.MUNICIPIO, C.SUBGRUPO, "value")


def count_cells(framed: DataFrame) -> DataFrame:
    """How many cells ``report_cells`` gives for each version (``_n_cells``),
    from its lines alone."""
    level, _, _ = classify(F.col("cells"))
    lines = framed.where(level.isin(*UNPIVOTED)).select(*VERSION, F.size(present_columns(framed)).alias("_n"))
    return lines.groupBy(*VERSION).agg(F.sum("_n").alias("_n_cells"))


def parse_reports(
    reports: DataFrame,
    encoding: str = "utf-8",
    min_chars: int = MIN_CHARS,
    marker: str = DATA_MARKER,
) -> tuple[DataFrame, DataFrame]:
    """Judge every landed file version.

    Returns ``(versions, lines)``: one row per distinct file version with its
    reject reason (NULL when usable, before the superseded rule) and its count
    of cells (``registros``), and the data lines of the versions worth
    parsing.  Exact repeated input rows share a version and its lines.  Both
    tables are staged, so the later branches of a load don't split the reports again.
    """
    scanned = scan_reports(spread(reports), encoding, keep_digest=True)
    tagged = with_payloads(
        scanned.withColumn("status", triage_status(F.col("text"), F.col("http_status"), min_chars, marker))
        .withColumn(C.PERIODO, period_from_name(F.col("file")))
        .withColumn("measure", measure_from_name(F.col("file")))
    )
    parse_me = (F.col("status") == "ok") & F.col(C.PERIODO).isNotNull() & F.col("measure").isNotNull()
    payload = F.when(F.col("kind") == "html", F.col("table_payload")).otherwise(F.col("payload"))
    tagged = tagged.select(
        *VERSION, "http_status", "status", C.PERIODO, "measure", "kind",
        F.col("table_payload").isNotNull().alias("_has_table"),
        F.when(parse_me, payload).alias("payload"),
    ).withColumn("_payload_len", F.length(F.col("payload")))
    tagged = stage(tagged, "reports")
    # Exact repeated input rows are one version, which is parsed once.
    payloads = tagged.where("payload is not null")
    repeated = payloads.groupBy(*VERSION).count().where("count > 1").select(*VERSION)
    repeated = F.broadcast(repeated)  # names of reports only, so texts stay where they are
    once = payloads.join(repeated, VERSION, "left_semi").dropDuplicates(VERSION)
    once = payloads.join(repeated, VERSION, "left_anti").unionByName(once)
    lines = stage(frame_lines(once, min_chars, keep=VERSION + [C.PERIODO, "measure"]), "lines")
    meta = [*VERSION, "http_status", "status", C.PERIODO, "measure", "kind", "_payload_len", "_has_table"]
    versions = tagged.select(*meta).distinct().join(count_cells(lines), VERSION, "left")
    registros = F.coalesce(F.col("_n_cells"), F.lit(0).cast("bigint"))
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col(C.PERIODO).isNull(), F.lit("no_period"))
        .when(F.col("measure").isNull(), F.lit("no_measure"))
        .when((F.col("kind") == "html") & ~F.col("_has_table"), F.lit("no_table"))
        .when(F.col("_payload_len") < min_chars, F.lit("too_short"))
        .when(registros == 0, F.lit("no_rows"))
    )
    versions = versions.withColumn("reason", reason).withColumn("registros", registros).drop("_n_cells")
    return stage(versions, "versions"), lines


def choose_versions(versions: DataFrame) -> DataFrame:
    """Final reason per version: usable versions other than the latest one of
    their file name become 'superseded'; ``read`` marks the versions loaded."""
    usable = F.col("reason").isNull()
    latest = Window.partitionBy("file", usable).orderBy(
        F.col("fetched_at").desc(), F.col("_digest").desc(), F.col("http_status").desc())
    ranked = versions.withColumn("_rank", F.row_number().over(latest))
    ranked = ranked.withColumn("reason", F.when(usable & (F.col("_rank") > 1), F.lit("superseded")).otherwise(F.col("reason")))
    return ranked.withColumn("read", F.col("reason").isNull()).drop("_rank")


# -- whole ingestion ------------------------------------------------------------


def load_order() -> Column:
    """Load order of parsed cells: file name, then line, then column."""
    return F.struct(F.col("file"), F.col("line"), F.col("col"))


def merge_cells(cells: DataFrame, geography: DataFrame, loaded_at) -> DataFrame:
    """The consolidated fact rows of parsed cells.  State, region and load
    time follow from what is merged, so they are added to the merged rows."""
    routed = route_measures(cells, loaded_at)
    dealt_by = GROUP if GROUP in cells.columns else None
    halves = routed.select(load_order().alias("_at"), C.CODIGO, C.MUNICIPIO, C.SUBGRUPO, C.PERIODO, C.QTD, C.VALOR,
                           *([dealt_by] if dealt_by else []))
    merged = enrich_geography(merge_measures(halves, order="_at", dealt_by=dealt_by), geography)
    stamp = F.lit(loaded_at) if not isinstance(loaded_at, Column) else loaded_at
    merged = merged.withColumn(C.DATA, stamp)
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in C.LOADED_FACT_SCHEMA.fields])


class Ingested:
    """Result of :func:`ingest_reports`: merged ``fact`` rows, the pre-merge
    rows with their load order (``cells``: file, line, col, fact columns), ``rejects`` (file, fetched_at, reason), the ``ledger``
    rows of the files read and the per-version bookkeeping.  ``n_cells`` counts
    ``cells``; ``dealt_cells(n_rows)`` gives them dealt like the rows of ``deal_rows``."""

    def __init__(self, fact: DataFrame, cells: DataFrame, rejects: DataFrame, ledger: DataFrame, versions: DataFrame,
                 n_cells: int, dealt_cells: Callable[[int], DataFrame]):
        self.fact = fact
        self.cells = cells
        self.rejects = rejects
        self.ledger = ledger
        self.versions = versions
        self.n_cells = n_cells
        self.dealt_cells = dealt_cells


def load_time(reports: DataFrame):
    """A repeatable load time for a batch: its latest landing time."""
    return reports.agg(F.max("fetched_at")).first()[0]


def ingest_reports(
    reports: DataFrame,
    geography: DataFrame,
    loaded_at,
    encoding: str = "utf-8",
    min_chars: int = MIN_CHARS,
    merge: bool = True,
) -> Ingested:
    """Turn landed report versions into consolidated fact rows.

    Per file name only the latest usable version is read.  Its cells are
    routed to the count or amount column, enriched with state and region,
    and merged per (code, or name without a code; subgroup; month) in load
    order (file, line, col).  With ``merge=False`` the fact rows are the
    routed, enriched cells before the merge.
    """
    versions, lines = parse_reports(reports, encoding, min_chars)
    chosen = choose_versions(versions)
    # Names of reports only, so their lines stay where they are.
    read = lines.join(F.broadcast(chosen.where("read").select(*VERSION)), VERSION, "left_semi")
    n_cells = chosen.where("read").agg(F.sum("registros")).first()[0] or 0

    def loaded(lines: DataFrame) -> DataFrame:
        rows = enrich_geography(route_measures(report_cells(lines), loaded_at), geography)
        types = {f.name: f.dataType for f in C.LOADED_FACT_SCHEMA.fields}
        return rows.select(*[F.col(c).cast(types[c]).alias(c) if c in types else c for c in rows.columns])

    enriched = loaded(read)
    if merge:
        fact = merge_cells(report_cells(deal_lines(read, n_cells)), geography, loaded_at)
    else:
        fact = enriched.select(*C.LOADED_FACT_SCHEMA.fieldNames())
    rejects = chosen.where(F.col("reason").isNotNull()).select("file", "fetched_at", "reason").distinct()
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if not isinstance(loaded_at, Column) else loaded_at
    ledger = chosen.where(F.col("read")).select(
        F.col("file").alias("arquivo_origem"),
        F.col("measure").alias("tipo_conteudo"),
        C.PERIODO,
        F.col("registros").alias("registros_inseridos"),
        stamp.alias(C.DATA),
    )
    return Ingested(fact, enriched, rejects, ledger, chosen, n_cells, lambda n_rows: loaded(deal_lines(read, n_rows)))
