"""Raw delimited survey files, one row per physical line: dialect, header, names, long answers.

Input is a line table ``(source_file, line_no, line)``; lines of one file may be spread over
any number of partitions. Only small per-file facts (delimiter, header line, header names)
are computed per file, from a bounded prefix of each file, and joined back to the lines;
the bulk of the lines is split and exploded without any per-file grouping, so one huge file
does not become one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws

#: Candidate delimiters, in tie-breaking order.
DELIMITERS = (",", ";", "\t", "|")
#: How many leading characters of a file decide its delimiter.
SNIFF_CHARS = 8192
#: How many leading lines may hold the header.
HEADER_WINDOW = 10
#: Header markers: a line with a cell equal to one of these is the header.
MARKERS = ("PROCESSO", "CHAVE")
#: Largest alias table joined by broadcast (rows).
BROADCAST_ALIAS_LIMIT = 1_000_000
BOM = "﻿"


def without_bom(lines: DataFrame) -> DataFrame:
    """Remove a leading U+FEFF from line 1 of each file."""
    return lines.withColumn(
        "line", F.when(F.col("line_no") == 1, F.regexp_replace("line", "^" + BOM, "")).otherwise(F.col("line"))
    )


def sniff_delimiters(lines: DataFrame, window: int = SNIFF_CHARS) -> DataFrame:
    """Per file, the delimiter occurring most often in its first ``window`` characters.

    Lines are joined by newlines, so line ``k`` starts at or after character ``k - 1``; only
    the first ``window + 1`` lines can reach the prefix and only they are summed up.
    """
    place = F.row_number().over(Window.partitionBy("source_file").orderBy("line_no"))
    head = lines.withColumn("_place", place).filter(F.col("_place") <= window + 1).drop("_place")
    w = Window.partitionBy("source_file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("line") + 1).over(w), F.lit(0))
    staged = head.withColumn("_start", start).filter(F.col("_start") < window)
    visible = F.expr(f"substring(line, 1, {window} - _start)")
    counts = staged.groupBy("source_file").agg(
        *[
            F.sum(F.length(visible) - F.length(F.replace(visible, F.lit(d), F.lit("")))).alias(f"d{i}")
            for i, d in enumerate(DELIMITERS)
        ]
    )
    pick = None
    for i, d in enumerate(DELIMITERS):
        best = F.lit(True)
        for j in range(len(DELIMITERS)):
            if j < i:
                best = best & (F.col(f"d{i}") > F.col(f"d{j}"))
            elif j > i:
                best = best & (F.col(f"d{i}") >= F.col(f"d{j}"))
        pick = F.when(best, F.lit(d)) if pick is None else pick.when(best, F.lit(d))
    return counts.select("source_file", pick.otherwise(F.lit(",")).alias("delimiter"))


def _field_pattern(d: str) -> str:
    esc = "\\t" if d == "\t" else ("\\" + d if d in "|.^$*+?()[]{}\\" else d)
    cls = "\\t" if d == "\t" else ("\\" + d if d in "]\\^-" else d)
    return f'{esc}("(?:[^"]|"")*+"|[^{cls}"]*(?:"[^{cls}]*)?)'


def split_line(line: Column, delimiter: Column) -> Column:
    """Split a line on its file's delimiter, honouring double-quote quoting (``""`` is a quote).

    Returns the cells as an array, quotes removed, not trimmed.
    """
    raw = None
    for d in DELIMITERS:
        cells = F.regexp_extract_all(F.concat(F.lit(d), line), F.lit(_field_pattern(d)), 1)
        raw = F.when(delimiter == d, cells) if raw is None else raw.when(delimiter == d, cells)
    return F.transform(
        raw,
        lambda c: F.when(
            c.startswith('"') & c.endswith('"') & (F.length(c) >= 2),
            F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(c),
    )


def header_candidates(lines: DataFrame, dialect: DataFrame, window: int = HEADER_WINDOW) -> DataFrame:
    """The first ``window`` lines of each file, split into trimmed cells."""
    w = Window.partitionBy("source_file").orderBy("line_no")
    head = lines.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= window)
    head = head.join(dialect, on="source_file", how="inner")
    head = head.withColumn("raw_cells", split_line(F.col("line"), F.col("delimiter")))
    return head.withColumn("cells", F.transform("raw_cells", lambda c: strip_ws(c)))


def detect_headers(lines: DataFrame, markers: Sequence[str] = MARKERS, window: int = HEADER_WINDOW) -> DataFrame:
    """Per file: delimiter, header line, whether a marker decided, and the header's cell count."""
    lines = without_bom(lines)
    dialect = sniff_delimiters(lines)
    head = header_candidates(lines, dialect, window)
    marked = F.exists("cells", lambda c: c.isin(*markers))
    filled = F.size(F.filter("cells", lambda c: c != ""))
    scored = head.select(
        "source_file",
        "delimiter",
        "line_no",
        "raw_cells",
        marked.alias("marked"),
        filled.alias("filled"),
    )
    wm = Window.partitionBy("source_file").orderBy(
        F.col("marked").desc(), F.when(F.col("marked"), F.col("line_no")), F.col("filled").desc(), F.col("line_no")
    )
    best = scored.withColumn("_r", F.row_number().over(wm)).filter(F.col("_r") == 1)
    return best.select(
        "source_file",
        "delimiter",
        F.col("line_no").alias("header_line_no"),
        F.col("marked").alias("has_marker"),
        F.size("raw_cells").alias("n_cells"),
        "raw_cells",
    )


def normalize_headers(headers: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Per file and header position: raw name and merge name (trimmed, aliased, blanks, repeats).

    ``aliases`` is ``(alias, header)``; an exact alias match is replaced by its header.
    """
    cells = headers.select("source_file", F.posexplode("raw_cells").alias("pos0", "raw_name"))
    cells = cells.select("source_file", (F.col("pos0") + 1).alias("position"), "raw_name")
    name = strip_ws(F.col("raw_name"))
    cells = cells.withColumn("_trimmed", name)
    if aliases is not None:
        amap = aliases.select(F.col("alias").alias("_trimmed"), F.col("header").alias("_aliased")).dropDuplicates(["_trimmed"])
        if amap.count() <= BROADCAST_ALIAS_LIMIT:
            amap = F.broadcast(amap)
        cells = cells.join(amap, on="_trimmed", how="left")
    else:
        cells = cells.withColumn("_aliased", F.lit(None).cast("string"))
    base = F.when(F.col("_trimmed") == "", F.lit("Unnamed")).otherwise(F.coalesce("_aliased", "_trimmed"))
    cells = cells.withColumn("_base", base)
    w = Window.partitionBy("source_file", "_base").orderBy("position")
    n = F.row_number().over(w) - 1
    return cells.select(
        "source_file",
        F.col("position").cast("int").alias("position"),
        "raw_name",
        F.when(n == 0, F.col("_base")).otherwise(F.concat(F.col("_base"), F.lit("."), n.cast("string"))).alias("name"),
    )


def is_csv_name(c: Column) -> Column:
    return F.lower(c).endswith(".csv")


def long_answers(lines: DataFrame, headers: DataFrame, names: DataFrame) -> DataFrame:
    """One row per data line and header position with a non-empty trimmed cell."""
    lines = without_bom(lines)
    facts = headers.select("source_file", "delimiter", "header_line_no", "n_cells")
    data = lines.join(facts, on="source_file", how="inner").filter(F.col("line_no") > F.col("header_line_no"))
    cells = data.select(
        "source_file",
        "line_no",
        "n_cells",
        F.posexplode(split_line(F.col("line"), F.col("delimiter"))).alias("pos0", "cell"),
    )
    cells = cells.filter(F.col("pos0") < F.col("n_cells")).select(
        "source_file",
        "line_no",
        (F.col("pos0") + 1).cast("int").alias("position"),
        strip_ws(F.col("cell")).alias("value"),
    )
    cells = cells.filter(F.col("value") != "")
    named = names.select("source_file", "position", F.col("name").alias("column_name"))
    return cells.join(named, on=["source_file", "position"], how="inner").select(
        "source_file", F.col("line_no").cast("int").alias("line_no"), "column_name", "value"
    )


def rejected_files(lines: DataFrame, headers: DataFrame, answers: DataFrame | None = None) -> DataFrame:
    """Files that give no answers: ``(source_file, reason)``.

    Reasons, the first that applies: ``not a .csv file``; ``no header line`` (no non-blank line);
    ``no data lines`` (nothing below the header); ``no answers`` (only blank or delimiter-only
    lines below the header), which is decided from ``answers`` when it is given.
    """
    files = lines.groupBy("source_file").agg(
        F.max("line_no").alias("last_line"), F.bool_or(strip_ws(F.col("line")) != "").alias("_has_text")
    )
    j = files.join(headers.select("source_file", "header_line_no"), on="source_file", how="left")
    if answers is not None:
        answered = answers.groupBy("source_file").agg(F.lit(True).alias("_answered"))
        j = j.join(answered, on="source_file", how="left")
    else:
        j = j.withColumn("_answered", F.lit(True))
    reason = (
        F.when(~is_csv_name(F.col("source_file")), F.lit("not a .csv file"))
        .when(F.col("header_line_no").isNull() | ~F.coalesce(F.col("_has_text"), F.lit(False)), F.lit("no header line"))
        .when(F.col("last_line") <= F.col("header_line_no"), F.lit("no data lines"))
        .when(F.col("_answered").isNull(), F.lit("no answers"))
    )
    return j.select("source_file", reason.alias("reason")).filter(F.col("reason").isNotNull())


def schema_fingerprints(lines: DataFrame, marker: str = "CHAVE", window: int = HEADER_WINDOW, digits: int = 12) -> DataFrame:
    """Per .csv file: ordered non-empty header names and a short SHA-256 key of them."""
    csv = lines.filter(is_csv_name(F.col("source_file")))
    headers = detect_headers(csv, markers=(marker,), window=window)
    cols = F.filter(F.transform("raw_cells", lambda c: strip_ws(c)), lambda c: c != "")
    out = headers.select("source_file", cols.alias("columns"))
    return out.select(
        "source_file",
        "columns",
        F.size("columns").alias("n_columns"),
        F.substring(F.sha2(F.to_json(F.col("columns")), 256), 1, digits).alias("schema_key"),
    )
