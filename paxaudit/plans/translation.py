"""Named jobs that translate survey workbooks and answers by glossary and cache lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import translation as tr
from ..session import read_table, scratch_path, tune_for_wide_rows


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def _glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "glossary")


def _cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "translation_cache")


def translation_post_edit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache entries with their post-edited targets."""
    return tr.post_edited_cache(_cache(spark, data_dir))


TRANSLATION_POST_EDIT_SQL = r"""
WITH t AS (SELECT source, target AS raw_target,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(target, '^[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+$', '', 'g'),
    '(?i)\bCia\. air\b', 'airline', 'g'), '(?i)\bair company\b', 'airline', 'g'),
    '(?i)\bmaís\b', 'more', 'g'), '(?i)\bpiás\b', 'sinks', 'g'), '(?i)\bSwrviço\b', 'service', 'g') AS target
  FROM translation_cache)
SELECT source, raw_target, target, target <> raw_target AS changed FROM t
"""


def translation_candidates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workbook cell with the decision whether it needs translation."""
    return tr.candidate_cells(_cells(spark, data_dir), _glossary(spark, data_dir))


def translation_worklist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct candidate strings missing from the cache, in first-seen order."""
    cands = tr.candidate_cells(_cells(spark, data_dir), _glossary(spark, data_dir))
    return tr.worklist(cands, _cache(spark, data_dir))


def cell_translation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate cells rewritten by glossary, then post-edited cache; changed cells flagged."""
    cands = tr.candidate_cells(_cells(spark, data_dir), _glossary(spark, data_dir))
    cells, _ = tr.translate_cells(cands, _glossary(spark, data_dir), _cache(spark, data_dir))
    return cells


def workbook_translation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole workbook translation: translated cells under translated sheet names, written out."""
    glossary = _glossary(spark, data_dir)
    cells = _cells(spark, data_dir)
    cands = tr.candidate_cells(cells, glossary)
    translated, cache = tr.translate_cells(cands, glossary, _cache(spark, data_dir))
    names = tr.translate_sheet_names(cells.select("sheet").distinct(), glossary)
    out = translated.join(names, on="sheet", how="left").select(
        "workbook", F.col("new_sheet").alias("sheet"), "row", "col", F.col("new_value").alias("value"), "changed"
    )
    path = scratch_path(spark, "translated-workbooks")
    out.write.mode("error").parquet(f"{path}/cells")
    cache.write.mode("error").parquet(f"{path}/cache")
    return spark.read.parquet(f"{path}/cells")


def value_translation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and text answers replaced by their glossary, else cache, translation."""
    tune_for_wide_rows(spark)
    responses = read_table(spark, data_dir, "responses")
    kinds = read_table(spark, data_dir, "questionnaire").filter(F.col("kind").isin("category", "text")).select("name")
    cols = [r.name for r in kinds.collect() if r.name in responses.columns]
    return tr.translate_values(responses, cols, _glossary(spark, data_dir), _cache(spark, data_dir))


def translation_coverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per workbook sheet that glossary and cache translate, and those that wait for a translator."""
    return tr.coverage(_cells(spark, data_dir), _glossary(spark, data_dir), _cache(spark, data_dir))


TRANSLATION_COVERAGE_SQL = r"""
WITH edited AS (SELECT source, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(target, '^[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+$', '', 'g'),
    '(?i)\bCia\. air\b', 'airline', 'g'), '(?i)\bair company\b', 'airline', 'g'),
    '(?i)\bmaís\b', 'more', 'g'), '(?i)\bpiás\b', 'sinks', 'g'), '(?i)\bSwrviço\b', 'service', 'g') AS target
  FROM translation_cache),
t AS (SELECT *, regexp_replace(value, '^[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+$', '', 'g') AS trimmed FROM sheet_cells),
k AS (SELECT t.*, g.target AS term, e.target AS edited,
  CASE WHEN trimmed = '' OR trimmed LIKE '=%' THEN 'skipped'
       WHEN trimmed NOT IN (SELECT source FROM glossary)
        AND regexp_full_match(trimmed, '[\d\s\p{Z}.,:/+%-]+|[A-Z]{1,4}[0-9]{0,5}[A-Z]?') THEN 'skipped'
       WHEN g.source IS NOT NULL THEN 'glossary' WHEN e.source IS NOT NULL THEN 'cached' ELSE 'waiting' END AS kind
  FROM t LEFT JOIN glossary g ON t.value = g.source LEFT JOIN edited e ON t.value = e.source)
SELECT workbook, sheet, coalesce(any_value(s.target), sheet) AS sheet_title, count(*) AS cells,
  count(*) FILTER (kind = 'skipped') AS skipped_cells, count(*) FILTER (kind = 'glossary') AS glossary_cells,
  count(*) FILTER (kind = 'cached') AS cached_cells, count(*) FILTER (kind = 'waiting') AS waiting_cells,
  count(*) FILTER (kind = 'glossary' AND term <> value OR kind = 'cached' AND edited <> value) AS changed_cells,
  count(DISTINCT value) FILTER (kind = 'waiting') AS waiting_texts
FROM k LEFT JOIN glossary s ON k.sheet = s.source GROUP BY workbook, sheet
"""
