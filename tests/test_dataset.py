"""The dataset build: column names, class counts and the manifest."""

from __future__ import annotations

from pyspark.sql import functions as F

from paxaudit.operators import cleaning as cl
from paxaudit.plans import dataset
from paxaudit.session import read_table


def test_columns_get_their_questions_names(spark):
    questionnaire = spark.createDataFrame(
        [("signage", "SINALIZAÇÃO", None), ("used_parking", "UTILIZOU", "UTILIZOU?"), ("gender", "SEXO", None)], "name string, header string, alias string"
    )
    rows = [("f", "4", "1", None, "Sim", "M", "x"), ("f", None, "0", "Não", "Sim", None, "y")]
    answers = spark.createDataFrame(rows, ["source_file", "SINALIZAÇÃO", "SINALIZAÇÃO is applicable", "UTILIZOU", "UTILIZOU?", "gender", "a.b"])
    out = dataset.name_columns(answers, questionnaire)
    assert out.columns == ["source_file", "signage", "signage_is_applicable", "used_parking", "gender", "a.b"]
    assert [tuple(r) for r in out.collect()] == [("f", "4", "1", "Sim", "M", "x"), ("f", None, "0", "Não", None, "y")]


def test_build_writes_full_and_balanced_tables(spark, small_dir, scratch_dir):
    manifest = dataset.build_dataset(spark, small_dir, f"{scratch_dir}/built")
    labelled = cl.satisfaction_label(cl.clean_blanks(read_table(spark, small_dir, "responses")))
    counts = {str(r.liked): r["count"] for r in labelled.groupBy("liked").count().collect()}
    smaller = min(counts.values())
    assert manifest["class_counts_before"] == counts and manifest["class_counts_after"] == {k: smaller for k in counts}

    full, balanced = (spark.read.parquet(f"{scratch_dir}/built/{name}") for name in ("full", "balanced"))
    assert full.count() == manifest["full_rows"] == sum(counts.values()) == full.select("row_id").distinct().count()
    assert balanced.count() == manifest["balanced_rows"] == 2 * smaller == balanced.join(full, "row_id", "left_semi").count()
    assert len(balanced.columns) == manifest["balanced_columns"]
    assert {f"{c.removesuffix('_is_applicable')}_is_applicable" for c in manifest["indicator_columns"]} <= set(balanced.columns)
    dropped = {r["name"] for r in read_table(spark, small_dir, "questionnaire").where("dropped").collect()}
    assert not dropped & set(full.columns) and set(manifest["numeric_columns"]) <= set(balanced.columns)
    assert all(t == "double" for c, t in balanced.dtypes if c in manifest["numeric_columns"])
    assert balanced.where(F.col("liked").isNull()).isEmpty()
    drawn = spark.read.parquet(f"{scratch_dir}/built/_balanced_rows")
    assert drawn.count() == balanced.count() == drawn.join(balanced, "row_id", "left_semi").count()
