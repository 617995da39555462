"""Build the full and class-balanced model tables and their manifest from raw survey answers.

Flow: name the columns in English, clean blanks, label (rows without a numeric score dropped), route, recode free text and
durations, drop identifier and leakage columns, number the rows, fork a balanced copy, then per
table type numeric answers (with not-asked flags), recode code lists and translate the remaining
text. Only per-column summaries and class counts reach the driver; both tables are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import recode as rc
from ..functions.text import NOT_APPLICABLE, normalize_key, parse_number
from ..operators import cleaning as cl
from ..operators import numeric_types as nt
from ..operators import recoding as rd
from ..operators import routing as rt
from ..operators import sampling as sm
from ..operators import translation as tr
from ..operators.ordering import buckets_for, hash_rank
from ..session import read_table, scratch_path, tune_for_wide_rows

SEED = 42
LABEL = "liked"
KEY = "row_id"


def _duration(c: str) -> F.Column:
    """Seconds for a duration range; typed numbers and the sentinel pass; other text is NULL."""
    key = normalize_key(c)
    num = parse_number(c)
    return (
        F.when(key == NOT_APPLICABLE.lower(), F.lit(NOT_APPLICABLE))
        .when(num.isNotNull(), num.cast("string"))
        .otherwise(cl.range_to_seconds(F.col(c)).cast("string"))
    )


def name_columns(answers: DataFrame, questionnaire: DataFrame) -> DataFrame:
    """Columns that carry a question's header or alias get the question's name; all others stay.

    ``<header> is applicable`` becomes ``<name>_is_applicable``. Where several columns stand for one
    question, a row takes its first answer among them, that of the column already so named before others.
    """
    named = {}
    for q in questionnaire.select("name", "header", "alias").collect():
        for header in (q.alias, q.header):
            if header:
                named |= {header: q["name"], f"{header} is applicable": f"{q['name']}_is_applicable"}
    sources: dict[str, list[str]] = {}
    for c in answers.columns:
        sources.setdefault(named.get(c, c), []).append(c)
    column = lambda c: F.col("`" + c.replace("`", "``") + "`")
    order = lambda name, found: sorted(found, key=lambda c: c != name)
    return answers.select(*[F.coalesce(*map(column, order(name, found))).alias(name) for name, found in sources.items()])


def prepare_rows(responses: DataFrame, questionnaire: DataFrame) -> DataFrame:
    """Cleaned, labelled, routed, recoded answers with a dense ``row_id``; identifiers dropped."""
    responses = name_columns(responses, questionnaire)
    rules = rt.rules_from_questionnaire(questionnaire)
    q = questionnaire.select("name", "kind", "dropped").collect()
    dropped = {r.name for r in q if r.dropped}
    durations = [r.name for r in q if r.kind == "duration" and r.name in responses.columns]
    cleaned = cl.clean_blanks(responses)
    labelled = cleaned.withColumn("_sat", parse_number("overall_satisfaction")).filter(F.col("_sat").isNotNull())
    labelled = labelled.withColumn(LABEL, F.col("_sat").isin(4.0, 5.0).cast("int")).drop("_sat")
    routed = rt.apply_routing(labelled, rules)
    recoded = routed.withColumns(
        {
            **({"trip_purpose": rc.trip_purpose("trip_purpose")} if "trip_purpose" in routed.columns else {}),
            **({"transport_to_airport": rc.transport_mode("transport_to_airport")} if "transport_to_airport" in routed.columns else {}),
            **{c: _duration(c) for c in durations},
        }
    )
    # Dense row numbers from the lineage key; exact repeats are told apart by their position.
    dup = F.row_number().over(Window.partitionBy("source_file", "row_no").orderBy("loaded_at"))
    keyed = recoded.withColumn("_dup", dup)
    # The rows read are at least as many as those kept, and counting them computes none of the above.
    numbered = hash_rank(keyed, [], ["source_file", "row_no", "_dup"], SEED, tag="row-id", n_buckets=buckets_for(responses.count()))
    keep = [c for c in recoded.columns if c not in dropped and c not in cl.LINEAGE and c != LABEL]
    return numbered.select(F.col("_rank").cast("long").alias(KEY), *keep, LABEL)


def finalize(df: DataFrame, glossary: DataFrame, cache: DataFrame, text_columns: list[str]) -> tuple[DataFrame, dict]:
    """Type numeric answers with flags, recode code lists, unify refusals and translate text."""
    answers = [c for c in df.columns if c not in (KEY, LABEL)]
    inferred = nt.infer_numeric(df.select(*answers), lineage=())
    numeric, flagged = nt.numeric_plan(inferred)
    typed = nt.add_applicability(df, numeric, flagged)
    cats = [c for c in answers if c not in set(numeric)]
    recoders = rc.recoders_for(cats)
    typed = rd.recode_columns(typed, recoders)
    rest = [c for c in cats if c not in recoders]
    typed = cl.unify_refusals(typed, rest)
    typed = tr.translate_values(typed, [c for c in rest if c in text_columns], glossary, cache)
    roles = {"numeric": numeric, "categorical": cats, "indicators": [f"{c}_is_applicable" for c in flagged]}
    return typed, roles


def build_dataset(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write ``full``, ``balanced`` and ``manifest`` below ``out``; return the manifest as a dict."""
    tune_for_wide_rows(spark)
    questionnaire = read_table(spark, data_dir, "questionnaire")
    rows = prepare_rows(read_table(spark, data_dir, "responses"), questionnaire)
    rows.write.mode("error").parquet(f"{out}/_prepared")
    rows = spark.read.parquet(f"{out}/_prepared")
    before = sm.class_counts(rows, LABEL)
    sm.balance_classes(rows, LABEL, KEY, SEED).write.mode("error").parquet(f"{out}/_balanced_rows")
    balanced = spark.read.parquet(f"{out}/_balanced_rows")
    text_cols = [r.name for r in questionnaire.filter(F.col("kind").isin("category", "text")).collect()]
    glossary, cache = read_table(spark, data_dir, "glossary"), read_table(spark, data_dir, "translation_cache")
    full_t, full_roles = finalize(rows, glossary, cache, text_cols)
    bal_t, bal_roles = finalize(balanced, glossary, cache, text_cols)
    full_t.write.mode("error").parquet(f"{out}/full")
    bal_t.write.mode("error").parquet(f"{out}/balanced")
    full_w, bal_w = spark.read.parquet(f"{out}/full"), spark.read.parquet(f"{out}/balanced")
    after = sm.class_counts(bal_w, LABEL)
    manifest = {
        "full_rows": full_w.count(),
        "full_columns": len(full_w.columns),
        "balanced_rows": bal_w.count(),
        "balanced_columns": len(bal_w.columns),
        "class_counts_before": {str(k): int(v) for k, v in before.items()},
        "class_counts_after": {str(k): int(v) for k, v in after.items()},
        "numeric_columns": bal_roles["numeric"],
        "categorical_columns": bal_roles["categorical"],
        "indicator_columns": bal_roles["indicators"],
        "full_indicator_columns": full_roles["indicators"],
        "target": LABEL,
        "sentinel": NOT_APPLICABLE,
        "seed": SEED,
    }
    manifest_df = manifest_frame(spark, manifest)
    manifest_df.write.mode("error").json(f"{out}/manifest")
    return manifest


def manifest_frame(spark: SparkSession, m: dict) -> DataFrame:
    row = [
        (
            m["full_rows"], m["full_columns"], m["balanced_rows"], m["balanced_columns"], m["class_counts_before"],
            m["class_counts_after"], m["numeric_columns"], m["categorical_columns"], m["indicator_columns"],
            m["target"], m["sentinel"], m["seed"],
        )
    ]
    return spark.createDataFrame(
        row,
        "full_rows long, full_columns int, balanced_rows long, balanced_columns int, "
        "class_counts_before map<string,long>, class_counts_after map<string,long>, numeric_columns array<string>, "
        "categorical_columns array<string>, indicator_columns array<string>, target string, sentinel string, seed int",
    )


def balanced_dataset_build_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class-balanced model table built from the raw answers (full table and manifest written too)."""
    out = scratch_path(spark, "dataset")
    build_dataset(spark, data_dir, out)
    return spark.read.parquet(f"{out}/balanced")


def dataset_manifest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes, class counts before and after balancing, column roles, sentinel and seed of a build."""
    out = scratch_path(spark, "dataset")
    return manifest_frame(spark, build_dataset(spark, data_dir, out))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_wide_rows(spark)
    return read_table(spark, data_dir, "responses")


def _long_answers(r: DataFrame, columns) -> DataFrame:
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns]
    return r.select("source_file", "row_no", F.explode(F.array(*items)).alias("s")).select("source_file", "row_no", "s.*")


def trip_purpose_recode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text trip purposes mapped to classes, per answer row."""
    long = _long_answers(_responses(spark, data_dir), ["trip_purpose"])
    return rd.recode_distinct(long, {"trip_purpose": rc.trip_purpose}).drop("column_name")


def transport_mode_recode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text means of transport to the airport mapped to classes, per answer row."""
    long = _long_answers(_responses(spark, data_dir), ["transport_to_airport"])
    return rd.recode_distinct(long, {"transport_to_airport": rc.transport_mode}).drop("column_name")


def category_recode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed and free-text answers recoded to English classes, long form per row and column."""
    r = _responses(spark, data_dir)
    recoders = rc.recoders_for(r.columns)
    return rd.recode_distinct(_long_answers(r, list(recoders)), recoders)
