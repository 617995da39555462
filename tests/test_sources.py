"""Raw-file and catalogue readers against a line-by-line Python reading of the same files."""

from __future__ import annotations

import csv
import hashlib
import io
import json

import pytest

from paxaudit.plans import ingest
from paxaudit.session import read_table
from paxaudit.sources import catalogue
from tests.oracle import assert_same_rows

DELIMS = [",", ";", "\t", "|"]


def _files(spark, d):
    rows = read_table(spark, d, "file_lines").collect()
    files = {}
    for r in rows:
        files.setdefault(r.source_file, []).append((r.line_no, r.line))
    out = {}
    for f, lines in files.items():
        lines.sort()
        text = [ln for _, ln in lines]
        if lines and lines[0][0] == 1 and text[0].startswith("﻿"):
            text[0] = text[0][1:]
        out[f] = ([n for n, _ in lines], text)
    return out


def _split(line, d):
    return next(csv.reader(io.StringIO(line), delimiter=d, quotechar='"', doublequote=True), [])


def _expected_headers(files, markers=("PROCESSO", "CHAVE")):
    res = {}
    for f, (nos, text) in files.items():
        prefix = "\n".join(text)[:8192]
        counts = [prefix.count(d) for d in DELIMS]
        d = DELIMS[counts.index(max(counts))]
        head = [(nos[i], _split(text[i], d)) for i in range(min(10, len(text)))]
        pick = None
        for n, cells in head:
            if any(c.strip() in markers for c in cells):
                pick = (n, cells, True)
                break
        if pick is None:
            best = max(head, key=lambda h: (sum(1 for c in h[1] if c.strip() != ""), -h[0]))
            pick = (best[0], best[1], False)
        res[f] = (d, pick[0], pick[2], pick[1])
    return res


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_header_detection(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    files = _files(spark, d)
    want = _expected_headers(files)
    got = {r.source_file: r for r in ingest.header_detection_table(spark, d).collect()}
    assert set(got) == set(want)
    for f, (delim, line_no, marked, cells) in want.items():
        g = got[f]
        assert (g.delimiter, g.header_line_no, g.has_marker, g.n_cells) == (delim, line_no, marked, len(cells)), f


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_line_by_line_reading(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    files = _files(spark, d)
    heads = _expected_headers(files)
    aliases = {r.alias: r.header for r in read_table(spark, d, "questionnaire").collect() if r.alias}
    want = set()
    for f, (nos, text) in files.items():
        if not f.lower().endswith(".csv"):
            continue
        delim, hline, _, cells = heads[f]
        names, seen = [], {}
        for c in cells:
            n = c.strip()
            n = aliases.get(n, n)
            n = "Unnamed" if n == "" else n
            k = seen.get(n, 0)
            seen[n] = k + 1
            names.append(n if k == 0 else f"{n}.{k}")
        for no, line in zip(nos, text):
            if no <= hline:
                continue
            for i, v in enumerate(_split(line, delim)[: len(names)]):
                if v.strip():
                    want.add((f, no, names[i], v.strip()))
    got = {(r.source_file, r.line_no, r.column_name, r.value) for r in ingest.survey_file_ingest_table(spark, d).collect()}
    assert got == want


def test_fingerprints(spark, small_dir):
    files = _files(spark, small_dir)
    heads = _expected_headers({f: v for f, v in files.items() if f.lower().endswith(".csv")}, markers=("CHAVE",))
    got = {r.source_file: r for r in ingest.schema_fingerprint_table(spark, small_dir).collect()}
    for f, (_, _, _, cells) in heads.items():
        cols = [c.strip() for c in cells if c.strip()]
        key = hashlib.sha256(json.dumps(cols, ensure_ascii=False, separators=(",", ":")).encode()).hexdigest()[:12]
        assert got[f].columns == cols and got[f].schema_key == key and got[f].n_columns == len(cols)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resource_filter_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(ingest.resource_filter_table(spark, d), ingest.RESOURCE_FILTER_SQL, d)


def test_layout_groups(spark, small_dir):
    groups = ingest.layout_grouping_table(spark, small_dir).collect()
    assert groups
    for g in groups:
        assert g.group_name.endswith(g.schema_key) and g.files == sorted(g.files) and len(g.files) == g.n_files


def test_column_rename_flags(spark):
    names = spark.createDataFrame([("SANITÁRIOS",), ("SANITÁRIOS is applicable",), ("X is applicable",), ("Unnamed.1",)], "column_name string")
    q = spark.createDataFrame([("SANITÁRIOS", "restrooms")], "header string, name string")
    got = {r.column_name: (r.output_name, r.is_mapped) for r in ingest.rename_columns(names, q).collect()}
    assert got == {
        "SANITÁRIOS": ("restrooms", True),
        "SANITÁRIOS is applicable": ("restrooms_is_applicable", True),
        "X is applicable": ("X_is_applicable", False),
        "Unnamed.1": ("Unnamed.1", False),
    }


def test_workbook_scan(spark, small_dir):
    df = ingest.workbook_scan_table(spark, small_dir)
    assert df.filter("upper(sheet) = 'LEGENDA'").count() == 0
    assert df.count() > 0


def test_rejected_files_reasons(spark):
    # Made-up raw files: one good, one not CSV, one blank, one header-only, one with only empty lines below the header.
    files = {
        "good.csv": ["CHAVE;PROCESSO;IDADE", "1;Embarque;30"],
        "notes.txt": ["CHAVE;PROCESSO", "1;Embarque"],
        "blank.csv": ["", "   "],
        "header_only.csv": ["CHAVE;PROCESSO;IDADE"],
        "empty_rows.CSV": ["CHAVE;PROCESSO;IDADE", ";;", "", " ; ; "],
    }
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    answers, rejected = ingest.ingest_survey_files(lines, None)
    got = {r.source_file: r.reason for r in rejected.collect()}
    assert got == {
        "notes.txt": "not a .csv file",
        "blank.csv": "no header line",
        "header_only.csv": "no data lines",
        "empty_rows.CSV": "no answers",
    }
    assert {r.source_file for r in answers.select("source_file").distinct().collect()} == {"good.csv"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_files_all_give_answers(spark, data_root, folder):
    assert ingest.rejected_survey_files_table(spark, f"{data_root}/{folder}").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_layout_resource_report_matches_groups(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    report = ingest.layout_resource_report_table(spark, d).toPandas()
    fps = {r.source_file: r.schema_key for r in ingest.schema_fingerprint_table(spark, d).collect()}
    res = read_table(spark, d, "resources").toPandas().set_index("resource_id")
    for r in report.itertuples():
        assert res.loc[r.resource_id, "url"].split("?")[0].rsplit("/", 1)[-1] == r.file
        assert fps[r.file] == r.schema_key
    assert report.resource_id.is_unique
    groups = ingest.layout_grouping_table(spark, d).collect()
    assert sum(g.n_files for g in groups) == len(report)
    assert {g.schema_key: g.n_files for g in groups} == report.groupby("schema_key").size().to_dict()


def test_long_quoted_cell_and_late_line_numbers(spark):
    # Made-up file: its lines are numbered from 10,000 and one quoted answer has 100,000 characters.
    answer = "a;" * 50_000
    text = ["CHAVE;PROCESSO;IDADE", f'1;"{answer}";30', "2;Embarque;41"]
    lines = spark.createDataFrame([("late.csv", 10_000 + i, t) for i, t in enumerate(text)], "source_file string, line_no int, line string")
    answers, rejected = ingest.ingest_survey_files(lines, None)
    values = {v for r in answers.collect() for v in r if isinstance(v, str)}
    assert {answer, "30", "Embarque", "41"} <= values
    assert rejected.count() == 0


def test_group_names_keep_all_digits(spark):
    rows = [(i, f"{i}.csv", ["CHAVE", f"Q{i}"], 2, f"{i:012x}") for i in range(120)]
    report = spark.createDataFrame(rows, "resource_id int, file string, columns array<string>, n_columns int, schema_key string")
    names = {r.group_name for r in catalogue.schema_groups(report).collect()}
    assert names == {f"group_{i + 1:02d}_{i:012x}" for i in range(120)}
