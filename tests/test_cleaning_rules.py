"""Cleaning rules on small hand-built rows, including odd ones."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from vitalake.functions.text import canonical_city, digits_only, question_words, ustrip
from vitalake.operators import cleaning, quality


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def python_city(v):
    """The canonical-city rule written directly in Python, as the check."""
    if v is None or v == "":
        return "Desconocido"
    folded = "".join(c for c in unicodedata.normalize("NFKD", v) if not unicodedata.combining(c))
    if not folded:
        return "Desconocido"
    out, prev_letter = [], False
    for ch in folded.strip():
        is_letter = unicodedata.category(ch).startswith("L")
        out.append((ch.lower() if prev_letter else ch.upper()) if is_letter else ch)
        prev_letter = is_letter
    return "".join(out)


def test_digits_only(spark):
    vals = ["12.345-6x", "abc", "007", None, "CC-1٢3", "", "１２"]
    assert one_col(spark, vals, digits_only) == ["123456", "", "007", None, "1٢3", "", "１２"]


def test_status(spark):
    vals = [" activo\t", None, "  ", "Facturada ", "\x1cok\x1f"]
    assert one_col(spark, vals, cleaning.normalize_status) == \
        ["ACTIVO", "DESCONOCIDO", "", "FACTURADA", "OK"]


def test_city(spark):
    vals = [" bogotá d.c. ", "PUERTO-CARREÑO", "  ", "Cali", None, "", "ﬁladelfia", "san josé",
            "Clémentina", "ClarÃ¡", "ÁNGEL   del río", "́"]
    got = one_col(spark, vals, canonical_city)
    assert got[:6] == ["Bogota D.C.", "Puerto-Carreno", "", "Cali", "Desconocido", "Desconocido"]
    assert got == [python_city(v) for v in vals]


def test_strip_matches_python(spark):
    vals = ["\t x \n", " y　", "﻿z", "\x1d a\x1c", "  "]
    assert one_col(spark, vals, ustrip) == [v.strip() for v in vals]


def test_question_words(spark):
    vals = ["¿Qué es un CUPS?", None, "  ", "¡¡a!! bb, (cc).", "éxito éxito"]
    got = one_col(spark, vals, question_words)
    assert got == [["cups", "es", "que", "un"], [], [], ["bb", "cc"], ["exito"]]


JSON_CASES = [
    ('{"diagnostico":"J00","extra":1}', ("J00", None)),
    (None, (None, None)),
    ("  ", (None, None)),
    ("{}", (None, None)),
    ('{"medico":"A","medico":"B"}', (None, "B")),
    ('{"diagnostico":5,"medico":"A"}', ("ERROR_VALIDATION", "ERROR_VALIDATION")),
    ('{"diagnostico":true}', ("ERROR_VALIDATION", "ERROR_VALIDATION")),
    ('{"medico":["x"]}', ("ERROR_VALIDATION", "ERROR_VALIDATION")),
    ('{"medico":{"n":1}}', ("ERROR_VALIDATION", "ERROR_VALIDATION")),
    ('{"medico":"A"', ("ERROR_JSON", "ERROR_JSON")),
    ("{'medico':'A'}", ("ERROR_JSON", "ERROR_JSON")),
    ("[1]", ("ERROR_JSON", "ERROR_JSON")),
    ("{} junk", ("ERROR_JSON", "ERROR_JSON")),
    ('{"a":"b"},"vitalake:end-of-detail"', ("ERROR_JSON", "ERROR_JSON")),
    ("NaN", ("ERROR_JSON", "ERROR_JSON")),
    ("null", ("ERROR_JSON", "ERROR_JSON")),
    ('"texto"', ("ERROR_JSON", "ERROR_JSON")),
    ('{"diagnostico":null,"medico":"\\u00c1na"}', (None, "Ána")),
]


def _visits(spark, rows):
    schema = ("id_atencion bigint, id_cliente bigint, documento_cliente string, "
              "fecha_atencion string, fecha_proceso string, valor_facturado double, estado string, "
              "codigo_cups string, canal_ingreso string, json_detalle string, sede string, "
              "_src_file string, _src_row bigint")
    return spark.createDataFrame(rows, schema)


def test_json_detail(spark):
    rows = [(i, 1, "1", "2025-01-01 10:00:00", None, 1.0, "x", "1", "APP", j, "s", "f", i)
            for i, (j, _) in enumerate(JSON_CASES)]
    got = {r["id_atencion"]: (r["diagnostico"], r["medico"])
           for r in cleaning.clean_visits(_visits(spark, rows)).collect()}
    assert [got[i] for i in range(len(JSON_CASES))] == [e for _, e in JSON_CASES]


def test_dedup_keeps_latest_then_first_in_file(spark):
    rows = [
        (1, 1, "1", "2025-01-01 09:00:00", None, 1.0, "a", "1", "APP", None, "s", "f", 0),
        (1, 1, "1", "2025-01-01 10:00:00", None, 2.0, "a", "1", "APP", None, "s", "f", 1),
        (1, 1, "1", None, None, 3.0, "a", "1", "APP", None, "s", "f", 2),
        (2, 1, "1", "2025-01-01 10:00:00", None, 4.0, "a", "1", "APP", None, "s", "f", 3),
        (2, 1, "1", "2025-01-01 10:00:00", None, 5.0, "a", "1", "APP", None, "s", "f", 4),
        (3, 1, "1", "2025-01-02 10:00:00", None, 6.0, "a", "1", "APP", None, "s", "f", 5),
        (3, 1, "1x", "2025-01-01 10:00:00", None, 7.0, "a", "1", "APP", "{bad", "s", "f", 6),
        (None, 1, "1", "2025-01-01 10:00:00", None, 8.0, "a", "1", "APP", None, "s", "f", 7),
        (None, 1, "1", "2025-01-03 10:00:00", None, float("nan"), "a", "1", "APP", None, "s", "f", 8),
    ]
    raw = _visits(spark, rows)
    ann = cleaning.annotate_visits(raw)
    got = {r["id_atencion"]: r["valor_facturado"] for r in ann.collect()}
    assert got == {1: 2.0, 2: 4.0, 3: 6.0, None: None}
    audit = quality.cleanup_audit(ann, cleaning.annotate_clients(_clients(spark, [])),
                                  cleaning.annotate_events(_events(spark, [])))
    counters = quality.quality_counters(raw, ann, audit).collect()[0]
    assert counters["duplicates_removed"] == 5
    assert counters["critical_errors"] == 0
    assert counters["cleanups_document"] == 0


def _clients(spark, rows):
    return spark.createDataFrame(rows, "id_cliente bigint, documento string, segmento string, "
                                       "ciudad string, fecha_registro string, _src_file string, "
                                       "_src_row bigint")


def _events(spark, rows):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    from vitalake.sources.tables import EVENT_SCHEMA
    schema = StructType(EVENT_SCHEMA.fields + [StructField("_src_file", StringType()),
                                               StructField("_src_row", LongType())])
    return spark.createDataFrame(rows, schema)


def test_city_counter_and_samples(spark):
    rows = [(i, f"{i}", "a", "  " if i % 2 else "Cali", "2020-01-01", "f", i) for i in range(501)]
    rows += [(1000, None, None, None, None, "f", 501), (1001, "9.9", None, "", None, "f", 502)]
    clients = cleaning.annotate_clients(_clients(spark, rows))
    visits = cleaning.annotate_visits(_visits(spark, []))
    events = cleaning.annotate_events(_events(spark, [
        ("ev-1", "C-12", "2025-01-01T10:00:00.250", "LOGIN", None, "f", 0),
        (None, "12.0", None, None, None, "f", 1)]))
    ordered = quality.audit_with_order(visits, clients, events)
    kinds = {}
    for r in quality.cleanup_audit(visits, clients, events).collect():
        kinds[r["kind"]] = kinds.get(r["kind"], 0) + 1
    assert kinds == {"city": 251, "document": 3}
    samples = quality.audit_samples(ordered, cap=100).collect()
    assert sum(1 for r in samples if r["kind"] == "city") == 100
    ev = [r for r in samples if r["entity"] == "eventos"]
    assert [(r["record_id"], r["cleaned"]) for r in ev] == [("ev-1", "12"), ("N/A", "120")]
    cleaned = cleaning.clean_events(_events(spark, [
        ("ev-1", "C-12", "2025-01-01T10:00:00.250", "LOGIN", None, "f", 0)])).collect()[0]
    assert cleaned["timestamp"] == dt.datetime(2025, 1, 1, 10, 0, 0, 250000)
    assert cleaned["fecha_proceso"] == dt.date(2025, 1, 1)


def test_unparseable_time_fails_the_job(spark):
    rows = [(1, 1, "1", "not a time", None, 1.0, "a", "1", "APP", None, "s", "f", 0)]
    with pytest.raises(Exception):
        cleaning.clean_visits(_visits(spark, rows)).collect()


def test_dedup_plan_limits_before_the_shuffle(spark):
    rows = [(1, 1, "1", "2025-01-01 09:00:00", None, 1.0, "a", "1", "APP", None, "s", "f", 0)]
    plan = cleaning.clean_visits(_visits(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
