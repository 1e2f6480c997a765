"""Periods of visit versions: equal to plain SQL whatever the order and size of batches."""

import random
from datetime import datetime, timedelta
from itertools import permutations

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tests.conftest import sf_dir
from tests.test_streaming import split_table
from vitalake.functions.worker import versions_in_force
from vitalake.plans import reference_sql as R
from vitalake.streaming.visit_history import DELIVERY, stream_visit_history, visit_history

SF = sf_dir("sf0.01")


def test_history_after_a_stop_with_files_out_of_order(spark, tmp_path):
    want = rows_of_duck(duck(SF), R.VISIT_VERSIONS)
    assert any(r[3] for r in want)
    assert_same(rows_of_spark(stream_visit_history(spark, SF, str(tmp_path / "whole"))), want)
    root, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    split_table(SF, f"{root}/entregas_atencion.parquet", "entregas_atencion", 4, first=2)
    stream_visit_history(spark, root, out, max_files=1)
    split_table(SF, f"{root}/entregas_atencion.parquet", "entregas_atencion", 4, last=2)
    assert_same(rows_of_spark(stream_visit_history(spark, root, out, max_files=1)), want)


def test_versions_in_force_in_any_order_of_arrival():
    deliveries = [("1", 5, ""), ("2", 1, "b"), ("2", 2, "c"), ("3", 3, "c"), ("4", 4, "a"), ("5", 6, "d")]
    for order in permutations(deliveries):
        kept = []
        for delivery in order:
            kept = versions_in_force([*kept, delivery])
        assert kept == [("1", 5, ""), ("2", 2, "c"), ("5", 6, "d")]


def test_history_of_many_deliveries_by_the_rule_for_one_visit(spark):
    # Made-up deliveries with equal times, null times and several received together.
    start, pick = datetime(2025, 1, 1), random.Random(3)
    rows = [(n % 40, n, start + timedelta(hours=pick.randrange(6)), pick.choice([None, *[start + timedelta(days=d) for d in range(4)]]),
             None, 1.0, "OK", "APP") for n in range(400)]
    found = {}
    for r in visit_history(spark.createDataFrame(rows, DELIVERY)).collect():
        found.setdefault(r.id_atencion, []).append((r.vigente_desde, r.id_entrega, r.vigente_hasta))
    for visit in range(40):
        kept = versions_in_force([(r[2], r[1], r[3] or datetime.min) for r in rows if r[0] == visit])
        ends = [v[0] for v in kept[1:]] + [None]
        assert sorted(found[visit]) == [(v[0], v[1], end) for v, end in zip(kept, ends)]
