"""Plans that do a costly step once, whatever is asked of its result."""

from vitalake.operators import analytics, cleaning


def test_a_filter_on_the_detail_does_not_repeat_its_parsing(spark):
    raw = spark.createDataFrame([], "id_atencion bigint, documento_cliente string, fecha_atencion string, estado string, "
                                    "valor_facturado double, json_detalle string, _src_file string, _src_row bigint")
    plan = analytics.doctor_daily_visits(cleaning.clean_visits(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1
