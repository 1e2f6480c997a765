"""Imports of small exports written by hand for these tests."""

from pyspark.sql import Row

from tests.compare import rows_of_spark
from vitalake.plans import import_jobs
from vitalake.plans.cleaning_jobs import clean_events, clean_visits
from vitalake.sources import markdown

VISITS = ('id_atencion,id_cliente,documento_cliente,fecha_atencion,fecha_proceso,valor_facturado,estado,codigo_cups,canal_ingreso,json_detalle,sede\n'
          '1,7,007,2025-01-02 10:00:00,2025-01-02,1500.5,"  ",000123,APP,"{""medico"": ""Ana, M."",\r\n ""diagnostico"": ""J00""}","Norte\n2"\n'
          '1,7,NA,2025-01-02 10:00:00,,NaN,na,#N/A,"null","","ñandú"\n')


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_csv_cells_and_missing_values(spark, tmp_path, out_dir):
    visits = write(tmp_path / "in" / "visits.csv", VISITS)
    clients = write(tmp_path / "in" / "clients.csv", "id_cliente,documento,segmento,ciudad\n7,007,oro,N/A\n")
    got = import_jobs.import_visits(spark, visits, clients, out_dir).collect()
    detail = '{"medico": "Ana, M.",\r\n "diagnostico": "J00"}'
    assert [tuple(r) for r in got] == [
        (1, 7, "007", "2025-01-02 10:00:00", "2025-01-02", 1500.5, "  ", "000123", "APP", detail, "Norte\n2"),
        (1, 7, None, "2025-01-02 10:00:00", None, None, "na", None, None, None, "ñandú")]
    assert spark.read.parquet(out_dir + "/clientes.parquet").collect() == [
        Row(id_cliente=7, documento="007", segmento="oro", ciudad=None)]
    # Cleaning reads the imported table; of two equal times the first in the export stays.
    cleaned = clean_visits(spark, out_dir, out_dir + "/clean").collect()
    assert [(r.id_atencion, r.medico, r.sede) for r in cleaned] == [(1, "Ana, M.", "Norte\n2")]


def test_json_arrays(spark, tmp_path, out_dir):
    digits = "123456789012345678901234567890"
    write(tmp_path / "in" / "a.json", f'[{{"id_evento":"e1","id_cliente":{digits},"contexto":{{}}}},{{}}]')
    write(tmp_path / "in" / "b.json", '[\n {"id_evento":"e2", "id_cliente":"007",\n  "timestamp":"2025-01-02T03:04:05",'
                                      '"contexto":{"pantalla":" inicio "}}\n]')
    write(tmp_path / "in" / "c.json", "[]")
    got = import_jobs.import_events(spark, str(tmp_path / "in"), out_dir)
    none = (("dispositivo", None), ("pantalla", None), ("version_app", None))
    assert rows_of_spark(got) == [
        ("e1", digits, None, None, none),
        ("e2", "007", "2025-01-02T03:04:05", None, (("dispositivo", None), ("pantalla", " inicio "), ("version_app", None))),
        (None, None, None, None, None)]
    assert clean_events(spark, out_dir, out_dir + "/clean").count() == 3


def test_markdown_folder_below_a_folder_with_a_similar_name(spark, tmp_path):
    folder = tmp_path / "mykb" / "kb"
    for name in ("faq.md", "old/faq.md", "notes.txt"):
        write(folder / name, "# Horario\n")
    files = markdown.read_markdown_folder(spark, str(folder))
    assert sorted(r.ruta for r in files.collect()) == ["faq.md", "notes.txt", "old/faq.md"]
    assert [tuple(r) for r in markdown.scan_markdown(files).collect()] == [("faq.md", "# Horario\n")]


def test_numbers_are_read_without_going_back_to_the_file(spark, tmp_path, monkeypatch):
    setting = "spark.sql.json.enableExactStringParsing"
    before, during, store = spark.conf.get(setting), [], import_jobs._store

    def noted(export, path):
        during.append(spark.conf.get(setting))
        return store(export, path)

    monkeypatch.setattr(import_jobs, "_store", noted)
    (tmp_path / "a.json").write_text('[{"id_cliente": 123456789012345678901234567890}]')  # an id made up for the test
    got = import_jobs.import_events(spark, str(tmp_path / "a.json"), str(tmp_path / "out"))
    assert [r.id_cliente for r in got.collect()] == ["123456789012345678901234567890"]
    assert during == ["false"] and spark.conf.get(setting) == before
