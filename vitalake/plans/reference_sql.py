"""Reference SQL (DuckDB dialect) stating what the reporting jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names (atenciones, clientes, eventos_app, kpi_diario).  The
tests run them in DuckDB and compare with the Spark jobs.  Cleaning is
restated in plain SQL: digit keeping, Unicode white-space stripping, the
JSON detail rules (last repeated key wins, NaN rejected) and deduplication
by latest visit time with file order breaking ties.
"""

from __future__ import annotations

# White space as Python's str.strip() sees it, spelled out for RE2.
WS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def _money(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(38,6))) AS DOUBLE)"


CLEAN_VISITS_CTES = f"""
raw_v AS (
  SELECT *, row_number() OVER () AS src_row FROM atenciones
),
parsed_v AS (
  SELECT * REPLACE (try_cast(fecha_atencion AS TIMESTAMP) AS fecha_atencion) FROM raw_v
),
survivors AS (
  SELECT * FROM parsed_v
  QUALIFY row_number() OVER (PARTITION BY id_atencion
                             ORDER BY fecha_atencion DESC NULLS LAST, src_row) = 1
),
json_shape AS (
  SELECT src_row, json_detalle,
    CASE
      WHEN json_detalle IS NULL OR {_strip('json_detalle')} = '' THEN 'empty'
      WHEN NOT json_valid(json_detalle) THEN 'ERROR_JSON'
      WHEN regexp_matches(json_detalle, '(^|[\\[:,]){WS}*-?(NaN|Infinity){WS}*([\\],}}]|$)')
        THEN 'ERROR_JSON'
      WHEN json_type(json_detalle) <> 'OBJECT' THEN 'ERROR_JSON'
      ELSE 'object'
    END AS shape
  FROM survivors
),
objects AS (
  SELECT src_row, json_detalle FROM json_shape WHERE shape = 'object'
),
detail_kv AS (
  SELECT o.src_row, e.key, arg_max(e.type, e.id) AS t, arg_max(e.value, e.id) AS val
  FROM objects o, json_each(o.json_detalle) e
  WHERE e.key IN ('diagnostico', 'medico')
  GROUP BY o.src_row, e.key
),
bad_fields AS (
  SELECT DISTINCT src_row FROM detail_kv WHERE t NOT IN ('VARCHAR', 'NULL')
),
detail_status AS (
  SELECT j.src_row,
    CASE WHEN j.shape <> 'object' THEN j.shape
         WHEN b.src_row IS NOT NULL THEN 'ERROR_VALIDATION' ELSE 'ok' END AS st
  FROM json_shape j LEFT JOIN bad_fields b USING (src_row)
),
visits_annotated AS (
  SELECT s.id_atencion, s.id_cliente,
    regexp_replace(s.documento_cliente, '\\P{{Nd}}', '', 'g') AS documento_cliente,
    s.fecha_atencion, s.fecha_proceso,
    CASE WHEN isnan(s.valor_facturado) THEN NULL ELSE s.valor_facturado END AS valor_facturado,
    coalesce({_strip('upper(s.estado)')}, 'DESCONOCIDO') AS estado,
    s.codigo_cups, s.canal_ingreso, s.sede,
    CASE WHEN st.st = 'ok' THEN CASE WHEN d.t = 'VARCHAR' THEN json_extract_string(d.val, '$') END
         WHEN st.st IN ('ERROR_JSON', 'ERROR_VALIDATION') THEN st.st END AS diagnostico,
    CASE WHEN st.st = 'ok' THEN CASE WHEN m.t = 'VARCHAR' THEN json_extract_string(m.val, '$') END
         WHEN st.st IN ('ERROR_JSON', 'ERROR_VALIDATION') THEN st.st END AS medico,
    s.documento_cliente AS documento_raw, s.json_detalle AS json_raw, s.src_row
  FROM survivors s
  JOIN detail_status st USING (src_row)
  LEFT JOIN detail_kv d ON d.src_row = s.src_row AND d.key = 'diagnostico'
  LEFT JOIN detail_kv m ON m.src_row = s.src_row AND m.key = 'medico'
),
clean_visits AS (
  SELECT id_atencion, id_cliente, documento_cliente, fecha_atencion, fecha_proceso,
         valor_facturado, estado, codigo_cups, canal_ingreso, sede, diagnostico, medico
  FROM visits_annotated
),
staging AS (
  SELECT id_atencion, id_cliente, documento_cliente, fecha_atencion,
    coalesce(try_cast(fecha_proceso AS DATE), CAST(fecha_atencion AS DATE)) AS fecha_proceso,
    valor_facturado, estado, codigo_cups, canal_ingreso, diagnostico, medico
  FROM clean_visits
),
fact AS (
  SELECT *, TIMESTAMP '2025-05-01 00:00:00' AS etled_at FROM staging
)"""

CLEAN_EVENTS_CTES = """
clean_events AS (
  SELECT id_evento, regexp_replace(id_cliente, '\\P{Nd}', '', 'g') AS id_cliente,
    CAST("timestamp" AS TIMESTAMP) AS "timestamp", tipo_evento, contexto,
    CAST(CAST("timestamp" AS TIMESTAMP) AS DATE) AS fecha_proceso,
    id_cliente AS id_cliente_raw
  FROM eventos_app
)"""

CLEAN_CLIENT_DOCS_CTES = """
client_docs AS (
  SELECT id_cliente, regexp_replace(documento, '\\P{Nd}', '', 'g') AS documento FROM clientes
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


V = _with(CLEAN_VISITS_CTES)
VE = _with(CLEAN_VISITS_CTES, CLEAN_EVENTS_CTES)
E = _with(CLEAN_EVENTS_CTES)

CLEANED_VISITS = V + "\nSELECT * FROM clean_visits"

CLEANED_EVENTS = E + """
SELECT id_evento, id_cliente, "timestamp", tipo_evento, contexto, fecha_proceso FROM clean_events"""

REJECTED_DETAILS = V + """
SELECT id_atencion, diagnostico AS reason, json_raw AS json_detalle FROM visits_annotated
WHERE diagnostico IN ('ERROR_JSON', 'ERROR_VALIDATION')"""

REPEATED_VISIT_IDS = """
SELECT id_atencion, count(*) AS conteo FROM atenciones GROUP BY id_atencion HAVING count(*) > 1"""

DETAIL_ERROR_RATE = V + """
SELECT count(*) AS total,
  count(*) FILTER (WHERE diagnostico IN ('ERROR_JSON', 'ERROR_VALIDATION')
                   OR id_atencion IS NULL OR id_cliente IS NULL OR fecha_atencion IS NULL
                   OR valor_facturado IS NULL) AS bad,
  CASE WHEN count(*) > 0 THEN
    CAST(count(*) FILTER (WHERE diagnostico IN ('ERROR_JSON', 'ERROR_VALIDATION')
                   OR id_atencion IS NULL OR id_cliente IS NULL OR fecha_atencion IS NULL
                   OR valor_facturado IS NULL) AS DOUBLE) / count(*) END AS rate
FROM clean_visits"""

STAGING_ROWS = V + "\nSELECT * FROM staging"

FACT_ROWS = V + "\nSELECT * FROM fact"

DAY_TOTAL_2025_02_14 = V + f"""
SELECT fecha_proceso AS fecha, {_money('valor_facturado')} AS total_facturado
FROM fact WHERE fecha_proceso = DATE '2025-02-14' GROUP BY fecha_proceso"""

KPIS_AFTER_UPSERT_2025_02_14 = V + f""",
src AS (
  SELECT fecha_proceso AS fecha, {_money('valor_facturado')} AS total_facturado
  FROM fact WHERE fecha_proceso = DATE '2025-02-14' GROUP BY fecha_proceso
)
SELECT fecha, total_facturado FROM kpi_diario WHERE fecha NOT IN (SELECT fecha FROM src)
UNION ALL SELECT fecha, total_facturado FROM src"""

KPIS_AFTER_BACKFILL = V + f""",
src AS (
  SELECT fecha_proceso AS fecha, {_money('valor_facturado')} AS total_facturado
  FROM fact WHERE fecha_proceso BETWEEN DATE '2024-11-01' AND DATE '2025-05-30'
  GROUP BY fecha_proceso
)
SELECT fecha, total_facturado FROM kpi_diario WHERE fecha NOT IN (SELECT fecha FROM src)
UNION ALL SELECT fecha, total_facturado FROM src"""

KPI_DRIFT = V + f""",
rec AS (
  SELECT fecha_proceso AS fecha, {_money('valor_facturado')} AS recalculado
  FROM fact WHERE fecha_proceso IS NOT NULL GROUP BY fecha_proceso
)
SELECT coalesce(k.fecha, r.fecha) AS fecha, k.total_facturado AS almacenado, r.recalculado
FROM kpi_diario k FULL OUTER JOIN rec r ON k.fecha = r.fecha
WHERE k.fecha IS NULL OR r.fecha IS NULL
   OR (k.total_facturado IS NULL) <> (r.recalculado IS NULL)
   OR abs(k.total_facturado - r.recalculado) > 0.005"""

MERGED_VISITS_CUT_2025_03_01 = _with(
    CLEAN_VISITS_CTES.replace("FROM atenciones", "FROM atenciones WHERE fecha_proceso < '2025-03-01'"),
) + """,
target AS (SELECT *, 0 AS side FROM clean_visits)
SELECT * EXCLUDE (side) FROM (
  SELECT * FROM target
  UNION ALL
  SELECT *, 1 AS side FROM batch_visits
)
QUALIFY row_number() OVER (PARTITION BY id_atencion
                           ORDER BY fecha_atencion DESC NULLS LAST, side) = 1"""


def _batch_visits() -> str:
    body = CLEAN_VISITS_CTES.replace(
        "FROM atenciones",
        "FROM atenciones WHERE fecha_proceso IS NULL OR fecha_proceso >= '2025-03-01'")
    names = ["raw_v", "parsed_v", "survivors", "json_shape", "objects", "detail_kv",
             "bad_fields", "detail_status", "visits_annotated", "clean_visits", "staging", "fact"]
    for n in names:
        body = body.replace(f"{n} AS (", f"b_{n} AS (")
    import re
    for n in names:
        body = re.sub(rf"(FROM|JOIN|,) {n}\b", rf"\1 b_{n}", body)
    return body + ",\nbatch_visits AS (SELECT * FROM b_clean_visits)"


MERGED_VISITS_CUT_2025_03_01 = MERGED_VISITS_CUT_2025_03_01.replace(
    ",\ntarget AS", "," + _batch_visits() + ",\ntarget AS", 1)

VISITS_WITHOUT_CLIENT = V + """
SELECT v.id_atencion, v.id_cliente FROM clean_visits v
WHERE v.id_cliente IS NULL OR NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id_cliente = v.id_cliente)"""

VISIT_STATUS_CHECK = V + """
SELECT id_atencion, estado, valor_facturado,
  coalesce(estado IN ('ATENDIDA', 'FACTURADA') AND valor_facturado IS NOT NULL
           AND valor_facturado > 0, false) AS validada
FROM clean_visits"""

DOCUMENT_MISMATCH = _with(CLEAN_VISITS_CTES, CLEAN_CLIENT_DOCS_CTES) + """,
reg AS (
  SELECT id_cliente, list_sort(list(DISTINCT documento)) AS documentos_registro
  FROM client_docs WHERE documento IS NOT NULL AND documento <> '' GROUP BY id_cliente
)
SELECT v.id_atencion, v.id_cliente, v.documento_cliente, r.documentos_registro
FROM clean_visits v JOIN reg r ON v.id_cliente = r.id_cliente
WHERE v.documento_cliente IS NOT NULL AND v.documento_cliente <> ''
  AND NOT list_contains(r.documentos_registro, v.documento_cliente)"""

EVENTS_WITHOUT_CLIENT = E + """
SELECT e.id_evento, e.id_cliente_raw, e.id_cliente FROM clean_events e
WHERE try_cast(e.id_cliente AS BIGINT) IS NULL
   OR NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id_cliente = try_cast(e.id_cliente AS BIGINT))"""

CLIENTS_PROPOSED_BY_DOCUMENT = _with(CLEAN_VISITS_CTES, CLEAN_CLIENT_DOCS_CTES) + """
SELECT v.id_atencion, v.id_cliente, count(DISTINCT c.id_cliente) AS candidatos,
  CASE WHEN count(DISTINCT c.id_cliente) = 1 THEN min(c.id_cliente) END AS id_cliente_propuesto
FROM clean_visits v LEFT JOIN client_docs c ON c.documento = v.documento_cliente AND c.documento <> ''
WHERE NOT EXISTS (SELECT 1 FROM clientes r WHERE r.id_cliente = v.id_cliente)
GROUP BY v.id_atencion, v.id_cliente"""

VISITS_BILLED_TENFOLD = V + """,
billed AS (
  SELECT id_atencion, codigo_cups, valor_facturado FROM clean_visits
  WHERE codigo_cups IS NOT NULL AND valor_facturado > 0
),
usual AS (SELECT codigo_cups, median(valor_facturado) AS mediana FROM billed GROUP BY codigo_cups)
SELECT id_atencion, codigo_cups, valor_facturado, mediana FROM billed JOIN usual USING (codigo_cups)
WHERE valor_facturado > 10 * mediana"""

CLIENT_RETURN_COHORTS = V + """,
months AS (
  SELECT DISTINCT id_cliente, date_trunc('month', fecha_atencion) AS mes FROM clean_visits
  WHERE id_cliente IS NOT NULL AND fecha_atencion IS NOT NULL
),
firsts AS (SELECT id_cliente, min(mes) AS cohorte FROM months GROUP BY id_cliente),
sizes AS (SELECT cohorte, count(*) AS n FROM firsts GROUP BY cohorte)
SELECT CAST(cohorte AS DATE) AS cohorte, CAST(date_diff('month', cohorte, mes) AS INTEGER) AS meses,
  count(*) AS clientes, count(*) / CAST(any_value(n) AS DOUBLE) AS tasa
FROM months JOIN firsts USING (id_cliente) JOIN sizes USING (cohorte) GROUP BY 1, 2"""

CHANNEL_AFTER_ERROR_7D = VE + """,
failures AS (
  SELECT row_number() OVER () AS k, try_cast(id_cliente AS BIGINT) AS cliente, "timestamp" AS t
  FROM (SELECT DISTINCT id_evento, id_cliente, "timestamp", tipo_evento, contexto FROM clean_events)
  WHERE tipo_evento = 'ERROR' AND "timestamp" IS NOT NULL AND try_cast(id_cliente AS BIGINT) IS NOT NULL
),
following AS (
  SELECT f.k, f.t, v.id_atencion, v.canal_ingreso, v.fecha_atencion
  FROM failures f LEFT JOIN clean_visits v ON v.id_cliente = f.cliente
    AND v.fecha_atencion >= f.t AND v.fecha_atencion <= f.t + INTERVAL 168 HOUR
  QUALIFY row_number() OVER (PARTITION BY f.k ORDER BY v.fecha_atencion, v.id_atencion NULLS LAST) = 1
)
SELECT fecha_atencion IS NOT NULL AS con_visita, canal_ingreso, count(*) AS errores,
  avg(epoch_us(fecha_atencion) - epoch_us(t)) / 3600e6 AS horas_media
FROM following GROUP BY 1, 2"""

VISIT_KPI_SUMMARY = V + f""",
per AS (
  SELECT canal_ingreso, count(*) AS n, sum(CAST(valor_facturado AS DECIMAL(38,6))) AS s,
         count(valor_facturado) AS nv
  FROM clean_visits GROUP BY canal_ingreso
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_atenciones,
  coalesce(CAST(sum(s) AS DOUBLE), 0.0) AS total_facturado,
  CAST(sum(s) / sum(nv) AS DOUBLE) AS promedio_facturado,
  map_from_entries(list(struct_pack(k := canal_ingreso, v := n)) FILTER (WHERE canal_ingreso IS NOT NULL))
    AS top_canales
FROM per"""

CHANNEL_COUNTS = V + """
SELECT canal_ingreso, count(*) AS total FROM clean_visits WHERE canal_ingreso IS NOT NULL
GROUP BY canal_ingreso ORDER BY total DESC, canal_ingreso"""

TRAILING_WEEK_KPIS = V + f"""
SELECT fecha_proceso, canal_ingreso, estado, count(id_atencion) AS total_atenciones,
  {_money('valor_facturado')} AS total_facturado
FROM fact WHERE fecha_proceso >= DATE '2025-04-30' - INTERVAL 7 DAY
GROUP BY ALL"""

RECURRING_CLIENTS_30D = V + """
SELECT id_cliente, count(id_atencion) AS conteo FROM fact
WHERE fecha_atencion >= TIMESTAMP '2025-04-30 00:00:00' - INTERVAL 30 DAY
GROUP BY id_cliente HAVING count(id_atencion) > 1"""

SAME_DAY_PAIRS = VE + """
SELECT f.id_atencion, f.id_cliente, f.fecha_atencion, e.tipo_evento, e."timestamp" AS fecha_evento
FROM fact f JOIN clean_events e
  ON f.id_cliente = try_cast(e.id_cliente AS BIGINT)
 AND CAST(f.fecha_atencion AS DATE) = CAST(e."timestamp" AS DATE)
WHERE f.fecha_proceso >= DATE '2025-01-01'"""

SAME_DAY_PAIR_COUNTS = VE + """
SELECT f.id_atencion, e.tipo_evento, count(*) AS eventos
FROM fact f JOIN clean_events e
  ON f.id_cliente = try_cast(e.id_cliente AS BIGINT)
 AND CAST(f.fecha_atencion AS DATE) = CAST(e."timestamp" AS DATE)
WHERE f.fecha_proceso >= DATE '2025-01-01'
GROUP BY f.id_atencion, e.tipo_evento"""

EVENT_TYPE_DAILY = E + """
SELECT fecha_proceso, tipo_evento, count(*) AS eventos,
  count(DISTINCT CASE WHEN id_cliente <> '' THEN id_cliente END) AS clientes
FROM clean_events GROUP BY fecha_proceso, tipo_evento"""

PROCEDURE_BILLING = V + f"""
SELECT codigo_cups, count(*) AS atenciones, {_money('valor_facturado')} AS total_facturado,
  count(DISTINCT id_cliente) AS clientes
FROM fact GROUP BY codigo_cups"""

DIAGNOSIS_COUNTS = V + """
SELECT diagnostico, count(*) AS atenciones, count(DISTINCT medico) AS medicos
FROM clean_visits WHERE diagnostico IS NOT NULL AND diagnostico NOT IN ('ERROR_JSON', 'ERROR_VALIDATION')
GROUP BY diagnostico"""

CLIENT_VISIT_PROFILE = V + f"""
SELECT id_cliente, count(*) AS atenciones, {_money('valor_facturado')} AS total_facturado,
  min(fecha_atencion) AS primera, max(fecha_atencion) AS ultima,
  count(DISTINCT canal_ingreso) AS canales
FROM clean_visits WHERE id_cliente IS NOT NULL GROUP BY id_cliente"""

SITE_KPIS = V + f"""
SELECT sede, count(*) AS atenciones, coalesce({_money('valor_facturado')}, 0.0) AS total_facturado,
  CAST(sum(CAST(valor_facturado AS DECIMAL(38,6))) / count(valor_facturado) AS DOUBLE)
    AS promedio_facturado
FROM clean_visits GROUP BY sede"""

MONTHLY_CHANNEL_KPIS = V + f"""
SELECT CAST(date_trunc('month', fecha_proceso) AS DATE) AS mes, canal_ingreso,
  count(*) AS atenciones, {_money('valor_facturado')} AS total_facturado
FROM staging GROUP BY ALL"""

LATE_ARRIVALS = V + """
SELECT fecha_proceso, CAST(fecha_atencion AS DATE) AS fecha_visita,
  CAST(fecha_proceso - CAST(fecha_atencion AS DATE) AS INTEGER) AS dias_retraso,
  count(*) AS atenciones
FROM staging
WHERE fecha_atencion IS NOT NULL AND fecha_proceso > CAST(fecha_atencion AS DATE)
GROUP BY ALL"""

SLIDING_RECURRENCE_30D = V + """,
vd AS (
  SELECT id_cliente, CAST(fecha_atencion AS DATE) AS dia FROM clean_visits
  WHERE id_cliente IS NOT NULL AND fecha_atencion IS NOT NULL
),
days AS (SELECT DISTINCT dia FROM vd),
win AS (
  SELECT d.dia, v.id_cliente, count(*) AS n
  FROM days d JOIN vd v ON v.dia BETWEEN d.dia - INTERVAL 29 DAY AND d.dia
  GROUP BY d.dia, v.id_cliente
)
SELECT d.dia, count(w.id_cliente) AS clientes_recurrentes
FROM days d LEFT JOIN win w ON w.dia = d.dia AND w.n >= 2
GROUP BY d.dia"""

DOCTOR_DAILY_VISITS = V + """
SELECT CAST(fecha_atencion AS DATE) AS dia, medico, count(*) AS atenciones
FROM clean_visits
WHERE medico IS NOT NULL AND medico NOT IN ('ERROR_JSON', 'ERROR_VALIDATION')
  AND fecha_atencion IS NOT NULL
GROUP BY ALL"""

CLIENT_EVENT_ACTIVITY = VE + """,
ev AS (
  SELECT try_cast(id_cliente AS BIGINT) AS id_cliente,
    count(*) FILTER (WHERE tipo_evento = 'LOGIN') AS login,
    count(*) FILTER (WHERE tipo_evento = 'CLICK') AS click,
    count(*) FILTER (WHERE tipo_evento = 'ERROR') AS error,
    count(*) FILTER (WHERE tipo_evento = 'COMPRA') AS compra
  FROM clean_events WHERE try_cast(id_cliente AS BIGINT) IS NOT NULL GROUP BY 1
),
vis AS (
  SELECT id_cliente, count(*) AS visitas FROM clean_visits WHERE id_cliente IS NOT NULL GROUP BY 1
)
SELECT coalesce(ev.id_cliente, vis.id_cliente) AS id_cliente,
  coalesce(login, 0) AS login, coalesce(click, 0) AS click, coalesce(error, 0) AS error,
  coalesce(compra, 0) AS compra, coalesce(visitas, 0) AS visitas
FROM ev FULL OUTER JOIN vis ON ev.id_cliente = vis.id_cliente"""

STATUS_DAILY_MIX = V + """,
per AS (
  SELECT CAST(fecha_atencion AS DATE) AS dia, estado, count(*) AS atenciones
  FROM clean_visits WHERE fecha_atencion IS NOT NULL GROUP BY ALL
)
SELECT dia, estado, atenciones,
  CAST(atenciones AS DOUBLE) / sum(atenciones) OVER (PARTITION BY dia) AS participacion
FROM per"""

# Final results of the streaming jobs, once the whole input has arrived.

STREAMED_DAILY_KPIS = V + f"""
SELECT fecha_proceso, canal_ingreso, estado, count(id_atencion) AS total_atenciones,
  {_money('valor_facturado')} AS total_facturado
FROM staging GROUP BY ALL"""

HOURLY_EVENT_WINDOWS = E + """
SELECT date_trunc('hour', "timestamp") AS inicio, tipo_evento, count(*) AS eventos
FROM clean_events WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

STREAM_QUALITY_COUNTERS = V + """
SELECT (SELECT count(*) FROM atenciones) - (SELECT count(*) FROM clean_visits) AS duplicados,
  (SELECT count(*) FROM clean_visits WHERE diagnostico IN ('ERROR_JSON', 'ERROR_VALIDATION'))
    AS criticos,
  (SELECT count(*) FROM visits_annotated
   WHERE documento_raw IS NOT NULL AND documento_raw <> documento_cliente) AS documentos"""

KPI_DAYS_CHANGED_AFTER_CLOSE = f"""
WITH deliveries AS (
  SELECT id_atencion, id_entrega, recibido, CAST(fecha_atencion AS TIMESTAMP) AS visited,
    coalesce(try_cast(fecha_proceso AS DATE), CAST(CAST(fecha_atencion AS TIMESTAMP) AS DATE)) AS dia,
    canal_ingreso AS canal, coalesce({_strip('upper(estado)')}, 'DESCONOCIDO') AS estado,
    CASE WHEN NOT isnan(valor_facturado) THEN valor_facturado END AS valor
  FROM entregas_atencion
),
days AS (SELECT DISTINCT dia AS closed FROM deliveries WHERE dia IS NOT NULL),
at_close AS (
  SELECT * FROM days JOIN deliveries ON recibido < closed + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY closed, id_atencion ORDER BY visited DESC NULLS LAST, recibido, id_entrega) = 1
),
at_end AS (
  SELECT * FROM deliveries
  QUALIFY row_number() OVER (PARTITION BY id_atencion ORDER BY visited DESC NULLS LAST, recibido, id_entrega) = 1
),
then_rows AS (SELECT dia, canal, estado, count(*) AS n, sum(valor) AS s FROM at_close WHERE dia = closed GROUP BY ALL),
now_rows AS (SELECT dia, canal, estado, count(*) AS n, sum(valor) AS s FROM at_end WHERE dia IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.dia, b.dia) AS dia, a.n AS n1, b.n AS n2, a.s AS s1, b.s AS s2
  FROM then_rows a FULL JOIN now_rows b
    ON a.dia = b.dia AND a.estado = b.estado AND coalesce(a.canal, '-') = coalesce(b.canal, '-')
)
SELECT dia AS fecha_proceso,
  count(*) FILTER (WHERE n1 IS DISTINCT FROM n2 OR (s1 IS NULL) <> (s2 IS NULL) OR abs(s1 - s2) > 0.005) AS grupos,
  CAST(coalesce(sum(n1), 0) AS BIGINT) AS atenciones_cierre, CAST(coalesce(sum(n2), 0) AS BIGINT) AS atenciones_final,
  sum(s1) AS facturado_cierre, sum(s2) AS facturado_final
FROM pairs GROUP BY dia HAVING grupos > 0"""

VISIT_VERSIONS = f"""
WITH deliveries AS (
  SELECT *, CAST(fecha_atencion AS TIMESTAMP) AS visited FROM entregas_atencion
),
best_of_moment AS (
  SELECT * FROM deliveries
  QUALIFY row_number() OVER (PARTITION BY id_atencion, recibido ORDER BY visited DESC NULLS LAST, id_entrega) = 1
),
in_force AS (
  SELECT * FROM best_of_moment
  WINDOW received AS (PARTITION BY id_atencion ORDER BY recibido),
    earlier AS (PARTITION BY id_atencion ORDER BY recibido ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  QUALIFY row_number() OVER received = 1 OR visited > coalesce(max(visited) OVER earlier, '-infinity')
)
SELECT id_atencion, id_entrega, recibido AS vigente_desde,
  lead(recibido) OVER (PARTITION BY id_atencion ORDER BY recibido) AS vigente_hasta, visited AS fecha_atencion,
  coalesce(try_cast(fecha_proceso AS DATE), CAST(visited AS DATE)) AS fecha_proceso,
  CASE WHEN NOT isnan(valor_facturado) THEN valor_facturado END AS valor_facturado,
  coalesce({_strip('upper(estado)')}, 'DESCONOCIDO') AS estado, canal_ingreso
FROM in_force"""

APP_SESSIONS_30MIN = E + """,
moments AS (
  SELECT DISTINCT * REPLACE (try_cast(id_cliente AS BIGINT) AS id_cliente) FROM clean_events
  WHERE timestamp IS NOT NULL AND try_cast(id_cliente AS BIGINT) IS NOT NULL
),
starts AS (
  SELECT *, coalesce(timestamp > lag(timestamp) OVER w + INTERVAL 30 MINUTE, true) AS opens
  FROM moments WINDOW w AS (PARTITION BY id_cliente ORDER BY timestamp)
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY id_cliente ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS n FROM starts
)
SELECT id_cliente, min(timestamp) AS inicio, max(timestamp) AS fin, count(*) AS eventos,
  count(*) FILTER (WHERE tipo_evento = 'ERROR') AS errores, count(*) FILTER (WHERE tipo_evento = 'COMPRA') AS compras,
  coalesce(max(timestamp) FILTER (WHERE tipo_evento = 'ERROR')
    > coalesce(max(timestamp) FILTER (WHERE tipo_evento = 'COMPRA'), '-infinity'), false) AS interrumpida
FROM numbered GROUP BY id_cliente, n"""
