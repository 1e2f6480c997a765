"""Reporting queries over cleaned visits, staging, fact rows and app events.

Aggregations rely on Spark's partial (map-side) aggregation, so a key that
holds a large share of the rows, such as the walk-in client, never reaches a
single task as raw rows.  Joins between large sides pre-aggregate first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.cleaning import is_rejected, zone_free
from vitalake.operators.money import MONEY_DECIMAL, money_mean, money_sum

EVENT_TYPES = ("LOGIN", "CLICK", "ERROR", "COMPRA")


# --- summaries over cleaned visits -------------------------------------------------------

def kpi_summary(clean: DataFrame) -> DataFrame:
    """One row: visit count, billed total (0 if none), billed mean, visits per channel.

    Aggregated per channel first, then folded into one row, so the map is
    built from at most one row per channel.
    """
    per_channel = clean.groupBy("canal_ingreso").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("valor_facturado").cast(MONEY_DECIMAL)).alias("s"),
        F.count("valor_facturado").alias("nv"),
    )
    entry = F.when(F.col("canal_ingreso").isNotNull(), F.struct("canal_ingreso", "n"))
    return per_channel.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_atenciones"),
        F.coalesce(F.sum("s").cast("double"), F.lit(0.0)).alias("total_facturado"),
        (F.sum("s") / F.sum("nv")).cast("double").alias("promedio_facturado"),
        F.map_from_entries(F.collect_list(entry)).alias("top_canales"),
    )


def channel_counts(clean: DataFrame) -> DataFrame:
    """Visits per non-null channel as written, most frequent first."""
    return (clean.where(F.col("canal_ingreso").isNotNull())
            .groupBy("canal_ingreso").agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.desc("total"), F.asc("canal_ingreso")))


def diagnosis_counts(clean: DataFrame) -> DataFrame:
    """Visits and distinct doctors per valid diagnosis code."""
    return (clean.where(F.col("diagnostico").isNotNull() & ~is_rejected(F.col("diagnostico")))
            .groupBy("diagnostico")
            .agg(F.count(F.lit(1)).alias("atenciones"),
                 F.count_distinct("medico").alias("medicos")))


def doctor_daily_visits(clean: DataFrame) -> DataFrame:
    """Visits per doctor per visit day."""
    return (clean.where(F.col("medico").isNotNull() & ~is_rejected(F.col("medico"))
                        & F.col("fecha_atencion").isNotNull())
            .groupBy(F.to_date("fecha_atencion").alias("dia"), "medico")
            .agg(F.count(F.lit(1)).alias("atenciones")))


def client_visit_profile(clean: DataFrame) -> DataFrame:
    """Per client: visit count, billed total, first and last visit, channels used."""
    return (clean.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente")
            .agg(F.count(F.lit(1)).alias("atenciones"),
                 money_sum(F.col("valor_facturado")).alias("total_facturado"),
                 F.min("fecha_atencion").alias("primera"),
                 F.max("fecha_atencion").alias("ultima"),
                 F.count_distinct("canal_ingreso").alias("canales")))


def site_kpis(clean: DataFrame) -> DataFrame:
    """Visits, billed total (0 if none) and mean per site."""
    return clean.groupBy("sede").agg(
        F.count(F.lit(1)).alias("atenciones"),
        F.coalesce(money_sum(F.col("valor_facturado")), F.lit(0.0)).alias("total_facturado"),
        money_mean(F.col("valor_facturado")).alias("promedio_facturado"))


def status_daily_mix(clean: DataFrame) -> DataFrame:
    """Share of each cleaned status per visit day."""
    per = (clean.where(F.col("fecha_atencion").isNotNull())
           .groupBy(F.to_date("fecha_atencion").alias("dia"), "estado")
           .agg(F.count(F.lit(1)).alias("atenciones")))
    day_total = F.sum("atenciones").over(Window.partitionBy("dia"))
    return per.select("dia", "estado", "atenciones",
                      (F.col("atenciones") / day_total).cast("double").alias("participacion"))


def validated_visits(clean: DataFrame, statuses: Sequence[str] = ("ATENDIDA", "FACTURADA"),
                     min_amount: float = 0.0) -> DataFrame:
    """Mark each visit validated when its cleaned status is one of ``statuses``
    and its billed amount is known and above ``min_amount``."""
    ok = (F.col("estado").isin(*statuses) & F.col("valor_facturado").isNotNull()
          & (F.col("valor_facturado") > F.lit(min_amount)))
    return clean.select("id_atencion", "estado", "valor_facturado",
                        F.coalesce(ok, F.lit(False)).alias("validada"))


def recurrence_sliding(clean: DataFrame, window_days: int = 30) -> DataFrame:
    """For every visit day, clients with two or more visits in the ``window_days``
    days ending that day.

    Per client, the days on which it is recurrent form intervals: a day with
    two visits covers itself and the next ``window_days - 1`` days, and two
    consecutive visit days close enough together cover the days from the
    later one until the window no longer reaches the earlier one.  Intervals
    are made disjoint per client, turned into +1/-1 events and summed over
    calendar days, so the work is linear in the (client, day) pairs and no
    window ever holds more than one client's visit days.
    """
    span = window_days - 1
    visits = (clean.where(F.col("id_cliente").isNotNull() & F.col("fecha_atencion").isNotNull())
              .select("id_cliente", F.to_date("fecha_atencion").alias("dia")))
    per_day = visits.groupBy("id_cliente", "dia").agg(F.count(F.lit(1)).alias("n"))
    by_client = Window.partitionBy("id_cliente").orderBy("dia")
    prev = F.lag("dia").over(by_client)
    end = F.greatest(
        F.when(F.col("n") >= 2, F.date_add("dia", span)),
        F.when(prev.isNotNull() & (F.datediff("dia", prev) <= span), F.date_add(prev, span)),
    )
    spans = per_day.select("id_cliente", F.col("dia").alias("s"), end.alias("e")) \
        .where(F.col("e").isNotNull())
    earlier = Window.partitionBy("id_cliente").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("e").over(earlier)
    start = F.when(prev_end.isNull(), F.col("s")).otherwise(F.greatest("s", F.date_add(prev_end, 1)))
    disjoint = spans.select(start.alias("s"), "e").where(F.col("s") <= F.col("e"))
    deltas = (disjoint.select(F.col("s").alias("dia"), F.lit(1).alias("d"), F.lit(False).alias("v"))
              .unionByName(disjoint.select(F.date_add("e", 1).alias("dia"), F.lit(-1).alias("d"),
                                           F.lit(False).alias("v")))
              .unionByName(visits.select("dia", F.lit(0).alias("d"), F.lit(True).alias("v"))))
    per = deltas.groupBy("dia").agg(F.sum("d").alias("d"), F.max("v").alias("v"))
    # One row per calendar day remains, so a single ordered window is small.
    running = F.sum("d").over(Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, 0))
    return (per.select("dia", "v", running.cast("bigint").alias("clientes_recurrentes"))
            .where(F.col("v")).select("dia", "clientes_recurrentes"))


# --- over staging and fact rows ----------------------------------------------------------

def daily_kpis(fact: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Visit count and billed total per (day, channel, status) from ``as_of - days`` on."""
    return (fact.where(F.col("fecha_proceso") >= F.date_sub(F.lit(as_of), days))
            .groupBy("fecha_proceso", "canal_ingreso", "estado")
            .agg(F.count("id_atencion").alias("total_atenciones"),
                 money_sum(F.col("valor_facturado")).alias("total_facturado")))


def recurring_clients(fact: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Clients with more than one visit since ``as_of - days``."""
    since = zone_free(as_of) - F.make_dt_interval(F.lit(days))
    return (fact.where(F.col("fecha_atencion") >= since)
            .groupBy("id_cliente").agg(F.count("id_atencion").alias("conteo"))
            .where(F.col("conteo") > 1))


def daily_total(fact: DataFrame, run_date: dt.date) -> DataFrame:
    """Billed total of one processing day; no row when the day has no fact rows."""
    return (fact.where(F.col("fecha_proceso") == F.lit(run_date))
            .groupBy(F.col("fecha_proceso").alias("fecha"))
            .agg(money_sum(F.col("valor_facturado")).alias("total_facturado")))


def daily_totals_between(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Billed total of every processing day in [start, end] that has fact rows."""
    return (fact.where(F.col("fecha_proceso").between(F.lit(start), F.lit(end)))
            .groupBy(F.col("fecha_proceso").alias("fecha"))
            .agg(money_sum(F.col("valor_facturado")).alias("total_facturado")))


def upsert_kpis(kpis: DataFrame, source: DataFrame) -> DataFrame:
    """KPI rows after an upsert: source rows replace or add their dates; nothing is deleted."""
    return (kpis.join(source.select("fecha"), "fecha", "left_anti")
            .unionByName(source.select("fecha", "total_facturado")))


def procedure_billing(fact: DataFrame) -> DataFrame:
    """Visits, billed total and distinct clients per procedure code."""
    return fact.groupBy("codigo_cups").agg(
        F.count(F.lit(1)).alias("atenciones"),
        money_sum(F.col("valor_facturado")).alias("total_facturado"),
        F.count_distinct("id_cliente").alias("clientes"))


def monthly_channel_kpis(staging: DataFrame) -> DataFrame:
    """Monthly visit count and billed total per channel."""
    return (staging.groupBy(F.trunc("fecha_proceso", "month").alias("mes"), "canal_ingreso")
            .agg(F.count(F.lit(1)).alias("atenciones"),
                 money_sum(F.col("valor_facturado")).alias("total_facturado")))


def late_arrivals(staging: DataFrame) -> DataFrame:
    """Visits processed after their visit day, by processing and visit date."""
    visit_day = F.to_date("fecha_atencion")
    return (staging.where(F.col("fecha_atencion").isNotNull()
                          & (F.col("fecha_proceso") > visit_day))
            .groupBy("fecha_proceso", visit_day.alias("fecha_visita"))
            .agg(F.count(F.lit(1)).alias("atenciones"))
            .select("fecha_proceso", "fecha_visita",
                    F.datediff("fecha_proceso", "fecha_visita").alias("dias_retraso"),
                    "atenciones"))


def kpi_drift(fact: DataFrame, kpis: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Dates where the stored KPI and the total recomputed from fact rows differ."""
    recomputed = (fact.where(F.col("fecha_proceso").isNotNull())
                  .groupBy(F.col("fecha_proceso").alias("fecha"))
                  .agg(money_sum(F.col("valor_facturado")).alias("recalculado"))
                  .withColumn("_r", F.lit(True)))
    stored = kpis.select("fecha", F.col("total_facturado").alias("almacenado"),
                         F.lit(True).alias("_s"))
    j = stored.join(recomputed, "fecha", "full")
    a, r = F.col("almacenado"), F.col("recalculado")
    differ = (F.col("_s").isNull() | F.col("_r").isNull()
              | (a.isNull() != r.isNull())
              | F.coalesce(F.abs(a - r) > F.lit(tolerance), F.lit(False)))
    return j.where(differ).select("fecha", "almacenado", "recalculado")


# --- raw-table checks ---------------------------------------------------------------------

def duplicate_keys(raw: DataFrame, key: str = "id_atencion") -> DataFrame:
    """Keys occurring on more than one row, with their row counts (null is one key)."""
    return (raw.groupBy(key).agg(F.count(F.lit(1)).alias("conteo"))
            .where(F.col("conteo") > 1))


# --- joins ---------------------------------------------------------------------------------

def _event_keys(events: DataFrame) -> DataFrame:
    return events.select(F.col("id_cliente").try_cast("bigint").alias("_cid"),
                         "tipo_evento", F.col("timestamp").alias("fecha_evento"),
                         F.to_date("timestamp").alias("_dia"))


def same_day_events(fact: DataFrame, events: DataFrame, since: dt.date) -> DataFrame:
    """Pair each visit processed on or after ``since`` with its client's app
    events of the same calendar day (an equi-join on client and day)."""
    visits = (fact.where((F.col("fecha_proceso") >= F.lit(since)) & F.col("id_cliente").isNotNull()
                         & F.col("fecha_atencion").isNotNull())
              .select("id_atencion", "id_cliente", "fecha_atencion",
                      F.to_date("fecha_atencion").alias("_dia")))
    ev = _event_keys(events).where(F.col("_cid").isNotNull() & F.col("_dia").isNotNull())
    j = visits.join(ev, (visits["id_cliente"] == ev["_cid"]) & (visits["_dia"] == ev["_dia"]))
    return j.select("id_atencion", "id_cliente", "fecha_atencion", "tipo_evento", "fecha_evento")


def same_day_event_counts(fact: DataFrame, events: DataFrame, since: dt.date) -> DataFrame:
    """Per visit and event type, the number of same-day events of its client.

    Events are counted per (client, day, type) before the join, so the join
    emits one row per visit and type instead of one per event.  Visit ids are
    unique in fact rows, so no aggregation is needed after the join.
    """
    visits = (fact.where((F.col("fecha_proceso") >= F.lit(since)) & F.col("id_cliente").isNotNull()
                         & F.col("fecha_atencion").isNotNull())
              .select("id_atencion", "id_cliente", F.to_date("fecha_atencion").alias("_dia")))
    ev = (_event_keys(events).where(F.col("_cid").isNotNull() & F.col("_dia").isNotNull())
          .groupBy("_cid", "_dia", "tipo_evento").agg(F.count(F.lit(1)).alias("eventos")))
    j = visits.join(ev, (visits["id_cliente"] == ev["_cid"]) & (visits["_dia"] == ev["_dia"]))
    return j.select("id_atencion", "tipo_evento", "eventos")


def client_event_activity(clean: DataFrame, events: DataFrame) -> DataFrame:
    """Per client id: app events of each known type next to its visit count."""
    ev = (events.select(F.col("id_cliente").try_cast("bigint").alias("id_cliente"), "tipo_evento")
          .where(F.col("id_cliente").isNotNull())
          .groupBy("id_cliente")
          .agg(*[F.count_if(F.col("tipo_evento") == t).alias(t.lower()) for t in EVENT_TYPES]))
    vis = (clean.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente")
           .agg(F.count(F.lit(1)).alias("visitas")))
    j = ev.join(vis, "id_cliente", "full")
    cols = [t.lower() for t in EVENT_TYPES] + ["visitas"]
    return j.select("id_cliente", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in cols])


def billing_by_city_segment(clean: DataFrame, clients: DataFrame) -> DataFrame:
    """Visits and billed totals by the client's cleaned segment and city.

    Visits are aggregated per client before the join and the register's
    distinct (segment, city) pairs are gathered per client, so both join
    sides hold one row per client and are partitioned the same way.
    """
    per_client = clean.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("valor_facturado").cast(MONEY_DECIMAL)).alias("s"))
    places = (clients.groupBy("id_cliente")
              .agg(F.collect_set(F.struct("segmento", "ciudad")).alias("_places")))
    j = per_client.join(places, "id_cliente", "left")
    exploded = j.select("n", "s", F.explode_outer("_places").alias("p"))
    return (exploded.groupBy(F.col("p.segmento").alias("segmento"), F.col("p.ciudad").alias("ciudad"))
            .agg(F.sum("n").cast("bigint").alias("atenciones"),
                 F.sum("s").cast("double").alias("total_facturado")))


def orphan_visits(clean: DataFrame, clients: DataFrame) -> DataFrame:
    """Cleaned visits whose client id is null or absent from the register."""
    return clean.join(clients.select("id_cliente"), "id_cliente", "left_anti").select("id_atencion", "id_cliente")


def orphan_events(events_ann: DataFrame, clients: DataFrame) -> DataFrame:
    """App events whose cleaned client id cannot be tied to a registered client."""
    ids = clients.select(F.col("id_cliente").alias("_reg"))
    ev = events_ann.select("id_evento", F.col("_id_cliente_raw").alias("id_cliente_raw"),
                           "id_cliente", F.col("id_cliente").try_cast("bigint").alias("_cid"))
    return (ev.join(ids, ev["_cid"] == ids["_reg"], "left_anti")
            .select("id_evento", "id_cliente_raw", "id_cliente"))


def visit_document_mismatch(clean: DataFrame, clients: DataFrame) -> DataFrame:
    """Visits whose document matches none of the register's documents for the client."""
    docs = (clients.where(F.col("documento").isNotNull() & (F.col("documento") != ""))
            .groupBy("id_cliente")
            .agg(F.array_sort(F.collect_set("documento")).alias("documentos_registro")))
    visits = clean.where(F.col("documento_cliente").isNotNull() & (F.col("documento_cliente") != "")
                         & F.col("id_cliente").isNotNull())
    # Most visits match; the lists are only joined to those that do not.
    pairs = clients.select("id_cliente", F.col("documento").alias("documento_cliente"))
    other = visits.join(pairs, ["id_cliente", "documento_cliente"], "left_anti")
    return (other.join(docs, "id_cliente")
            .select("id_atencion", "id_cliente", "documento_cliente", "documentos_registro"))


# --- app events ----------------------------------------------------------------------------

def event_type_daily(events: DataFrame) -> DataFrame:
    """Event rows and distinct cleaned client ids per processing day and type."""
    cid = F.when(F.col("id_cliente") != "", F.col("id_cliente"))
    return events.groupBy("fecha_proceso", "tipo_evento").agg(
        F.count(F.lit(1)).alias("eventos"), F.count_distinct(cid).alias("clientes"))


# --- approximate aggregates ----------------------------------------------------------------

# Base-2 logarithm of a sketch's registers: an error of 0.8 percent.
SKETCH_SIZE = 14


def approx_distinct_clients_daily(staging: DataFrame) -> DataFrame:
    """Sketched number of distinct clients per processing day; small days are exact."""
    return (staging.where(F.col("fecha_proceso").isNotNull()).groupBy("fecha_proceso")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id_cliente", SKETCH_SIZE)).cast("double").alias("clientes")))


def approx_event_clients(events: DataFrame) -> DataFrame:
    """Sketched number of distinct clients per day and event type; small groups are exact."""
    return (events.where(F.col("fecha_proceso").isNotNull() & F.col("id_cliente").isNotNull()
                         & (F.col("id_cliente") != ""))
            .groupBy("fecha_proceso", "tipo_evento")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id_cliente", SKETCH_SIZE)).cast("double").alias("clientes")))


def approx_billing_quantiles(clean: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Greenwald-Khanna estimates of the median and 90th percentile per channel."""
    q = F.percentile_approx("valor_facturado", [0.5, 0.9], accuracy)
    return (clean.where(F.col("valor_facturado").isNotNull() & F.col("canal_ingreso").isNotNull())
            .groupBy("canal_ingreso").agg(q.alias("_q"))
            .select("canal_ingreso", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def top_procedures(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent procedure codes with their counts.

    Codes are few next to rows, so per-code counting with map-side partial
    aggregation is as cheap as a frequency sketch and its counts are exact;
    the top ``k`` is then taken without a full sort.
    """
    return (fact.where(F.col("codigo_cups").isNotNull()).groupBy("codigo_cups")
            .agg(F.count(F.lit(1)).alias("estimado"))
            .orderBy(F.desc("estimado"), F.asc("codigo_cups")).limit(k))
