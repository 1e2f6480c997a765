"""Reporting queries as jobs over a folder of raw tables.

Each function cleans what it needs on the fly (see ``LazyInputs``) and
returns the report; only ``client_identities`` writes intermediate tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitalake.functions.text import canonical_city, repair_latin1_mojibake
from vitalake.operators import analytics, follow_up, identities
from vitalake.operators.app_sessions import app_sessions as sessions_of
from vitalake.operators.city_names import spelling_proposals
from vitalake.plans.layout import LazyInputs, prepare, utc_now
from pyspark.sql import functions as F


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.kpi_summary(LazyInputs(spark, source_dir).visits())


def channel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.channel_counts(LazyInputs(spark, source_dir).visits())


def daily_kpis(spark: SparkSession, source_dir: str,
               as_of: dt.date | None = None, days: int = 7) -> DataFrame:
    return analytics.daily_kpis(LazyInputs(spark, source_dir).fact(), as_of or utc_now().date(), days)


def recurring_clients(spark: SparkSession, source_dir: str,
                      as_of: dt.datetime | None = None, days: int = 30) -> DataFrame:
    return analytics.recurring_clients(LazyInputs(spark, source_dir).fact(), as_of or utc_now(), days)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.duplicate_keys(LazyInputs(spark, source_dir).raw_visits())


def same_day_events(spark: SparkSession, source_dir: str,
                    since: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    lazy = LazyInputs(spark, source_dir)
    return analytics.same_day_events(lazy.fact(), lazy.events(), since)


def same_day_event_counts(spark: SparkSession, source_dir: str,
                          since: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    lazy = LazyInputs(spark, source_dir)
    return analytics.same_day_event_counts(lazy.fact(), lazy.events(), since)


def event_type_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.event_type_daily(LazyInputs(spark, source_dir).events())


def procedure_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.procedure_billing(LazyInputs(spark, source_dir).fact())


def diagnosis_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.diagnosis_counts(LazyInputs(spark, source_dir).visits())


def billing_by_city_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    lazy = LazyInputs(spark, source_dir)
    return analytics.billing_by_city_segment(lazy.visits(), lazy.clients())


def client_visit_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.client_visit_profile(LazyInputs(spark, source_dir).visits())


def site_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.site_kpis(LazyInputs(spark, source_dir).visits())


def monthly_channel_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_channel_kpis(LazyInputs(spark, source_dir).staging())


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_arrivals(LazyInputs(spark, source_dir).staging())


def recurrence_sliding(spark: SparkSession, source_dir: str, window_days: int = 30) -> DataFrame:
    return analytics.recurrence_sliding(LazyInputs(spark, source_dir).visits(), window_days)


def doctor_daily_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.doctor_daily_visits(LazyInputs(spark, source_dir).visits())


def client_event_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    lazy = LazyInputs(spark, source_dir)
    return analytics.client_event_activity(lazy.visits(), lazy.events())


def status_daily_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.status_daily_mix(LazyInputs(spark, source_dir).visits())


def validated_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.validated_visits(LazyInputs(spark, source_dir).visits())


def orphan_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    lazy = LazyInputs(spark, source_dir)
    return analytics.orphan_visits(lazy.visits(), lazy.raw_clients())


def orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    lazy = LazyInputs(spark, source_dir)
    return analytics.orphan_events(lazy.events_annotated(), lazy.raw_clients())


def visit_document_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    lazy = LazyInputs(spark, source_dir)
    return analytics.visit_document_mismatch(lazy.visits(), lazy.clients())


def orphan_visit_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    lazy = LazyInputs(spark, source_dir)
    return follow_up.orphan_visit_repair(lazy.visits(), lazy.clients())


def billing_outliers(spark: SparkSession, source_dir: str, factor: float = 10) -> DataFrame:
    return follow_up.billing_outliers(LazyInputs(spark, source_dir).visits(), factor)


def visit_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return follow_up.visit_cohorts(LazyInputs(spark, source_dir).visits())


def error_next_channel(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    lazy = LazyInputs(spark, source_dir)
    return follow_up.error_next_channel(lazy.events(), lazy.visits(), days)


def app_sessions(spark: SparkSession, source_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Sessions of app use, and which of them an error cut short."""
    return sessions_of(LazyInputs(spark, source_dir).events(), gap)


def repair_city_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair city names decoded with the wrong character set, then canonicalise them."""
    raw = LazyInputs(spark, source_dir).raw_clients()
    repaired = repair_latin1_mojibake(F.col("ciudad"))
    return (raw.select("id_cliente", "ciudad", repaired.alias("reparada"))
            .select("id_cliente", "ciudad", "reparada",
                    canonical_city(F.col("reparada")).alias("ciudad_limpia")))


def cleaned_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The canonical city of every row of the client register."""
    return LazyInputs(spark, source_dir).clients().select("ciudad")


def city_spelling(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Rare city names of the register, and the frequent name that each may stand for."""
    return spelling_proposals(cleaned_cities(spark, source_dir), share)


def client_identities(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The client register with a person for every row, even where client ids differ."""
    out = prepare(spark, "client_identities", out_dir)
    return identities.client_identities(LazyInputs(spark, source_dir).raw_clients(), out.scratch("personas"))


def approx_distinct_clients_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_clients_daily(LazyInputs(spark, source_dir).staging())


def approx_billing_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_billing_quantiles(LazyInputs(spark, source_dir).visits())


def approx_top_procedures(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return analytics.top_procedures(LazyInputs(spark, source_dir).fact(), k)


def approx_event_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_event_clients(LazyInputs(spark, source_dir).events())
