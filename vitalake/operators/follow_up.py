"""Which visits need a second look, and which clients come back.

Groups may be as uneven as the data: one client or one procedure can hold a
large share of the visits.  Every step therefore aggregates before it groups,
and windows only see a bounded part of such a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

# Ranks around the middle that a sketch leaves open, as a share of the group,
# and the sketch's accuracy; its own error is a tenth of that share.
MEDIAN_MARGIN = 0.001
SKETCH_ACCURACY = 10_000


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """(key, mediana): the exact median of ``value`` per key; the mean of the two
    middle values if their number is even.

    A quantile sketch brackets the median first.  Values below the bracket are
    only counted, those above it are left out, and the rest, a few thousandths
    of the group, are ranked exactly.
    """
    ends = F.percentile_approx(value, [0.5 - MEDIAN_MARGIN, 0.5 + MEDIAN_MARGIN], SKETCH_ACCURACY)
    brackets = values.groupBy(key).agg(ends.alias("_ends"), F.count(F.lit(1)).alias("_total"))
    inside = F.when(F.col(value) >= F.col("_ends")[0], F.col(value))
    ranked = (values.join(brackets, key).where(F.col(value) <= F.col("_ends")[1])
              .groupBy(key, "_total", inside.alias("_value")).agg(F.count(F.lit(1)).alias("_n")))
    so_far = Window.partitionBy(key).orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, 0)

    def at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_rank") >= rank, F.col("_value")))

    lower, upper = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    return (ranked.withColumn("_rank", F.sum("_n").over(so_far)).groupBy(key)
            .agg(((at_rank(lower) + at_rank(upper)) / 2).alias("mediana")))


def billing_outliers(clean: DataFrame, factor: float) -> DataFrame:
    """Visits billed more than ``factor`` times the median of their procedure code.

    Only visits with a code and an amount above 0 take part.
    """
    billed = (clean.where(F.col("codigo_cups").isNotNull() & (F.col("valor_facturado") > 0))
              .select("id_atencion", "codigo_cups", "valor_facturado"))
    return (billed.join(exact_medians(billed, "codigo_cups", "valor_facturado"), "codigo_cups")
            .where(F.col("valor_facturado") > F.lit(float(factor)) * F.col("mediana"))
            .select("id_atencion", "codigo_cups", "valor_facturado", "mediana"))


def visit_cohorts(clean: DataFrame) -> DataFrame:
    """Clients by the month of their first visit, and the share seen again each later month.

    A window holds one client's distinct months, not its visits.
    """
    months = (clean.where(F.col("id_cliente").isNotNull() & F.col("fecha_atencion").isNotNull())
              .select("id_cliente", F.trunc(F.to_date("fecha_atencion"), "month").alias("_mes")).distinct())
    first = F.min("_mes").over(Window.partitionBy("id_cliente"))
    apart = (F.year("_mes") - F.year("cohorte")) * 12 + F.month("_mes") - F.month("cohorte")
    counts = (months.withColumn("cohorte", first).groupBy("cohorte", apart.cast("int").alias("meses"))
              .agg(F.count(F.lit(1)).alias("clientes")))
    # Every client of a cohort has a visit in its first month.
    size = F.max(F.when(F.col("meses") == 0, F.col("clientes"))).over(Window.partitionBy("cohorte"))
    return counts.withColumn("tasa", (F.col("clientes") / size).cast("double"))


def wall_micros(moment: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's time zone."""
    seconds = F.hour(moment) * 3600 + F.minute(moment) * 60 + F.extract(F.lit("SECOND"), moment)
    return F.unix_date(F.to_date(moment)).cast("bigint") * DAY_MICROS + (seconds * 1_000_000).cast("bigint")


def error_next_channel(events: DataFrame, clean: DataFrame, days: int) -> DataFrame:
    """Through which channel clients come after an app error, and after how many hours.

    An error's next visit is the client's first one at or after it, at most
    ``days`` days later.  Time is cut into periods of that length; a visit is
    filed under its own period and the one before, so an error meets every
    visit within its reach and no window holds more than two periods of one client.
    """
    reach = days * DAY_MICROS
    errors = (events.where((F.col("tipo_evento") == "ERROR") & F.col("timestamp").isNotNull()).distinct()
              .select(F.col("id_cliente").try_cast("bigint").alias("cliente"), wall_micros(F.col("timestamp")).alias("t"))
              .where(F.col("cliente").isNotNull())
              .groupBy("cliente", "t").agg(F.count(F.lit(1)).alias("errores")))
    first_of_moment = F.min(F.struct(F.col("id_atencion").isNull(), "id_atencion", "canal_ingreso"))
    visits = (clean.where(F.col("id_cliente").isNotNull() & F.col("fecha_atencion").isNotNull())
              .groupBy(F.col("id_cliente").alias("cliente"), wall_micros(F.col("fecha_atencion")).alias("t"))
              .agg(first_of_moment["canal_ingreso"].alias("canal")))
    period = F.floor(F.col("t") / reach)
    filed = visits.select("cliente", "t", F.explode(F.array(period, period - 1)).alias("periodo"),
                          F.struct("t", "canal").alias("visita"))
    both = errors.withColumn("periodo", period).unionByName(filed, allowMissingColumns=True)
    # Latest first, visits before errors of the same moment: the last visit seen is the next one.
    seen = (Window.partitionBy("cliente", "periodo").orderBy(F.desc("t"), F.col("visita").isNull())
            .rowsBetween(Window.unboundedPreceding, 0))
    after = both.withColumn("siguiente", F.last("visita", ignorenulls=True).over(seen)).where("errores is not null")
    wait = F.col("siguiente.t") - F.col("t")
    found = F.coalesce(wait <= reach, F.lit(False))
    waited = F.sum((F.col("errores") * F.col("espera")).cast("decimal(38,0)")).cast("double")
    return (after.select(found.alias("con_visita"), F.when(found, F.col("siguiente.canal")).alias("canal_ingreso"),
                         "errores", F.when(found, wait).alias("espera"))
            .groupBy("con_visita", "canal_ingreso")
            .agg(F.sum("errores").alias("errores"), (waited / F.sum("errores") / HOUR_MICROS).alias("horas_media")))


def orphan_visit_repair(clean: DataFrame, clients: DataFrame) -> DataFrame:
    """For each visit without a registered client, the client its document points to.

    A client is proposed only if it alone has the document.
    """
    orphans = clean.join(clients.select("id_cliente"), "id_cliente", "left_anti")
    owners = (clients.where(F.col("documento") != "").groupBy(F.col("documento").alias("_documento"))
              .agg(F.count_distinct("id_cliente").alias("_n"), F.min("id_cliente").alias("_id")))
    # A visit without a document gets a key that no register row has, so such visits spread over all tasks.
    document = F.coalesce(F.when(F.col("documento_cliente") != "", F.col("documento_cliente")),
                          F.concat(F.lit("-"), F.col("id_atencion").cast("string")))
    return (orphans.withColumn("_documento", document).join(owners, "_documento", "left")
            .select("id_atencion", "id_cliente", F.coalesce("_n", F.lit(0).cast("bigint")).alias("candidatos"),
                    F.when(F.col("_n") == 1, F.col("_id")).alias("id_cliente_propuesto")))
