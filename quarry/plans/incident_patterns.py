"""How incidents relate: crime types within one incident, incidents that follow
each other on one street, and the delay until a report is filed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import local_microseconds
from quarry.operators.joins import lookup_join
from quarry.operators.quantiles import quantiles_by
from quarry.plans.incidents import CRIME_TYPE_LOOKUP_SQL, crime_type_lookup, with_district
from quarry.session import materialize
from quarry.sources.tables import load

DAY = 86_400_000_000  # microseconds
HOUR = 3_600_000_000


def typed_incidents(incidents: DataFrame, codes: DataFrame, *cols: str) -> DataFrame:
    """``crime_type`` and ``cols`` of the incident rows whose code has a crime type,
    each combination without NULLs once."""
    rows = incidents.select("offense_code", *cols).dropna(subset=list(cols))
    types = crime_type_lookup(codes).where(F.col("crime_type").isNotNull()).select("code", "crime_type")
    return lookup_join(rows, types, "offense_code", "code").select("crime_type", *cols).distinct()


def crime_type_pairs(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Every pair of crime types that occur together in an incident, with the
    number of such incidents and its share among those of either type.

    Incidents with the same set of types are counted first, so pairs are formed
    once per distinct set and not per incident.
    """
    per_incident = typed_incidents(incidents, codes, "incident_number").groupBy("incident_number")
    sets = per_incident.agg(F.array_sort(F.collect_list("crime_type")).alias("types")).groupBy("types").agg(F.count(F.lit(1)).alias("n"))
    first = sets.select("types", "n", F.explode("types").alias("crime_type_a"))
    both = first.select("n", "crime_type_a", F.explode(F.filter("types", lambda t: t >= F.col("crime_type_a"))).alias("crime_type_b"))
    counts = materialize(both.groupBy("crime_type_a", "crime_type_b").agg(F.sum("n").alias("incidents")), "crime-type-pairs")
    same = F.col("crime_type_a") == F.col("crime_type_b")

    def totals(side: str) -> DataFrame:
        return counts.where(same).select(F.col("crime_type_a").alias(f"crime_type_{side}"), F.col("incidents").alias(f"all_{side}"))

    return (
        counts.where(~same)
        .join(totals("a"), "crime_type_a")
        .join(totals("b"), "crime_type_b")
        .select(
            "crime_type_a",
            "crime_type_b",
            "incidents",
            (F.col("incidents") / F.col("all_a")).alias("share_a"),
            (F.col("incidents") / F.col("all_b")).alias("share_b"),
        )
    )


def repeat_incidents(incidents: DataFrame, codes: DataFrame, days: int = 14) -> DataFrame:
    """Per crime type, its events and how many of them are followed by another
    incident of that type on the same street within ``days`` days.

    An event is a distinct incident number, crime type, street and time. Events
    are folded to one row per instant, and each street's instants are cut into
    spans of ``days`` that also see the next span, so a busy street is shared
    by many tasks.
    """
    place, reach = ["crime_type", "street"], days * DAY
    found = typed_incidents(incidents, codes, "incident_number", "street", "occurred_on_date")
    events = materialize(found.select(*place, "incident_number", local_microseconds(F.col("occurred_on_date")).alias("at")), "events")

    span = F.floor(F.col("at") / F.lit(reach))
    instants = events.groupBy(*place, "at").agg(F.min("incident_number").alias("lo"), F.max("incident_number").alias("hi"))
    seen = instants.withColumn("span", F.explode(F.array(span, span - 1)))
    latest_first = Window.partitionBy(*place, "span").orderBy(F.col("at").desc())
    # An instant that holds only the incident of the instant before it brings no new one.
    unchanged = (F.col("lo") == F.col("hi")) & (F.lead("lo").over(latest_first) == F.col("lo")) & (F.lead("hi").over(latest_first) == F.col("hi"))
    news = F.when(~F.coalesce(unchanged, F.lit(False)), F.col("at"))
    following = (
        seen.withColumn("news", news)
        .select(
            *place,
            "at",
            "span",
            F.lag("at").over(latest_first).alias("next_at"),
            F.lag("lo").over(latest_first).alias("next_lo"),
            F.lag("hi").over(latest_first).alias("next_hi"),
            F.last("news", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, -2)).alias("news_at"),
        )
        .where(F.col("span") == span)
    )

    def near(later: str) -> Column:
        return F.coalesce(F.col(later) - F.col("at") <= reach, F.lit(False))

    number = F.col("incident_number")
    another = (F.col("next_lo") != number) | (F.col("next_hi") != number)
    repeated = (near("next_at") & another) | near("news_at")
    return (
        events.join(following, [*place, "at"])
        .groupBy("crime_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(repeated).alias("repeated_events"))
        .withColumn("repeat_share", F.col("repeated_events") / F.col("events"))
    )


def reporting_lag(incidents: DataFrame, filings: DataFrame) -> DataFrame:
    """Per district, its filed reports and the exact median and 90th percentile
    of the hours from the incident to the first filing (negative if filed first)."""
    reports = (
        with_district(incidents.select("district", "incident_number", "occurred_on_date"))
        .where(F.col("incident_number").isNotNull())
        .groupBy("district", "incident_number")
        .agg(F.min("occurred_on_date").alias("occurred"))
    )
    filed = filings.where(F.col("filed_at").isNotNull()).groupBy("incident_number").agg(F.min("filed_at").alias("filed"))
    delay = local_microseconds(F.col("filed")) - local_microseconds(F.col("occurred"))
    hours = reports.join(filed, "incident_number").select("district", (delay / F.lit(HOUR)).alias("hours"))
    return quantiles_by(hours, "district", "hours", {"median_hours": 0.5, "p90_hours": 0.9}, count="reports")


# ---------------------------------------------------------------- (spark, base_dir) entry points


def crime_type_pairs_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return crime_type_pairs(load(spark, base_dir, "incidents"), load(spark, base_dir, "offense_codes"))


def repeat_incidents_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeat_incidents(load(spark, base_dir, "incidents"), load(spark, base_dir, "offense_codes"))


def reporting_lag_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return reporting_lag(load(spark, base_dir, "incidents"), load(spark, base_dir, "incident_filings"))


# ---------------------------------------------------------------- the same reports in SQL
#
# Stated over the tables ``incidents``, ``offense_codes`` and ``incident_filings``.

CRIME_TYPE_PAIRS_SQL = (
    f"WITH lookup AS ({CRIME_TYPE_LOOKUP_SQL}), typed AS (SELECT DISTINCT incident_number, crime_type FROM incidents "
    "JOIN lookup ON offense_code = code WHERE incident_number IS NOT NULL AND crime_type IS NOT NULL), "
    "totals AS (SELECT crime_type, count(*) AS n FROM typed GROUP BY 1), "
    "pairs AS (SELECT a.crime_type AS crime_type_a, b.crime_type AS crime_type_b, count(*) AS incidents FROM typed a "
    "JOIN typed b ON a.incident_number = b.incident_number AND a.crime_type < b.crime_type GROUP BY 1, 2) "
    "SELECT p.*, incidents / a.n AS share_a, incidents / b.n AS share_b FROM pairs p "
    "JOIN totals a ON a.crime_type = crime_type_a JOIN totals b ON b.crime_type = crime_type_b"
)

REPEAT_INCIDENTS_SQL = (
    f"WITH lookup AS ({CRIME_TYPE_LOOKUP_SQL}), events AS (SELECT DISTINCT incident_number, crime_type, street, occurred_on_date AS at "
    "FROM incidents JOIN lookup ON offense_code = code WHERE incident_number IS NOT NULL AND crime_type IS NOT NULL "
    "AND street IS NOT NULL AND occurred_on_date IS NOT NULL), "
    "marked AS (SELECT crime_type, EXISTS (SELECT 1 FROM events l WHERE l.crime_type = e.crime_type AND l.street = e.street "
    "AND l.incident_number <> e.incident_number AND l.at > e.at AND l.at <= e.at + INTERVAL 336 HOUR) AS repeated FROM events e) "
    "SELECT crime_type, count(*) AS events, count(*) FILTER (repeated) AS repeated_events, "
    "count(*) FILTER (repeated) / count(*) AS repeat_share FROM marked GROUP BY 1"
)

REPORTING_LAG_SQL = (
    "WITH reports AS (SELECT coalesce(district, 'Unknown') AS district, incident_number, min(occurred_on_date) AS occurred "
    "FROM incidents WHERE incident_number IS NOT NULL GROUP BY 1, 2), "
    "filed AS (SELECT incident_number, min(filed_at) AS filed FROM incident_filings WHERE filed_at IS NOT NULL GROUP BY 1), "
    "delays AS (SELECT district, (epoch_us(filed) - epoch_us(occurred)) / 3600000000 AS hours FROM reports JOIN filed USING (incident_number)) "
    "SELECT district, count(*) AS reports, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours "
    "FROM delays GROUP BY 1"
)
