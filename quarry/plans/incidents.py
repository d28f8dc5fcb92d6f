"""Police incident reports per district.

The district report reads the incident table once. It folds the rows into a
compact table with one row per (district, year, month, offence code) that
carries the numbered-row count and the coordinate sums; totals, monthly
counts, crime-type rankings and centroids are all derived from that table,
so only the compact rows cross the shuffle, and the offence-code lookup is
joined to it, not to the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import category_prefix
from quarry.operators.aggregates import group_centroid
from quarry.operators.cleaning import fill_missing
from quarry.operators.joins import lookup_join
from quarry.operators.ranking import ordered_list, top_n_per_group
from quarry.session import fresh_path, materialize
from quarry.sources.sinks import write_csv
from quarry.sources.tables import load, read_csv, read_exported_csv

UNKNOWN_DISTRICT = "Unknown"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("district", T.StringType()),
        T.StructField("crimes_total", T.LongType()),
        T.StructField("crimes_monthly", T.LongType()),
        T.StructField("frequent_crime_types", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)


def with_district(incidents: DataFrame) -> DataFrame:
    """Incidents with a missing district named 'Unknown'."""
    return fill_missing(incidents, {"district": UNKNOWN_DISTRICT})


# ---------------------------------------------------------------- offence codes


def crime_type_lookup(codes: DataFrame) -> DataFrame:
    """One row per code: its smallest non-NULL name and that name's category."""
    return (
        codes.groupBy("code")
        .agg(F.min("name").alias("name"))
        .select("code", "name", category_prefix(F.col("name")).alias("crime_type"))
    )


def _code_types(codes: DataFrame, fan_out: bool) -> DataFrame:
    if fan_out:
        return codes.select("code", category_prefix(F.col("name")).alias("crime_type"))
    return crime_type_lookup(codes).select("code", "crime_type")


# ---------------------------------------------------------------- single reports


def district_totals(incidents: DataFrame) -> DataFrame:
    """Rows with an incident number per district (a row count, not distinct incidents)."""
    return with_district(incidents).groupBy("district").agg(F.count("incident_number").alias("crimes_total"))


def monthly_incident_counts(incidents: DataFrame) -> DataFrame:
    """Rows with an incident number per district, year and month present in the data."""
    return (
        with_district(incidents)
        .groupBy("district", "year", "month")
        .agg(F.count("incident_number").alias("number_of_incidents"))
    )


def median_monthly_count(incidents: DataFrame) -> DataFrame:
    """Lower median of each district's monthly counts (1, 2, 3, 10 give 2)."""
    return _lower_median_of_months(monthly_incident_counts(incidents))


def _lower_median_of_months(monthly: DataFrame) -> DataFrame:
    # A district has one count per month, so one aggregate holds them all.
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY number_of_incidents)")
    return monthly.groupBy("district").agg(median.cast("long").alias("crimes_monthly"))


def crime_type_frequency(incidents: DataFrame, codes: DataFrame, fan_out: bool = False) -> DataFrame:
    """Numbered rows per (district, crime type), through the code lookup.

    With ``fan_out`` every listing of a code counts its incidents again.
    """
    joined = lookup_join(
        with_district(incidents).select("district", "offense_code", "incident_number"),
        _code_types(codes, fan_out),
        "offense_code",
        "code",
    )
    return joined.groupBy("district", "crime_type").agg(F.count("incident_number").alias("crime_type_frequency"))


def crime_type_frequency_fan_out(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Crime-type frequencies where each listing of a code counts its incidents again."""
    return crime_type_frequency(incidents, codes, fan_out=True)


def top_crime_types(frequency: DataFrame, n: int = 3, sep: str = ", ") -> DataFrame:
    """Per district, its ``n`` most frequent crime types joined in rank order.

    Ties go to the smaller crime type, NULL last; a NULL among the kept types
    is skipped and not replaced.
    """
    order = [F.col("crime_type_frequency").desc(), F.col("crime_type").asc_nulls_last()]
    kept = top_n_per_group(frequency, "district", order, n, rank="_rank")
    return ordered_list(kept, "district", "crime_type", "_rank", sep=sep, out="frequent_crime_types")


def top_crime_types_per_district(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Per district, its three most frequent crime types joined with ', '."""
    return top_crime_types(crime_type_frequency(incidents, codes))


def district_centroids(incidents: DataFrame) -> DataFrame:
    """Mean latitude and longitude per district; placeholder coordinates are ordinary values."""
    return group_centroid(with_district(incidents), "district", "lat", "long")


def incidents_with_crime_type(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Incident rows with their code's crime type; rows with unknown codes drop."""
    joined = lookup_join(
        incidents.select("incident_number", "offense_code", "district", "year", "month"),
        _code_types(codes, fan_out=False),
        "offense_code",
        "code",
    )
    return joined.select("incident_number", "offense_code", "district", "year", "month", "crime_type")


def crime_type_monthly_trend(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Numbered incident rows per crime type, year and month, across districts."""
    return (
        incidents_with_crime_type(incidents, codes)
        .groupBy("crime_type", "year", "month")
        .agg(F.count("incident_number").alias("incidents"))
    )


def district_distinct_incidents_approx(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct incident numbers per district."""
    return with_district(incidents).groupBy("district").agg(
        F.approx_count_distinct("incident_number", rsd).alias("distinct_incidents")
    )


def incident_hour_profile(incidents: DataFrame) -> DataFrame:
    """Per district and hour of day: numbered rows and rows marked as shootings."""
    return with_district(incidents).groupBy("district", "hour").agg(
        F.count("incident_number").alias("incidents"),
        F.count_if(F.col("shooting") == "Y").alias("shootings"),
    )


def offense_group_share(incidents: DataFrame) -> DataFrame:
    """Per district and year, each offence-code group's rows and its share of
    the district's rows that year (a NULL group is its own group)."""
    counts = with_district(incidents).groupBy("district", "year", "offense_code_group").agg(
        F.count(F.lit(1)).alias("incidents")
    )
    total = F.sum("incidents").over(Window.partitionBy("district", "year"))
    return counts.select("district", "year", "offense_code_group", "incidents", (F.col("incidents") / total).alias("share"))


def street_hotspots(incidents: DataFrame, n: int = 5) -> DataFrame:
    """Per district, the ``n`` streets with the most numbered incident rows,
    ranked from 1 (ties to the smaller street name); blank streets are skipped."""
    counts = (
        with_district(incidents)
        .where(F.col("street").isNotNull() & (F.trim(F.col("street")) != ""))
        .groupBy("district", "street")
        .agg(F.count("incident_number").alias("incidents"))
    )
    ranked = top_n_per_group(counts, "district", [F.col("incidents").desc(), F.col("street")], n, rank="rank")
    return ranked.select("district", F.col("rank").cast("int").alias("rank"), "street", "incidents")


# ---------------------------------------------------------------- the district report


def district_month_code_summary(incidents: DataFrame) -> DataFrame:
    """The compact table every part of the district report is derived from."""
    return (
        with_district(incidents)
        .groupBy("district", "year", "month", "offense_code")
        .agg(
            F.count("incident_number").alias("_n"),
            F.sum("lat").alias("_lat_sum"),
            F.count("lat").alias("_lat_n"),
            F.sum("long").alias("_lng_sum"),
            F.count("long").alias("_lng_n"),
        )
    )


def district_report(incidents: DataFrame, codes: DataFrame, top_n: int = 3, fan_out: bool = False) -> DataFrame:
    """One row per district: total, median month, top crime types, centroid.

    Districts whose rows all carry codes missing from ``codes`` are absent.
    Sorted by district. The compact summary is checkpointed, so the
    incident table is scanned once for all four parts.
    """
    summary = materialize(district_month_code_summary(incidents))
    per_district = summary.groupBy("district").agg(
        F.sum("_n").alias("crimes_total"),
        (F.sum("_lat_sum") / F.sum("_lat_n")).alias("lat"),
        (F.sum("_lng_sum") / F.sum("_lng_n")).alias("lng"),
    )
    monthly = summary.groupBy("district", "year", "month").agg(F.sum("_n").alias("number_of_incidents"))
    medians = _lower_median_of_months(monthly)
    per_type = summary.join(_code_types(codes, fan_out), F.col("offense_code") == F.col("code"))
    frequency = per_type.groupBy("district", "crime_type").agg(F.sum("_n").alias("crime_type_frequency"))
    ranked = top_crime_types(frequency, n=top_n)
    return (
        per_district.join(medians, "district")
        .join(ranked, "district")
        .select(
            "district",
            F.col("crimes_total").cast("long").alias("crimes_total"),
            F.col("crimes_monthly").cast("long").alias("crimes_monthly"),
            "frequent_crime_types",
            "lat",
            "lng",
        )
        .orderBy("district")
    )


def district_report_fan_out(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """The district report with crime types ranked as in ``crime_type_frequency_fan_out``."""
    return district_report(incidents, codes, fan_out=True)


def write_district_report(report: DataFrame, out_path: str) -> None:
    """One CSV file with a header, sorted by district; fails if the path exists."""
    write_csv(report, out_path, header=True, order_by=["district"], single_file=True)


# Columns of an incident CSV file, in file order.
INCIDENT_SCHEMA = (
    "incident_number STRING, offense_code INT, offense_code_group STRING, district STRING, reporting_area STRING, "
    "shooting STRING, occurred_on_date TIMESTAMP_NTZ, year INT, month INT, day_of_week STRING, hour INT, ucr_part STRING, "
    "street STRING, lat DOUBLE, long DOUBLE"
)


def district_report_job(
    spark: SparkSession, incidents_csv: str, codes_csv: str, out_path: str, fan_out: bool = False
) -> None:
    """Read the incident and code CSV files (with headers) and export the report."""
    incidents = read_csv(spark, incidents_csv, INCIDENT_SCHEMA)
    codes = read_csv(spark, codes_csv, "code INT, name STRING")
    write_district_report(district_report(incidents, codes, fan_out=fan_out), out_path)


# ---------------------------------------------------------------- (spark, base_dir) entry points


def _incidents(spark, base_dir):
    return load(spark, base_dir, "incidents")


def _codes(spark, base_dir):
    return load(spark, base_dir, "offense_codes")


def _exported_report(spark: SparkSession, base_dir: str, fan_out: bool) -> DataFrame:
    out = fresh_path(spark, "district-report")
    write_district_report(district_report(_incidents(spark, base_dir), _codes(spark, base_dir), fan_out=fan_out), out)
    return read_exported_csv(spark, out, REPORT_SCHEMA, header=True, line_breaks=True)


def district_report_from_tables(spark, base_dir):
    return _exported_report(spark, base_dir, fan_out=False)


def district_report_fan_out_from_tables(spark, base_dir):
    return _exported_report(spark, base_dir, fan_out=True)


def district_totals_from_tables(spark, base_dir):
    return district_totals(_incidents(spark, base_dir))


def monthly_incident_counts_from_tables(spark, base_dir):
    return monthly_incident_counts(_incidents(spark, base_dir))


def median_monthly_count_from_tables(spark, base_dir):
    return median_monthly_count(_incidents(spark, base_dir))


def crime_type_lookup_from_tables(spark, base_dir):
    return crime_type_lookup(_codes(spark, base_dir))


def crime_type_frequency_from_tables(spark, base_dir):
    return crime_type_frequency(_incidents(spark, base_dir), _codes(spark, base_dir))


def crime_type_frequency_fan_out_from_tables(spark, base_dir):
    return crime_type_frequency_fan_out(_incidents(spark, base_dir), _codes(spark, base_dir))


def top_crime_types_per_district_from_tables(spark, base_dir):
    return top_crime_types_per_district(_incidents(spark, base_dir), _codes(spark, base_dir))


def district_centroids_from_tables(spark, base_dir):
    return district_centroids(_incidents(spark, base_dir))


def incidents_with_crime_type_from_tables(spark, base_dir):
    return incidents_with_crime_type(_incidents(spark, base_dir), _codes(spark, base_dir))


def crime_type_monthly_trend_from_tables(spark, base_dir):
    return crime_type_monthly_trend(_incidents(spark, base_dir), _codes(spark, base_dir))


def incident_hour_profile_from_tables(spark, base_dir):
    return incident_hour_profile(_incidents(spark, base_dir))


def offense_group_share_from_tables(spark, base_dir):
    return offense_group_share(_incidents(spark, base_dir))


def street_hotspots_from_tables(spark, base_dir):
    return street_hotspots(_incidents(spark, base_dir))


def district_distinct_incidents_approx_from_tables(spark, base_dir):
    return district_distinct_incidents_approx(_incidents(spark, base_dir))


# ---------------------------------------------------------------- the same reports in SQL
#
# Stated over tables ``incidents`` and ``offense_codes``.

CRIME_TYPE_LOOKUP_SQL = (
    "SELECT code, min(name) AS name, split_part(min(name), ' - ', 1) AS crime_type FROM offense_codes GROUP BY code"
)
_WITH_LOOKUP = f"WITH lookup AS ({CRIME_TYPE_LOOKUP_SQL})\n"
_D = "coalesce(district, 'Unknown')"

DISTRICT_TOTALS_SQL = f"SELECT {_D} AS district, count(incident_number) AS crimes_total FROM incidents GROUP BY 1"

MONTHLY_INCIDENT_COUNTS_SQL = (
    f"SELECT {_D} AS district, year, month, count(incident_number) AS number_of_incidents "
    "FROM incidents GROUP BY 1, 2, 3"
)

MEDIAN_MONTHLY_COUNT_SQL = (
    f"SELECT district, quantile_disc(number_of_incidents, 0.5) AS crimes_monthly FROM ({MONTHLY_INCIDENT_COUNTS_SQL}) "
    "GROUP BY district"
)

CRIME_TYPE_FREQUENCY_SQL = _WITH_LOOKUP + (
    f"SELECT {_D} AS district, l.crime_type, count(incident_number) AS crime_type_frequency "
    "FROM incidents i JOIN lookup l ON i.offense_code = l.code GROUP BY 1, 2"
)

CRIME_TYPE_FREQUENCY_FAN_OUT_SQL = (
    f"SELECT {_D} AS district, split_part(o.name, ' - ', 1) AS crime_type, "
    "count(incident_number) AS crime_type_frequency "
    "FROM incidents i JOIN offense_codes o ON i.offense_code = o.code GROUP BY 1, 2"
)


def _top_types_sql(frequency_sql: str) -> str:
    return (
        f"SELECT district, coalesce(string_agg(crime_type, ', ' ORDER BY rn), '') AS frequent_crime_types FROM ("
        "SELECT *, row_number() OVER (PARTITION BY district ORDER BY crime_type_frequency DESC, "
        f"crime_type ASC NULLS LAST) AS rn FROM ({frequency_sql})) WHERE rn <= 3 GROUP BY district"
    )


TOP_CRIME_TYPES_PER_DISTRICT_SQL = _top_types_sql(CRIME_TYPE_FREQUENCY_SQL)

DISTRICT_CENTROIDS_SQL = f"SELECT {_D} AS district, avg(lat) AS lat, avg(long) AS lng FROM incidents GROUP BY 1"


def _district_report_sql(frequency_sql: str) -> str:
    return (
        "SELECT t.district, t.crimes_total, m.crimes_monthly, f.frequent_crime_types, c.lat, c.lng "
        f"FROM ({DISTRICT_TOTALS_SQL}) t JOIN ({MEDIAN_MONTHLY_COUNT_SQL}) m USING (district) "
        f"JOIN ({_top_types_sql(frequency_sql)}) f USING (district) "
        f"JOIN ({DISTRICT_CENTROIDS_SQL}) c USING (district) ORDER BY t.district"
    )


DISTRICT_REPORT_SQL = _district_report_sql(CRIME_TYPE_FREQUENCY_SQL)
DISTRICT_REPORT_FAN_OUT_SQL = _district_report_sql(CRIME_TYPE_FREQUENCY_FAN_OUT_SQL)

INCIDENTS_WITH_CRIME_TYPE_SQL = _WITH_LOOKUP + (
    "SELECT incident_number, offense_code, district, year, month, l.crime_type "
    "FROM incidents i JOIN lookup l ON i.offense_code = l.code"
)

CRIME_TYPE_MONTHLY_TREND_SQL = (
    "SELECT crime_type, year, month, count(incident_number) AS incidents "
    f"FROM ({INCIDENTS_WITH_CRIME_TYPE_SQL}) GROUP BY 1, 2, 3"
)

INCIDENT_HOUR_PROFILE_SQL = (
    f"SELECT {_D} AS district, hour, count(incident_number) AS incidents, "
    "count(*) FILTER (WHERE shooting = 'Y') AS shootings FROM incidents GROUP BY 1, 2"
)

OFFENSE_GROUP_SHARE_SQL = (
    f"SELECT {_D} AS district, year, offense_code_group, count(*) AS incidents, "
    f"count(*) / sum(count(*)) OVER (PARTITION BY {_D}, year) AS share FROM incidents GROUP BY 1, 2, 3"
)

STREET_HOTSPOTS_SQL = (
    "SELECT district, CAST(rn AS INTEGER) AS rank, street, incidents FROM ("
    f"SELECT {_D} AS district, street, count(incident_number) AS incidents, "
    f"row_number() OVER (PARTITION BY {_D} ORDER BY count(incident_number) DESC, street) AS rn "
    "FROM incidents WHERE street IS NOT NULL AND trim(street) <> '' GROUP BY 1, 2) WHERE rn <= 5"
)
