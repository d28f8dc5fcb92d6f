"""Micro-loan reports.

The raw export is cleaned once (rows whose posting date ``dt`` is a real
calendar date) and every report reads the clean rows. Reports that group by
country, region or sector aggregate the loans per key *before* joining the
place table, so the loan table is scanned once and only one row per key and
task crosses the shuffle; the joins then run on key-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import date_epoch_seconds, leading_date, offset_timestamp_epoch_seconds
from quarry.functions.text import count_list_entries
from quarry.operators.aggregates import count_by, missing_counts, sum_by, table_profile
from quarry.operators.cleaning import invalid_date_rows, keep_valid_dates
from quarry.operators.joins import distinct_pairs
from quarry.operators.quantiles import approx_median_by, mean_median_by
from quarry.session import fresh_name, fresh_path
from quarry.sources.sinks import save_table
from quarry.sources.tables import load, read_table

# ---------------------------------------------------------------- building blocks


def clean_loans(raw: DataFrame) -> DataFrame:
    """Loan rows with a valid posting date ``dt``; all columns unchanged."""
    return keep_valid_dates(raw, "dt")


def posting_date() -> F.Column:
    """The calendar date a clean row's ``dt`` denotes."""
    return leading_date(F.col("dt"))


def _female() -> F.Column:
    return count_list_entries(F.col("borrower_genders"), "female")


def _male() -> F.Column:
    return count_list_entries(F.col("borrower_genders"), "male")


def _region_pairs(regions: DataFrame) -> DataFrame:
    return distinct_pairs(regions, "country", "world_region")


def _by_country_then_region(per_country: DataFrame, regions: DataFrame, fan_out: bool) -> DataFrame:
    """Join per-country loan aggregates to world regions.

    Without ``fan_out`` each distinct (country, world_region) pair matches
    once. With it every place row of the country matches, which is the same
    as weighting the country's aggregates by its number of place rows per
    region (``_w``); that weight is computed on the small place table instead
    of repeating loan rows.
    """
    if fan_out:
        places = regions.where(F.col("country").isNotNull()).groupBy("country", "world_region").agg(
            F.count(F.lit(1)).alias("_w")
        )
    else:
        places = _region_pairs(regions).withColumn("_w", F.lit(1).cast("long"))
    return per_country.join(places, "country")


# ---------------------------------------------------------------- reports over the clean loans


def loan_profile(clean: DataFrame) -> DataFrame:
    """One row: clean row count, first and last posting date, smallest and largest loan amount."""
    return table_profile(clean, posting_date(), "loan_amount")


def loan_missing_counts(clean: DataFrame) -> DataFrame:
    """Per column of the clean loans, how many values are NULL and how many are the empty string."""
    return missing_counts(clean)


def loan_epoch_seconds(clean: DataFrame) -> DataFrame:
    """Per clean row: the posting date and the posted, disbursed and funded times as Unix seconds
    (NULL when unparsable)."""
    return clean.select(
        "loan_id",
        date_epoch_seconds(posting_date()).alias("dt_unix"),
        offset_timestamp_epoch_seconds(F.col("posted_time")).alias("posted_time_unix"),
        offset_timestamp_epoch_seconds(F.col("disbursed_time")).alias("disbursed_time_unix"),
        offset_timestamp_epoch_seconds(F.col("funded_time")).alias("funded_time_unix"),
    )


def loans_by_country(clean: DataFrame) -> DataFrame:
    """Clean loan rows per country, most first."""
    return count_by(clean, "country", "loans_num").orderBy(F.col("loans_num").desc(), F.col("country"))


def loans_by_region(clean: DataFrame, regions: DataFrame, fan_out: bool = False) -> DataFrame:
    """Clean loans per world region, each loan matched once per distinct (country, world region)
    pair; with ``fan_out`` once per place row of its country instead."""
    per_country = count_by(clean, "country", "_n")
    joined = _by_country_then_region(per_country, regions, fan_out)
    return (
        joined.groupBy("world_region")
        .agg(F.sum(F.col("_n") * F.col("_w")).alias("loans_num"))
        .orderBy(F.col("loans_num").desc(), F.col("world_region"))
    )


def loans_by_region_fan_out(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Loans per world region, counted once per place row of the loan's country."""
    return loans_by_region(clean, regions, fan_out=True)


def loan_sum_by_region(clean: DataFrame, regions: DataFrame, fan_out: bool = False) -> DataFrame:
    """Loan volume per world region, through distinct (country, world region) pairs; with
    ``fan_out`` once per place row of the country."""
    per_country = sum_by(clean, "country", "loan_amount", "_s")
    joined = _by_country_then_region(per_country, regions, fan_out)
    return (
        joined.groupBy("world_region")
        .agg(F.sum(F.col("_s") * F.col("_w")).alias("loan_sum"))
        .orderBy(F.col("loan_sum").desc(), F.col("world_region"))
    )


def loan_sum_by_region_fan_out(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Loan volume per world region, added once per place row of the loan's country."""
    return loan_sum_by_region(clean, regions, fan_out=True)


def loan_region_sector_summary(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Loan count and volume per (world region, sector), loans matched through distinct country
    pairs."""
    per_key = clean.groupBy("country", "sector").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("loan_amount").alias("_s")
    )
    joined = _by_country_then_region(per_key, regions, fan_out=False)
    return joined.groupBy("world_region", "sector").agg(
        F.sum("_n").alias("loans_num"), F.sum("_s").cast("double").alias("loan_sum")
    )


def borrower_gender_totals(clean: DataFrame) -> DataFrame:
    """One row: female and male entries over all clean borrower lists."""
    return clean.agg(
        F.coalesce(F.sum(_female()), F.lit(0)).cast("long").alias("female_num"),
        F.coalesce(F.sum(_male()), F.lit(0)).cast("long").alias("male_num"),
    )


def female_majority_countries(clean: DataFrame) -> DataFrame:
    """Countries listing strictly more female than male borrowers, with the female share,
    highest first."""
    per_country = clean.groupBy("country").agg(
        F.coalesce(F.sum(_female()), F.lit(0)).alias("_f"), F.coalesce(F.sum(_male()), F.lit(0)).alias("_m")
    )
    return (
        per_country.where(F.col("_f") > F.col("_m"))
        .select("country", (F.col("_f") / (F.col("_f") + F.col("_m"))).cast("double").alias("female_ratio"))
        .orderBy(F.col("female_ratio").desc(), F.col("country"))
    )


def loan_gender_counts(clean: DataFrame) -> DataFrame:
    """Per clean row: its female and male borrower entries (NULL for a NULL list)."""
    return clean.select(
        "loan_id", _female().cast("int").alias("female_num"), _male().cast("int").alias("male_num")
    )


def loan_sum_by_sector(clean: DataFrame) -> DataFrame:
    """Loan volume per sector, largest first."""
    return sum_by(clean, "sector", "loan_amount", "loan_sum").orderBy(F.col("loan_sum").desc(), F.col("sector"))


def loan_mean_median_by_sector(clean: DataFrame) -> DataFrame:
    """Mean amount and exact interpolated median of whole-number amounts.

    The median runs on a histogram of distinct (sector, amount) pairs, so a
    sector holding a third of all loans never lands in a single task.
    """
    whole = F.col("loan_amount") - F.col("loan_amount") % 1  # keeps amounts that fit no integer type
    return mean_median_by(clean, "sector", "loan_amount", whole, "loan_avg", "loan_median").orderBy(
        F.col("loan_avg").desc(), F.col("sector")
    )


def loan_median_by_sector_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median loan amount per sector from a mergeable quantile sketch, for tables
    too large for an exact median."""
    return approx_median_by(clean, "sector", "loan_amount", out="loan_median_approx", accuracy=accuracy)


def loan_monthly_volume(clean: DataFrame) -> DataFrame:
    """Loans and volume per calendar month of posting."""
    return clean.groupBy(F.trunc(posting_date(), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("loans_num"), F.sum("loan_amount").cast("double").alias("loan_sum")
    )


def funding_delay_by_sector(clean: DataFrame) -> DataFrame:
    """Hours from posting to full funding per sector: count, mean, exact median."""
    posted = offset_timestamp_epoch_seconds(F.col("posted_time"))
    funded = offset_timestamp_epoch_seconds(F.col("funded_time"))
    delays = clean.select("sector", ((funded - posted) / F.lit(3600.0)).alias("_hours"))
    return mean_median_by(delays, "sector", "_hours", mean="mean_hours", median="median_hours", count="funded_loans")


def loan_country_report(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Per country: loans, volume, borrower genders and its world regions."""
    per_country = clean.groupBy("country").agg(
        F.count(F.lit(1)).alias("loans_num"),
        F.sum("loan_amount").cast("double").alias("loan_sum"),
        F.coalesce(F.sum(_female()), F.lit(0)).cast("long").alias("female_num"),
        F.coalesce(F.sum(_male()), F.lit(0)).cast("long").alias("male_num"),
    )
    region_lists = (
        regions.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.array_sort(F.collect_set("world_region")).alias("world_regions"))
    )
    return per_country.join(region_lists, "country", "left").select(
        "country",
        "loans_num",
        "loan_sum",
        "female_num",
        "male_num",
        F.coalesce(F.col("world_regions"), F.array().cast("array<string>")).alias("world_regions"),
    )


def loan_partner_report(clean: DataFrame) -> DataFrame:
    """Per field partner (NULL is its own group): loans, volume, and the mean
    hours from posting to full funding over loans where both times parse."""
    posted = offset_timestamp_epoch_seconds(F.col("posted_time"))
    funded = offset_timestamp_epoch_seconds(F.col("funded_time"))
    return clean.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("loans_num"),
        F.sum("loan_amount").cast("double").alias("loan_sum"),
        F.avg((funded - posted) / F.lit(3600.0)).alias("mean_funding_hours"),
    )


def repayment_interval_mix(clean: DataFrame) -> DataFrame:
    """Per sector and posting year, each repayment interval's loans and share.

    The share divides by the (sector, year) total with a window over the
    already aggregated rows, so no raw rows are regrouped.
    """
    counts = clean.groupBy(
        "sector", F.year(posting_date()).alias("year"), "repayment_interval"
    ).agg(F.count(F.lit(1)).alias("loans_num"))
    total = F.sum("loans_num").over(Window.partitionBy("sector", "year"))
    return counts.select(
        "sector", "year", "repayment_interval", "loans_num", (F.col("loans_num") / total).alias("share")
    )


def lender_count_by_country(clean: DataFrame) -> DataFrame:
    """Per country: loans with a lender count, their mean and exact median number
    of lenders, as a measure of how widely loans are funded."""
    return mean_median_by(
        clean, "country", "lender_count", mean="mean_lenders", median="median_lenders", count="loans_num"
    )


def loan_term_by_activity(clean: DataFrame) -> DataFrame:
    """Per activity: loans, mean and exact median term in months, to see which
    loan purposes run longest."""
    return mean_median_by(
        clean, "activity", "term_in_months", mean="mean_term", median="median_term", count="loans_num"
    )


def lender_concentration(clean: DataFrame) -> DataFrame:
    """Per field partner (NULL is its own group): loans, and the share of them
    funded by a single lender, to spot partners relying on few lenders."""
    return clean.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("loans_num"),
        F.avg((F.col("lender_count") == 1).cast("double")).alias("single_lender_share"),
    )


def lending_by_place(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Every place (country and region) of either table: whether it is listed, its
    mean poverty index, and its loans and their sum; the poorest places first."""
    place = ["country", "region"]
    listed = regions.dropna(subset=place).groupBy(*place).agg(F.lit(True).alias("listed"), F.avg("mpi").alias("mpi"))
    lent = clean.dropna(subset=place).groupBy(*place).agg(F.count(F.lit(1)).alias("loans_num"), F.sum("loan_amount").alias("loan_sum"))
    return (
        listed.join(lent, place, "full")
        .select(
            *place,
            F.coalesce("listed", F.lit(False)).alias("listed"),
            "mpi",
            F.coalesce("loans_num", F.lit(0).cast("long")).alias("loans_num"),
            F.coalesce("loan_sum", F.lit(0.0)).alias("loan_sum"),
        )
        .orderBy(F.col("mpi").desc_nulls_last(), "loans_num", *place)
    )


def current_loans(clean: DataFrame) -> DataFrame:
    """One whole row per ``loan_id``: that with the highest lender count (among
    equals the largest by the other columns, so that reruns agree)."""
    order = ["lender_count", *[c for c in clean.columns if c != "lender_count"]]
    newest = clean.groupBy("loan_id").agg(F.max(F.struct(*order)).alias("row"))
    return newest.select(*[F.col("row")[c].alias(c) for c in clean.columns])


def loan_invalid_dates(raw: DataFrame) -> DataFrame:
    """The rows cleaning drops, with why: 'null', 'empty' or 'invalid'."""
    return invalid_date_rows(raw, "dt", keep=["loan_id"])


# ---------------------------------------------------------------- the cleaning job


def build_clean_loan_table(spark: SparkSession, source_table: str, target_table: str, path: str | None = None) -> DataFrame:
    """Read the raw loan table from the catalog, keep valid rows and store them
    as the new table ``target_table`` (fails if it exists)."""
    save_table(clean_loans(read_table(spark, source_table)), target_table, path)
    return read_table(spark, target_table)


def build_current_loan_table(spark: SparkSession, source_table: str, target_table: str, path: str | None = None) -> DataFrame:
    """Read the raw loan table from the catalog and store the current row of each
    valid loan as the new table ``target_table`` (fails if it exists)."""
    save_table(current_loans(clean_loans(read_table(spark, source_table))), target_table, path)
    return read_table(spark, target_table)


def loan_reports(clean: DataFrame, regions: DataFrame) -> dict[str, DataFrame]:
    """Every loan report over one clean table, by name."""
    return {
        "loan_profile": loan_profile(clean),
        "loan_missing_counts": loan_missing_counts(clean),
        "loans_by_country": loans_by_country(clean),
        "loans_by_region": loans_by_region(clean, regions),
        "loans_by_region_fan_out": loans_by_region_fan_out(clean, regions),
        "borrower_gender_totals": borrower_gender_totals(clean),
        "female_majority_countries": female_majority_countries(clean),
        "loan_sum_by_sector": loan_sum_by_sector(clean),
        "loan_mean_median_by_sector": loan_mean_median_by_sector(clean),
        "loan_sum_by_region": loan_sum_by_region(clean, regions),
        "loan_sum_by_region_fan_out": loan_sum_by_region_fan_out(clean, regions),
        "loan_region_sector_summary": loan_region_sector_summary(clean, regions),
        "loan_monthly_volume": loan_monthly_volume(clean),
        "funding_delay_by_sector": funding_delay_by_sector(clean),
        "loan_country_report": loan_country_report(clean, regions),
        "loan_partner_report": loan_partner_report(clean),
        "repayment_interval_mix": repayment_interval_mix(clean),
        "lender_count_by_country": lender_count_by_country(clean),
        "loan_term_by_activity": loan_term_by_activity(clean),
        "lender_concentration": lender_concentration(clean),
        "lending_by_place": lending_by_place(clean, regions),
    }


def loan_reports_job(
    spark: SparkSession,
    source_table: str,
    regions_table: str,
    clean_table: str,
    out_dir: str,
    clean_path: str | None = None,
) -> None:
    """The whole loan job: store the clean table once, then write every report
    as a Parquet folder under ``out_dir`` (none of which may exist yet).

    The reports read the stored clean table, so the date checks run once and
    each report scans only the columns it needs.
    """
    clean = build_clean_loan_table(spark, source_table, clean_table, clean_path)
    regions = read_table(spark, regions_table)
    for name, report in loan_reports(clean, regions).items():
        report.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")


# ---------------------------------------------------------------- (spark, base_dir) entry points


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_loans(load(spark, base_dir, "loans"))


def _regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "region_locations")


def loan_clean_table_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    source = fresh_name("loans_raw")
    load(spark, base_dir, "loans").createOrReplaceTempView(source)
    target = fresh_name("loans_clean")
    return build_clean_loan_table(spark, source, target, fresh_path(spark, target))


def loan_current_table_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    source = fresh_name("loans_raw")
    load(spark, base_dir, "loans").createOrReplaceTempView(source)
    target = fresh_name("loans_current")
    return build_current_loan_table(spark, source, target, fresh_path(spark, target))


def lending_by_place_from_tables(spark, base_dir):
    return lending_by_place(_clean(spark, base_dir), _regions(spark, base_dir))


def loan_profile_from_tables(spark, base_dir):
    return loan_profile(_clean(spark, base_dir))


def loan_missing_counts_from_tables(spark, base_dir):
    return loan_missing_counts(_clean(spark, base_dir))


def loan_epoch_seconds_from_tables(spark, base_dir):
    return loan_epoch_seconds(_clean(spark, base_dir))


def loans_by_country_from_tables(spark, base_dir):
    return loans_by_country(_clean(spark, base_dir))


def loans_by_region_from_tables(spark, base_dir):
    return loans_by_region(_clean(spark, base_dir), _regions(spark, base_dir))


def loans_by_region_fan_out_from_tables(spark, base_dir):
    return loans_by_region_fan_out(_clean(spark, base_dir), _regions(spark, base_dir))


def borrower_gender_totals_from_tables(spark, base_dir):
    return borrower_gender_totals(_clean(spark, base_dir))


def female_majority_countries_from_tables(spark, base_dir):
    return female_majority_countries(_clean(spark, base_dir))


def loan_gender_counts_from_tables(spark, base_dir):
    return loan_gender_counts(_clean(spark, base_dir))


def loan_sum_by_sector_from_tables(spark, base_dir):
    return loan_sum_by_sector(_clean(spark, base_dir))


def loan_mean_median_by_sector_from_tables(spark, base_dir):
    return loan_mean_median_by_sector(_clean(spark, base_dir))


def loan_median_by_sector_approx_from_tables(spark, base_dir):
    return loan_median_by_sector_approx(_clean(spark, base_dir))


def loan_sum_by_region_from_tables(spark, base_dir):
    return loan_sum_by_region(_clean(spark, base_dir), _regions(spark, base_dir))


def loan_sum_by_region_fan_out_from_tables(spark, base_dir):
    return loan_sum_by_region_fan_out(_clean(spark, base_dir), _regions(spark, base_dir))


def loan_region_sector_summary_from_tables(spark, base_dir):
    return loan_region_sector_summary(_clean(spark, base_dir), _regions(spark, base_dir))


def loan_monthly_volume_from_tables(spark, base_dir):
    return loan_monthly_volume(_clean(spark, base_dir))


def funding_delay_by_sector_from_tables(spark, base_dir):
    return funding_delay_by_sector(_clean(spark, base_dir))


def loan_country_report_from_tables(spark, base_dir):
    return loan_country_report(_clean(spark, base_dir), _regions(spark, base_dir))


def loan_partner_report_from_tables(spark, base_dir):
    return loan_partner_report(_clean(spark, base_dir))


def repayment_interval_mix_from_tables(spark, base_dir):
    return repayment_interval_mix(_clean(spark, base_dir))


def lender_count_by_country_from_tables(spark, base_dir):
    return lender_count_by_country(_clean(spark, base_dir))


def loan_term_by_activity_from_tables(spark, base_dir):
    return loan_term_by_activity(_clean(spark, base_dir))


def lender_concentration_from_tables(spark, base_dir):
    return lender_concentration(_clean(spark, base_dir))


def loan_invalid_dates_from_tables(spark, base_dir):
    return loan_invalid_dates(load(spark, base_dir, "loans"))


# ---------------------------------------------------------------- the same reports in SQL
#
# Stated over tables ``loans`` and ``region_locations``; the tests run them
# in DuckDB and compare the results with the DataFrame reports.

_DT = r"regexp_replace(dt, '^\s+|\s+$', '', 'g')"
_POSTING_DATE_SQL = f"CAST(try_strptime(substr({_DT}, 1, 10), '%Y-%m-%d') AS DATE)"
_VALID_DT_SQL = (
    f"regexp_matches({_DT}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]|$)') "
    f"AND try_strptime(substr({_DT}, 1, 10), '%Y-%m-%d') IS NOT NULL"
)
CLEAN_LOANS_SQL = f"SELECT * FROM loans WHERE {_VALID_DT_SQL}"
_WITH_CLEAN = f"WITH clean AS ({CLEAN_LOANS_SQL})\n"
_PAIRS = (
    "pairs AS (SELECT DISTINCT country, world_region FROM region_locations "
    "WHERE country IS NOT NULL AND world_region IS NOT NULL)"
)


def _offset_epoch_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN CAST(epoch(try_strptime({c}, '%Y-%m-%d %H:%M:%S%z')) AS BIGINT) END"
    )


def _entries_sql(word: str) -> str:
    return f"len(list_filter(string_split(borrower_genders, ','), lambda x: trim(x) = '{word}'))"


# Column names and whether each holds strings, in table order.
LOAN_COLUMNS = [
    ("loan_id", False), ("funded_amount", False), ("loan_amount", False), ("activity", True),
    ("sector", True), ("use", True), ("country_code", True), ("country", True), ("region", True),
    ("currency", True), ("partner_id", False), ("posted_time", True), ("disbursed_time", True),
    ("funded_time", True), ("term_in_months", False), ("lender_count", False), ("tags", True),
    ("borrower_genders", True), ("repayment_interval", True), ("dt", True),
]

LOAN_CLEAN_TABLE_SQL = _WITH_CLEAN + "SELECT * FROM clean"

LOAN_PROFILE_SQL = _WITH_CLEAN + (
    f"SELECT count(*) AS rows_count, min({_POSTING_DATE_SQL}) AS min_date, max({_POSTING_DATE_SQL}) AS max_date, "
    "min(loan_amount) AS min_amount, max(loan_amount) AS max_amount FROM clean"
)

LOAN_MISSING_COUNTS_SQL = _WITH_CLEAN + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE \"{name}\" IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE \"{name}\" = '')" if is_text else "CAST(0 AS BIGINT)")
    + " AS empty_count FROM clean"
    for name, is_text in LOAN_COLUMNS
)

LOAN_EPOCH_SECONDS_SQL = _WITH_CLEAN + (
    f"SELECT loan_id, CAST(epoch(CAST({_POSTING_DATE_SQL} AS TIMESTAMP)) AS BIGINT) AS dt_unix, "
    f"{_offset_epoch_sql('posted_time')} AS posted_time_unix, "
    f"{_offset_epoch_sql('disbursed_time')} AS disbursed_time_unix, "
    f"{_offset_epoch_sql('funded_time')} AS funded_time_unix FROM clean"
)

LOANS_BY_COUNTRY_SQL = _WITH_CLEAN + (
    "SELECT country, count(*) AS loans_num FROM clean GROUP BY country ORDER BY loans_num DESC, country"
)

LOANS_BY_REGION_SQL = f"WITH clean AS ({CLEAN_LOANS_SQL}), {_PAIRS}\n" + (
    "SELECT world_region, count(*) AS loans_num FROM clean JOIN pairs USING (country) "
    "GROUP BY world_region ORDER BY loans_num DESC, world_region"
)

LOANS_BY_REGION_FAN_OUT_SQL = _WITH_CLEAN + (
    "SELECT r.world_region, count(*) AS loans_num FROM clean JOIN region_locations r ON clean.country = r.country "
    "GROUP BY r.world_region ORDER BY loans_num DESC, r.world_region"
)

BORROWER_GENDER_TOTALS_SQL = _WITH_CLEAN + (
    f"SELECT CAST(coalesce(sum({_entries_sql('female')}), 0) AS BIGINT) AS female_num, "
    f"CAST(coalesce(sum({_entries_sql('male')}), 0) AS BIGINT) AS male_num FROM clean"
)

FEMALE_MAJORITY_COUNTRIES_SQL = _WITH_CLEAN + (
    f"SELECT country, f / (f + m) AS female_ratio FROM (SELECT country, "
    f"CAST(coalesce(sum({_entries_sql('female')}), 0) AS DOUBLE) AS f, "
    f"CAST(coalesce(sum({_entries_sql('male')}), 0) AS DOUBLE) AS m FROM clean GROUP BY country) "
    "WHERE f > m ORDER BY female_ratio DESC, country"
)

LOAN_GENDER_COUNTS_SQL = _WITH_CLEAN + (
    f"SELECT loan_id, CAST({_entries_sql('female')} AS INTEGER) AS female_num, "
    f"CAST({_entries_sql('male')} AS INTEGER) AS male_num FROM clean"
)

LOAN_SUM_BY_SECTOR_SQL = _WITH_CLEAN + (
    "SELECT sector, sum(loan_amount) AS loan_sum FROM clean GROUP BY sector ORDER BY loan_sum DESC, sector"
)

LOAN_MEAN_MEDIAN_BY_SECTOR_SQL = _WITH_CLEAN + (
    "SELECT sector, avg(loan_amount) AS loan_avg, "
    "quantile_cont(CAST(trunc(loan_amount) AS DOUBLE), 0.5) AS loan_median "
    "FROM clean WHERE loan_amount IS NOT NULL GROUP BY sector ORDER BY loan_avg DESC, sector"
)

LOAN_SUM_BY_REGION_SQL = f"WITH clean AS ({CLEAN_LOANS_SQL}), {_PAIRS}\n" + (
    "SELECT world_region, sum(loan_amount) AS loan_sum FROM clean JOIN pairs USING (country) "
    "GROUP BY world_region ORDER BY loan_sum DESC, world_region"
)

LOAN_SUM_BY_REGION_FAN_OUT_SQL = _WITH_CLEAN + (
    "SELECT r.world_region, sum(loan_amount) AS loan_sum FROM clean JOIN region_locations r "
    "ON clean.country = r.country GROUP BY r.world_region ORDER BY loan_sum DESC, r.world_region"
)

LOAN_REGION_SECTOR_SUMMARY_SQL = f"WITH clean AS ({CLEAN_LOANS_SQL}), {_PAIRS}\n" + (
    "SELECT world_region, sector, count(*) AS loans_num, sum(loan_amount) AS loan_sum "
    "FROM clean JOIN pairs USING (country) GROUP BY world_region, sector"
)

LOAN_MONTHLY_VOLUME_SQL = _WITH_CLEAN + (
    f"SELECT CAST(date_trunc('month', {_POSTING_DATE_SQL}) AS DATE) AS month_start, count(*) AS loans_num, "
    "sum(loan_amount) AS loan_sum FROM clean GROUP BY 1"
)

FUNDING_DELAY_BY_SECTOR_SQL = _WITH_CLEAN + (
    "SELECT sector, count(*) AS funded_loans, avg(h) AS mean_hours, quantile_cont(h, 0.5) AS median_hours FROM ("
    f"SELECT sector, ({_offset_epoch_sql('funded_time')} - {_offset_epoch_sql('posted_time')}) / 3600.0 AS h "
    "FROM clean) WHERE h IS NOT NULL GROUP BY sector"
)

LOAN_COUNTRY_REPORT_SQL = _WITH_CLEAN + (
    ", per AS (SELECT country, count(*) AS loans_num, sum(loan_amount) AS loan_sum, "
    f"CAST(coalesce(sum({_entries_sql('female')}), 0) AS BIGINT) AS female_num, "
    f"CAST(coalesce(sum({_entries_sql('male')}), 0) AS BIGINT) AS male_num FROM clean GROUP BY country), "
    "regs AS (SELECT country, list_sort(list(DISTINCT world_region) FILTER (WHERE world_region IS NOT NULL)) "
    "AS world_regions FROM region_locations WHERE country IS NOT NULL GROUP BY country) "
    "SELECT per.country, loans_num, loan_sum, female_num, male_num, "
    "coalesce(regs.world_regions, CAST([] AS VARCHAR[])) AS world_regions FROM per LEFT JOIN regs USING (country)"
)

LOAN_INVALID_DATES_SQL = (
    f"SELECT loan_id, dt, CASE WHEN dt IS NULL THEN 'null' WHEN {_DT} = '' THEN 'empty' ELSE 'invalid' END AS reason "
    f"FROM loans WHERE NOT coalesce({_VALID_DT_SQL}, false)"
)

LOAN_PARTNER_REPORT_SQL = _WITH_CLEAN + (
    "SELECT partner_id, count(*) AS loans_num, sum(loan_amount) AS loan_sum, "
    f"avg(({_offset_epoch_sql('funded_time')} - {_offset_epoch_sql('posted_time')}) / 3600.0) AS mean_funding_hours "
    "FROM clean GROUP BY partner_id"
)

REPAYMENT_INTERVAL_MIX_SQL = _WITH_CLEAN + (
    f"SELECT sector, CAST(year({_POSTING_DATE_SQL}) AS INTEGER) AS year, repayment_interval, count(*) AS loans_num, "
    "count(*) / sum(count(*)) OVER (PARTITION BY sector, year) AS share "
    "FROM clean GROUP BY sector, 2, repayment_interval"
)

LENDER_COUNT_BY_COUNTRY_SQL = _WITH_CLEAN + (
    "SELECT country, count(lender_count) AS loans_num, avg(lender_count) AS mean_lenders, "
    "quantile_cont(CAST(lender_count AS DOUBLE), 0.5) AS median_lenders FROM clean "
    "WHERE lender_count IS NOT NULL GROUP BY country"
)

LOAN_TERM_BY_ACTIVITY_SQL = _WITH_CLEAN + (
    "SELECT activity, count(term_in_months) AS loans_num, avg(term_in_months) AS mean_term, "
    "quantile_cont(CAST(term_in_months AS DOUBLE), 0.5) AS median_term FROM clean "
    "WHERE term_in_months IS NOT NULL GROUP BY activity"
)

LENDER_CONCENTRATION_SQL = _WITH_CLEAN + (
    "SELECT partner_id, count(*) AS loans_num, avg(CAST(lender_count = 1 AS DOUBLE)) AS single_lender_share "
    "FROM clean GROUP BY partner_id"
)

LENDING_BY_PLACE_SQL = _WITH_CLEAN + (
    ", listed AS (SELECT country, region, avg(mpi) AS mpi FROM region_locations WHERE country IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2), "
    "lent AS (SELECT country, region, count(*) AS n, sum(loan_amount) AS s FROM clean WHERE country IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2) "
    "SELECT coalesce(p.country, l.country) AS country, coalesce(p.region, l.region) AS region, p.country IS NOT NULL AS listed, mpi, "
    "coalesce(n, 0) AS loans_num, coalesce(s, 0.0) AS loan_sum FROM listed p FULL JOIN lent l ON p.country = l.country AND p.region = l.region "
    "ORDER BY mpi DESC NULLS LAST, loans_num, 1, 2"
)
