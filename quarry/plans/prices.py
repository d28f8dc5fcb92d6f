"""Daily share-price reports: price range, day-over-day gain, and pairwise
correlation of tickers, plus the three-line leaderboard that names the
leaders of each.

Every report reads only complete rows. Day-over-day work joins on
``(name, date)``. Pair correlations group tickers into blocks and multiply the
matrices of each pair of blocks, slice of days by slice of days (see
``pair_correlation_blocked``), so no aligned pair rows are shuffled;
the aligned rows themselves, when asked for, come from a join on the date
and a group of first tickers (see ``align_pairs``), so a busy day is split too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.cleaning import complete_rows, incomplete_rows
from quarry.operators.components import connected_components
from quarry.operators.joins import with_previous_day
from quarry.operators.ranking import top_k
from quarry.operators.series import align_pairs, daily_max, daily_returns, densify_daily, pair_correlation_blocked
from quarry.session import fresh_path
from quarry.sources.sinks import write_text
from quarry.sources.tables import PRICE_SCHEMA, load, read_prices_csv

PRICE_COLUMNS = [f.name for f in PRICE_SCHEMA.fields]


def prices_complete_rows(prices: DataFrame) -> DataFrame:
    """Rows with all seven fields present and a non-empty name."""
    return complete_rows(prices, PRICE_COLUMNS)


def price_incomplete_rows(prices: DataFrame) -> DataFrame:
    """Rows the price reports drop because a field is missing, unchanged."""
    return incomplete_rows(prices, PRICE_COLUMNS)


def price_range(complete: DataFrame, zero_seeded: bool = False) -> DataFrame:
    """``max(high) - min(low)`` per name, widest first.

    ``zero_seeded`` starts both extremes at zero, as a running min/max seeded
    with 0 would: ``greatest(max(high), 0) - least(min(low), 0)``.
    """
    hi, lo = F.max("high"), F.min("low")
    spread = F.greatest(hi, F.lit(0.0)) - F.least(lo, F.lit(0.0)) if zero_seeded else hi - lo
    return (
        complete.groupBy("name")
        .agg(spread.alias("price_range"))
        .orderBy(F.col("price_range").desc(), F.col("name"))
    )


def price_range_zero_seeded(complete: DataFrame) -> DataFrame:
    """Price range with both extremes seeded at zero (for positive prices, the highest high)."""
    return price_range(complete, zero_seeded=True)


def previous_day_pairs(complete: DataFrame) -> DataFrame:
    """Each row with its ticker's close one calendar day earlier (every combination)."""
    return with_previous_day(
        complete.select("name", "trade_date", "close"), "name", "trade_date", "close", prev="prev_close"
    ).select("name", "trade_date", "close", "prev_close")


def max_daily_gain(complete: DataFrame, shifted_divisor: bool = False) -> DataFrame:
    """Largest ``close / previous close - 1`` per name, largest first.

    ``shifted_divisor`` uses ``close / (previous close - 1)`` instead. Pairs
    whose divisor is zero have no gain; names without any gain are absent.
    Repeated rows of a day form every combination, but only a day's outermost
    closes, and its outermost divisors of either sign, can give the largest gain,
    so each day is reduced to those before the join.
    """
    divisor = F.col("close") - F.lit(1.0) if shifted_divisor else F.col("close")
    above, below = F.when(divisor > 0, divisor), F.when(divisor < 0, divisor)
    days = complete.groupBy("name", "trade_date").agg(
        F.array(F.min("close"), F.max("close")).alias("closes"),
        F.array(F.min(above), F.max(above), F.min(below), F.max(below)).alias("divisors"),
    )
    before = days.select("name", F.date_add("trade_date", 1).alias("trade_date"), "divisors")
    ratios = [F.try_divide(F.col("closes")[i], F.col("divisors")[j]) for i in range(2) for j in range(4)]
    gain = F.greatest(*ratios) if shifted_divisor else F.greatest(*ratios) - F.lit(1.0)
    return (
        days.select("name", "trade_date", "closes").join(before, ["name", "trade_date"])
        .groupBy("name")
        .agg(F.max(gain).alias("max_gain"))
        .where(F.col("max_gain").isNotNull())
        .orderBy(F.col("max_gain").desc(), F.col("name"))
    )


def max_daily_gain_shifted_divisor(complete: DataFrame) -> DataFrame:
    """Largest ``close / (previous close - 1)`` per name."""
    return max_daily_gain(complete, shifted_divisor=True)


def densify_daily_close(complete: DataFrame) -> DataFrame:
    """Every ticker on one daily calendar from the first to the last trading day; NULL where no
    price."""
    return densify_daily(complete, "name", "trade_date", "close").select("name", "trade_date", "close")


def daily_closes(complete: DataFrame) -> DataFrame:
    """One close per name and day (the largest); negative closes count as missing."""
    return daily_max(complete, "name", "trade_date", "close").where(F.col("close") >= 0)


def aligned_pairs(complete: DataFrame) -> DataFrame:
    """Every ticker pair ``name_a < name_b`` with both closes on each day both have one."""
    return align_pairs(daily_closes(complete), "name", "trade_date", "close")


def pairwise_correlation(complete: DataFrame) -> DataFrame:
    """Pearson r of closing levels per pair over shared days, highest first."""
    return pair_correlation_blocked(daily_closes(complete), "name", "trade_date", "close").orderBy(
        F.col("r").desc(), F.col("name_a"), F.col("name_b")
    )


def pairwise_return_correlation(complete: DataFrame) -> DataFrame:
    """Pearson r of daily returns per pair, over days both have a return."""
    daily = daily_max(complete, "name", "trade_date", "close")
    returns = daily_returns(daily, "name", "trade_date", "close", out="ret")
    return pair_correlation_blocked(returns, "name", "trade_date", "ret")


def ticker_volatility(complete: DataFrame) -> DataFrame:
    """Per name: days with a daily return, their mean and population
    standard deviation (returns as in ``pairwise_return_correlation``)."""
    daily = daily_max(complete, "name", "trade_date", "close")
    returns = daily_returns(daily, "name", "trade_date", "close", out="ret")
    return returns.groupBy("name").agg(
        F.count(F.lit(1)).alias("return_days"),
        F.avg("ret").alias("mean_return"),
        F.stddev_pop("ret").alias("return_stddev"),
    )


def price_drawdown(complete: DataFrame) -> DataFrame:
    """Per ticker, the largest fall from a running peak close to a later close,
    as a fraction of the peak (days with a positive peak only), and the number
    of trading days.

    The running peak is a window per ticker over its daily closes, one row
    per day, so a window partition is bounded by the calendar, not by the
    number of raw rows.
    """
    daily = daily_max(complete, "name", "trade_date", "close")
    peak = F.max("close").over(
        Window.partitionBy("name").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    )
    falls = daily.select("name", "close", peak.alias("_peak"))
    return falls.groupBy("name").agg(
        F.max(F.when(F.col("_peak") > 0, (F.col("_peak") - F.col("close")) / F.col("_peak"))).alias("max_drawdown"),
        F.count(F.lit(1)).alias("days"),
    )


def ticker_beta(complete: DataFrame) -> DataFrame:
    """Per ticker, the slope of its daily returns on the market return (the
    mean return of all tickers that day), over days with at least two
    returns and a market that moves.

    The market series has one row per day, so Spark can broadcast it by its
    size, and the per-ticker moments aggregate map-side.
    """
    daily = daily_max(complete, "name", "trade_date", "close")
    returns = daily_returns(daily, "name", "trade_date", "close", out="ret")
    market = returns.groupBy("trade_date").agg(F.avg("ret").alias("_mkt"))
    joined = returns.join(market, "trade_date")
    stats = joined.groupBy("name").agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop("ret", "_mkt").alias("_cov"), F.var_pop("_mkt").alias("_var")
    )
    return stats.where((F.col("days") >= 2) & (F.col("_var") > 0)).select(
        "name", (F.col("_cov") / F.col("_var")).alias("beta"), "days"
    )


def monthly_price_bars(complete: DataFrame) -> DataFrame:
    """Per ticker and month: first open, highest high, lowest low, last close,
    volume and trading days. Of repeated rows of a day, the largest values count."""
    daily = complete.groupBy("name", "trade_date").agg(
        F.max("open").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("close").alias("close"), F.max("volume").alias("volume"),
    )
    return daily.groupBy("name", F.trunc("trade_date", "month").alias("month")).agg(
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def correlated_ticker_groups(complete: DataFrame, min_r: float = 0.8) -> DataFrame:
    """Per ticker, the group of tickers that chains of pairs correlated by at
    least ``min_r`` connect: its smallest name and its size."""
    pairs = pairwise_correlation(complete).where(F.col("r") >= min_r)
    groups = connected_components(pairs.select(F.col("name_a").alias("a"), F.col("name_b").alias("b")))
    names = complete.select("name").distinct().join(groups.withColumnRenamed("node", "name"), "name", "left")
    grouped = names.select("name", F.coalesce("component", "name").alias("group_name"))
    sizes = grouped.groupBy("group_name").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_name").select("name", "group_name", "group_size")


def top_price_range(complete: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` widest price ranges, ranked from 1."""
    ranked = top_k(price_range(complete), [F.col("price_range").desc(), F.col("name")], k)
    return ranked.select("rank", "name", "price_range")


def top_daily_gain(complete: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest one-day gains, ranked from 1."""
    ranked = top_k(max_daily_gain(complete), [F.col("max_gain").desc(), F.col("name")], k)
    return ranked.select("rank", "name", "max_gain")


def top_correlated_pairs(complete: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most positively correlated ticker pairs, ranked from 1."""
    order = [F.col("r").desc(), F.col("name_a"), F.col("name_b")]
    return top_k(pairwise_correlation(complete), order, k).select("rank", "name_a", "name_b", "r")


def _line(prefix: str, ranked: DataFrame, label: Column, position: int) -> DataFrame:
    # One line from at most k ranked rows; an empty ranking leaves only the prefix.
    entries = F.array_sort(F.collect_list(F.struct(F.col("rank"), label.alias("label"))))
    return ranked.agg(
        F.lit(position).alias("_pos"),
        F.concat(F.lit(prefix), F.array_join(F.transform(entries, lambda e: e["label"]), ", ")).alias("line"),
    )


def price_leaderboard_lines(complete: DataFrame, k: int = 3) -> DataFrame:
    """Three lines: leaders by price range ('2a'), daily gain ('2b') and
    correlated pairs ('3'), without scores; with a ``_pos`` column for order."""
    pair = F.concat(F.lit("("), F.col("name_a"), F.lit(","), F.col("name_b"), F.lit(")"))
    return (
        _line("2a - ", top_price_range(complete, k), F.col("name"), 1)
        .unionByName(_line("2b - ", top_daily_gain(complete, k), F.col("name"), 2))
        .unionByName(_line("3 - ", top_correlated_pairs(complete, k), pair, 3))
    )


def write_price_leaderboard(complete: DataFrame, out_path: str, k: int = 3) -> None:
    """The three lines as one text file, in the order 2a, 2b, 3; fails if it exists."""
    write_text(price_leaderboard_lines(complete, k), out_path, text_col="line", order_by=["_pos"], single_file=True)


def price_leaderboard_job(spark: SparkSession, prices_csv: str, out_path: str, k: int = 3) -> None:
    """Read a price CSV with its fixed column types, drop incomplete rows and
    write the leaderboard."""
    write_price_leaderboard(prices_complete_rows(read_prices_csv(spark, prices_csv)), out_path, k)


# ---------------------------------------------------------------- (spark, base_dir) entry points


def _complete(spark, base_dir):
    return prices_complete_rows(load(spark, base_dir, "stock_prices"))


def price_leaderboard_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_path(spark, "price-leaderboard")
    write_price_leaderboard(_complete(spark, base_dir), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def prices_complete_rows_from_tables(spark, base_dir):
    return _complete(spark, base_dir)


def price_incomplete_rows_from_tables(spark, base_dir):
    return price_incomplete_rows(load(spark, base_dir, "stock_prices"))


def price_range_from_tables(spark, base_dir):
    return price_range(_complete(spark, base_dir))


def price_range_zero_seeded_from_tables(spark, base_dir):
    return price_range_zero_seeded(_complete(spark, base_dir))


def max_daily_gain_from_tables(spark, base_dir):
    return max_daily_gain(_complete(spark, base_dir))


def max_daily_gain_shifted_divisor_from_tables(spark, base_dir):
    return max_daily_gain_shifted_divisor(_complete(spark, base_dir))


def previous_day_pairs_from_tables(spark, base_dir):
    return previous_day_pairs(_complete(spark, base_dir))


def densify_daily_close_from_tables(spark, base_dir):
    return densify_daily_close(_complete(spark, base_dir))


def aligned_pairs_from_tables(spark, base_dir):
    return aligned_pairs(_complete(spark, base_dir))


def pairwise_correlation_from_tables(spark, base_dir):
    return pairwise_correlation(_complete(spark, base_dir))


def pairwise_return_correlation_from_tables(spark, base_dir):
    return pairwise_return_correlation(_complete(spark, base_dir))


def ticker_volatility_from_tables(spark, base_dir):
    return ticker_volatility(_complete(spark, base_dir))


def price_drawdown_from_tables(spark, base_dir):
    return price_drawdown(_complete(spark, base_dir))


def ticker_beta_from_tables(spark, base_dir):
    return ticker_beta(_complete(spark, base_dir))


def monthly_price_bars_from_tables(spark, base_dir):
    return monthly_price_bars(_complete(spark, base_dir))


def correlated_ticker_groups_from_tables(spark, base_dir):
    return correlated_ticker_groups(_complete(spark, base_dir))


def top_price_range_from_tables(spark, base_dir):
    return top_price_range(_complete(spark, base_dir))


def top_daily_gain_from_tables(spark, base_dir):
    return top_daily_gain(_complete(spark, base_dir))


def top_correlated_pairs_from_tables(spark, base_dir):
    return top_correlated_pairs(_complete(spark, base_dir))


# ---------------------------------------------------------------- the same reports in SQL
#
# Stated over the table ``stock_prices``.

PRICES_COMPLETE_ROWS_SQL = (
    "SELECT * FROM stock_prices WHERE trade_date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL "
    "AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND name IS NOT NULL AND name <> ''"
)
PRICE_INCOMPLETE_ROWS_SQL = (
    "SELECT * FROM stock_prices WHERE NOT coalesce(trade_date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL "
    "AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND name IS NOT NULL AND name <> '', false)"
)
_WITH_COMPLETE = f"WITH complete AS ({PRICES_COMPLETE_ROWS_SQL})\n"

PRICE_RANGE_SQL = _WITH_COMPLETE + (
    "SELECT name, max(high) - min(low) AS price_range FROM complete GROUP BY name ORDER BY price_range DESC, name"
)
PRICE_RANGE_ZERO_SEEDED_SQL = _WITH_COMPLETE + (
    "SELECT name, greatest(max(high), 0.0) - least(min(low), 0.0) AS price_range FROM complete "
    "GROUP BY name ORDER BY price_range DESC, name"
)
PREVIOUS_DAY_PAIRS_SQL = _WITH_COMPLETE + (
    "SELECT r.name, r.trade_date, r.close, p.close AS prev_close FROM complete r JOIN complete p "
    "ON r.name = p.name AND p.trade_date = r.trade_date - 1"
)
MAX_DAILY_GAIN_SQL = (
    f"SELECT name, max(close / prev_close - 1) AS max_gain FROM ({PREVIOUS_DAY_PAIRS_SQL}) "
    "WHERE prev_close <> 0 GROUP BY name ORDER BY max_gain DESC, name"
)
MAX_DAILY_GAIN_SHIFTED_DIVISOR_SQL = (
    f"SELECT name, max(close / (prev_close - 1)) AS max_gain FROM ({PREVIOUS_DAY_PAIRS_SQL}) "
    "WHERE prev_close <> 1 GROUP BY name ORDER BY max_gain DESC, name"
)
DENSIFY_DAILY_CLOSE_SQL = _WITH_COMPLETE + (
    ", b AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM complete), "
    "cal AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM b), "
    "names AS (SELECT DISTINCT name FROM complete), "
    "m AS (SELECT name, trade_date, max(close) AS close FROM complete GROUP BY 1, 2) "
    "SELECT n.name, cal.d AS trade_date, m.close FROM names n CROSS JOIN cal "
    "LEFT JOIN m ON m.name = n.name AND m.trade_date = cal.d"
)
_DAILY = ", daily AS (SELECT name, trade_date, max(close) AS close FROM complete GROUP BY 1, 2 HAVING max(close) >= 0)\n"
ALIGNED_PAIRS_SQL = _WITH_COMPLETE + _DAILY + (
    "SELECT a.name AS name_a, b.name AS name_b, a.trade_date, a.close AS close_a, b.close AS close_b "
    "FROM daily a JOIN daily b ON a.trade_date = b.trade_date AND a.name < b.name"
)


def _correlation_sql(aligned_sql: str, x: str, y: str) -> str:
    return (
        f"SELECT name_a, name_b, greatest(-1.0, least(1.0, covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})))) AS r, "
        f"count(*) AS days FROM ({aligned_sql}) GROUP BY name_a, name_b "
        f"HAVING count(*) >= 2 AND var_pop({x}) > 0 AND var_pop({y}) > 0"
    )


PAIRWISE_CORRELATION_SQL = _correlation_sql(ALIGNED_PAIRS_SQL, "close_a", "close_b") + " ORDER BY r DESC, name_a, name_b"
PAIRWISE_RETURN_CORRELATION_SQL = _correlation_sql(
    _WITH_COMPLETE
    + ", daily AS (SELECT name, trade_date, max(close) AS close FROM complete GROUP BY 1, 2), "
    "ret AS (SELECT d.name, d.trade_date, d.close / p.close - 1 AS ret FROM daily d JOIN daily p "
    "ON d.name = p.name AND p.trade_date = d.trade_date - 1 WHERE p.close <> 0) "
    "SELECT a.name AS name_a, b.name AS name_b, a.ret AS ret_a, b.ret AS ret_b FROM ret a JOIN ret b "
    "ON a.trade_date = b.trade_date AND a.name < b.name",
    "ret_a",
    "ret_b",
)
TOP_PRICE_RANGE_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY price_range DESC, name) AS INTEGER) AS rank, name, price_range "
    f"FROM ({PRICE_RANGE_SQL}) ORDER BY rank LIMIT 3"
)
TOP_DAILY_GAIN_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY max_gain DESC, name) AS INTEGER) AS rank, name, max_gain "
    f"FROM ({MAX_DAILY_GAIN_SQL}) ORDER BY rank LIMIT 3"
)
TOP_CORRELATED_PAIRS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY r DESC, name_a, name_b) AS INTEGER) AS rank, name_a, name_b, r "
    f"FROM ({PAIRWISE_CORRELATION_SQL}) ORDER BY rank LIMIT 3"
)
PRICE_LEADERBOARD_SQL = (
    f"SELECT '2a - ' || coalesce((SELECT string_agg(name, ', ' ORDER BY rank) FROM ({TOP_PRICE_RANGE_SQL})), '') AS line "
    f"UNION ALL SELECT '2b - ' || coalesce((SELECT string_agg(name, ', ' ORDER BY rank) FROM ({TOP_DAILY_GAIN_SQL})), '') "
    "UNION ALL SELECT '3 - ' || coalesce((SELECT string_agg('(' || name_a || ',' || name_b || ')', ', ' ORDER BY rank) "
    f"FROM ({TOP_CORRELATED_PAIRS_SQL})), '')"
)
TICKER_VOLATILITY_SQL = _WITH_COMPLETE + (
    ", daily AS (SELECT name, trade_date, max(close) AS close FROM complete GROUP BY 1, 2) "
    "SELECT d.name, count(*) AS return_days, avg(d.close / p.close - 1) AS mean_return, "
    "stddev_pop(d.close / p.close - 1) AS return_stddev FROM daily d JOIN daily p "
    "ON d.name = p.name AND p.trade_date = d.trade_date - 1 WHERE p.close <> 0 GROUP BY d.name"
)
PRICE_DRAWDOWN_SQL = _WITH_COMPLETE + (
    ", daily AS (SELECT name, trade_date, max(close) AS close FROM complete GROUP BY 1, 2), "
    "peaks AS (SELECT name, close, max(close) OVER (PARTITION BY name ORDER BY trade_date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM daily) "
    "SELECT name, max(CASE WHEN peak > 0 THEN (peak - close) / peak END) AS max_drawdown, count(*) AS days "
    "FROM peaks GROUP BY name"
)
TICKER_BETA_SQL = _WITH_COMPLETE + (
    ", daily AS (SELECT name, trade_date, max(close) AS close FROM complete GROUP BY 1, 2), "
    "ret AS (SELECT d.name, d.trade_date, d.close / p.close - 1 AS ret FROM daily d JOIN daily p "
    "ON d.name = p.name AND p.trade_date = d.trade_date - 1 WHERE p.close <> 0), "
    "mkt AS (SELECT trade_date, avg(ret) AS m FROM ret GROUP BY trade_date) "
    "SELECT name, covar_pop(ret, m) / var_pop(m) AS beta, count(*) AS days FROM ret JOIN mkt USING (trade_date) "
    "GROUP BY name HAVING count(*) >= 2 AND var_pop(m) > 0"
)

MONTHLY_PRICE_BARS_SQL = _WITH_COMPLETE + (
    ", daily AS (SELECT name, trade_date, max(open) AS open, max(high) AS high, min(low) AS low, max(close) AS close, "
    "max(volume) AS volume FROM complete GROUP BY 1, 2) "
    "SELECT name, CAST(date_trunc('month', trade_date) AS DATE) AS month, arg_min(open, trade_date) AS open, max(high) AS high, "
    "min(low) AS low, arg_max(close, trade_date) AS close, sum(volume) AS volume, count(*) AS trading_days FROM daily GROUP BY 1, 2"
)

CORRELATED_TICKER_GROUPS_SQL = (
    f"WITH RECURSIVE pairs AS (SELECT name_a, name_b FROM ({PAIRWISE_CORRELATION_SQL}) WHERE r >= 0.8), "
    "links AS (SELECT name_a AS a, name_b AS b FROM pairs UNION ALL SELECT name_b, name_a FROM pairs), "
    f"reach(name, other) AS (SELECT DISTINCT name, name FROM ({PRICES_COMPLETE_ROWS_SQL}) "
    "UNION SELECT reach.name, links.b FROM reach JOIN links ON reach.other = links.a), "
    "grouped AS (SELECT name, min(other) AS group_name FROM reach GROUP BY 1) "
    "SELECT name, group_name, count(*) OVER (PARTITION BY group_name) AS group_size FROM grouped"
)
