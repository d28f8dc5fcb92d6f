"""Price reports against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from quarry.plans import prices as P
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (P.prices_complete_rows_from_tables, P.PRICES_COMPLETE_ROWS_SQL, False),
    (P.price_incomplete_rows_from_tables, P.PRICE_INCOMPLETE_ROWS_SQL, False),
    (P.price_range_from_tables, P.PRICE_RANGE_SQL, True),
    (P.price_range_zero_seeded_from_tables, P.PRICE_RANGE_ZERO_SEEDED_SQL, True),
    (P.previous_day_pairs_from_tables, P.PREVIOUS_DAY_PAIRS_SQL, False),
    (P.max_daily_gain_from_tables, P.MAX_DAILY_GAIN_SQL, True),
    (P.max_daily_gain_shifted_divisor_from_tables, P.MAX_DAILY_GAIN_SHIFTED_DIVISOR_SQL, True),
    (P.densify_daily_close_from_tables, P.DENSIFY_DAILY_CLOSE_SQL, False),
    (P.aligned_pairs_from_tables, P.ALIGNED_PAIRS_SQL, False),
    (P.pairwise_correlation_from_tables, P.PAIRWISE_CORRELATION_SQL, False),
    (P.pairwise_return_correlation_from_tables, P.PAIRWISE_RETURN_CORRELATION_SQL, False),
    (P.top_price_range_from_tables, P.TOP_PRICE_RANGE_SQL, True),
    (P.top_daily_gain_from_tables, P.TOP_DAILY_GAIN_SQL, True),
    (P.top_correlated_pairs_from_tables, P.TOP_CORRELATED_PAIRS_SQL, True),
    (P.price_leaderboard_from_tables, P.PRICE_LEADERBOARD_SQL, True),
    (P.ticker_volatility_from_tables, P.TICKER_VOLATILITY_SQL, False),
    (P.price_drawdown_from_tables, P.PRICE_DRAWDOWN_SQL, False),
    (P.ticker_beta_from_tables, P.TICKER_BETA_SQL, False),
    (P.monthly_price_bars_from_tables, P.MONTHLY_PRICE_BARS_SQL, False),
    (P.correlated_ticker_groups_from_tables, P.CORRELATED_TICKER_GROUPS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, duck, folder, report, sql, ordered):
    assert_same(report(spark, data_dir(folder)), duck(folder), sql, ordered=ordered)
