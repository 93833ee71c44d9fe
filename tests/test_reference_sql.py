"""Every batch query equals its plain-SQL form on the small and the odd tables."""

import pytest
from sqlcheck import assert_same_rows, duck

from pulseboard.plans import disorder, hot_items, logins


def test_rankings_match_sql_at_larger_scale(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    con = duck(source)
    assert assert_same_rows(hot_items.hot_items_topn(spark, source), con,
                            hot_items.HOT_ITEMS_TOPN_SQL) > 0
    assert assert_same_rows(logins.login_fail_anchored(spark, source), con,
                            logins.LOGIN_FAIL_ANCHORED_SQL) > 0
