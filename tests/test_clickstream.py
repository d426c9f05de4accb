"""Clickstream jobs against their reference SQL, on a scale sample and on odd rows."""

import pytest

from larkspur.plans import clickstream as cs
from tests.compare import assert_same, data_dir, duck

CASES = [
    (cs.session_summary, cs.SESSION_SUMMARY_SQL),
    (cs.sessionized_events, cs.SESSIONIZED_EVENTS_SQL),
    (cs.purchase_funnel, cs.PURCHASE_FUNNEL_SQL),
    (cs.time_to_convert, cs.TIME_TO_CONVERT_SQL),
    (cs.rolling_top_categories, cs.ROLLING_TOP_CATEGORIES_SQL),
    (cs.last_touch_attribution, cs.LAST_TOUCH_ATTRIBUTION_SQL),
    (cs.campaign_conversion, cs.CAMPAIGN_CONVERSION_SQL),
    (cs.daily_active_users, cs.DAILY_ACTIVE_USERS_SQL),
    (cs.hot_member_totals, cs.HOT_MEMBER_TOTALS_SQL),
    (cs.event_type_pivot, cs.EVENT_TYPE_PIVOT_SQL),
    (cs.event_count_histogram, cs.EVENT_COUNT_HISTOGRAM_SQL),
    (cs.event_dedup, cs.EVENT_DEDUP_SQL),
    (cs.event_metadata_fields, cs.EVENT_METADATA_FIELDS_SQL),
    (cs.activity_streaks, cs.ACTIVITY_STREAKS_SQL),
    (cs.longest_streak, cs.LONGEST_STREAK_SQL),
    (cs.weekly_streak_buyers, cs.WEEKLY_STREAK_BUYERS_SQL),
    (cs.first_day_retention, cs.FIRST_DAY_RETENTION_SQL),
    (cs.payer_day7_retention, cs.PAYER_DAY7_RETENTION_SQL),
    (cs.bucket_return, cs.BUCKET_RETURN_SQL),
    (cs.repeat_product_views, cs.REPEAT_PRODUCT_VIEWS_SQL),
    (cs.request_success_streak, cs.REQUEST_SUCCESS_STREAK_SQL),
    (cs.top_categories_per_device, cs.TOP_CATEGORIES_PER_DEVICE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, job, sql, sf):
    base = data_dir(sf)
    n = assert_same(job(spark, base), duck(base), sql)
    assert n > 0
