"""Order and member jobs against their reference SQL."""

import pytest

from larkspur.plans import members as mb
from larkspur.plans import orders as od
from tests.compare import assert_same, data_dir, duck

CASES = [
    (od.order_amount_percentiles, od.ORDER_AMOUNT_PERCENTILES_SQL),
    (od.order_status_as_of, od.ORDER_STATUS_AS_OF_SQL),
    (od.category_revenue_rollup, od.CATEGORY_REVENUE_ROLLUP_SQL),
    (od.spend_rank_shift, od.SPEND_RANK_SHIFT_SQL),
    (od.top_spend_increase, od.TOP_SPEND_INCREASE_SQL),
    (od.running_member_spend, od.RUNNING_MEMBER_SPEND_SQL),
    (od.order_value_bands, od.ORDER_VALUE_BANDS_SQL),
    (od.flatten_order_items, od.FLATTEN_ORDER_ITEMS_SQL),
    (od.loyalty_rank, od.LOYALTY_RANK_SQL),
    (od.recent_city_totals, od.RECENT_CITY_TOTALS_SQL),
    (od.category_totals_with_leader, od.CATEGORY_TOTALS_WITH_LEADER_SQL),
    (od.top_members_per_city, od.TOP_MEMBERS_PER_CITY_SQL),
    (od.monthly_revenue_growth, od.MONTHLY_REVENUE_GROWTH_SQL),
    (od.basket_pairs, od.BASKET_PAIRS_SQL),
    (od.basket_rules, od.BASKET_RULES_SQL),
    (od.members_without_orders, od.MEMBERS_WITHOUT_ORDERS_SQL),
    (mb.cohort_retention, mb.COHORT_RETENTION_SQL),
    (mb.valid_member_emails, mb.VALID_MEMBER_EMAILS_SQL),
    (mb.city_street_counts, mb.CITY_STREET_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, job, sql, sf):
    base = data_dir(sf)
    n = assert_same(job(spark, base), duck(base), sql)
    assert n > 0
