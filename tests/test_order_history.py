"""Jobs on order sequences, salaries, words, silent devices and preferred events against reference SQL."""

import pytest

from larkspur.plans import clickstream as cs
from larkspur.plans import devices as dv
from larkspur.plans import order_history as oh
from larkspur.plans import staff as sf
from larkspur.plans import texts
from tests.compare import assert_same, data_dir, duck

CASES = [
    (oh.order_value_changes, oh.ORDER_VALUE_CHANGES_SQL),
    (oh.latest_order_vs_history, oh.LATEST_ORDER_VS_HISTORY_SQL),
    (oh.seven_day_revenue, oh.SEVEN_DAY_REVENUE_SQL),
    (oh.revenue_milestones, oh.REVENUE_MILESTONES_SQL),
    (sf.nth_highest_salary, sf.NTH_HIGHEST_SALARY_SQL),
    (dv.device_silent_periods, dv.DEVICE_SILENT_PERIODS_SQL),
    (texts.word_counts, texts.WORD_COUNTS_SQL),
    (cs.daily_event_by_device_priority, cs.DAILY_EVENT_BY_DEVICE_PRIORITY_SQL),
]


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, job, sql, base):
    assert assert_same(job(spark, data_dir(base)), duck(data_dir(base)), sql) > 0
