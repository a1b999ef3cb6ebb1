"""Customer attributes over time, and how often customers come back, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from freightline.operators import customers, metrics
from freightline.schemas import DIM_CUSTOMERS
from tests.rows import LANDED, fact, facts_frame, line, lines_frame

DAYS = [LANDED + dt.timedelta(days=n) for n in range(6)]


def stored(spark, rows):
    return spark.createDataFrame(rows, DIM_CUSTOMERS)


def periods(history, customer):
    rows = history.where(f"customer_id = {customer}").collect()
    rows.sort(key=lambda row: (row.valid_from is not None, row.valid_from))
    plain = lambda at: at and at.replace(tzinfo=None)
    return [(row.city, row.l_name, plain(row.valid_from), plain(row.valid_to)) for row in rows]


def state(day, city, **values):
    return line(**{"source_file": f"f{day}", "loaded_at": DAYS[day], "customer_city": city, **values})


def test_history_has_a_period_per_version(spark):
    dimension = stored(spark, [(10, "Ana", "Lind", "Consumer", "Oakport", "OP", "Westland"), (11, None, None, None, None, None, None)])
    rows = [
        state(0, "Oakport"),  # as stored: no new version
        state(1, "Elmtown", line_no=1),
        state(1, "Fernby", line_no=2),  # the last line of a landing time counts
        state(1, "Fernby", line_no=2),  # stored twice
        state(2, "Fernby", customer_lname=None),
        state(3, "Fernby", customer_lname=None),
        state(4, "Oakport"),  # an earlier state returns
        state(5, "Elmtown", source_file="f1"),  # lands again, later
        state(2, "Nowhere", customer_id=None),
        state(2, "Oakport", customer_id=12, line_no=5),
    ]
    history = customers.customer_history(lines_frame(spark, rows), dimension)
    assert periods(history, 10) == [
        ("Oakport", "Lind", None, DAYS[1]),
        ("Fernby", "Lind", DAYS[1], DAYS[2]),
        ("Fernby", None, DAYS[2], DAYS[4]),
        ("Oakport", "Lind", DAYS[4], None),
    ]
    assert periods(history, 11) == [(None, None, None, None)]
    assert periods(history, 12) == [("Oakport", "Lind", DAYS[2], None)]
    assert history.count() == 6


def test_retention_lists_months_without_orders(spark):
    orders = [(1, 1, 5), (1, 1, 20), (1, 4, 1), (2, 1, 31), (3, 4, 2), (None, 6, 1)]
    facts = [fact(order_item_id=n, customer_id=c, order_date=dt.datetime(2024, m, d)) for n, (c, m, d) in enumerate(orders)]
    facts.append(fact(order_item_id=90, customer_id=4, order_date=None))
    rows = sorted(customers.retention(facts_frame(spark, facts)).collect())
    assert [(r.cohort_month.month, r.months_since, r.cohort_size, r.active_customers, r.retention) for r in rows] == [
        (1, 0, 2, 2, 1.0),
        (1, 1, 2, 0, 0.0),
        (1, 2, 2, 0, 0.0),
        (1, 3, 2, 1, 0.5),
        (4, 0, 1, 1, 1.0),
    ]


def test_trend_does_not_bridge_a_missing_month(spark):
    months = [(1, 1), (1, 0), (2, 1), (4, 0)]
    facts = [fact(order_item_id=n, order_date=dt.datetime(2024, m, 9), late_delivery_risk=late) for n, (m, late) in enumerate(months)]
    places = spark.createDataFrame([(1, "Europe", "North")], "location_id long, market string, order_region string")
    rows = sorted(metrics.region_lateness_trend(facts_frame(spark, facts), places).collect())
    assert [(row.order_month.month, row.late_share, row.change) for row in rows] == [(1, 0.5, None), (2, 1.0, 0.5), (4, 0.0, None)]
