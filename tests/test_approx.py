"""Approximate reports stay within their stated error of the exact answers (computed in DuckDB)."""

from __future__ import annotations

import pytest

from shopstay import jobs

from helpers import duck_rows

O = "o AS (SELECT DISTINCT * FROM shop_orders)"
L = "l AS (SELECT DISTINCT * FROM order_lines)"


@pytest.fixture(scope="module", params=["mid", "odd"])
def folder(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def test_unique_buyers_within_five_percent(spark, folder):
    _, exact = duck_rows(folder, f"""WITH {O} SELECT year(order_date), month(order_date), COUNT(DISTINCT customer_id)
        FROM o WHERE order_status = 'Approved' GROUP BY 1, 2""")
    exact = {(y, m): n for y, m, n in exact}
    got = {(r.year, r.month): r.approx_buyers for r in jobs.approx_monthly_unique_buyers(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_order_value_quantiles_within_rank_error(spark, folder):
    _, rows = duck_rows(folder, f"""WITH {O}, {L},
        v AS (SELECT order_id, SUM(CAST(quantity * item_list_price_at_sale AS DECIMAL(38,3))) AS val,
                     COUNT(quantity * item_list_price_at_sale) AS n FROM l GROUP BY order_id)
        SELECT year(o.order_date), month(o.order_date), v.val FROM o JOIN v ON o.order_id = v.order_id
        WHERE o.order_status = 'Approved' AND o.order_date IS NOT NULL AND v.n > 0""")
    values = {}
    for y, m, val in rows:
        values.setdefault((y, m), []).append(val)
    got = {(r.year, r.month): r for r in jobs.approx_order_value_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        n = len(vals)
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            at_most = sum(1 for x in vals if x <= v)
            below = sum(1 for x in vals if x < v)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n, (key, q, v)


def test_top_products_are_the_most_ordered(spark, folder):
    _, rows = duck_rows(folder, f"WITH {L} SELECT product_id, COUNT(*) FROM l GROUP BY 1")
    exact = dict(rows)
    n = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[19]
    got = {r.product_id: r.approx_lines for r in jobs.approx_top_products(spark, folder).collect()}
    assert len(got) == 20
    for pid, c in got.items():
        assert abs(c - exact[pid]) <= 0.001 * n
    for pid, c in exact.items():
        if c > kth + 0.002 * n:
            assert pid in got


def test_median_lead_time_within_rank_error(spark, folder):
    _, rows = duck_rows(folder, "SELECT market_segment, lead_time FROM (SELECT DISTINCT * FROM bookings)")
    values = {}
    for seg, lt in rows:
        values.setdefault(seg, [])
        if lt is not None:
            values[seg].append(lt)
    got = {r.market_segment: r.approx_median_lead_time for r in jobs.approx_median_lead_time_by_segment(spark, folder).collect()}
    assert set(got) == set(values)
    for seg, vals in values.items():
        if not vals:
            assert got[seg] is None
            continue
        v, n = got[seg], len(vals)
        assert sum(1 for x in vals if x <= v) >= 0.49 * n and sum(1 for x in vals if x < v) <= 0.51 * n


def test_rfm_measures_exact_and_scores_follow_quintiles(spark, folder):
    from shopstay.plans import retail
    from shopstay.sources.tables import Tables

    _, rows = duck_rows(folder, f"""WITH {O}, {L},
        v AS (SELECT order_id, SUM(CAST(quantity * item_list_price_at_sale AS DECIMAL(38,3))) AS r FROM l GROUP BY 1),
        a AS (SELECT o.customer_id, DATE '2019-01-01' - MAX(o.order_date) AS rec, COUNT(DISTINCT o.order_id) AS f,
                     COALESCE(SUM(v.r), 0) AS m
              FROM o LEFT JOIN v ON o.order_id = v.order_id
              WHERE o.order_status = 'Approved' AND o.order_date IS NOT NULL AND o.order_date < DATE '2019-01-01'
              GROUP BY 1)
        SELECT a.* FROM a JOIN shoppers s ON a.customer_id = s.customer_id""")
    exact = {c: (rec, f, m) for c, rec, f, m in rows}
    t = Tables(spark, folder)
    got = {r.customer_id: r for r in retail.rfm_scores(t.shoppers, t.shop_orders, t.order_lines).collect()}
    assert set(got) == set(exact)
    for c, (rec, f, m) in exact.items():
        assert (got[c].recency_days, got[c].frequency, got[c].monetary) == (rec, f, m)
    n = len(exact)
    for name, key in (("recency_days", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        # scores split the values into ordered, non-overlapping ranges, none holding most shoppers
        scores = {}
        for r in got.values():
            scores.setdefault(getattr(r, key), []).append(getattr(r, name))
        ordered = sorted(scores)
        for lo, hi in zip(ordered, ordered[1:]):
            if key == "r_score":
                assert min(scores[lo]) > max(scores[hi])
            else:
                assert max(scores[lo]) < min(scores[hi])
        for s, members in scores.items():
            share = len(members) / n
            assert 1 <= s <= 5 and share < 0.45, (name, s, share)
    assert all(r.rfm == f"{r.r_score}{r.f_score}{r.m_score}" for r in got.values())
