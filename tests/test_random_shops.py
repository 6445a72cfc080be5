"""Random small shops: the core tables against plain-Python counts of the same rows."""

import datetime as dt
from collections import defaultdict

import pytest
from conftest import events_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import baskets, cohorts, engagement, performance
from shoplens.operators.clean import clean_events, to_bronze

TYPES = ["view", "cart", "purchase", "remove_from_cart", "wishlist", None]
START = dt.datetime(2024, 1, 30, 22, 0, 0)

row = st.tuples(
    st.integers(0, 3 * 24 * 6),  # ten-minute steps over three days
    st.sampled_from(TYPES),
    st.sampled_from(["p1", "p2", "p3", None]),
    st.sampled_from(["a.b", "a", "c.d.e", None]),
    st.sampled_from(["acme", "bolt", None]),
    st.sampled_from([1.0, 2.5, 0.0, None]),
    st.sampled_from(["1", "2", "30000000000"]),
    st.sampled_from(["s1", "s2", "s3", None]),
)


def _rows(draw_rows):
    out = []
    for step, kind, product, path, brand, price, user, session in draw_rows:
        when = (START + dt.timedelta(minutes=10 * (step // 2))).strftime("%Y-%m-%d %H:%M:%S")
        out.append((when, kind, product, None, path, brand, price, user, session))
    return out


def _silver_rows(rows):
    required = (0, 1, 2, 6, 7, 8)
    return [r for r in rows if r[1] in ("view", "cart", "purchase", "remove_from_cart") and all(r[i] is not None for i in required)]


def _funnel(rows):
    groups = defaultdict(lambda: {"views": 0, "carts": 0, "buys": 0, "revenue": 0.0, "sessions": set(), "other": False})
    for when, kind, product, _, path, brand, price, _, session in _silver_rows(rows):
        key = (dt.date.fromisoformat(when[:10]), brand, path.split(".")[0] if path else None, product)
        g = groups[key]
        g["views"] += kind == "view"
        g["carts"] += kind == "cart"
        if kind == "purchase":
            g["buys"] += 1
            g["revenue"] += price
            g["sessions"].add(session)
        else:
            g["other"] = True
    return {
        k: (g["views"] or None, g["carts"] or None, g["buys"] or None, round(g["revenue"], 2), len(g["sessions"]) + g["other"])
        for k, g in groups.items()
    }


def _pairs(rows):
    baskets_by_txn = defaultdict(set)
    for when, kind, product, *_rest, session in _silver_rows(rows):
        if kind == "purchase":
            baskets_by_txn[(session, when)].add(product)
    counts, singles = defaultdict(int), defaultdict(int)
    for (session, when), items in baskets_by_txn.items():
        day = dt.date.fromisoformat(when[:10])
        for a in items:
            singles[(day, a)] += 1
            for b in items:
                counts[(day, a, b)] += 1
    return {k: (v, singles[(k[0], k[1])], singles[(k[0], k[2])]) for k, v in counts.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_product_funnel_matches_brute_force(spark, drawn):
    rows = _rows(drawn)
    silver = clean_events(to_bronze(events_frame(spark, rows)))
    got = {
        (r["date"], r["brand"], r["category"], r["product_id"]): (r["views"], r["add_to_cart"], r["checkouts"], r["revenue"], r["orders"])
        for r in performance.product_performance(silver).collect()
    }
    assert got == _funnel(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40), st.sampled_from([1, 2, 1000]))
def test_product_pairs_match_brute_force(spark, drawn, bound):
    rows = _rows(drawn)
    silver = clean_events(to_bronze(events_frame(spark, rows)))
    got = {
        (r["analysis_date"], r["item_a_value"], r["item_b_value"]): (r["count_a_and_b"], r["count_a"], r["count_b"])
        for r in baskets.basket_pair_counts(silver, item_types=("product_id",), block_items=bound).collect()
    }
    assert got == _pairs(rows)


def _nulls_first(value):
    return (value is not None, value if value is not None else "")


def _cohorts(rows):
    buys = [r for r in _silver_rows(rows) if r[1] == "purchase"]
    by_user = defaultdict(list)
    for when, _, product, _, path, brand, price, user, _ in buys:
        by_user[user].append((when, product, path.split(".")[0] if path else None, brand, price))
    cells = defaultdict(lambda: {"users": set(), "revenue": 0.0, "purchases": 0})
    sizes = defaultdict(set)
    for user, events in by_user.items():
        first = min(e[0] for e in events)
        firsts = [e for e in events if e[0] == first]
        least = min(firsts, key=lambda e: (_nulls_first(e[1]), _nulls_first(e[2]), _nulls_first(e[3])))
        cohort = (dt.date.fromisoformat(first[:7] + "-01"), least[2], least[3])
        if cohort[1] is None or cohort[2] is None:
            continue
        sizes[cohort].add(user)
        for when, _, _, _, price in events:
            cell = cells[(*cohort, dt.date.fromisoformat(when[:7] + "-01"))]
            cell["users"].add(user)
            cell["revenue"] += len(firsts) * price
            cell["purchases"] += len(firsts)
    out = {}
    for (month, cat, brand, active), c in cells.items():
        months = (active.year - month.year) * 12 + active.month - month.month
        out[(month, cat, brand, active)] = (months, len(c["users"]), len(sizes[(month, cat, brand)]), round(c["revenue"], 2), c["purchases"])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_cohort_retention_matches_brute_force(spark, drawn):
    rows = _rows(drawn)
    silver = clean_events(to_bronze(events_frame(spark, rows)))
    got = {
        (r["cohort_month"], r["cohort_category"], r["cohort_brand"], r["activity_month"]): (
            r["month_number"], r["retained_users"], r["cohort_size"], r["total_revenue_from_cohort"], r["total_purchases_from_cohort"]
        )
        for r in cohorts.cohort_retention(silver).collect()
    }
    assert got == _cohorts(rows)


def _engagement(rows):
    days = defaultdict(lambda: {"times": [], "views": 0, "revenue": 0.0})
    first_day = {}
    for when, kind, _, _, _, _, price, _, session in _silver_rows(rows):
        day = dt.date.fromisoformat(when[:10])
        d = days[(day, session)]
        d["times"].append(dt.datetime.fromisoformat(when))
        d["views"] += kind == "view"
        d["revenue"] += price if kind == "purchase" else 0.0
        first_day[session] = min(first_day.get(session, day), day)
    per_date = defaultdict(list)
    for (day, session), d in days.items():
        seconds = (max(d["times"]) - min(d["times"])).total_seconds()
        per_date[day].append((seconds, d["views"], d["revenue"], day == first_day[session]))
    out = {}
    for day, sessions in per_date.items():
        n = len(sessions)
        seconds = sum(s[0] for s in sessions)
        views = sum(s[1] for s in sessions)
        revenue = round(sum(s[2] for s in sessions), 2)
        score = views + 4 * seconds / 60
        out[day] = (
            n, seconds / 60 / n, views / n, sum(s[1] == 1 for s in sessions), revenue / n, score / n,
            sum(s[3] for s in sessions), sum(s[3] and s[1] == 1 for s in sessions), score, float(views), revenue, seconds / 60,
        )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_daily_engagement_matches_brute_force(spark, drawn):
    rows = _rows(drawn)
    silver = clean_events(to_bronze(events_frame(spark, rows)))
    got = {r["date"]: tuple(r)[1:] for r in engagement.daily_engagement(silver).collect()}
    want = _engagement(rows)
    assert got.keys() == want.keys()
    for day, values in want.items():
        assert got[day] == pytest.approx(values, rel=1e-9, abs=1e-9)


def _history(rows):
    buys = [r for r in _silver_rows(rows) if r[1] == "purchase"]
    by_user = defaultdict(list)
    for when, _, product, _, _, _, price, user, _ in buys:
        by_user[user].append((dt.datetime.fromisoformat(when), product, price))
    out = []
    for user, events in by_user.items():
        for number, (when, _, price) in enumerate(sorted(events), start=1):
            out.append((int(user), when, when.date(), price, number))
    return sorted(out, key=str)
