"""Estimates against exact results within their stated error; itemsets, bundles and name groups against plain Python."""

import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from orderscope import jobs

folders = pytest.mark.parametrize("folder", ["odd", "sf0.001"])


def rank_error(values: list, estimate, q: float) -> float:
    """How many places ``estimate``, one of the sorted ``values``, is away from the share ``q``."""
    first, after = bisect_left(values, estimate), bisect_right(values, estimate)
    assert first < after
    return max(0, first - q * len(values), q * len(values) - after)


@folders
def test_estimated_quantiles_are_near_the_exact_ranks(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    prices = sorted(r[0] for r in jobs.order_receipts(spark, tables).select("order_price").collect() if r[0] is not None)
    found = {r["q"]: r["quantile"] for r in jobs.approx_order_value_quantiles(spark, tables).collect()}
    assert set(found) == {0.1, 0.25, 0.5, 0.75, 0.9}
    assert all(rank_error(prices, value, q) <= max(1, 0.01 * len(prices)) for q, value in found.items())
    spent = sorted(r[0] for r in jobs.user_spend(spark, tables).select("total_price").collect() if r[0] is not None)
    assert rank_error(spent, jobs.approx_user_spend_median(spark, tables).first()[0], 0.5) <= max(1, 0.01 * len(spent))
    by_day = defaultdict(list)
    for r in jobs.delivery_times(spark, tables).collect():
        by_day[r["start_date"]].append(r["delivery_time"])
    medians = {r["start_date"]: r["median_minutes"] for r in jobs.approx_delivery_time_median_daily(spark, tables).collect()}
    assert set(medians) == set(by_day)
    assert all(rank_error(sorted(by_day[d]), m, 0.5) <= max(1, 0.01 * len(by_day[d])) for d, m in medians.items())


@folders
def test_estimated_counts_are_near_the_exact_ones(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    exact = {r["activity_date"]: r["active_users"] for r in jobs.active_users_daily(spark, tables).collect()}
    found = {r["activity_date"]: r["active_users"] for r in jobs.approx_distinct_buyers_daily(spark, tables).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[d] - n) <= 0.05 * n for d, n in exact.items())
    sold = {r["product_id"]: r["times_purchased"] for r in jobs.product_purchase_counts(spark, tables).collect()}
    top = {r["product_id"]: r["units"] for r in jobs.approx_top_products(spark, tables).collect()}
    units, last = sum(sold.values()), sorted(sold.values(), reverse=True)[:20][-1]
    assert len(top) == min(20, len(sold))
    assert all(abs(n - sold[p]) <= 0.001 * units and sold[p] >= last - 0.002 * units for p, n in top.items())
    assert {p for p, n in sold.items() if n > last + 0.002 * units} <= set(top)


@folders
def test_itemsets_and_bundles_match_plain_counts(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    known = {r["product_id"] for r in spark.read.parquet(f"{tables}/products.parquet").collect()} - {None}
    live = {r["order_id"]: r["product_ids"] for r in jobs.live_orders(spark, tables).select("order_id", "product_ids").collect()}
    baskets = [frozenset(known & set(ids or [])) for ids in live.values()]
    least, size, expected = 0.002 * len(baskets), 1, {}
    frequent = {(p,) for p in known}
    while frequent:
        # A set can only be frequent if all its subsets are.
        counts = Counter(c for b in baskets for c in combinations(sorted(b), size)
                         if size == 1 or all(s in frequent for s in combinations(c, size - 1)))
        frequent = {c for c, n in counts.items() if n >= least}
        expected |= {c: counts[c] for c in frequent}
        if size > 3:
            break
        size += 1
    found = {tuple(r["items"]): r["orders"] for r in jobs.frequent_itemsets(spark, tables).filter("size <= 4").collect()}
    assert found == expected

    pairs = Counter(p for b in baskets for p in combinations(sorted(b), 2))
    label = {p: p for pair, n in pairs.items() if n >= 20 for p in pair}
    for (a, b), n in pairs.items():
        if n >= 20:
            low, high = sorted((label[a], label[b]))
            label = {p: low if at == high else at for p, at in label.items()}
    sizes = Counter(label.values())
    bundles = {tuple(r) for r in jobs.product_bundle_components(spark, tables).select("product_id", "component", "component_size").collect()}
    assert bundles == {(p, at, sizes[at]) for p, at in label.items()}


@folders
def test_colliding_names_match_plain_python(spark, data_dir, folder):
    tables, groups = f"{data_dir}/{folder}", defaultdict(set)
    for r in spark.read.parquet(f"{tables}/products.parquet").collect():
        if r["name"] is not None:
            groups[" ".join(unicodedata.normalize("NFC", r["name"]).split()).lower()].add((r["product_id"], r["name"]))
    expected = {name: (sorted({p for p, _ in rows}), len({n for _, n in rows})) for name, rows in groups.items()
                if len({p for p, _ in rows}) > 1}
    found = {r["normal_name"]: (r["product_ids"], r["raw_variants"]) for r in jobs.catalogue_name_collisions(spark, tables).collect()}
    assert found == expected
