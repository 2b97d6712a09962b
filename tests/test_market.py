"""Market reports against plain Python. All listings and prices are made up."""

import datetime as dt
import random
from statistics import median

import pytest

from tests.pages import UTC, catalog_html, page, pages_df
from vitrine.plans import common as C
from vitrine.plans import market as M

START = dt.datetime(2026, 4, 1, tzinfo=UTC)


def search_page(ads, index=1):
    return catalog_html({"props": {"pageProps": {"totalOfAds": 99, "pageSize": 50, "pageIndex": index, "ads": ads}}})


def test_stays_equal_a_plain_walk(spark, sf_small):
    r = random.Random(8)
    shown, rows = {}, []
    for i in range(120):
        uids = r.sample(["1", "2", "3", "4", "", "5"], r.randint(0, 6)) + r.choices(["1", "2"], k=r.randint(0, 1))
        url, at = f"http://s/{r.randint(0, 1)}", START + dt.timedelta(minutes=20 * r.randint(0, 90))
        rows.append(page(i, search_page([{"listId": u} if u else {} for u in uids]), request_url=url, fetched_at=at))
        shown.setdefault(url, []).append((at, i, uids))
    other = [page(500, search_page([{"listId": "9"}], 2)), page(501, search_page([{"listId": "9"}], "1")), page(502, "<html>")]
    expected = []
    for url, fetches in shown.items():
        on = {}
        for at, _, uids in sorted(fetches):
            for uid in [u for u in on if u not in uids]:
                expected.append((url, uid, *on.pop(uid), at))
            for uid in set(uids) - {""} - set(on):
                on[uid] = (uids.index(uid) + 1, at)
        expected += [(url, uid, *x, None) for uid, x in on.items()]
    t = C.tables(spark, sf_small).replace(pages=pages_df(spark, rows + rows[:9] + other))
    found = M.stays(M.first_pages(t))
    got = [(x["request_url"], x["uid"], x["position"], x["began"].astimezone(UTC), x["ended"] and x["ended"].astimezone(UTC)) for x in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_dwell_bands(spark):
    def stay(position, hours):
        return position, START, None if hours is None else START + dt.timedelta(hours=hours)

    rows = spark.createDataFrame([stay(1, 1), stay(10, 4), stay(3, None), stay(11, None)], "position int, began timestamp, ended timestamp")
    assert {tuple(x) for x in M.dwell_by_band(rows).collect()} == {(1, 2, 1, 2.5, 2.5), (11, 0, 1, None, None)}


def test_every_level_equals_its_own_grouping(spark):
    r = random.Random(9)
    rows = []
    for i in range(400):
        price = r.choice([None, "0", '"R$ 1.000"', str(r.randint(1, 900))])
        place = r.choice([("SP", "A", "x"), ("SP", "A", ""), ("SP", "A", None), ("SP", "B", "x"), ("RJ", "A", "x"), (None, None, None)])
        rows.append((r.choice(["", *map(str, range(40))]), *place, price, START + dt.timedelta(minutes=r.randint(0, 50)), i, 0))
    enc = spark.createDataFrame(rows, "uid string, uf string, municipality string, neighbourhood string, price_json string, fetched_at timestamp, page_id long, pos int")
    deals = {str(i): ("rent", "sale", None)[i % 3] for i in range(30)}
    found = M.totals_by_place(enc, spark.createDataFrame(list(deals.items()), "uid string, deal string")).collect()

    expected = set()
    for level, n in M.LEVELS.items():
        groups = {}
        for uid, *place, price, at, page_id, pos in sorted(rows, key=lambda x: (x[5], x[6])):
            if uid:
                place = [p or None for p in place[:n]] + [None] * (3 - n)
                value = None if price is None else 1000.0 if "R$" in price else float(price)
                groups.setdefault((level, *place, deals.get(uid)), {})[uid] = value
        for key, last in groups.items():
            values = [v for v in last.values() if v]
            expected.add((*key, len(last), median(values) if values else None))
    assert {tuple(x) for x in found} == expected and len(found) == len(expected)


@pytest.fixture(scope="module")
def seen_prices(spark, sf_small):
    """Pages with changing prices, and the stored tables of the small folder."""
    r = random.Random(10)
    rows, seen = [], []
    for i in range(150):
        ads = [{"listId": u, "title": "t", "price": r.choice([100, 200, 300, "x"])} for u in r.sample("1234567", 3)] + [{"listId": "hot", "title": "t", "price": i // 40}]
        at, index = START + dt.timedelta(minutes=7 * r.randint(0, 400)), r.choice([1, 2])
        rows.append(page(i, search_page(ads, index), fetched_at=at))
        seen += [(at, i, pos, ad["listId"], ad["price"], index) for pos, ad in enumerate(ads)]
    return C.tables(spark, sf_small).replace(pages=pages_df(spark, rows)), sorted(seen)


def test_exposure_of_each_price(spark, seen_prices):
    t, seen = seen_prices
    enc = C.written_encounters(t)
    new = C.new_versions(t, with_status=False, enc=enc)
    stored = M.VS.stored_state(t.catalog_data)
    named = enc.select("uid", *M.VS.ENCOUNTER_ORDER, "page_index_int")
    found = {tuple(x) for x in M.exposure(M.in_force(named, new, stored), C.version_history(t, new)).collect()}

    versions, last = {}, {}
    for at, _, _, uid, price, index in seen:
        if last.get(uid) != (price,):
            last[uid] = (price,)
            versions.setdefault(uid, []).append([price, 0, 0, set()])
        v = versions[uid][-1]
        v[1], v[2], v[3] = v[1] + 1, v[2] + (index == 1), v[3] | {at.date()}
    expected = set()
    for uid, listed in versions.items():
        for i, (price, shown, first, days) in enumerate(listed):
            typed = None if price in ("x", 0) else price
            after = listed[i + 1][0] if i + 1 < len(listed) else None
            known = typed is not None and after not in (None, "x", 0)
            move = None if i + 1 == len(listed) else "other" if not known else "cut" if after < typed else "raise"
            expected.add((uid, i + 1, typed, shown, first, len(days), move))
    assert found == expected
