"""Catalog and detail extraction on hand-written pages (all listing content made up for the tests)."""

from __future__ import annotations

import hashlib
import json

from tests.pages import catalog_html, detail_html, page, pages_df
from vitrine.operators import extract as X

CATALOG_PAYLOAD = {"props": {"pageProps": {"totalOfAds": 101, "pageSize": 50, "pageIndex": 1, "ads": [
    {"listId": 1001, "subject": "Apartamento no Centro", "friendlyUrl": "https://ads.example.com/1001",
     "origListTime": 1704067200, "priceValue": "R$ 2.500", "location": "Vila Azul, Centro",
     "locationDetails": {"neighbourhood": "Centro", "municipality": "Vila Azul", "uf": "SC", "ddd": "48"},
     "categoryName": "Apartamentos", "professionalAd": True, "isFeatured": 1, "fixedOnTop": False,
     "properties": [
         {"name": "category", "label": "Categoria", "value": "Apartamentos"},
         {"name": "rooms", "label": "Quartos", "value": "1"},
         {"name": "rooms", "label": "Quartos", "value": "2"},
         {"name": "iptu", "label": "IPTU", "value": "R$ 90"},
         {"name": "re_features", "label": "Detalhes", "value": " Varanda, ,Mobiliado "},
         {"label": "Andar", "value": "3"},
         {"name": "unlabelled", "value": "x"}]},
    {"listId": 1002, "subject": "", "title": "Casa", "url": "https://ads.example.com/1002",
     "origListTime": 0, "date": "ontem", "priceValue": 0, "price": "Preço \"a combinar\"", "oldPrice": ""},
    {"subject": "Sem código"},
    {"slot": "banner"},
    {"listId": 1001, "subject": "Apartamento no Centro", "friendlyUrl": "https://ads.example.com/1001",
     "priceValue": "R$ 2.300", "oldPrice": "R$ 2.500", "priceReductionBadge": True},
]}}}

HASHES = {
    0: "fb50aa101f938c7dd9f88331ca7e1b97c17b4a93fb67266ca97f5b7a11e6e719",
    1: "58970226448d874bbbf1558961e5cb17e20b1423f74411f8836b04a97ba3edaa",
    2: "c1913fd6476772dfe6d82060174002df98993826e1fa592be944d03c83649c4d",
    4: "bbeb65457ddb9f2792c831e65ed3cec99f84f17ccf495948b719773efdaf748d",
}


def _catalog(spark):
    return pages_df(spark, [page(1, catalog_html(CATALOG_PAYLOAD))])


def test_encounters_fallbacks_and_hashes(spark):
    rows = {r["pos"]: r for r in X.catalog_encounters(_catalog(spark)).collect()}
    assert sorted(rows) == [0, 1, 2, 4]
    r0 = rows[0]
    assert r0["uid"] == "1001" and r0["date"] == "2023-12-31T21:00:00"
    assert r0["rooms"] == "2" and r0["iptu"] == "R$ 90"
    assert r0["badges"] == ["is_featured"] and r0["professional_ad"] == 1
    assert r0["characteristics"] == {"Detalhes": ["Varanda", "Mobiliado"]}
    assert r0["details"] == {"Andar": "3"}
    r1 = rows[1]
    assert r1["title"] == "Casa" and r1["date"] == "ontem"
    assert r1["old_price_json"] is None and r1["location"] == "" and r1["badges"] == []
    assert rows[2]["uid"] == "" and rows[2]["url"] == "" and rows[2]["price_json"] is None
    assert rows[4]["badges"] == ["price_reduction_badge"] and rows[4]["date"] == ""
    for pos, digest in HASHES.items():
        assert rows[pos]["watched_state_fingerprint"] == digest


def test_fingerprint_matches_hashlib(spark):
    rows = X.catalog_encounters(_catalog(spark)).collect()
    for r in rows:
        ad = CATALOG_PAYLOAD["props"]["pageProps"]["ads"][r["pos"]]
        price = ad.get("priceValue") or ad.get("price")
        pricing = {}
        if price:
            pricing["price"] = price
        if ad.get("oldPrice"):
            pricing["old_price"] = ad["oldPrice"]
        text = json.dumps({"uid": r["uid"], "watched": {
            "pricing": pricing, "old_price": ad.get("oldPrice") or None,
            "price_reduction_badge": 1 if ad.get("priceReductionBadge") else 0}}, sort_keys=True, ensure_ascii=False)
        assert r["watched_state_fingerprint"] == hashlib.sha256(text.encode()).hexdigest()


def test_quarantine_reasons(spark):
    bodies = {
        2: None, 3: "<html>no tag</html>", 4: catalog_html(""), 5: catalog_html("{bad"),
        6: catalog_html('{"props": {}}'), 7: catalog_html("[]"), 8: catalog_html('{"props": null}'),
        9: catalog_html('{"props": {"pageProps": {}}}'), 10: catalog_html("   \n "),
        11: catalog_html('{"props": {"pageProps": {"ads": [{"listId": 1, "subj'),
    }
    df = pages_df(spark, [page(i, h) for i, h in bodies.items()])
    got = {r["page_id"]: r["reason"] for r in X.catalog_pages(df).collect()}
    assert got == {2: "no_html", 3: "no_tag", 4: "empty", 5: "malformed", 6: "wrong_shape",
                   7: "wrong_shape", 8: "wrong_shape", 9: None, 10: "empty", 11: "malformed"}


DETAIL_PAYLOAD = {"ad": {"listId": 1001, "subject": "Apartamento no Centro", "description": "",
    "body": "Sol & mar<br>Vista d'água &quot;", "listTime": "2024-01-01T00:00:00.000Z",
    "priceValue": "R$ 2.500", "priceLabel": "Aluguel",
    "breadcrumbUrls": [{"label": "SC"}, {"label": ""}, {}, {"label": "Centro"}],
    "properties": [
        {"name": "size", "label": "Área", "value": "65m²"},
        {"name": "iptu", "label": "IPTU", "value": "R$ 90"},
        {"name": "re_complex_features", "value": "ignored", "values": ["Piscina", "Elevador"]}],
    "location": {"neighbourhood": "", "municipality": "Vila Azul", "municipalityId": 7, "uf": "SC",
                 "zipcode": "01234000", "mapLati": -27.5, "mapLong": -48.5, "region": "Litoral Norte"}}}


def test_detail_row(spark):
    url = "https://ads.example.com/1001"
    df = pages_df(spark, [page(1, detail_html(DETAIL_PAYLOAD), spider="ad", url=url),
                          page(2, detail_html(DETAIL_PAYLOAD, id_first=False), spider="ad", url=url),
                          page(3, "<html>blocked</html>", spider="ad", status=403, url=url)])
    rows = {r["page_id"]: r for r in X.detail_rows(df).collect()}
    for pid in (1, 2):
        r = rows[pid]
        assert r["code"] == "1001" and r["has_payload"]
        assert r["description"] == "Sol & mar<br>Vista d'água &quot;"
        assert r["url"] == url and r["breadcrumb"] == "SC > Centro"
        assert r["full_location"] == "Vila Azul, SC" and r["street_address"] == ""
        assert r["size"] == "65m²" and r["details"] == {"IPTU": "R$ 90"}
        assert r["characteristics"] == {"re_complex_features": ["Piscina", "Elevador"]}
        assert json.loads(r["pricing"]) == {"price": "R$ 2.500", "price_label": "Aluguel"}
        assert r["municipality_id"] == 7 and r["lat"] == -27.5
    failed = rows[3]
    assert not failed["has_payload"] and failed["code"] == "" and failed["title"] == ""
    assert failed["breadcrumb"] == "" and failed["full_location"] == "" and failed["url"] == url
    assert failed["details"] == {} and failed["municipality"] is None


def test_paging_numbers(spark):
    df = X.catalog_pages(_catalog(spark))
    r = X.paging_numbers(df).collect()[0]
    assert (r["total_of_ads"], r["page_size"], r["page_index"], r["ad_count"]) == ("101", "50", "1", 5)
