"""Builders of small fetched-page rows for tests. All listing content is made up for the tests."""

from __future__ import annotations

import datetime as dt
import html as html_lib
import json

from vitrine.sources.schemas import PAGE_SCHEMA

UTC = dt.timezone.utc


def catalog_html(payload) -> str:
    text = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    return (
        '<!DOCTYPE html><html><head><script src="/a.js"></script>'
        f'<script id="__NEXT_DATA__" type="application/json">{text}</script></head><body></body></html>'
    )


def detail_html(payload, id_first: bool = True) -> str:
    text = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    attr = html_lib.escape(text, quote=True)
    if id_first:
        tag = f'<script id="initial-data" type="text/plain" data-json="{attr}"></script>'
    else:
        tag = f'<script data-json="{attr}" type="text/plain" id="initial-data"></script>'
    return f'<html><head><script id="tracking">var a = "x>y";</script>{tag}</head><body></body></html>'


def page(page_id, html, spider="catalog", status=200, fetched_at=None, url="https://ads.example.com/list",
         run_id="r1", request_url=None, region_slug="sp-capital"):
    fetched_at = fetched_at or dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=page_id)
    return (page_id, run_id, spider, request_url or url, url, status, html, fetched_at, region_slug)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)
