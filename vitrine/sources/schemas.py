"""Explicit schemas for the fetched pages, the crawl logs, the stored tables and the embedded payloads.

Nothing is inferred: every read names its schema, so a malformed file fails loudly instead of
silently changing column types, and Parquet scans prune to the declared columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("spider", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("region_slug", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("watched_state_fingerprint", T.StringType()),
    ]
)

START_LIST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("spider", T.StringType()),
        T.StructField("start_urls", T.StringType()),
    ]
)

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()

# Stored listing versions: one row per change of a listing's price state.
CATALOG_DATA_SCHEMA = T.StructType(
    [
        T.StructField(name, typ)
        for name, typ in [
            ("id", _L), ("uid", _S), ("code", _S), ("title", _S), ("url", _S), ("date", _S),
            ("location", _S), ("neighbourhood", _S), ("municipality", _S), ("uf", _S), ("ddd", _S),
            ("pricing", _S), ("old_price", _S), ("characteristics", _S), ("details", _S), ("badges", _S),
            ("real_estate_type", _S), ("condominio", _S), ("iptu", _S), ("size", _S), ("rooms", _S),
            ("bathrooms", _S), ("garage_spaces", _S), ("category_name", _S),
            ("professional_ad", _I), ("is_featured", _I), ("fixed_on_top", _I),
            ("price_reduction_badge", _I), ("has_real_estate_highlight", _I),
            ("watched_state_fingerprint", _S), ("scraped_date", _TS), ("uploaded_to_cloud", _I),
            ("url_is_scraped", _I), ("url_scraped_date", _TS),
        ]
    ]
)

# Stored detail fetches, failed ones included.
AD_DATA_SCHEMA = T.StructType(
    [
        T.StructField(name, typ)
        for name, typ in [
            ("id", _L), ("title", _S), ("description", _S), ("code", _S), ("date", _S), ("url", _S),
            ("breadcrumb", _S), ("pricing", _S), ("characteristics", _S), ("details", _S),
            ("real_estate_type", _S), ("condominio", _S), ("size", _S), ("rooms", _S), ("bathrooms", _S),
            ("garage_spaces", _S), ("street_address", _S), ("full_location", _S), ("neighbourhood", _S),
            ("neighbourhood_id", _L), ("municipality", _S), ("municipality_id", _L), ("uf", _S),
            ("zipcode", _S), ("ddd", _S), ("zone", _S), ("zone_id", _L), ("region", _S),
            ("lat", _D), ("lng", _D), ("watched_state_fingerprint", _S), ("scraped_date", _TS),
            ("uploaded_to_cloud", _I),
        ]
    ]
)

CATALOG_COLUMNS = [f.name for f in CATALOG_DATA_SCHEMA.fields]
AD_COLUMNS = [f.name for f in AD_DATA_SCHEMA.fields]

# Property entries of both page kinds. `values` stays text so that objects survive as JSON text.
PROPERTY_TYPE = (
    "array<struct<name: string, label: variant, value: string, values: array<string>>>"
)

# Search-result payload, read at props.pageProps. Values whose JSON type matters at run time
# (prices, flags, listing times, paging numbers) are VARIANT so their type can be inspected.
CATALOG_PAYLOAD_DDL = (
    "props struct<pageProps: struct<"
    "totalOfAds: variant, pageSize: variant, pageIndex: variant, "
    "ads: array<struct<"
    "listId: string, subject: variant, title: variant, friendlyUrl: variant, url: variant, "
    "origListTime: variant, date: variant, priceValue: variant, price: variant, oldPrice: variant, "
    "location: variant, categoryName: variant, category: variant, "
    "locationDetails: struct<neighbourhood: string, municipality: string, uf: string, ddd: string>, "
    f"properties: {PROPERTY_TYPE}, "
    "professionalAd: variant, isFeatured: variant, fixedOnTop: variant, "
    "priceReductionBadge: variant, hasRealEstateHighlight: variant>>>>"
)

# Detail payload, read at `ad`. Ids and coordinates are text so that both 7 and "7" parse.
DETAIL_PAYLOAD_DDL = (
    "ad struct<"
    "listId: string, subject: variant, description: variant, body: variant, listTime: variant, "
    "canonicalUrl: variant, priceValue: variant, price: variant, priceLabel: variant, oldPrice: variant, "
    "breadcrumbUrls: array<struct<label: variant>>, "
    f"properties: {PROPERTY_TYPE}, "
    "location: struct<address: variant, neighbourhood: string, neighbourhoodId: string, "
    "municipality: string, municipalityId: string, uf: string, zipcode: string, mapLati: string, "
    "mapLong: string, ddd: string, zone: string, zoneId: string, region: string>>"
)

# Stored JSON text columns, parsed back.
PRICING_DDL = "price variant, old_price variant, price_label variant"
CHARACTERISTICS_TYPE = "map<string, array<string>>"
DETAILS_TYPE = "map<string, string>"
BADGES_TYPE = "array<string>"
