"""Extraction: embedded JSON out of fetched pages, one row per listing sighting or detail page.

Everything here is a narrow transformation (no shuffle): the HTML is parsed where it was read,
and only compact typed columns leave the scan stage. Callers drop `html` before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import values as V
from vitrine.functions.fingerprint import fingerprint
from vitrine.sources.schemas import CATALOG_PAYLOAD_DDL, DETAIL_PAYLOAD_DDL

# Opening tag of the search-result payload script: <script ... id="__NEXT_DATA__" ...>.
CATALOG_TAG = r"""<(?i:script)\b[^>]*?\s(?i:id)\s*=\s*["']__NEXT_DATA__["'][^>]*>"""
# The same element with its text content captured, up to the first closing tag.
CATALOG_BODY = CATALOG_TAG + r"([^<]*+(?:<(?!/(?i:script))[^<]*+)*+)</(?i:script)"
# Any script opening tag; quoted attribute values may contain '>'.
SCRIPT_TAG = r"""<(?i:script)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
DETAIL_ID = r"""\s(?i:id)\s*=\s*["']initial-data["']"""
DATA_JSON = r"""\s(?i:data-json)\s*=\s*(?:"([^"]*)"|'([^']*)')"""

# HTML entities decoded in the detail attribute, '&amp;' last so that '&amp;quot;' stays '&quot;'.
ENTITIES = [("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&lt;", "<"), ("&gt;", ">"), ("&nbsp;", " ")]

# Properties promoted to their own columns, per page kind.
CATALOG_PROMOTED = ["real_estate_type", "condominio", "iptu", "size", "rooms", "bathrooms", "garage_spaces"]
DETAIL_PROMOTED = ["real_estate_type", "condominio", "size", "rooms", "bathrooms", "garage_spaces"]
# Property names that never reach the residual `details` map.
CATALOG_NOT_DETAILS = ["category", *CATALOG_PROMOTED, "re_features", "re_complex_features"]
DETAIL_NOT_DETAILS = ["category", *DETAIL_PROMOTED, "re_features", "re_complex_features"]
FEATURE_PROPERTIES = ["re_features", "re_complex_features"]

# Display badges, in the order they are listed; professionalAd is a flag but not a badge.
BADGES = [
    ("is_featured", "isFeatured"),
    ("fixed_on_top", "fixedOnTop"),
    ("price_reduction_badge", "priceReductionBadge"),
    ("has_real_estate_highlight", "hasRealEstateHighlight"),
]
FLAGS = [("professional_ad", "professionalAd"), *BADGES]

DEFAULT_TZ = "America/Sao_Paulo"

# What a listing keeps of its page.
LISTING_PAGE_COLS = [
    "page_id", "run_id", "request_url", "url", "status", "fetched_at", "region_slug", "page_index_int", "page_size_int",
]


def _with_only_value(df: DataFrame, body: str, ddl: str, name: str) -> DataFrame:
    """Adds the JSON object in the column `body` as `name`, null unless the whole text is that one value.
    It is read as the only element of an array, which any text after the value breaks, but for a closing
    bracket. The array is a column of its own, so that the text is parsed once."""
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<struct<{ddl}>>")
    # Trimming reads the whole text, so it is done only where white space may follow the value.
    closed = F.col(body).endswith("}") | F.rtrim(F.col(body), F.lit(" \t\r\n")).endswith("}")
    whole = (F.size("_values") == 1) & closed
    return df.withColumn("_values", listed).withColumn(name, F.when(whole, F.get("_values", F.lit(0)))).drop("_values")


def _is_json_text(body: Column) -> Column:
    """True when the whole text is one JSON value (objects with repeated keys included): it then fits
    both into an array and into an object."""
    element = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(element, F.lit(False)) & member


def catalog_pages(pages: DataFrame) -> DataFrame:
    """Parse search-result pages: adds `payload` (props.pageProps, null when unusable),
    `has_payload`, `reason` (why there is no payload) and `html_chars`; drops `html`."""
    # The tag is looked for alone only on pages where it has no content.
    body = F.coalesce(F.nullif(F.regexp_extract("html", CATALOG_BODY, 1), F.lit("")), F.when(F.col("html").rlike(CATALOG_TAG), F.lit("")))
    parsed = pages.select(
        *[c for c in pages.columns if c != "html"],
        F.length("html").alias("html_chars"),
        F.octet_length("html").alias("html_bytes"),
        F.col("html").isNull().alias("_no_html"),
        body.alias("_body"),
    )
    parsed = _with_only_value(parsed, "_body", CATALOG_PAYLOAD_DDL, "payload")
    parsed = parsed.withColumn("payload", F.col("payload")["props"]["pageProps"])
    # Usable pages come first, as looking for blank text reads the whole of it.
    reason = (
        F.when(F.col("payload").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_no_html"), F.lit("no_html"))
        .when(F.col("_body").isNull(), F.lit("no_tag"))
        .when(V.strip("_body") == "", F.lit("empty"))
        .when(~_is_json_text(F.col("_body")), F.lit("malformed"))
        .otherwise(F.lit("wrong_shape"))
    )
    p = F.col("payload")
    return (
        parsed.withColumn("has_payload", p.isNotNull())
        .withColumn("reason", reason)
        .withColumn("page_index_int", F.when(V.is_json_integer(p["pageIndex"]), F.try_variant_get(p["pageIndex"], "$", "long")))
        .withColumn("page_size_int", F.when(V.is_json_integer(p["pageSize"]), F.try_variant_get(p["pageSize"], "$", "long")))
        .drop("_body", "_no_html")
    )


def paging_numbers(cat_pages: DataFrame) -> DataFrame:
    """Paging numbers and ad count of parsed search-result pages, as JSON text."""
    p = F.col("payload")
    return cat_pages.select(
        "page_id",
        "has_payload",
        V.variant_json(p["totalOfAds"]).alias("total_of_ads"),
        V.variant_json(p["pageSize"]).alias("page_size"),
        V.variant_json(p["pageIndex"]).alias("page_index"),
        F.when(F.col("has_payload"), F.coalesce(F.size(p["ads"]), F.lit(0)))
        .cast("int")
        .alias("ad_count"),
    ).withColumn("ad_count", F.when(F.col("ad_count") < 0, F.lit(0)).otherwise(F.col("ad_count")))


def explode_listings(cat_pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each payload's ads[] in page order (`pos` 0-based, `ad` struct).

    Pages without elements are dropped after the explosion. A filter before it would move below the
    parsing, and parse every page once more for itself."""
    listed = cat_pages.select(*(keep or LISTING_PAGE_COLS), F.posexplode_outer(F.col("payload")["ads"]).alias("pos", "ad"))
    return listed.filter(F.col("pos").isNotNull())


def _uid(list_id: Column) -> Column:
    return F.coalesce(list_id, F.lit(""))


def listing_title(ad: Column) -> Column:
    return V.first_truthy(ad["subject"], ad["title"])


def with_identity(listings: DataFrame) -> DataFrame:
    """uid (listId as text, '' when missing) and title with its fallback chain."""
    ad = F.col("ad")
    return listings.withColumn("uid", _uid(ad["listId"])).withColumn("title", listing_title(ad))


def drop_unidentified(listings: DataFrame) -> DataFrame:
    """Drop elements that have neither a listing id nor a title."""
    return listings.filter((F.col("uid") != "") | (F.col("title") != ""))


def unidentified(listings: DataFrame) -> DataFrame:
    """The elements `drop_unidentified` removes."""
    return listings.filter((F.col("uid") == "") & (F.col("title") == ""))


def promoted(props: Column, name: str) -> Column:
    """Value of the last property with this exact name (even when that value is null)."""
    return F.try_element_at(F.filter(props, lambda p: p["name"] == name), F.lit(-1))["value"]


def characteristics(props: Column) -> Column:
    """Feature map from re_features / re_complex_features: key label ?: name; value the non-empty
    `values` list, else `value` split on commas, stripped, blanks dropped. Last key wins."""
    feats = F.filter(F.coalesce(props, F.array()), lambda p: p["name"].isin(*FEATURE_PROPERTIES))
    entries = F.transform(
        feats,
        lambda p: F.struct(
            V.first_truthy(p["label"], default=p["name"]).alias("k"),
            F.when(F.size(p["values"]) > 0, p["values"])
            .otherwise(
                F.filter(
                    F.transform(F.split(F.coalesce(p["value"], F.lit("")), ","), lambda x: V.strip(x)),
                    lambda x: x != "",
                )
            )
            .alias("v"),
        ),
    )
    return V.last_wins_map(entries)


def residual_details(props: Column, not_details: list[str]) -> Column:
    """label -> value for every labelled property outside the promoted set; last label wins.
    Names are judged first, as they leave few labels to look at."""
    kept = F.filter(
        F.coalesce(props, F.array()),
        lambda p: ~F.coalesce(p["name"], F.lit("")).isin(*not_details) & V.truthy_variant(p["label"]),
    )
    return V.last_wins_map(F.transform(kept, lambda p: F.struct(V.variant_text(p["label"]).alias("k"), p["value"].alias("v"))))


def badges(ad: Column) -> Column:
    """Names of the set display badges, in fixed order."""
    return F.array_compact(F.array(*[F.when(V.truthy_variant(ad[key]), F.lit(name)) for name, key in BADGES]))


def listing_time(ad: Column, tz: str = DEFAULT_TZ) -> Column:
    """origListTime ?: date. A JSON number becomes local ISO seconds in `tz`; a string passes
    through unchanged; anything else gives ''."""
    v = F.when(V.truthy_variant(ad["origListTime"]), ad["origListTime"]).otherwise(ad["date"])
    kind = V.variant_kind(v)
    seconds = F.floor(F.try_variant_get(v, "$", "double")).cast("long")
    local = F.convert_timezone(
        F.lit("UTC"), F.lit(tz), F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    )
    return (
        F.when(kind == "number", F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"))
        .when(kind == "string", F.try_variant_get(v, "$", "string"))
        .otherwise(F.lit(""))
    )


def price_json(ad: Column) -> Column:
    """JSON text of priceValue ?: price, null when both are falsy."""
    pv, pr = V.variant_json(ad["priceValue"]), V.variant_json(ad["price"])
    return F.when(V.truthy_json(pv), pv).when(V.truthy_json(pr), pr)


def old_price_json(ad: Column) -> Column:
    return V.truthy_or_null_json(V.variant_json(ad["oldPrice"]))


def project_catalog(listings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The stored catalog row of each kept sighting, nested values kept typed, plus fingerprint.

    Expects `with_identity` columns. Adds: code, url (listing), date, location fields, pricing
    (price / old_price JSON texts), old_price, characteristics, details, badges, promoted
    properties, category_name, flags, watched_state_fingerprint.
    """
    ad = F.col("ad")
    props = ad["properties"]
    loc = ad["locationDetails"]
    pj, oj = price_json(ad), old_price_json(ad)
    out = listings.select(
        *[c for c in listings.columns if c not in ("ad", "url")],
        F.col("url").alias("page_url"),
        F.col("uid").alias("code"),
        V.first_truthy(ad["friendlyUrl"], ad["url"]).alias("url"),
        listing_time(ad, tz).alias("date"),
        V.first_truthy(ad["location"]).alias("location"),
        loc["neighbourhood"].alias("neighbourhood"),
        loc["municipality"].alias("municipality"),
        loc["uf"].alias("uf"),
        loc["ddd"].alias("ddd"),
        pj.alias("price_json"),
        oj.alias("old_price_json"),
        characteristics(props).alias("characteristics"),
        residual_details(props, CATALOG_NOT_DETAILS).alias("details"),
        badges(ad).alias("badges"),
        *[promoted(props, n).alias(n) for n in CATALOG_PROMOTED],
        V.first_truthy(ad["categoryName"], default=V.variant_text(ad["category"])).alias("category_name"),
        *[V.flag(ad[key]).alias(name) for name, key in FLAGS],
        props.alias("properties"),
    )
    return out.withColumn(
        "watched_state_fingerprint",
        fingerprint("uid", "price_json", "old_price_json", "price_reduction_badge"),
    )


def catalog_encounters(pages: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Search-result pages to kept listing sightings ("encounters"), one per (page_id, pos).

    Repeated deliveries of a page are not removed here; see `distinct_encounters`.
    """
    cat = catalog_pages(pages.filter(F.col("spider") == "catalog"))
    return project_catalog(drop_unidentified(with_identity(explode_listings(cat))), tz)


def distinct_encounters(encounters: DataFrame) -> DataFrame:
    """Encounters with redelivered pages counted once (copies repeat page_id exactly)."""
    return encounters.dropDuplicates(["page_id", "pos"])


# ---------------------------------------------------------------------------- detail pages


def detail_pages(pages: DataFrame) -> DataFrame:
    """Parse detail pages: adds `ad` (payload object, null when unusable) and `has_payload`;
    keeps `html_chars` / `html_bytes` and drops `html`."""
    tags = F.regexp_extract_all(F.coalesce(F.col("html"), F.lit("")), F.lit(SCRIPT_TAG), 0)
    found = pages.select(
        *[c for c in pages.columns if c != "html"],
        F.length("html").alias("html_chars"),
        F.octet_length("html").alias("html_bytes"),
        F.try_element_at(F.filter(tags, lambda t: t.rlike(DETAIL_ID)), F.lit(1)).alias("_tag"),
    )
    # Most pages have double quotes; the attribute is looked for again only where it has none.
    found = found.withColumn("_raw", F.coalesce(F.nullif(F.regexp_extract("_tag", DATA_JSON, 1), F.lit("")), F.regexp_extract("_tag", DATA_JSON, 2)))
    decoded = F.col("_raw")
    for entity, char in [*ENTITIES, ("&amp;", "&")]:
        decoded = F.replace(decoded, F.lit(entity), F.lit(char))
    found = found.withColumn("_body", F.when(F.col("_raw") != "", decoded))
    parsed = _with_only_value(found, "_body", DETAIL_PAYLOAD_DDL, "ad").drop("_tag", "_raw", "_body")
    return parsed.withColumn("ad", F.col("ad")["ad"]).withColumn("has_payload", F.col("ad").isNotNull())


def breadcrumb(ad: Column) -> Column:
    labels = F.filter(F.transform(ad["breadcrumbUrls"], lambda c: c["label"]), V.truthy_variant)
    return F.coalesce(F.array_join(F.transform(labels, V.variant_text), " > "), F.lit(""))


def full_location(loc: Column) -> Column:
    parts = [F.when(V.truthy_text(loc[k]), loc[k]) for k in ("neighbourhood", "municipality", "uf")]
    return F.concat_ws(", ", *parts)


def detail_pricing_json(ad: Column) -> Column:
    """Pricing of a detail page as JSON text with keys in insertion order: price, price_label,
    old_price (falsy values omitted)."""
    pj = price_json(ad)
    lj = V.truthy_or_null_json(V.variant_json(ad["priceLabel"]))
    oj = old_price_json(ad)
    inner = F.concat_ws(
        ", ",
        F.when(pj.isNotNull(), F.concat(F.lit('"price": '), pj)),
        F.when(lj.isNotNull(), F.concat(F.lit('"price_label": '), lj)),
        F.when(oj.isNotNull(), F.concat(F.lit('"old_price": '), oj)),
    )
    return F.concat(F.lit("{"), inner, F.lit("}"))


def project_details(parsed: DataFrame) -> DataFrame:
    """The stored detail row of each parsed detail page, exactly one per page.

    A page without payload gives '' for the text columns, empty nested values and nulls."""
    ad = F.col("ad")
    loc = ad["location"]
    props = ad["properties"]
    has = F.col("has_payload")
    return parsed.select(
        *[c for c in parsed.columns if c not in ("ad", "url")],
        F.col("url").alias("page_url"),
        V.first_truthy(ad["subject"]).alias("title"),
        V.first_truthy(ad["description"], ad["body"]).alias("description"),
        F.coalesce(ad["listId"], F.lit("")).alias("code"),
        F.when(V.truthy_variant(ad["listTime"]), V.variant_text(ad["listTime"])).otherwise(F.lit("")).alias("date"),
        V.first_truthy(ad["canonicalUrl"], default=F.col("url")).alias("url"),
        F.when(has, breadcrumb(ad)).otherwise(F.lit("")).alias("breadcrumb"),
        price_json(ad).alias("price_json"),
        V.variant_json(ad["priceValue"]).alias("price_value_json"),
        V.truthy_or_null_json(V.variant_json(ad["priceLabel"])).alias("price_label_json"),
        old_price_json(ad).alias("old_price_json"),
        F.when(has, detail_pricing_json(ad)).otherwise(F.lit("{}")).alias("pricing"),
        F.when(has, characteristics(props)).otherwise(F.create_map().cast("map<string,array<string>>")).alias(
            "characteristics"
        ),
        F.when(has, residual_details(props, DETAIL_NOT_DETAILS)).otherwise(
            F.create_map().cast("map<string,string>")
        ).alias("details"),
        *[promoted(props, n).alias(n) for n in DETAIL_PROMOTED],
        V.first_truthy(loc["address"]).alias("street_address"),
        F.when(has, full_location(loc)).otherwise(F.lit("")).alias("full_location"),
        loc["neighbourhood"].alias("neighbourhood"),
        V.strip(loc["neighbourhoodId"]).try_cast("bigint").alias("neighbourhood_id"),
        loc["municipality"].alias("municipality"),
        V.strip(loc["municipalityId"]).try_cast("bigint").alias("municipality_id"),
        loc["uf"].alias("uf"),
        loc["zipcode"].alias("zipcode"),
        loc["ddd"].alias("ddd"),
        loc["zone"].alias("zone"),
        V.strip(loc["zoneId"]).try_cast("bigint").alias("zone_id"),
        loc["region"].alias("region"),
        V.strip(loc["mapLati"]).try_cast("double").alias("lat"),
        V.strip(loc["mapLong"]).try_cast("double").alias("lng"),
        props.alias("properties"),
    )


def detail_rows(pages: DataFrame) -> DataFrame:
    """Detail pages (spider 'ad') to stored detail rows, one per delivered page."""
    return project_details(detail_pages(pages.filter(F.col("spider") == "ad")))
