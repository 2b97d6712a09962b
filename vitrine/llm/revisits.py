"""Web archive captures of pages that had not changed, completed from the response they refer to.

A crawler that is told "304 Not Modified" stores a revisit record without a body. Each is joined, as
of its time, with the latest earlier full response of the same canonical URL. If the validators
agree, the revisit takes over that response's body and headers, updated by those headers that a 304
may carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Headers that a 304 response sends in place of the stored ones (RFC 9110, section 15.4.5).
UPDATED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]


def canonical_url(url: Column) -> Column:
    """Host and the rest, without scheme, fragment and default port; A-Z of the host in lower case,
    and `/` for an empty path. Text without `://` is taken as it is, up to the fragment."""
    plain = F.regexp_replace(url, "#.*$", "")
    rest = F.regexp_replace(plain, "^[^/?]*://", "")
    host = F.regexp_replace(F.translate(F.regexp_extract(rest, "^([^/?]*)", 1), UPPER, LOWER), ":(80|443)$", "")
    path = F.regexp_extract(rest, "^[^/?]*(.*)$", 1)
    return F.when(plain.contains("://"), F.concat(host, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))).otherwise(plain)


def plain_headers(headers: Column) -> Column:
    """Headers with names in lower case; of names that then are equal, the last one counts."""
    named = F.transform(F.map_entries(headers), lambda e: F.struct(F.translate(e["key"], UPPER, LOWER).alias("key"), e["value"].alias("value")))

    def last(e: Column, i: Column) -> Column:
        return ~F.exists(F.slice(named, i + 2, F.size(named) + 1), lambda x: x["key"] == e["key"])

    return F.coalesce(F.map_from_entries(F.filter(named, last)), F.create_map().cast("map<string,string>"))


def _validated(revisit: Column, response: Column) -> Column:
    """Entity tags decide if the revisit has one (weak and strong ones compare alike), else the time of
    the last change; without either there is nothing to contradict."""

    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    changed = "last-modified"
    by_time = F.when(revisit[changed].isNotNull(), F.coalesce(revisit[changed] == response[changed], F.lit(False))).otherwise(True)
    return F.when(revisit["etag"].isNotNull(), F.coalesce(tag(revisit) == tag(response), F.lit(False))).otherwise(by_time)


def resolve_revisits(captures: DataFrame, split: str = "day") -> DataFrame:
    """One row for each revisit among `captures` (`record_id`, `url`, `fetched_at`, `kind` - `response` or
    `revisit` -, `headers`, `payload`): `record_id`, `url`, `fetched_at`, `refers_to`, `outcome`, `headers`
    and `payload`.

    `outcome` is `resolved`, `changed` (validators differ) or `missing` (no earlier response); only
    resolved revisits have a payload and updated headers. Of responses of one time, the greatest
    record_id is the latest; a response of the revisit's own time counts as earlier. Revisits without
    a URL or time are missing theirs. A repeated record gives a repeated row. The search for the
    latest response runs within each URL and `split` of time, and then over one row for each of these,
    so that a URL with very many captures is spread over tasks; payloads join only at the end.
    """
    rows = captures.select(
        "record_id", "url", "fetched_at", "kind", plain_headers(F.col("headers")).alias("headers"), canonical_url(F.col("url")).alias("site"),
        F.date_trunc(split, "fetched_at").alias("part"),
    )
    usable = rows.filter(F.col("site").isNotNull() & F.col("fetched_at").isNotNull())
    response = F.when(F.col("kind") == "response", F.struct("record_id", "headers"))
    order = ["fetched_at", F.col("kind") == "revisit", "record_id"]
    within = Window.partitionBy("site", "part").orderBy(*order)
    found = usable.withColumn("own", F.last(response, ignorenulls=True).over(within)).filter("kind = 'revisit'")
    parts = usable.filter("kind = 'response'").groupBy("site", "part").agg(F.max(F.struct("fetched_at", "record_id")).alias("newest"))
    newest = parts.select("site", "part", F.col("newest")["record_id"].alias("id"))
    steps = found.select("site", "part").distinct().join(newest, ["site", "part"], "full")
    before = steps.withColumn("before", F.last("id", ignorenulls=True).over(Window.partitionBy("site").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    found = found.join(before.select("site", "part", "before"), ["site", "part"]).withColumn("refers_to", F.coalesce(F.col("own")["record_id"], "before"))
    lost = rows.filter("kind = 'revisit' and (site is null or fetched_at is null)").withColumn("refers_to", F.lit(None).cast(rows.schema["record_id"].dataType))
    wanted = ["record_id", "url", "fetched_at", "headers", "refers_to"]
    stored = captures.filter("kind = 'response' and record_id is not null").dropDuplicates(["record_id"])
    stored = stored.select(F.col("record_id").alias("refers_to"), plain_headers(F.col("headers")).alias("stored"), "payload")
    out = found.select(*wanted).unionByName(lost.select(*wanted)).join(stored, "refers_to", "left")
    valid = _validated(F.col("headers"), F.col("stored"))
    kept = F.map_filter("stored", lambda k, _: ~(k.isin(UPDATED) & F.map_contains_key("headers", k)))
    merged = F.map_concat(kept, F.map_filter("headers", lambda k, _: k.isin(UPDATED)))
    outcome = F.when(F.col("stored").isNull(), "missing").when(valid, "resolved").otherwise("changed")
    resolved = outcome == "resolved"
    return out.select(
        "record_id", "url", "fetched_at", "refers_to", outcome.alias("outcome"), F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("payload")).alias("payload"),
    )
