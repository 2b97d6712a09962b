"""The watched-state fingerprint: SHA-256 hex of a byte-exact JSON text.

The stored tables key change detection on this digest, so it must reproduce Python's
`json.dumps(..., sort_keys=True, ensure_ascii=False)` output exactly:

    {"uid": U, "watched": {"old_price": O, "price_reduction_badge": B, "pricing": P}}

with ", " and ": " separators, keys sorted, `O` an explicit null when falsy and absent
`pricing` keys omitted. `to_json(struct(...))` is compact and drops nulls, so the text is
assembled from JSON tokens instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.values import col, json_string


def watched_state_text(
    uid: str | Column,
    price_json: str | Column,
    old_price_json: str | Column,
    badge: str | Column,
    outer_old_price_json: str | Column | None = None,
) -> Column:
    """The JSON text that is hashed. `price_json` / `old_price_json` are the JSON texts of the
    `pricing` entries, null when absent; `badge` is 0 or 1. The outer `old_price` is
    `outer_old_price_json` when given (a stored row keeps it apart from `pricing`), else the
    pricing entry; null gives an explicit JSON null."""
    price, old = col(price_json), col(old_price_json)
    outer = old if outer_old_price_json is None else col(outer_old_price_json)
    pricing = F.concat_ws(
        ", ",
        F.when(old.isNotNull(), F.concat(F.lit('"old_price": '), old)),
        F.when(price.isNotNull(), F.concat(F.lit('"price": '), price)),
    )
    return F.concat(
        F.lit('{"uid": '),
        json_string(uid),
        F.lit(', "watched": {"old_price": '),
        F.coalesce(outer, F.lit("null")),
        F.lit(', "price_reduction_badge": '),
        col(badge).cast("string"),
        F.lit(', "pricing": {'),
        pricing,
        F.lit("}}}"),
    )


def fingerprint(
    uid: str | Column,
    price_json: str | Column,
    old_price_json: str | Column,
    badge: str | Column,
    outer_old_price_json: str | Column | None = None,
) -> Column:
    """Lower-case SHA-256 hex of `watched_state_text`."""
    return F.sha2(watched_state_text(uid, price_json, old_price_json, badge, outer_old_price_json), 256)
