"""Column expressions for dynamically typed JSON values, text clean-up, money and maps.

All of these are built-in Spark expressions, so they run inside the JVM (mostly inside
whole-stage codegen) on every executor; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON texts that count as false in the site's fallback chains (Python truthiness).
FALSY_JSON = ["null", "false", "0", '""', "[]", "{}"]

# Leading and trailing white space, including tabs, line breaks and no-break spaces.
STRIP_PATTERN = r"(?U)^\s+|\s+$"

# pt-BR money: digits with '.' thousand separators and an optional ',' decimal part.
MONEY_PATTERN = r"[0-9][0-9.]*(,[0-9]+)?"

MONEY_TYPE = "decimal(14,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def variant_json(v: str | Column) -> Column:
    """JSON text of a VARIANT value; SQL null when the value is absent."""
    return F.to_json(col(v))


def truthy_json(j: str | Column) -> Column:
    """True when a JSON text is truthy: not absent, null, false, 0, '', [] or {}."""
    j = col(j)
    return j.isNotNull() & ~j.isin(*FALSY_JSON)


def truthy_variant(v: str | Column) -> Column:
    return truthy_json(variant_json(v))


def truthy_text(s: str | Column) -> Column:
    """Truthiness of a text field: not null and not ''."""
    s = col(s)
    return s.isNotNull() & (s != "")


def or_else(*cols: str | Column) -> Column:
    """Python's `a or b or c` for text: the first truthy operand, else the last one as it is."""
    cols = [col(c) for c in cols]
    out = cols[-1]
    for c in reversed(cols[:-1]):
        out = F.when(truthy_text(c), c).otherwise(out)
    return out


def first_truthy(*variants: Column, default: Column | None = None) -> Column:
    """Text of the first truthy VARIANT value, else `default` ('' when not given). The values' JSON
    types count: the number 0 is falsy, the string "0" is not."""
    return F.coalesce(*[truthy_variant_text(v) for v in variants], F.lit("") if default is None else default)


def truthy_variant_text(v: str | Column) -> Column:
    """Text of a truthy VARIANT value, else null. A string is taken as it is: writing it as JSON costs much more."""
    v = col(v)
    string = F.try_variant_get(v, "$", "string")
    return F.when(F.schema_of_variant(v) == "STRING", F.when(string != "", string)).otherwise(truthy_or_null_json(variant_json(v)))


def truthy_or_null_json(j: str | Column) -> Column:
    """The JSON text when truthy, else null."""
    j = col(j)
    return F.when(truthy_json(j), j)


def flag(v: str | Column) -> Column:
    """1 when a VARIANT value is truthy, else 0."""
    return F.when(truthy_variant(v), F.lit(1)).otherwise(F.lit(0))


def variant_kind(v: str | Column) -> Column:
    """'missing', 'null', 'string', 'number', 'boolean', 'array' or 'object'."""
    sch = F.schema_of_variant(col(v))
    return (
        F.when(col(v).isNull(), F.lit("missing"))
        .when(sch == "VOID", F.lit("null"))
        .when(sch == "STRING", F.lit("string"))
        .when(sch == "BOOLEAN", F.lit("boolean"))
        .when(sch.startswith("ARRAY"), F.lit("array"))
        .when(sch.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def is_json_integer(v: str | Column) -> Column:
    """True when a VARIANT holds a JSON integer (not text, not a number with a fraction part)."""
    sch = F.schema_of_variant(col(v))
    return col(v).isNotNull() & sch.isin("TINYINT", "SMALLINT", "INT", "BIGINT")


def variant_text(v: str | Column) -> Column:
    """A string value as it is; any other value as its JSON text; null when absent or null."""
    v = col(v)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(
        F.when(~F.is_variant_null(v), F.to_json(v))
    )


def json_string(s: str | Column) -> Column:
    """A text value written as a JSON string literal (quotes, escapes, non-ASCII kept)."""
    j = F.to_json(F.struct(col(s).alias("s")))
    # {"s":"..."} -> "..."
    return j.substr(F.lit(6), F.length(j) - 6)


def strip(s: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(col(s), STRIP_PATTERN, "")


def money_from_json(j: str | Column) -> Column:
    """Typed money from the JSON text of a price.

    A JSON number keeps its value. A JSON string is read in pt-BR form: the first run of digits
    with '.' thousand separators and an optional ',' decimal part ('R$ 2.500' is 2500.00).
    No match, '' or any other type gives null.
    """
    j = col(j)
    text_amount = F.regexp_extract(j, MONEY_PATTERN, 0)
    normalised = F.regexp_replace(F.regexp_replace(text_amount, r"\.", ""), ",", ".")
    return F.when(
        j.startswith('"'),
        F.when(text_amount != "", normalised.try_cast(MONEY_TYPE)),
    ).otherwise(F.when(F.regexp_like(j, F.lit(r"^-?[0-9]")), j.try_cast(MONEY_TYPE)))


def money_from_text(s: str | Column) -> Column:
    """Typed money from display text such as 'R$ 1.180' (condominio, iptu)."""
    s = col(s)
    text_amount = F.regexp_extract(s, MONEY_PATTERN, 0)
    normalised = F.regexp_replace(F.regexp_replace(text_amount, r"\.", ""), ",", ".")
    return F.when(s.isNotNull() & (text_amount != ""), normalised.try_cast(MONEY_TYPE))


def leading_int(s: str | Column) -> Column:
    """Leading integer of a text such as '65m²'; null when it does not start with digits."""
    s = col(s)
    digits = F.regexp_extract(strip(s), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def int_text(s: str | Column) -> Column:
    """An integer written as text ('3'), else null."""
    s = col(s)
    t = strip(s)
    return F.when(F.regexp_like(t, F.lit(r"^-?[0-9]+$")), t.try_cast("int"))


def last_wins_map(entries: str | Column, key: str = "k", value: str = "v") -> Column:
    """Map from an array of (key, value) structs: a repeated key takes the last value but keeps
    its first position. Null keys are skipped. Never raises on duplicate keys."""

    def as_map(es: Column) -> Column:
        keys = F.array_distinct(F.filter(F.transform(es, lambda e: e[key]), lambda k: k.isNotNull()))
        pairs = F.transform(
            keys,
            lambda k: F.struct(
                k.alias("key"),
                F.element_at(F.filter(es, lambda e: e[key] == k), -1)[value].alias("value"),
            ),
        )
        return F.map_from_entries(pairs)

    # As the variable of a lambda, the entries are made once, and not again for every key.
    return F.get(F.transform(F.array(col(entries)), as_map), F.lit(0))


def json_to_text(j: str | Column) -> Column:
    """A JSON text as a display value: a string is unquoted and unescaped, anything else stays
    as written; null stays null."""
    j = col(j)
    unquoted = F.get_json_object(F.concat(F.lit('{"v":'), j, F.lit("}")), "$.v")
    return F.when(j.startswith('"'), unquoted).otherwise(j)
