"""Nested JSON columns of stored rows survive a typed round trip; made-up rows only."""

from __future__ import annotations

from vitrine.plans import version_jobs as VJ
from vitrine.sources.schemas import AD_DATA_SCHEMA, CATALOG_DATA_SCHEMA


def stored(schema, rows):
    out = []
    for values in rows:
        row = {f.name: None for f in schema.fields}
        row.update(values)
        out.append([row[f.name] for f in schema.fields])
    return out


def test_round_trip_and_entries(spark, tmp_path):
    catalog = stored(CATALOG_DATA_SCHEMA, [
        dict(id=1, pricing='{"price": 2500, "old_price": "R$ 2.600"}', characteristics='{"Área": ["Piscina", "Sauna"]}',
             details='{}', badges='["is_featured", "fixed_on_top"]'),
        dict(id=2, pricing="{}", characteristics="{}", details='{"Andar":  "3º"}', badges="[]"),
    ])
    ads = stored(AD_DATA_SCHEMA, [
        dict(id=9, pricing='{"price": "R$ 1.000", "price_label": "Aluguel"}', characteristics="{}", details=None),
    ])
    folder = tmp_path / "tables"
    spark.createDataFrame(catalog, CATALOG_DATA_SCHEMA).write.parquet(str(folder / "catalog_data.parquet"))
    spark.createDataFrame(ads, AD_DATA_SCHEMA).write.parquet(str(folder / "ad_data.parquet"))
    got = {(r.table_name, r.id, r.column_name): (r.entries, r.round_trip_equal)
           for r in VJ.serialize_nested(spark, str(folder)).collect()}
    assert got[("catalog_data", 1, "pricing")] == (2, True)
    assert got[("catalog_data", 1, "characteristics")] == (1, True)
    assert got[("catalog_data", 1, "badges")] == (2, True)
    assert got[("catalog_data", 2, "pricing")] == (0, True)
    assert got[("catalog_data", 2, "badges")] == (0, True)
    assert got[("catalog_data", 2, "details")] == (1, True)
    assert got[("ad_data", 9, "pricing")] == (2, True)
    assert got[("ad_data", 9, "details")] == (None, True)
    assert len(got) == 2 * 4 + 3
