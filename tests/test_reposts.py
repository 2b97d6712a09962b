"""Re-post candidates: equal normalised title, place and size; made-up stored rows only."""

from __future__ import annotations

import datetime as dt

from vitrine.plans import analytics as A
from vitrine.sources.schemas import AD_DATA_SCHEMA, CATALOG_DATA_SCHEMA, PAGE_SCHEMA


def catalog_rows(rows):
    out = []
    for i, (uid, title, size, hood) in enumerate(rows, start=1):
        row = {f.name: None for f in CATALOG_DATA_SCHEMA.fields}
        row.update(id=i, uid=uid, code=uid, title=title, uf="SP", municipality="São Paulo", neighbourhood=hood,
                   size=size, characteristics="{}", scraped_date=dt.datetime(2026, 1, i, tzinfo=dt.timezone.utc))
        out.append([row[f.name] for f in CATALOG_DATA_SCHEMA.fields])
    return out


def test_relisted_pairs_use_normalised_titles(spark, tmp_path):
    rows = [
        ("11", "Casa  Ámpla\tcom quintal", "120m²", "Moema"),
        ("12", "casa ampla com QUINTAL ", "120m²", "Moema"),
        ("13", "Casa ampla com quintal", "121m²", "Moema"),   # other size
        ("14", "Casa ampla com quintal", "120m²", None),      # unknown place
        ("15", "Casa ampla com quintal", "120m²", "Moema"),
        ("", "Casa ampla com quintal", "120m²", "Moema"),     # id-less
        ("16", "", "120m²", "Moema"),                         # empty title
    ]
    folder = tmp_path / "tables"
    spark.createDataFrame(catalog_rows(rows), CATALOG_DATA_SCHEMA).write.parquet(str(folder / "catalog_data.parquet"))
    spark.createDataFrame([], AD_DATA_SCHEMA).write.parquet(str(folder / "ad_data.parquet"))
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(str(folder / "page_snapshots.parquet"))
    got = sorted((r.uid_a, r.uid_b, r.title_norm) for r in A.relisted_candidates(spark, str(folder)).collect())
    title = "casa ampla com quintal"
    assert got == [("11", "12", title), ("11", "15", title), ("12", "15", title)]
