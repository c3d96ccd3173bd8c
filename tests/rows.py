"""Builders of small listing tables for tests (all values made up for the test)."""

from __future__ import annotations

from realign.sources.tables import CATALOG_ROWS, LISTING_ROWS, SEARCH_ROWS

_seq = iter(range(1, 1_000_000))


def listing_row(listing_id, segment, updated_at=None, created_at=None, data=None, **cols):
    row = {f.name: None for f in LISTING_ROWS.fields}
    row.update(listing_id=listing_id, segment=segment, updated_at=updated_at, created_at=created_at,
               data=data, change_seq=cols.pop("change_seq", next(_seq)))
    row.update(cols)
    return row


def listings(spark, rows):
    from datetime import datetime
    fixed = []
    for r in rows:
        r = dict(r)
        r.setdefault("exported_at", None)
        if r["exported_at"] is None:
            r["exported_at"] = datetime(2025, 1, 1)
        fixed.append(tuple(r[f.name] for f in LISTING_ROWS.fields))
    return spark.createDataFrame(fixed, LISTING_ROWS)


def catalog(spark, rows):
    out = []
    for r in rows:
        full = {f.name: None for f in CATALOG_ROWS.fields}
        full.update(r)
        out.append(tuple(full[f.name] for f in CATALOG_ROWS.fields))
    return spark.createDataFrame(out, CATALOG_ROWS)


def search(spark, rows):
    out = []
    for r in rows:
        full = {f.name: None for f in SEARCH_ROWS.fields}
        full.update(r)
        out.append(tuple(full[f.name] for f in SEARCH_ROWS.fields))
    return spark.createDataFrame(out, SEARCH_ROWS)
