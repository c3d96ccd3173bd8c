"""Documents built from the source reconcile clean; injected faults are found exactly."""

import json

import pytest
from pyspark.sql import functions as F

from realign.plans import reconcile as V
from realign.plans.documents import media_documents, search_documents
from realign.sources.tables import Tables


def test_migrate_then_reconcile(spark, sf001):
    t = Tables(spark, sf001)
    rows, smap = t.listing_rows, t.state_map
    docs = [r.asDict() for r in search_documents(rows, smap).collect()]
    # Media envelopes keep the source item's time, as the search table does.
    media = media_documents(rows).alias("m").join(
        V.media_view(rows).select("listing_id", F.col("updated_at").alias("src")),
        F.col("m.PK") == F.col("listing_id")).select("PK", "SK", "country", "data", "status",
                                                       F.col("src").alias("updated_at"), "version")
    media_rows = [r.asDict() for r in media.collect()]
    schema = t.search_rows.schema

    def diffs(doc_rows):
        search = spark.createDataFrame(doc_rows + media_rows, schema)
        return V.count_flags(V.diff_documents(rows, search, smap)).first().asDict(), search

    clean, search = diffs(docs)
    assert clean["rows"] == len(docs) and clean["present"] == len(docs)
    assert all(clean[k] == 0 for k in clean if k not in ("rows", "present"))
    media_clean = V.diff_media(rows, search, state_map=smap)
    assert media_clean.where("needs_resync").count() == 0

    # Faults: two documents missing, one wrong state, one wrong price, one wrong category, one stale.
    faulty = [dict(d) for d in docs]
    bodies = [json.loads(d["data"]) for d in faulty]
    priced = [i for i, b in enumerate(bodies) if b.get("price", {}).get("amounts", {}).get("sale")]
    plain = [i for i in range(len(bodies)) if i not in priced[:1]]
    state_i, cat_i, stale_i = plain[2], plain[3], plain[4]
    bodies[state_i]["state"]["type"] = "not-a-state"
    bodies[priced[0]]["price"]["amounts"]["sale"] = "0.5"
    bodies[cat_i]["category"] = "not-a-category"
    bodies[stale_i]["updatedAt"] = "2000-01-01T00:00:00Z"
    for i, b in enumerate(bodies):
        faulty[i]["data"] = json.dumps(b)
    faulty = faulty[:plain[0]] + faulty[plain[0] + 1:plain[1]] + faulty[plain[1] + 1:]
    got, _ = diffs(faulty)
    assert got["present"] == len(docs) - 2
    assert (got["state_mismatch"], got["price_mismatch"], got["category_mismatch"]) == (1, 1, 1)
    assert (got["timestamp_mismatch"], got["stale"]) == (1, 1)
    assert got["needs_resync"] == 6


def test_migrated_catalog_reconciles_clean(spark, sf001):
    from realign.plans.migrate import migrate_segments
    t = Tables(spark, sf001)
    rows, smap = t.listing_rows, t.state_map
    catalog = migrate_segments(rows, smap, "AE").select(*t.catalog_rows.columns)
    counts = {r.segment: r.difference for r in V.reconcile_counts(rows, catalog).collect()}
    assert set(counts.values()) == {0} and "TOTAL" in counts
    assert V.reconcile_ids(rows, catalog).where(~F.col("present")).count() == 0
    assert V.coverage_audit(rows, catalog).count() == 0
    # A null state on either side counts as a mismatch, so only untyped listings differ.
    untyped = V.source_states(rows, smap).where(F.col("state").isNull()).count()
    assert V.reconcile_states(rows, catalog, smap).agg(F.sum("mismatched")).first()[0] == untyped
    shapes = {(r.segment, r.metric): r.value for r in V.check_shapes(catalog).collect()}
    assert shapes[("SEGMENT#METADATA", "forbidden_hash_rows")] == 0
    typed = catalog.where("segment = 'SEGMENT#STATE' AND state_type IS NOT NULL").count()
    assert shapes[("SEGMENT#STATE", "state_type_matches_rows")] == typed


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents_agree_with_reference_sql(spark, data_dir, name):
    import os

    import duckdb

    from realign import jobs
    sf001 = os.path.join(data_dir, name)
    t = Tables(spark, sf001)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("listing_rows", "state_map"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    expected = {r[0]: r[1:] for r in con.execute(V.EXPECTED_VALUES_SQL).fetchall()}
    meta = {r[0]: r[1:] for r in con.execute(
        "SELECT listing_id, clientId, locationId, reference, createdAt FROM (" + jobs.EXTRACT_METADATA_SQL + ")"
    ).fetchall()}
    docs = {r.PK: json.loads(r.data) for r in search_documents(t.listing_rows, t.state_map).collect()}
    assert set(docs) == set(expected) == set(meta)
    for pk, d in docs.items():
        upd, state, sale, category = expected[pk]
        client, location, reference, created = meta[pk]
        assert d.get("updatedAt") == upd and d["state"].get("type") == state and d.get("category") == category
        assert (d["price"].get("amounts") or {}).get("sale") == sale
        assert d["client"].get("id") == client and d["location"].get("id") == location
        assert d["reference"] == reference and d.get("createdAt") == created
