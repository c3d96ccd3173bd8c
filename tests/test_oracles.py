"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from realign import jobs
from realign.operators import latest, scope
from realign.plans import reconcile
from realign.sources import index

TABLES = ("listing_rows", "catalog_rows", "search_rows", "reference_rows", "catalog_refs",
          "scope_listings", "scope_clients", "state_map")

CASES = {
    "latest_per_segment": (jobs.latest_per_segment, latest.LATEST_PER_SEGMENT_SQL),
    "merge_entity_columns": (jobs.merge_entity_columns, latest.MERGE_ENTITY_COLUMNS_SQL),
    "resolve_clients": (jobs.resolve_clients, scope.RESOLVE_CLIENTS_SQL),
    "references_by_client": (jobs.references_by_client, scope.REFERENCES_BY_CLIENT_SQL),
    "references_by_key": (jobs.references_by_key, scope.REFERENCES_BY_KEY_SQL),
    "apply_scope": (jobs.apply_scope, scope.APPLY_SCOPE_SQL),
    "reconcile_counts": (jobs.reconcile_counts, reconcile.RECONCILE_COUNTS_SQL),
    "reconcile_ids": (jobs.reconcile_ids, reconcile.RECONCILE_IDS_SQL),
    "coverage_audit": (jobs.coverage_audit, reconcile.COVERAGE_AUDIT_SQL),
    "key_presence": (jobs.key_presence, reconcile.KEY_PRESENCE_SQL),
    "document_presence": (jobs.document_presence, reconcile.DOCUMENT_PRESENCE_SQL),
    "check_shapes": (jobs.check_shapes, reconcile.CHECK_SHAPES_SQL),
    "reconcile_states": (jobs.reconcile_states, reconcile.RECONCILE_STATES_SQL),
    "expected_values": (jobs.expected_values, reconcile.EXPECTED_VALUES_SQL),
    "diff_documents": (jobs.diff_documents, reconcile.DIFF_DOCUMENTS_SQL),
    "diff_media": (jobs.diff_media, reconcile.DIFF_MEDIA_SQL),
    "count_flags": (jobs.count_flags, reconcile.COUNT_FLAGS_SQL),
    "reconcile_summary": (jobs.reconcile_summary, reconcile.RECONCILE_SUMMARY_SQL),
    "media_presence": (jobs.media_presence, reconcile.MEDIA_PRESENCE_SQL),
    "state_type": (jobs.state_type, jobs.STATE_TYPE_SQL),
    "size_stats": (jobs.size_stats, jobs.SIZE_STATS_SQL),
    "column_presence": (jobs.column_presence, jobs.COLUMN_PRESENCE_SQL),
    "validation_inputs": (jobs.validation_inputs, jobs.VALIDATION_INPUTS_SQL),
    "delete_catalog": (jobs.delete_catalog, jobs.DELETE_CATALOG_SQL),
    "stream_catalog_upsert": (jobs.stream_catalog_upsert, jobs.STREAM_CATALOG_UPSERT_SQL),
    "replace_scope": (jobs.replace_scope, jobs.REPLACE_SCOPE_SQL),
    "align_catalog_keys": (jobs.align_catalog_keys, jobs.ALIGN_CATALOG_KEYS_SQL),
    "scope_documents": (jobs.scope_documents, jobs.SCOPE_DOCUMENTS_SQL),
    "purge_all": (jobs.purge_all, jobs.PURGE_ALL_SQL),
    "reference_presence": (jobs.reference_presence, reconcile.REFERENCE_PRESENCE_SQL),
    "count_by": (jobs.count_by, jobs.COUNT_BY_SQL),
    "distinct_keys": (jobs.distinct_keys, jobs.DISTINCT_KEYS_SQL),
    "prefix_id": (jobs.prefix_id, jobs.PREFIX_ID_SQL),
    "rekey_reference": (jobs.rekey_reference, jobs.REKEY_REFERENCE_SQL),
    "migrate_references": (jobs.migrate_references, jobs.MIGRATE_REFERENCES_SQL),
    "assert_keys": (jobs.assert_keys, jobs.ASSERT_KEYS_SQL),
    "trial_rows": (jobs.trial_rows, jobs.TRIAL_ROWS_SQL),
    "scan_segment": (jobs.scan_segment, jobs.SCAN_SEGMENT_SQL),
    "lookup_segment": (jobs.lookup_segment, jobs.LOOKUP_SEGMENT_SQL),
    "build_lookup_index": (jobs.build_lookup_index, index.INDEX_ENTRIES_SQL),
    "lookup_entities": (jobs.lookup_entities, jobs.LOOKUP_ENTITIES_SQL),
    "extract_metadata": (jobs.extract_metadata, jobs.EXTRACT_METADATA_SQL),
    "extract_description": (jobs.extract_description, jobs.EXTRACT_DESCRIPTION_SQL),
    "stamp_times": (jobs.stamp_times, jobs.STAMP_TIMES_SQL),
    "remap_values": (jobs.remap_values, jobs.REMAP_VALUES_SQL),
    "state_stage": (jobs.state_stage_of_catalog, jobs.STATE_STAGE_SQL),
    "purge_country": (jobs.purge_country, jobs.PURGE_COUNTRY_SQL),
    "image_total": (jobs.image_total, jobs.IMAGE_TOTAL_SQL),
    "tombstone_and_delete": (jobs.tombstone_and_delete, jobs.TOMBSTONE_AND_DELETE_SQL),
    "delete_references": (jobs.delete_references, jobs.DELETE_REFERENCES_SQL),
}


def _norm(df: pd.DataFrame):
    def cell(v):
        if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
            return None
        if isinstance(v, (bool,)):
            return v
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if hasattr(v, "item"):
            return cell(v.item())
        return v
    return sorted((tuple(repr(cell(v)) for v in row) for row in df.itertuples(index=False)))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    want = duck.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert _norm(got) == _norm(want)
