"""The change stream converges to the batch job whatever the arrival order."""

import os

import pytest

from realign import jobs
from realign.functions.states import state_map_frame
from realign.plans.migrate import migrate_segments
from realign.plans.documents import media_documents, search_documents
from realign.streaming.changes import stream_catalog_upsert, stream_media_documents, stream_search_documents
from tests.rows import listing_row as r, listings

# Made-up changes: listing 1's STATE is updated, then an older version arrives late.
BATCHES = [
    [r("1", "SEGMENT#STATE", "2024-01-01T00:00:00Z", data='{"type": "draft"}', change_seq=1),
     r("2", "SEGMENT#PRICE", "2024-01-01T00:00:00Z", data='{"type": "rent"}', change_seq=2)],
    [r("1", "SEGMENT#STATE", "2024-03-01T00:00:00Z", data='{"type": "live"}', change_seq=3),
     r(None, "SEGMENT#STATE", "2024-03-01T00:00:00Z", data='{"type": "live"}', change_seq=4)],
    [r("1", "SEGMENT#STATE", "2024-02-01T00:00:00Z", data='{"type": "archived"}', change_seq=5),
     r("2", "SEGMENT#PRICE", "2024-01-01T00:00:00Z", data='{"type": "rent"}', change_seq=2)],
]


def _write_batches(spark, src):
    for i, batch in enumerate(BATCHES):
        listings(spark, batch).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        os.replace(next(os.path.join(src, f"part{i}", f) for f in os.listdir(os.path.join(src, f"part{i}"))
                        if f.endswith(".parquet")), os.path.join(src, f"changes-{i}.parquet"))


def _rows(df):
    return sorted((x.catalog_id, x.segment, x.updated_at, x.state_type, x.data) for x in df.collect())


def test_late_older_versions_never_win_and_restart_is_clean(spark, scratch):
    src = os.path.join(scratch, "changes")
    _write_batches(spark, src)
    smap = state_map_frame(spark)
    streamed = stream_catalog_upsert(spark, src, smap, file_glob="changes-*.parquet", max_files_per_trigger=1)
    everything = listings(spark, [row for b in BATCHES for row in b])
    expected = migrate_segments(everything, smap, "AE")
    assert _rows(streamed) == _rows(expected)
    states = {x.catalog_id: x.state_type for x in streamed.collect() if x.segment == "SEGMENT#STATE"}
    assert states == {"AE#1": "live"}
    again = stream_catalog_upsert(spark, src, smap, file_glob="changes-*.parquet", max_files_per_trigger=1)
    assert _rows(again) == _rows(expected)


def test_table_stored_as_a_folder_and_two_countries(spark, scratch):
    everything = listings(spark, [row for b in BATCHES for row in b])
    everything.repartition(3).write.parquet(os.path.join(scratch, "listing_rows.parquet"))
    state_map_frame(spark).write.parquet(os.path.join(scratch, "state_map.parquet"))
    for country in ("AE", "SA"):
        rows = jobs.stream_catalog_upsert(spark, scratch, country).collect()
        assert {r.catalog_id for r in rows} == {f"{country}#1", f"{country}#2"}
    with pytest.raises(FileNotFoundError):
        jobs.stream_catalog_upsert(spark, os.path.join(scratch, "nothing"))


def test_a_rewritten_table_leaves_nothing_of_the_old_one(spark, scratch):
    state_map_frame(spark).write.parquet(os.path.join(scratch, "state_map.parquet"))
    rows = [r(i, f"SEGMENT#{segment}", "2024-01-01T00:00:00Z", data=data, client_id="c", change_seq=n)  # made-up items
            for i in "12" for n, (segment, data) in enumerate([("METADATA", None), ("PRICE", '{"type": "rent"}'), ("MEDIA", '{"images": []}')])]
    streams = (jobs.stream_catalog_upsert, jobs.stream_search_documents, jobs.stream_media_documents)
    counts = []
    for part in (rows, rows[3:]):
        listings(spark, part).write.mode("overwrite").parquet(os.path.join(scratch, "listing_rows.parquet"))
        counts.append([stream(spark, scratch).count() for stream in streams])
    assert counts[0] == [2 * n for n in counts[1]] and all(counts[1])


def test_an_oversized_media_document_ends_the_older_one(spark, scratch):
    src = os.path.join(scratch, "changes")
    for i, url in enumerate(("short", "long" * 300)):  # made-up addresses
        row = r("1", "SEGMENT#MEDIA", f"2024-0{i + 1}-01T00:00:00Z", data=f'{{"images": [{{"original": {{"url": "{url}"}}}}]}}', change_seq=i)
        listings(spark, [row]).coalesce(1).write.mode("append").parquet(src)
        assert stream_media_documents(spark, src, limit=1000).count() == 1 - i


def test_search_documents_stream_upserts_touched_listings(spark, scratch):
    src = os.path.join(scratch, "changes")
    _write_batches(spark, src)
    batches = BATCHES + [[r("1", "SEGMENT#METADATA", "2024-01-01T00:00:00Z", client_id="c1", change_seq=10),
                          r("2", "SEGMENT#METADATA", "2024-01-01T00:00:00Z", client_id="c2", change_seq=11)]]
    listings(spark, batches[-1]).coalesce(1).write.parquet(os.path.join(src, "part9"))
    os.replace(next(os.path.join(src, "part9", f) for f in os.listdir(os.path.join(src, "part9"))
                    if f.endswith(".parquet")), os.path.join(src, "changes-9.parquet"))
    smap = state_map_frame(spark)
    stamp = "2025-01-01T00:00:00Z"
    streamed = stream_search_documents(spark, src, smap, file_glob="changes-*.parquet",
                                       max_files_per_trigger=1, run_time=stamp)
    everything = listings(spark, [row for b in batches for row in b])
    expected = search_documents(everything, smap, "ae", stamp)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.collect()))


def test_media_documents_stream_matches_the_batch_job(spark, scratch):
    src = os.path.join(scratch, "changes")
    # Made-up media items: listing 1 gets a newer item, then an older one arrives late.
    batches = [
        [r("1", "SEGMENT#MEDIA", "2024-01-01T00:00:00Z", data='{"images": [{"original": {"url": "a"}}]}',
           change_seq=1)],
        [r("1", "SEGMENT#MEDIA", "2024-03-01T00:00:00Z", data='{"images": []}', change_seq=2),
         r("2", "SEGMENT#MEDIA", None, None, data=None, change_seq=3)],
        [r("1", "SEGMENT#MEDIA", "2024-02-01T00:00:00Z", data='{"images": null}', change_seq=4)],
    ]
    for i, batch in enumerate(batches):
        listings(spark, batch).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        os.replace(next(os.path.join(src, f"part{i}", f) for f in os.listdir(os.path.join(src, f"part{i}"))
                        if f.endswith(".parquet")), os.path.join(src, f"changes-{i}.parquet"))
    stamp = "2025-01-01T00:00:00Z"
    streamed = stream_media_documents(spark, src, file_glob="changes-*.parquet", max_files_per_trigger=1,
                                      run_time=stamp)
    expected = media_documents(listings(spark, [row for b in batches for row in b]), "ae", stamp)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.collect()))
