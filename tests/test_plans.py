"""Physical plan checks: pushdown, shuffle counts and where Python runs."""

import re

from realign import jobs


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_documents_is_one_shuffle_and_one_python_stage(spark, sf0001):
    plan = executed(jobs.search_documents(spark, sf0001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert len(re.findall(r"ArrowEvalPython", plan)) == 1
    assert "BatchEvalPython" not in plan


def test_version_choice_is_a_partial_aggregate_not_a_window(spark, sf0001):
    plan = executed(jobs.migrate_all(spark, sf0001))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_segment_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = planned(jobs.scan_segment(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "quality_score" not in scan and "hashes" not in scan
    assert "segment" in scan and "SK" in scan


def test_count_reports_run_without_python(spark, sf0001):
    for job in (jobs.reconcile_counts, jobs.check_shapes, jobs.count_by, jobs.reconcile_ids,
                jobs.coverage_audit, jobs.delete_catalog):
        plan = executed(job(spark, sf0001))
        assert "EvalPython" not in plan, job.__name__


def test_reconciliation_summary_reads_each_table_once(spark, sf0001):
    plan = executed(jobs.reconcile_summary(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len([line for line in scans if "listing_rows" in line]) == 1
    assert len([line for line in scans if "search_rows" in line]) == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 3


def test_state_map_and_scopes_are_broadcast(spark, sf0001):
    for job in (jobs.migrate_all, jobs.extract_state, jobs.resolve_clients, jobs.lookup_entities,
                jobs.delete_catalog):
        plan = executed(job(spark, sf0001))
        assert "BroadcastHashJoin" in plan, job.__name__
        assert "SortMergeJoin" not in plan, job.__name__


def test_scoped_deletes_read_the_table_once_and_do_not_shuffle_it(spark, sf0001):
    for job, table in ((jobs.delete_catalog, "catalog_rows"), (jobs.delete_references, "catalog_refs")):
        plan = executed(job(spark, sf0001))
        # the plan is printed as it ran and as it was first planned
        ran = plan.split("== Initial Plan ==")[0]
        assert len([line for line in ran.splitlines() if "FileScan" in line and table in line]) == 1, job.__name__
        assert "SortMergeJoin" not in ran, job.__name__


def test_sample_ids_use_a_partial_group_limit(spark, sf0001):
    plan = executed(jobs.type_conflicts(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cluster_profile_sizes_shuffles_for_large_inputs():
    from realign.session import CLUSTER_CONF, DEFAULT_CONF
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert int(CLUSTER_CONF["spark.sql.shuffle.partitions"]) >= 10_000
    assert int(CLUSTER_CONF["spark.sql.adaptive.advisoryPartitionSizeInBytes"]) <= 512 << 20
    assert int(CLUSTER_CONF["spark.sql.files.maxPartitionBytes"]) <= 512 << 20


def test_media_payloads_are_decoded_once(spark, sf0001):
    ran = executed(jobs.media_documents(spark, sf0001)).split("== Initial Plan ==")[0]
    assert len(re.findall(r"ArrowEvalPython", ran)) == 1


def test_failure_samples_read_each_table_once(spark, sf0001):
    ran = executed(jobs.sample_failures(spark, sf0001)).split("== Initial Plan ==")[0]
    scans = [line for line in ran.splitlines() if "FileScan" in line]
    assert all(sum(table in line for line in scans) == 1 for table in ("listing_rows", "catalog_rows", "search_rows"))
    assert "WindowGroupLimit" in ran and len(re.findall("ArrowEvalPython", ran)) == 1


def test_document_comparisons_hand_over_payloads_by_row(spark, sf0001):
    for job in (jobs.reconcile_summary, jobs.count_flags):
        ran = executed(job(spark, sf0001)).split("== Initial Plan ==")[0]
        assert re.findall(r"\w+EvalPython", ran) == ["BatchEvalPython"], job.__name__
