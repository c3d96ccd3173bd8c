"""Bringing the country catalog in line with the source: what differs, and the mended catalog.

Both sides are first compared by checksums per range of keys.  Only rows of
ranges that differ are joined, so a catalog that is nearly in line costs
little more than reading it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.functions.keys import MIGRATED_SEGMENTS, seg
from realign.functions.payload_udfs import payload_rule
from realign.functions.times import epoch_micros
from realign.operators.mutate import warn_if_large
from realign.operators.ranges import RANGES, differing_ranges, rows_in
from realign.plans.migrate import migrate_segments
from realign.session import materialize
from realign.sources.sinks import write_table
from realign.sources.tables import CATALOG_ROWS, Tables

KEYS = ("catalog_id", "segment")
COMPARED = tuple(sorted(f.name for f in CATALOG_ROWS.fields if f.name not in KEYS))
TIMES = ("created_at", "updated_at", "first_published_at", "published_at")


def _comparable(rows: DataFrame) -> DataFrame:
    """Keys and compared columns, with times as instants and hashes in order."""
    def value(name: str) -> Column:
        if name in TIMES:
            return epoch_micros(name)
        return F.array_sort(F.map_entries(name)) if name == "hashes" else F.col(name)

    return rows.select(*KEYS, *(value(c).alias(c) for c in COMPARED))


def catalog_changes(new: DataFrame, catalog: DataFrame, country: str = "AE", ranges: int = RANGES) -> DataFrame:
    """``(catalog_id, segment, action, changed)`` of every catalog row that must be inserted, replaced or deleted.

    ``new`` holds the rows that the country's migrated segments should have.
    ``changed`` names the columns that differ in a replaced row.  Payloads
    count as equal if they are equal as JSON, numbers by their value.
    """
    own = catalog.where(F.col("catalog_id").startswith(f"{country.upper()}#") & F.col("segment").isin([seg(s) for s in MIGRATED_SEGMENTS]))
    one, two = _comparable(new), _comparable(own)
    found = materialize(differing_ranges(one, two, "catalog_id", [*KEYS, *COMPARED], ranges))
    one, two = (rows_in(side, "catalog_id", found, ranges).select(*KEYS, F.struct(*COMPARED).alias(name))
                for side, name in ((one, "_new"), (two, "_old")))
    both = one.join(two, list(KEYS), "full")
    differ = ~F.col("_new.data").eqNullSafe(F.col("_old.data"))
    # only payloads whose text differs are parsed
    for name in ("_new", "_old"):
        both = both.withColumn(f"{name}_data", payload_rule("canonical", F.when(differ, F.col(name)["data"]), "segment"))
    unequal = [F.when(~(F.col("_new_data").eqNullSafe(F.col("_old_data")) if c == "data" else F.col("_new")[c].eqNullSafe(F.col("_old")[c])), c)
               for c in COMPARED]
    action = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("replace")
    changed = F.when(action == "replace", F.array_compact(F.array(*unequal)))
    return both.select(*KEYS, action.alias("action"), changed.alias("changed")).where("action <> 'replace' or size(changed) > 0")


def mended(new: DataFrame, catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog with the changes made: whole rows replaced, all others as they are."""
    kept = catalog.join(changes.where("action <> 'insert'").select(*KEYS), list(KEYS), "left_anti")
    fresh = new.join(changes.where("action <> 'delete'").select(*KEYS), list(KEYS), "left_semi")
    return kept.unionByName(fresh.select(catalog.columns))


def run_sync(spark: SparkSession, base: str, out: str, country: str = "AE") -> dict[str, int]:
    """Write the list of all changes and the mended catalog to a new folder; warn when very many rows are deleted."""
    t = Tables(spark, base)
    new = materialize(migrate_segments(t.listing_rows, t.state_map, country))
    write_table(catalog_changes(new, t.catalog_rows, country), os.path.join(out, "changes"))
    changes = spark.read.parquet(os.path.join(out, "changes"))
    warn_if_large(changes.where("action = 'delete'"))
    write_table(mended(new, t.catalog_rows, changes), os.path.join(out, "catalog"), ("segment",))
    counts = changes.groupBy("action").count().collect()
    return {"insert": 0, "replace": 0, "delete": 0} | {r["action"]: r["count"] for r in counts}
