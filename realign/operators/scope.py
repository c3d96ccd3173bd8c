"""Run scopes: everything, a listing list, or the listings of a client list.

Scopes stay DataFrames end to end: ids are never collected to the driver,
and rows are narrowed with semi joins (which never multiply rows, whatever
repeats the scope holds).  The planner broadcasts a scope whose size
statistics are small and shuffles otherwise; AQE re-plans at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realign.operators.broadcast import bounded_broadcast
from realign.operators.latest import latest_of_segment


def listing_ids(scope_listings: DataFrame, column: str = "listing_id") -> DataFrame:
    """Distinct non-null ids of a listing scope (exact text, no trimming)."""
    return scope_listings.select(F.col(column).alias("listing_id")).where(
        F.col("listing_id").isNotNull()).distinct()


def client_ids(scope_clients: DataFrame, column: str = "client_id") -> DataFrame:
    """Distinct non-null ids of a client scope."""
    return scope_clients.select(F.col(column).alias("client_id")).where(
        F.col("client_id").isNotNull()).distinct()


def listing_owners(rows: DataFrame) -> DataFrame:
    """``(listing_id, client_id)`` of every listing, from its current METADATA row."""
    return latest_of_segment(rows, "METADATA", ("client_id", "created_at", "updated_at", "change_seq")) \
        .select("listing_id", "client_id")


def resolve_clients(rows: DataFrame, scope_clients: DataFrame) -> DataFrame:
    """Listings owned by the given clients, through their current METADATA rows.

    A client with no listings contributes nothing; an empty result is valid.
    """
    return listing_owners(rows).join(bounded_broadcast(client_ids(scope_clients)), "client_id", "left_semi") \
        .select("listing_id", "client_id")


def has_rows(df: DataFrame) -> bool:
    """Whether a frame holds any row (reads at most one row)."""
    return len(df.limit(1).collect()) > 0


def run_scope(rows: DataFrame, scope_listings: DataFrame | None,
              scope_clients: DataFrame | None) -> DataFrame:
    """Listing ids a run covers: the listing list if it has ids, else the clients' listings.

    Listings win over clients.  Clients own a listing through its current
    METADATA row, so former owners don't count.  An empty scope selects nothing.
    """
    if scope_listings is not None:
        ids = listing_ids(scope_listings)
        if has_rows(ids):
            return ids
    if scope_clients is not None:
        from realign.session import materialize
        # The resolved scope is read several times (emptiness, size, joins): write it once.
        return materialize(resolve_clients(rows, scope_clients).select("listing_id").distinct())
    return rows.sparkSession.createDataFrame([], "listing_id string")


def apply_scope(rows: DataFrame, scope_listings: DataFrame | None = None,
                scope_clients: DataFrame | None = None, run_all: bool = False) -> DataFrame:
    """Rows of the scoped listings, unchanged (versions and repeats kept)."""
    if run_all:
        return rows
    return rows.join(bounded_broadcast(run_scope(rows, scope_listings, scope_clients)), "listing_id", "left_semi")


def references_by_client(references: DataFrame, scope_clients: DataFrame) -> DataFrame:
    """Source reference rows of the given clients: ``REFERENCE#`` keys with ``SK = CLIENT#<id>``."""
    keys = client_ids(scope_clients).select(F.concat(F.lit("CLIENT#"), "client_id").alias("SK"))
    return references.where(F.col("PK").startswith("REFERENCE#")).join(bounded_broadcast(keys), "SK", "left_semi") \
        .select(*references.columns)


def references_by_key(references: DataFrame, ids: DataFrame, prefix: str) -> DataFrame:
    """Reference rows whose two key parts both equal ``prefix + id``."""
    keys = ids.select(F.concat(F.lit(prefix), F.col("id")).alias("_key")).distinct()
    return references.join(keys, (F.col("PK") == F.col("_key")) & (F.col("SK") == F.col("_key")),
                           "left_semi")


def web_ids_of(rows: DataFrame, scope_ids: DataFrame) -> DataFrame:
    """Distinct web ids (``web_ids`` elements and ``web_id``) of the scoped listings' METADATA."""
    meta = latest_of_segment(rows.join(scope_ids, "listing_id", "left_semi"), "METADATA",
                             ("web_id", "web_ids", "created_at", "updated_at", "change_seq"))
    ids = meta.select(F.explode(F.array_union(F.coalesce("web_ids", F.array().cast("array<string>")),
                                              F.array("web_id"))).alias("id"))
    return ids.where(F.col("id").isNotNull()).distinct()


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _latest_metadata_sql() -> str:
    from realign.operators.latest import RANKED_ROWS_SQL
    return f"SELECT * FROM ({RANKED_ROWS_SQL}) WHERE rn = 1 AND seg = 'SEGMENT#METADATA'"


RESOLVE_CLIENTS_SQL = f"""
SELECT listing_id, client_id FROM ({_latest_metadata_sql()})
WHERE client_id IN (SELECT client_id FROM scope_clients)"""

REFERENCES_BY_CLIENT_SQL = """
SELECT * FROM reference_rows
WHERE starts_with(PK, 'REFERENCE#')
  AND SK IN (SELECT 'CLIENT#' || client_id FROM scope_clients WHERE client_id IS NOT NULL)"""

REFERENCES_BY_KEY_SQL = f"""
WITH m AS (SELECT * FROM ({_latest_metadata_sql()})
           WHERE listing_id IN (SELECT listing_id FROM scope_listings WHERE listing_id IS NOT NULL)),
w AS (SELECT DISTINCT x AS id FROM (SELECT unnest(list_append(coalesce(web_ids, []), web_id)) AS x FROM m)
      WHERE x IS NOT NULL)
SELECT * FROM reference_rows WHERE PK = SK AND PK IN (SELECT 'WEBID#' || id FROM w)"""

APPLY_SCOPE_SQL = f"""
WITH l AS (SELECT DISTINCT listing_id FROM scope_listings WHERE listing_id IS NOT NULL),
c AS (SELECT listing_id FROM ({_latest_metadata_sql()})
      WHERE client_id IN (SELECT client_id FROM scope_clients)),
s AS (SELECT listing_id FROM l UNION SELECT listing_id FROM c WHERE NOT EXISTS (SELECT 1 FROM l))
SELECT listing_id, segment, SK, updated_at, change_seq FROM listing_rows
WHERE listing_id IN (SELECT listing_id FROM s)"""
