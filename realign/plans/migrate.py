"""Transfer of listing segments into the country catalog.

One pass over the change export: the current version of every
``(listing_id, segment)`` item is chosen by a single aggregate, its payload
is decoded once, and every segment rule is a column expression selected by
segment, so all six segments share one shuffle and one projection.

Per segment:

* AMENITIES   -- ``data`` is the amenity list as a plain JSON array.
* ATTRIBUTES  -- payload decoded, number wrappers unwrapped, numeric and flag
  text coerced, street and title repaired, then pruned of nulls and empties.
* DESCRIPTION -- the bilingual ``description`` struct; no payload.
* PRICE       -- payload decoded into plain JSON, not pruned.
* METADATA    -- published-date fallback and forbidden hash keys removed.
* STATE       -- ``state_type`` translated; ``data`` = ``{type, reasons}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realign.functions.keys import MIGRATED_SEGMENTS, align_reference_keys, prefix_id, rekey_reference, seg
from realign.functions.payload_udfs import payload_rule
from realign.functions.states import REASONS_TYPE, reasons_array, text_at, translate_states
from realign.operators.latest import latest_per_segment
from realign.operators.nulls import strip_map_keys, empty_to_null

# Columns of a migrated catalog row, in output order.
CATALOG_COLUMNS = (
    "catalog_id", "segment", "created_at", "updated_at", "data", "bathrooms", "bedrooms",
    "category", "type", "price_type", "state_type", "description", "client_id", "published_at",
    "hashes", "location_id", "assigned_to_id", "broker_id", "created_by_id", "updated_by_id",
    "reference", "client_reference", "web_id", "listing_advertisement_number",
    "first_published_at", "web_ids", "version",
)

# METADATA columns copied unchanged to the catalog.
METADATA_COLUMNS = (
    "client_id", "location_id", "assigned_to_id", "broker_id", "created_by_id",
    "updated_by_id", "reference", "client_reference", "web_id",
    "listing_advertisement_number", "first_published_at", "web_ids", "version",
)

# Hash keys that must never reach the catalog.
FORBIDDEN_HASH_KEYS = ("media", "quality_score", "compliance")

_SOURCE_COLUMNS = (
    "created_at", "updated_at", "change_seq", "data", "bathrooms", "bedrooms", "category",
    "type", "price_type", "state_type", "description", "published_at", "hashes",
) + METADATA_COLUMNS


def _only(segment: str, col: Column) -> Column:
    return F.when(F.col("segment") == seg(segment), col)


def state_fields(decoded: Column, state_type_col: Column) -> tuple[Column, Column]:
    """(raw lower-cased type, reasons) of a decoded STATE payload.

    The type is the payload's ``type`` (or the payload itself when it decodes
    to text), else the ``state_type`` column.
    """
    v = F.try_parse_json(decoded)
    raw = F.lower(F.coalesce(text_at(v, "$.type"), text_at(v, "$"), state_type_col))
    return raw, reasons_array(decoded)


def migrate_segments(rows: DataFrame, state_map: DataFrame, country: str = "AE",
                     segments=MIGRATED_SEGMENTS, keep_change_seq: bool = False) -> DataFrame:
    """Migrated catalog rows for the current version of every listing segment.

    ``keep_change_seq`` adds the chosen version's ``change_seq`` so that
    migrated rows from different runs can be ordered by version later.
    """
    latest = latest_per_segment(rows, _SOURCE_COLUMNS, segments)
    decoded = latest.withColumn("_plain", payload_rule("migrate", "data", "segment"))
    raw, reasons = state_fields(F.col("_plain"), F.col("state_type"))
    staged = decoded.withColumn("_raw_state", _only("STATE", raw)) \
                    .withColumn("_reasons", _only("STATE", reasons))
    translated = translate_states(staged, "_raw_state", "_state", state_map)

    reasons_or_empty = F.coalesce(
        F.when(F.size("_reasons") > 0, F.col("_reasons")), F.array().cast(REASONS_TYPE))
    state_data = F.to_json(F.struct(F.col("_state").alias("type"), reasons_or_empty.alias("reasons")))
    data = (F.when(F.col("segment") == seg("STATE"), state_data)
            .when(F.col("segment").isin(seg("ATTRIBUTES"), seg("PRICE"), seg("AMENITIES")),
                  F.col("_plain")))
    hashes = empty_to_null(strip_map_keys(F.col("hashes"), FORBIDDEN_HASH_KEYS))

    cols = {
        "catalog_id": prefix_id(country, "listing_id"),
        "segment": F.col("segment"),
        "created_at": F.col("created_at"),
        "updated_at": F.col("updated_at"),
        "data": data,
        "bathrooms": _only("ATTRIBUTES", F.col("bathrooms")),
        "bedrooms": _only("ATTRIBUTES", F.col("bedrooms")),
        "category": _only("ATTRIBUTES", F.col("category")),
        "type": F.when(F.col("segment").isin(seg("ATTRIBUTES"), seg("PRICE")), F.col("type")),
        "price_type": _only("PRICE", F.col("price_type")),
        "state_type": _only("STATE", F.col("_state")),
        "description": _only("DESCRIPTION", F.col("description")),
        "published_at": _only("METADATA", F.coalesce("published_at", "first_published_at")),
        "hashes": _only("METADATA", hashes),
    }
    for c in METADATA_COLUMNS:
        cols[c] = _only("METADATA", F.col(c))
    extra = [F.col("change_seq")] if keep_change_seq else []
    return translated.select(*[cols[c].alias(c) for c in CATALOG_COLUMNS], *extra)


def migrate_references(references: DataFrame, country: str = "AE") -> DataFrame:
    """Source references re-keyed under the country prefix and pointed at catalog ids.

    Only ``REFERENCE#`` keys migrate; a null range key becomes ``SK#NONE``.
    """
    rekeyed = references.where(F.col("PK").startswith("REFERENCE#")).select(
        rekey_reference(country, "PK").alias("PK"), "SK",
        prefix_id(country, "listing_id").alias("catalog_id"), "client_id")
    return align_reference_keys(rekeyed)


def replace_scope(catalog: DataFrame, rows: DataFrame, state_map: DataFrame, scope_ids: DataFrame,
                  country: str = "AE") -> DataFrame:
    """The catalog with the scoped listings deleted and migrated again.

    Rows outside the scope (and other countries) are kept unchanged; an empty
    scope leaves the catalog as it is.
    """
    from realign.operators.broadcast import bounded_broadcast
    from realign.operators.mutate import delete_catalog
    remaining, _ = delete_catalog(catalog, scope_ids, country)
    fresh = migrate_segments(rows.join(bounded_broadcast(scope_ids), "listing_id", "left_semi"), state_map, country)
    return remaining.unionByName(fresh, allowMissingColumns=True)
