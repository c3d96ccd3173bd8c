"""Ready-to-run jobs over a folder of listing tables.

Each function takes a session and the folder holding the tables and returns
the job's result as a lazy DataFrame with a fixed column list; writing it is
left to the caller (see :mod:`realign.sources.sinks`).  Country, run time and
scope arguments default to the shipped run settings: country ``AE`` (``ae``
in the search table) and run time ``2025-01-01T00:00:00Z``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.functions import keys as K
from realign.functions.json_cols import as_json as json_of, first_json_path
from realign.functions.payload_udfs import payload_rule
from realign.functions.states import raw_state_type, reasons_array, state_stage, translate_states
from realign.functions.times import instant, run_time_text, run_version
from realign.operators import latest as L
from realign.operators.latest import RANKED_ROWS_SQL
from realign.operators import mutate as X
from realign.operators import nulls as N
from realign.operators import schema_infer
from realign.operators import scope as S
from realign.plans import documents as D
from realign.plans import migrate as M
from realign.plans import partial
from realign.plans import reconcile as V
from realign.plans import runs, sync, typed
from realign.session import checkpoint_dir, materialize, new_folder
from realign.sources import index, ingest, items, sinks
from realign.sources.tables import Tables, stream_source
from realign.streaming import changes

COUNTRY = "AE"
RUN_TIME = "2025-01-01T00:00:00Z"


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _latest(spark, base, segment, columns):
    return L.latest_of_segment(_t(spark, base).listing_rows, segment, columns)


_BASIC = ("created_at", "updated_at", "change_seq")


# ---------------------------------------------------------------- versions and keys

def latest_per_segment(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every (listing, segment) item of the change export."""
    return L.latest_per_segment(_t(spark, base).listing_rows, _BASIC).select(
        "listing_id", "segment", "change_seq", "updated_at", "created_at")


def merge_entity_columns(spark: SparkSession, base: str) -> DataFrame:
    """Per listing: newest update time over all segments and merged base columns."""
    ent = L.entity_rows(_t(spark, base).listing_rows, {},
                        base_columns=("client_id", "reference", "created_at"))
    return ent.select("listing_id", "updated_at", "client_id", "reference", "created_at")


def assemble_segments(spark: SparkSession, base: str) -> DataFrame:
    """Current payload of each segment of a listing side by side, one row per listing."""
    ent = L.entity_rows(_t(spark, base).listing_rows, {
        "METADATA": ("client_id",), "AMENITIES": ("data",), "ATTRIBUTES": ("data",),
        "PRICE": ("data",), "STATE": ("data",), "DESCRIPTION": ("description",),
    }, latest_update=False)
    return ent.where(F.col("metadata").isNotNull()).select(
        "listing_id", F.col("metadata.client_id").alias("client_id"),
        F.col("amenities.data").alias("amenities_data"), F.col("attributes.data").alias("attributes_data"),
        F.col("price.data").alias("price_data"), F.col("state.data").alias("state_data"),
        F.col("description.description").alias("description"))


def prefix_id(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Every source row re-keyed under the country prefix (null ids stay null)."""
    rows = _t(spark, base).listing_rows
    return rows.select(K.prefix_id(country, "listing_id").alias("catalog_id"),
                       K.segment_name(rows).alias("segment"), "change_seq")


def rekey_reference(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Source reference keys rewritten to the country-prefixed form."""
    refs = _t(spark, base).reference_rows
    return refs.where(F.col("PK").startswith(K.REFERENCE_PREFIX)).select(
        F.col("PK").alias("old_pk"), K.rekey_reference(country, "PK").alias("PK"), "SK")


def align_catalog_keys(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows with their target key columns PK and SK filled."""
    return K.align_catalog_keys(_t(spark, base).catalog_rows).select("catalog_id", "segment", "PK", "SK")


def assert_keys(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Row count and null-key counts of the export keyed for the catalog."""
    rows = _t(spark, base).listing_rows
    cid = K.prefix_id(country, "listing_id")
    out = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(cid.isNull()).alias("null_catalog_id"),
                   F.count_if(K.segment_name(rows).isNull()).alias("null_segment"))
    return out.withColumn("ok", (F.col("null_catalog_id") == 0) & (F.col("null_segment") == 0))


# ---------------------------------------------------------------- document readers

def extract_attributes(spark: SparkSession, base: str) -> DataFrame:
    """The 28 document attribute fields of each listing's current ATTRIBUTES row."""
    a = _latest(spark, base, "ATTRIBUTES", ("data", "bathrooms", "bedrooms", "category", "type") + _BASIC)
    a = a.withColumn("_plain", payload_rule("document_attributes", "data", "segment"))
    f = D.attribute_fields(F.col("_plain"), {c: F.col(c) for c in ("bathrooms", "bedrooms", "category", "type")})
    return a.select("listing_id", *[f[c].alias(c) for c in (
        "bathrooms", "bedrooms", "category", "type", "age", "parkingSlots", "numberOfFloors", "plotSize",
        "size", "hasGarden", "hasKitchen", "hasParkingOnSite", "floorNumber", "furnishingType", "street",
        "title", "uaeEmirate", "availableFrom", "developer", "finishingType", "landNumber", "livingRooms",
        "mojDeedLocationDescription", "ownerName", "plotNumber", "unitNumber", "projectStatus")])


def extract_description(spark: SparkSession, base: str) -> DataFrame:
    """English and Arabic description of each listing's current DESCRIPTION row."""
    d = _latest(spark, base, "DESCRIPTION", ("description",) + _BASIC)
    return d.select("listing_id", F.col("description.en").alias("en"), F.col("description.ar").alias("ar"))


def extract_price(spark: SparkSession, base: str) -> DataFrame:
    """Document price of each listing's current PRICE row."""
    p = _latest(spark, base, "PRICE", ("data", "price_type") + _BASIC)
    p = p.withColumn("_plain", payload_rule("document_price", "data", "segment"))
    f = D.price_fields(F.col("_plain"), F.col("price_type"))
    return p.select("listing_id", *[f[c].alias(c) for c in D.PRICE_COLUMNS])


def extract_amenities(spark: SparkSession, base: str) -> DataFrame:
    """Amenity list of each listing's current AMENITIES row, null when empty."""
    a = _latest(spark, base, "AMENITIES", ("data",) + _BASIC)
    return a.select("listing_id", D.amenity_list(payload_rule("decode", "data", "segment")).alias("amenities"))


def extract_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Identity, ownership and publication fields of each listing's current METADATA row."""
    m = _latest(spark, base, "METADATA", D.METADATA_FIELDS + ("updated_at", "change_seq"))
    return m.select(
        "listing_id", F.col("client_id").alias("clientId"), F.col("location_id").alias("locationId"),
        F.col("assigned_to_id").alias("assignedToId"), F.col("created_by_id").alias("createdById"),
        F.col("updated_by_id").alias("updatedById"),
        F.coalesce("reference", "listing_id").alias("reference"), F.col("created_at").alias("createdAt"),
        F.col("first_published_at").alias("firstPublishedAt"),
        F.coalesce("published_at", "first_published_at").alias("publishedAt"))


def extract_state(spark: SparkSession, base: str) -> DataFrame:
    """Translated state type, stage and reasons of each listing's current STATE row."""
    t = _t(spark, base)
    s = L.latest_of_segment(t.listing_rows, "STATE", ("data", "state_type") + _BASIC)
    s = s.withColumn("_plain", payload_rule("decode", "data", "segment"))
    s = D.with_state(s, "_plain", "state_type", t.state_map)
    return s.select("listing_id", F.col("state_type").alias("type"), F.col("state_stage").alias("stage"),
                    F.col("state_reasons").alias("reasons"))


def search_documents(spark: SparkSession, base: str, country: str = "ae",
                     run_time: str = RUN_TIME) -> DataFrame:
    """One search envelope per listing with a METADATA row."""
    t = _t(spark, base)
    return D.search_documents(t.listing_rows, t.state_map, country, run_time)


def media_documents(spark: SparkSession, base: str, country: str = "ae",
                    run_time: str = RUN_TIME) -> DataFrame:
    """One media envelope per listing's current MEDIA row, within the size limit."""
    return D.media_documents(_t(spark, base).listing_rows, country, run_time)


def size_guard(spark: SparkSession, base: str, limit: int = D.MEDIA_DOCUMENT_LIMIT) -> DataFrame:
    """Character length of every media document and whether it is within the limit."""
    sized = D.media_documents_sized(_t(spark, base).listing_rows)
    return sized.select(F.col("PK").alias("listing_id"), "chars", (F.col("chars") <= limit).alias("kept"))


def size_stats(spark: SparkSession, base: str, limit: int = D.MEDIA_DOCUMENT_LIMIT) -> DataFrame:
    """Size of the current media payloads and the number over the document limit."""
    m = _latest(spark, base, "MEDIA", ("data",) + _BASIC).where(F.col("data").isNotNull())
    n = F.char_length("data")
    return m.agg(F.count(F.lit(1)).alias("documents"), F.min(n).cast("bigint").alias("min_chars"),
                 F.max(n).cast("bigint").alias("max_chars"), F.avg(n).alias("avg_chars"),
                 F.count_if(n > limit).alias("oversized"))


def expand_images(spark: SparkSession, base: str) -> DataFrame:
    """One row per media image with URL fallbacks and the size-variant URL."""
    m = D.media_view(_t(spark, base).listing_rows)
    imgs = m.select("listing_id", F.posexplode(D.image_rows(F.col("plain"))).alias("position", "img"))
    url = F.col("img.original.url")
    ok = url.isNotNull()
    return imgs.select(
        "listing_id", F.col("position").cast("int"), (~ok).alias("is_null"),
        F.when(ok, url).alias("original_url"),
        F.when(ok, F.coalesce("img.watermarked.url", url)).alias("watermarked_url"),
        F.when(ok, F.coalesce("img.source.url", url)).alias("source_url"),
        F.when(ok, F.coalesce("img.watermarked.url", url)).alias("variant_url"),
        F.when(ok, F.col("img.original.height")).alias("height"),
        F.when(ok, F.col("img.original.width")).alias("width"))


def price_options(spark: SparkSession, base: str) -> DataFrame:
    """Obligation, mortgage and value-affected options of each listing's price."""
    p = _latest(spark, base, "PRICE", ("data",) + _BASIC).withColumn(
        "_plain", payload_rule("document_price", "data", "segment"))
    f = D.price_fields(F.col("_plain"))
    return p.select("listing_id", f["obligation"].alias("obligation"), f["mortgage"].alias("mortgage"),
                    f["valueAffected"].alias("valueAffected"))


def apply_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Published date, reference, down payment and payment methods with their fallbacks."""
    ent = L.entity_rows(_t(spark, base).listing_rows, {
        "METADATA": ("published_at", "first_published_at", "reference"), "PRICE": ("data",)},
        latest_update=False).where(F.col("metadata").isNotNull())
    ent = ent.withColumn("_plain", payload_rule("document_price", F.col("price.data"), F.lit(K.seg("PRICE"))))
    f = D.price_fields(F.col("_plain"))
    return ent.select(
        "listing_id", F.coalesce("metadata.published_at", "metadata.first_published_at").alias("published_at"),
        F.coalesce("metadata.reference", "listing_id").alias("reference"),
        f["downpayment"].alias("downpayment"), f["paymentMethods"].alias("payment_methods"))


def stamp_times(spark: SparkSession, base: str, run_time: str = RUN_TIME) -> DataFrame:
    """Document date, run time text and envelope version of each listing."""
    m = _latest(spark, base, "METADATA", _BASIC)
    return m.select("listing_id", F.substring("created_at", 1, 10).alias("created_date"),
                    F.lit(run_time_text(run_time)).alias("run_time"),
                    F.lit(run_version(run_time)).cast("bigint").alias("version"))


def optional_fields(spark: SparkSession, base: str) -> DataFrame:
    """Attribute fields read when present: top-level column first, else payload, else typed null."""
    rows = _t(spark, base).listing_rows
    a = L.latest_of_segment(rows, "ATTRIBUTES", ("data", "bathrooms", "bedrooms", "category", "type") + _BASIC)
    a = a.withColumn("_plain", payload_rule("decode", "data", "segment"))
    v = F.try_parse_json("_plain")
    wanted = [("bathrooms", "string"), ("bedrooms", "string"), ("category", "string"),
              ("type", "string"), ("developer", "string"), ("floor_number", "string"),
              ("furnishing_type", "string")]
    return a.select("listing_id", *[D.optional_field(a, name, v, dtype).alias(name) for name, dtype in wanted])


# ---------------------------------------------------------------- state rules

def state_type(spark: SparkSession, base: str) -> DataFrame:
    """Raw lower-cased state type of each listing's current STATE payload."""
    s = _latest(spark, base, "STATE", ("data",) + _BASIC)
    return s.select("listing_id", raw_state_type(F.col("data")).alias("state_type"))


def remap_values(spark: SparkSession, base: str) -> DataFrame:
    """Source state names translated by the state map; unknown names pass lower-cased."""
    t = _t(spark, base)
    s = L.latest_of_segment(t.listing_rows, "STATE", ("state_type",) + _BASIC) \
        .where(F.col("state_type").isNotNull())
    s = s.withColumn("raw", F.lower("state_type"))
    return translate_states(s, "raw", "mapped", t.state_map).select("listing_id", "raw", "mapped")


def state_stage_of_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Lifecycle stage of each target STATE row."""
    c = _t(spark, base).catalog_rows.where(F.col("segment") == K.seg("STATE"))
    return c.select("catalog_id", "state_type", state_stage(F.col("state_type")).alias("stage"))


def state_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Bilingual reasons of each listing's state as a typed array ([] kept, absent null)."""
    s = _latest(spark, base, "STATE", ("data",) + _BASIC)
    return s.select("listing_id", reasons_array(payload_rule("decode", "data", "segment")).alias("reasons"))


# ---------------------------------------------------------------- payload rules

def _payload_query(spark, base, segments, rule, per_segment=False):
    rows = _t(spark, base).listing_rows
    latest = L.latest_per_segment(rows, ("data",) + _BASIC, segments)
    out = latest.select("listing_id", "segment", payload_rule(rule, "data", "segment").alias("data"))
    return out if per_segment else out.drop("segment")


def unwrap_choice(spark: SparkSession, base: str) -> DataFrame:
    """Choice-wrapped payloads replaced by the branch that fits their segment."""
    rows = _t(spark, base).listing_rows
    latest = L.latest_per_segment(rows, ("data",) + _BASIC).where(F.col("data").isNotNull())
    return latest.select("listing_id", "segment", payload_rule("unwrap_choice", "data", "segment").alias("data"))


def unwrap_numbers(spark: SparkSession, base: str) -> DataFrame:
    """ATTRIBUTES payloads with typed number wrappers replaced by plain numbers."""
    return _payload_query(spark, base, ["ATTRIBUTES"], "decode")


def prune_deep(spark: SparkSession, base: str) -> DataFrame:
    """ATTRIBUTES payloads without nulls or empty containers at any depth."""
    return _payload_query(spark, base, ["ATTRIBUTES"], "prune_deep")


def prune_shallow(spark: SparkSession, base: str) -> DataFrame:
    """PRICE payloads without null or empty top-level members."""
    return _payload_query(spark, base, ["PRICE"], "prune_shallow")


def prune_nulls(spark: SparkSession, base: str) -> DataFrame:
    """PRICE payloads without nulls at any depth, keeping empty containers."""
    return _payload_query(spark, base, ["PRICE"], "prune_nulls")


def expand_embedded_json(spark: SparkSession, base: str) -> DataFrame:
    """ATTRIBUTES, PRICE and STATE payloads with embedded JSON text expanded to a fixed point."""
    return _payload_query(spark, base, ["ATTRIBUTES", "PRICE", "STATE"], "expand_embedded", per_segment=True)


def coerce_by_name(spark: SparkSession, base: str) -> DataFrame:
    """ATTRIBUTES payloads with named numeric and flag text coerced."""
    return _payload_query(spark, base, ["ATTRIBUTES"], "coerce_by_name")


def repair_printed_maps(spark: SparkSession, base: str) -> DataFrame:
    """Street and title of ATTRIBUTES payloads with printed map text parsed."""
    a = _latest(spark, base, "ATTRIBUTES", ("data",) + _BASIC)
    return a.select("listing_id", payload_rule("printed_street", "data", "segment").alias("street"),
                    payload_rule("printed_title", "data", "segment").alias("title"))


def restrict_payload(spark: SparkSession, base: str) -> DataFrame:
    """PRICE payloads rebuilt from the allow-list, top-level columns first."""
    rows = _t(spark, base).listing_rows
    p = L.latest_of_segment(rows, "PRICE", tuple(dict.fromkeys(rows.columns)))
    p = p.withColumn("_plain", payload_rule("decode", "data", "segment"))
    return p.select("listing_id", D.restricted_payload(p, F.col("_plain"), D.PRICE_ALLOW_LIST).alias("data"))


def strip_map_keys(spark: SparkSession, base: str) -> DataFrame:
    """METADATA hash maps without the forbidden keys, empty results null."""
    m = _latest(spark, base, "METADATA", ("hashes",) + _BASIC)
    return m.select("listing_id", N.empty_to_null(N.strip_map_keys(F.col("hashes"), M.FORBIDDEN_HASH_KEYS))
                    .alias("hashes"))


def empty_to_null(spark: SparkSession, base: str) -> DataFrame:
    """METADATA hashes and web ids with empty containers turned into nulls."""
    m = _latest(spark, base, "METADATA", ("hashes", "web_ids") + _BASIC)
    return m.select("listing_id", N.empty_to_null(F.col("hashes")).alias("hashes"),
                    N.empty_to_null(F.col("web_ids")).alias("web_ids"))


def as_json(spark: SparkSession, base: str) -> DataFrame:
    """Catalog payload, description and hashes as JSON text."""
    c = _t(spark, base).catalog_rows
    return c.select("catalog_id", "segment", json_of(c, "data").alias("data_json"),
                    json_of(c, "description").alias("description_json"), json_of(c, "hashes").alias("hashes_json"))


def column_presence(spark: SparkSession, base: str) -> DataFrame:
    """For each column, how many METADATA rows hold a value."""
    rows = _t(spark, base).listing_rows
    meta = rows.where(K.segment_name(rows) == K.seg("METADATA"))
    return N.column_presence(meta)


def drop_null_columns(spark: SparkSession, base: str) -> DataFrame:
    """Current METADATA rows without the columns that are null in every row (keys kept)."""
    m = L.latest_of_segment(_t(spark, base).listing_rows, "METADATA")
    return N.drop_null_columns(m, required=("listing_id", "segment", "created_at", "updated_at"))


def drop_null_struct_fields(spark: SparkSession, base: str) -> DataFrame:
    """Current DESCRIPTION rows with description fields that are null everywhere dropped."""
    d = L.latest_of_segment(_t(spark, base).listing_rows, "DESCRIPTION", ("description",) + _BASIC)
    return N.drop_null_struct_fields(d, "description")


def columns_of_first_row(spark: SparkSession, base: str) -> DataFrame:
    """Current PRICE rows keeping the keys plus the columns set in the first row by key order."""
    p = L.latest_of_segment(_t(spark, base).listing_rows, "PRICE")
    return N.columns_of_first_row(p, order_by=("listing_id", "segment"), required=("listing_id", "segment"))


# ---------------------------------------------------------------- catalog

def migrate_all(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Every current listing segment migrated into the country catalog."""
    t = _t(spark, base)
    return M.migrate_segments(t.listing_rows, t.state_map, country)


def run_catalog_job(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """The catalog and references that a full catalog run wrote, and their audit."""
    out = new_folder(spark, "catalog-run")
    runs.run_catalog(spark, base, out, country)
    return runs.written_items(spark, out, _t(spark, base).listing_rows, country)


def sync_catalog(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Every catalog row to insert, replace or delete, as a sync run wrote it beside the mended catalog."""
    out = new_folder(spark, "catalog-sync")
    sync.run_sync(spark, base, out, country)
    return spark.read.parquet(f"{out}/changes")


def _migrate_one(spark, base, segment, columns, country=COUNTRY):
    t = _t(spark, base)
    return M.migrate_segments(t.listing_rows, t.state_map, country, [segment]).select(*columns)


def migrate_amenities(spark: SparkSession, base: str) -> DataFrame:
    """Current AMENITIES segments as plain JSON arrays."""
    return _migrate_one(spark, base, "AMENITIES", ("catalog_id", "segment", "created_at", "updated_at", "data"))


def migrate_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Current ATTRIBUTES segments decoded, repaired and pruned."""
    return _migrate_one(spark, base, "ATTRIBUTES", ("catalog_id", "segment", "bathrooms", "bedrooms",
                                                     "category", "type", "created_at", "updated_at", "data"))


def typed_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Every field of the migrated ATTRIBUTES payloads with the type that all payloads share, also written as typed columns."""
    fields = typed.payload_fields(migrate_attributes(spark, base), "catalog_id")
    schema = materialize(typed.field_schema(fields))
    typed.write_typed(fields, schema, "catalog_id", new_folder(spark, "typed-attributes"))
    return typed.typed_fields(fields, schema)


def migrate_description(spark: SparkSession, base: str) -> DataFrame:
    """Current DESCRIPTION segments with the bilingual text column."""
    return _migrate_one(spark, base, "DESCRIPTION", ("catalog_id", "segment", "created_at", "updated_at",
                                                      "description"))


def migrate_price(spark: SparkSession, base: str) -> DataFrame:
    """Current PRICE segments with the payload decoded but not pruned."""
    return _migrate_one(spark, base, "PRICE", ("catalog_id", "segment", "created_at", "updated_at",
                                                "price_type", "type", "data"))


def migrate_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Current METADATA segments with published-date fallback and hashes cleaned."""
    return _migrate_one(spark, base, "METADATA", (
        "catalog_id", "segment", "created_at", "updated_at", "client_id", "location_id", "assigned_to_id",
        "broker_id", "created_by_id", "updated_by_id", "reference", "client_reference", "web_id",
        "listing_advertisement_number", "first_published_at", "published_at", "web_ids", "version", "hashes"))


def migrate_state(spark: SparkSession, base: str) -> DataFrame:
    """Current STATE segments with the state translated and data = {type, reasons}."""
    return _migrate_one(spark, base, "STATE", ("catalog_id", "segment", "created_at", "updated_at",
                                                "state_type", "data"))


def migrate_references(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Source references re-keyed for the country's reference target."""
    return M.migrate_references(_t(spark, base).reference_rows, country)


_CATALOG_VIEW = ("catalog_id", "segment", "updated_at", "data", "state_type", "category", "price_type")


def upsert_by_key(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """The catalog after merging a full catalog run by (catalog_id, segment)."""
    t = _t(spark, base)
    incoming = M.migrate_segments(t.listing_rows, t.state_map, country)
    merged = X.upsert_by_key(t.catalog_rows, incoming, ["catalog_id", "segment"])
    return merged.select(*_CATALOG_VIEW)


def replace_scope(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """The catalog after deleting the run scope and migrating it again."""
    t = _t(spark, base)
    scope = S.run_scope(t.listing_rows, t.scope_listings, t.scope_clients)
    return M.replace_scope(t.catalog_rows, t.listing_rows, t.state_map, scope, country).select(
        "catalog_id", "segment", "updated_at", "state_type", "category", "price_type")


def coverage_audit(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Expected listings not written and written listings not expected."""
    t = _t(spark, base)
    return V.coverage_audit(t.listing_rows, t.catalog_rows, country)


# ---------------------------------------------------------------- scope and lookups

def scan_segment(spark: SparkSession, base: str, segment: str = "SEGMENT#PRICE", prefix: str = "") -> DataFrame:
    """Every exported row of one segment, optionally narrowed by a listing id prefix."""
    rows = _t(spark, base).listing_rows
    s = rows.withColumn("segment", K.segment_name(rows)).where(F.col("segment") == segment)
    if prefix:
        s = s.where(F.col("listing_id").startswith(prefix))
    return s.select("listing_id", "segment", "created_at", "updated_at", "data", "price_type", "type",
                    "change_seq")


def lookup_segment(spark: SparkSession, base: str, segment: str = "STATE") -> DataFrame:
    """Current STATE item of each listing of the id list; unknown ids are skipped."""
    t = _t(spark, base)
    ids = S.bounded_broadcast(S.listing_ids(t.scope_listings))
    rows = t.listing_rows.join(ids, "listing_id", "left_semi")
    s = L.latest_of_segment(rows, segment, ("data", "state_type") + _BASIC)
    return s.select("listing_id", "created_at", "updated_at", "data", "state_type", "change_seq")


def lookup_entities(spark: SparkSession, base: str) -> DataFrame:
    """Every current segment item of each listing of the id list."""
    t = _t(spark, base)
    rows = t.listing_rows.join(S.bounded_broadcast(S.listing_ids(t.scope_listings)), "listing_id", "left_semi")
    s = L.latest_per_segment(rows, ("data",) + _BASIC, K.ALL_SEGMENTS)
    return s.select("listing_id", "segment", "updated_at", "data", "change_seq")


def resolve_clients(spark: SparkSession, base: str) -> DataFrame:
    """Listings owned by the scoped clients, through their current METADATA rows."""
    t = _t(spark, base)
    return S.resolve_clients(t.listing_rows, t.scope_clients)


def references_by_client(spark: SparkSession, base: str) -> DataFrame:
    """Source reference rows of the scoped clients."""
    t = _t(spark, base)
    return S.references_by_client(t.reference_rows, t.scope_clients)


def build_lookup_index(spark: SparkSession, base: str) -> DataFrame:
    """Every entry of newly built indexes by listing, by client and by reference owner."""
    t, path = _t(spark, base), new_folder(spark, "lookup-index")
    index.build_index(t.listing_rows, t.reference_rows, path)
    return index.LookupIndex(spark, path).entries()


def references_by_key(spark: SparkSession, base: str, prefix: str = "WEBID#") -> DataFrame:
    """Reference rows keyed by the web ids of the scoped listings."""
    t = _t(spark, base)
    ids = S.web_ids_of(t.listing_rows, S.listing_ids(t.scope_listings))
    return S.references_by_key(t.reference_rows, ids, prefix)


def apply_scope(spark: SparkSession, base: str, run_all: bool = False) -> DataFrame:
    """Source rows of the run scope, unchanged."""
    t = _t(spark, base)
    return S.apply_scope(t.listing_rows, t.scope_listings, t.scope_clients, run_all).select(
        "listing_id", "segment", "SK", "updated_at", "change_seq")


def validation_inputs(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Source and target rows a scoped reconciliation compares."""
    t = _t(spark, base)
    scope = S.bounded_broadcast(S.run_scope(t.listing_rows, t.scope_listings, t.scope_clients))
    src = L.keyed_rows(t.listing_rows, K.MIGRATED_SEGMENTS).join(scope, "listing_id", "left_semi").select(
        F.lit("source").alias("side"), "listing_id", "segment", "updated_at")
    tgt = V.target_in_country(t.catalog_rows, country).where(F.col("segment").isin(V.SIX)).select(
        F.lit("target").alias("side"), K.strip_prefix(country, "catalog_id").alias("listing_id"),
        "segment", "updated_at").join(scope, "listing_id", "left_semi")
    return src.unionByName(tgt)


def scope_documents(spark: SparkSession, base: str, country: str = "ae") -> DataFrame:
    """Catalog documents of the scoped listings owned by the scoped clients."""
    t = _t(spark, base)
    docs = V.catalog_docs(t.search_rows, country)
    client = first_json_path(F.col("data"), ("$.client_id", "$.client.id"))
    ids = S.bounded_broadcast(S.listing_ids(t.scope_listings).select(F.col("listing_id").alias("PK")))
    clients = S.bounded_broadcast(S.client_ids(t.scope_clients))
    return docs.join(ids, "PK", "left_semi").withColumn("_client", client) \
        .join(clients, F.col("_client") == F.col("client_id"), "left_semi").drop("_client")


def trial_rows(spark: SparkSession, base: str) -> DataFrame:
    """One deterministic sample row per segment: smallest listing id, then change_seq."""
    k = L.keyed_rows(_t(spark, base).listing_rows)
    pick = k.groupBy("segment").agg(F.min(F.struct("listing_id", "change_seq")).alias("r"))
    return pick.select("segment", "r.listing_id", "r.change_seq")


# ---------------------------------------------------------------- deletes

def delete_catalog(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Catalog rows remaining after deleting the run scope of one country."""
    t = _t(spark, base)
    scope = S.run_scope(t.listing_rows, t.scope_listings, t.scope_clients)
    remaining, _ = X.delete_catalog(t.catalog_rows, scope, country)
    return remaining.select("catalog_id", "segment", "updated_at", "state_type")


def delete_references(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Reference target rows remaining after a scoped delete (listing and client filters)."""
    t = _t(spark, base)
    remaining, _ = X.delete_references(t.catalog_refs, S.listing_ids(t.scope_listings),
                                       S.client_ids(t.scope_clients), country)
    return remaining.select("PK", "SK", "catalog_id", "client_id")


def tombstone_and_delete(spark: SparkSession, base: str, country: str = "ae",
                         run_time: str = RUN_TIME) -> DataFrame:
    """Tombstone envelopes for the scoped listings' catalog documents."""
    t = _t(spark, base)
    tombstones, _ = X.tombstone_and_delete(t.search_rows, S.listing_ids(t.scope_listings), country, run_time)
    return tombstones


def purge_country(spark: SparkSession, base: str, country: str = "sa") -> DataFrame:
    """Search rows of every country but one."""
    return X.purge_country(_t(spark, base).search_rows, country)


def purge_all(spark: SparkSession, base: str) -> DataFrame:
    """The search table emptied, schema kept."""
    return X.purge_all(_t(spark, base).search_rows, confirm=True)


# ---------------------------------------------------------------- reconciliation

def reconcile_counts(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Source items against catalog rows per segment and in total."""
    t = _t(spark, base)
    return V.reconcile_counts(t.listing_rows, t.catalog_rows, country)


def reconcile_ids(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Every expected (catalog_id, segment) pair with its presence in the catalog."""
    t = _t(spark, base)
    return V.reconcile_ids(t.listing_rows, t.catalog_rows, country)


def reconcile_states(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Source and target state histogram with mismatched listings."""
    t = _t(spark, base)
    return V.reconcile_states(t.listing_rows, t.catalog_rows, t.state_map, country)


def check_shapes(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Per catalog segment, counts of expected fields and shape-rule breaks."""
    return V.check_shapes(_t(spark, base).catalog_rows, country)


def key_presence(spark: SparkSession, base: str, country: str = "ae") -> DataFrame:
    """Per source listing, whether its catalog document is in the search table."""
    t = _t(spark, base)
    return V.key_presence(t.listing_rows, t.search_rows, country)


def document_presence(spark: SparkSession, base: str, country: str = "ae") -> DataFrame:
    """Catalog documents reached, with rates."""
    t = _t(spark, base)
    return V.document_presence(t.listing_rows, t.search_rows, country)


def media_presence(spark: SparkSession, base: str, country: str = "ae") -> DataFrame:
    """Media documents reached, with rates and image totals."""
    t = _t(spark, base)
    return V.media_presence(t.listing_rows, t.search_rows, country)


def diff_media(spark: SparkSession, base: str, country: str = "ae") -> DataFrame:
    """Per source media item, what differs from its search document."""
    t = _t(spark, base)
    return V.diff_media(t.listing_rows, t.search_rows, country, state_map=t.state_map)


def diff_documents(spark: SparkSession, base: str, country: str = "ae") -> DataFrame:
    """Per listing, what differs between expected and stored document values."""
    t = _t(spark, base)
    return V.diff_documents(t.listing_rows, t.search_rows, t.state_map, country)


def expected_values(spark: SparkSession, base: str) -> DataFrame:
    """Per listing, the values its search document should show."""
    t = _t(spark, base)
    return V.expected_values(t.listing_rows, t.state_map)


def count_flags(spark: SparkSession, base: str, country: str = "ae") -> DataFrame:
    """Counts of each document mismatch flag."""
    return V.count_flags(diff_documents(spark, base, country))


def reconcile_summary(spark: SparkSession, base: str, country: str = "ae") -> DataFrame:
    """Success and accuracy of media and catalog documents, per kind and overall."""
    t = _t(spark, base)
    return V.summary_from_checks(V.document_checks(t.listing_rows, t.search_rows, t.state_map, country))


def validation_report(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Counts, id presence, states and shapes as one metric table."""
    t = _t(spark, base)
    return V.validation_report(t.listing_rows, t.catalog_rows, t.state_map, country)


def reconcile_references(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Per client, references expected, present, missing and stray in the reference target."""
    t = _t(spark, base)
    return V.reconcile_references(t.reference_rows, t.target_refs, country)


def reference_presence(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Migrated reference keys against the reference target."""
    t = _t(spark, base)
    return V.reference_presence(t.reference_rows, t.catalog_refs, country)


def sample_failures(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Deterministic samples of missing pairs, missing media and state mismatches."""
    t = _t(spark, base)
    return V.sample_failures(V.listing_failures(t.listing_rows, t.catalog_rows, t.search_rows, t.state_map, country))


def image_total(spark: SparkSession, base: str) -> DataFrame:
    """Media documents and their images per country."""
    s = _t(spark, base).search_rows.where(F.col("SK") == "SEGMENT#media")
    return s.groupBy("country").agg(F.count(F.lit(1)).alias("documents"),
                                    F.sum(V.image_count(F.col("data"))).cast("bigint").alias("images"))


def count_by(spark: SparkSession, base: str, country: str = COUNTRY) -> DataFrame:
    """Catalog rows per segment, STATE rows per state, and the total (one aggregate)."""
    c = V.target_in_country(_t(spark, base).catalog_rows, country)
    g = c.groupBy("segment", F.when(F.col("segment") == K.seg("STATE"), F.col("state_type")).alias("st")) \
        .agg(F.count(F.lit(1)).alias("n"))
    seg_rows = g.groupBy("segment").agg(F.sum("n").alias("rows")).select(
        F.lit("segment").alias("dimension"), F.col("segment").alias("value"), "rows")
    st_rows = g.where(F.col("segment") == K.seg("STATE")).select(
        F.lit("state").alias("dimension"), F.col("st").alias("value"), F.col("n").alias("rows"))
    total = g.agg(F.lit("total").alias("dimension"), F.lit("all").alias("value"),
                  F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
    return seg_rows.unionByName(st_rows).unionByName(total).select(
        "dimension", "value", F.col("rows").cast("bigint"))


def distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct rows, listings, items and null ids of the change export.

    Exact copies share their ``change_seq``, so distinct rows are distinct
    sequence numbers.
    """
    rows = _t(spark, base).listing_rows
    seg_name = K.segment_name(rows)
    item = F.when(F.col("listing_id").isNotNull() & seg_name.isNotNull(),
                  F.struct(F.col("listing_id"), seg_name))
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("change_seq").alias("distinct_rows"),
                    F.count_distinct("listing_id").alias("listings"), F.count_distinct(item).alias("items"),
                    F.count_if(F.col("listing_id").isNull()).alias("null_ids"))


def approx_payload_size_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 99th percentile payload length per segment (relative rank error 1/accuracy)."""
    s = L.latest_per_segment(_t(spark, base).listing_rows, ("data",) + _BASIC).where(F.col("data").isNotNull())
    q = F.percentile_approx(F.char_length("data"), [0.5, 0.99], accuracy)
    return s.groupBy("segment").agg(q.alias("q")).select(
        "segment", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p99"))


def approx_listing_cardinality(spark: SparkSession, base: str, country: str = COUNTRY,
                               rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listings per segment on source and target (HyperLogLog++)."""
    t = _t(spark, base)
    src = L.keyed_rows(t.listing_rows, K.MIGRATED_SEGMENTS).groupBy("segment").agg(
        F.approx_count_distinct("listing_id", rsd).cast("double").alias("source_listings"))
    tgt = V.target_in_country(t.catalog_rows, country).where(F.col("segment").isin(V.SIX)).groupBy(
        "segment").agg(F.approx_count_distinct("catalog_id", rsd).cast("double").alias("target_listings"))
    segs = spark.createDataFrame([(s,) for s in V.SIX], "segment string")
    return segs.join(src, "segment", "left").join(tgt, "segment", "left").na.fill(
        0.0, ["source_listings", "target_listings"])


# ---------------------------------------------------------------- items, ingest, schemas, reports

def decode_items(spark: SparkSession, base: str) -> DataFrame:
    """Plain typed rows of the readable exported item lines."""
    return items.decode_items(_t(spark, base).item_lines)


def encode_items(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows as type-tagged item lines."""
    c = _t(spark, base).catalog_rows
    return c.select("catalog_id", "segment", items.encode_items(c).alias("line"))


def ingest_listings(spark: SparkSession, base: str) -> DataFrame:
    """Validated, de-duplicated export rows with payloads normalised to plain JSON."""
    accepted, _ = ingest.ingest_listings(_t(spark, base).listing_rows)
    return accepted


def infer_payload_schema(spark: SparkSession, base: str) -> DataFrame:
    """Union of field paths and JSON types over every ATTRIBUTES payload."""
    raw = _t(spark, base).listing_rows
    rows = raw.withColumn("segment", K.segment_name(raw)).where(
        (F.col("segment") == K.seg("ATTRIBUTES")) & F.col("data").isNotNull())
    return schema_infer.infer_payload_schema(rows)


def type_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Top-level ATTRIBUTES fields arriving with several JSON types."""
    rows = L.keyed_rows(_t(spark, base).listing_rows, ["ATTRIBUTES"]).where(F.col("data").isNotNull())
    return schema_infer.type_conflicts(rows)


def write_report(spark: SparkSession, base: str, country: str = COUNTRY, run_time: str = RUN_TIME,
                 prefix: str | None = None) -> DataFrame:
    """Publish the reconciliation summary and resync list as JSON; returns the summary read back."""
    t = _t(spark, base)
    checks = V.document_checks(t.listing_rows, t.search_rows, t.state_map, country.lower())
    media = V.diff_media(None, None, checks=checks)
    docs = V.diff_documents(None, None, None, checks=checks)
    frames = {
        "summary": V.summary_from_checks(checks),
        "resync": docs.where("needs_resync").select(F.lit("catalog").alias("kind"), "listing_id").unionByName(
            media.where("needs_resync").select(F.lit("media").alias("kind"), "listing_id")),
        "counts": V.reconcile_counts(t.listing_rows, t.catalog_rows, country),
    }
    folder = sinks.write_report(frames, prefix or os.path.join(checkpoint_dir(spark), "reports"), country, run_time)
    return spark.read.schema(frames["summary"].schema).json(os.path.join(folder, "summary"))


def _stream_state(spark: SparkSession, resume: bool) -> str | None:
    """A new state folder, so that the stream reads the table as it is now, or none to resume from the lasting one."""
    return None if resume else new_folder(spark, "stream")


def stream_catalog_upsert(spark: SparkSession, base: str, country: str = COUNTRY, resume: bool = False) -> DataFrame:
    """The catalog kept current from the change export read as a stream; ``resume`` reads only files new since the last such call."""
    source, glob = stream_source(spark, base, "listing_rows")
    out = changes.stream_catalog_upsert(spark, source, _t(spark, base).state_map, country, file_glob=glob,
                                        state=_stream_state(spark, resume))
    return out.select("catalog_id", "segment", "updated_at", "state_type", "category", "price_type")


def stream_media_documents(spark: SparkSession, base: str, country: str = "ae", resume: bool = False) -> DataFrame:
    """Media envelopes kept current from the change export read as a stream; ``resume`` as for the catalog."""
    source, glob = stream_source(spark, base, "listing_rows")
    return changes.stream_media_documents(spark, source, country, file_glob=glob, state=_stream_state(spark, resume))


def stream_search_documents(spark: SparkSession, base: str, country: str = "ae", resume: bool = False) -> DataFrame:
    """Search envelopes kept current from the change export read as a stream; ``resume`` as for the catalog."""
    source, glob = stream_source(spark, base, "listing_rows")
    return changes.stream_search_documents(spark, source, _t(spark, base).state_map, country, file_glob=glob,
                                           state=_stream_state(spark, resume))


# ---------------------------------------------------------------- partial runs

def publish_documents(spark: SparkSession, base: str, country: str = "ae", run_time: str = RUN_TIME,
                      out: str | None = None) -> DataFrame:
    """The search table after building the scoped listings' catalog documents anew."""
    t = _t(spark, base)
    return partial.publish_documents(t, out or new_folder(spark, "publish"), t.scope_listings, t.scope_clients,
                                     country, run_time)


def resync_documents(spark: SparkSession, base: str, country: str = "ae", run_time: str = RUN_TIME,
                     out: str | None = None) -> DataFrame:
    """The search table after rebuilding the catalog documents that are missing or wrong."""
    return partial.resync_documents(_t(spark, base), out or new_folder(spark, "resync"), country, run_time)


def retire_clients(spark: SparkSession, base: str, country: str = "ae", run_time: str = RUN_TIME,
                   out: str | None = None) -> DataFrame:
    """Tombstone events for the scoped clients' documents, and the search table without these."""
    t = _t(spark, base)
    return partial.retire_clients(t, out or new_folder(spark, "retire"), t.scope_clients, country, run_time)


def rebuild_country(spark: SparkSession, base: str, country: str = COUNTRY, out: str | None = None) -> DataFrame:
    """The items of the catalog and the reference target after loading one country afresh."""
    catalog, references = partial.rebuild_country(_t(spark, base), out or new_folder(spark, "rebuild"), country,
                                                  clear=True)
    return catalog.select(
        F.lit("catalog").alias("written_table"), F.col("catalog_id").alias("item_id"), F.col("segment").alias("item_part"),
        "catalog_id", "client_id", "updated_at", "data", "state_type", "category", "price_type").unionByName(
        references.select(F.lit("references").alias("written_table"), F.col("PK").alias("item_id"),
                          F.col("SK").alias("item_part"), "catalog_id", "client_id"), allowMissingColumns=True)


def rebuild_search(spark: SparkSession, base: str, country: str = "ae", run_time: str = RUN_TIME,
                   out: str | None = None) -> DataFrame:
    """The search table after building one country's documents afresh from the raw export lines."""
    return partial.rebuild_search(_t(spark, base), out or new_folder(spark, "search"), country, run_time, "rebuild", clear=True)


def validate_clients(spark: SparkSession, base: str, country: str = COUNTRY, run_time: str = RUN_TIME,
                     prefix: str | None = None) -> DataFrame:
    """Validation metrics of the scoped clients' listings, as published."""
    t = _t(spark, base)
    return partial.validate_scope(t, prefix or new_folder(spark, "validation"), None, t.scope_clients, country, run_time)


# ---------------------------------------------------------------- reference SQL (DuckDB)

COUNT_BY_SQL = """
WITH c AS (SELECT * FROM catalog_rows WHERE starts_with(catalog_id, 'AE#'))
SELECT 'segment' AS dimension, segment AS value, count(*) AS rows FROM c GROUP BY segment
UNION ALL SELECT 'state', state_type, count(*) FROM c WHERE segment = 'SEGMENT#STATE' GROUP BY state_type
UNION ALL SELECT 'total', 'all', count(*) FROM c"""

DISTINCT_KEYS_SQL = """
SELECT count(*) AS rows, count(DISTINCT change_seq) AS distinct_rows, count(DISTINCT listing_id) AS listings,
       count(DISTINCT CASE WHEN listing_id IS NOT NULL AND coalesce(segment, SK) IS NOT NULL
                           THEN (listing_id, coalesce(segment, SK)) END) AS items,
       count(*) FILTER (WHERE listing_id IS NULL) AS null_ids
FROM listing_rows"""

PREFIX_ID_SQL = "SELECT 'AE#' || listing_id AS catalog_id, coalesce(segment, SK) AS segment, change_seq FROM listing_rows"

REKEY_REFERENCE_SQL = """
SELECT PK AS old_pk, 'AE#REFERENCE#' || substr(PK, 11) AS PK, SK FROM reference_rows
WHERE starts_with(PK, 'REFERENCE#')"""

MIGRATE_REFERENCES_SQL = """
SELECT 'AE#REFERENCE#' || substr(PK, 11) AS PK, coalesce(SK, 'SK#NONE') AS SK,
       'AE#' || listing_id AS catalog_id, client_id FROM reference_rows WHERE starts_with(PK, 'REFERENCE#')"""

ASSERT_KEYS_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE listing_id IS NULL) AS null_catalog_id,
       count(*) FILTER (WHERE segment IS NULL AND SK IS NULL) AS null_segment,
       count(*) FILTER (WHERE listing_id IS NULL) = 0 AND count(*) FILTER (WHERE segment IS NULL AND SK IS NULL) = 0 AS ok
FROM listing_rows"""

TRIAL_ROWS_SQL = """
SELECT segment, listing_id, change_seq FROM (
  SELECT coalesce(segment, SK) AS segment, listing_id, change_seq,
         row_number() OVER (PARTITION BY coalesce(segment, SK) ORDER BY listing_id, change_seq) AS rn
  FROM listing_rows WHERE listing_id IS NOT NULL AND coalesce(segment, SK) IS NOT NULL) WHERE rn = 1"""

SCAN_SEGMENT_SQL = """
SELECT listing_id, coalesce(segment, SK) AS segment, created_at, updated_at, data, price_type, type, change_seq
FROM listing_rows WHERE coalesce(segment, SK) = 'SEGMENT#PRICE'"""

LOOKUP_SEGMENT_SQL = f"""
SELECT listing_id, created_at, updated_at, data, state_type, change_seq FROM ({RANKED_ROWS_SQL})
WHERE rn = 1 AND seg = 'SEGMENT#STATE'
  AND listing_id IN (SELECT listing_id FROM scope_listings WHERE listing_id IS NOT NULL)"""

LOOKUP_ENTITIES_SQL = f"""
SELECT listing_id, seg AS segment, updated_at, data, change_seq FROM ({RANKED_ROWS_SQL})
WHERE rn = 1 AND seg IN ('SEGMENT#AMENITIES', 'SEGMENT#ATTRIBUTES', 'SEGMENT#DESCRIPTION', 'SEGMENT#PRICE',
                         'SEGMENT#METADATA', 'SEGMENT#STATE', 'SEGMENT#MEDIA')
  AND listing_id IN (SELECT listing_id FROM scope_listings WHERE listing_id IS NOT NULL)"""

EXTRACT_METADATA_SQL = f"""
SELECT listing_id, client_id AS clientId, location_id AS locationId, assigned_to_id AS assignedToId,
       created_by_id AS createdById, updated_by_id AS updatedById, coalesce(reference, listing_id) AS reference,
       created_at AS createdAt, first_published_at AS firstPublishedAt,
       coalesce(published_at, first_published_at) AS publishedAt
FROM ({RANKED_ROWS_SQL}) WHERE rn = 1 AND seg = 'SEGMENT#METADATA'"""

EXTRACT_DESCRIPTION_SQL = f"""
SELECT listing_id, description.en AS en, description.ar AS ar
FROM ({RANKED_ROWS_SQL}) WHERE rn = 1 AND seg = 'SEGMENT#DESCRIPTION'"""

STAMP_TIMES_SQL = f"""
SELECT listing_id, substr(created_at, 1, 10) AS created_date, '2025-01-01T00:00:00Z' AS run_time,
       1735689600000000000 AS version
FROM ({RANKED_ROWS_SQL}) WHERE rn = 1 AND seg = 'SEGMENT#METADATA'"""

REMAP_VALUES_SQL = f"""
SELECT listing_id, lower(state_type) AS raw, coalesce(m.to_state, lower(state_type)) AS mapped
FROM ({RANKED_ROWS_SQL}) r LEFT JOIN state_map m ON m.from_state = lower(r.state_type)
WHERE rn = 1 AND seg = 'SEGMENT#STATE' AND state_type IS NOT NULL"""

STATE_STAGE_SQL = """
SELECT catalog_id, state_type,
  CASE WHEN state_type IN ('draft', 'draft_pending_approval', 'rejected', 'approved', 'unpublished',
                           'validation_requested', 'validation_failed', 'allocation_requested', 'allocation_failed')
         THEN 'draft'
       WHEN starts_with(state_type, 'live') THEN 'live'
       WHEN starts_with(state_type, 'takendown') THEN 'takendown'
       WHEN starts_with(state_type, 'archived') THEN 'archived'
       ELSE state_type END AS stage
FROM catalog_rows WHERE segment = 'SEGMENT#STATE'"""

PURGE_COUNTRY_SQL = "SELECT * FROM search_rows WHERE country IS DISTINCT FROM 'sa'"

IMAGE_TOTAL_SQL = """
SELECT country, count(*) AS documents,
       CAST(sum(coalesce(json_array_length(try_cast(data AS JSON), '$.images'), 0)) AS BIGINT) AS images
FROM search_rows WHERE SK = 'SEGMENT#media' GROUP BY country"""

TOMBSTONE_AND_DELETE_SQL = """
SELECT DISTINCT PK, 'SEGMENT#catalog' AS SK, 'ae' AS country, '{}' AS data, 'listing.updated' AS status,
       '2025-01-01T00:00:00Z' AS updated_at, 1735689600000000000 AS version
FROM search_rows WHERE SK = 'SEGMENT#catalog' AND country = 'ae'
  AND PK IN (SELECT listing_id FROM scope_listings WHERE listing_id IS NOT NULL)"""

DELETE_REFERENCES_SQL = """
SELECT * FROM catalog_refs r
WHERE NOT (starts_with(PK, 'AE#REFERENCE#')
           AND coalesce(catalog_id IN (SELECT 'AE#' || listing_id FROM scope_listings WHERE listing_id IS NOT NULL), false)
           AND coalesce(client_id IN (SELECT client_id FROM scope_clients WHERE client_id IS NOT NULL), false))"""

STATE_TYPE_SQL = f"""
WITH l AS (SELECT listing_id, try_cast(data AS JSON) AS j FROM ({RANKED_ROWS_SQL})
           WHERE rn = 1 AND seg = 'SEGMENT#STATE')
SELECT listing_id, lower(coalesce(
  CASE WHEN json_type(j -> '$.M.type.S') = 'VARCHAR' THEN j ->> '$.M.type.S' END,
  CASE WHEN json_type(j -> '$.type.S') = 'VARCHAR' THEN j ->> '$.type.S' END,
  CASE WHEN json_type(j -> '$.M.type') = 'VARCHAR' THEN j ->> '$.M.type' END,
  CASE WHEN json_type(j -> '$.S') = 'VARCHAR' THEN j ->> '$.S' END,
  CASE WHEN json_type(j -> '$.type') = 'VARCHAR' THEN j ->> '$.type' END)) AS state_type
FROM l"""

SIZE_STATS_SQL = f"""
WITH m AS (SELECT length(data) AS n FROM ({RANKED_ROWS_SQL})
           WHERE rn = 1 AND seg = 'SEGMENT#MEDIA' AND data IS NOT NULL)
SELECT count(*) AS documents, CAST(min(n) AS BIGINT) AS min_chars, CAST(max(n) AS BIGINT) AS max_chars,
       avg(n) AS avg_chars, count(*) FILTER (WHERE n > 400000) AS oversized FROM m"""

COLUMN_PRESENCE_SQL = """
SELECT "column", non_null, non_null > 0 AS present FROM (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM listing_rows WHERE coalesce(segment, SK) = 'SEGMENT#METADATA')
  ON COLUMNS(*) INTO NAME "column" VALUE non_null)"""

_SCOPE_SQL = f"""
WITH l AS (SELECT DISTINCT listing_id FROM scope_listings WHERE listing_id IS NOT NULL),
c AS (SELECT listing_id FROM ({RANKED_ROWS_SQL}) WHERE rn = 1 AND seg = 'SEGMENT#METADATA'
      AND client_id IN (SELECT client_id FROM scope_clients))
SELECT listing_id FROM l UNION SELECT listing_id FROM c WHERE NOT EXISTS (SELECT 1 FROM l)"""

VALIDATION_INPUTS_SQL = f"""
WITH s AS ({_SCOPE_SQL})
SELECT 'source' AS side, listing_id, coalesce(segment, SK) AS segment, updated_at FROM listing_rows
WHERE coalesce(segment, SK) IN ('SEGMENT#AMENITIES', 'SEGMENT#ATTRIBUTES', 'SEGMENT#DESCRIPTION',
                                'SEGMENT#PRICE', 'SEGMENT#METADATA', 'SEGMENT#STATE')
  AND listing_id IN (SELECT listing_id FROM s)
UNION ALL
SELECT 'target', substr(catalog_id, 4), segment, updated_at FROM catalog_rows
WHERE starts_with(catalog_id, 'AE#')
  AND segment IN ('SEGMENT#AMENITIES', 'SEGMENT#ATTRIBUTES', 'SEGMENT#DESCRIPTION',
                  'SEGMENT#PRICE', 'SEGMENT#METADATA', 'SEGMENT#STATE')
  AND substr(catalog_id, 4) IN (SELECT listing_id FROM s)"""

DELETE_CATALOG_SQL = f"""
SELECT catalog_id, segment, updated_at, state_type FROM catalog_rows
WHERE NOT (starts_with(catalog_id, 'AE#') AND substr(catalog_id, 4) IN (SELECT listing_id FROM ({_SCOPE_SQL})))"""


def _migrated_keys_sql(scoped: bool) -> str:
    """Key columns of the migrated catalog rows (all listings, or the run scope)."""
    from realign.plans.reconcile import _source_states_sql
    scope = f"AND listing_id IN (SELECT listing_id FROM ({_SCOPE_SQL}))" if scoped else ""
    return f"""
WITH st AS ({_source_states_sql()}),
r AS (SELECT listing_id, seg, updated_at, category, price_type FROM ({RANKED_ROWS_SQL})
      WHERE rn = 1 AND seg IN ('SEGMENT#AMENITIES', 'SEGMENT#ATTRIBUTES', 'SEGMENT#DESCRIPTION',
                               'SEGMENT#PRICE', 'SEGMENT#METADATA', 'SEGMENT#STATE') {scope})
SELECT 'AE#' || r.listing_id AS catalog_id, seg AS segment, updated_at,
       CASE WHEN seg = 'SEGMENT#STATE' THEN st.state END AS state_type,
       CASE WHEN seg = 'SEGMENT#ATTRIBUTES' THEN category END AS category,
       CASE WHEN seg = 'SEGMENT#PRICE' THEN price_type END AS price_type
FROM r LEFT JOIN st ON st.listing_id = r.listing_id"""


STREAM_CATALOG_UPSERT_SQL = _migrated_keys_sql(scoped=False)

REPLACE_SCOPE_SQL = f"""
WITH s AS ({_SCOPE_SQL})
SELECT catalog_id, segment, updated_at, state_type, category, price_type FROM catalog_rows
WHERE NOT (starts_with(catalog_id, 'AE#') AND substr(catalog_id, 4) IN (SELECT listing_id FROM s))
UNION ALL
SELECT * FROM ({_migrated_keys_sql(scoped=True)})"""

ALIGN_CATALOG_KEYS_SQL = "SELECT catalog_id, segment, catalog_id AS PK, segment AS SK FROM catalog_rows"

SCOPE_DOCUMENTS_SQL = """
SELECT * FROM search_rows
WHERE country = 'ae' AND SK = 'SEGMENT#catalog'
  AND PK IN (SELECT listing_id FROM scope_listings WHERE listing_id IS NOT NULL)
  AND coalesce(json_extract_string(data, '$.client_id'), json_extract_string(data, '$.client.id'))
      IN (SELECT client_id FROM scope_clients)"""

PURGE_ALL_SQL = "SELECT * FROM search_rows WHERE false"
