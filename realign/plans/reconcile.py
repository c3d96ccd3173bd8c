"""Reconciliation of source listings with the catalog and the search table.

Every report is an aggregate over joins keyed by listing or by
``(catalog_id, segment)``; nothing is collected to the driver.  All the
counts of a report come from one aggregate rather than one job per metric,
and reports that share inputs read and shuffle them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realign.functions.keys import MIGRATED_SEGMENTS, prefix_id, seg, strip_prefix
from realign.functions.times import instant
from realign.operators.latest import ENTITY_PRIORITY, entity_rows, keyed_rows
from realign.plans.documents import (
    CATALOG_SK, MEDIA_SK, attribute_fields, media_view, price_fields, with_state,
)
from realign.functions.payload_udfs import payload_rule
from realign.plans.migrate import FORBIDDEN_HASH_KEYS, migrate_references, state_fields
from realign.functions.states import translate_states

SIX = [seg(s) for s in MIGRATED_SEGMENTS]


def rate(num: Column, den: Column) -> Column:
    """Percentage rounded to two decimals; 0.0 when the denominator is 0."""
    return F.coalesce(F.round(F.try_divide(num.cast("double") * 100.0, den), 2), F.lit(0.0))


def target_in_country(catalog: DataFrame, country: str) -> DataFrame:
    return catalog.where(F.col("catalog_id").startswith(country.upper() + "#"))


def source_items(rows: DataFrame) -> DataFrame:
    """Distinct ``(listing_id, segment)`` items of the six migrated segments."""
    return keyed_rows(rows, MIGRATED_SEGMENTS).select("listing_id", "segment").distinct()


# ---------------------------------------------------------------- counts and ids

def reconcile_counts(rows: DataFrame, catalog: DataFrame, country: str = "AE") -> DataFrame:
    """Source items and target rows per segment, with a TOTAL row."""
    src = source_items(rows).groupBy("segment").agg(F.count(F.lit(1)).alias("source_rows"))
    tgt = target_in_country(catalog, country).where(F.col("segment").isin(SIX)) \
        .groupBy("segment").agg(F.count(F.lit(1)).alias("target_rows"))
    per = src.join(tgt, "segment", "full").na.fill(0, ["source_rows", "target_rows"])
    total = per.agg(F.lit("TOTAL").alias("segment"),
                    F.coalesce(F.sum("source_rows"), F.lit(0)).cast("bigint").alias("source_rows"),
                    F.coalesce(F.sum("target_rows"), F.lit(0)).cast("bigint").alias("target_rows"))
    out = per.unionByName(total)
    return out.select("segment", F.col("source_rows").cast("bigint"), F.col("target_rows").cast("bigint"),
                      (F.col("source_rows") - F.col("target_rows")).cast("bigint").alias("difference"))


def reconcile_ids(rows: DataFrame, catalog: DataFrame, country: str = "AE") -> DataFrame:
    """Every expected ``(catalog_id, segment)`` pair with whether the catalog holds it."""
    expected = source_items(rows).select(prefix_id(country, "listing_id").alias("catalog_id"), "segment")
    target = catalog.select("catalog_id", "segment").distinct().withColumn("_hit", F.lit(True))
    return expected.join(target, ["catalog_id", "segment"], "left").select(
        "catalog_id", "segment", F.coalesce("_hit", F.lit(False)).alias("present"))


def id_counts(ids: DataFrame) -> DataFrame:
    """Expected, present and missing pairs per segment and in total."""
    per = ids.groupBy("segment").agg(F.count(F.lit(1)).alias("expected"),
                                     F.count_if("present").alias("present"))
    total = ids.agg(F.lit("TOTAL").alias("segment"), F.count(F.lit(1)).alias("expected"),
                    F.count_if("present").alias("present"))
    both = per.unionByName(total)
    return both.withColumn("missing", F.col("expected") - F.col("present"))


# ---------------------------------------------------------------- states

def source_states(rows: DataFrame, state_map: DataFrame) -> DataFrame:
    """Translated state of each listing's current STATE row, as migrated."""
    from realign.operators.latest import latest_of_segment
    st = latest_of_segment(rows, "STATE", ("data", "state_type", "created_at", "updated_at", "change_seq"))
    plain = st.withColumn("_plain", payload_rule("decode", "data", "segment"))
    raw, _ = state_fields(F.col("_plain"), F.col("state_type"))
    return translate_states(plain.withColumn("_raw", raw), "_raw", "state", state_map) \
        .select("listing_id", "state")


def target_states(catalog: DataFrame, country: str = "AE") -> DataFrame:
    """State of each listing's STATE row in the catalog: ``state_type``, else the data's type."""
    st = target_in_country(catalog, country).where(F.col("segment") == seg("STATE"))
    return st.select(strip_prefix(country, "catalog_id").alias("listing_id"),
                     F.lower(F.coalesce(F.col("state_type"),
                                        F.get_json_object("data", "$.type"))).alias("state"))


def state_join(rows: DataFrame, catalog: DataFrame, state_map: DataFrame, country: str = "AE") -> DataFrame:
    """Source and target state of every listing on either side (one full join)."""
    s = source_states(rows, state_map).select("listing_id", F.col("state").alias("source_state"),
                                              F.lit(True).alias("_s"))
    t = target_states(catalog, country).select("listing_id", F.col("state").alias("target_state"),
                                               F.lit(True).alias("_t"))
    j = s.join(t, "listing_id", "full")
    both = F.col("_s").isNotNull() & F.col("_t").isNotNull()
    differs = both & (~F.lower("source_state").eqNullSafe(F.lower("target_state"))
                      | F.col("source_state").isNull() | F.col("target_state").isNull())
    return j.select("listing_id", "source_state", "target_state",
                    F.col("_s").isNotNull().alias("in_source"), F.col("_t").isNotNull().alias("in_target"),
                    both.alias("in_both"), differs.alias("differs"))


def state_pairs(rows, catalog, state_map, country="AE") -> DataFrame:
    """Listings present on both sides with their states and whether they differ."""
    return state_join(rows, catalog, state_map, country).where("in_both")


def reconcile_states(rows: DataFrame, catalog: DataFrame, state_map: DataFrame,
                     country: str = "AE") -> DataFrame:
    """Histogram of source and target states, with mismatched listings per source state.

    Each joined listing contributes one event for its source state and one
    for its target state; a single aggregate over the events yields all
    three counts (null is its own state).
    """
    j = state_join(rows, catalog, state_map, country)
    events = j.select(F.explode(F.array(
        F.when(F.col("in_source"), F.struct(F.col("source_state").alias("state"), F.lit(1).alias("s"),
                                            F.lit(0).alias("t"), F.col("differs").cast("int").alias("m"))),
        F.when(F.col("in_target"), F.struct(F.col("target_state").alias("state"), F.lit(0).alias("s"),
                                            F.lit(1).alias("t"), F.lit(0).alias("m"))))).alias("e")) \
        .where(F.col("e").isNotNull())
    return events.groupBy(F.col("e.state").alias("state")).agg(
        F.sum("e.s").cast("bigint").alias("source_count"), F.sum("e.t").cast("bigint").alias("target_count"),
        F.sum("e.m").cast("bigint").alias("mismatched"))


# ---------------------------------------------------------------- shapes

def _shapes() -> dict:
    """Shape metrics: name -> (segment it applies to, or None for all; condition)."""
    return {
    "data_present_rows": (None, F.col("data").isNotNull()),
    "type_present_rows": ("ATTRIBUTES", F.col("type").isNotNull()),
    "price_type_present_rows": ("PRICE", F.col("price_type").isNotNull()),
    "description_present_rows": ("DESCRIPTION", F.col("description").isNotNull()),
    "hashes_present_rows": ("METADATA", F.coalesce(F.size("hashes") > 0, F.lit(False))),
    "forbidden_hash_rows": ("METADATA", F.coalesce(F.exists(
        F.map_keys("hashes"), lambda k: k.isin(*FORBIDDEN_HASH_KEYS)), F.lit(False))),
    "state_type_present_rows": ("STATE", F.col("state_type").isNotNull()),
    "state_type_matches_rows": ("STATE", F.coalesce(
        F.col("state_type") == F.get_json_object("data", "$.type"), F.lit(False))),
    }


def check_shapes(catalog: DataFrame, country: str = "AE") -> DataFrame:
    """Per target segment, row counts carrying each expected field and breaking shape rules."""
    shapes = _shapes()
    agg = target_in_country(catalog, country).groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(cond).alias(name) for name, (_, cond) in shapes.items()])
    metrics = ["rows"] + list(shapes)
    long = agg.unpivot("segment", metrics, "metric", "value")
    keep = F.col("metric").isin("rows", "data_present_rows")
    for name, (segment, _) in shapes.items():
        if segment:
            keep = keep | ((F.col("metric") == name) & (F.col("segment") == seg(segment)))
    return long.where(keep).select("segment", "metric", F.col("value").cast("bigint"))


# ---------------------------------------------------------------- search documents

def catalog_docs(search: DataFrame, country: str = "ae") -> DataFrame:
    return search.where((F.col("SK") == CATALOG_SK) & (F.col("country") == country.lower()))


def media_docs(search: DataFrame, country: str = "ae") -> DataFrame:
    return search.where((F.col("SK") == MEDIA_SK) & (F.col("country") == country.lower()))


def metadata_listings(rows: DataFrame) -> DataFrame:
    """Distinct listings that have a METADATA row."""
    return keyed_rows(rows, ["METADATA"]).select("listing_id").distinct()


def key_presence(rows: DataFrame, search: DataFrame, country: str = "ae") -> DataFrame:
    """Per source listing, whether the search table holds its catalog document."""
    tgt = catalog_docs(search, country).select(F.col("PK").alias("listing_id")).distinct() \
        .withColumn("_hit", F.lit(True))
    return metadata_listings(rows).join(tgt, "listing_id", "left").select(
        "listing_id", F.coalesce("_hit", F.lit(False)).alias("found"))


def document_presence(rows: DataFrame, search: DataFrame, country: str = "ae") -> DataFrame:
    """Source, destination, migrated and missing catalog documents with rates.

    Source and target rows are tagged and unioned so one aggregate yields every figure.
    """
    src = key_presence(rows, search, country).select(F.lit(True).alias("_src"), "found")
    dst = catalog_docs(search, country).select(F.lit(False).alias("_src"),
                                               F.lit(None).cast("boolean").alias("found"))
    j = src.unionByName(dst).agg(
        F.count_if("_src").alias("source_records"), F.count_if(~F.col("_src")).alias("destination_records"),
        F.count_if(F.col("_src") & F.col("found")).alias("migrated_records"))
    missing = F.col("source_records") - F.col("migrated_records")
    return j.select(
        F.col("source_records").cast("bigint"), F.col("destination_records").cast("bigint"),
        F.col("migrated_records").cast("bigint"), missing.cast("bigint").alias("missing_records"),
        rate(F.col("migrated_records"), F.col("source_records")).alias("success_rate"),
        rate(missing, F.col("source_records")).alias("failure_rate"))


def image_count(text: Column) -> Column:
    """Number of elements of ``$.images`` in JSON text; absent, null or unreadable is 0."""
    return F.coalesce(F.json_array_length(F.get_json_object(text, "$.images")), F.lit(0))


def media_presence(rows: DataFrame, search: DataFrame, country: str = "ae") -> DataFrame:
    """Media items reached, rates, image totals and oversized estimate (one aggregate)."""
    tgt = media_docs(search, country)
    hit = tgt.select(F.col("PK").alias("listing_id")).distinct().withColumn("_hit", F.lit(True))
    src = media_view(rows).select("listing_id", image_count(F.col("plain")).alias("images")) \
        .join(hit, "listing_id", "left").select(
            F.lit(True).alias("_src"), F.col("_hit").isNotNull().alias("found"), "images")
    dst = tgt.select(F.lit(False).alias("_src"), F.lit(None).cast("boolean").alias("found"),
                     image_count(F.col("data")).alias("images"))
    j = src.unionByName(dst).agg(
        F.count_if("_src").alias("source_records"), F.count_if(~F.col("_src")).alias("destination_records"),
        F.count_if(F.col("_src") & F.col("found")).alias("migrated_records"),
        F.coalesce(F.sum(F.when(F.col("_src"), F.col("images"))), F.lit(0)).alias("source_images"),
        F.coalesce(F.sum(F.when(~F.col("_src"), F.col("images"))), F.lit(0)).alias("destination_images"))
    missing = F.col("source_records") - F.col("migrated_records")
    return j.select(
        F.col("source_records").cast("bigint"), F.col("destination_records").cast("bigint"),
        F.col("migrated_records").cast("bigint"), missing.cast("bigint").alias("missing_records"),
        rate(F.col("migrated_records"), F.col("source_records")).alias("success_rate"),
        rate(missing, F.col("source_records")).alias("failure_rate"),
        F.col("source_images").cast("bigint"), F.col("destination_images").cast("bigint"),
        F.greatest(F.lit(0), F.col("source_records") - F.col("destination_records")).cast("bigint")
        .alias("oversized"))


def _listing_checks_view(rows: DataFrame, state_map: DataFrame) -> DataFrame:
    """Per listing: expected document values and the current MEDIA item (one aggregate)."""
    ent = entity_rows(rows, {
        "METADATA": ("client_id",),
        "ATTRIBUTES": ("data", "category"),
        "PRICE": ("data", "price_type"),
        "STATE": ("data", "state_type"),
        "MEDIA": ("updated_at", "data"),
    })
    dec = ent.select(
        "listing_id", "updated_at",
        F.col("metadata").isNotNull().alias("has_metadata"),
        F.col("media").isNotNull().alias("has_media"),
        F.col("attributes.category").alias("attr_category"),
        payload_rule("document_attributes", F.col("attributes.data"), F.lit(seg("ATTRIBUTES")), by_row=True).alias("attr_plain"),
        payload_rule("document_price", F.col("price.data"), F.lit(seg("PRICE")), by_row=True).alias("price_plain"),
        F.col("state.state_type").alias("state_type_col"),
        payload_rule("decode", F.col("state.data"), F.lit(seg("STATE")), by_row=True).alias("state_plain"),
        F.col("media.updated_at").alias("media_updated_at"),
        image_count(payload_rule("decode", F.col("media.data"), F.lit(seg("MEDIA")), by_row=True)).alias("media_images"))
    dec = with_state(dec, "state_plain", "state_type_col", state_map)
    attr = attribute_fields(F.col("attr_plain"), {"category": F.col("attr_category")})
    price = price_fields(F.col("price_plain"))
    return dec.select("listing_id", "updated_at", "has_metadata", "has_media", "media_updated_at", "media_images",
                      F.col("state_type").alias("state"), price["sale"].alias("sale"),
                      attr["category"].alias("category"))


def expected_values(rows: DataFrame, state_map: DataFrame) -> DataFrame:
    """Per listing with METADATA, the values its search document should show."""
    return _listing_checks_view(rows, state_map).where("has_metadata").select(
        "listing_id", "updated_at", "state", "sale", "category")


def _search_by_listing(search: DataFrame, country: str) -> DataFrame:
    """The catalog and media documents of each listing side by side (one aggregate)."""
    s = search.where((F.col("country") == country.lower()) & F.col("SK").isin(CATALOG_SK, MEDIA_SK))
    d = F.col("data")
    cat = F.struct(
        F.get_json_object(d, "$.updatedAt").alias("upd"),
        F.get_json_object(d, "$.state.type").alias("state"),
        F.coalesce(F.get_json_object(d, "$.price.amounts.sale"),
                   F.get_json_object(d, "$.price.amounts.sell")).alias("sale"),
        F.get_json_object(d, "$.category").alias("category"))
    med = F.struct(F.col("updated_at").alias("upd"), image_count(d).alias("images"))
    return s.groupBy(F.col("PK").alias("listing_id")).agg(
        F.max_by(cat, F.when(F.col("SK") == CATALOG_SK, F.coalesce(F.col("version"), F.lit(0)))).alias("doc"),
        F.max_by(med, F.when(F.col("SK") == MEDIA_SK, F.coalesce(F.col("version"), F.lit(0)))).alias("med"))


def amount_text(col: str) -> Column:
    """An amount written in one way, so that equal amounts are equal text; text that is no amount stays as it is."""
    exact = F.col(col).try_cast("decimal(38,10)")
    plain = F.when(F.col(col).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), F.col(col)).when(exact == 0, "0").otherwise(
        F.coalesce(exact.cast("string"), F.col(col)))
    short = F.when(plain.contains("."), F.regexp_replace(plain, r"\.?0+$", "")).otherwise(plain)
    return F.regexp_replace(F.regexp_replace(short, r"^\+?(-?)0*(?=[0-9])", "$1"), "^-0$", "0")


def document_checks(rows: DataFrame, search: DataFrame, state_map: DataFrame, country: str = "ae") -> DataFrame:
    """Per source listing: catalog-document and media-document comparison flags.

    One aggregate over the source, one over the search table, one join.
    """
    src = _listing_checks_view(rows, state_map)
    j = src.join(_search_by_listing(search, country), "listing_id", "left")

    def differs(present: Column, a: Column, b: Column) -> Column:
        return F.when(present, ~a.eqNullSafe(b))

    dp = F.col("doc").isNotNull()
    si, ti = instant("updated_at"), instant(F.col("doc.upd"))
    mp = F.col("med").isNotNull()
    msi, mti = instant("media_updated_at"), instant(F.col("med.upd"))
    out = j.select(
        "listing_id", "has_metadata", "has_media",
        dp.alias("present"),
        differs(dp, si, ti).alias("timestamp_mismatch"),
        F.when(dp, F.coalesce(ti < si, F.lit(False))).alias("stale"),
        differs(dp, F.col("state"), F.col("doc.state")).alias("state_mismatch"),
        differs(dp, amount_text("sale"), amount_text("doc.sale")).alias("price_mismatch"),
        differs(dp, F.col("category"), F.col("doc.category")).alias("category_mismatch"),
        mp.alias("media_present"),
        differs(mp, msi, mti).alias("media_timestamp_mismatch"),
        F.when(mp, F.coalesce(mti < msi, F.lit(False))).alias("media_stale"),
        F.when(mp, F.col("media_images") != F.col("med.images")).alias("image_mismatch"))
    doc_any = F.coalesce(F.col("timestamp_mismatch") | F.col("stale") | F.col("state_mismatch")
                         | F.col("price_mismatch") | F.col("category_mismatch"), F.lit(False))
    med_any = F.coalesce(F.col("media_timestamp_mismatch") | F.col("media_stale") | F.col("image_mismatch"),
                         F.lit(False))
    return out.withColumn("needs_resync", ~F.col("present") | doc_any) \
              .withColumn("media_needs_resync", ~F.col("media_present") | med_any)


def diff_media(rows: DataFrame, search: DataFrame, country: str = "ae", checks: DataFrame | None = None,
               state_map: DataFrame | None = None) -> DataFrame:
    """Per source media item: presence, time and image-count mismatches, and resync need."""
    if checks is None:
        checks = document_checks(rows, search, state_map if state_map is not None
                                 else _empty_state_map(rows), country)
    return checks.where("has_media").select(
        "listing_id", F.col("media_present").alias("present"),
        F.col("media_timestamp_mismatch").alias("timestamp_mismatch"), F.col("media_stale").alias("stale"),
        "image_mismatch", F.col("media_needs_resync").alias("needs_resync"))


def diff_documents(rows: DataFrame, search: DataFrame, state_map: DataFrame, country: str = "ae",
                   checks: DataFrame | None = None) -> DataFrame:
    """Per listing with METADATA: presence, field mismatches against the stored document, resync need."""
    if checks is None:
        checks = document_checks(rows, search, state_map, country)
    return checks.where("has_metadata").select(
        "listing_id", "present", "timestamp_mismatch", "stale", "state_mismatch", "price_mismatch",
        "category_mismatch", "needs_resync")


def _empty_state_map(rows: DataFrame) -> DataFrame:
    return rows.sparkSession.createDataFrame([], "from_state string, to_state string")


_FLAGS = ("timestamp_mismatch", "stale", "state_mismatch", "price_mismatch", "category_mismatch",
          "needs_resync")


def count_flags(diff: DataFrame) -> DataFrame:
    """One row counting each mismatch flag of a document comparison."""
    return diff.agg(F.count(F.lit(1)).alias("rows"), F.count_if("present").alias("present"),
                    *[F.count_if(F.coalesce(F.col(f), F.lit(False))).alias(f) for f in _FLAGS])


def _kind_summary(diff: DataFrame, kind: str) -> DataFrame:
    return diff.agg(
        F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("source"),
        F.count_if("present").alias("present"),
        F.count_if(F.col("present") & F.col("needs_resync")).alias("mismatched"),
        F.count_if("needs_resync").alias("resync"))


def reconcile_summary(media_diff: DataFrame, doc_diff: DataFrame) -> DataFrame:
    """Success and accuracy per kind and overall."""
    per = _kind_summary(media_diff, "media").unionByName(_kind_summary(doc_diff, "catalog"))
    overall = per.agg(F.lit("overall").alias("kind"), *[F.sum(c).alias(c) for c in
                                                        ("source", "present", "mismatched", "resync")])
    both = per.unionByName(overall)
    good = F.col("present") - F.col("mismatched")
    acc_den = F.when(F.col("kind") == "overall", F.col("source")).otherwise(F.col("present"))
    return both.select(
        "kind", *[F.col(c).cast("bigint") for c in ("source", "present", "mismatched", "resync")],
        rate(F.col("present"), F.col("source")).alias("success_rate"),
        rate(good, acc_den).alias("accuracy"))


def summary_from_checks(checks: DataFrame) -> DataFrame:
    """:func:`reconcile_summary` computed from :func:`document_checks` in one aggregate."""
    def counts(prefix, has, present, resync):
        return [F.count_if(has).alias(f"{prefix}_source"),
                F.count_if(has & present).alias(f"{prefix}_present"),
                F.count_if(has & present & resync).alias(f"{prefix}_mismatched"),
                F.count_if(has & resync).alias(f"{prefix}_resync")]
    agg = checks.agg(
        *counts("m", F.col("has_media"), F.col("media_present"), F.col("media_needs_resync")),
        *counts("c", F.col("has_metadata"), F.col("present"), F.col("needs_resync")))
    fields = ("source", "present", "mismatched", "resync")
    kinds = [F.struct(F.lit("media").alias("kind"), *[F.col(f"m_{f}").alias(f) for f in fields]),
             F.struct(F.lit("catalog").alias("kind"), *[F.col(f"c_{f}").alias(f) for f in fields]),
             F.struct(F.lit("overall").alias("kind"),
                      *[(F.col(f"m_{f}") + F.col(f"c_{f}")).alias(f) for f in fields])]
    both = agg.select(F.explode(F.array(*kinds)).alias("k")).select("k.*")
    good = F.col("present") - F.col("mismatched")
    acc_den = F.when(F.col("kind") == "overall", F.col("source")).otherwise(F.col("present"))
    return both.select(
        "kind", *[F.col(c).cast("bigint") for c in fields],
        rate(F.col("present"), F.col("source")).alias("success_rate"),
        rate(good, acc_den).alias("accuracy"))


# ---------------------------------------------------------------- audits

def coverage_audit(rows: DataFrame, catalog: DataFrame, country: str = "AE") -> DataFrame:
    """Expected listings not written ('missing') and written listings not expected ('extra')."""
    expected = source_items(rows).select("listing_id").distinct().withColumn("_e", F.lit(True))
    written = target_in_country(catalog, country).select(
        strip_prefix(country, "catalog_id").alias("listing_id")).distinct().withColumn("_w", F.lit(True))
    j = expected.join(written, "listing_id", "full")
    return j.where(F.col("_e").isNull() | F.col("_w").isNull()).select(
        "listing_id", F.when(F.col("_w").isNull(), F.lit("missing")).otherwise(F.lit("extra")).alias("side"))


def reference_presence(references: DataFrame, catalog_refs: DataFrame, country: str = "AE") -> DataFrame:
    """Migrated reference keys against the reference target, with catalog id agreement."""
    exp = migrate_references(references, country).select("PK", "SK", F.col("catalog_id").alias("e_cat"),
                                                         F.lit(True).alias("_e"))
    tgt = catalog_refs.where(F.col("PK").startswith(f"{country.upper()}#REFERENCE#")).select(
        "PK", "SK", F.col("catalog_id").alias("t_cat"), F.lit(True).alias("_t"))
    j = exp.join(tgt, ["PK", "SK"], "full")
    both = F.col("_e").isNotNull() & F.col("_t").isNotNull()
    return j.select("PK", "SK", F.col("_e").isNotNull().alias("present_expected"),
                    F.col("_t").isNotNull().alias("present_target"),
                    F.when(both, F.col("e_cat").eqNullSafe(F.col("t_cat"))).alias("catalog_matches"))


def reconcile_references(references: DataFrame, target_refs: DataFrame, country: str = "AE") -> DataFrame:
    """Per client, how many references reached the target, are missing there or are stray, and which.

    Every client gets a row ``TOTAL`` for each finding, zeros included, and
    every missing or stray key a row of its own.
    """
    keys = reference_presence(references, target_refs, country).select(
        "SK", F.col("PK").alias("reference"), F.col("present_expected").alias("e"), F.col("present_target").alias("t"))
    found = {"expected": F.col("e"), "present": F.col("e") & F.col("t"),
             "missing": F.col("e") & ~F.col("t"), "stray": ~F.col("e") & F.col("t")}
    totals = keys.groupBy("SK").agg(*(F.count_if(is_so).alias(name) for name, is_so in found.items())).unpivot(
        "SK", list(found), "finding", "keys").select("SK", "finding", F.lit("TOTAL").alias("reference"), "keys")
    return totals.union(keys.where(F.col("e") != F.col("t")).select(
        "SK", F.when(F.col("e"), "missing").otherwise("stray"), "reference", F.lit(1).cast("bigint")))


def validation_report(rows: DataFrame, catalog: DataFrame, state_map: DataFrame,
                      country: str = "AE") -> DataFrame:
    """Counts, id presence, state histogram and shape checks as one metric table.

    Each input is aggregated once: the expected pairs per segment, the
    catalog per segment (its row counts serve both the counts and the shape
    sections) and the state join.  TOTAL rows come from a window over the
    few per-segment rows rather than from a second pass over the data.
    """
    ids = reconcile_ids(rows, catalog, country).groupBy("segment").agg(
        F.count(F.lit(1)).alias("expected"), F.count_if("present").alias("present"))
    shapes = _shapes()
    cat = target_in_country(catalog, country).groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(cond).alias(name) for name, (_, cond) in shapes.items()])
    # A row with no segment anchors the TOTAL rows even when both inputs are empty.
    anchor = rows.sparkSession.createDataFrame([(None,)], "segment string")
    per = ids.join(cat, "segment", "full").unionByName(anchor, allowMissingColumns=True)
    six = F.col("segment").isin(SIX)
    everything = Window.partitionBy()
    per = per.select(
        "*",
        F.sum("expected").over(everything).alias("_total_expected"),
        F.sum("present").over(everything).alias("_total_present"),
        F.sum(F.when(six, F.col("rows"))).over(everything).alias("_total_target"),
        F.col("segment").isNull().alias("_first"))

    def row(section, segment, metric, value):
        return F.struct(F.lit(section).alias("section"), segment.alias("segment"),
                        F.lit(metric).alias("metric"), value.cast("bigint").alias("value"))

    seg_ = F.col("segment")
    total = F.lit("TOTAL")
    is_first = F.col("_first")
    items = [
        F.when(six, row("counts", seg_, "source_rows", F.coalesce("expected", F.lit(0)))),
        F.when(six, row("counts", seg_, "target_rows", F.coalesce("rows", F.lit(0)))),
        F.when(F.col("expected").isNotNull(), row("ids", seg_, "expected", F.col("expected"))),
        F.when(F.col("expected").isNotNull(), row("ids", seg_, "present", F.col("present"))),
        F.when(F.col("expected").isNotNull(), row("ids", seg_, "missing", F.col("expected") - F.col("present"))),
        F.when(is_first, row("counts", total, "source_rows", F.coalesce("_total_expected", F.lit(0)))),
        F.when(is_first, row("counts", total, "target_rows", F.coalesce("_total_target", F.lit(0)))),
        F.when(is_first, row("ids", total, "expected", F.coalesce("_total_expected", F.lit(0)))),
        F.when(is_first, row("ids", total, "present", F.coalesce("_total_present", F.lit(0)))),
        F.when(is_first, row("ids", total, "missing",
                             F.coalesce(F.col("_total_expected") - F.col("_total_present"), F.lit(0)))),
        F.when(F.col("rows").isNotNull(), row("shapes", seg_, "rows", F.col("rows"))),
        F.when(F.col("rows").isNotNull(), row("shapes", seg_, "data_present_rows", F.col("data_present_rows"))),
    ]
    for name, (segment, _) in shapes.items():
        if segment:
            items.append(F.when(F.col("rows").isNotNull() & (seg_ == seg(segment)),
                                row("shapes", seg_, name, F.col(name))))
    sections = per.select(F.explode(F.array(*items)).alias("r")).where(F.col("r").isNotNull()).select("r.*")
    states = reconcile_states(rows, catalog, state_map, country)
    state_rows = states.select(F.explode(F.array(
        row("states", F.coalesce("state", F.lit("null")), "source_count", F.col("source_count")),
        row("states", F.coalesce("state", F.lit("null")), "target_count", F.col("target_count")))).alias("r")) \
        .select("r.*")
    return sections.unionByName(state_rows)


def listing_failures(rows: DataFrame, catalog: DataFrame, search: DataFrame, state_map: DataFrame,
                     country: str = "AE") -> DataFrame:
    """``(kind, id)`` of every missing catalog item, missing media document and state mismatch.

    Each table is read once and reduced to a row per listing before they are joined.
    """
    held = {s: F.col(s.lower()) for s in ENTITY_PRIORITY}
    expected = F.array_compact(F.array(*(F.when(held[s].isNotNull(), seg(s)) for s in ENTITY_PRIORITY if seg(s) in SIX)))
    source = entity_rows(rows, {s: ("data", "state_type") if s == "STATE" else ("change_seq",) for s in ENTITY_PRIORITY}).select(
        "listing_id", expected.alias("expected"), held["MEDIA"].isNotNull().alias("has_media"), held["STATE"].isNotNull().alias("has_state"),
        F.col("state.state_type").alias("_type"), payload_rule("decode", F.col("state.data"), F.lit(seg("STATE"))).alias("_plain"))
    source = translate_states(source.withColumn("_raw", state_fields(F.col("_plain"), F.col("_type"))[0]), "_raw", "source_state", state_map)
    is_state = F.col("segment") == seg("STATE")
    state = F.lower(F.coalesce(F.col("state_type"), F.get_json_object("data", "$.type")))
    target = target_in_country(catalog, country).groupBy(strip_prefix(country, "catalog_id").alias("listing_id")).agg(
        F.collect_set("segment").alias("written"), F.max(F.when(is_state, state)).alias("target_state"))
    media = media_docs(search, country).select(F.col("PK").alias("listing_id"), F.lit(True).alias("media_found")).distinct()
    both = source.join(target, "listing_id", "left").join(media, "listing_id", "left")

    def failure(kind: str, id_: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), id_.alias("id"))

    catalog_id = prefix_id(country, "listing_id")
    written = F.coalesce("written", F.array().cast("array<string>"))
    same_state = F.coalesce(F.lower("source_state") == F.col("target_state"), F.lit(False))
    others = F.array_compact(F.array(
        F.when(F.col("has_media") & F.col("media_found").isNull(), failure("missing_media", F.col("listing_id"))),
        F.when(F.col("has_state") & F.array_contains(written, seg("STATE")) & ~same_state, failure("state_mismatch", catalog_id))))
    missing = F.transform(F.array_except("expected", written), lambda s: failure("missing_pair", F.concat_ws("|", catalog_id, s)))
    return both.select(F.inline(F.concat(missing, others)))


# How many failures of each kind a sample holds.
SAMPLE_SIZES = {"missing_pair": 500, "missing_media": 10, "state_mismatch": 200}


def sample_failures(failures: DataFrame, sizes: dict[str, int] = SAMPLE_SIZES) -> DataFrame:
    """The smallest ids of each kind of :func:`listing_failures`, in text order."""
    place = F.row_number().over(Window.partitionBy("kind").orderBy("id"))
    size = F.create_map(*(F.lit(v) for pair in sizes.items() for v in pair))[F.col("kind")]
    return failures.withColumn("_place", place).where(F.col("_place") <= max(sizes.values())).where(
        F.col("_place") <= size).drop("_place")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SIX_SQL = ", ".join(f"'{s}'" for s in SIX)

RECONCILE_COUNTS_SQL = f"""
WITH s AS (SELECT DISTINCT listing_id, coalesce(segment, SK) AS seg FROM listing_rows
           WHERE listing_id IS NOT NULL AND coalesce(segment, SK) IN ({_SIX_SQL})),
sc AS (SELECT seg, count(*) AS n FROM s GROUP BY seg),
tc AS (SELECT segment AS seg, count(*) AS n FROM catalog_rows
       WHERE starts_with(catalog_id, 'AE#') AND segment IN ({_SIX_SQL}) GROUP BY segment),
j AS (SELECT coalesce(sc.seg, tc.seg) AS segment, coalesce(sc.n, 0) AS source_rows, coalesce(tc.n, 0) AS target_rows
      FROM sc FULL JOIN tc ON sc.seg = tc.seg)
SELECT segment, source_rows, target_rows, source_rows - target_rows AS difference FROM j
UNION ALL
SELECT 'TOTAL', CAST(coalesce(sum(source_rows), 0) AS BIGINT), CAST(coalesce(sum(target_rows), 0) AS BIGINT),
       CAST(coalesce(sum(source_rows), 0) - coalesce(sum(target_rows), 0) AS BIGINT) FROM j"""

RECONCILE_IDS_SQL = f"""
WITH e AS (SELECT DISTINCT 'AE#' || listing_id AS catalog_id, coalesce(segment, SK) AS segment FROM listing_rows
           WHERE listing_id IS NOT NULL AND coalesce(segment, SK) IN ({_SIX_SQL}))
SELECT catalog_id, segment,
       EXISTS (SELECT 1 FROM catalog_rows c WHERE c.catalog_id = e.catalog_id AND c.segment = e.segment) AS present
FROM e"""

COVERAGE_AUDIT_SQL = f"""
WITH e AS (SELECT DISTINCT listing_id FROM listing_rows
           WHERE listing_id IS NOT NULL AND coalesce(segment, SK) IN ({_SIX_SQL})),
w AS (SELECT DISTINCT substr(catalog_id, 4) AS listing_id FROM catalog_rows WHERE starts_with(catalog_id, 'AE#'))
SELECT coalesce(e.listing_id, w.listing_id) AS listing_id,
       CASE WHEN w.listing_id IS NULL THEN 'missing' ELSE 'extra' END AS side
FROM e FULL JOIN w ON e.listing_id = w.listing_id
WHERE e.listing_id IS NULL OR w.listing_id IS NULL"""

KEY_PRESENCE_SQL = """
WITH s AS (SELECT DISTINCT listing_id FROM listing_rows
           WHERE listing_id IS NOT NULL AND coalesce(segment, SK) = 'SEGMENT#METADATA')
SELECT listing_id,
       listing_id IN (SELECT PK FROM search_rows WHERE SK = 'SEGMENT#catalog' AND country = 'ae') AS found
FROM s"""

DOCUMENT_PRESENCE_SQL = f"""
WITH k AS ({KEY_PRESENCE_SQL}),
a AS (SELECT count(*) AS source_records, count(*) FILTER (WHERE found) AS migrated_records FROM k),
d AS (SELECT count(*) AS destination_records FROM search_rows WHERE SK = 'SEGMENT#catalog' AND country = 'ae')
SELECT source_records, destination_records, migrated_records, source_records - migrated_records AS missing_records,
       CASE WHEN source_records = 0 THEN 0.0 ELSE round(migrated_records * 100.0 / source_records, 2) END AS success_rate,
       CASE WHEN source_records = 0 THEN 0.0
            ELSE round((source_records - migrated_records) * 100.0 / source_records, 2) END AS failure_rate
FROM a, d"""

CHECK_SHAPES_SQL = """
WITH c AS (SELECT * FROM catalog_rows WHERE starts_with(catalog_id, 'AE#')),
m AS (
  SELECT segment, 'rows' AS metric, count(*) AS value FROM c GROUP BY segment
  UNION ALL SELECT segment, 'data_present_rows', count(data) FROM c GROUP BY segment
  UNION ALL SELECT segment, 'type_present_rows', count(type) FROM c WHERE segment = 'SEGMENT#ATTRIBUTES' GROUP BY segment
  UNION ALL SELECT segment, 'price_type_present_rows', count(price_type) FROM c WHERE segment = 'SEGMENT#PRICE' GROUP BY segment
  UNION ALL SELECT segment, 'description_present_rows', count(description) FROM c WHERE segment = 'SEGMENT#DESCRIPTION' GROUP BY segment
  UNION ALL SELECT segment, 'hashes_present_rows', count(*) FILTER (WHERE cardinality(hashes) > 0) FROM c
            WHERE segment = 'SEGMENT#METADATA' GROUP BY segment
  UNION ALL SELECT segment, 'forbidden_hash_rows',
            count(*) FILTER (WHERE len(list_intersect(map_keys(hashes), ['media', 'quality_score', 'compliance'])) > 0)
            FROM c WHERE segment = 'SEGMENT#METADATA' GROUP BY segment
  UNION ALL SELECT segment, 'state_type_present_rows', count(state_type) FROM c WHERE segment = 'SEGMENT#STATE' GROUP BY segment
  UNION ALL SELECT segment, 'state_type_matches_rows',
            count(*) FILTER (WHERE state_type = json_extract_string(data, '$.type')) FROM c
            WHERE segment = 'SEGMENT#STATE' GROUP BY segment)
SELECT segment, metric, CAST(value AS BIGINT) AS value FROM m"""

REFERENCE_PRESENCE_SQL = """
WITH e AS (SELECT 'AE#REFERENCE#' || substr(PK, 11) AS PK, coalesce(SK, 'SK#NONE') AS SK,
                  'AE#' || listing_id AS cat FROM reference_rows WHERE starts_with(PK, 'REFERENCE#')),
t AS (SELECT PK, SK, catalog_id AS cat FROM catalog_refs WHERE starts_with(PK, 'AE#REFERENCE#'))
SELECT coalesce(e.PK, t.PK) AS PK, coalesce(e.SK, t.SK) AS SK,
       e.PK IS NOT NULL AS present_expected, t.PK IS NOT NULL AS present_target,
       CASE WHEN e.PK IS NOT NULL AND t.PK IS NOT NULL THEN e.cat IS NOT DISTINCT FROM t.cat END AS catalog_matches
FROM e FULL JOIN t ON e.PK = t.PK AND e.SK = t.SK"""


def _source_states_sql() -> str:
    from realign.operators.latest import RANKED_ROWS_SQL
    return f"""
WITH l AS (SELECT listing_id, data, state_type FROM ({RANKED_ROWS_SQL}) WHERE rn = 1 AND seg = 'SEGMENT#STATE'),
p0 AS (SELECT listing_id, state_type, try_cast(data AS JSON) AS j FROM l),
p1 AS (SELECT listing_id, state_type,
         CASE WHEN json_type(j) = 'VARCHAR' THEN try_cast(j ->> '$' AS JSON) ELSE j END AS j FROM p0),
p2 AS (SELECT listing_id, state_type,
         CASE WHEN json_type(j) = 'OBJECT' AND list_sort(json_keys(j)) = ['array', 'struct']
              THEN (CASE WHEN json_type(j -> '$.struct') = 'VARCHAR' THEN try_cast(j ->> '$.struct' AS JSON)
                         ELSE j -> '$.struct' END)
              ELSE j END AS j FROM p1),
p3 AS (SELECT listing_id, state_type,
         CASE WHEN json_type(j) = 'OBJECT' AND json_keys(j) = ['M'] THEN j -> '$.M' ELSE j END AS j FROM p2),
t AS (SELECT listing_id, lower(coalesce(
         CASE WHEN json_type(j -> '$.type') = 'VARCHAR' THEN j ->> '$.type' END,
         CASE WHEN json_type(j -> '$.type.S') = 'VARCHAR' THEN j ->> '$.type.S' END,
         CASE WHEN json_type(j) = 'OBJECT' AND json_keys(j) = ['S'] THEN j ->> '$.S' END,
         CASE WHEN json_type(j) = 'VARCHAR' THEN j ->> '$' END,
         state_type)) AS raw FROM p3)
SELECT listing_id, coalesce(m.to_state, raw) AS state FROM t LEFT JOIN state_map m ON m.from_state = t.raw"""


# Source states decoded in SQL from the STATE encodings (plain, JSON text, choice
# wrapper, type-tagged), translated, and compared with the catalog's STATE rows.
RECONCILE_STATES_SQL = f"""
WITH s AS ({_source_states_sql()}),
t AS (SELECT substr(catalog_id, 4) AS listing_id,
             lower(coalesce(state_type, json_extract_string(data, '$.type'))) AS state
      FROM catalog_rows WHERE starts_with(catalog_id, 'AE#') AND segment = 'SEGMENT#STATE'),
j AS (SELECT s.state AS s_state, t.state AS t_state, s.listing_id IS NOT NULL AS in_s, t.listing_id IS NOT NULL AS in_t
      FROM s FULL JOIN t ON s.listing_id = t.listing_id),
e AS (SELECT s_state AS state, 1 AS sc, 0 AS tc,
             CASE WHEN in_t AND (s_state IS NULL OR t_state IS NULL OR lower(s_state) <> lower(t_state))
                  THEN 1 ELSE 0 END AS m FROM j WHERE in_s
      UNION ALL SELECT t_state, 0, 1, 0 FROM j WHERE in_t)
SELECT state, CAST(sum(sc) AS BIGINT) AS source_count, CAST(sum(tc) AS BIGINT) AS target_count,
       CAST(sum(m) AS BIGINT) AS mismatched
FROM e GROUP BY state"""


def _decoded_sql(segment: str) -> str:
    """Current rows of a segment with ``j`` = payload JSON after JSON-in-JSON, choice and top-level tag."""
    from realign.operators.latest import RANKED_ROWS_SQL
    return f"""
SELECT * EXCLUDE (j), CASE WHEN json_type(j) = 'OBJECT' AND json_keys(j) = ['M'] THEN j -> '$.M' ELSE j END AS j
FROM (SELECT * EXCLUDE (j),
        CASE WHEN json_type(j) = 'OBJECT' AND list_sort(json_keys(j)) = ['array', 'struct']
             THEN (CASE WHEN json_type(j -> '$.struct') = 'VARCHAR' THEN try_cast(j ->> '$.struct' AS JSON)
                        ELSE j -> '$.struct' END)
             ELSE j END AS j
      FROM (SELECT *, CASE WHEN json_type(j0) = 'VARCHAR' THEN try_cast(j0 ->> '$' AS JSON) ELSE j0 END AS j
            FROM (SELECT *, try_cast(data AS JSON) AS j0 FROM ({RANKED_ROWS_SQL})
                  WHERE rn = 1 AND seg = 'SEGMENT#{segment}')))"""


def _tagged_text_sql(expr: str) -> str:
    """Text of a JSON value that may be tagged as ``{"S": ..}`` or ``{"N": ..}``."""
    return (f"CASE WHEN json_type({expr}) = 'OBJECT' AND json_keys({expr}) = ['S'] THEN {expr} ->> '$.S' "
            f"WHEN json_type({expr}) = 'OBJECT' AND json_keys({expr}) = ['N'] THEN {expr} ->> '$.N' "
            f"WHEN json_type({expr}) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN {expr} ->> '$' END")


def _expected_values_sql() -> str:
    from realign.operators.latest import MERGE_ENTITY_COLUMNS_SQL
    amounts = ("CASE WHEN json_type(j -> '$.amounts') = 'OBJECT' AND json_keys(j -> '$.amounts') = ['M'] "
               "THEN j -> '$.amounts.M' ELSE j -> '$.amounts' END")
    return f"""
WITH meta AS (SELECT DISTINCT listing_id FROM listing_rows
              WHERE listing_id IS NOT NULL AND coalesce(segment, SK) = 'SEGMENT#METADATA'),
upd AS (SELECT listing_id, updated_at FROM ({MERGE_ENTITY_COLUMNS_SQL})),
st AS ({_source_states_sql()}),
pa AS (SELECT listing_id, {amounts} AS a FROM ({_decoded_sql('PRICE')})),
pr AS (SELECT listing_id, coalesce({_tagged_text_sql("a -> '$.sale'")}, {_tagged_text_sql("a -> '$.sell'")}) AS sale
       FROM pa),
ac AS (SELECT listing_id, coalesce(category, {_tagged_text_sql("j -> '$.category'")}) AS category
       FROM ({_decoded_sql('ATTRIBUTES')}))
SELECT meta.listing_id, upd.updated_at, st.state, pr.sale, ac.category
FROM meta LEFT JOIN upd USING (listing_id) LEFT JOIN st USING (listing_id)
LEFT JOIN pr USING (listing_id) LEFT JOIN ac USING (listing_id)"""


def _diff_documents_sql() -> str:
    from realign.operators.latest import sql_instant
    return f"""
WITH e AS ({_expected_values_sql()}),
d AS (SELECT PK AS listing_id,
             json_extract_string(data, '$.updatedAt') AS t_upd,
             json_extract_string(data, '$.state.type') AS t_state,
             coalesce(json_extract_string(data, '$.price.amounts.sale'),
                      json_extract_string(data, '$.price.amounts.sell')) AS t_sale,
             json_extract_string(data, '$.category') AS t_category
      FROM search_rows WHERE SK = 'SEGMENT#catalog' AND country = 'ae'),
j AS (SELECT e.*, d.listing_id IS NOT NULL AS present, d.t_upd, d.t_state, d.t_sale, d.t_category,
             {sql_instant('e.updated_at')} AS si, {sql_instant('d.t_upd')} AS ti
      FROM e LEFT JOIN d USING (listing_id)),
f AS (SELECT listing_id, present,
        CASE WHEN present THEN si IS DISTINCT FROM ti END AS timestamp_mismatch,
        CASE WHEN present THEN coalesce(ti < si, false) END AS stale,
        CASE WHEN present THEN state IS DISTINCT FROM t_state END AS state_mismatch,
        CASE WHEN present THEN try_cast(sale AS DECIMAL(38, 10)) IS DISTINCT FROM try_cast(t_sale AS DECIMAL(38, 10))
             END AS price_mismatch,
        CASE WHEN present THEN category IS DISTINCT FROM t_category END AS category_mismatch
      FROM j)
SELECT *, NOT present OR coalesce(timestamp_mismatch OR stale OR state_mismatch OR price_mismatch
                                  OR category_mismatch, false) AS needs_resync
FROM f"""


def _diff_media_sql() -> str:
    from realign.operators.latest import sql_instant
    return f"""
WITH s AS (SELECT listing_id, updated_at,
                  coalesce(json_array_length(try_cast(data AS JSON), '$.images'), 0) AS imgs
           FROM ({_decoded_sql('MEDIA')})),
d AS (SELECT PK AS listing_id, updated_at AS t_upd,
             coalesce(json_array_length(try_cast(data AS JSON), '$.images'), 0) AS t_imgs
      FROM search_rows WHERE SK = 'SEGMENT#media' AND country = 'ae'),
j AS (SELECT s.*, d.listing_id IS NOT NULL AS present, d.t_imgs,
             {sql_instant('s.updated_at')} AS si, {sql_instant('d.t_upd')} AS ti
      FROM s LEFT JOIN d USING (listing_id)),
f AS (SELECT listing_id, present,
        CASE WHEN present THEN si IS DISTINCT FROM ti END AS timestamp_mismatch,
        CASE WHEN present THEN coalesce(ti < si, false) END AS stale,
        CASE WHEN present THEN imgs <> t_imgs END AS image_mismatch
      FROM j)
SELECT *, NOT present OR coalesce(timestamp_mismatch OR stale OR image_mismatch, false) AS needs_resync FROM f"""


EXPECTED_VALUES_SQL = _expected_values_sql()
DIFF_DOCUMENTS_SQL = _diff_documents_sql()
DIFF_MEDIA_SQL = _diff_media_sql()

COUNT_FLAGS_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE present) AS present,
       count(*) FILTER (WHERE timestamp_mismatch) AS timestamp_mismatch, count(*) FILTER (WHERE stale) AS stale,
       count(*) FILTER (WHERE state_mismatch) AS state_mismatch,
       count(*) FILTER (WHERE price_mismatch) AS price_mismatch,
       count(*) FILTER (WHERE category_mismatch) AS category_mismatch,
       count(*) FILTER (WHERE needs_resync) AS needs_resync
FROM ({DIFF_DOCUMENTS_SQL})"""

RECONCILE_SUMMARY_SQL = f"""
WITH k AS (
  SELECT 'media' AS kind, count(*) AS source, count(*) FILTER (WHERE present) AS present,
         count(*) FILTER (WHERE present AND needs_resync) AS mismatched,
         count(*) FILTER (WHERE needs_resync) AS resync FROM ({DIFF_MEDIA_SQL})
  UNION ALL
  SELECT 'catalog', count(*), count(*) FILTER (WHERE present),
         count(*) FILTER (WHERE present AND needs_resync), count(*) FILTER (WHERE needs_resync)
  FROM ({DIFF_DOCUMENTS_SQL})),
a AS (SELECT * FROM k UNION ALL
      SELECT 'overall', sum(source), sum(present), sum(mismatched), sum(resync) FROM k)
SELECT kind, CAST(source AS BIGINT) AS source, CAST(present AS BIGINT) AS present,
       CAST(mismatched AS BIGINT) AS mismatched, CAST(resync AS BIGINT) AS resync,
       CASE WHEN source = 0 THEN 0.0 ELSE round(present * 100.0 / source, 2) END AS success_rate,
       CASE WHEN (CASE WHEN kind = 'overall' THEN source ELSE present END) = 0 THEN 0.0
            ELSE round((present - mismatched) * 100.0 / (CASE WHEN kind = 'overall' THEN source ELSE present END), 2)
            END AS accuracy
FROM a"""

MEDIA_PRESENCE_SQL = f"""
WITH s AS (SELECT listing_id, coalesce(json_array_length(try_cast(data AS JSON), '$.images'), 0) AS imgs
           FROM ({_decoded_sql('MEDIA')})),
d AS (SELECT PK, coalesce(json_array_length(try_cast(data AS JSON), '$.images'), 0) AS imgs
      FROM search_rows WHERE SK = 'SEGMENT#media' AND country = 'ae'),
a AS (SELECT (SELECT count(*) FROM s) AS source_records, (SELECT count(*) FROM d) AS destination_records,
             (SELECT count(*) FROM s WHERE listing_id IN (SELECT PK FROM d)) AS migrated_records,
             (SELECT coalesce(sum(imgs), 0) FROM s) AS source_images,
             (SELECT coalesce(sum(imgs), 0) FROM d) AS destination_images)
SELECT source_records, destination_records, migrated_records, source_records - migrated_records AS missing_records,
       CASE WHEN source_records = 0 THEN 0.0 ELSE round(migrated_records * 100.0 / source_records, 2) END AS success_rate,
       CASE WHEN source_records = 0 THEN 0.0
            ELSE round((source_records - migrated_records) * 100.0 / source_records, 2) END AS failure_rate,
       CAST(source_images AS BIGINT) AS source_images, CAST(destination_images AS BIGINT) AS destination_images,
       greatest(0, source_records - destination_records) AS oversized
FROM a"""
