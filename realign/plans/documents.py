"""Search documents: one JSON document per listing, built from its current segments.

The current version of all six segments of every listing, and the merged
entity columns, come out of one aggregate keyed by ``listing_id``
(:func:`realign.operators.latest.entity_rows`).  Payloads are decoded once
(Arrow UDF) and parsed once into a Variant; every document field is then a
typed ``try_variant_get`` on the JVM, and the document is a ``to_json`` of a
struct, so null fields are omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realign.functions.keys import seg
from realign.functions.payload_udfs import payload_rule
from realign.functions.states import reasons_array, state_stage, translate_states
from realign.functions.times import run_time_text, run_version
from realign.operators.latest import entity_rows, latest_of_segment
from realign.plans.migrate import state_fields

CATALOG_SK = "SEGMENT#catalog"
MEDIA_SK = "SEGMENT#media"
UPDATED_STATUS = "listing.updated"
MEDIA_STATUS = "listing.media.updated"
MEDIA_DOCUMENT_LIMIT = 400_000
# Image size variants of a media document, each copying the original's dimensions.
IMAGE_SIZES = ("full", "medium", "mobile", "small", "thumbnail")

ENVELOPE_COLUMNS = ("PK", "SK", "country", "data", "status", "updated_at", "version")

METADATA_FIELDS = (
    "client_id", "location_id", "assigned_to_id", "created_by_id", "updated_by_id",
    "reference", "created_at", "first_published_at", "published_at",
)


# ---------------------------------------------------------------- typed reads

def vtext(v: Column, path: str) -> Column:
    """Text of the value at a path of a Variant (numbers as plain decimal text)."""
    return F.try_variant_get(v, path, "string")


def as_int(text: Column, kind: str = "int") -> Column:
    """Whole number of numeric text, fraction truncated; unparsable is null."""
    return F.coalesce(text.try_cast(kind), text.try_cast("double").try_cast(kind))


def as_bool(text: Column) -> Column:
    """Boolean of 'true'/'false' text in any case, else null."""
    t = F.lower(F.trim(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def option_struct(v: Column, path: str) -> Column:
    """``{comment, enabled}`` at a path, null when absent or null."""
    obj = F.try_variant_get(v, path, "variant")
    present = F.schema_of_variant(obj).startswith("OBJECT")
    return F.when(present, F.struct(
        vtext(v, path + ".comment").alias("comment"),
        as_bool(vtext(v, path + ".enabled")).alias("enabled")))


# ---------------------------------------------------------------- segment readers

def attribute_fields(plain: Column, top: dict[str, Column] | None = None) -> dict[str, Column]:
    """The 28 document attribute fields of a repaired ATTRIBUTES payload.

    ``top`` holds top-level columns (bathrooms, bedrooms, category, type) that
    win over the payload.
    """
    v = F.try_parse_json(plain)
    top = top or {}

    def pick(name: str, field: str) -> Column:
        return F.coalesce(top[name], vtext(v, f"$.{field}")) if name in top else vtext(v, f"$.{field}")

    street = F.try_variant_get(v, "$.street", "variant")
    title = F.try_variant_get(v, "$.title", "variant")
    return {
        "bathrooms": pick("bathrooms", "bathrooms"),
        "bedrooms": pick("bedrooms", "bedrooms"),
        "category": pick("category", "category"),
        "type": pick("type", "type"),
        "age": as_int(vtext(v, "$.age")),
        "parkingSlots": as_int(vtext(v, "$.parking_slots")),
        "numberOfFloors": as_int(vtext(v, "$.number_of_floors")),
        "plotSize": as_int(vtext(v, "$.plot_size")),
        "size": vtext(v, "$.size").try_cast("double"),
        "hasGarden": as_bool(vtext(v, "$.has_garden")),
        "hasKitchen": as_bool(vtext(v, "$.has_kitchen")),
        "hasParkingOnSite": as_bool(vtext(v, "$.has_parking_on_site")),
        "floorNumber": vtext(v, "$.floor_number"),
        "furnishingType": vtext(v, "$.furnishing_type"),
        "street": F.when(F.schema_of_variant(street).startswith("OBJECT"), F.struct(
            as_int(vtext(v, "$.street.width")).alias("width"),
            vtext(v, "$.street.direction").alias("direction"))),
        "title": F.when(F.schema_of_variant(title).startswith("OBJECT"), F.struct(
            vtext(v, "$.title.ar").alias("ar"), vtext(v, "$.title.en").alias("en"))),
        "uaeEmirate": vtext(v, "$.uae_emirate"),
        "availableFrom": vtext(v, "$.available_from"),
        "developer": vtext(v, "$.developer"),
        "finishingType": vtext(v, "$.finishing_type"),
        "landNumber": vtext(v, "$.land_number"),
        "livingRooms": vtext(v, "$.living_rooms"),
        "mojDeedLocationDescription": vtext(v, "$.moj_deed_location_description"),
        "ownerName": vtext(v, "$.owner_name"),
        "plotNumber": vtext(v, "$.plot_number"),
        "unitNumber": vtext(v, "$.unit_number"),
        "projectStatus": vtext(v, "$.project_status"),
    }


ATTRIBUTE_COLUMNS = (
    "bathrooms", "bedrooms", "category", "type", "age", "parkingSlots", "numberOfFloors",
    "plotSize", "size", "hasGarden", "hasKitchen", "hasParkingOnSite", "floorNumber",
    "furnishingType", "street", "title", "uaeEmirate", "availableFrom", "developer",
    "finishingType", "landNumber", "livingRooms", "mojDeedLocationDescription", "ownerName",
    "plotNumber", "unitNumber", "projectStatus",
)


def price_fields(plain: Column, price_type: Column | None = None) -> dict[str, Column]:
    """Document price fields of a decoded PRICE payload; amounts stay exact decimal text."""
    v = F.try_parse_json(plain)
    ptype = vtext(v, "$.type")
    methods = F.try_variant_get(v, "$.payment_methods", "array<string>")
    return {
        "type": F.coalesce(price_type, ptype) if price_type is not None else ptype,
        "sale": F.coalesce(vtext(v, "$.amounts.sale"), vtext(v, "$.amounts.sell")),
        "monthly": vtext(v, "$.amounts.monthly"),
        "yearly": vtext(v, "$.amounts.yearly"),
        "downpayment": F.coalesce(as_int(vtext(v, "$.downpayment"), "bigint"), F.lit(0).cast("bigint")),
        "paymentMethods": F.coalesce(methods, F.array().cast("array<string>")),
        "utilitiesInclusive": as_bool(vtext(v, "$.utilities_inclusive")),
        "onRequest": as_bool(vtext(v, "$.on_request")),
        "minimalRentalPeriod": vtext(v, "$.minimal_rental_period"),
        "numberOfMortgageYears": as_int(vtext(v, "$.number_of_mortgage_years"), "bigint"),
        "numberOfCheques": as_int(vtext(v, "$.number_of_cheques"), "bigint"),
        "filterAmount": as_int(vtext(v, "$.FilterAmount"), "bigint"),
        "sortAmount": as_int(vtext(v, "$.SortAmount"), "bigint"),
        "obligation": option_struct(v, "$.obligation"),
        "mortgage": option_struct(v, "$.mortgage"),
        "valueAffected": option_struct(v, "$.value_affected"),
    }


PRICE_COLUMNS = (
    "type", "sale", "monthly", "yearly", "downpayment", "paymentMethods", "utilitiesInclusive",
    "onRequest", "minimalRentalPeriod", "numberOfMortgageYears", "numberOfCheques",
    "filterAmount", "sortAmount", "obligation", "mortgage", "valueAffected",
)


def amenity_list(plain: Column) -> Column:
    """Amenity array of a decoded AMENITIES payload; empty or null gives null."""
    arr = F.try_variant_get(F.try_parse_json(plain), "$", "array<string>")
    return F.when(F.size(arr) > 0, arr)


def with_state(df: DataFrame, plain: str, state_type: str, state_map: DataFrame,
               prefix: str = "state") -> DataFrame:
    """Add ``<prefix>_type``, ``<prefix>_stage`` and ``<prefix>_reasons`` (null when empty)."""
    raw, reasons = state_fields(F.col(plain), F.col(state_type))
    staged = df.withColumn("_raw_state", raw).withColumn(
        f"{prefix}_reasons", F.when(F.size(reasons) > 0, reasons))
    out = translate_states(staged, "_raw_state", f"{prefix}_type", state_map).drop("_raw_state")
    return out.withColumn(f"{prefix}_stage", state_stage(F.col(f"{prefix}_type")))


# ---------------------------------------------------------------- listing view

_SEGMENT_COLUMNS = {
    "METADATA": METADATA_FIELDS,
    "ATTRIBUTES": ("data", "bathrooms", "bedrooms", "category", "type"),
    "DESCRIPTION": ("description",),
    "PRICE": ("data", "price_type"),
    "STATE": ("data", "state_type"),
    "AMENITIES": ("data",),
}


def document_entities(rows: DataFrame) -> DataFrame:
    """Per listing, the current version of each document segment and the newest update time.

    One aggregate keyed by ``listing_id``; it runs unchanged as a streaming
    aggregation, where the state store keeps each listing's current segments.
    """
    return entity_rows(rows, _SEGMENT_COLUMNS)


def document_view(ent: DataFrame, state_map: DataFrame, keep_orphans: bool = False) -> DataFrame:
    """Decoded, typed document inputs of :func:`document_entities` rows.

    Listings without a METADATA row are dropped unless ``keep_orphans``.
    """
    if not keep_orphans:
        ent = ent.where(F.col("metadata").isNotNull())
    dec = ent.select(
        "listing_id", "updated_at", "metadata",
        F.col("description.description").alias("description"),
        F.col("attributes").alias("attr"),
        payload_rule("document_attributes", F.col("attributes.data"), F.lit(seg("ATTRIBUTES"))).alias("attr_plain"),
        F.col("price.price_type").alias("price_type"),
        payload_rule("document_price", F.col("price.data"), F.lit(seg("PRICE"))).alias("price_plain"),
        F.col("state.state_type").alias("state_type_col"),
        payload_rule("decode", F.col("state.data"), F.lit(seg("STATE"))).alias("state_plain"),
        payload_rule("decode", F.col("amenities.data"), F.lit(seg("AMENITIES"))).alias("amenities_plain"),
        F.col("state").isNotNull().alias("has_state"),
        F.col("price").isNotNull().alias("has_price"),
    )
    return with_state(dec, "state_plain", "state_type_col", state_map)


def listing_view(rows: DataFrame, state_map: DataFrame, keep_orphans: bool = False) -> DataFrame:
    """One row per listing with every document field as a typed column."""
    return document_view(document_entities(rows), state_map, keep_orphans)


def _id_struct(c: Column) -> Column:
    return F.when(c.isNotNull(), F.struct(c.alias("id")))


def search_document(view: DataFrame, run_time: str) -> Column:
    """The JSON search document of a listing view row."""
    rt = run_time_text(run_time)
    attr = attribute_fields(F.col("attr_plain"), {
        "bathrooms": F.col("attr.bathrooms"), "bedrooms": F.col("attr.bedrooms"),
        "category": F.col("attr.category"), "type": F.col("attr.type")})
    price = price_fields(F.col("price_plain"), F.col("price_type"))
    m = F.col("metadata")
    amounts = F.struct(price["sale"].alias("sale"), price["monthly"].alias("monthly"),
                       price["yearly"].alias("yearly"))
    has_price = F.col("has_price")
    price_doc = F.struct(
        F.when(has_price, price["type"]).alias("type"), F.when(has_price, amounts).alias("amounts"),
        *[F.when(has_price, price[k]).alias(k) for k in PRICE_COLUMNS
          if k not in ("type", "sale", "monthly", "yearly")])
    doc = {
        "audit": F.struct(F.coalesce(F.col("updated_at"), F.lit(rt)).alias("event"),
                          F.lit(rt).alias("aggregator")),
        "age": attr["age"],
        "amenities": amenity_list(F.col("amenities_plain")),
        "assignedTo": _id_struct(m["assigned_to_id"]),
        "availableFrom": attr["availableFrom"],
        "bathrooms": attr["bathrooms"],
        "bedrooms": attr["bedrooms"],
        "category": attr["category"],
        "client": F.struct(m["client_id"].alias("id")),
        "createdAt": m["created_at"],
        "createdBy": _id_struct(m["created_by_id"]),
        "description": F.coalesce(F.col("description"), F.struct(
            F.lit(None).cast("string").alias("ar"), F.lit(None).cast("string").alias("en"))),
        "developer": attr["developer"],
        "finishingType": attr["finishingType"],
        "firstPublishedAt": m["first_published_at"],
        "floorNumber": attr["floorNumber"],
        "furnishingType": attr["furnishingType"],
        "hasGarden": attr["hasGarden"],
        "hasKitchen": attr["hasKitchen"],
        "hasParkingOnSite": attr["hasParkingOnSite"],
        "id": F.col("listing_id"),
        "landNumber": attr["landNumber"],
        "livingRooms": attr["livingRooms"],
        "location": F.struct(m["location_id"].alias("id")),
        "mojDeedLocationDescription": attr["mojDeedLocationDescription"],
        "numberOfFloors": attr["numberOfFloors"],
        "ownerName": attr["ownerName"],
        "parkingSlots": attr["parkingSlots"],
        "plotNumber": attr["plotNumber"],
        "plotSize": attr["plotSize"],
        "price": price_doc,
        "projectStatus": attr["projectStatus"],
        "publishedAt": F.coalesce(m["published_at"], m["first_published_at"]),
        "street": attr["street"],
        "reference": F.coalesce(m["reference"], F.col("listing_id")),
        "size": attr["size"],
        "state": F.struct(F.col("state_stage").alias("stage"), F.col("state_type").alias("type"),
                          F.col("state_reasons").alias("reasons")),
        "title": F.coalesce(attr["title"], F.struct(
            F.lit(None).cast("string").alias("ar"), F.lit(None).cast("string").alias("en"))),
        "type": attr["type"],
        "uaeEmirate": attr["uaeEmirate"],
        "unitNumber": attr["unitNumber"],
        "updatedAt": F.col("updated_at"),
        "updatedBy": _id_struct(m["updated_by_id"]),
    }
    return F.to_json(F.struct(*[c.alias(k) for k, c in doc.items()]))


def envelope(pk: Column, sk: str, country: str, data: Column, status: str, run_time: str) -> list[Column]:
    """The seven envelope columns of the search table."""
    return [
        pk.alias("PK"), F.lit(sk).alias("SK"), F.lit(country.lower()).alias("country"),
        data.alias("data"), F.lit(status).alias("status"),
        F.lit(run_time_text(run_time)).alias("updated_at"),
        F.lit(run_version(run_time)).cast("bigint").alias("version"),
    ]


def documents_of_view(view: DataFrame, country: str, run_time: str) -> DataFrame:
    """Search envelopes of :func:`document_view` rows."""
    return view.select(*envelope(F.col("listing_id"), CATALOG_SK, country,
                                 search_document(view, run_time), UPDATED_STATUS, run_time))


def search_documents(rows: DataFrame, state_map: DataFrame, country: str = "ae",
                     run_time: str = "2025-01-01T00:00:00Z", keep_orphans: bool = False) -> DataFrame:
    """One search envelope per listing that has a METADATA row."""
    return documents_of_view(listing_view(rows, state_map, keep_orphans), country, run_time)


# ---------------------------------------------------------------- media

_IMAGE_SCHEMA = ("array<struct<original:struct<url:string,height:bigint,width:bigint>,"
                 "watermarked:struct<url:string>,source:struct<url:string>>>")


def image_rows(plain: Column) -> Column:
    """Typed images of a decoded MEDIA payload (null when absent)."""
    return F.try_variant_get(F.try_parse_json(plain), "$.images", _IMAGE_SCHEMA)


def expanded_image(img: Column) -> Column:
    """One document image: URL fallbacks and five size variants; null without an original URL."""
    url = img["original"]["url"]
    variant = F.coalesce(img["watermarked"]["url"], url)
    h, w = img["original"]["height"], img["original"]["width"]
    size = F.struct(h.alias("height"), w.alias("width"),
                    F.struct(variant.alias("url")).alias("jpg"),
                    F.struct(variant.alias("url")).alias("webp"))
    return F.when(url.isNotNull(), F.struct(
        F.struct(url.alias("url"), h.alias("height"), w.alias("width")).alias("original"),
        F.struct(F.coalesce(img["watermarked"]["url"], url).alias("url")).alias("watermarked"),
        F.struct(F.coalesce(img["source"]["url"], url).alias("url")).alias("source"),
        F.struct(*[size.alias(s) for s in IMAGE_SIZES]).alias("sizes")))


MEDIA_COLUMNS = ("created_at", "updated_at", "data", "client_id", "version", "change_seq")


def media_view(rows: DataFrame) -> DataFrame:
    """Current MEDIA row per listing with its decoded payload."""
    return decoded_media(latest_of_segment(rows, "MEDIA", MEDIA_COLUMNS))


def decoded_media(latest: DataFrame) -> DataFrame:
    """Current MEDIA rows with their payload decoded (``plain``)."""
    return latest.withColumn("plain", payload_rule("decode", "data", "segment", once=True))


def media_document(country: str, run_time: str, trace_id: Column | None = None) -> Column:
    """The JSON media document of a :func:`media_view` row."""
    imgs = image_rows(F.col("plain"))
    images = F.transform(F.coalesce(imgs, F.array().cast(_IMAGE_SCHEMA)), expanded_image)
    trace = trace_id if trace_id is not None else F.sha2(F.concat_ws("|", F.col("listing_id"),
                                                                     F.lit(run_time)), 256)
    doc = F.struct(
        F.struct(F.col("created_at").alias("event"), F.lit(run_time_text(run_time)).alias("aggregator"),
                 trace.alias("trace_id")).alias("audit"),
        F.col("client_id").alias("client_id"),
        F.lit(country.lower()).alias("country"),
        F.col("created_at").alias("createdAt"),
        F.col("listing_id").alias("id"),
        images.alias("images"),
        F.col("version").alias("version"),
        F.create_map().cast("map<string,string>").alias("videos"),
    )
    return F.to_json(doc)


def media_documents_sized(rows: DataFrame, country: str = "ae",
                          run_time: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Media envelopes with the character length of each document (before the limit)."""
    return sized_media_of_view(media_view(rows), country, run_time)


def sized_media_of_view(view: DataFrame, country: str, run_time: str, trace_id: Column | None = None) -> DataFrame:
    """Media envelopes of :func:`decoded_media` rows with their character length."""
    docs = view.select(*envelope(F.col("listing_id"), MEDIA_SK, country,
                                 media_document(country, run_time, trace_id), MEDIA_STATUS, run_time))
    return docs.withColumn("chars", F.char_length("data").cast("bigint"))


def media_documents(rows: DataFrame, country: str = "ae", run_time: str = "2025-01-01T00:00:00Z",
                    limit: int = MEDIA_DOCUMENT_LIMIT) -> DataFrame:
    """Media envelopes within the document size limit (in characters)."""
    sized = media_documents_sized(rows, country, run_time)
    return sized.where(F.col("chars") <= limit).select(*ENVELOPE_COLUMNS)


# ---------------------------------------------------------------- optional and restricted fields

def optional_field(df: DataFrame, name: str, payload: Column, dtype: str = "string") -> Column:
    """A field read when present: the top-level column if the schema has it, else the payload's.

    Fields absent from both give a null of the requested type.
    """
    from_payload = F.try_variant_get(payload, f"$.{name}", dtype)
    if name in df.columns:
        return F.coalesce(F.col(name).try_cast(dtype), from_payload)
    return from_payload


# PRICE payload fields allowed in a rebuilt payload (``amount`` is left out).
PRICE_ALLOW_LIST = (
    "FilterAmount", "SortAmount", "downpayment", "number_of_cheques", "number_of_mortgage_years",
    "amounts", "type", "minimal_rental_period", "on_request", "utilities_inclusive",
    "payment_methods", "mortgage", "obligation", "value_affected",
)


def _as_variant(col: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(F.to_json(F.struct(col.alias("v")))), "$.v", "variant")


def restricted_payload(df: DataFrame, plain: Column, allowed=PRICE_ALLOW_LIST) -> Column:
    """JSON object of the allowed fields found: a non-null top-level column first, else the payload's.

    Null when no allowed field is found.
    """
    v = F.try_parse_json(plain)
    fields = []
    for f in allowed:
        from_payload = F.try_variant_get(v, f"$.{f}", "variant")
        if f in df.columns:
            top = F.col(f)
            fields.append(F.when(top.isNotNull(), _as_variant(top)).otherwise(from_payload).alias(f))
        else:
            fields.append(from_payload.alias(f))
    text = F.to_json(F.struct(*fields))
    return F.when(text != "{}", text)
