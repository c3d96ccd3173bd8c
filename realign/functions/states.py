"""Listing state rules: raw type extraction, translation, stage and reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Source state -> target state; the shipped translation table (26 entries).
STATE_MAP = {
    "archived": "archived",
    "takendown": "takendown",
    "live": "live",
    "unpublished": "unpublished",
    "draft": "draft",
    "rejected": "rejected",
    "live_changes_pending_approval": "live_changes_pending_approval",
    "live_changes_rejected": "live_changes_rejected",
    "live_boosting_failed": "live_boosting_failed",
    "pending_approval": "draft_pending_approval",
    "approved": "draft",
    "pending_publishing": "validation_requested",
    "publishing_failed": "allocation_failed",
    "live_changes_approved": "live",
    "live_changes_pending_publishing": "live_changes_validation_requested",
    "live_changes_publishing_failed": "live_changes_allocation_failed",
    "live_pending_unpublishing": "live_deallocation_requested",
    "live_unpublishing_failed": "live_deallocation_failed",
    "live_pending_deletion": "live_delete_requested",
    "live_deletion_failed": "live_delete_failed",
    "takendown_changes_pending_approval": "takendown_pending_approval",
    "takendown_changes_pending_publishing": "takendown_validation_requested",
    "takendown_changes_publishing_failed": "takendown_allocation_failed",
    "takendown_changes_rejected": "takendown",
    "takendown_pending_deletion": "takendown",
    "takendown_pending_archiving": "archived",
}

# Target states whose lifecycle stage is draft.
DRAFT_STATES = (
    "draft", "draft_pending_approval", "rejected", "approved", "unpublished",
    "validation_requested", "validation_failed", "allocation_requested", "allocation_failed",
)
# Stage prefixes checked in this order after the draft states.
STAGE_PREFIXES = ("live", "takendown", "archived")

# JSON paths tried for the raw type of a STATE payload, most specific first.
STATE_TYPE_PATHS = ("$.M.type.S", "$.type.S", "$.M.type", "$.S", "$.type")

REASONS_TYPE = "array<struct<ar:string,en:string>>"


def state_map_frame(spark) -> DataFrame:
    """The shipped state translation as a two-column frame."""
    return spark.createDataFrame(sorted(STATE_MAP.items()), "from_state string, to_state string")


def text_at(variant: Column, path: str) -> Column:
    """Text at a JSON path of a variant, only when the value there is a string."""
    v = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def raw_state_type(data_text: Column) -> Column:
    """Lower-cased raw state type of a STATE payload held as JSON text (tagged or plain)."""
    v = F.try_parse_json(data_text)
    return F.lower(F.coalesce(*[text_at(v, p) for p in STATE_TYPE_PATHS]))


def translate_states(df: DataFrame, raw_col: str, out_col: str, state_map: DataFrame) -> DataFrame:
    """Add ``out_col`` = the translated state of ``raw_col`` (lower-cased first).

    Unknown states pass through lower-cased; null stays null.  The map is a
    small dimension table joined by key and broadcast after its size is
    checked, so rows of a common state are never shuffled into one task.
    """
    from realign.operators.broadcast import bounded_broadcast
    m = bounded_broadcast(state_map.select(F.col("from_state").alias("_from"), F.col("to_state").alias("_to")))
    key = F.lower(F.col(raw_col))
    out = df.join(m, key == F.col("_from"), "left")
    return out.withColumn(out_col, F.coalesce(F.col("_to"), key)).drop("_from", "_to")


def state_stage(state: Column) -> Column:
    """Lifecycle stage of a target state (exact, case-sensitive); null stays null."""
    stage = F.when(state.isin(*DRAFT_STATES), F.lit("draft"))
    for p in STAGE_PREFIXES:
        stage = stage.when(state.startswith(p), F.lit(p))
    return F.when(state.isNotNull(), stage.otherwise(state))


def reasons_array(plain_payload: Column) -> Column:
    """Reasons of a decoded STATE payload as ``array<struct<ar,en>>``, null when absent.

    Elements may be objects or JSON strings holding objects, and the array
    itself may be JSON text.
    """
    raw = F.get_json_object(plain_payload, "$.reasons")
    items = F.from_json(raw, "array<string>")
    return F.transform(items, lambda e: F.from_json(e, "struct<ar:string,en:string>"))
