"""Column functions applying the payload rules through Python UDFs.

Each rule maps ``(segment, payload text) -> payload text`` and runs on
executors over Arrow batches, or row by row; Spark does the partitioning.  Rules are applied
after the latest version of each item is chosen, so a payload is decoded once
per item rather than once per exported version.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from realign.functions import payload as P

try:
    # Ship the payload rules with each UDF so executors need not have the package installed.
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(P)
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, ValueError, AttributeError):
    pass


def _decoded(segment, text):
    return P.decode(text, segment)


def _rule_decode(segment, text):
    return P.to_text(_decoded(segment, text))


def _rule_document_price(segment, text):
    return P.to_text(P.amounts_as_text(_decoded(segment, text)))


def _rule_decode_items(segment, text):
    return P.to_text(P.decode(text, segment, unwrap=False, whole_as_int=True))


def _rule_migrate_attributes(segment, text):
    return P.to_text(P.clean_attributes(_decoded(segment, text)))


def _rule_document_attributes(segment, text):
    return P.to_text(P.readable_numbers(P.repair_attributes(_decoded(segment, text), lower_direction=False)))


def _rule_prune_deep(segment, text):
    return P.to_text(P.prune_deep(_decoded(segment, text)))


def _rule_prune_nulls(segment, text):
    return P.to_text(P.prune_nulls(_decoded(segment, text)))


def _rule_prune_shallow(segment, text):
    return P.to_text(P.prune_shallow(_decoded(segment, text)))


def _rule_coerce(segment, text):
    return P.to_text(P.coerce_by_name(_decoded(segment, text)))


def _rule_expand(segment, text):
    value = P.loads(text)
    if value is P._MISSING:
        return text
    return P.to_text(P.expand_embedded(value))


def _rule_fields(segment, text):
    value = P.loads(text)
    return json.dumps(P.pointer_fields(value)) if isinstance(value, dict) else None


def _rule_canonical(segment, text):
    value = P.loads(text)
    return f"text {text}" if value is P._MISSING else f"json {P.to_text(P.canonical(value), sort=True)}"


def _rule_unwrap_choice(segment, text):
    value = P.loads(text)
    if value is P._MISSING or not P.is_choice(value):
        return text
    return P.to_text(P.unchoice(value, segment))


def _attribute_member(name, integer_width):
    def rule(segment, text):
        value = _decoded(segment, text)
        if not isinstance(value, dict):
            return None
        return P.to_text(P.repair_printed(value.get(name), integer_width))
    return rule


def _rule_path_types(segment, text):
    value = P.decode(text, segment, unwrap=False)
    if value is P._MISSING or value is None:
        return None
    return json.dumps(P.path_types(value))


def _rule_top_types(segment, text):
    value = P.decode(text, segment, unwrap=False)
    if value is P._MISSING or value is None:
        return None
    return json.dumps(P.top_level_types(value))


def _rule_migrate(segment, text):
    name = (segment or "").upper()
    if name.endswith("ATTRIBUTES"):
        return _rule_migrate_attributes(segment, text)
    if name.endswith(("PRICE", "AMENITIES", "STATE", "MEDIA")):
        return _rule_decode(segment, text)
    return None


RULES: dict[str, Callable] = {
    "migrate": _rule_migrate,
    "printed_street": _attribute_member("street", True),
    "printed_title": _attribute_member("title", False),
    "path_types": _rule_path_types,
    "top_types": _rule_top_types,
    "decode": _rule_decode,
    "decode_items": _rule_decode_items,
    "document_price": _rule_document_price,
    "document_attributes": _rule_document_attributes,
    "prune_deep": _rule_prune_deep,
    "prune_nulls": _rule_prune_nulls,
    "prune_shallow": _rule_prune_shallow,
    "coerce_by_name": _rule_coerce,
    "expand_embedded": _rule_expand,
    "fields": _rule_fields,
    "canonical": _rule_canonical,
    "unwrap_choice": _rule_unwrap_choice,
}


# Payloads of an Arrow batch that are Python text at the same time.
_ROWS_AT_ONCE = 100


@lru_cache(maxsize=None)
def _udf(rule: str, once: bool, by_row: bool):
    fn = RULES[rule]

    def of_row(segment: str | None, data: str | None) -> str | None:
        return None if data is None else fn(segment, data)

    def of_batch(segment: pa.Array, data: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.string())]
        for start in range(0, len(data), _ROWS_AT_ONCE):
            rows = zip(*(column.slice(start, _ROWS_AT_ONCE).to_pylist() for column in (segment, data)))
            parts.append(pa.array([of_row(s, d) for s, d in rows], pa.string()))
        return pa.concat_arrays(parts)

    apply_rule = F.udf(of_row, "string", useArrow=False) if by_row else arrow_udf(of_batch, "string")
    return apply_rule.asNondeterministic() if once else apply_rule


def payload_rule(rule: str, data: Column | str, segment: Column | str | None = None, once: bool = False,
                 by_row: bool = False) -> Column:
    """Apply a named payload rule to a JSON text column (null stays null).

    With ``once``, filters on what is made of the result stay above it, where
    the optimizer would otherwise apply the rule a second time for the filter.

    An Arrow batch holds ten thousand rows however long their payloads are.
    With ``by_row`` a Python worker gets about a hundred rows at a time, which
    suits rows that carry several payloads side by side.
    """
    d = F.col(data) if isinstance(data, str) else data
    if segment is None:
        s = F.lit(None).cast("string")
    else:
        s = F.col(segment) if isinstance(segment, str) else segment
    return _udf(rule, once, by_row)(s, d)


def decode_payload(data: Column | str, segment: Column | str | None = None) -> Column:
    """Plain JSON text of a payload in any encoding, with number wrappers unwrapped."""
    return payload_rule("decode", data, segment)
