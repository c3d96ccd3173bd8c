"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust a score.

All of it is column expressions.  The patterns never try a place twice: where
a match can only begin at the start of a run of characters, they say so, which
keeps the time in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.llm.frames import read_table

LOCAL = "A-Za-z0-9._%+-"
# Length of an account number (IBAN): the country codes that have it, those in use without being registered included.
ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GF GP GQ GR IT KM MC MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
ACCOUNT = "|".join(f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNTS.items())
# Kind: cheap test whether a text can hold it; pattern; score without and with context; words of the context.
KINDS = {
    "email": ("@", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, 1.0, "mail|contact"),
    "ip": (r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, 0.9, r"\bip\b|address|host|server"),
    "card": ("[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", 0.8, 1.0, "card|visa|credit|payment"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, 1.0, "phone|call|tel|mobile|fax"),
    # takes one letter and looks ahead for the rest, so that a false candidate hides no number that begins in it
    "iban": ("[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?=((?:{ACCOUNT})(?![A-Za-z0-9])))[A-Z]", 0.9, 1.0, "iban|bank|account"),
    "ssn": ("[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
            0.3, 0.9, r"\bssn\b|social security"),
}
BASE = ("email", "ip", "card", "phone")
# Spans of the other kinds count from this score on.
LEAST_SCORE = 0.5
# Characters before a span that are searched for context.
CONTEXT = 40
# Members of a list share the context of the first; between them is no more than one short word.
BETWEEN = r"^[^\p{L}\p{N}]*+(?:\p{L}{1,3}[^\p{L}\p{N}]++)?$"

SPAN = "struct<start:int,end:int,near:boolean>"
# Lists grow by copying, so long ones are made in parts of this length.
PART = 256
# Characters of the blocks that a text is cut into, so that no place in it is looked up from its beginning.
BLOCK = 1024


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _fold(items: Column, start: dict[str, Column], step: Callable[[Column, Column], dict[str, Column]], kind: str) -> Column:
    """All that ``step`` puts into ``out`` on its way through a list; null adds nothing.

    ``step`` gets the other values that it gave for the item before, at first
    those of ``start``, and an item.  The time grows with the length of the list.
    """
    def struct(values: dict[str, Column]) -> Column:
        return F.struct(*(v.alias(name) for name, v in values.items()))

    def add(done: Column, item: Column) -> Column:
        values = step(done, item)
        found = values.pop("out")
        return struct(values | {"out": F.when(found.isNotNull(), F.array_append(done["out"], found)).otherwise(done["out"])})

    def add_part(done: Column, part: Column) -> Column:
        empty = struct({name: done[name] for name in start} | {"out": F.array().cast(f"array<{kind}>")})
        return _named(F.aggregate(part, empty, add), lambda p: struct(
            {name: p[name] for name in start} | {"parts": F.array_append(done["parts"], p["out"])}))

    parts = _named(items, lambda all_items: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(PART)), lambda at: F.slice(all_items, at, F.lit(PART))))
    first = struct(start | {"parts": F.array().cast(f"array<array<{kind}>>")})
    return F.flatten(F.aggregate(parts, first, add_part)["parts"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number (IBAN) leaves the remainder 1 when divided by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        c = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(c < 65, rest * 10 + c - 48).otherwise(rest * 100 + c - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
                           r"(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return mod97(value) if kind == "iban" else F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind in the order of the text, in code points, ends exclusive."""
    hint, pattern, plain, beside, words = KINDS[kind]
    ahead = kind == "iban"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(int(ahead)))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def place(done: Column, p: Column) -> dict[str, Column]:
        start = done["at"] + F.length(p["gap"])
        end = start + F.coalesce(F.length(p["value"]), F.lit(0))
        context = F.right(F.concat(done["before"], p["gap"]), F.lit(CONTEXT))
        since = F.substring(p["gap"], done["end"] - done["at"] + 1, F.length(p["gap"]))
        near = context.rlike(f"(?i){words}") | (done["near"] & since.rlike(BETWEEN))
        span = F.struct(start.alias("start"), end.alias("end"), near.alias("near"))
        keep = p["value"].isNotNull() & _confirmed(kind, p["value"])
        taken = F.left(p["value"], F.lit(1)) if ahead else p["value"]
        return {"at": start + 1 if ahead else end, "end": end, "before": F.right(F.concat(context, taken), F.lit(CONTEXT)),
                "near": near, "out": F.when(keep, span)}

    placed = _fold(pairs, {"at": F.lit(0), "end": F.lit(0), "before": F.lit(""), "near": F.lit(False)}, place, SPAN)
    scored = F.transform(F.when(text.rlike(hint), placed).otherwise(F.array().cast(f"array<{SPAN}>")), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.when(s["near"], beside).otherwise(plain).alias("score")))
    return scored if kind in BASE else F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)


def find_spans(docs: DataFrame, text_col: str = "text", into: str = "pii") -> DataFrame:
    """The rows with one more column: a list of ``(kind, start, end, score)`` for the personal data in the text.

    Spans are ordered by kind as in ``KINDS``, then by place, and those of
    different kinds may overlap.  A null or empty text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(into, F.concat(*(_spans(text, kind) for kind in KINDS)))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with every span replaced by its kind in brackets.

    Overlapping spans become one, named after the first.  Null texts stay null.
    """
    found = "_pii_spans"
    while found in docs.columns:
        found += "_"
    text = F.col(text_col)
    sort_key = F.array_sort(F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start - first * BLOCK + 1, end - start)

    def cut(blocks: Column, done: Column, s: Column) -> dict[str, Column]:
        fresh = s["start"] >= done["at"]
        piece = F.concat(between(blocks, done["at"], s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return {"at": F.greatest(done["at"], s["end"]), "out": F.when(fresh, piece)}

    rest = F.substring(text, F.array_max(F.transform(found, lambda s: s["end"])) + 1, F.length(text))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    pieces = _named(blocks, lambda b: _fold(sort_key, {"at": F.lit(0)}, lambda done, s: cut(b, done, s), "string"))
    clean = F.concat(F.array_join(pieces, ""), rest)
    return find_spans(docs, text_col, found).withColumn(
        text_col, F.when(F.size(found) > 0, clean).otherwise(text)).drop(found)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: counts, a digest of the basic kinds, and all spans."""
    rows = find_spans(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "pii")

    def count(kind: str) -> Column:
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("pii", lambda s: s["kind"].isin(*BASE))
    return rows.select("doc_id", *map(count, BASE), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("pii")).alias("spans"),
                       F.transform("pii", lambda s: s["score"]).alias("scores"))
