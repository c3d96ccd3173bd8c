import itertools
import random

from realign.llm import decontaminate

SCHEMA = "doc_id long, text string, item_id string, words string"


def test_masks_find_every_tolerated_overlap():
    places = range(decontaminate.OVERLAP)
    for changed in itertools.combinations(places, decontaminate.SUBSTITUTED):
        assert any(all(at + o in places and at + o not in changed for o in mask)
                   for mask in decontaminate.MASKS for at in places)


def test_passages_with_substitutions_are_found_and_others_are_not(spark):
    pick = random.Random(2)
    word = lambda: f"w{pick.randrange(5000)}"
    items = {i: [word() for _ in range(30)] for i in range(20)} | {20: [word() for _ in range(9)]}
    docs, want = {}, set()
    for n in range(120):
        text, item = [word() for _ in range(60)], items[n % 21]
        length = min(len(item), 13 + n % 5)
        part = list(item[:length])
        changes = pick.choice([0, 2, 6])
        for at in pick.sample(range(length), changes):
            part[at] = "other"
        at = pick.choice([0, 25, 60])
        docs[n] = text[:at] + part + text[at:]
        if any(sum(a == b for a, b in zip(docs[n][s:], item[i:i + 13])) >= min(13, len(item)) - 2
               for s in range(at, at + length) for i in [s - at] if i + min(13, len(item)) <= length):
            want.add((n, n % 21))
    rows = [(n, ", ".join(t).upper(), "x", "y") for n, t in docs.items()] + [(500, None, "", ""), (501, "", "", ""), (None, " ".join(items[0]), "", "")]
    frame = spark.createDataFrame(rows + rows[:5], SCHEMA)
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(99, None), (98, "too short")], "item_id long, text string")
    found = decontaminate.overlaps(frame, tests)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 50
    assert decontaminate.overlaps(frame, tests.limit(0)).count() == decontaminate.overlaps(frame.limit(0), tests).count() == 0


def test_items_of_every_length_are_found(spark):
    pick = random.Random(3)
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in range(1, 31)}
    docs, want = {}, set()
    for n, item in items.items():
        allowed = 0 if n < decontaminate.LEAST else decontaminate.SUBSTITUTED
        changes = list(itertools.combinations(range(min(n, 11)), allowed)) + [(0,) if n < decontaminate.LEAST else (0, 3, 6)]
        for changed in changes:
            part = ["other" if k in changed else w for k, w in enumerate(item)]
            docs[len(docs)] = ["before"] * pick.randrange(3) + part + ["after"] * pick.randrange(3)
            window = min(n, decontaminate.OVERLAP)
            if any(sum(k not in changed for k in range(s, s + window)) >= window - allowed for s in range(n - window + 1)):
                want.add((len(docs) - 1, n))
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in docs.items()], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.overlaps(frame, tests).collect()} == want
