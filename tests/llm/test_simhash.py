import random

import pytest
import xxhash

from realign.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component_id string"


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest id reachable from each id over links of at most two bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("paired", [simhash.PAIRED, 1])
def test_groups_equal_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    pick = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\r\n", "One", "one", "two words", "Été  a\x0bb c"]
    for _ in range(6):
        base = [pick.choice(words) for _ in range(250)]
        texts.append(" ".join(base))
        for _ in range(8):
            copy = list(base)
            copy[pick.randrange(250)] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    assert len(set(prints.values())) > len(set(plain_groups(prints).values())) > 3
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(prints)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(4, "a b c d", "", ""), (4, "a b c d", "", ""), (None, "a b c d", "", ""), (None, "z", "", "")], SCHEMA)
    rows = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (-1, 4), (4, 4), (4, 4)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_within_one_bit(spark):
    prints = spark.createDataFrame([(0, 0), (1, 1), (2, 3), (3, 7 << 40)], "node long, fingerprint long")
    assert {tuple(sorted((r.a, r.b))) for r in simhash.links(prints, max_bits=1).collect()} == {(0, 1), (1, 2)}
