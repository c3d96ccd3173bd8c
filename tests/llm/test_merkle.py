"""The manifest of a table against one built in plain Python."""

import hashlib
import random
import zlib

from realign.llm import merkle


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def grow(nodes):
    """The root over some nodes, and each node's siblings from level to level."""
    places, proofs, level = list(range(len(nodes))), [[] for _ in nodes], list(nodes)
    while len(level) > 1:
        for place, proof in zip(places, proofs):
            start = place // 8 * 8
            proof.append((level[start:place], level[place + 1:start + 8]))
        level, places = [digest(level[i:i + 8]) for i in range(0, len(level), 8)], [p // 8 for p in places]
    return level[0], proofs


def expected(rows):
    names = sorted({r[2] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    groups = [sorted((r for r in rows if r[2] == n), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for n in names]
    trees = [grow([leaf(r) for r in g]) for g in groups]
    root, above = grow([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, proofs), rest in zip(groups, trees, above):
        for row, proof in zip(group, proofs):
            steps, node = proof + rest, row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4]:
                node = (*row[:4], "".join(c.lower() if c.isascii() else c for c in row[4]))
            folded = leaf(node)
            for left, right in steps:
                folded = digest([*left, folded, *right])
            out.append((row[0], leaf(row), subroot, root, digest(d for left, right in steps for d in left + right), folded, folded == root))
    return sorted(out, key=str)


def check(spark, scratch, rows):
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, leaf string") \
        .repartition(5).write.parquet(scratch + "/documents.parquet")
    found = merkle.document_manifest(spark, scratch).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)
    return found


def test_manifest_equals_one_built_step_by_step(spark, scratch):
    pick = random.Random(4)
    rows = [(i, pick.choice("ab"), pick.choice(["en", "en", "en", "de", None, "Zz", "é"]), i % 50,
             pick.choice(["Some Text Ä", "small", "", None, "W " * 5000])) for i in range(700)]
    rows += [(1000 + i, "s", f"l{i}", None, "One") for i in range(9)]  # groups of a single row
    found = check(spark, scratch, rows)
    assert {r.verified for r in found} == {True, False}


def test_repeated_rows_and_missing_ids(spark, scratch):
    check(spark, scratch, [(1, "s", "en", 3, "Abc")] * 3 + [(None, None, None, None, None)] * 2 + [(1, "s", "en", 3, "abd")])


def test_one_row_and_none(spark, scratch):
    check(spark, scratch + "/one", [(5, "s", "en", 3, "Abc")])
    spark.read.parquet(scratch + "/one/documents.parquet").limit(0).write.parquet(scratch + "/none/documents.parquet")
    assert merkle.document_manifest(spark, scratch + "/none").count() == 0
