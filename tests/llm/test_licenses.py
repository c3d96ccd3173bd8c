"""License templates against a plain search and texts with changed regions."""

import random
import re

import pytest

from realign.llm import licenses
from realign.llm.license_templates import LICENSES, PHRASES


def filled(markup, optional, name):
    """A template's text with its optional regions kept or left out and its replaceable ones filled."""
    text = re.sub(r"<<optional>>(.*?)<<end>>", r"\1" if optional else " ", markup, flags=re.S)
    return text.replace("<<any>>", name)


def test_whole_licenses_match_whatever_their_regions_hold():
    automaton = licenses.Automaton({name: text for name, (_, text) in LICENSES.items()})
    for name, (_, markup) in LICENSES.items():
        for text in (filled(markup, True, "the Ä. Example Company"), filled(markup, False, "")):
            n, found = automaton.matches(f"Before,\n * {text.upper()}; after".encode())
            assert (name, 1, n - 1) in found
            words = text.split()
            changed = " ".join(["word" if i == len(words) // 2 else w for i, w in enumerate(words)])
            if "<<" not in markup:
                assert name not in {m.template for m in automaton.matches(changed.encode())[1]}


def test_wrong_markup_is_refused():
    for text in ("<<any>> word", "<<optional>>all<<end>>", "a <<optional>> b", "a <<end>> b", ""):
        with pytest.raises(ValueError):
            licenses.Automaton({"x": text})


def test_blocks_do_not_change_the_matches(monkeypatch):
    pick = random.Random(5)
    phrase = "free as in <<any>> beer <<optional>>and wine<<end>>"
    text = " ".join(pick.choice(["free", "as in", "as", "in", "beer", "and wine", "Ünder", "free as in"]) for _ in range(3000)).encode()
    whole = licenses.Automaton({"x": phrase}).matches(text)
    monkeypatch.setattr(licenses, "BLOCK", 700)
    assert licenses.Automaton({"x": phrase}).matches(text) == whole and len(whole[1]) > 50


def test_phrases_equal_a_plain_search(spark, scratch):
    pick = random.Random(6)
    parts = [*"under the MIT license".split(), "apache license, version 2.0", "cc-by-nc", "CC BY", "nc", "é", "UNDER THE MIT LICENSE", "K", "…"]
    texts = [None, "", " - ", "cc " * 50000 + "by nc"] + [" ".join(pick.choice(parts) for _ in range(pick.randrange(40))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "cc by nc", "x"), (7, texts[7], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, words string").write.parquet(scratch + "/documents.parquet")

    def search(doc_id, text):
        lowered = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        hits = [(i, label) for label, phrase in PHRASES.values() for want in [phrase.lower().split()]
                for i in range(len(words)) if words[i:i + len(want)] == want]
        places = [i for i, _ in hits]
        return (doc_id, len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({name for _, name in hits})))

    found = licenses.document_licenses(spark, scratch)
    assert sorted((tuple(r)[:6] for r in found.collect()), key=str) == sorted((search(i, t) for i, t, _ in rows), key=str)
    assert found.filter("score < 0 or score > 1 or (n_base > 0) <> (score > 0)").count() == 0
