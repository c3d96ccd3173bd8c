import random
import re

from realign.llm import pii


def luhn(digits):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, right) in checks.items()
            for m in re.finditer(pattern, text or "") if right(m[0], re.sub("[^0-9]", "", m[0]))]


# made up: test numbers published for this purpose, and random mixtures of their parts
PARTS = ["a@b.co", "x.y+z@q-r.example.org", "_", "@", ".", "-", " ", "1.2.3.4", "999.1.1.1", "007.0.0.255", "4111 1111 1111 1111",
         "4111-1111-1111-1112", "+49 (30) 1234-567", "+1", "12", "é", "😀", "\n", "card ", "Q"]


def test_spans_equal_brute_force(spark):
    pick = random.Random(4)
    texts = [None, "", "1" * 30000, "a" * 30000 + "@", "1." * 9000, *("".join(pick.choice(PARTS) for _ in range(12)) for _ in range(800))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = 0
    for r in pii.find_spans(docs).collect():
        base = [(s["kind"], s["start"], s["end"]) for s in r.pii if s["kind"] in pii.BASE]
        assert base == plain_spans(texts[r.doc_id]), texts[r.doc_id]
        found += len(base)
    assert found > 500
    for r in pii.redact(docs).collect():
        text = texts[r.doc_id] or ""
        hidden = {i for _, a, z in plain_spans(text) for i in range(a, z)}
        assert (r.text or "").count("[") <= len(hidden)
        assert len(re.sub(r"\[[A-Z]+\]", "", r.text or "")) == len(text) - len(hidden)
    assert pii.redact(docs).columns == docs.columns and pii.redact(docs.limit(0)).count() == 0


def test_checksums_and_context_decide_about_further_kinds(spark):
    rows = [(0, "IBAN DE89 3704 0044 0532 0130 00."), (1, "code DE88370400440532013000"), (2, "ssn: 123-45-6789"), (3, "part 123-45-6789")]
    found = {r.doc_id: [s["kind"] for s in r.pii] for r in pii.find_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: ["iban"], 1: [], 2: ["ssn"], 3: []}


def test_account_numbers_end_where_their_country_says(spark):
    # made up: account numbers published as examples, with words in capitals and other numbers around them
    german, belgian, norwegian = "DE89 3704 0044 0532 0130 00", "BE68 5390 0754 7034", "NO9386011117947"
    rows = [(0, f"IBAN {german} BIC COBADEFFXXX", [german]), (1, f"{german} EUR 12 {belgian} 2024", [german, belgian]),
            (2, f"BE12 {belgian} {norwegian} OSLO", [belgian, norwegian]), (3, f"{german}1 {norwegian}X", []),
            (4, f"{german} {german}", [german, german])]
    for r in pii.find_spans(spark.createDataFrame(rows, "doc_id long, text string, accounts array<string>")).collect():
        assert [r.text[s["start"]:s["end"]] for s in r.pii if s["kind"] == "iban"] == r.accounts
    clean = {r.doc_id: r.text for r in pii.redact(spark.createDataFrame(rows[:1], "doc_id long, text string, accounts array<string>")).collect()}
    assert clean == {0: "IBAN [IBAN] BIC COBADEFFXXX"}


def test_every_number_of_a_list_has_the_context_of_the_list(spark):
    # made up: numbers in the form of social security numbers
    many = [f"123-45-{n}" for n in range(6001, 6012)]
    rows = [(0, "ssn: 123-45-6789, 987-65-4321", 2), (1, f"SSN {', '.join(many[:-1])} and {many[-1]}", 11), (2, f"parts {', '.join(many)}", 0),
            (3, "ssn 123-45-6789; and this one is the number of a part: 987-65-4321", 1)]
    for r in pii.find_spans(spark.createDataFrame(rows, "doc_id long, text string, numbers int")).collect():
        assert [s["kind"] for s in r.pii] == ["ssn"] * r.numbers, r.text
    accounts = "iban DE89 3704 0044 0532 0130 00, BE68 5390 0754 7034, DE89 3704 0044 0532 0130 00"  # published examples
    assert [s["score"] for s in pii.find_spans(spark.createDataFrame([(accounts,)], "text string")).first().pii] == [1.0] * 3


def test_long_lists_and_texts_keep_every_span(spark):
    text = "".join(f"é{'x y ' * (n % 7)}😀 u{n}@ex.org" for n in range(900))  # made-up addresses, over several parts and blocks
    docs = spark.createDataFrame([(text,)], "text string")
    assert [(s["kind"], s["start"], s["end"]) for s in pii.find_spans(docs).first().pii] == plain_spans(text)
    assert pii.redact(docs).first().text == re.sub(r"u[0-9]+@ex\.org", "[EMAIL]", text)
