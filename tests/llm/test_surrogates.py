"""Surrogates for personal data; all persons, numbers and secrets here are made up for the test."""

import re

from pyspark.sql import functions as F

from gatewatch.llm.surrogates import ANY, AT_WORD, NAMED, PATTERNS, TITLE, with_surrogates

TEXTS = {
    1: "Write to und.34@mail7.example.com or +1 (377) 555-0271, card 4736962573099581.",
    2: 'The token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" of 64.147.79.24 and 64.147.79.24',
    3: "Und.34@MAIL7.example.com. Call +1 377 555-0271 or 212-555-0188",
    4: "Mrs. Anna Berg met Mr Berg, г-жа Иванова and Herr Öztürk",
    5: "Nothing here: version 1.2.3, 12 of 300, 2026-03-02, a@b, call me at ten. Mr. and Mrs.",
    6: "éa.b@x.org 123-45-6789 4111 1111 1111 1111",
    7: "", 8: None, 9: "a.b@x.org",
}


def rewritten(spark, key="k"):
    rows = [(i, t, 99, "c") for i, t in TEXTS.items()] + [(None, TEXTS[1], 99, "c"), (1, TEXTS[1], 99, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_entities int, core string")
    found = with_surrogates(docs, key)
    assert sorted(found.columns) == sorted(docs.columns)
    out = found.collect()
    assert len(out) == len(rows)
    assert {r.text for r in out if r.doc_id in (None, 1)} == {next(r.text for r in out if r.doc_id == 1)}
    return {r.doc_id: r for r in out}


def test_entities_change_and_keep_their_look(spark):
    out = rewritten(spark)
    assert {i: r.n_entities for i, r in out.items() if i} == {1: 3, 2: 3, 3: 3, 4: 4, 5: 0, 6: 3, 7: 0, 8: 0, 9: 1}
    assert all(out[i].text == TEXTS[i] for i in (5, 7, 8))
    patterns = {
        1: r"Write to ([a-z]{3}\.\d\d@example\.(?:com|net|org)) or (\+1 \(\d{3}\) \d{3}-\d{4}), card (\d{16})\.",
        2: r'The token = "([0-9a-f]{40})" of ([\d.]+) and ([\d.]+)',
        3: r"([a-z]{3}\.\d\d@example\.(?:com|net|org))\. Call (\+1 \d{3} \d{3}-\d{4}) or (\d{3}-\d{3}-\d{4})",
        4: r"Mrs\. ([A-Z][a-z]+a) ([A-Z][a-z]+) met Mr ([A-Z][a-z]+), г-жа ([А-Я][а-я]+) and Herr ([A-Z][a-z]+)",
        6: r"(\S+@\S+) (\d{3}-\d\d-\d{4}) (\d{4} \d{4} \d{4} \d{4})",
    }
    found = {i: re.fullmatch(p, out[i].text).groups() for i, p in patterns.items()}
    for i, entities in found.items():
        assert not any(e in TEXTS[i] for e in entities)
    assert found[2][1] == found[2][2]
    assert found[1][0] == found[3][0]  # the same address in other case
    assert re.sub(r"\D", "", found[1][1]) == re.sub(r"\D", "", found[3][1])  # the same number in another layout
    assert found[4][1] == found[4][2]  # the same surname
    assert rewritten(spark, "other")[1].text != out[1].text


def test_names_without_title_and_national_numbers(spark):
    texts = [
        "John called. Mr John Smith met Dr. Smith. Smith's friend, SMITH-free, saw John Smith and Smithers",
        "Frau Dr. Berg, Prof. Ada Lund; Lund and Berg",
        "06 12 34 56 78, 555 123 4567, 020 7946 0958, 0171/1234567, (0161) 496 0000, 0612345678",
        "Smith and Berg without a title; 01.02.2026, 2026-01-02 03:04, 100 200 300",
    ]
    out = with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()
    out = {r.doc_id: r for r in out}
    name = "([A-Z][a-z]+)"
    first, full, last, doctor, friend, again, surname = re.fullmatch(
        rf"{name} called\. Mr {name} {name} met Dr\. {name}\. {name}'s friend, SMITH-free, saw {name} {name} and Smithers", out[0].text).groups()
    assert first == full == again != "John" and last == doctor == friend == surname != "Smith"
    berg, ada, lund, *later = re.fullmatch(rf"Frau Dr\. {name}, Prof\. {name} {name}; {name} and {name}", out[1].text).groups()
    assert later == [lund, berg] and not {berg, ada, lund} & {"Berg", "Ada", "Lund"}
    assert out[2].n_entities == 6 and re.sub(r"\d", "0", out[2].text) == re.sub(r"\d", "0", texts[2])
    assert not set(out[2].text.split(", ")) & set(texts[2].split(", "))
    assert out[3].text == texts[3]


def test_short_entities_stay_distinct(spark):
    rows = [(i, f"{c}@x.org") for i, c in enumerate("abcdefghijklmnopqrstuvwxyz0123456789")]
    rows += [(100 + i, f"{c}@{d}.org") for i, (c, d) in enumerate((c, d) for c in "abcdefghij" for d in "uvwyz")]
    out = with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    assert len({r.text for r in out}) == len(rows)
    assert not {r.text for r in out} & {t for _, t in rows}


def test_many_names_stay_whole_and_distinct(spark):
    """Each made-up person is named in full and by surname; women and men share surnames."""
    syllables = ["ba", "co", "di", "fu", "ge", "ha", "jo", "ki", "lu", "me"]
    word = lambda n: "".join(syllables[int(d)] for d in f"{n:04d}").capitalize()
    title = lambda i: "Mrs" if i % 3 == 0 else "Mr"
    rows = [(i, f"{title(i)} {word(9999 - i % 50)} {word(i // 2)} came. {title(i)} {word(i // 2)} left.") for i in range(6000)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, _mentions string, list string")
    found = {r.doc_id: re.fullmatch(r"Mrs? (\w+) (\w+) came\. Mrs? (\w+) left\.", r.text).groups() for r in with_surrogates(docs, "k").collect()}
    assert all(last == alone for _, last, alone in found.values())
    surnames = {(word(i // 2), last) for i, (_, last, _) in found.items()}
    assert len(surnames) == len({new for _, new in surnames}) == 3000
    assert not {new for _, new in surnames} & {old for old, _ in surnames}
    assert {first[-1] for i, (first, _, _) in found.items() if i % 3 == 0} == {"a"}


def test_entities_are_found_wherever_they_begin(spark):
    """Testing first what an entity can begin with finds the same as trying every kind everywhere."""
    kinds = [p for kind, p in PATTERNS.items() if kind not in ("woman", "man", "person")]
    everywhere = "|".join([*kinds, rf"(?<!\p{{L}}){TITLE}{NAMED}"])
    entities = ["a.b@x.org", "é@x.org", "٣a@x.org", "_a@x.org", "𐌰a@x.org", "sk_" + "a1B2" * 5, "0a" * 20, "a0" * 20, "10.0.0.1", "4111 1111 1111 1111",
                "+1 377 555-0271", "(0161) 496 0000", "0612345678", "123-45-6789", "Mrs Berg", "г-жа Иванова", "Frau Dr. Öztürk"]
    before = ["", " ", "a", "é", "7", "٣", "𐌰", ".", "-", "+", "(", "_", "%", "@", "\n"]
    rows = [(None,), ("",)] + [(f"{b}{e}{a}",) for e in entities for b in before for a in ("", "a", "7", ", ", *entities[:3])]
    found = spark.createDataFrame(rows, "text string").select(*[
        F.regexp_extract_all("text", F.lit(f"({p})"), 1).alias(name) for name, p in {"first": ANY, "plain": everywhere}.items()])
    assert found.where("not first <=> plain").collect() == []
    assert found.where("size(first) > 0").count() > len(rows) / 2
    # Kinds that begin with digits are not tried at words.
    assert not any(PATTERNS[kind] in AT_WORD for kind in ("address", "account", "phone", "social"))


def test_empty_table(spark):
    assert with_surrogates(spark.createDataFrame([], "doc_id long, text string"), "k").collect() == []
