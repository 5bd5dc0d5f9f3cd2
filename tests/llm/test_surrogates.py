"""Surrogates for personal data; all persons, addresses and numbers are made up."""

from __future__ import annotations

import re

from odd_texts import ODD_TEXTS

from spindle.llm.surrogates import replace_entities, surrogate_report, surrogates


def test_shape_coreference_and_distinctness(make_docs):
    texts = ["Call +1 (017) 555-7713 or 017.555.7713 now", "again +1 (017) 555-7713, card 9807 9157 6280 4490 / 9807915762804490",
             "Mrs Anna Keller met Mr. Tom Keller. Mrs Keller left.", "Госпожа Иванова", "und.34@mail7.example.com### 97.51.17.173.", "Version 2.0 of 1999, 3 words"]
    rows = {r.doc_id: (r.n_replaced, r.text) for r in replace_entities(make_docs(texts)).collect()}
    assert rows[5] == (0, texts[5])
    a, b = rows[0][1], rows[1][1]
    assert re.fullmatch(r"Call \+\d \(\d{3}\) \d{3}-\d{4} or \d{3}\.\d{3}\.\d{4} now", a) and "555-7713" not in a
    assert a[5:22] == b[6:23] and a[8:22].translate({40: None, 41: None, 32: None, 45: None}) == a[26:38].replace(".", "")
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4}) / (\d{16})", b)
    assert card[1].replace(" ", "") == card[2] != "9807915762804490"
    names = re.fullmatch(r"Mrs (\w+a) (\w+) met Mr\. (\w+n) (\w+)\. Mrs (\w+) left\.", rows[2][1])
    assert names and names[2] == names[4] == names[5] != "Keller" and "Anna" not in names[0]
    assert re.fullmatch(r"Госпожа [А-Я][а-я]+", rows[3][1]) and rows[3][1] != texts[3]
    assert re.fullmatch(r"[a-z]{3}\.\d\d@[a-z]{4}\d\.example### \d+\.\d+\.\d+\.\d+\.", rows[4][1])
    other = {r.doc_id: r.text for r in replace_entities(make_docs(texts), key="other").collect()}
    assert other[0] != a and other[5] == texts[5]


def test_every_mention_of_a_name(make_docs):
    texts = ["Mrs Jane Smith called. Smith said JANE was Smith's name; Smithers stayed.", "Mr John Paul Smith", "Mr J. Smith and Dr. Okafor",
             "Prof. Dr. Anna Keller-Braun, or Keller-Braun", "Smith alone"]
    rows = {r.doc_id: r.text for r in replace_entities(make_docs(texts)).collect()}
    first = re.fullmatch(r"Mrs (\w+) (\w+) called\. (\w+) said (\w+) was (\w+)'s name; Smithers stayed\.", rows[0])
    assert first[2] == first[3] == first[5] != "Smith" and first[4] == first[1].upper() != "JANE"
    assert re.fullmatch(rf"Mr \w+ \w+ {first[2]}", rows[1]) and not re.search("John|Paul", rows[1])
    assert re.fullmatch(rf"Mr J\. {first[2]} and Dr\. \w+", rows[2]) and "Okafor" not in rows[2]
    last = re.fullmatch(r"Prof\. Dr\. \w+ ([\w-]+), or ([\w-]+)", rows[3])
    assert last[1] == last[2] != "Keller-Braun" and "Anna" not in rows[3]
    assert rows[4] == texts[4]


def test_names_that_are_words(make_docs):
    texts = ["Mr Will May said he will come in May. Will you? May I?", "John Smith wrote to Mary Jones. Smith waits; Jones reads.", "Elizabeth is a name. Paris Hotel"]
    rows = {r.doc_id: r.text for r in replace_entities(make_docs(texts)).collect()}
    assert re.fullmatch(r"Mr (?!Will)\w+ (?!May)\w+ said he will come in May\. Will you\? May I\?", rows[0])
    names = re.fullmatch(r"(\w+n) (\w+) wrote to (\w+a) (\w+)\. (\w+) waits; (\w+) reads\.", rows[1])
    assert names and names[2] == names[5] != "Smith" and names[4] == names[6] != "Jones"
    assert rows[2] == texts[2]


def test_full_shapes_grow(spark):
    entities = [("social", str(i), None) for i in range(8)]
    rows = surrogates(spark.createDataFrame(entities, "kind string, entity string, gender string"), "key").collect()
    assert len({r.surrogate for r in rows}) == 8 and not {r.surrogate for r in rows} & {e for _, e, _ in entities}


def test_key_decides(make_docs):
    docs = make_docs(["Mr Tom Keller, 017.555.7713"])
    first, again, other, none = [replace_entities(docs, key=k).first().text for k in ("one", "one", "two", None)]
    assert first == again and len({first, other, none}) == 3


def test_crowded_shapes_stay_distinct(spark):
    entities = [("name", f"{a}{b}", None) for a in "bcdfg" for b in "aeiou"] + [("social", str(i), None) for i in range(4)]
    rows = surrogates(spark.createDataFrame(entities, "kind string, entity string, gender string"), "key").collect()
    assert len({(r.kind, r.surrogate) for r in rows}) == len(rows) == len(entities)
    assert not {r.surrogate for r in rows} & {e for _, e, _ in entities}


def test_odd_rows_and_no_rows(make_docs):
    rows = {r.doc_id: r.text for r in replace_entities(make_docs(ODD_TEXTS)).collect()}
    assert rows == dict(enumerate(ODD_TEXTS))
    assert replace_entities(make_docs([])).count() == 0


def test_no_entity_stays_in_tables(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    mail = re.compile(r"\w+\.\d+@mail\d\.example\.com|\(\d{3}\) 555-\d{4}|(?<!\d)\d{16}(?!\d)", re.I)
    real = {m for t in texts.values() for m in mail.findall(t)}
    rows = surrogate_report(spark, sf001).collect()
    assert len(rows) == len(texts) and real
    for r in rows:
        assert not real.intersection(mail.findall(r.text))
        assert (r.text == texts[r.doc_id]) == (r.n_replaced == 0)
