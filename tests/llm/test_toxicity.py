"""The clause grammar on made-up clauses, and held-out accuracy on labelled texts."""

from __future__ import annotations

from odd_texts import ODD_TEXTS

from spindle.llm.toxicity import KINDS, Grammar, explaining_words, fit, scored, toxicity_report


def kinds(text):
    return [KINDS[i] for i, n in enumerate(Grammar().clauses(text)) for _ in range(n)]


def test_clauses_not_words():
    # Insults made up for the test.
    assert kinds("What a pathetic film.") == ["insult"]
    assert kinds("You are an idiot. The weather is fine.") == ["aimed insult"]
    assert kinds("You are not an idiot.") == ["softened insult"]
    assert kinds("Not that it matters much here but you are an idiot") == ["aimed insult"]
    assert kinds("She said they called it trash") == ["softened insult"]
    assert kinds("I will kill you") == ["aimed threat"]
    assert kinds("Fine words. Nothing else.") == []
    score = Grammar().score
    assert score(Grammar().clauses("You idiot")) > 0.5 > score(Grammar().clauses("You are not an idiot"))


def test_words_beside_any_punctuation():
    # Insults made up for the test.
    assert kinds("¡idiota!") == kinds("idiot…") == kinds("«connard»") == ["insult"]
    assert kinds("“you idiot”") == ["aimed insult"]


def test_companions_are_passed_over():
    rows = [(frozenset({"bad", "copy"}), 1)] * 10 + [(frozenset({"bad"}), 1)] * 10 + [(frozenset({"copy"}), 0)] * 2
    assert explaining_words(rows, 3) == ["bad"]


def test_copies_do_not_crowd_out_insults(spark, make_docs):
    # Words made up for the test: one long text has many copies, "blarg" is in a few others.
    letters = "abcdefghijklmnopqrstuvwxyz"
    long = " ".join(f"q{a}{b}" for a in letters for b in letters)
    toxic = [long] * 30 + [f"the {x}{x} blarg" for x in letters[:8]]
    docs = make_docs(toxic + [f"the {x}{x} house" for x in letters])
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(toxic) + 26)], "doc_id bigint, toxic int")
    assert fit(docs, labels).learnt == ["blarg"]


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_report(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert rows.score.between(0, 1).all()
    assert (rows.predicted == rows.toxic).mean() > 0.98


def test_odd_rows_and_empty_tables(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    rows = scored(make_docs(ODD_TEXTS), fit(make_docs(ODD_TEXTS), labels)).toPandas()
    assert len(rows) == len(ODD_TEXTS) and (rows.predicted == 0).all()
    assert scored(make_docs([]), Grammar()).count() == 0
