"""Toxicity by a weighted finite-state grammar of clauses.

Small machines read a clause word by word, each word reduced to what it can be: an
insult, a threat, a target, a negation or a verb of reported speech. One machine notes the
harm, one whether somebody is its target, one whether it is negated, one whether it is
only reported. Their composition is a single machine whose final states name the kind of
clause; a text's score is a logistic function of how many clauses of each kind it has.

Insults are a short built-in list and words learnt from labelled texts; the weights of the
clause kinds are learnt from the same texts, ``TRAIN_ROWS`` labelled rows at most, chosen by
hash. Only the text enters a score. Null and empty texts have no clauses and get the
lowest score. Without labelled rows of both kinds, built-in weights are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heapreplace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, id_text, keep
from spindle.sources.tables import read_table

TRAIN_ROWS = 20_000
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
# Everyday words of the grammar in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown dumb imbecile retard "
            "dummkopf idioten trottel arschloch abschaum crétin abruti connard salaud idiota estúpido imbécil basura cabrón",
    THREAT: "kill murder stab strangle töten umbringen tuer égorger matar apuñalar",
    TARGET: "you your u he she they him her them du ihr dich euch tu toi vous vos tú usted ustedes",
    NEGATION: "not no never isn aren wasn don nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says wrote called quoted claimed according sagte schrieb zitierte dit écrit selon dijo escribió según",
}
# Each machine: transitions (state, word kind) -> state; anything else stays as it is.
HARM = {(0, INSULT): 1, (0, THREAT): 2, (1, THREAT): 2}
AIMED = {(0, TARGET): 1}
NEGATED = {(s, NEGATION): 3 for s in range(4)} | {(s, k): 4 for s in (1, 2, 3) for k in (INSULT, THREAT)} \
    | {(s, k): s - 1 for s in (1, 2, 3) for k in (OTHER, TARGET, REPORT)}
REPORTED = {(0, REPORT): 1, (1, INSULT): 2, (1, THREAT): 2}
MACHINES = (HARM, AIMED, NEGATED, REPORTED)
KINDS = ("insult", "aimed insult", "softened insult", "threat", "aimed threat", "softened threat")
BUILT_IN = np.array([-4.0, 4.0, 5.0, 1.0, 2.0, 5.0, 1.0])
CLAUSE = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+")


def compose(machines: tuple[dict, ...]) -> dict[tuple, tuple]:
    """One machine that runs all ``machines`` at once, over the states it can reach."""
    start = (0,) * len(machines)
    steps, work = {}, [start]
    while work:
        state = work.pop()
        for kind in range(6):
            after = tuple(m.get((s, kind), s) for m, s in zip(machines, state))
            if (state, kind) not in steps:
                steps[state, kind] = after
                work.append(after)
    return steps


STEPS = compose(MACHINES)


def clause_kind(kinds: list[int]) -> int | None:
    """Index into ``KINDS`` of a clause given as word kinds; None for a harmless one."""
    state = (0,) * len(MACHINES)
    for kind in kinds:
        state = STEPS[state, kind]
    harm, aimed, negated, reported = state
    if not harm:
        return None
    return 3 * (harm - 1) + (2 if negated == 4 or reported == 2 else aimed)


def counted(clauses: np.ndarray) -> np.ndarray:
    """What a number of clauses of one kind counts for: 0, 1, 1.6, 2 and so on, each further one a little less."""
    return np.log1p(clauses) / np.log(2)


@dataclass
class Grammar:
    learnt: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: BUILT_IN)

    def __post_init__(self):
        self.kinds = {w: k for k, words in WORDS.items() for w in words.split()}
        self.kinds |= {w: INSULT for w in self.learnt if w not in self.kinds}
        self.harmful = frozenset(w for w, k in self.kinds.items() if k in (INSULT, THREAT))

    def clauses(self, text: str) -> list[int]:
        """How many clauses of each of ``KINDS`` the text has."""
        found = [0] * len(KINDS)
        text = text.lower()
        if self.harmful.isdisjoint(WORD.findall(text)):
            return found
        for clause in CLAUSE.split(text):
            kind = clause_kind([self.kinds.get(w, OTHER) for w in WORD.findall(clause)])
            if kind is not None:
                found[kind] += 1
        return found

    def score(self, clauses: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + counted(clauses) @ self.weights[1:])))


def logistic_weights(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the first weight is the constant."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def explaining_words(rows: list[tuple[frozenset, int]], least: float) -> list[str]:
    """Words that tell toxic texts from others, the most telling first.

    ``rows`` holds the candidate words of each text and its label. A toxic text counts half
    as much for each word that already explains it, so words that merely accompany insults,
    as in copies of one toxic text, are passed over.
    """
    texts: dict[str, list[int]] = {}
    for i, (words, _) in enumerate(rows):
        for w in words:
            texts.setdefault(w, []).append(i)
    weight = [1.0 if toxic else -5.0 for _, toxic in rows]
    names = sorted(texts, reverse=True)
    # gains only fall, so a word whose gain is still the one noted here is the best of all
    queue = [(-sum(weight[i] for i in texts[w]), at) for at, w in enumerate(names)]
    heapify(queue)
    chosen = []
    while queue and -queue[0][0] >= least:
        noted, at = queue[0]
        own = texts[names[at]]
        gain = sum(weight[i] for i in own)
        if gain < -noted:
            heapreplace(queue, (-gain, at))
            continue
        heappop(queue)
        chosen.append(names[at])
        for i in own:
            weight[i] *= 0.5 if weight[i] > 0 else 1.0
    return chosen


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Grammar:
    """Learn insults and weights from at most ``rows`` of ``labels`` (doc_id, toxic 0 or 1).

    Copies of a text count once when insults are learnt.
    """
    # the bound makes this table small enough for a broadcast
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    train = keep(id_text(docs).join(F.broadcast(known), "doc_id"), "toxicity-training")
    n = {r.toxic: r["count"] for r in train.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        return Grammar()
    once = keep(train.select("text", "toxic").distinct(), "toxicity-texts")
    least = max(3, once.where("toxic = 1").count() // 100)
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))).alias("word")
    words = once.select("toxic", word)
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    telling = (words.groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean"))
               .where((F.col("toxic") >= least) & (F.col("clean") * 10 <= F.col("toxic"))).select("word"))
    candidates = frozenset(r.word for r in telling.collect())
    grammar = Grammar()

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(candidates.intersection(WORD.findall(t.lower()))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int64()), pa.array(found, pa.list_(pa.string()))], names=["toxic", "words"])

    texts = once.mapInArrow(reduced, "toxic bigint, words array<string>").where(F.size("words") > 0).collect()
    known_words = frozenset(grammar.kinds)
    left = [(frozenset(r.words), r.toxic) for r in texts if known_words.isdisjoint(r.words)]
    grammar = Grammar(explaining_words(left, least))
    table = train.select("toxic", clause_counts(grammar)("text").alias("c")).groupBy("toxic", "c").count().toPandas()
    x = counted(np.array(table.c.tolist(), float))
    repeat = table["count"].to_numpy()
    grammar.weights = logistic_weights(np.repeat(x, repeat, axis=0), np.repeat(table.toxic.to_numpy(float), repeat))
    return grammar


def clause_counts(grammar: Grammar):
    """Column function: a text's clauses by kind."""
    return F.pandas_udf(lambda texts: pd.Series([grammar.clauses(t or "") for t in texts]), "array<int>")


def scored(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, score, predicted and n_clauses (harmful ones) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clauses = np.array([grammar.clauses(t) for t in batch.column(1).to_pylist()]).reshape(-1, len(KINDS))
            score = grammar.score(clauses)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
                                              pa.array(clauses.sum(1).astype(np.int64))], names=["doc_id", "score", "predicted", "n_clauses"])

    return id_text(docs, id_col, text_col).mapInArrow(run, "doc_id bigint, score double, predicted int, n_clauses bigint")


def held_out(doc_id):
    """Rows kept from training: a fifth, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every row of the ``documents`` table; labels of held-out rows are not used.

    Returns doc_id, held_out, score (0 to 1), predicted (score of at least 0.5) and n_clauses.
    """
    docs, labels = documents(spark, folder), read_table(spark, folder, "labels")
    grammar = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return scored(docs, grammar).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "n_clauses")
