"""Toxicity scores from a fuzzy lexicon and the context of its hits.

Terms typical of toxic documents are learned from labelled ones.  A trie of
the terms is intersected with Levenshtein automata, which gives one automaton
that accepts every word within the allowed edits of any term; most words
leave it after a few letters.  Hits are summed over context windows, apart for
quoted and unquoted ones, and a logistic model turns the sums into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.jaccard_join import near_duplicate_texts
from basketlens.llm.labelled import in_fold, training_sample
from basketlens.llm.tables import materialize

WORD = re.compile(r"[^\W\d_][\w'’-]*")
WINDOW_WORDS = 12
#: A term's documents are toxic at more than so many times the odds of all documents.
ODDS_RATIO = 4
QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}


class State(dict):
    """Automaton state: next state by letter, filled in as words need it."""

    __slots__ = ("positions", "edits")


class FuzzyLexicon:
    """Accepts words within one edit of a term (terms under five letters: none)."""

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed: list[int] = [-1]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                node = self.children[node][letter]
            self.allowed[node] = 1 if len(term) >= 5 else 0
        self.states: dict[frozenset, State] = {}
        self.start = self._state({(0, 0)})

    def edits(self, word: str) -> int | None:
        """Fewest edits to a term, or None if no term is near."""
        state = self.start
        for letter in word:
            after = state.get(letter)
            if after is None:
                after = state[letter] = self._step(state, letter)
            if not after.positions:
                return None
            state = after
        return state.edits

    def _step(self, state: State, letter: str) -> State:
        reached = set()
        for node, edits in state.positions:
            child = self.children[node].get(letter)
            if child is not None:
                reached.add((child, edits))
            if edits < 1:
                reached.add((node, edits + 1))
                reached.update((c, edits + 1) for c in self.children[node].values())
        return self._state(reached)

    def _state(self, reached: set[tuple[int, int]]) -> State:
        """The state of trie positions with edits spent, skipped letters included."""
        reached |= {(c, 1) for node, edits in reached if edits < 1 for c in self.children[node].values()}
        key = frozenset(p for p in reached if p[1] == 0 or (p[0], 0) not in reached)
        if key not in self.states:
            state = self.states[key] = State()
            state.positions = key
            state.edits = min((e for node, e in key if e <= self.allowed[node]), default=None)
        return self.states[key]


def features(text: str, lexicon: FuzzyLexicon) -> list[float]:
    """Strongest windows of unquoted, misspelled and quoted hits, and hits in all."""
    text = text.lower()
    hits = {w: e for w in set(WORD.findall(text)) if (e := lexicon.edits(w)) is not None}
    if not hits:
        return [0.0] * 5
    found = []
    for i, m in enumerate(WORD.finditer(text)):
        if (edits := hits.get(m[0])) is not None:
            found.append((i, 2 if _quoted(text, m.start(), m.end()) else edits))
    strongest = [0.0, 0.0, 0.0]
    for kind in range(3):
        places = [i for i, k in found if k == kind]
        first = 0
        for last, i in enumerate(places):
            while places[first] < i - WINDOW_WORDS:
                first += 1
            strongest[kind] = max(strongest[kind], min(last - first + 1, 3))
    exact = sum(k == 0 for _, k in found)
    return [*strongest, float(np.log1p(exact)), float(np.log1p(len(found) - exact))]


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether a pair of quotation marks within the window encloses the hit."""
    before, after = text[max(0, start - 80) : start], text[end : end + 80]
    return any(before.count(a) % 2 if a == b else before.rfind(a) > before.rfind(b) for a, b in QUOTES.items() if b in after and a in before)


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: list[float]


def learn_terms(sample: DataFrame, min_evidence: float = 14.0) -> list[str]:
    """Words that toxic documents hold and others don't.

    A word's evidence is the log-likelihood ratio of its documents being toxic
    at its own rate against the rate of all documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column(0), batch.column(1), strict=True):
                seen[label.as_py()].update({w for w in WORD.findall(text.as_py().lower()) if 2 < len(w) < 40})
            words = list(seen[0] | seen[1])
            counts = [pa.array([c[w] for w in words], pa.int64()) for c in seen]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *counts], ["word", "clean", "toxic"])

    # Of near copies with the same label one counts, or their chance words would look typical.
    apart = _without_near_copies(sample)
    n = {r["label"]: r["count"] for r in apart.groupBy("label").count().collect()}
    if not n.get(1):
        return []
    rate = n[1] / sum(n.values())
    counts = apart.select("text", F.col("label").cast("int")).mapInArrow(count, "word string, clean long, toxic long")
    own = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(own / rate) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - own) / (1 - rate))
    ).otherwise(0)
    typical = (
        counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((own > 0.7) & (own * (1 - rate) > ODDS_RATIO * rate * (1 - own)) & (evidence >= min_evidence))
    )
    return sorted(r["word"] for r in typical.select("word").collect())


def _without_near_copies(sample: DataFrame) -> DataFrame:
    """One document of each label and component of texts that are 90 % alike in three-word shingles: the smallest id."""
    rows = materialize(sample.withColumn("row", F.monotonically_increasing_id()), "labelled-texts")
    groups = near_duplicate_texts(rows, words=3, percent=90, id_col="row").select(F.col("id").alias("row"), "component_id")
    first = rows.drop("text").join(groups, "row").groupBy("label", "component_id").agg(F.min_by("row", "doc_id").alias("row"))
    return rows.join(materialize(first.select("row"), "labelled-texts-apart"), "row", "left_semi")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, max_docs: int = 12_000
) -> ToxicityModel:
    """Learn terms and weights from at most about ``max_docs`` labelled documents."""
    sample = training_sample(docs, labels, "toxic", folds, held_out, max_docs)
    terms = learn_terms(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            rows = [features(t.as_py(), lexicon) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "y"])

    rows = sample.select("text", F.col("label").cast("int")).mapInArrow(extract, "x array<double>, y int")
    rows = rows.groupBy("x", "y").count().collect()
    x = np.array([r["x"] for r in rows]).reshape(-1, 5)
    y, n = np.array([r["y"] for r in rows]), np.array([r["count"] for r in rows], float)
    # Mostly toxic labels count as balanced, or texts without a hit would score as toxic too.
    n[y == 1] *= min(1.0, n[y == 0].sum() / max(n[y == 1].sum(), 1))
    return ToxicityModel(terms, _logistic(x, y, n))


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> list[float]:
    """Newton steps of a lightly penalized logistic regression; the last weight is the constant."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (p - y)) + 0.1 * w
        curve = (x.T * (n * p * (1 - p))) @ x + 0.1 * np.eye(len(w))
        w -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    return w.tolist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every text; NULL counts as empty.

    Whole texts are read; repeated rows and NULL ids are scored like others.
    """
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("_text"))
    kind = rows.schema[0].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = FuzzyLexicon(model.terms), np.array(model.weights)
        for batch in batches:
            x = np.array([features(t.as_py(), lexicon) for t in batch.column(1)]).reshape(-1, 5)
            p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], [id_col, "score"])

    return rows.mapInArrow(score, f"`{id_col}` {kind}, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, threshold: float = 0.7) -> DataFrame:
    """Score and decision for every document, with the fold kept from learning."""
    scored = score_toxicity(docs, fit_toxicity(docs, labels, folds, held_out))
    return scored.select(
        "doc_id", in_fold("doc_id", folds, held_out).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score as toxic; all columns stay."""
    model = fit_toxicity(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = FuzzyLexicon(model.terms), np.array(model.weights)
        limit = np.log(threshold / (1 - threshold))
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            x = np.array([features(t.as_py() or "", lexicon) for t in texts]).reshape(-1, 5)
            yield batch.filter(pa.array(x @ weights[:-1] + weights[-1] < limit))

    return docs.mapInArrow(keep, docs.schema)
