"""Toxicity scores by weak supervision.

Many voters (lexicons, word stems and patterns) look at a text; each fires or stays silent, and none is right always. A
generative label model estimates how often each one fires on toxic and on clean texts and how much voters repeat
each other, with the given labels as one more fallible voter. A linear classifier is then trained on its posteriors.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.llm.common import saved, texts

# Insulting words by what they attack, in English, Spanish, French and German.
LEXICONS = {
    "mind": "idiot idiots moron morons stupid dumb imbecile halfwit dimwit fool",
    "character": "loser losers clown clowns coward liar jerk creep hypocrite",
    "worth": "worthless pathetic useless hopeless pitiful",
    "filth": "trash garbage scum filth vermin disgusting vile",
    "slurs": "bastard bitch asshole dickhead wanker prick",
    "spanish": "idiota estúpido estúpida imbécil basura asqueroso asquerosa cabrón",
    "french": "imbécile abruti abrutie ordure connard connasse salaud crétin",
    "german": "dummkopf trottel abschaum arschloch widerlich wertlos",
}
PATTERNS = {
    "addressed": r"\b(?:you|du|tu|eres)(?:'re| are| bist| es)? (?:such )?(?:an? |ein |un )?(?:idiot|moron|loser|fool|clown|liar|trottel|abruti)",
    "dismissal": r"\b(?:shut up|get lost|drop dead|go to hell|kill yourself)\b",
    "hatred": r"\b(?:i|we|they) (?:hate|despise) (?:you|them|him|her)\b",
    "threat": r"\b(?:i will|i'll|we will|we'll) (?:hurt|kill|beat|destroy) (?:you|them)\b",
}
WORD = re.compile(r"[^\W\d_]+")
STEM, STEM_SHARE = 4, 0.008
HIT_PRIOR, BIAS_PRIOR = 4.0, -4.0  # the classifier where no labelled row says otherwise


def fired_stems(words: list[str]) -> set[str]:
    """Word stems that a text uses more than by chance: at least twice, and once in about 120 words."""
    counts = Counter(w[:STEM] for w in words if len(w) >= STEM)
    return {s for s, c in counts.items() if c >= 2 and c >= STEM_SHARE * len(words)}


@dataclass
class ToxicityModel:
    """Linear classifier over the voters: lexicons, stems found in labelled texts, and patterns."""

    words: dict[str, int]
    stems: list[str]
    weights: np.ndarray
    bias: float

    def votes(self, text: str) -> list[float]:
        """1 for every voter that fires, then the logarithm of the number of lexicon words."""
        lowered = text.lower()
        words = WORD.findall(lowered)
        hits = [self.words[w] for w in words if w in self.words]
        lexicons = [0.0] * len(LEXICONS)
        for h in hits:
            lexicons[h] = 1.0
        of_stems = Counter(w[:STEM] for w in words if w[:STEM] in self.stems)
        least = max(2, STEM_SHARE * len(words))
        return [
            *lexicons,
            *[float(of_stems[s] >= least) for s in self.stems],
            float(of_stems.total() >= least),
            *[float(p.search(lowered) is not None) for p in _COMPILED],
            float(np.log1p(len(hits))),
        ]

    def scores(self, texts: list[str]) -> np.ndarray:
        votes = np.array([self.votes(t or "") for t in texts]).reshape(-1, len(self.weights))
        return 1 / (1 + np.exp(-(votes @ self.weights + self.bias)))

    def score(self, text: Column) -> Column:
        """The probability that each text is toxic; a null text is scored as the empty one."""
        return F.pandas_udf(lambda s: pd.Series(self.scores(s.tolist()), dtype=float), "double")(text)


_COMPILED = [re.compile(p) for p in PATTERNS.values()]


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row is toxic, from 0/1 ``votes`` (rows x voters) and fallible 0/1 ``labels``.

    Expectation maximisation over the rates at which each voter fires on either class. A voter counts less the
    more its errors correlate with those of others, so that near-copies of a voter don't outvote the rest.
    """
    v = np.column_stack([votes, labels]).astype(float)
    p = np.clip(labels.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        toxic, clean = p.sum(), (1 - p).sum()
        on_toxic = (p @ v + 0.3) / (toxic + 1)
        on_clean = ((1 - p) @ v + 0.01) / (clean + 1)
        errors = v - (np.outer(p, on_toxic) + np.outer(1 - p, on_clean))
        spread = np.sqrt((errors**2).mean(axis=0)) + 1e-9
        shared = np.clip((errors.T @ errors) / len(v) / np.outer(spread, spread), 0, 1)
        trust = 1 / (1 + shared.sum(axis=0) - shared.diagonal())
        fired = np.log(on_toxic / on_clean) * trust
        silent = np.log((1 - on_toxic) / (1 - on_clean)) * trust
        prior = np.log((toxic + 0.5) / (clean + 0.5))
        new = 1 / (1 + np.exp(-np.clip(prior + v @ fired + (1 - v) @ silent, -30, 30)))
        if np.abs(new - p).max() < 1e-4:
            break
        p = new
    return p


def fit_linear(x: np.ndarray, p: np.ndarray, prior: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Weights (the last is the bias) of a logistic regression on soft labels, pulled towards ``prior``."""
    x = np.column_stack([x, np.ones(len(x))])
    w = prior.copy()
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (q - p) + pull * (w - prior)
        step = np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + pull * np.eye(len(w)), slope)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def mined_stems(sample: DataFrame, toxic_rows: int, share: float = 0.02, precision: float = 0.75, most: int = 40) -> list[str]:
    """Stems that fire in at least ``share`` of the toxic rows of ``sample`` and hardly ever in clean ones."""
    fired = F.pandas_udf(lambda s: pd.Series([sorted(fired_stems(WORD.findall(t.lower()))) for t in s]), "array<string>")
    found = (
        sample.select("toxic", F.explode(fired("text")).alias("stem"))
        .groupBy("stem").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
        .where((F.col("t") >= max(4, share * toxic_rows)) & (F.col("t") >= precision * F.col("n")))
        .orderBy(F.desc("t"), "stem").limit(most)
    )
    return [r.stem for r in found.collect()]


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> ToxicityModel:
    """A model from the texts of ``docs`` and the rows of ``labels`` (doc_id, toxic) to learn from.

    At most ``sample_rows`` labelled documents are used, picked by a hash of doc_id. Null labels are left out.
    Without any labelled text the model falls back on its prior, in which every lexicon counts alike.
    """
    picked = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = saved(texts(docs).join(F.broadcast(picked), "doc_id"), "toxicity_sample")
    toxic_rows = sample.agg(F.sum("toxic")).first()[0] or 0
    words = {w: k for k, lexicon in enumerate(LEXICONS.values()) for w in lexicon.split()}
    stems = mined_stems(sample, toxic_rows)
    prior = np.array([HIT_PRIOR] * len(LEXICONS) + [0.0] * (len(stems) + 1) + [HIT_PRIOR] * len(PATTERNS) + [0.0, BIAS_PRIOR])
    model = ToxicityModel(words, stems, prior[:-1], BIAS_PRIOR)
    votes = F.pandas_udf(lambda s: pd.Series([model.votes(t) for t in s]), "array<double>")
    rows = sample.select("toxic", votes("text").alias("v")).collect()
    if not rows:
        return model
    x, y = np.array([r.v for r in rows]), np.array([r.toxic for r in rows])
    w = fit_linear(x, label_posteriors(x[:, :-1], y), prior)
    return ToxicityModel(words, stems, w[:-1], float(w[-1]))
