"""Find personal data with patterns, and with a classifier trained on the votes of weak labelers.

E-mail addresses, IP addresses, card numbers and phone numbers that match their
pattern and checks are always reported.  Looser candidates (phone numbers without
a country code, spelled-out addresses, identity numbers) are judged by votes: a
shape check, a gazetteer and the words around a candidate each say yes, no or
nothing.  Expectation-maximisation over all candidates of the corpus estimates
how reliable each labeler is, and a span classifier learns from the outcome.
Only counts of equal vote patterns reach the driver.

Positions are code points, ends are exclusive.  Null and empty texts have no
spans.  Repeated rows are searched alike.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.arrow import append_columns
from changeflow.session import fresh_dir


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def is_card_number(text: str) -> bool:
    """12 to 19 digits that pass the Luhn check."""
    digits = _digits(text)[::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    return 12 <= len(digits) <= 19 and total % 10 == 0


#: Kinds that are always reported, in the order in which equal starts are listed: pattern and check.
#: Where a pattern has a group, only matches with it count: the others pass over a run of characters
#: that no address can begin in, so that long runs are read once.
PATTERNS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"), lambda _: True),
    "ip": (re.compile(r"[0-9]++((?:\.[0-9]++){3})?"), lambda m: all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m.split("."))),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])+"), is_card_number),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 9 <= len(_digits(m)) <= 15),
}
#: Kinds that the classifier judges, with their candidates.
LOOSE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{2,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]+\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z]{2,}"),
    "phone": re.compile(r"(?<![0-9+.-])\(?[0-9]{3,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-])"),
    "id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
KINDS = (*PATTERNS, "id")
#: Gazetteer: endings of mail hosts, and first digits of card issuers.
MAIL_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu"}
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
#: Words before a candidate that speak for personal data, and against it.
FOR = re.compile(r"(?i)\b(?:e-?mail|contact|write|reach|tel|phone|call|mobile|fax|ssn|social security|card|visa|address|ip)\b")
AGAINST = re.compile(r"(?i)\b(?:version|release|isbn|issn|order|invoice|part|page|figure|table|total|model|section)\b")
YES, NO, SILENT = 1, 0, 2
CONTEXT = 40


def _votes(kind: str, value: str, before: str, strict: bool) -> tuple[int, int, int]:
    """Votes of the shape, gazetteer and context labelers on a candidate."""
    digits = "".join(map(str, _digits(value)))
    if kind == "email":
        listed = YES if re.split(r"[^A-Za-z]+", value.rstrip(")]"))[-1].lower() in MAIL_ENDINGS else NO
    elif kind == "card":
        listed = YES if digits.startswith(CARD_STARTS) else NO
    elif kind == "phone":
        listed = NO if digits[:1] in ("", "0") and not strict or len(set(digits)) < 3 else YES
    elif kind == "id":
        listed = NO if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" else YES
    else:
        listed = SILENT
    context = YES if FOR.search(before) else NO if AGAINST.search(before) else SILENT
    return (YES if strict else NO if kind in ("card", "ip") else SILENT), listed, context


def candidates(text: str | None) -> list[tuple]:
    """``(start, nth, kind, end, strict, shape, gazetteer, context)`` of all candidates, by start."""
    text, found = text or "", []
    has_digits = re.search("[0-9]", text)
    for kind, (pattern, check) in PATTERNS.items():
        if "@" in text if kind == "email" else has_digits and (kind != "phone" or "+" in text):
            for m in pattern.finditer(text):
                if pattern.groups and not m[1]:
                    continue
                strict = check(m[0])
                if strict or kind == "card" and m.end() - m.start() >= 12:
                    found.append((m.start(), kind, m.end(), strict))
    taken = [(start, end) for start, _, end, strict in found if strict]
    for kind, pattern in LOOSE.items():
        if has_digits or kind == "email" and ("at]" in text or "at)" in text):
            found += [(m.start(), kind, m.end(), False) for m in pattern.finditer(text)
                      if not any(a < m.end() and m.start() < b for a, b in taken)]
    return sorted((start, KINDS.index(kind), kind, end, strict,
                   *_votes(kind, text[start:end], text[max(0, start - CONTEXT):start], strict))
                  for start, kind, end, strict in found)


FIELDS = ("start", "nth", "kind", "end", "strict", "shape", "gazetteer", "context")
CANDIDATE = "struct<start:int,nth:int,kind:string,end:int,strict:boolean,shape:int,gazetteer:int,context:int>"
LABELERS = FIELDS[5:]


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the probability that each pattern marks personal data, and for each
    labeler the chance of each vote given no and yes (labelers x 2 x 3).
    """
    yes = (votes == YES).sum(axis=1) - (votes == NO).sum(axis=1)
    belief = 1 / (1 + np.exp(-1.5 * yes.astype(float)))  # start from the majority
    for _ in range(rounds):
        both = np.stack([(1 - belief) * counts, belief * counts])
        chance = np.stack([[np.bincount(v, w, 3) + 0.5 for w in both] for v in votes.T])
        chance /= chance.sum(axis=2, keepdims=True)
        prior = np.log(both.sum(axis=1) + 0.5)
        score = prior[:, None] + sum(np.log(c[:, v]) for c, v in zip(chance, votes.T, strict=True))
        belief = 1 / (1 + np.exp(np.clip(score[0] - score[1], -30, 30)))
    return belief, chance


def _features(kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """One column for each kind and for each yes and no of each labeler, and a constant."""
    return np.column_stack([*(kinds == i for i in range(len(KINDS))), votes == YES, votes == NO, np.ones(len(kinds))]).astype(float)


def train_span_classifier(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic model of the estimated truth, fitted on counted patterns."""
    if not len(counts):
        return np.zeros(len(KINDS) + 2 * len(LABELERS) + 1)
    belief, _ = estimate_reliability(votes, counts)
    x, share = _features(kinds, votes), counts / counts.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        error = 1 / (1 + np.exp(-x @ weights)) - belief
        curve = (x * (share * 0.25)[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, x.T @ (share * error) + 1e-3 * weights)
    return weights


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, pattern_spans, personal_spans``: what patterns find, and that with the classifier's finds."""
    path = fresh_dir(spark, "personal-data")
    append_columns(docs.select("doc_id", "text"), f"candidates array<{CANDIDATE}>", lambda rows: [
        [[dict(zip(FIELDS, c, strict=True)) for c in candidates(text)] for text in rows.column("text").to_pylist()]]
    ).select("doc_id", "candidates").write.parquet(path)
    found = spark.read.parquet(path)
    # at most 3 votes of 3 labelers for each kind
    patterns = np.array([tuple(r) for r in found.select(F.explode("candidates").alias("c")).groupBy(
        "c.nth", *(f"c.{name}" for name in LABELERS)).count().collect()], np.int64).reshape(-1, 5)
    weights = train_span_classifier(patterns[:, 0], patterns[:, 1:4], patterns[:, 4])

    def accepted(c: Column) -> Column:
        score = F.lit(float(weights[-1])) + F.get(F.array(*map(F.lit, weights[:len(KINDS)].tolist())), c["nth"])
        for i, name in enumerate(LABELERS):
            yes, no = (float(weights[len(KINDS) + i + k]) for k in (0, len(LABELERS)))
            score = score + F.when(c[name] == YES, yes).when(c[name] == NO, no).otherwise(0.0)
        return score >= 0

    return found.select("doc_id", F.filter("candidates", lambda c: c["strict"]).alias("pattern_spans"),
                        F.filter("candidates", lambda c: c["strict"] | (c["kind"] != "card") & accepted(c))
                        .alias("personal_spans"))
