"""Personal data in texts: plain patterns, and more by weak supervision.

Four plain patterns (``BASE``) always count. Wider patterns propose further spans, among
them numbers that fail a checksum, written-out addresses, keys and names. Five labelers
look at each proposal: two at its form, one in lists of known beginnings, endings and
names, two at the words around it. Each votes for, against or not at all. Nobody
says which are right: expectation-maximisation estimates from all votes of the corpus how
reliable each labeler is, and so how likely each proposal is personal. A
logistic classifier trained on these likelihoods, which also sees the length and the
surroundings of a span, has the last word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.llm.texts import map_texts, slices

#: The kinds of personal data; the first four have plain patterns.
KINDS = ("email", "ip", "card", "phone", "secret", "name")
SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("plain", "boolean"))

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Common given names; a capital word after one is taken for a family name.
GIVEN_NAMES = """Alice Andrea Andrew Anna Antonio Barbara Carlos Carmen Charles Christine Claire Daniel David Elena Elizabeth Emily Emma
Francisco Hans Isabel James Javier Jennifer Jessica John Jose Joseph Juan Julia Karen Klaus Laura Linda Luis Manuel Maria Marie Mark
Martin Mary Matthew Michael Miguel Monika Nancy Nathalie Nicolas Patricia Paul Peter Philippe Pierre Robert Sandra Sarah Sophie
Stefan Susan Thomas Ursula William Wolfgang""".split()
#: What a text may hold before any wider pattern is tried: a digit, a bracketed "at", or a given name before a capital.
HINT = r"[0-9]|[\[(] ?at ?[\])]|\b(?:" + "|".join(GIVEN_NAMES) + r") [A-Z]"
WIDER = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]{1,63}){1,8}"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){2}[\x20-][0-9]{1,7})(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+.,-])\(?[0-9]{2,5}\)?[\x20./-][0-9]{2,4}(?:[\x20./-][0-9]{2,5}){1,3}(?![0-9])"),
    "secret": re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+"),
    "name": re.compile(r"\b(?:" + "|".join(GIVEN_NAMES) + r") (?:[A-Z]\. )?[A-Z][a-z]+\b"),
}
#: The usual printed forms.
USUAL = {
    "email": re.compile(r"[A-Za-z][^ ]* ?[\[(] ?at ?[\])].*"),
    "card": re.compile(r"[0-9]{15,16}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "phone": re.compile(r"\(?0?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20./-]?[0-9]{2,4}[\x20./-]?[0-9]{0,4}"),
    "secret": re.compile(r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9_+/=-]+"),
    "name": re.compile(r"[A-Z][a-z]+ [A-Z][a-z]{2,}"),
}
#: Known beginnings (card issuers, kinds of keys), endings (of domains) and, for names, family name endings.
KNOWN = {
    "email": re.compile(r".*\b(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at)"),
    "card": re.compile(r"(?:4|5[1-5]|2[2-7]|3[4-7]|6)[0-9\x20-]*"),
    "phone": re.compile(r"(?:\(|0).*"),
    "secret": re.compile(r"(?:AKIA|gh[pousr]_|sk[-_]|pk[-_]|xox|eyJ|AIza).*"),
    "name": re.compile(r".*(?:son|er|ez|mann|man|ard|ier|ski|ini|ton|ley)"),
}
#: Words before personal data, and before numbers and codes that are none.
CUES = set("""account address bank call card cell client contact credentials credit customer dear email fax from iban key login mail mobile mr mrs ms
name pass password passwd patient phone pin secret sincerely ssn tel telephone token user visa anruf karte kennwort telefon carte courriel clave correo tarjeta""".split())
OTHERS = set("article chapter checksum commit digest figure hash isbn issn line md5 page pages part release section sha sha1 sha256 size table uuid version vol volume".split())
WORD = re.compile(r"[^\W\d_]+")
VOTES = ("form", "regular", "known", "words", "place")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as in card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of what the plain patterns find, per kind from the left and without overlaps."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:  # only the characters before an @ are tried, so long words take no longer than short ones
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            found.append((start, m.end(), "email"))
            free = m.end()
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return found


def _votes(text: str, start: int, end: int, kind: str) -> tuple[int, ...]:
    """The votes of the labelers (1 for, -1 against, 0 none), in the order of ``VOTES``."""
    span, left, right = text[start:end], text[max(0, start - 60) : start], text[end : end + 12].lstrip(" \t\"')")
    words = {w.lower() for w in WORD.findall(left)[-3:]}
    regular = luhn(_digits(span)) if kind == "card" else len(set(span)) >= 10 and any("0" <= c <= "9" for c in span) if kind == "secret" else len(_digits(span)) in (10, 11) if kind == "phone" else False
    beside = [left.rstrip(" \t\"'(")[-1:], right[:1]]
    return (
        1 if USUAL[kind].fullmatch(span) else -1,
        int(regular),
        int(bool(KNOWN[kind].fullmatch(span))),
        1 if words & CUES else -1 if words & OTHERS else 0,
        -1 if all(c.isdigit() for c in beside if c) and any(beside) else int(any(c.isalpha() for c in beside)),
    )


def proposals(text: str, plain: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str, tuple[int, ...]]]:
    """Spans of the wider patterns that meet no plain one and no earlier proposal, with votes and form.

    The last item holds the votes and, for the classifier, the span's length (in powers of two) and whether it is quoted.
    """
    taken = sorted((a, b) for a, b, _ in plain)
    for kind, pattern in WIDER.items():
        own, next_taken = [], 0
        for m in pattern.finditer(text):
            start, end = m.span()
            while next_taken < len(taken) and taken[next_taken][1] <= start:
                next_taken += 1
            if next_taken < len(taken) and taken[next_taken][0] < end:
                continue
            if kind == "secret" and (len(set(m[0])) < 8 or not any("0" <= c <= "9" for c in m[0]) or m[0].isdigit()):
                continue
            own.append((start, end))
            yield start, end, kind, (*_votes(text, start, end, kind), min((end - start).bit_length(), 8), int(text[end : end + 1] in ("'", '"') and text[end : end + 1] != ""))
        taken = sorted(taken + own)


@dataclass
class Model:
    """How reliable each labeler is for each kind, and the weights of the classifier."""

    reliability: dict[str, dict[str, tuple[float, float]]]
    weights: np.ndarray


def estimate(kinds: np.ndarray, votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, dict]:
    """The chance that each row of votes is for personal data, and what was learned of the labelers.

    A labeler votes by one distribution on personal data and by another on the rest, independently of the others. Both start
    where labelers are mostly right, and keep a tenth of that belief, so the two classes can't change places.
    """
    belief = np.array([[0.5, 0.3, 0.2], [0.1, 0.3, 0.6]])  # votes -1, 0, 1 for other spans and for personal ones
    chance, learned = np.zeros(len(n)), {}
    for kind in np.unique(kinds):
        own = kinds == kind
        v, weight = votes[own] + 1, n[own].astype(float)
        like = np.repeat(belief[:, None], v.shape[1], 1)
        share = 0.5
        for _ in range(rounds):
            logs = np.stack([np.log(like[y][np.arange(v.shape[1]), v]).sum(1) for y in (0, 1)]) + np.log([[1 - share], [share]])
            p = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
            share = (1 + (p * weight).sum()) / (2 + weight.sum())
            for y, mass in ((0, (1 - p) * weight), (1, p * weight)):
                counts = np.stack([np.bincount(column, mass, 3) for column in v.T])
                like[y] = (counts + (0.1 * weight.sum() + 1) * belief[y]) / (mass.sum() + 0.1 * weight.sum() + 1)
        chance[own] = p
        learned[str(kind)] = {name: (float(like[1, i, 2]), float(like[0, i, 2])) for i, name in enumerate(VOTES)}
    return chance, learned


def _inputs(kinds: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The classifier's inputs: the kind, each vote for and against, the length and the quotes."""
    votes, length, quoted = signs[:, : len(VOTES)], signs[:, -2], signs[:, -1]
    return np.column_stack([kinds[:, None] == np.array(KINDS), votes == 1, votes == -1, length[:, None] == np.arange(3, 9), quoted]).astype(float)


def learn(docs: DataFrame, text: str = "text") -> Model:
    """A model from all proposals in ``docs``. Only counts of equal votes and forms reach the driver: a few thousand rows at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                hinted = part.column(text).filter(pc.fill_null(pc.match_substring_regex(part.column(text), HINT), False))
                rows = [(kind, list(signs)) for t in hinted.to_pylist() for *_, kind, signs in proposals(t, plain_spans(t))]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.int32()))], ["kind", "signs"])

    seen = docs.select(text).mapInArrow(count, "kind string, signs array<int>").groupBy("kind", "signs").agg(F.count("*").alias("n")).orderBy("kind", "signs").collect()
    if not seen:
        return Model({}, np.zeros(_inputs(np.array(["ip"]), np.zeros((1, len(VOTES) + 2), int)).shape[1]))
    kinds, signs, n = np.array([r.kind for r in seen]), np.array([r.signs for r in seen]), np.array([r.n for r in seen])
    chance, reliability = estimate(kinds, signs[:, : len(VOTES)], n)
    x, weight, w = _inputs(kinds, signs), n / n.sum(), None
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (chance - p)) - 1e-4 * w
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w)), slope)
    return Model(reliability, w)


def find(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: kind, first and past-the-end character, and whether a plain pattern found it.

    Spans ascend by start, then by kind in the order of ``KINDS``. A null or
    empty text has none. Rows are judged by themselves, so repeated rows and null keys need no rule.
    """

    def make():
        def of(t: str) -> list[dict]:
            plain = plain_spans(t)
            more = list(proposals(t, plain))
            if more:
                good = _inputs(np.array([m[2] for m in more]), np.array([m[3] for m in more])) @ model.weights > 0
                more = [m for m, g in zip(more, good) if g]
            spans = [(a, KINDS.index(k), b, True) for a, b, k in plain] + [(a, KINDS.index(k), b, False) for a, b, k, _ in more]
            return [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for a, k, b, p in sorted(spans)]

        def compute(texts: pa.Array) -> list:
            hinted = pc.fill_null(pc.match_substring_regex(texts, HINT + "|@"), False).to_pylist()
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
            return [pa.array([of(t) if h else [] for t, h in zip(texts.to_pylist(), hinted)], kind)]

        return compute

    return map_texts(docs, T.StructType().add("spans", SPANS), make, text)
