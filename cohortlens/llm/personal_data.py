"""Personal data in texts: plain patterns, and weak supervision for what they miss.

E-mail addresses, IP addresses, card and phone numbers have fixed patterns and are
always reported.  Other numbers and names are only candidates.  Labelers judge
them by shape, by a gazetteer of names and by context, and may abstain.
Expectation-maximisation estimates from all candidates of the corpus how reliable
each labeler is; the resulting labels train a classifier on features of the span,
which decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import documents_of, stored


def any_of(words: list[str]) -> str:
    """A pattern for any of ``words``, whole.  Looking at the first letter alone settles most words of a text."""
    initials = "".join(sorted({w[0] for w in words}))
    return rf"\b(?=[{initials}])(?:{'|'.join(words)})\b"


KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A look-behind and possessive repeats keep the search linear in long runs of digits.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates: groups of digits, a given name or title before a capitalised word, and all capitalised words near a
# personal cue.
NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ ./()-]{0,2}[0-9])++")
GIVEN = ("Anna Carlos Carmen David Elena Emma Hans Heike James Jan Jean John Jorge José Juan Julia Karl Klaus Laura Lucía "
         "Luis Maria Marie María Mary Michael Michel Miguel Monika Patricia Paul Peter Petra Philippe Pierre Robert Sabine "
         "Sarah Sophie Susan Thomas Ursula William").split()
TITLES = "Mr Mrs Ms Dr Herr Frau Monsieur Madame Señor Señora".split()
LISTED = frozenset([*GIVEN, *TITLES])
NAME = re.compile(any_of([*GIVEN, *TITLES]) + r"\.? [A-ZÀ-Þ][a-zà-ÿ]+(?: [A-ZÀ-Þ][a-zà-ÿ]+)?")
CUES = ("account|birth|born|call|card|contact|dear|iban|konto|mobile|name|passport|patient|phone|ssn|tax|tel|téléphone|"
        "telefon|teléfono")
PERSONAL_CUE = re.compile("(?i)" + any_of(CUES.split("|")))
CAPITALISED = rf"(?!(?i:{CUES})\b)[A-ZÀ-Þ](?:['’-]?[A-ZÀ-Þ]?[a-zà-ÿ])++"
RUN = re.compile(rf"\b{CAPITALISED}(?: {CAPITALISED})*+")
INTRODUCED = re.compile(r"(?i)\b(?:contact|dear|name|name is|patient|call|born)[:,]? $")
NEAR = 40
OTHER_CUE = re.compile(r"(?i)\b(?:article|chapter|isbn|issue|no|page|price|section|serial|street|version|vol)\b")
LABELERS, FEATURES = 5, 12
# Added when the classifier is at least this sure.
SURE = 0.9


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, stop) of all matches of the fixed patterns, by kind and start; the leftmost match wins and
    one that fails its check is passed over whole."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(LOCAL))
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((0, start, end))
            at = text.find("@", end)
        else:
            # Nothing before this sign can begin a later match.
            end, at = max(end, at + 1), text.find("@", at + 1)
    found += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256
                                                                       for part in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, m.start(), m.end()))
    found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def names(text: str) -> Iterator[tuple[int, int]]:
    """Where names may be: after a listed given name or title, and every run of capitalised words near a personal cue."""
    found, at = [m.span() for m in NAME.finditer(text)], 0
    for cue in PERSONAL_CUE.finditer(text):
        # From further back, so as not to begin inside a name.
        at = max(at, cue.start() - 3 * NEAR)
        while (run := RUN.search(text, at, cue.end() + 3 * NEAR)) and run.start() <= cue.end() + NEAR:
            at = run.end()
            if at >= cue.start() - NEAR:
                found.append(run.span())
    end = 0
    for start, stop in sorted(found, key=lambda x: (x[0], -x[1])):
        if start >= end:
            yield start, stop
            end = stop


class Places:
    """Spans of a text, sorted once, so that asking what lies at a place takes the logarithm of their number."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        ordered = sorted((start, stop) for _, start, stop in spans)
        self.starts = [start for start, _ in ordered]
        self.reached = list(accumulate((stop for _, stop in ordered), max))

    def touch(self, start: int, stop: int) -> bool:
        """Whether any span shares a character with start:stop."""
        before = bisect_left(self.starts, stop)
        return before > 0 and self.reached[before - 1] > start


def _votes(text: str, start: int, stop: int, is_name: bool, plain: Places) -> list[int]:
    """What each labeler says of a candidate: 1 personal, 0 not, -1 no opinion."""
    span, before = text[start:stop], text[max(0, start - NEAR):start]
    digits = [c for c in span if c.isdigit()]
    if is_name:
        # Two or three words are a name's; one that begins a sentence, or many, are not.
        n = span.count(" ") + 1
        shape = 1 if n in (2, 3) else 0 if n > 4 or _begins_sentence(before) else -1
    else:
        shape = 1 if 9 <= len(digits) <= 19 else 0
    words = before.split()
    return [shape,
            1 if PERSONAL_CUE.search(before) else 0 if OTHER_CUE.search(before) else -1,
            1 if any(w.strip(".,:;") in LISTED for w in [*words, *span.split()]) else -1,
            1 if plain.touch(start - 100, stop + 100) else -1,
            0 if digits and len(set(digits)) < 4 else -1]


def _begins_sentence(before: str) -> bool:
    return not before.strip() or before.rstrip(" ")[-1] in ".!?\n"


def _features(text: str, start: int, stop: int, is_name: bool) -> int:
    """Which of twelve simple properties a candidate has, as bits; the first is always set."""
    before = text[max(0, start - NEAR):start]
    span, digits = text[start:stop], sum(map(str.isdigit, text[start:stop]))
    has = (True, is_name, digits >= 9, digits >= 13, digits > 19, " " in span or "-" in span, "." in span or "/" in span,
           text[stop:stop + 1].isalpha() or text[max(0, start - 1):start].isalpha(),
           is_name and span.count(" ") in (1, 2), is_name and bool(INTRODUCED.search(before)),
           is_name and _begins_sentence(before), is_name and any(w.strip(".") in LISTED for w in span.split()))
    return sum(1 << k for k, x in enumerate(has) if x)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("stop", pa.int64())])
    candidate = pa.struct([*span, ("votes", pa.int32()), ("features", pa.int32())])
    for batch in batches:
        plain, more = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found, open_ = plain_spans(text), []
            places = Places(found)
            for kind, spans in enumerate(((m.span() for m in NUMBER.finditer(text)), names(text)), len(KINDS)):
                for a, b in spans:
                    if (kind == len(KINDS) and b - a < 7) or places.touch(a, b):
                        continue
                    votes = _votes(text, a, b, kind > len(KINDS), places)
                    open_.append((kind, a, b, sum((v + 1) * 3 ** k for k, v in enumerate(votes)),
                                  _features(text, a, b, kind > len(KINDS))))
            plain.append([dict(zip(("kind", "start", "stop"), x)) for x in found])
            more.append([dict(zip(("kind", "start", "stop", "votes", "features"), x)) for x in open_])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(plain, pa.list_(span)),
                                          pa.array(more, pa.list_(candidate))], ["doc_id", "plain", "candidates"])


def reliabilities(votes: np.ndarray, counts: np.ndarray, turns: int = 100) -> np.ndarray:
    """Chance that each vote pattern (rows of 1, 0, -1) means personal data, by expectation-maximisation.

    Every labeler starts out right four times in five; the counts of all patterns
    then say how often each is right on either kind of span.
    """
    right = np.full((2, votes.shape[1]), 0.8)  # chance of the right vote on other and on personal spans
    prior = 0.5
    for _ in range(turns):
        log = [np.log([1 - prior, prior][c]) + sum(
            np.where(votes[:, k] < 0, 0, np.log(np.where(votes[:, k] == c, right[c, k], 1 - right[c, k])))
            for k in range(votes.shape[1])) for c in (0, 1)]
        chance = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        prior = float(np.clip((chance * counts).sum() / counts.sum(), 0.05, 0.95))
        for c, weight in enumerate(((1 - chance) * counts, chance * counts)):
            for k in range(votes.shape[1]):
                said = votes[:, k] >= 0
                # Ten votes of the starting belief keep a labeler that hardly ever votes where it was.
                right[c, k] = np.clip((weight[said & (votes[:, k] == c)].sum() + 8) / (weight[said].sum() + 10), 0.55, 0.99)
    return chance


def train(patterns: list[tuple[int, int, int]]) -> dict[int, float]:
    """From (votes, features, count) of all candidates: how surely each set of features is personal data."""
    if not patterns:
        return {}
    table = np.array(patterns)
    votes = (table[:, :1] // 3 ** np.arange(LABELERS)) % 3 - 1
    label, counts = reliabilities(votes, table[:, 2]), table[:, 2].astype(float)
    x = (table[:, 1:2] >> np.arange(FEATURES) & 1).astype(float)
    weights = np.zeros(FEATURES)
    for _ in range(50):  # logistic regression by Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (label - p)) - 0.1 * weights
        weights += np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + 0.1 * np.eye(FEATURES), slope)
    return {int(f): float(1 / (1 + np.exp(-np.clip((f >> np.arange(FEATURES) & 1) @ weights, -30, 30)))) for f in set(table[:, 1])}


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``documents`` (doc_id, text).

    ``spans`` has kind, start and stop in code points, end exclusive, sorted by
    kind and start: all matches of the fixed patterns, then the numbers and names
    that the classifier adds.  Null and empty texts have none.
    """
    found = stored(documents.select("doc_id", "text").mapInArrow(
        _spans, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
        "plain array<struct<kind:int,start:long,stop:long>>, "
        "candidates array<struct<kind:int,start:long,stop:long,votes:int,features:int>>"), "personal-spans")
    # At most 3^5 vote patterns times 2^12 sets of features, however many documents there are.
    patterns = found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").count().collect()
    sure = [f for f, p in train([tuple(r) for r in patterns]).items() if p >= SURE]
    kinds = F.array(*[F.lit(k) for k in (*KINDS, "number", "name")])

    def named(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.element_at(kinds, s["kind"] + 1).alias("kind"),
                                                     s["start"].alias("start"), s["stop"].alias("stop")))

    added = F.filter("candidates", lambda c: c["features"].isin(sure)) if sure else F.slice("candidates", 1, 0)
    return found.select("doc_id", F.concat(named(F.col("plain")), named(added)).alias("spans"))


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _of_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how many of each plain kind, a digest of those, and all spans."""
    found = find_personal_data(documents_of(spark, folder))
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select("doc_id", *[_of_kind(k) for k in KINDS],
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
