"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the data whose format proves it. Looser generators propose
further, overlapping spans: numbers without the usual marks, addresses written
around the @ sign. Boosted trees judge those by their format and surroundings.
What is right they learn from strict matches that are rewritten in place the way
people write them loosely; what is wrong, from numbers that are known to be
something else. Further proposals may be either, so none of them is learned from.
For each kind, a threshold is calibrated on rows kept out of training: the lowest
score from which nearly all were right. A kind without one adds nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.trees import BoostedTrees
from scholarlake.session import reads

KINDS = ("email", "ip", "card", "phone")
# Documents whose proposals train the trees, about.
SAMPLE_DOCUMENTS = 10_000
# Share of right proposals that a kind's threshold has to reach, and the fewest to judge by.
PRECISION, FEWEST = 0.98, 50

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Every number of interest lies within one run of these characters.
_NUMBERS = re.compile(r"[0-9+][0-9 .()+-]{6,}+")
_IP = re.compile(r"[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED = re.compile(
    r"[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]+")
_COUNTRY = re.compile(r"\+[0-9]{1,3}(?:[ .-]+|(?=\())")
# Numbers that are no phone numbers: single runs of digits, dates, years, grouped thousands, IP addresses, ISBNs.
_NO_PHONE = re.compile(
    r"[0-9]+|[0-9]{4}([-.])[0-9]{1,2}\1[0-9]{1,2}(?: [0-9]+)?|[0-9]{1,2}([-.])[0-9]{1,2}\2[0-9]{4}(?: [0-9]+)?"
    r"|(?:1[5-9]|20)[0-9]{2}(?:[ .()-]+(?:1[5-9]|20)[0-9]{2})+|[0-9]{1,3}(?:([ .])[0-9]{3})(?:\3[0-9]{3})+"
    r"|[0-9]+(?:\.[0-9]+){3}|97[89][ -][0-9 -]+")
Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts twice."""
    doubled = "0246813579"
    total = sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])
    return total % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """The spans whose format proves them, by kind and start."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        free = 0
        for match in _HOST.finditer(text):
            at = match.start()
            free = max(free, text.rfind("@", free, at) + 1)
            start = free + len(text[free:at].rstrip(_LOCAL))
            if start < at:
                found["email"].append(("email", start, match.end()))
                free = match.end()
    for zone in _NUMBERS.finditer(text):
        begin, end = zone.span()
        for match in _IP.finditer(text, begin, end):
            parts = [p.lstrip("0") for p in match.group().split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found["ip"].append(("ip", *match.span()))
        for match in _CARD.finditer(text, begin, end):
            digits = match.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                found["card"].append(("card", *match.span()))
        for match in _PHONE.finditer(text, begin, end):
            if 9 <= sum(map(str.isdigit, match.group())) <= 15:
                found["phone"].append(("phone", *match.span()))
    return [span for kind in KINDS for span in found[kind]]


def proposals(text: str) -> Iterator[Span]:
    """Spans that may hold personal data; one number can be proposed as several kinds."""
    if "@" in text:
        free = 0
        for match in _HOST.finditer(text):
            start = free + len(text[free:match.start()].rstrip(_LOCAL))
            if start < match.start():
                yield "email", start, match.end()
            free = match.end()
    if "at]" in text or "at)" in text:
        for match in _SPELLED.finditer(text):
            yield "email", *match.span()
    for zone in _NUMBERS.finditer(text):
        number = zone.group().rstrip(" .()+-")
        digits = sum(map(str.isdigit, number))
        begin, end = zone.start(), zone.start() + len(number)
        if number.count(".") == 3 and digits <= 12:
            yield "ip", begin, end
        if 12 <= digits <= 20:
            yield "card", begin, end
        if 7 <= digits <= 15:
            yield "phone", begin - (")" in number and text[:begin].endswith("(")), end


def loose_form(kind: str, part: str, form: int) -> str | None:
    """A strict match as people write it without the marks that prove it; ``form`` chooses one of the ways."""
    if kind == "email":
        name, _, host = part.rpartition("@")
        sign, dot = ((" [at] ", "."), ("(at)", "."), (" [at] ", " [dot] "), (" (at) ", " (dot) "))[form % 4]
        return name + sign + host.replace(".", dot)
    if kind == "phone":
        national = _COUNTRY.sub("", part, count=1)
        if national == part or sum(map(str.isdigit, national)) < 7 or form % 3 == 0:
            return part[1:]
        return national if form % 3 == 1 or national[0] in "0(" else "0" + national
    if kind == "card":
        digits = re.sub("[ -]", "", part)
        return (".", " - ")[form % 2].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return None  # an IP address has no other form


def is_other(text: str, span: Span, strict: list[Span]) -> bool:
    """Whether a proposal is known to be something else than its kind."""
    kind, start, end = span
    over = {k for k, a, b in strict if a < end and start < b}
    part = text[start:end]
    if over or kind == "ip":
        return kind not in over
    if kind == "card":
        digits = "".join(_DIGITS.findall(part))
        return not (13 <= len(digits) <= 19 and _passes_luhn(digits))
    if kind == "phone":
        return _NO_PHONE.fullmatch(part) is not None
    return not part[-2:].isalpha()


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a span, without check sums and value ranges."""
    kind, start, end = span
    part, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 24]
    groups = [len(g) for g in _DIGITS.findall(part)]
    return [
        KINDS.index(kind), len(part), sum(groups), len(groups), max(groups, default=0),
        groups[0] if groups else 0, groups[-1] if groups else 0,
        part.count(" "), part.count("."), part.count("-"), part.count("("), part.count("@"),
        part[-2:].isalpha(), len(before), before[-1:].isalnum(), before[-1:].isspace(),
        before.rstrip()[-1:] in (":", "=", "#") and bool(before.strip()), sum(map(str.isdigit, before)),
        after[:1].isalnum(), after[:1].isspace(), sum(map(str.isdigit, after)),
    ]


def _training_rows(documents: DataFrame) -> pd.DataFrame:
    """Features of loosely rewritten strict matches, which are right, and of other numbers, which are not."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, right = [], []
            for text in batch["text"].to_pylist():
                strict = strict_spans(text or "")
                for kind, start, end in strict:
                    loose = loose_form(kind, text[start:end], start)
                    if loose:
                        around = text[max(0, start - 100):start] + loose + text[end:end + 100]
                        begin = min(start, 100)
                        for span in proposals(around):
                            if span == (kind, begin, begin + len(loose)):
                                rows.append([float(x) for x in features(around, span)])
                                right.append(True)
                for span in proposals(text or ""):
                    if is_other(text, span, strict):
                        rows.append([float(x) for x in features(text, span)])
                        right.append(False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), pa.array(right, pa.bool_())],
                names=["row", "right"])

    return documents.select("text").mapInArrow(run, "row array<double>, right boolean").toPandas()


def train(rows: pd.DataFrame) -> tuple[BoostedTrees | None, dict[str, float]]:
    """The trees and each kind's threshold; a kind that cannot reach PRECISION has none."""
    if rows["right"].nunique() < 2:
        return None, {}
    table, right = np.array(rows["row"].to_list()), rows["right"].to_numpy(float)
    check = np.arange(len(table)) % 3 == 0
    trees = BoostedTrees()
    trees.fit(table[~check], right[~check])
    scores, limits = trees.score(table[check]), {}
    for number, kind in enumerate(KINDS):
        own = table[check][:, 0] == number
        order = np.argsort(-scores[own], kind="stable")
        score, good = scores[own][order], right[check][own][order]
        share = np.cumsum(good) / np.arange(1, len(good) + 1)
        last = np.append(score[1:] < score[:-1], True)[:len(score)]  # a cut cannot part equal scores
        reached = np.flatnonzero(last & (share >= PRECISION) & (np.arange(len(good)) >= FEWEST))
        if len(reached):
            limits[kind] = float(score[reached[-1]])
    return trees, limits


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``documents``.

    ``spans`` are ordered by kind (email, ip, card, phone) and start, in code
    points with the end excluded. ``strict`` ones match their kind's format; the
    others were proposed by the generators and accepted by the trees, and overlap
    no strict span. Null and empty texts have none. Repeated rows get equal
    results, a null ``doc_id`` is passed on, other columns are ignored, and an
    empty table gives an empty result.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    trees, limits = train(_training_rows(documents.sample(share, seed=5)))
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                      ("strict", pa.bool_())])

    def accepted(text: str, strict: list[Span]) -> list[Span]:
        new = [s for s in proposals(text) if s[0] in limits
               and not any(s[1] < end and start < s[2] for _, start, end in strict)]
        if not new:
            return []
        scores = trees.score(np.array([features(text, s) for s in new], float))
        return [s for s, score in zip(new, scores) if score >= limits[s[0]]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                strict = strict_spans(text or "")
                spans = [(*s, True) for s in strict] + [(*s, False) for s in accepted(text or "", strict)]
                spans.sort(key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
                found.append([dict(zip(("kind", "start", "end", "strict"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.list_(kind))], names=["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long, strict: boolean>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


@reads("documents")
def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every document of the corpus: strict counts and all spans."""
    strict = F.filter("spans", lambda s: s["strict"])
    return find_personal_data(documents).select(
        "doc_id",
        *[_number_of(strict, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
