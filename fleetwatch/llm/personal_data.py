"""Personal data in texts: exact patterns, widened by weakly supervised spans.

Four kinds follow fixed formats and are always reported. Looser patterns propose
more spans, and three labelers vote on each: a stricter pattern of its form, a
gazetteer of known prefixes and endings, and the words before it. How reliable
each labeler is comes from expectation-maximisation over all votes of the
corpus, which gives every span a soft label; a logistic classifier trained on
those labels decides which proposals are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetwatch.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "secret", "id")
FIXED = 4  # the first kinds have exact formats
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Looser forms: national phone numbers, spelled-out addresses, assigned secrets and social-security numbers.
PROPOSALS = (
    ("phone", re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")),
    ("email", re.compile(r"(?<![\w.-])[\w.-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?: ?[\[(]dot[\])] ?|\.)[A-Za-z]{2,20}")),
    ("secret", re.compile(r"(?<=[:=])\s{0,3}[\"'][^\s\"']{12,}[\"']")),
    ("id", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")),
)
#: Stricter forms than those that propose a span: even separators, matching brackets, mixed characters, no placeholder.
STRICT = {
    "phone": re.compile(r"(?:\([0-9]{3}\) [0-9]{3}[ .-]|[0-9]{3}([ .-])[0-9]{3}\1)[0-9]{4}$"),
    "email": re.compile(r"\w+(?:[.-]\w+)* ?(?:\[at\]|\(at\)) ?[\w-]+(?: ?(?:\[dot\]|\(dot\)) ?|\.)[A-Za-z]{2,}$"),
    "secret": re.compile(r"\s*([\"'])(?=\S*[0-9])(?=\S*[A-Za-z])[\w+/=.~-]{16,}\1$"),
    "id": re.compile(r"(?!([0-9])\1\1-\1\1-|123-45-6789)"),
}
#: Endings and beginnings that real values of each kind have.
GAZETTEER = {
    "phone": re.compile(r"\(?(?:[2-9][0-9]{2})\)?.[2-9]"),
    "email": re.compile(r".*(?:com|org|net|edu|gov|io|de|fr|es|uk|eu)$", re.S),
    "secret": re.compile(r"\s*[\"'](?:sk|pk|gh[pousr]|AKIA|xox[abp]|eyJ|[0-9a-fA-F]{32})"),
    "id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
}
#: Words shortly before a value that speak for its kind.
CONTEXT = {
    "phone": re.compile(r"phone|tel|call|fax|mobile|contact", re.I),
    "email": re.compile(r"mail|contact|write|reach", re.I),
    "secret": re.compile(r"key|token|secret|passw|credential|auth", re.I),
    "id": re.compile(r"ssn|social|security|tax|\bid\b", re.I),
}
LABELERS = 3


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the fixed formats, leftmost and without overlap within a kind."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        before = text[free : m.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            found.append((m.start() - local, 0, m.end()))
            free = m.end()
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() > 13 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def proposed_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Further spans (start, kind, end, cell) that overlap no earlier one; the cell codes kind, votes and variety."""
    found = []
    for kind, pattern in PROPOSALS:
        for m in pattern.finditer(text):
            start, end = m.span()
            if any(a < end and start < b for a, _, b, *_ in (*taken, *found)):
                continue
            value, before = m[0].strip(), text[max(0, start - 40) : start]
            variety = min(3, len(set(value)) // 5)
            votes = (bool(STRICT[kind].match(m[0])), bool(GAZETTEER[kind].match(m[0])), bool(CONTEXT[kind].search(before)))
            cell = KINDS.index(kind) << 8 | variety << 4 | sum(v << i for i, v in enumerate(votes))
            found.append((start, KINDS.index(kind), end, cell))
    return found


def soft_labels(votes: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each vote pattern marks a real span, with labelers' reliabilities learned from all votes.

    ``votes`` has a row of 0/1 votes per pattern and ``n`` how often it occurs.
    """
    right = np.array([np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.2)])  # vote 1 given real, given not
    share = 0.5
    for _ in range(rounds):
        odds = [p * np.prod(np.where(votes, r, 1 - r), 1) for p, r in zip((share, 1 - share), right)]
        real = odds[0] / (odds[0] + odds[1])
        weight = np.stack([n * real, n * (1 - real)])
        prior = np.array([[4.0], [1.0]])  # labelers are right in four of five cases unless votes say otherwise
        right = (weight @ votes + prior) / (weight.sum(1, keepdims=True) + 5)
        share = (weight[0].sum() + 1) / (n.sum() + 2)
    return real


def accepted_cells(counts: dict[int, int]) -> list[int]:
    """The cells whose spans the final classifier takes for personal data."""
    if not counts:
        return []
    cells = np.array(sorted(counts))
    n = np.array([counts[c] for c in cells.tolist()], float)
    votes = np.stack([cells >> i & 1 for i in range(LABELERS)], 1)
    target = soft_labels(votes, n)
    x = np.column_stack([votes, (cells >> 4 & 3) / 3, *((cells >> 8) == k for k in range(FIXED - 1, len(KINDS))), np.ones(len(cells))])
    w = np.zeros(x.shape[1])
    for _ in range(500):
        p = 1 / (1 + np.exp(-x @ w))
        w -= 2.0 * (x.T @ (n * (p - target)) / n.sum() + 1e-3 * w)
    return cells[1 / (1 + np.exp(-x @ w)) >= 0.5].tolist()


SPAN = "struct<start:int,kind:int,end:int,cell:int>"


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every whole text: (``key``, fixed, spans), lists of (kind, start, end) in order.

    ``fixed`` has the spans of exact formats (email, ip, card, phone), ``spans``
    these and those that the classifier adds. Positions count characters, the
    end is exclusive. NULL and empty texts have none.
    """
    kind = dict(documents.dtypes)[key]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                value = value.as_py() or ""
                fixed = fixed_spans(value)
                spans = [(*s, -1) for s in fixed] + proposed_spans(value, fixed)
                rows.append([dict(zip(("start", "kind", "end", "cell"), s)) for s in sorted(spans)])
            fields = pa.list_(pa.struct([(f, pa.int32()) for f in ("start", "kind", "end", "cell")]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, fields)], [key, "found"])

    found = stored(documents.select(key, F.col(text).cast("string")).mapInArrow(find, f"`{key}` {kind}, found array<{SPAN}>"), "personal-spans")
    cells = found.select(F.explode("found.cell").alias("cell")).where("cell >= 0").groupBy("cell").count()
    accepted = F.lit([-1, *accepted_cells({r["cell"]: r["count"] for r in cells.collect()})])
    names = F.array(*map(F.lit, KINDS))

    def named(spans):
        return F.transform(spans, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return found.select(
        key,
        named(F.filter("found", lambda s: s["cell"] < 0)).alias("fixed"),
        named(F.filter("found", lambda s: F.array_contains(accepted, s["cell"]))).alias("spans"),
    )


@F.arrow_udf(StringType())
def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        parts, at = [], 0
        for span in found or ():
            if span["start"] >= at:
                parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
            at = max(at, span["end"])
        out.append(text if text is None else "".join(parts) + text[at:])
    return pa.array(out, pa.string())
