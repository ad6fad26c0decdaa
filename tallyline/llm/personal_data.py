"""Personal data in text: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers in their usual
spelling. The field finds others: it scores whole candidate spans by their shape, digit
counts and check sums, and dynamic programming over spans of bounded length chooses the
boundaries and kinds that score best together. It adds spans that overlap no pattern match.

Only islands can hold personal data: runs of space-separated chunks with a digit or ``@`` in
each. The field looks at nothing else, so prose costs one search.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.texts import map_texts, read_table

KINDS = ("email", "ip", "card", "phone")
#: Tokens in a span that the field considers.
LONGEST = 20
#: Made-up islands that the field is trained on, and passes over them.
EXAMPLES, PASSES = 320, 60

Span = tuple[int, int, int]  # start, number of the kind, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A run of digits that fails from its start fails from within as well, hence the look-behind.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_ISLAND = re.compile(r"(?<!\S)\S*[0-9@]\S*+(?: \S*[0-9@]\S*+)*+")
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|.", re.DOTALL)


def luhn(digits: str) -> bool:
    """Whether a digit string passes the check-sum rule of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end = 0
    for m in _DOMAIN.finditer(text):
        # The local part reaches back to the last character that cannot be in one.
        begin = max(end, text.rfind("@", end, m.start()) + 1)
        begin += len(text[begin : m.start()].rstrip(_LOCAL))
        if begin < m.start():
            end = m.end()
            yield begin, 0, end


def _is_byte(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) < 4 and int(significant or "0") < 256


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, leftmost and without overlap within each kind."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGITS.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGITS.findall(m[0])) <= 15]
    return sorted(found)


def span_features(text: str) -> list[str]:
    """What the field sees of a candidate span, taken as a whole."""
    digits = "".join(_DIGITS.findall(text))
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[A-Za-z]+", "a", text))
    groups = [] if re.search("[A-Za-z]", text) else [str(len(x)) for x in re.findall("[0-9]+", text)]
    return [
        "any", f"shape {shape[:24]}", f"digits {min(len(digits), 20)}", f"groups {' '.join(groups[:6])}",
        f"first {shape[0]}", f"last {shape[-1]}", f"at {text.count('@')}, dotted {'.' in text.partition('@')[2]}",
        f"card {14 <= len(digits) <= 19 and not re.search('[^0-9 -]', text) and luhn(digits)}",
        f"bytes {re.fullmatch('[0-9]{1,3}([.][0-9]{1,3}){3}', text) is not None}",
    ]


def _candidates(text: str) -> tuple[list[int], list[tuple[int, int]]]:
    """Token boundaries of an island, and the token ranges that could be personal data."""
    ends = [0, *(m.end() for m in _TOKEN.finditer(text))]
    return ends, [
        (i, j)
        for i in range(len(ends) - 1) if text[ends[i]].isalnum() or text[ends[i]] in "+("
        for j in range(i + 1, min(i + LONGEST, len(ends) - 1) + 1)
        if text[ends[j] - 1].isalnum() and (ends[j] - ends[i] > 6) and re.search("[0-9@]", text[ends[i] : ends[j]])
    ]


def made_up_islands(n: int, seed: int = 17) -> list[tuple[str, list[Span]]]:
    """Random numbers and addresses in many spellings, each with its spans, and other numbers."""
    rng = random.Random(seed)
    d = lambda k: "".join(rng.choices("0123456789", k=k))
    w = lambda: "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9)))

    def card() -> str:
        body = rng.choice("3456") + d(14)
        digits = next(body + c for c in "0123456789" if luhn(body + c))
        mark = rng.choice(["", "", " ", "-", "."])
        return mark.join(digits[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = d(3), d(3), d(4)
        return rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{d(2)} {a} {b} {c}", f"1-{a}-{b}-{c}", f"{a}.{b}.{c}"])

    real = (
        lambda: rng.choice([f"{w()}.{d(2)}@{w()}{d(1)}.{w()}.com", f"{w()}@{w()}.org", f"{w()}_{w()}@{w()}.net"]),
        lambda: ".".join(str(rng.randrange(256)) for _ in range(4)), card, phone,
    )
    other = (
        lambda: d(rng.randint(1, 20)), lambda: f"{d(2)}.{d(2)}", lambda: f"20{d(2)}-0{rng.randint(1, 9)}-{d(2)}",
        lambda: f"{d(2)}:{d(2)}:{d(2)}", lambda: f"{d(1)}.{d(1)}.{d(2)}", lambda: f"${d(1)},{d(3)}.{d(2)}",
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(16, 40))), lambda: f"@{w()}{d(2)}",
        lambda: f"{w().upper()}{d(4)}{w().upper()}", lambda: " ".join(d(rng.randint(1, 3)) for _ in range(5)),
    )
    islands = []
    for k in range(n):
        text, spans = "", []
        for _ in range(rng.choice([1, 1, 1, 2])):
            kind = (k + len(spans)) % 8
            value = real[kind]() if kind < 4 else rng.choice(other)()
            text += " " * bool(text)
            if kind < 4:
                spans.append((len(text), kind, len(text) + len(value)))
            text += value + rng.choice(["", "", ".", ","])
        islands.append((text, spans))
    return islands


@cache
def trained_weights() -> dict[tuple[int, str], float]:
    """Feature weights by kind, which maximise the likelihood of the made-up islands' spans."""
    index: dict[tuple[int, str], int] = {}
    features, owner, islands = [], [], []
    for text, spans in made_up_islands(EXAMPLES):
        ends, ranges = _candidates(text)
        begin, gold = len(owner), []
        for i, j in ranges:
            seen = span_features(text[ends[i] : ends[j]])
            for kind in range(len(KINDS)):
                gold.append((ends[i], kind, ends[j]) in spans)
                features.append([index.setdefault((kind, x), len(index)) for x in seen])
                owner.append((i, j))
        islands.append((len(ends) - 1, begin, len(owner), np.array(gold)))
    table, weights, squares = np.array(features), np.zeros(len(index)), np.full(len(index), 1e-6)
    for _ in range(PASSES):
        scores, wrong = weights[table].sum(axis=1), np.zeros(len(table))
        for n, a, b, gold in islands:
            # Sums over all segmentations of what stands before and after each token.
            before, after = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
            before[0] = after[n] = 0
            starts: dict[int, list[int]] = {}
            stops: dict[int, list[int]] = {}
            for s in range(a, b):
                starts.setdefault(owner[s][0], []).append(s)
                stops.setdefault(owner[s][1], []).append(s)
            for t in range(1, n + 1):
                own = stops.get(t, [])
                before[t] = np.logaddexp.reduce([before[t - 1], *(before[owner[s][0]] + scores[s] for s in own)])
                own = starts.get(n - t, [])
                after[n - t] = np.logaddexp.reduce([after[n - t + 1], *(after[owner[s][1]] + scores[s] for s in own)])
            i, j = np.array(owner[a:b] or [(0, 0)]).T
            wrong[a:b] = (gold - np.exp(before[i] + scores[a:b] + after[j] - before[n]))[: b - a] if b > a else 0
        slope = np.bincount(table.ravel(), np.repeat(wrong, table.shape[1]), len(index)) - 0.02 * weights
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
    return {key: float(weights[k]) for key, k in index.items()}


def field_spans(text: str, weights: dict[tuple[int, str], float]) -> list[Span]:
    """The best-scoring segmentation of one island, as spans."""
    ends, ranges = _candidates(text)
    options: dict[int, list[tuple[float, int, int]]] = {}
    for i, j in ranges:
        seen = span_features(text[ends[i] : ends[j]])
        score, kind = max((sum(weights.get((k, x), -1.0) for x in seen), k) for k in range(len(KINDS)))
        if score > 0:
            options.setdefault(j, []).append((score, i, kind))
    if not options:
        return []
    best, last = [0.0] * len(ends), [None] * len(ends)
    for j in range(1, len(ends)):
        best[j] = best[j - 1]
        for score, i, kind in options.get(j, ()):
            if best[i] + score > best[j]:
                best[j], last[j] = best[i] + score, (i, kind)
    spans, j = [], len(ends) - 1
    while j:
        if last[j]:
            i, kind = last[j]
            spans.append((ends[i], kind, ends[j]))
            j = i
        else:
            j -= 1
    return spans[::-1]


def find_spans(text: str, weights: dict[tuple[int, str], float]) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and the spans that the field adds to them."""
    base, added = pattern_spans(text), []
    if "@" in text or _DIGITS.search(text):
        at = 0
        for m in _ISLAND.finditer(text):
            while at < len(base) and max(e for _, _, e in base[at : at + 1]) <= m.start():
                at += 1
            near = []
            for s in base[at:]:
                if s[0] >= m.end():
                    break
                near.append(s)
            for start, kind, end in field_spans(m[0], weights):
                start, end = start + m.start(), end + m.start()
                if all(e <= start or s >= end for s, _, e in near):
                    added.append((start, kind, end))
    return base, added


def personal_data(docs: DataFrame) -> DataFrame:
    """Every row with its spans of personal data.

    Takes a ``text`` column; returns the other columns in a struct ``row``, ``text``, and
    ``base`` and ``added``: arrays of (kind, start, end) in code points, by start and then
    kind. A null text has none.
    """
    weights = trained_weights()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"] or [F.lit(0).alias("none")])
    spans = "array<struct<start:int,kind:int,end:int>>"

    def find(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        found = [find_spans(t, weights) for t in texts]
        named = [[[dict(zip(("start", "kind", "end"), s, strict=True)) for s in x] for x in both] for both in found]
        return {"row": rows.column("row"), "text": rows.column("text"), "base": [x for x, _ in named], "added": [x for _, x in named]}

    docs = docs.select(row.alias("row"), "text")
    return map_texts(docs, find, f"row {docs.schema['row'].dataType.simpleString()}, text string, base {spans}, added {spans}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, like ``<phone>``.

    Spans that overlap are replaced together, by the first one's kind.
    """
    found = personal_data(docs)
    spans = F.array_sort(F.concat("base", "added"))
    step = F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda done, s: F.struct(
            F.when(s["start"] < done["end"], done["text"]).otherwise(F.concat(
                done["text"], F.substring(F.col("text"), done["end"] + 1, s["start"] - done["end"]),
                F.lit("<"), _kind_name(s["kind"]), F.lit(">"),
            )).alias("text"),
            F.greatest(s["end"], done["end"]).alias("end"),
        ),
        lambda done: F.concat(done["text"], F.substring(F.col("text"), done["end"] + 1, F.length("text"))),
    )
    masked = F.when(F.size(spans) == 0, F.col("text")).otherwise(step)
    return found.select(*[masked.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _kind_name(kind: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", _kind_name(s["kind"]), s["start"], s["end"])), ",")


def _count_of(kind: int) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal data by kind in every document, and where it is.

    The counts and ``base_sha256`` cover the fixed patterns' matches; ``spans`` lists all.
    A null text has none, and repeated documents stay.
    """
    found = personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [_count_of(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select(
        F.col("row.doc_id").alias("doc_id"), *counts,
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("base", "added")).alias("spans"),
    )
