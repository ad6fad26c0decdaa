import hashlib
import re

from odd_texts import made_up_texts

from tallyline.llm.personal_data import (
    KINDS, document_personal_data, find_spans, luhn, made_up_islands, mask_personal_data, pattern_spans, trained_weights,
)

# Numbers and addresses in this file are made up for the tests.
PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == 0
                or (kind == 1 and all(float(p) <= 255 for p in m[0].split(".")))
                or (kind == 2 and 14 <= len(digits) <= 19 and luhn(digits))
                or (kind == 3 and 10 <= len(digits) <= 15)
            ):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_patterns_equal_plain_search():
    texts = [t or "" for t in made_up_texts(40)] + [t for t, _ in made_up_islands(1500, seed=2)]
    texts += [
        "@b.c@d.e a@b.c@d.e x@y z@@q.r", "1.2.3.4.5.6.7.8 001.002.3.0255 999.1.1.1.2.3.4", "+1 +2 (345) 678-9012 ).",
        "a%b+c@d-.e.-f..g", "4539 1488 0343 6467 4539148803436467 1", "é1@ü.de a@b.é", "+49 30 1234567 .", "9" * 300,
        "0" * 5000 + ".1.1.1", "1.1.1." + "0" * 5000 + "7",
    ]
    for text in texts:
        assert pattern_spans(text) == plain(text), text


def test_long_runs_take_no_quadratic_time():
    for run in ("a" * 300_000, "1" * 300_000, "a.b@" * 50_000, "1." * 100_000, "+1 " * 100_000):
        pattern_spans(run)


def test_field_finds_held_out_spans_and_leaves_other_numbers():
    weights, right, wrong, total = trained_weights(), 0, 0, 0
    for text, spans in made_up_islands(800, seed=99):
        base, added = find_spans(f"word {text} word", weights)
        found = {(s - 5, k, e - 5) for s, k, e in base + added}
        right, total, wrong = right + len(found & set(spans)), total + len(spans), wrong + len(found - set(spans))
    assert right >= 0.95 * total
    assert wrong <= 0.05 * total


def test_mask_replaces_spans_only(spark):
    rows = [
        (1, "é Mail a.b@c.example.com, or +1 (555) 555-0100!"), (2, "Clean 2024 text."), (3, None), (4, ""),
        (5, "10.0.0.1"), (5, "10.0.0.1"),
    ]
    docs = spark.createDataFrame(rows, "row int, text string")
    got = sorted(map(tuple, mask_personal_data(docs).collect()), key=str)
    assert got == [(1, "é Mail <email>, or <phone>!"), (2, "Clean 2024 text."), (3, None), (4, ""), (5, "<ip>"), (5, "<ip>")]
    assert mask_personal_data(docs.limit(0)).count() == 0
    assert KINDS[0] == "email"


def test_document_counts_follow_the_kinds(spark, tmp_path):
    texts = made_up_texts(40) + [" and ".join(t for t, _ in made_up_islands(6, seed=k)) for k in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    seen = set()
    for k, text in enumerate(texts):
        spans = plain(text or "")
        counts = [sum(kind == n for _, kind, _ in spans) for n in range(4)]
        assert [rows[k][f"n_{name}"] for name in KINDS] == counts
        listed = ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)
        assert rows[k]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(rows[k]["spans"].split(","))
        seen.add(tuple(counts))
    assert len(seen) > 4
