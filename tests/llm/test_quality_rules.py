import re

from odd_texts import made_up_texts

from tallyline.llm.quality_rules import REPEAT_WINDOW, STOP_WORDS, keep_good, measure


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + REPEAT_WINDOW]) for i in range(len(words) - REPEAT_WINDOW + 1)]
    repeated = {
        i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(REPEAT_WINDOW)
    }
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "one": 1, "n_words": len(words), "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_stop_words": sum(w.lower() in STOP_WORDS for w in words), "n_repeat_words": len(repeated),
    }


def test_measures_equal_plain_python(spark):
    texts = made_up_texts(80)
    phrase = "of the a b c d e f g h "
    texts += [phrase * 2, phrase * 7 + "x", "q " + phrase + "w " + phrase, "same " * 40, "#$ %& |\r\n|\r\n<a>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["measures"].asDict() for r in measure(docs).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_rules_keep_prose_and_reject_junk_and_keep_all_columns(spark):
    prose = "The cat sat on the mat and looked at the rain that fell from a dark sky in the early morning hours of May."
    rows = [(1, prose, "x"), (1, prose, "x"), (2, "## $$ %% && " * 30, "x"), (3, None, None), (4, "short", "x")]
    docs = spark.createDataFrame(rows, "words long, text string, measures_of string")
    assert keep_good(docs).collect() == [tuple(rows[0]), tuple(rows[1])]
    assert keep_good(docs.limit(0)).count() == 0
