import os
import random

from odd_texts import made_up_texts
from tokenizers import Tokenizer

from tallyline.llm.token_counts import TokenCounter, TokenTree, count_edited_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PLAIN = Tokenizer.from_file(PATH)
PLAIN.encode_special_tokens = True


def tokens(text):
    return len(PLAIN.encode(text, add_special_tokens=False).ids)


def test_counts_equal_encoding_the_whole_text_after_each_edit():
    rng, counter = random.Random(4), TokenCounter(PATH)
    inserts = ["", " ", "\n\n ", "x", " new words here ", "'s", "é\x1c!", "!!  ", "  ", "　a"]
    for text in made_up_texts(60):
        tree, text = TokenTree(text or "", counter), text or ""
        assert tree.tokens[1] == tokens(text)
        for _ in range(25):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 2, 9, 400]))
            new = rng.choice(inserts)
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert (tree.text, tree.chars[1], tree.tokens[1]) == (text, len(text), tokens(text))


def test_edits_of_a_long_text_encode_a_small_part():
    tree = TokenTree("some words of a text " * 5000, TokenCounter(PATH))
    for at in (10, 50_000, 99_999):
        tree.replace(at, at + 3, "new")
    assert 0 < tree.encoded < 3_000


def test_odd_rows(spark):
    rows = [
        (1, None, None), (2, "a b", [(0, 1, "xy z")]), (3, "", [(5, 9, "new")]), (4, "a b", [None, (None, None, None), (1, 99, None)]),
        (2, "a b", [(0, 1, "xy z")]),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    got = {(r["doc_id"], r["n_tokens"], r["n_tokens_edited"], r["n_chars_edited"]) for r in count_edited_tokens(docs, PATH).collect()}
    assert got == {(1, 0, 0, 0), (2, 2, tokens("xy z b"), 6), (3, 0, 1, 3), (4, 2, 1, 1)}
    assert count_edited_tokens(docs.limit(0), PATH).count() == 0
