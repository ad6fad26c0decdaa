import random
import time

from tallyline.llm.url_filters import ALLOW, BLOCK, RULES, build_trie, judge_urls, longest_rule

URLS = {
    "http://Example.ORG/es/1?x#y": ("example.org", "/es/1", "example.org/es/", BLOCK),
    "http://a.example.org/en/12": ("a.example.org", "/en/12", "example.org/en/1", BLOCK),
    "https://a.org": ("a.org", "", None, ALLOW),
    "x://a.org/?q=/es/": ("a.org", "/", "org/", ALLOW),
    "x://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "x://b.com/de/\n/a://c": ("b.com", "/de/\n/a://c", "com/de/", BLOCK),
    "b.com/de/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
    "://#/": ("", "", None, ALLOW),
}


def test_urls_and_their_rules(spark):
    pages = spark.createDataFrame([(u, "kept") for u in URLS], "url string, rule string")
    got = judge_urls(pages).collect()
    assert {r["url"]: tuple(r["judged"]) for r in got} == URLS
    assert {r["rule"] for r in got} == {"kept"}


def test_trie_finds_the_longest_rule_of_all():
    rng = random.Random(5)
    host = lambda: ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
    path = lambda: rng.choice(["", "/"]) and "/" + "".join(rng.choices(["a", "b", "/"], k=rng.randint(0, 5)))
    rules = [(rng.choice([ALLOW, BLOCK]), host(), path()) for _ in range(60)] + list(RULES)
    trie = build_trie(rules)
    for _ in range(3000):
        h, p = host(), path()
        fits = [
            (len(rh + rp), verdict == BLOCK, rh + rp, verdict)
            for verdict, rh, rp in rules if ("." + h).endswith("." + rh) and p.startswith(rp)
        ]
        assert longest_rule(trie, h, p) == (max(fits)[2:] if fits else (None, None))


def test_long_paths_take_no_quadratic_time():
    trie, began = build_trie(RULES), time.process_time()
    for path in ("/" + "x" * 1_000_000, "/en/1" + "x" * 1_000_000, "/x" * 300_000):
        assert longest_rule(trie, "a.org", path) == ("org/", ALLOW)
    assert time.process_time() - began < 5
