import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from odd_texts import made_up_texts
from tokenizers import Tokenizer

from tallyline.llm.packing import Plan, pack, token_pieces
from tallyline.llm.word_ids import WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def one_by_one(histogram):
    """Sequences that best fit uses when it places the pieces singly, longest first."""
    room, used = [0] * 4097, 0
    for length in sorted(histogram.elements(), reverse=True):
        at = next((r for r in range(length, 4097) if room[r]), None)
        if at is None:
            at, used = 4096, used + 1
        else:
            room[at] -= 1
        room[at - length] += 1
    return used


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once_without_gaps_in_few_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip(rng.lognormal(6, rng.uniform(0.5, 1.6), rng.integers(1, 30_000)), 1, 4096).astype(int)
    histogram = Counter(lengths.tolist()) + Counter({700: 5000 * (seed % 2)})
    plan = Plan(histogram)
    rows = plan.table().tolist()
    held, ranks = defaultdict(list), Counter()
    for (length, rank, first, offset), after in zip(rows, [*rows[1:], [None, 0]], strict=True):
        assert rank == ranks[length]
        count = (after[1] if after[0] == length else histogram[length]) - rank
        ranks[length] += count
        for k in range(count):
            held[first + k].append((offset, length))
    assert ranks == histogram
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(held) == plan.sequences <= one_by_one(histogram) * 1.005 + 1


def test_token_ids_equal_the_tokenizer_and_pieces_pack(spark):
    texts = [*made_up_texts(150), "It's 42 x　Y'LL don't ΑΣ ΣΑ. é İI <|endoftext|>", "a\x1cb !\x1d! c", "long text " * 6000]
    random.Random(1).shuffle(texts)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, part int")
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(pack(token_pieces(docs, PATH)).collect(), key=lambda r: (r["doc_id"], r["piece"])):
        own = np.frombuffer(r["ids"], "<u4").tolist()
        assert (r["start"], r["length"]) == (len(ids[r["doc_id"]]), len(own))
        ids[r["doc_id"]] += own
        sequences[r["sequence_id"]].append((r["offset"], len(own)))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 4096
    assert pack(token_pieces(docs.limit(0), PATH)).count() == 0


def test_ids_of_odd_white_space_and_joining_characters_are_the_tokenizers():
    texts = [
        "", "́a ́b", "a\x1cb c", "\x85x\xa0z", "ΑΣ Σ", "İ ﬁ ß", "don't 'LL x's 's", "a​b　c", "각 ᆨ", "﻿a ᠎x",
    ]  # made up for the test
    encode = Tokenizer.from_file(PATH).encode
    for text, ids in zip(texts, WordEncoder(PATH).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encode(text, add_special_tokens=False).ids
