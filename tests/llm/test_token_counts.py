"""Token counts against the library that the tokenizer file is for."""

import os
import random

import pytest

tokenizers = pytest.importorskip("tokenizers")
if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR names no tokenizers", allow_module_level=True)

from ludoteca.llm.token_counts import WordMachine, count_tokens, load_counter

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Invented texts with endings, capitals, marks and special strings in odd places.
TEXTS = ["", "  ", "don't we're 'tis I'LL 'S ''s .'s 'r 're", "ß ſ K İstanbul ΑΣ", "a<|startoftext|>b <|endoftext|>", "日本語 ½ 123",
         "👩‍👩‍👧", "é ñ", "a" * 3000, *("".join(random.Random(k).choices("abcdeinrst'é .,!0AB\n", k=80)) for k in range(400))]


def test_counts_equal_the_library(spark):
    tokenizer = tokenizers.Tokenizer.from_file(PATH)
    want = [(len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for t in TEXTS]
    docs = spark.createDataFrame([*enumerate(TEXTS), (len(TEXTS), None)], "doc_id long, text string")
    got = [(r.n_bytes, r.n_tokens) for r in count_tokens(docs, PATH).orderBy("doc_id").collect()]
    assert got == [*want, (0, 0)]


def test_long_texts_are_counted_whole():
    assert load_counter(PATH).count(["the cat " * 400_000]) == [800_000]


def test_arcs_and_paths_equal_merging_by_rank():
    # Made-up merges over two letters; every other set makes a token in two ways or before its halves.
    for seed in range(40):
        rng = random.Random(seed)
        parts, merges = ["a", "b"], []
        while len(merges) < 12:
            pair = (rng.choice(parts), rng.choice(parts))
            if pair not in merges and (seed % 2 or "".join(pair) not in parts):
                merges.append(pair)
                parts.append("".join(pair))
        machine = WordMachine({}, merges, "</w>")
        if not seed % 2:
            assert machine.ordered
            whole = [t for t in parts if machine.merged(t) == [t]]
            assert all(machine._stay_apart(a, b) == (machine.merged(a + b) == [a, b]) for a in whole for b in whole)
        words = ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(100)]
        assert [machine[w] for w in words] == [len(machine.merged(w[:-1] + machine.final[w[-1]])) for w in words]
