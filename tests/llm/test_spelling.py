"""Words one edit apart against a comparison of all pairs."""

import random

import pytest

from ludoteca.llm import spelling
from ludoteca.llm.spelling import letter_runs, one_edit_apart, spelling_variants, vocabulary


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_index_finds_every_pair_one_edit_apart():
    draw = random.Random(1)
    for _ in range(60):
        letters, length = draw.choice(["ab", "abc", "abcdeé漢"]), draw.randint(1, 6)
        words = list({"".join(draw.choices(letters, k=length)) for _ in range(draw.randint(1, 40))})
        for other in {max(1, length - 1), length, length + 1}:
            asked = list({"".join(draw.choices(letters + "z", k=other)) for _ in range(30)})
            found = set(zip(*(side.tolist() for side in one_edit_apart(asked, words))))
            assert found == {(k, at) for k, a in enumerate(asked) for at, b in enumerate(words) if near(a, b)}


def expected(counts, times):
    """(word, form, root, n, n_near, form_n) from all pairs."""
    around = {word: [other for other in counts if near(word, other)] for word in counts}
    best = {word: min(others, key=lambda o: (-counts[o], o), default=None) for word, others in around.items()}
    form = {word: other if other and counts[other] >= times * counts[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(around[word]), counts.get(form[word])) for word, n in counts.items()}


@pytest.mark.parametrize("block", [30, 2_000_000])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    draw = random.Random(block)
    counts = {"".join(draw.choices("abé", k=draw.randint(1, 6))): 5 ** draw.randint(0, 6) for _ in range(150)} | {"x" * 400: 1, "x" * 401: 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(row) for row in spelling_variants(words).collect()} == expected(counts, 5)


def test_words_of_texts(spark):
    rows = [(1, "Straße STRASSE straße, the Éclair-éclair"), (2, None), (3, ""), (4, "Straße 漢字 a1b"), (4, "Straße 漢字 a1b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    runs = letter_runs(docs)
    assert sorted(row.run for row in runs.filter("id = 1").collect()) == ["strasse", "straße", "straße", "the", "Éclair", "éclair"]
    assert {tuple(row) for row in vocabulary(runs, min_length=6, min_count=2).collect()} == {("straße", 4)}
    assert spelling_variants(vocabulary(runs.filter("id = 2"))).collect() == []
