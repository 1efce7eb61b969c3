"""The corpus pipeline on small tables made up for the tests, odd rows included."""

import random
from collections import Counter

import pytest

import corpus_pipeline

# Columns beyond the usual ones, named like those that the stages work with.
COLUMNS = "doc_id long, text string, lang string, source string, quality double, copy_no int, kept string, n_tokens string"


def text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(words))


def documents() -> list[tuple]:
    rng = random.Random(4)
    good = [text(rng, 60) for _ in range(300)]
    bad = [" ".join(word + "##" for word in text(rng, 60).split()) for _ in range(100)]
    words = good[1].split()
    copies = [good[0].replace(" ", "\n")] * 40 + [" ".join([*words[:-1], f"end{k}"]) for k in range(20)]
    odd = [None, "", " ", "one", text(rng, 30_000)]
    rows = [(k, t, None if k % 7 == 0 else "en", [None, "web", "web", "book"][k % 4], 0.5, k, "no", "x")
            for k, t in enumerate([*good, *bad, *copies, *odd])]
    return [*rows, rows[5], rows[5], (None, good[7], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(documents(), COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k < 300)) for k in range(0, 400, 2)] + [(None, 1), (4, None), (99_999, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_does_its_part(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    given = {row[0]: row for row in documents()}
    texts = {key: row[1] for key, row in given.items()}

    def ids(frame):
        assert frame.columns[: len(docs.columns)] == docs.columns
        rows = frame.select(*docs.columns).collect()
        assert all(tuple(row) == given[row.doc_id] for row in rows)
        return Counter(row.doc_id for row in rows)

    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality"](spark, docs, root)
    kept = ids(good)
    assert all(key in kept for key in range(300)) and not any(key in kept for key in range(300, 400))
    assert kept[5] == 3

    single = stages["exact duplicates"](spark, good, root)
    kept = ids(single)
    assert set(kept.values()) == {1} and None in kept
    bare = Counter("".join((texts[key] or "").split()) for key in kept if key is not None)
    assert set(bare.values()) == {1}

    apart = stages["near duplicates"](spark, single, root)
    near = ids(apart)
    assert set(kept) - set(near) == set(range(440, 460))

    mixed = stages["source mix"](spark, apart, root)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(near)
    assert ids(stages["batches"](spark, mixed, root)) == ids(mixed)


def test_different_texts_of_one_id_stay(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "another"), (1, "another"), (2, "one  text")], "doc_id long, text string")
    kept = dict(corpus_pipeline.STAGES)["exact duplicates"](spark, docs, "").collect()
    assert {"another"} < {r.text for r in kept} and len([r for r in kept if r.text == "another"]) == 1


def test_batches_hold_tokens_and_spread_copies(spark):
    rng = random.Random(6)
    rows = [(k, text(rng, 60)) for k in range(100) for _ in range(20)] + [(1000 + k, "書く" * 3000) for k in range(9)]
    packed = dict(corpus_pipeline.STAGES)["batches"](spark, spark.createDataFrame(rows, "doc_id long, text string"), "").toPandas()
    assert len(packed) == len(rows) and (packed[packed["doc_id"] >= 1000]["n_tokens"] >= 3000).all()
    sizes = packed.groupby(["padded_length", "batch"]).size().reset_index(name="n")
    assert ((sizes["n"] * sizes["padded_length"] <= 16_384) | (sizes["n"] == 1)).all()
    copies = packed[packed["doc_id"] < 100].drop_duplicates(["doc_id", "padded_length", "batch"])
    assert copies.groupby("doc_id").size().mean() > 5


def test_whole_run(spark, root):
    batches = corpus_pipeline.run(spark, root)
    assert 150 < batches.count() < 600
    assert batches.filter("doc_id between 300 and 399 or doc_id between 440 and 459").isEmpty()


def test_stages_of_an_empty_table(spark, root):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
