"""Token records, mixing, shards and the pipeline on small tables."""

import os
import zlib

import numpy as np
import pytest
from corpus import table, texts
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.mixing import mix_sources, temper
from salesmart.llm.records import WordTokenizer, frame, read_token_records, unframe, write_token_records
from salesmart.llm.runs import tokenizer_definition
from salesmart.llm.sharding import balanced_shards


def test_records_round_trip(spark):
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    rows = [r for r in texts(7) if r[0] is not None] + [(700, "a <|endoftext|> b"), (701, "don't  stop \n\n now"), (702, " lead and trail ")]
    got = read_token_records(write_token_records(table(spark, rows), tokenizer_definition(), end=2, partitions=5)).orderBy("start").collect()
    ordered, at = sorted(rows, key=lambda r: r[0]), 0
    assert [r.doc_id for r in got] == [r[0] for r in ordered]
    texts_by_id = dict(ordered)
    for r in got:
        ids = tokenizer.encode(texts_by_id[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)
    assert read_token_records(write_token_records(table(spark, []), tokenizer_definition(), end=2)).count() == 0


def test_damage_is_noticed():
    record = frame(b"some ids")
    assert unframe(record) == b"some ids"
    for i in range(len(record)):  # deliberately corrupted in every place
        with pytest.raises(ValueError):
            unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:])


def test_sources_get_their_weights(spark):
    rows = [(i, "word " * (i % 9), "big" if i % 10 < 8 else None if i % 10 == 8 else "small") for i in range(20_000)]
    docs = table(spark, rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, max_repeats=3.0).select("doc_id", "source", "mix_epoch", "mix_order").collect()
    count = lambda s: sum(r.source == s for r in mixed)
    assert {r.doc_id for r in mixed} == set(range(20_000)) and count("big") == 16_000
    assert all(abs(count(s) - 6000) < 120 for s in (None, "small"))
    start = [r.source for r in sorted(mixed, key=lambda r: r.mix_order)[:4000]]
    assert abs(start.count("big") / 4000 - 16 / 28) < 0.06
    thin = mix_sources(docs, entropy=0.95, budget=30_000)
    assert abs(thin.agg(F.sum(F.regexp_count("text", F.lit("word")) + 1)).first()[0] - 30_000) < 1500
    assert mix_sources(docs.limit(0), max_repeats=2.0).count() == 0
    shares = spark.createDataFrame([(0.9,), (0.1,)], "share double")
    assert abs(9 ** (1 - temper(shares, max_repeats=3.0)) - 3) < 0.01


def test_shards_are_contiguous_and_even(spark):
    rows = texts(8)
    got = balanced_shards(table(spark, rows), 4, partitions=3).collect()
    size = lambda t: len((t or "").encode()) + 1
    assert sorted(str((r.doc_id, r.size, r.text_crc32)) for r in got) == sorted(str((i, size(t), zlib.crc32((t or "").encode()))) for i, t in rows)
    ordered = [r for s in range(4) for r in sorted((r for r in got if r.shard == s), key=lambda r: r.slot)]
    assert [r.doc_id or 0 for r in ordered] == sorted(i or 0 for i, _ in rows)
    for s in range(4):
        own = [r for r in got if r.shard == s]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(size(t) for _, t in rows) / 4) <= max(size(t) for _, t in rows)
    assert balanced_shards(table(spark, []), 4).count() == 0


def test_pipeline_stages(spark):
    import corpus_pipeline
    data = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data)
        assert kept.columns == docs.columns, name
    index = corpus_pipeline.run(spark, data)
    assert 0 < index.select("doc_id").distinct().count() < docs.count()


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    import corpus_pipeline
    text = lambda *changed: " ".join(f"{'x' if i in changed else 'w'}{i}" for i in range(60))
    docs = table(spark, [(1, text()), (2, text(30)), (3, text(20, 40))])  # 51 of 61 shingles in common, then 46 of 66
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_pipeline_writes_records_in_mixed_order(spark):
    import corpus_pipeline
    docs = table(spark, [(i // 2, f"text {i // 2}") for i in range(800)])
    ids = [r.doc_id for r in corpus_pipeline.write_tokens(spark, docs, "").orderBy("part", "before").collect()]
    assert sorted(ids) == [i // 2 for i in range(800)]
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 20 and 150 < np.mean(ids[:400]) < 250


def test_new_words_are_encoded_many_at_a_time():
    """Distinct words, odd spaces among them, cost few calls for single texts and keep their own ids."""
    tokenizer, sizes = WordTokenizer(tokenizer_definition()), []
    plain = tokenizer.tokenizer

    class Counted:
        def __getattr__(self, name):
            return getattr(plain, name)

        def encode_batch_fast(self, texts, add_special_tokens):
            sizes.append(len(texts))
            return plain.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    tokenizer.tokenizer = Counted()
    texts = [" ".join(f"w{i}x," for i in range(5000)), "two  spaces \n and\u00a0one at \u0120 the end ", "", " ", "a\n b  \t c"]
    ids, ends = tokenizer.encode(texts, 2)
    expected = [plain.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert ids.tolist() == sum(expected, []) and np.diff(ends, prepend=0).tolist() == [len(e) for e in expected]
    assert sum(sizes) < 50


def test_tokenizer_gives_the_same_ids_whatever_it_remembers():
    definition = tokenizer_definition()
    plain = Tokenizer.from_str(definition)
    texts = ["one two two", "", " ", "two  one", "é two é one", "once two"]
    for limit in (0, 1, 100):
        tokenizer = WordTokenizer(definition, limit)
        for _ in range(3):
            ids, ends = tokenizer.encode(texts, 2)
            expected = [plain.encode(t, add_special_tokens=False).ids + [2] for t in texts]
            assert ids.tolist() == sum(expected, []) and np.diff(ends, prepend=0).tolist() == [len(e) for e in expected]


def test_pipeline_takes_columns_of_any_name(spark):
    import corpus_pipeline
    data = f"{os.environ['TEST_DATA_DIR']}/odd"
    names = ("reads", "whole", "n_hit", "quality_score", "mix_source", "row", "tokens", "items")
    docs = spark.read.parquet(f"{data}/documents.parquet").withColumns({n: F.lit(i) for i, n in enumerate(names)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data)
        assert kept.columns == docs.columns and set(kept.select(*names).distinct().collect()) == {tuple(range(len(names)))}, name
    assert corpus_pipeline.write_tokens(spark, docs, data).count() == docs.count()
