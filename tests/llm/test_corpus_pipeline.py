"""The whole pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from ledgerloom.llm.bpe import ChunkEncoder, tokenizer_definition


def test_stages_keep_columns_and_take_effect(spark, table, scratch):
    rows = [(i, f"the cat number {i} of {i * 7919} sat on table {i * 31} and the rain of day {i * 17} fell", "en", "a") for i in range(40)]
    rows += [(100, rows[0][1], "en", "a"), (101, None, "en", "a"), (102, "12 34", "en", "a"),
             # an invented credential
             (103, "le chat garde password=hunter2hunter2 dans la maison", "fr", "a")]
    docs = table(rows).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns, name
    got = {r.doc_id: list(r.ids) for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == {*range(40), 103}
    assert got[103] == ChunkEncoder(tokenizer_definition()).ids("le chat garde <secret> dans la maison").tolist()


def test_rows_that_share_an_id_are_judged_one_by_one(spark, table, scratch):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    docs = table([(7, text(3), None, None), (5, text(1), None, None), (5, text(2), None, None), (1, text(1), None, None),
                  (1, text(1), None, None), (2, text(3), None, None), (None, text(1), None, None)])
    got = corpus_pipeline.one_of_each_group(spark, docs, scratch).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, text(1)), (1, text(1)), (2, text(3)), (5, text(2))]
