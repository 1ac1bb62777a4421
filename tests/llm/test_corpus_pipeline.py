"""Steps of the corpus pipeline on rows that the tests build."""

import json

import corpus_pipeline
from riverbed.llm.word_split import tokenizer_spec
from tests.llm.test_documents import frame


def test_the_last_step_decodes_what_it_encodes(spark):
    tokens = {i: t for t, i in json.loads(tokenizer_spec(spark))["model"]["vocab"].items()}
    rows = corpus_pipeline.encode(spark, frame(spark, [(1, "The cat sat, unbelievably"), (2, None)]), "").orderBy("doc_id").collect()
    assert rows[0].n_tokens == len(rows[0].token_ids) > 4 and rows[1].decoded == ""
    assert rows[0].decoded == " ".join(tokens[i] for i in rows[0].token_ids)


def test_repeated_rows_stay_once_after_near_duplicates(spark):
    text = "one two three four five six"
    docs = frame(spark, [(1, text), (1, text), (1, "other"), (2, text), (None, "z"), (None, "z"), (3, None), (3, None)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "z"), (1, text), (1, "other"), (3, "")]
