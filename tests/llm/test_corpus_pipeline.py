"""Stages of the corpus pipeline, and the whole of it, on small rows made up for the tests."""

import os
import random

import pytest
import tiktoken

import corpus_pipeline
from shelfrank.llm import bpe

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, language string"
SYLLABLES = {"en": ["th", "ing", "er", "wh"], "de": ["sch", "ung", "ver", "ö"]}


def _prose(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def _docs(spark, rows):
    """Documents with an extra column whose name the stages might use themselves."""
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "extra") for i, t, lang, s in rows], COLUMNS)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    rows = [(i, f"menu of the site\n{_prose(rng, 'en' if i % 2 else 'de')}", ("de", "en")[i % 2], "a.org") for i in range(60)]
    item = " ".join(f"q{k}" for k in range(40))
    rows += [(100, rows[3][1] + " more", "en", "b.org"), (101, f"{_prose(rng, 'en')} {item}", "en", "b.org")]
    rows += [(102, None, "en", "b.org"), (103, "", "de", "b.org"), (104, "12345 67", "en", "b.org"), (105, _prose(rng, "de"), None, None)]
    return rows, item


def test_texts_without_language_go_and_missing_labels_are_filled(spark, corpus):
    docs = _docs(spark, corpus[0])
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.schema == docs.schema
    kept = {r.doc_id: r for r in found.collect()}
    assert set(kept) == {r[0] for r in corpus[0]} - {102, 103, 104}
    assert kept[105].lang == "de" and all(r.language == "extra" for r in kept.values())


def test_boilerplate_lines_go(spark, corpus):
    found = {r.doc_id: r for r in corpus_pipeline.drop_boilerplate(spark, _docs(spark, corpus[0]), "").collect()}
    assert len(found) == len(corpus[0])
    assert found[5].text == corpus[0][5][1].split("\n")[1] and found[5].n_chars == len(found[5].text)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    text, other = (" ".join(f"{k}{i}" for i in range(30)) for k in "ab")
    rows = [(1, text, "en", "x"), (1, text, "en", "x"), (2, text, "en", "y"), (3, other, "en", "x"), (3, other, "en", "x")]
    docs = _docs(spark, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r[:4] for r in map(tuple, kept.collect())) == [rows[0], rows[3]]


def test_token_ids_and_decoded_texts(spark, corpus):
    ranks = bpe.read_ranks(bpe.default_ranks())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {i: t or "" for i, t, _, _ in corpus[0]}
    for row in corpus_pipeline.encode(spark, _docs(spark, corpus[0]), "").collect():
        ids = library.encode_ordinary(texts[row.doc_id])
        assert (row.text, row.n_tokens) == (texts[row.doc_id], len(ids))
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_whole_run(spark, corpus, tmp_path):
    rows, item = corpus
    _docs(spark, rows).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Left out: a near copy, a text with a benchmark item, and three texts in no language.
    assert set(found) == {r[0] for r in rows} - {100, 101, 102, 103, 104}
    assert found[5] == rows[5][1].split("\n")[1] and found[105] == rows[-1][1]
