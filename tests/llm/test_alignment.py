"""Token alignment against both tokenizers run over whole texts, on small rows made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import pytest

from shelfrank.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _grouped(a, b, text):
    """Groups of one text, byte by byte; none if a tokenizer does not keep its bytes."""
    if not text:
        return []
    whole = (" " + text).encode()
    sides = []
    for side in (a, b):
        ids = side.encode([" " + text])[0]
        tokens = [side.decode([i]) for i in ids]
        if b"".join(tokens) != whole:
            return []
        ends, at = {}, 0
        for i, token in zip(ids, tokens, strict=True):
            at += len(token)
            ends[at] = i
        sides.append(ends)
    groups, own = [], ([], [])
    for at in range(1, len(whole) + 1):
        for ids, ends in zip(own, sides, strict=True):
            ids += [ends[at]] if at in ends else []
        if at in sides[0] and at in sides[1]:
            groups.append(own)
            own = ([], [])
    return groups


def _expected(a, b, texts):
    all_groups = [_grouped(a, b, t) for t in texts]
    counts = Counter()
    for groups in all_groups:
        counts.update({(x, y) for xs, ys in groups for x in xs for y in ys})
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    for groups in all_groups:
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        yield (
            sum(len(xs) for xs, _ in groups),
            sum(len(ys) for _, ys in groups),
            len(groups),
            len(links),
            ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups),
            sum(counts[pair] == most[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
        )


def test_alignment_equals_whole_texts(spark, files):
    rng = random.Random(2)
    parts = ["the ", "Straße", "über-", "123", " 45.6", "\n", "\n ", "  ", "\t", "don't", "naïve", "☃", "日本語", " ", "<0x0A>", "\x1c ", "aab" * 9]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " ", "\n", "x", "a  b \n c \n", "<|endoftext|> and <s> </s>", "with ▁ the mark", "▁", "ﬁ ligature"]
    texts += [texts[0], "ab" * 3000, "word " * 5000]
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n long, block string")
    with open(files[0], "rb") as one, open(files[1], "rb") as two:
        expected = list(_expected(alignment.byte_level_side(one.read()), alignment.piece_side(two.read()), texts))
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(docs.repartition(5), *files).collect()}
    assert [found[i] for i in range(len(texts))] == expected
    assert found[texts.index("▁")] == (0, 0, 0, 0, "", 0, 0)


def test_no_texts(spark, files):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    found = alignment.align_tokens(docs, *files, digest=True).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(0, 0, 0, 0, "", 0, 0)] * 2
    assert alignment.align_tokens(docs.where("false"), *files).count() == 0


def test_no_file_holds_two_blocks(spark, files, monkeypatch):
    """Else a task of the second pass would take all blocks that one task wrote into memory at once."""
    tables, stored = [], alignment.stored
    monkeypatch.setattr(alignment, "stored", lambda *args, **options: tables.append(stored(*args, **options)) or tables[-1])
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 100)
    docs = spark.createDataFrame([(i, "some words " * 8) for i in range(10)], "doc_id long, text string").coalesce(1)
    assert alignment.align_tokens(docs, *files).count() == 10
    assert len(tables[0].inputFiles()) == tables[0].count() > 5
