"""Fill-in-the-middle examples against plain Python on small rows made up for the tests."""

import random
import re
from hashlib import sha256

from shelfrank.llm import infilling

ROWS = "doc_id long, text string, frames string, n string"


def _expected(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    key = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(key[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    p, m, s = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    if h4 % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_equal_plain_python(spark):
    rng = random.Random(5)
    line = lambda: "".join(rng.choice("aé<P\r\t ☃") for _ in range(rng.randint(0, 30)))
    texts = ["\n".join(line() for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += [None, "", "\n", "\n\n\n", "one", "<", "<S\n>", "has <M> in it\nand more", "x" * 50_000, "long line é\n" * 20_000]
    rows = [*enumerate(texts), (None, "without\nan\nid\n"), (3, texts[3])]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], ROWS)
    # Frames of 40 bytes make most texts span several, so that cuts fall within and between them.
    for size in (40, infilling.FRAME_BYTES):
        examples = infilling.fill_in_middle(infilling.frame_texts(docs, frame_bytes=size))
        found = [tuple(r) for r in infilling.example_texts(examples).collect()]
        key = lambda r: (r[0] is None, r[0] or 0)
        assert sorted(found, key=key) == sorted([(i, *_expected(i, t or "")) for i, t in rows], key=key)
        digests = sorted((r.output_sha256, r.restored_sha256) for r in infilling.example_digests(examples).collect())
        plain = [(_expected(i, t or "")[-1], t or "") for i, t in rows]
        assert digests == sorted(tuple(sha256(x.encode()).hexdigest() for x in pair) for pair in plain)


def test_whole_frames_pass_unopened(spark):
    docs = spark.createDataFrame([(i, "".join(f"line {k}\n" for k in range(900)), "", "") for i in range(9)], ROWS)
    framed = infilling.frame_texts(docs, frame_bytes=100)
    stored = {bytes(f.data) for r in framed.collect() for f in r.frames}
    for row in infilling.fill_in_middle(framed).collect():
        assert sum(bytes(f) not in stored for f in row.frames) <= 3 + 4  # the markers and both sides of each cut


def test_share_of_texts_that_are_cut(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc\n", "", "") for i in range(500)], ROWS)
    forms = [r.form for r in infilling.fill_in_middle(infilling.frame_texts(docs), percent=40).collect()]
    assert 250 < forms.count("plain") < 350
    assert infilling.fill_in_middle(infilling.frame_texts(docs.where("false"))).count() == 0
