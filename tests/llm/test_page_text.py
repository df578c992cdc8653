"""Main text of pages made up for the tests, and the tree model against all labellings."""

import itertools

import numpy as np
import pytest

from shelfrank.llm import page_text

WORDS = "the quiet river carried small boats past the old mill. people waved, and nobody hurried at all"


def _page(k, body):
    menu = "".join(f'<li><a href="/{i}">entry {i}</a></li>' for i in range(5))
    return f"""<!DOCTYPE html><html><head><title>Title {k}</title><script>var t="</p>"; if (a < b) {{}}</script></head>
    <body><nav><ul>{menu}</ul></nav><div class="ad">Buy the best {k} things today.</div>{body}
    <footer>&copy; {k} someone. All rights reserved.</footer></body></html>"""


@pytest.fixture(scope="module")
def model(spark):
    bodies = [f"<article><h1>Heading {k}</h1>" + f"<p>{WORDS} {k}.</p><p>Yes.</p>" * (k % 5 + 1) + "</article>" for k in range(60)]
    pages = spark.createDataFrame([(k, _page(k, b)) for k, b in enumerate(bodies)], "page_id long, html string")
    return page_text.train_pages(pages)


def _texts(spark, model, pages):
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    return [r.t.text for r in sorted(table.select("page_id", page_text.main_text(table.html, model).alias("t")).collect())]


def test_articles_of_many_layouts(spark, model):
    prose = f"{WORDS[0].upper()}{WORDS[1:]}."
    two = f"<p>{prose}</p><p>Short.</p>"
    expected = f"{prose} Short."
    layouts = [
        f"<article>{two}</article>",
        f"<main><div><div>{two}</div></div></main>",
        f'<div class="post-content">{two}</div>',
        f"<article>{two}<aside class='related'><p>{prose}</p></aside></article>",
        f"<article>{two}<section id=comments><div><p>{prose} I agree!</p></div></section></article>",
        f'<div id="cookieNotice"><p>{prose}</p></div><article>{two}</article><form><p>{prose}</p><input name=x></form>',
        f"<header><p>{prose}</p></header><article>{two}</article><div class=sidebar><p>{prose}</p></div>",
        f"<article><p>{prose}<p>Short.</article>",  # paragraphs without end tags
        f"<div><div>{two}</div></div>",  # nothing names the main text
        f"<ARTICLE><P>{prose}</B></P><div><b>Short.<br></div></ARTICLE>",
    ]
    assert _texts(spark, model, [_page(1, body) for body in layouts]) == [expected] * len(layouts)


def test_text_is_kept_whole(spark, model):
    body = """<article><h1>A &amp; B</h1><p>One&nbsp;two
      <b>th</b>ree &lt;p&gt; &#233; 3 < 4.<br>Next<!-- not this --> line.</p><ul><li><a href="x">Link</a></li><li>last</li></ul>
      <p title="a > b">End.</p><style>p {}</style></article>"""
    assert _texts(spark, model, [_page(1, body)]) == ["A & B One two three <p> é 3 < 4. Next line. Link last End."]


def test_odd_pages(spark, model):
    deep = "<div>" * 3000 + f"<article><p>{WORDS}.</p>"
    pages = [None, "", " \n", "<", "<!--", "<p", "</p></p>", "<script>x", deep, "<article><p>" + "word " * 200_000 + ".</p></article>"]
    found = _texts(spark, model, pages)
    assert found[:4] == ["", "", "", found[3]] and found[4:8] == [""] * 4
    assert found[8] == f"{WORDS}." and len(found[9]) == 1_000_001
    empty = spark.createDataFrame([], "page_id long, html string")
    assert (page_text.train_pages(empty).weights == page_text.PageModel().weights).all()


def test_messages_give_exact_marginals():
    rng = np.random.default_rng(1)
    parent, depth = np.array([-1, 0, 0, 1, 1, 2, -1, 6]), np.array([0, 1, 1, 2, 2, 2, 0, 1])
    features, kind = rng.normal(size=(8, len(page_text.FEATURES))), rng.integers(0, 4, 8)
    model = page_text.PageModel()
    content, pairs = model.marginals(parent, depth, features, kind)
    total, one, both = 0.0, np.zeros(8), np.zeros((8, 2, 2))
    for states in itertools.product((0, 1), repeat=8):
        y = np.array(states)
        score = (features @ model.weights) @ y
        score += sum(model.coupling[kind[i], y[p], y[i]] for i, p in enumerate(parent) if p >= 0)
        weight = np.exp(score)
        total += weight
        one += weight * y
        for i, p in enumerate(parent):
            if p >= 0:
                both[i, y[p], y[i]] += weight
    assert np.allclose(content, one / total) and np.allclose(pairs, both / total)
