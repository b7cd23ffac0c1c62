import itertools
import time

import numpy as np
import pytest

from ledgerloom.llm.main_text import BlockField, extract_main_text, fit_blocks, labelled_pages, main_text, read_blocks


@pytest.fixture(scope="module")
def field():
    return fit_blocks(labelled_pages())


def test_made_up_pages_are_labelled_right(field):
    right = total = 0
    for page, labels in labelled_pages(200, seed=77):
        blocks = read_blocks(page)
        assert len(blocks) == len(labels)
        wanted = "\n".join(text for (text, _, _), label in zip(blocks, labels) if label)
        right, total = right + (main_text(page, field) == wanted), total + 1
    assert right / total > 0.9


def test_only_the_article_is_left(field):
    page = """<!DOCTYPE html><html><head><title>Tea &amp; cake</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- ad <p>no</p> --><div class="ad">Buy now.</div><article><h1>Tea &amp;
    cake</h1><p><b>Boil&nbsp;the   water.<br>Wait a little while, then pour it over the leaves.<p>Drink<b>ing</b> it is &lt;easy&gt;.</p>
    <div class="comments"><p>First!</p></div></article><aside>See also this.</aside><footer>&copy; Us.</footer>"""
    assert main_text(page, field) == "Tea & cake\nBoil the water. Wait a little while, then pour it over the leaves.\nDrinking it is <easy>."


def test_self_closed_icons_hide_no_text(field):
    article = "<article><h1>Tea</h1><p>Boil the water, then pour it over the leaves.</p></article>"
    for icon in ("<svg/>", '<svg class="icon" data-x="a=b"/>', "<svg class=icon />", "<SVG hidden/>", "<svg width=9/><path/></svg>", "<svg><text>no</text></svg>"):
        assert main_text(f"<body>{icon}{article}{icon}", field) == "Tea\nBoil the water, then pour it over the leaves.", icon


def test_odd_pages_have_defined_results(spark, field):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p"), (4, "u", "<article><p>Só, this is one sentence.</article>"), (4, "u", "<script>x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 text"), field).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [(1, "", 0), (2, "", 0), (3, "", 0), (4, "", 0), (4, "Só, this is one sentence.", 25)]


@pytest.mark.parametrize("frame", ['html class="cookie-accepted"', 'body class="has-menu"', 'div id="with-header"', 'form id="aspnetForm"'])
def test_the_article_stays_whatever_its_frame_is_called(field, frame):
    article = "<article><h1>Tea</h1><p>Boil the water, then pour it over the leaves.</p><p>Drink it.</p></article>"
    page = f"<{frame}><nav><a href=x>Home</a></nav>{article}<div class='comments'><p>First!</p></div><footer>Us</footer></{frame.split()[0]}>"
    assert main_text(page, field) == "Tea\nBoil the water, then pour it over the leaves.\nDrink it."


def test_decoding_finds_the_best_of_all_labellings():
    model, random = BlockField(), np.random.default_rng(4)
    for _ in range(30):
        model.look, model.pair = random.normal(size=model.look.shape), random.normal(size=(2, 2))
        features = random.integers(0, 2, (7, len(model.look)))
        power = features @ model.look
        worth = lambda labels: sum(power[i, label] for i, label in enumerate(labels)) + sum(model.pair[a, b] for a, b in zip(labels, labels[1:]))
        assert model.decode(features) == list(max(itertools.product((0, 1), repeat=7), key=worth))


def test_stray_tags_take_seconds():
    began = time.monotonic()
    assert len(read_blocks("<div>" * 100_000 + "x" + "</p></span>" * 100_000 + "<!" * 100_000)) == 1
    assert time.monotonic() - began < 20
