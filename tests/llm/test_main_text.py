"""Main text of web pages, on made-up pages: every part around the articles is invented."""

import random
import re
from html.parser import HTMLParser

import numpy as np
import pytest

from tidelake.llm import main_text
from tidelake.llm.page_layouts import make_page

WORDS = "the river rose over night and left boats on both banks while people slept until morning came".split()
LINES = [" ".join(random.Random(i).choices(WORDS, k=1 + i % 40)).capitalize() + "." for i in range(300)]


@pytest.fixture(scope="module")
def net():
    return main_text.train(LINES)


class PlainText(HTMLParser):
    """All text of a page outside of scripts, styles and titles."""

    def __init__(self, source):
        super().__init__()
        self.found, self.hidden = [], False
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.hidden = False

    def handle_data(self, data):
        self.found.append("" if self.hidden else data)


def test_blocks_hold_all_text_once():
    rng = random.Random(3)
    odd = "<script>a('</p><b>')</script><!-- <p>no</p> --><p title='a>b' id=x>5 &lt; 6 &amp;amp; &copy;<br>é</p><style>p{}</style>"
    for _ in range(200):
        source = make_page(rng, LINES)[0] + odd
        blocks = [text for text, *_ in main_text.page_blocks(source, main_text.Path({}))]
        assert "".join("".join(blocks).split()) == "".join("".join(PlainText(source).found).split())
        assert blocks[-1] == "5 < 6 &amp; © é"


def test_blocks_of_unfinished_markup():
    def texts(source):
        return [text for text, *_ in main_text.page_blocks(source, main_text.Path({}))]

    assert texts("a <b>b</i> c<p>d<p>e</div></p>f<li>g<li>h") == ["a b c", "d", "e", "f", "g", "h"]
    assert texts("a<!-- b <p>c") == texts("a<script>b") == texts('a<p class="b') == ["a"]
    assert texts("1 < 2 <3") == ["1 < 2 <3"]
    deep = "<div>" * 50_000 + "x" + "</p></div>" * 50_000
    assert texts(deep) == ["x"]


def test_labels_of_unseen_pages(net):
    rng, root, right, blocks = random.Random(11), main_text.Path(net.names), 0, 0
    for _ in range(300):
        source, article = make_page(rng, LINES)
        found = main_text.page_blocks(source, root)
        if found:
            kept = net.probability(main_text.described(found).__getitem__, np.array([len(found)])) > 0.5
            right += sum(k == any(a <= at < b for a, b in article) for k, (*_, at) in zip(kept, found))
            blocks += len(found)
    assert right / blocks > 0.995


PAGE = """<!doctype html><html><head><title>T</title><style>x</style></head><body><header><a href=/>Home</a></header>
<div class="cookie-notice"><p>We use cookies.</p></div><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
<div id="content"><h1>The  river</h1><p>It rose &amp; fell.\n Twice.<p>Boats</p><div class="ad">Buy boats now!</div><p>People slept.</p></div>
<aside><h3>Related</h3><p>Another river rose over night.</p></aside><form><label>Search</label><button>Go</button></form>
<section class="comments"><h2>2 comments</h2><div class="comment"><p>I saw the boats on both banks.</p></div></section>
<footer>&copy; River news</footer></body></html>"""
TEXT = "The river\nIt rose & fell. Twice.\nBoats\nPeople slept."


def test_pages_of_every_kind(spark, net):
    rows = [(1, PAGE), (1, PAGE), (2, None), (3, ""), (None, "<p>Only this.</p>"), (4, "<nav><a href=/>Home</a></nav>"), (5, "plain text")]
    pages = spark.createDataFrame([(*r, "clash", 7) for r in rows], "page_id long, html string, text string, _text int")
    found = main_text.with_main_text(pages, net)
    assert found.columns == ["page_id", "_text", "text"]
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, "Only this."), (1, TEXT), (1, TEXT), (2, ""), (3, ""), (4, ""), (5, "plain text")]
    assert main_text.with_main_text(pages.limit(0), net).collect() == []


def test_long_pages_are_read_in_parts_with_the_same_result(net, monkeypatch):
    body = "".join(f"<p>{x}</p><div class=ad>{x}</div>" for x in LINES)
    pages = [PAGE, f"<nav>{LINES[0]}</nav><article>{body}</article>", "<p>x"]
    whole = main_text.main_texts(pages, net)
    assert whole[1].split("\n") == LINES
    monkeypatch.setattr(main_text, "BLOCKS_AT_ONCE", 50)
    assert main_text.main_texts(pages, net) == whole


def test_training_without_any_page(spark):
    empty = spark.createDataFrame([(None,)], "html string")
    assert re.search("river", main_text.main_texts([PAGE], main_text.train_on_pages(empty))[0])
