"""The block labeller and the extraction of main texts."""

import re
import tracemalloc

import numpy as np
import pytest

from affinity.llm import main_text
from affinity.llm.lstm import BiLstm

# Made-up pages. The first layout trains the labeller, the second one it has not seen.
SENTENCES = [f"Sentence number {i} tells something about the town and its people." for i in range(40)]


def usual_page(i):
    paragraphs = "".join(f"<p>{s}" for s in SENTENCES[i % 30 : i % 30 + 5])
    return (
        f"<html><head><title>Page {i}</title><script>var t='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>News</a></li></ul></nav>"
        f"<!-- <p>hidden</p> --><div class=ad>Buy now</div><article><h1>Title&nbsp;{i}</h1>{paragraphs}</article><footer>&copy; town</footer></body></html>"
    )


OTHER_PAGE = (
    "<body><div id='sidebar-left'><ul><li>Other posts</li></ul></div><div class='cookie-notice'>We use cookies.</div><div class='post-content'>"
    "<h2>A  title</h2><p>First &lt;b&gt; <b>para</b>graph<br>of text,\n with words.</p><p>Second paragraph here.</p></div>"
    "<div class='comments'><p>I liked this text.</p></div><form>Subscribe</form><footer>Legal</footer></body>"
)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"u{i}", usual_page(i), "x") for i in range(300)] + [(500, None, OTHER_PAGE, None), (501, "u", None, None), (None, "u", "", "y"), (502, "u", "<nav>Home</nav><p", None)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, n_chars string")


def test_extracts_the_article_alone(pages):
    got = {r.page_id: r for r in main_text.extract(pages, main_text.train(pages)).collect()}
    assert len(got) == 304 and all(r.n_chars == len(r.text) for r in got.values())
    right = sum(got[i].text == "\n\n".join([f"Title {i}", *SENTENCES[i % 30 : i % 30 + 5]]) for i in range(300))
    assert right >= 297
    assert got[500].text == "A title\n\nFirst <b> paragraph of text, with words.\n\nSecond paragraph here."
    assert got[501].text == got[None].text == got[502].text == ""


def test_pages_that_mark_no_article_lose_their_menus(spark):
    """Neither with landmarks for the rest of the page nor with plain divisions do menus and footers count as text."""
    landmarks = lambda i: usual_page(i).replace("<article>", "<div>").replace("</article>", "</div>")
    plain = lambda i: re.sub(r"<(/?)(?:nav|footer)>", r"<\1div>", landmarks(i)).replace("<div class=ad>Buy now</div>", "")
    for page in (landmarks, plain):
        table = spark.createDataFrame([(i, page(i)) for i in range(40)], "page_id long, html string")
        for row in main_text.extract(table, main_text.train(table)).collect():
            i = row.page_id
            assert row.text == "\n\n".join([f"Title {i}", *SENTENCES[i % 30 : i % 30 + 5]])


def test_omitted_end_tags_do_not_nest():
    rows = 3_000
    for start, item, parents in (
        ("<table>", "<tr><td>a<td><p>b", {("table", "tr", "td"), ("table", "tr", "td", "p")}),
        ("<table>", "<tbody><tr><th>a<td>b", {("table", "tbody", "tr", "th"), ("table", "tbody", "tr", "td")}),
        ("<dl>", "<dt>a<dd><p>b", {("dl", "dt"), ("dl", "dd", "p")}),
        ("<ul>", "<li>a<li><p>b", {("ul", "li"), ("ul", "li", "p")}),
        ("<select>", "<option>a<option>b", {("select", "option")}),
    ):
        blocks = main_text.page_blocks(start + item * rows)
        assert [text for _, text, _ in blocks] == ["a", "b"] * rows
        assert {path for path, _, _ in blocks} == parents
    nested = main_text.page_blocks("<ul><li>a<ul><li>b</ul>c</ul><p>d<div>e</div>")
    assert [path for path, _, _ in nested] == [("ul", "li"), ("ul", "li", "ul", "li"), ("ul", "li"), ("p",), ("div",)]


def test_memory_follows_the_length_of_deeply_nested_pages():
    def peak(depth):
        tracemalloc.start()
        blocks = main_text.page_blocks("<div class='a b'>x" * depth + "</section>" * depth)
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(blocks) == depth
        return size

    assert peak(40_000) < 3 * peak(20_000)


def test_empty_table(pages):
    assert main_text.extract(pages.limit(0), main_text.train(pages.limit(0))).count() == 0


def test_gradients_match_differences():
    random = np.random.default_rng(1)
    model, x, mask = BiLstm(3, 2), random.normal(size=(4, 2, 3)), np.array([[1, 1], [1, 1], [1, 1], [1, 0]], dtype=bool)
    label = random.integers(0, 2, (4, 2))
    slopes = model.gradients(x, mask, label, mask * 1.0)[1]
    for name, weight in model.weights.items():
        for place in np.ndindex(weight.shape):
            losses = []
            for step in (1e-5, -2e-5):
                weight[place] += step
                losses.append(model.gradients(x, mask, label, mask * 1.0)[0])
            weight[place] += 1e-5
            assert abs((losses[0] - losses[1]) / 2e-5 - np.reshape(slopes[name], weight.shape)[place]) < 1e-6
