import itertools
import math
import random
import time

import numpy as np
import pytest

from strata.llm import html_text, lm_scoring
from tests.llm.texts import no_documents, odd_documents, prose

# A made-up page with every kind of boilerplate around and inside its article.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>if (a < b) document.write("<p>no</p>")</script></head>
<body><header><h2>Site name</h2><a href="/">Home</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<article><h1>Head &amp; shoulders</h1><p>First   paragraph,
with <b>bold</b>&nbsp;text &lt;b&gt;.<p>Second<br>line</p><div class="ad">Buy now</div><p>End.</p>
<section id="comments"><p>Nice article, thank you all very much for it.</p></section></article>
<aside><p>Other things to read</p></aside><form><label>Name</label><input></form><footer>&copy; Someone</footer></body></html>"""


def test_main_text_leaves_out_boilerplate():
    assert html_text.main_text(PAGE) == "Head & shoulders\nFirst paragraph, with bold text <b>.\nSecond line\nEnd."


def test_a_page_without_an_article_element():
    page = '<body><div id="nav"><a href="/">Home</a></div><div id="content"><p>One two three four.</p><p>Five.</p></div><div class="footer">Bye</div>'
    assert html_text.main_text(page) == "One two three four.\nFive."


def test_names_of_wrappers_and_forms_around_the_page_cost_nothing():
    want, (head, body) = html_text.main_text(PAGE), PAGE.split("<body>")
    inner = body.replace("</body></html>", "")
    assert html_text.main_text(f'{head}<body class="has-sidebar">{inner}') == want
    assert html_text.main_text(f'{head}<body><div id="page-with-comments">{inner}</div>') == want
    assert html_text.main_text(f'{head}<body><form id="all">{inner}</form>') == want
    story = "<p>" + "One more word of the story. " * 12 + "</p>"
    menu = '<div class="menu"><a href="/">Home</a></div>'
    assert html_text.main_text(f'<body class="search"><form>{menu}<div class="text">{story}</div></form>').startswith("One more word")


def test_comments_are_left_out_however_long_they_are():
    story = "<p>" + "One more word of the story. " * 3 + "</p>"
    comment = "<p>" + "I have a long opinion about all of this. " * 12 + "</p>"
    for count in (1, 6, 30):
        for inner in (comment, f"<article>{comment}</article>", f'<div class="text">{comment}</div>'):
            comments = f'<div id="comments">{inner * count}</div>'
            assert html_text.main_text(f'<body><div class="post">{story}</div>{comments}').count("story") == 3
            assert "opinion" not in html_text.main_text(f'<body><div class="post">{story}</div>{comments}')
            assert "opinion" not in html_text.main_text(f"<body><article>{story}{comments}</article>")
            assert html_text.main_text(f"<body>{comments}") == ""


def test_headlines_and_linked_items_belong_to_their_article():
    post = '<div class="post"><header class="entry-header"><h1>The headline</h1></header><p>A short text of some words.</p></div>'
    site = '<header class="site-header"><h2>Site name</h2></header>'
    assert html_text.main_text(f"<body>{site}{post}") == "The headline\nA short text of some words."
    listed = '<article><p>See these.</p><ul><li>Plain item</li><li><a href="/x">Linked item</a></li></ul></article>'
    assert html_text.main_text(f"<body>{site}{listed}") == "See these.\nPlain item\nLinked item"


@pytest.mark.parametrize(
    "piece", ["<a ", "<a>", '<a title="', "<a title='>", "<!", "<p>one two three four five six", "</b><i>", "<div>x", "<script>", "<", "<li><a>x</a>", "&lt;"]
)
def test_large_broken_pages_are_read_in_one_pass(piece):
    page = piece * ((1 << 20) // len(piece))
    start = time.process_time()
    html_text.main_text(page)
    html_text.main_text(page + ">")
    assert time.process_time() - start < 20


def test_minimum_cut_equals_brute_force():
    rng = random.Random(6)
    for _ in range(150):
        n = rng.randint(1, 8)
        costs = [rng.uniform(-3, 3) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 2) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5}

        def cost(labels) -> float:
            alone = sum(abs(c) for c, label in zip(costs, labels) if (c > 0) != label)
            return alone + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(html_text.minimum_cut(costs, edges)) - best) < 1e-6


def test_odd_pages(spark):
    pages = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<<p <a <!-- open", "x"), (5, "</p></div>plain words & more", "x"), (1, PAGE, "x")]
    found = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, html string, text string")).collect()
    assert len(found) == len(pages)
    assert all(r.n_chars == len(r.text) for r in found)
    assert {r.text for r in found if r.page_id in (2, 3)} == {""}


def test_scores_are_normalised_and_prefer_familiar_text(spark):
    rng = random.Random(9)
    docs = spark.createDataFrame([(i, " ".join(["ka lo mi"] * 30) if i % 2 else prose(rng, 50)) for i in range(200)], "doc_id long, text string")
    model = lm_scoring.train_language_model(docs)
    tokens = np.arange(model.network.tokens)
    for left, right in itertools.product(tokens[::40], tokens[::40]):
        every = (left << 2 * lm_scoring._BITS) | (tokens << lm_scoring._BITS) | right
        assert abs(np.exp(model.network.log_probabilities(every).astype(float)).sum() - 1) < 1e-4
    scores = {r.doc_id: r for r in lm_scoring.score_documents(docs, model).collect()}
    assert min(scores[i].mean_log_likelihood for i in range(1, 200, 2)) > max(scores[i].mean_log_likelihood for i in range(0, 200, 2))
    odd = lm_scoring.score_documents(odd_documents(spark), model).collect()
    for r in odd:
        words = len((r.text or "").split())
        assert r.n_tokens == words and (r.mean_log_likelihood is None) == (words == 0)
        assert r.log_likelihood == 0 if not words else r.log_likelihood < 0
    assert lm_scoring.score_documents(no_documents(spark), lm_scoring.train_language_model(no_documents(spark))).count() == 0


def test_the_vocabulary_grows_and_rare_words_differ(spark):
    def corpus(kinds: int):
        return spark.createDataFrame([(i, " ".join(f"w{(i * 7 + j) % kinds}x" for j in range(50))) for i in range(kinds)], "doc_id long, text string")

    small, large = (lm_scoring.train_language_model(corpus(n)) for n in (150, 600))
    assert (len(small.words), len(large.words)) == (150, 600)
    # Both rare words end alike and have the same neighbours.
    rare = spark.createDataFrame([(1, "w1x quarting w2x"), (2, "w1x bemoling w2x")], "doc_id long, text string")
    first, second = (r.log_likelihood for r in lm_scoring.score_documents(rare, large).orderBy("doc_id").collect())
    assert first != second


def test_scores_equal_a_plain_loop(spark):
    texts = ["to be  or\tNot to be", None, "", " be\x0b", "o", "\x1c café to", "to be or Not to be"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = lm_scoring.train_language_model(docs)
    net, edge = model.network, 512
    known = {w: 513 + i for i, w in enumerate(model.words)}
    assert b"to" in known and b"o" not in known

    def log_softmax(hidden, rows, own):
        odds = [float(np.dot(hidden, r)) for r in rows.astype(float)]
        return odds[own] - math.log(sum(map(math.exp, odds)))

    for row in lm_scoring.score_documents(docs, model).collect():
        row_tokens = [edge]
        for word in (row.text or "").encode().lower().split():
            row_tokens += [known[word]] if word in known else [word[0] + 256, *word[1:]]
        row_tokens.append(edge)
        total = 0.0
        for left, middle, right in zip(row_tokens, row_tokens[1:-1], row_tokens[2:], strict=False):
            hidden = np.tanh(net.rows[left].astype(float) + net.rows[net.tokens + right])
            hidden[-1] = 1
            place = int(net.place[middle])
            own = max(c for c, first in enumerate(net.bounds[:-1]) if first <= place)
            first, last = int(net.bounds[own]), int(net.bounds[own + 1])
            total += log_softmax(hidden, net.rows[3 * net.tokens :], own)
            total += log_softmax(hidden, net.rows[2 * net.tokens + first : 2 * net.tokens + last], place - first)
        assert abs(total - row.log_likelihood) < 1e-3 * max(1, len(row_tokens))
