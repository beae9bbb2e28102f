"""Main text of pages, and near-duplicate vectors, on made-up rows."""

import numpy as np
import pandas as pd

from spreadwatch.llm import embeddings
from spreadwatch.llm.main_text import extract_text, main_text

LONG = "many plain words of an article that say something at length " * 3


def test_main_text_of_pages(spark):
    article = f"<h1>Title &amp; more</h1><p><b>{LONG}<br><p>Short.</p>"
    pages = [
        f"<title>t</title><nav><a href=/>Home</a></nav><article>{article}<div class='comments'><p>{LONG}</div></article><aside>{LONG}</aside>",
        f"<header>Site</header><div id=content>{article}<p>{LONG}</p></div><div class='cookie-notice'>{LONG}</div><footer>&copy; me</footer>",
        "<script>var a = '<p>no</p>'", None, "",
    ]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame([(k, "u", p) for k, p in enumerate(pages)], "page_id long, url string, html string")).collect()}
    main = f"Title & more\n\n{LONG.strip()}\n\nShort."
    assert found == {0: main, 1: f"{main}\n\n{LONG.strip()}", 2: "", 3: "", 4: ""}


def test_wrappers_named_like_surroundings_keep_the_article():
    text, comments = LONG.strip(), f"<div class=comments><article><p>{LONG * 9}</article></div>"
    for name in ("layout has-sidebar", "no-sidebar", "with-banner", "ad-free"):
        side = f"<div class=sidebar><p>{LONG}</div>"
        assert main_text(f"<div class='{name}'><article><p>{LONG}</article>{side}{comments}</div>") == text
        assert main_text(f"<div class='{name}'><p>{LONG}</p>{side}</div><footer>me</footer>") == text
        assert main_text(f"<main class='{name}'><p>{LONG}</main>") == text
    assert main_text(f"<body><form action=/><div><p>{LONG}</div></form>") == text
    assert main_text(f"<article><p>{LONG}</article>{comments}") == text
    assert main_text(f"<div><p>{LONG * 2}</div><div class=comments><p>{LONG * 9}</div>") == (LONG * 2).strip()


def test_captions_and_formulas_stay():
    formula = "<math><semantics><mi>E</mi><mo>=</mo><mn>2</mn><annotation encoding=tex>E=2</annotation></semantics></math>"
    page = f"<article><p>{LONG}<p>So {formula} holds.<figure><img src=a><figcaption>A plain caption.</figcaption></figure><p>{LONG}</article>"
    assert main_text(page) == f"{LONG.strip()}\n\nSo E=2 holds.\n\nA plain caption.\n\n{LONG.strip()}"


def test_names_and_links_inside_an_article_keep_its_text():
    text = LONG.strip()
    parts = {
        "<h2 id='related-work'>Related work</h2>": "Related work",
        f"<section id=related-work><p>{LONG}</section>": text,
        "<table class='share-price'><tr><td>Price<td>3</table>": "Price\n\n3",
        "<blockquote class=comment>So it was said.</blockquote>": "So it was said.",
        "<p><a href=/x>A paragraph that is one link.</a>": "A paragraph that is one link.",
        "<ul><li><a href=/1>First source</a><li><a href=/2>Second source</a></ul>": "First source\n\nSecond source",
        "<p>Before <svg/> and <svg width='1'/> after.": "Before and after.",
        "<div class='related-posts social_share'><p>Read this too.</div>": None,
        "<div id=commentList><p>First!</div>": None,
    }
    for part, kept in parts.items():
        page = f"<nav><a href=/>Home</a></nav><article><p>{LONG}{part}<p>{LONG}</article>"
        assert main_text(page) == "\n\n".join([text, *([kept] if kept else []), text]), part


def test_short_pages_keep_their_text():
    assert main_text("<p>Short text here.</p>") == "Short text here."
    assert main_text("<html><body><h1>A title</h1><p>Only a few words follow it.</body></html>") == "A title\n\nOnly a few words follow it."
    assert main_text("plain text") == "plain text"


def test_vector_classes_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 20))
    x = np.concatenate([centres, *(centres[:12] + random.normal(size=(12, 20)) * s for s in (0.1, 0.3, 0.45))]).tolist()
    x += [x[0], x[0], [0.0] * 20, [float("nan")] * 20, [None] * 20, None, [], [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>")
    unit = np.array(x[:78]) / np.linalg.norm(x[:78], axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    component = np.arange(78)
    for _ in range(78):
        component = np.where(links, component, 999).min(axis=1)
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(df).collect()}
    assert [found[k] for k in range(78)] == list(zip(links.sum(axis=1) - 1, component))
    assert [found[k] for k in range(78, 84)] == [(0, k) for k in range(78, 84)]
    assert embeddings.near_vectors(df.limit(0)).count() == 0


def test_vectors_with_a_common_direction_find_their_pairs(spark):
    random = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    common = unit(random.normal(size=(1, 64)))
    x = 0.55**0.5 * common + 0.45**0.5 * unit(random.normal(size=(3000, 64)))
    near = unit(x) + 0.42 * unit(random.normal(size=x.shape))
    x = unit(np.concatenate([x, near]))
    links = x @ x.T >= 0.9
    df = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embeddings.near_vectors(df).collect()}
    expected = links.sum(axis=1) - 1
    assert expected.sum() > 4000
    assert sum(found.values()) >= 0.98 * expected.sum()
    assert all(found[k] <= expected[k] for k in found)


def test_a_short_vector_does_not_part_pairs_of_longer_ones():
    plan = embeddings.table_plan({2: 1, 64: 100_000}, 0.9)
    assert plan[64] == embeddings.table_plan({64: 100_000}, 0.9)[64]
    random = np.random.default_rng(7)
    a, b = np.linalg.qr(random.normal(size=(1000, 64, 2)))[0].transpose(2, 0, 1)
    one, other = (embeddings.buckets(x, *plan[64]) for x in (a, 0.9 * a + 0.19**0.5 * b))
    met = (one[..., :, None] == other[..., None, :]).any(axis=(1, 2, 3))
    assert met.mean() > 0.975


def test_linked_vectors_of_a_bucket_are_tied_when_its_first_is_far_from_both():
    units = [np.array(x, np.float16).tobytes() for x in ([1, 0, 0], [0, 1, 0], [0, 0.96, 0.28])]
    bucket = pd.DataFrame({"id": [0, 1, 2], "bucket": 5, "i": 0, "j": 0, "unit": units})
    assert embeddings._tied(0.9)(bucket).to_numpy().tolist() == [[2, 1]]
