"""Vector search against brute force, and page text on small pages."""

import numpy as np
import pytest

from ledgerlens.llm.exact_search import top_scores
from ledgerlens.llm.html_text import extract_pages, page_text
from ledgerlens.llm.prefix_forest import nearest_neighbours


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(0)
    rows = random.normal(size=(3000, 16)).astype(np.float32)
    rows[100:160] = rows[100]  # ties
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(5000, None), (5100, []), (5200, [float("nan")] * 16), (5300, [None] * 16), (5400, [float("inf")] * 16), (None, [1.0] * 16)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    return spark.createDataFrame([(k, v, 1, 1.0) for k, v in rows], "vec_id bigint, embedding array<float>, rank int, score double")


def best(scores, query, k):
    scores = np.delete(np.c_[np.arange(len(scores)), scores], query, axis=0)
    return scores[np.lexsort((scores[:, 0], -scores[:, 1]))][:k]


def test_exact_search_equals_brute_force(table, vectors):
    numbers = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    rows = top_scores(table).collect()
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in rows}
    want = {(q, n): tuple(row) for q in range(0, 3000, 100) for n, row in enumerate(best(numbers @ numbers[q], q, 10).tolist(), 1)}
    assert found == want


def test_neighbours_recall_and_scores(table, vectors):
    exact = vectors.astype(float)
    found = {}
    for r in nearest_neighbours(table).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert found.keys() == set(range(0, 3000, 20))
    hits = 0
    for query, rows in found.items():
        assert [rank for rank, *_ in sorted(rows)] == list(range(1, 21))
        assert all(abs(score - exact[query] @ exact[other]) < 1e-9 for _, other, score in rows)
        hits += len({other for _, other, _ in rows} & set(best(exact @ exact[query], query, 20)[:, 0].astype(int).tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_one_overlong_vector_leaves_the_others(spark, table):
    """The long vector is malformed on purpose."""
    some = table.where("vec_id < 300")
    more = some.union(spark.createDataFrame([(6000, [1.0] * 17, 1, 1.0)], some.schema))
    for search in (top_scores, nearest_neighbours):
        rows = search(more).collect()
        assert rows and sorted(rows) == sorted(search(some).collect())


def test_search_in_an_empty_table(table):
    assert top_scores(table.limit(0)).count() == nearest_neighbours(table.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
        ("<p>one<p>two <b>bold</b>\n text", "one\n\ntwo bold text"),
        ("<title>t</title><div>a</div><div>b<br>c</div><script>x='</p>'</script>", "a\nb\nc"),
        ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>after", "- a\n- b\n  3. c\n\nafter"),
        ("<div hidden>no</div><p style='color:red; display: none'>no</p><!-- no --><span>yes</span>", "yes"),
        ("<table><tr><th>name<th>n<tr><td>apple<td>1<tr><td colspan=2>all</table>", "name  | n\napple | 1\nall"),
        ("<table><tr><td rowspan=2>aa<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>", "aa | b | c\n   | d | e\nf  | g"),
        ("<table><tr><td>a<td rowspan=0 colspan=2>b<tr><td>c<tr><td>d<td>e</table>", "a | b\nc\nd |     | e"),
        ("Size: <select><option>S<option selected>M</select> each", "Size: M each"),
        ("<select multiple><optgroup><option>a<option>b</select>", "a\nb"), ("<select></select>x", "x"),
        ("<p>Note: <textarea>\n1 &lt; 2\n <b>\n</textarea>end", "Note:\n1 < 2\n <b>\nend"),
        ("<input type=checkbox value=on> yes <input placeholder=Name>", "yes Name"),
        ("<pre>a\n  b</pre>c", "a\n  b\n\nc"),
        ("<p>open <b>never closed", "open never closed"), ("a < b and <3", "a < b and <3"), ("</p></div>text", "text"),
    ],
)
def test_page_text(html, text):
    assert page_text(html) == text


def test_deeply_nested_page():
    assert page_text("<div>" * 20000 + "deep") == "deep"


def test_pages_keep_exactly_the_visible_words(spark):
    """Pages are put together at random, so the words a reader sees are known."""
    random = np.random.default_rng(1)
    shown = ["<p>{}", "<div>{}</div>", "<ul><li>{}<li>{}</ul>", "<b>{}</b> ", "<table><tr><td rowspan=2>{}<td>{}<tr><td>{}</table>", "<h2>{}</h2>", "<textarea>{}</textarea>", "{} <br>"]
    unseen = ["<script>{}</script>", "<!-- {} -->", "<p hidden>{}</p>", "<div style='display:none'><b>{}</b></div>", "<input type=hidden value={}>"]
    pages, want = [], {}
    for page in range(200):
        html = ""
        want[page] = []
        for part in random.integers(len(shown) + len(unseen), size=random.integers(1, 30)):
            form = (shown + unseen)[part]
            words = [f"w{n}" for n in random.integers(10**6, size=form.count("{}"))]
            html += " " + form.format(*words)
            want[page] += words if part < len(shown) else []
        pages.append((page, None, html, "x"))
    table = spark.createDataFrame([*pages, *pages[:1], (None, "u", None, "x")], "page_id bigint, url string, html string, text string")
    rows = extract_pages(table).collect()
    assert len(rows) == 202
    for row in rows:
        words = [word for word in row["text"].replace("|", " ").split() if word != "-"]
        assert words == want.get(row["page_id"], [])
    assert extract_pages(table.limit(0)).count() == 0
