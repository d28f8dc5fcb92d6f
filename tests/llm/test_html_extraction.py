"""Main texts of made-up pages in several layouts."""

from __future__ import annotations

import pytest

from quarry.llm.html_extraction import content, extract_text, mark_template
from quarry.llm.page_trees import Page, tree_match

WORDS = "river stone cloud amber violet meadow harbour lantern copper willow saffron thunder".split()


def sentences(page: int, count: int) -> list[str]:
    return [" ".join(WORDS[(page * 7 + i * 5 + j * j) % 12] for j in range(9)) + f" {page}.{i}" for i in range(count)]


def own_text(html: str | None) -> str:
    """The text of a page that is the only one of its host."""
    return content(Page(html), mark_template(Page(html).root))


def plain_page(page: int) -> tuple[str, str]:
    """A page that names none of its parts: only other pages tell them apart."""
    body = sentences(page, 2 + page % 4)
    links = "".join(f'<a href="/{i}">{WORDS[(page + i) % 12]}</a> ' for i in range(5))
    html = (
        f"<html><body><div>Morning Post</div><div>{links}</div><div><div><b>{body[0]}</b></div>"
        + "".join(f"<p>{text}" for text in body[1:])
        + "</div><div>All prices include tax. Write to us.</div></body></html>"
    )
    return html, "\n".join(body)


def test_unnamed_template_parts_are_found_by_alignment(spark):
    pages = [(i, f"http://post.example.com/{i}", *plain_page(i)) for i in range(60)]
    table = spark.createDataFrame([p[:3] + ("old",) for p in pages], "page_id long, url string, html string, text string").repartition(5)
    found = {r["page_id"]: r for r in extract_text(table).collect()}
    assert {i: r["text"] for i, r in found.items()} == {p[0]: p[3] for p in pages}
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_copies_of_one_page_keep_their_text(spark):
    html = "<article><h1>Same</h1><p>Every page of this host is alike.</p></article>"
    table = spark.createDataFrame([(i, f"http://copies.example.com/{i}", html) for i in range(100)], "page_id long, url string, html string")
    assert {r["text"] for r in extract_text(table).collect()} == {"Same\nEvery page of this host is alike."}


def test_odd_rows(spark):
    rows = [
        (1, None, "<p>no address"), (1, None, "<p>no address"), (2, "not a url", ""), (3, "http://a.example.com", None),
        (4, "http://b.example.com", "<script>only()</script>"), (None, "http://b.example.com", "plain &amp; short"),
    ]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in found.collect())
    assert texts == [(0, "plain & short", 13), (1, "no address", 10), (1, "no address", 10), (2, "", 0), (3, "", 0), (4, "", 0)]
    assert extract_text(found.limit(0).withColumn("html", found["text"])).collect() == []


ASIDES = [
    '<nav><a href="/">Home</a></nav>', "<header><h1>Site</h1></header>", "<aside>More news</aside>", "<footer>&copy; us</footer>",
    '<div class="ad-slot ads">Buy now</div>', '<div id="cookieNotice"><p>We store things</p></div>', '<section class="comments"><p>First!</p></section>',
    "<form><label>Name</label><input name=q><button>Go</button></form>", "<script>var t='</p>'; if (a<b) {}</script>", "<style>p{margin:0}</style>",
    "<!-- <p>hidden</p> -->", "<noscript>Turn it on</noscript>", '<ul role="menu"><li>File</li></ul>', "<template><p>later</p></template>",
]


@pytest.mark.parametrize("aside", ASIDES)
@pytest.mark.parametrize("tag", ["article", 'div class="entry"'])
def test_named_parts_are_left_out(aside, tag):
    text = "<h2>Title</h2><p>One <b>bold</b>\n word.</p><ul><li>a<li>b</ul>"
    html = f"<html><body>{aside}<{tag}><header><h1>Head</h1></header>{text}</{tag.split()[0]}>{aside}</body></html>"
    expected = "Title\nOne bold word.\na\nb"
    assert own_text(html) == (f"Head\n{expected}" if tag == "article" else expected)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<br>b&nbsp;&#99;&eacute;</p>", "a b cé"), ("<p>un<i>brok</i>en", "unbroken"), ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("<form action=/><div><h1>Wrapped</h1><p>page</p></div></form>", "Wrapped\npage"), ("<table><tr><td>x<td>y<tr><td>z</table>", "x\ny\nz"),
        ("<p>open <!-- never closed <p>gone", "open"), ('<p title="a > b">quoted', "quoted"), ("</div></p>stray", "stray"), ("<p", "<p"),
    ],
)
def test_markup_is_read_leniently(html, text):
    assert own_text(html) == text


def test_long_and_deep_pages_are_whole():
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    assert own_text(deep) == "deep"
    long = "<article>" + "".join(f"<p>{i}</p><h2>h{i}</h2>" for i in range(50_000)) + "</article>"
    assert own_text(long) == "\n".join(f"{i}\nh{i}" for i in range(50_000))
    assert own_text("<a " * 100_000 + ">") == ""


def test_tree_matching_counts_the_most_pairs():
    a = Page("<div><p>1</p></div><section><p>2</p></section><div>3</div>").root
    b = Page("<section><p>2</p></section><div><p>x</p></div>").root
    assert tree_match(a, a) == 6 and tree_match(a, b) == tree_match(b, a) == 4
