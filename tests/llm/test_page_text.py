"""Main text of pages that the test invents."""

import time

from marketlens.llm.page_text import RUN, boilerplate_runs, extract_text, page_blocks, runs, sketch
from marketlens.llm.words import WordHasher

FRAME = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
         "BODY<div id=comments><article class=comment><p>Reader says</p></article></div><footer>&copy; x</footer></body>")


def text_of(html):
    return "\n".join(text for zone, text in page_blocks(html) if zone == 0)


def test_article_element():
    html = FRAME.replace("BODY", "<article><h1>Big  &amp; bold</h1><p><b>One\n two<br>three<p>Fo<i>ur</i> &lt;5&gt;</p><script>var t='</p>'</script>"
                         "<div class='ad'>Buy</div><ul><li>a<li>b</ul><form>Name</form><p>&eacute;&#8364;&#x20AC;</article>", 1)
    assert text_of(html) == "Big & bold\nOne two three\nFour <5>\na\nb\né€€"


def test_repeated_runs_without_article_element(spark):
    boiler = "<div>subscribe to our fine letter and get all the news first every day</div>"
    bodies = [f"<p>page {i} speaks about the {i} things of life and the {i} ways to tell them apart</p>" for i in range(4)]
    rows = [(i, f"http://h.example/{i}", f"<body>{boiler}{b}<p>short {i}</p>{boiler}") for i, b in enumerate(bodies)]
    rows += [(10, "http://h.example/again", rows[0][2]), (11, "http://other.example/", f"<body>{boiler}")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, b in enumerate(bodies):
        assert got[i] == f"{b[3:-4]}\nshort {i}"
    assert got[10] == got[0] and got[11] == boiler[5:-6]


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, None, None, "x"), (None, "u", "", "x"), (2, "//a", "<article>" + "<p>a b</p>" * 20_000, "x"), (3, "u", "plain < text", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(((r.page_id or 0, r.text, r.n_chars) for r in extract_text(pages).collect()))
    assert got == [(0, "", 0), (1, "", 0), (1, "", 0), (2, "\n".join(["a b"] * 20_000), 79_999), (3, "plain < text", 12)]
    assert extract_text(pages.limit(0)).count() == 0


def test_names_of_wrappers_and_headlines():
    page = ("<body class='has-ads'><div class='with-sidebar'><article><div class='article-header'><h1>Title</h1></div><p>Text</p>"
            "<div class='newsletter-signup'>Mail</div></article></div><div class=sidebar><article>Teaser</article></div></body>")
    assert text_of(page) == "Title\nText"
    assert text_of("<div class='page-header'><article>Within a frame</article></div>") == "Within a frame"
    assert text_of("<form id=page><main>Whole page in a form</main></form>") == "Whole page in a form"
    assert text_of("<div class=relatedPosts><article>Other</article></div>") == ""


def test_deep_pages_take_little_time():
    start = time.monotonic()
    assert len(page_blocks("<p>" + "<div>" * 30_000 + "<i>a</i></b></p><table></p>" * 30_000)) == 30_000
    assert time.monotonic() - start < 10


def words(of, count):
    return " ".join(f"{of}{i}" for i in range(count))


def texts_of(spark, pages):
    rows = [(i, f"http://h.example/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_teaser_in_an_article_element(spark):
    assert texts_of(spark, [f"<article>Read more</article><p>{words('w', 40)}</p>", f"<article>{words('a', 40)}</article><p>Read more</p>"]) == [
        words("w", 40), words("a", 40)]


def test_versions_of_one_article_keep_what_they_share(spark):
    shared = [f"<p>{words(f'shared{i}x', 30)}</p>" for i in range(6)]
    versions = ["".join(shared) + f"<p>{words(f'only{v}x', 20)}</p>" for v in range(2)]
    assert texts_of(spark, versions) == [v[3:-4].replace("</p><p>", "\n") for v in versions]


def test_articles_keep_what_others_quote(spark):
    headline, notice = words("headline", 12), words("notice", 12)
    pages = [f"<article><h1>{headline}</h1><p>{words(f'own{i}x', 90)}</p></article><p>{notice}</p>" for i in range(3)]
    pages += [f"<p>{words(f'open{i}x', 90)}</p><p>{notice}</p><div class=ad>{headline}</div>" for i in range(4)]
    assert texts_of(spark, pages) == [f"{headline}\n{words(f'own{i}x', 90)}" for i in range(3)] + [words(f"open{i}x", 90) for i in range(4)]


def test_repeated_runs_against_all_pairs_of_pages(spark):
    hasher = WordHasher()
    texts = [f"{words(f'p{i}x', 50 + i)} {words(f'part{i % 3}x', 15)} {words(f'q{i}x', 50)}" for i in range(9)] + [words("alone", 20)]
    pages = [set(runs([text], hasher).tolist()) for text in texts]
    rows = [(1, sketch(runs([text], hasher)), run) for text, page in zip(texts, pages) for run in page]
    got = {r.run for r in boilerplate_runs(spark.createDataFrame(rows, "host long, sketch long, run long")).collect()}
    assert got == {run for i, a in enumerate(pages) for b in pages[:i] for run in a & b} and len(got) == 3 * (15 - RUN + 1)
