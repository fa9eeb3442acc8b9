"""Main text of pages and packaged archives, on small pages made up for the tests."""

import hashlib
import io
import zipfile

import pytest

from marquee.llm import archives
from marquee.llm.density import extract_main_text, main_text

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies on this page, please accept them all now.</div>
<article><h1>A&amp;B</h1><p>One  long
paragraph of <b>text</b>.<p>And <a href=x>another</a><br>one.</article>
<div id=comments><p>First comment, which is as long as the article or even longer than that.</p></div>
<footer>Imprint</footer>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, "A&B\n\nOne long paragraph of text.\n\nAnd another one."),
    (None, ""), ("", ""), ("<p>", ""), ("plain &lt;text&gt;", "plain <text>"),
    ("<body><section><p>a b c</p></section><script>x('</p>')</script>", "a b c"),
    ("<p>cut off <b>her", "cut off her"),
    ("<!-- <p>no</p> --><p>yes", "yes"),
    # Names that only contain a word for page furniture.
    ("<article><p>first part</p><div class=share-price>up by two</div><div id='related-work'><p>others say</div>"
     "<p class=\"search-engines\">they index</p></article>", "first part\n\nup by two\n\nothers say\n\nthey index"),
    ("<article><header><h2>Chapter</h2></header><p>text of it</p></article><header>Site</header>", "Chapter\n\ntext of it"),
    # An article directly below the body.
    ("<body><h1>Title</h1><p>" + "A long paragraph. " * 20 + "</p><p>Short end.</p><ul><li><a href=x>More</a></ul>",
     "Title\n\n" + ("A long paragraph. " * 20).strip() + "\n\nShort end."),
    # Inline elements that are no part of the text.
    ("<article><p>before <span class='advert'>buy <span>this</span> now</span>after <img class=ad> it</p>"
     "<p><i class=comments>me too</i>end</article>", "before after it\n\nend"),
    ("<article><p>open <span class=ad>buy</p><p>next</article>", "open\n\nnext"),
    ("<article><p>x</p><div class='site-footer'>y</div><div class='cookie-notice box'>z</div></article>", "x"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_extract_keeps_every_row(spark):
    rows = [(1, "u", PAGE, 9), (1, "u", PAGE, 9), (None, None, None, None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert sorted((r.page_id or 0, r.n_chars, len(r.text)) for r in found) == [(0, 0, 0), (1, 50, 50), (1, 50, 50)]


def test_archives_round_trip(spark):
    long = "ü" * 80
    rows = [(5, "http://a/\n b", long), (3, "http://b", long), (9, None, long), (4, "c", "short"), (2, "c", "short"),
            (7, "d", None), (None, "e", "x\r\n\r\ny" * 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages)).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload, got = (html or "").encode(), found[page_id]
        revisit = html == long and page_id != 3
        assert (got.payload_bytes, got.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got.record_type, got.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert got.payload == (b"" if revisit else payload)


def test_archives_of_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_archives(archives.write_archives(pages)).count() == 0


def test_members_reads_zip64_entries():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open("big", "w", force_zip64=True) as member:
            member.write(b"stored")
        package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    found = archives.members(out, len(out.getvalue()))
    start, length = found["big"]
    assert out.getvalue()[start:start + length] == b"stored" and set(found) == {"big"}
    with pytest.raises(ValueError):
        archives.members(io.BytesIO(b"no archive"), 10)
