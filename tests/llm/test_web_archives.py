"""Records derived from archived responses; all pages here are made up for the test."""

import hashlib

from orderstar.llm.web_archives import derived_records, serialized

PAGE = ("<html lang='en'><head><title>A &amp; B</title><style>p{}</style><script>x='</p>'</script></head>"
        "<body><h1>Head</h1><p>One <b>bold</b>&nbsp;word &#233;&#8364; 2 &lt; 3 &amp;lt;<br>next\n line"
        "<!-- <p>no</p> --><a href='/x'>link</a></p></body></html>")
HEADER = "HTTP/1.1 404 Not Found\r\ncontent-type: text/html\r\nServer: s1"


def test_records_refer_to_their_response(spark):
    rows = [("<a>", "http://x/", "d1", f"{HEADER}\r\n\r\n{PAGE}", "x"), ("<b>", None, None, None, "x"),
            ("<c>", "http://y/", "d1", "no header", "x"), (None, "http://z/", "d1", PAGE, "x"),
            ("<d>", "http://l/", "d1", f"{HEADER}\r\n\r\n" + "<p>long text</p>" * 50_000, "x")]
    records = derived_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, content string, record_type string"))
    got = {(r.refers_to, r.record_type): r for r in records.collect()}
    assert len(got) == 8 and len({r.record_id for r in got.values()}) == 8
    text, about = got["<a>", "conversion"], got["<a>", "metadata"]
    assert text.content == "A & B\nHead\nOne bold word é€ 2 < 3 &lt;\nnext linelink".replace("linelink", "line link")
    assert about.content.split("\r\n") == [
        "http-status-line: HTTP/1.1 404 Not Found", "http-status: 404", "http-content-type: text/html", "http-server: s1", "title: A & B",
        "language: en", "outlinks: 1", ""]
    assert text.concurrent_to == about.record_id and about.concurrent_to == text.record_id
    assert text.payload_digest == "sha256:" + hashlib.sha256(PAGE.encode()).hexdigest()
    assert text.block_digest == "sha256:" + hashlib.sha256(text.content.encode()).hexdigest()
    assert got["<b>", "conversion"].content == got["<c>", "conversion"].content == ""
    assert got["<d>", "conversion"].content.count("long text") == 50_000
    written = {r.record_id: r.record for r in serialized(records).collect()}[text.record_id]
    head, _, rest = written.partition("\r\n\r\n")
    size = int(head.split("Content-Length: ")[1])
    assert rest.encode()[:size].decode() == text.content and rest.encode()[size:] == b"\r\n\r\n"
    assert "WARC-Refers-To: <a>" in head and f"WARC-Payload-Digest: {text.payload_digest}" in head


def test_the_whole_source_header_is_kept(spark):
    header = f"{HEADER}\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n  Path=/\r\nETag:\"x:y\""
    rows = [("<a>", "http://x/", "d1", f"{header}\r\n\r\n<p>x</p>")]
    records = derived_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, content string"))
    about = records.where("record_type = 'metadata'").first().content.split("\r\n")
    assert about[2:7] == ["http-content-type: text/html", "http-server: s1", "http-set-cookie: a=1",
                          "http-set-cookie: b=2; Path=/", 'http-etag: "x:y"']


def test_all_character_references_are_decoded(spark):
    page = "<title>Caf&eacute;&#13;&#10;x: &#x2019;</title><p>&copy; 2 &middot; it&#x2019;s &#128512; &amp;copy;</p>"
    rows = [("<a>", "http://x/", "d1", f"{HEADER}\r\n\r\n{page}")]
    records = derived_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, content string"))
    got = {r.record_type: r.content for r in records.collect()}
    assert got["conversion"].endswith("\n© 2 · it’s 😀 &copy;")
    assert "title: Café x: ’\r\n" in got["metadata"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "record_id string, target_uri string, date string, content string")
    assert derived_records(empty).count() == 0
