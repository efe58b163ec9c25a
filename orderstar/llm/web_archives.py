"""Metadata and plain-text records derived from archived web responses.

For every response record of a web archive (WARC) two records are made: a conversion record
with the page's visible text, and a metadata record about it. Both refer to the response by
its record id, and keep its address, date and digests.
"""

from __future__ import annotations

import html
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_END = "\r\n\r\n"
BLOCKS = "p|div|br|h[1-6]|li|ul|ol|tr|table|title|article|section|nav|header|footer|blockquote|pre"


def visible_text(page: Column) -> Column:
    """The text of a page without markup, scripts and styles; blocks begin a new line."""
    steps = [(r"(?is)<!--.*?-->|<(script|style|template)\b.*?</\1\s*>", " "), (r"\s+", " "),
             (rf"(?i)</?(?:{BLOCKS})\b[^>]*>", "\n"), (r"<[a-zA-Z/!?][^>]*>", "")]
    text = _decoded(reduce(lambda value, step: F.regexp_replace(value, *step), steps, page))
    return F.trim(F.regexp_replace(text, r" *\n[ \n]*", "\n"), F.lit(" \n"))


def _decoded(text: Column) -> Column:
    """The text with its character references, named or by number, replaced as browsers do."""

    @F.arrow_udf("string")
    def decode(texts: pa.Array) -> pa.Array:
        return pa.array([value and html.unescape(value.replace("&nbsp;", " "))
                         for value in texts.to_pylist()], pa.string())

    return decode(text)


def _record_id(source: Column, kind: str) -> Column:
    """An id that is the same whenever the same record is derived again."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(F.concat_ws(" ", source, F.lit(kind))), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        F.lit(">"))


def _header_fields() -> Column:
    """All fields of ``http_header`` in their order, a line each, as ``http-`` and their name."""
    unfolded = F.regexp_replace("http_header", r"\r?\n[ \t]+", " ")
    lines = F.filter(F.split(F.regexp_replace(unfolded, r"^HTTP/[^\r\n]*", ""), r"\r?\n"),
                     lambda line: F.trim(line) != "")
    return F.array_join(F.transform(lines, lambda line: F.concat(
        F.lit("http-"), F.lower(F.trim(F.regexp_extract(line, "^[^:]*", 0))), F.lit(": "),
        F.trim(F.regexp_extract(line, "^[^:]*:(.*)", 1), F.lit(" \t")))), "\r\n")


def derived_records(responses: DataFrame) -> DataFrame:
    """A conversion and a metadata record for each response, as rows.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` and ``content``: the HTTP header,
    an empty line and the page, as text. The result has ``record_id``, ``record_type``,
    ``refers_to``, ``concurrent_to`` (the other record of the pair), ``target_uri``, ``date``,
    ``content_type``, ``block_digest``, ``payload_digest`` (of the source page) and ``content``.
    Responses without an id give no record, as nothing could refer to them. Without content,
    or without an HTTP header, the page and the header are empty.
    """
    split = F.instr("content", HEADER_END)
    pages = responses.where("record_id is not null").select(
        "record_id", "target_uri", "date", F.coalesce("content", F.lit("")).alias("content")).select(
        "record_id", "target_uri", "date",
        F.when(split > 0, F.substring("content", F.lit(1), split - 1)).otherwise("").alias("http_header"),
        F.when(split > 0, F.substring("content", split + 4, F.length("content"))).otherwise("").alias("page"))
    digest = F.concat(F.lit("sha256:"), F.sha2("page", 256))
    title = _decoded(F.regexp_extract("page", r"(?is)<title[^>]*>(.*?)</title", 1))
    pages = pages.withColumns({"text": visible_text(F.col("page")),
                               "title": F.trim(F.regexp_replace(title, r"\s+", " "))})
    fields = {
        "http-status-line": F.regexp_extract("http_header", r"^HTTP/[^\r\n]*", 0),
        "http-status": F.regexp_extract("http_header", r"^HTTP/\S+ +(\d+)", 1),
        "": _header_fields(), "title": F.col("title"),
        "language": F.regexp_extract("page", r"(?i)<html[^>]*\slang=[\"']?([\w-]+)", 1),
        "outlinks": F.regexp_count("page", F.lit(r"(?i)<a\s[^>]*href=")).cast("string")}
    described = F.concat_ws("\r\n", *[
        F.when(value != "", F.concat(F.lit(name and f"{name}: "), value)) for name, value in fields.items()])
    kinds = {"conversion": ("text/plain; charset=utf-8", F.col("text")),
             "metadata": ("application/warc-fields", F.concat(described, F.lit("\r\n")))}
    ids = {kind: _record_id(F.col("record_id"), kind) for kind in kinds}
    records = [F.struct(
        ids[kind].alias("record_id"), F.lit(kind).alias("record_type"),
        ids["metadata" if kind == "conversion" else "conversion"].alias("concurrent_to"),
        F.lit(content_type).alias("content_type"), content.alias("content"))
        for kind, (content_type, content) in kinds.items()]
    return pages.select(F.col("record_id").alias("refers_to"), "target_uri", "date",
                        digest.alias("payload_digest"), F.inline(F.array(*records))).select(
        "record_id", "record_type", "refers_to", "concurrent_to", "target_uri", "date", "content_type",
        F.concat(F.lit("sha256:"), F.sha2("content", 256)).alias("block_digest"), "payload_digest",
        "content")


def serialized(records: DataFrame) -> DataFrame:
    """``record_id`` and ``record``: the records as they stand in a WARC/1.1 file."""
    headers = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
               "WARC-Concurrent-To": "concurrent_to", "WARC-Target-URI": "target_uri",
               "WARC-Date": "date", "WARC-Block-Digest": "block_digest",
               "WARC-Payload-Digest": "payload_digest", "Content-Type": "content_type"}
    lines = [F.concat(F.lit(f"{name}: "), F.col(column)) for name, column in headers.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length("content").cast("string"))
    return records.select("record_id", F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, size), F.lit(HEADER_END), F.col("content"),
        F.lit(HEADER_END)).alias("record"))
