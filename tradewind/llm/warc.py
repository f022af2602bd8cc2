"""Derive metadata and plain-text records from web-archive responses.

Each response yields two records in WARC form: ``metadata`` (JSON with the
response's headers, title and links) and ``conversion`` (the page as plain
text).  Both name the response they refer to, keep its address and date, and
carry digests of their own content and of the response's.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tradewind.session import ship_package

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.I | re.S)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title\s*>|\Z)", re.I | re.S)
_TAG = re.compile(r"</?([a-z][a-z0-9]*)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>|<[!?][^>]*>", re.I)
_LINK = re.compile(r"<(a|link|img|iframe)\b[^>]*?\b(?:href|src)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPACES = re.compile(r"[^\S\n]+")
#: Elements that do not end a line of text.
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr".split())


def without_hidden(page: str) -> str:
    """An HTML page without its comments, scripts, styles and templates."""
    return _HIDDEN.sub(" ", page)


def page_text(visible: str) -> str:
    """The text of an HTML page without hidden parts, one line per block, without blank lines."""
    body = _TITLE.sub("", visible)
    body = _TAG.sub(lambda tag: "" if (tag[1] or "").lower() in _INLINE else "\n", body)
    lines = _SPACES.sub(" ", html.unescape(body)).split("\n")
    return "\n".join(line for part in lines if (line := part.strip()))


def page_outline(visible: str, address: str) -> dict:
    """Title and links of an HTML page without hidden parts; links are made absolute where they are valid."""
    title = _TITLE.search(visible)
    links = []
    for tag, *targets in _LINK.findall(visible):
        target = html.unescape("".join(targets)).strip()
        try:
            links.append({"path": tag.lower(), "url": urljoin(address, target)})
        except ValueError:
            links.append({"path": tag.lower(), "url": target})
    return {"title": " ".join(html.unescape(title[1]).split()) if title else None, "links": links}


def digest(content: bytes) -> str:
    """The labelled digest that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record(kind: str, content_type: str, content: str, response: Mapping, source_digest: str) -> dict:
    block = content.encode()
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {response["record_id"]}')}>"
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": response["record_id"],
        "WARC-Target-URI": response["target_uri"], "WARC-Date": response["date"],
        "WARC-Source-Payload-Digest": source_digest, "WARC-Block-Digest": digest(block),
        "Content-Type": content_type, "Content-Length": len(block),
    }
    header = "".join(f"{name}: {_SPACES.sub(' ', str(value)).replace(chr(10), ' ')}\r\n" for name, value in fields.items() if value is not None)
    return {"warc_type": kind, "record_id": record_id, "refers_to": response["record_id"], "target_uri": response["target_uri"],
            "source_digest": source_digest, "block_digest": fields["WARC-Block-Digest"], "content_length": len(block),
            "content": content, "header": f"WARC/1.1\r\n{header}\r\n"}


def derive(response: Mapping, made_at: str) -> list[dict]:
    """The metadata and the conversion record of one response."""
    page, response = response["payload"] or "", {**response, "date": response["date"] or made_at}
    source_digest, visible = digest(page.encode()), without_hidden(page)
    headers = dict(response["http_headers"] or {})
    outline = {"headers": headers, "payload_digest": source_digest, **page_outline(visible, response["target_uri"] or "")}
    return [_record("metadata", "application/json", json.dumps(outline, ensure_ascii=False), response, source_digest),
            _record("conversion", "text/plain", page_text(visible), response, source_digest)]


def derive_records(responses: DataFrame, made_at: str | None = None) -> DataFrame:
    """Two derived records for each response.

    Records must have a date; ``made_at`` (ISO text, by default the time now)
    stands in where the response has none.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (ISO text),
    ``http_headers`` (map) and ``payload`` (HTML); its other columns are kept in
    front unless they are named like a result.  Returns ``warc_type``,
    ``record_id``, ``refers_to``, ``target_uri``, ``source_digest``,
    ``block_digest``, ``content_length`` (bytes), ``content`` and ``record``
    (the whole record, ready to be written).

    A null payload counts as empty and gives an empty text; null headers are
    left out.  The same response always gives the same record ids.
    """
    ship_package(responses.sparkSession)
    made_at = made_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = ("record_id", "target_uri", "date", "http_headers", "payload")
    result = ("warc_type string, record_id string, refers_to string, target_uri string, source_digest string, "
              "block_digest string, content_length long, content string, header string")
    names = [field.split()[0] for field in result.split(", ")][:-1]

    @F.pandas_udf(f"array<struct<{', '.join(f.replace(' ', ': ') for f in result.split(', '))}>>")
    def records(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([derive(dict(zip(fields, row)), made_at) for row in zip(*batch)], dtype=object)

    kept = [c for c in responses.columns if c not in (*fields, *names, "record")]
    record = F.concat("_derived.header", "_derived.content", F.lit("\r\n\r\n")).alias("record")
    return (responses.select(*kept, F.explode(records(*fields)).alias("_derived"))
            .select(*kept, *[f"_derived.{name}" for name in names], record))


def write_records(records: DataFrame, path: str) -> None:
    """Write records as compressed WARC files, one per partition, to a new folder.

    Each file is one compressed stream, which readers take from its start.
    """
    # Every record ends with two line ends; the writer adds the second one.
    block = F.col("record").substr(F.lit(1), F.length("record") - 2)
    records.select(block).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files with text content: ``fields`` (a map of the header) and ``content``.

    Fails if a record is not as long as its header says.
    """
    start = "WARC/1.1\r\n"
    parts = spark.read.option("lineSep", "\r\n\r\n" + start).text(path)
    head = F.regexp_replace("value", f"^{start}", "")
    parted = parts.select(F.split(head, "\r\n\r\n", 2).alias("p"))
    fields = F.str_to_map(F.col("p")[0], F.lit("\r\n"), F.lit(": "))
    content = F.regexp_replace(F.col("p")[1], r"\r\n\r\n\z", "")
    whole = F.octet_length("content") == F.col("fields")["Content-Length"].cast("long")
    return parted.select(fields.alias("fields"), content.alias("content")).select(
        "fields", F.when(whole, F.col("content")).otherwise(F.raise_error(F.lit("a record differs from its stated length"))).alias("content"))


def page_responses(pages: DataFrame) -> DataFrame:
    """Stored pages (``page_id``, ``url``, ``html``) as responses; their ids follow from address and content."""
    name = F.sha2(F.concat_ws(" ", F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))), 256)
    part = lambda start, length: F.substring(name, start, length)
    record_id = F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", part(1, 8), part(9, 4), part(13, 4), part(17, 4), part(21, 12)), F.lit(">"))
    return pages.select("page_id", record_id.alias("record_id"), F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"),
                        F.lit(None).cast("map<string,string>").alias("http_headers"), F.col("html").alias("payload"))


def page_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """Metadata and plain-text records of the ``pages`` table under ``root``."""
    return derive_records(page_responses(spark.read.parquet(f"{root}/pages.parquet"))).drop("record")
