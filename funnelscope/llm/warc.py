"""Web captures in WARC archives: writing pages and assembling transactions.

One capture is a transaction of several records: the request, the response (or
a revisit of an earlier response with the same payload) and metadata.  They
name each other by identifier in their concurrent-to headers, and may lie
anywhere in the archives.  Reading brings them together again as one nested row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm.tables import stored
from funnelscope.llm.warc_source import COLUMNS, SCHEMA, WarcSource

REVISIT_PROFILE = "same payload as the record referred to"
_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base32, as WARC digests are written."""
    # Five hexadecimal digits are four digits to base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _identifier(*parts: Column) -> Column:
    """A record identifier that is the same whenever the parts are."""
    digest = F.md5(F.to_json(F.struct(*[p.alias(f"p{i}") for i, p in enumerate(parts)])))
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))


def write_pages(pages: DataFrame, folder: str, captured_at: datetime | None = None) -> None:
    """Add the captures of pages (page_id, url, html) to the archives in a folder.

    Every page becomes a request, a response and a metadata record that holds
    its page_id.  Of pages with the same payload the first by page_id, then url,
    keeps it; the others become revisits that refer to its response and carry no
    payload.  A null html is an empty payload, and empty payloads are alike too.
    Null ids and addresses come last and stay null.  Rows equal in all three
    columns are one capture.  Other columns are not read.
    """
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         payload.alias("payload")).withColumn("sha1", F.sha1("payload")).withColumn(
        "digest", base32(F.col("sha1")))
    identifier = lambda kind: _identifier(F.lit(kind), F.lit(date), F.col("page_id"), F.col("url"), F.col("digest"))
    pages = pages.withColumn("id", identifier("response"))
    order = F.struct(F.col("page_id").isNull(), "page_id", F.col("url").isNull(), "url", "id")
    # Only payloads that several pages share; the table's true size decides how it is joined.
    shared = stored(pages.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(order)["id"].alias("first"))
                    .where("n > 1").select("digest", "first"), "shared-payloads")
    pages = pages.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("id"), F.col("first")))

    revisit = F.col("refers_to").isNotNull()
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    target = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)", 1)
    asked = F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(" HTTP/1.1\r\nHost: "), host)
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.length("payload"))
    fields = F.concat(F.coalesce(F.concat(F.lit("page_id: "), "page_id", F.lit("\r\n")), F.lit("")),
                      F.when(revisit, F.lit(f"revisit: {REVISIT_PROFILE}\r\n")).otherwise(""))

    def record(**values: Column) -> Column:
        values = {"date": F.lit(date), "uri": F.col("url"), **values}
        types = dict(part.split(" ", 1) for part in SCHEMA.split(", "))
        return F.struct(*[values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in COLUMNS])

    http = lambda part: F.lit(f"application/http; msgtype={part}")
    records = F.array(
        record(type=F.when(revisit, "revisit").otherwise("response"), id=F.col("id"), refers_to=F.col("refers_to"),
               payload_digest=F.concat(F.lit("sha1:"), "digest"), content_type=http("response"), head=answer,
               payload=F.when(~revisit, F.col("payload"))),
        record(type=F.lit("request"), id=identifier("request"), concurrent_to=F.array("id"),
               content_type=http("request"), head=F.coalesce(asked, F.lit("GET / HTTP/1.1"))),
        record(type=F.lit("metadata"), id=identifier("metadata"), concurrent_to=F.array("id"),
               content_type=F.lit("application/warc-fields"), payload=fields.cast("binary")))
    pages.sparkSession.dataSource.register(WarcSource)
    pages.select(F.inline(records)).write.format("warc").mode("append").save(folder)


def read_captures(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One nested row per capture in the archives of a folder.

    capture_id is the identifier that the records of a capture share: that of the
    record which names no other, usually the response.  response is a struct
    (type, id, date, uri, refers_to, payload_digest, head, payload_bytes, payload);
    its type can also be revisit or resource.  payload_digest and payload_bytes
    come from the stored bytes, and from the header and null for a revisit.
    requests and metadata are arrays of structs (id, head, payload), empty where a
    capture has none.  Requests or metadata without a response have a row with a
    null response.  Repeated records count once.  Without payloads the page
    contents are left out before the records are brought together.
    """
    spark.dataSource.register(WarcSource)
    records = spark.read.format("warc").load(folder).withColumn("sha1", F.sha1("payload"))
    revisit = F.col("type") == "revisit"
    response = F.struct(
        "type", "id", "date", "uri", "refers_to",
        F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(
            base32(F.col("sha1"))).alias("payload_digest"), "head",
        F.when(~revisit, F.octet_length("payload").cast("long")).alias("payload_bytes"),
        *([F.col("payload")] if payloads else []))
    answers = F.col("type").isin("response", "revisit", "resource")
    part = F.struct("id", "head", "payload")
    parts = records.where(answers | F.col("type").isin("request", "metadata")).select(
        F.coalesce(F.get("concurrent_to", F.lit(0)), F.col("id")).alias("capture_id"),
        F.when(answers, response).alias("response"),
        F.when(F.col("type") == "request", part).alias("request"),
        F.when(F.col("type") == "metadata", part).alias("about"))
    whole = parts.groupBy("capture_id").agg(*[
        F.array_distinct(F.collect_list(c)).alias(c) for c in ("response", "request", "about")])
    return whole.select("capture_id", F.explode_outer("response").alias("response"),
                        F.col("request").alias("requests"), F.col("about").alias("metadata"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to) of every archived page.

    refers_to is the page_id whose payload a revisit shares, and null for a
    response.  Bytes and digest of a revisit are those of that payload.
    """
    page_id = F.regexp_extract(F.get("metadata", F.lit(0))["payload"].cast("string"), r"page_id: (-?\d+)", 1)
    pages = stored(read_captures(spark, folder, payloads=False).where("response is not null").select(
        F.nullif(page_id, F.lit("")).cast("long").alias("page_id"), "response.*"), "archived-pages")
    origin = pages.where("type <> 'revisit'").select(
        F.col("id").alias("refers_to"), F.col("page_id").alias("original"),
        F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
    return pages.join(origin, "refers_to", "left").select(
        "page_id", F.col("uri").alias("url"), F.coalesce("payload_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("digest", "payload_digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("original").alias("refers_to"))
