"""Resolving not-modified revisits of a web archive.

A crawler that is told "not modified" stores a revisit record without content.  Its content is that of the
latest earlier full response for the same address, if the validators of the two agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields of a 304 response that replace those of the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: An address with very many captures is worked on in slices of this length.
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """One spelling for each address: lower-case scheme and host, no default port or fragment, sorted query.

    What does not look like an address with scheme and host is only trimmed.
    """
    url = F.trim(url)
    bare = F.regexp_replace(url, "#.*$", "")
    shape = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?]*)([^?]*)(?:\?(.*))?$"
    part = [F.regexp_extract(bare, shape, k) for k in range(5)]
    scheme, host = F.lower(part[1]), F.lower(part[2])
    port = F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).when(scheme == "https", F.regexp_replace(host, ":443$", ""))
    query = F.array_join(F.array_sort(F.filter(F.split(part[4], "&"), lambda x: x != "")), "&")
    path = F.when(part[3] == "", "/").otherwise(part[3])
    full = F.concat(scheme, F.lit("://"), F.coalesce(port, host), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(bare.rlike(shape), full).otherwise(url)


def header_entries(headers: Column) -> Column:
    """Header fields by lower-case name as sorted (key, value) pairs; of repeated names the last value counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]))
    return F.array_sort(F.coalesce(last, F.array().cast("array<struct<key:string,value:string>>")))


def _value(entries: Column, name: str) -> Column:
    return F.element_at(F.map_from_entries(entries), name)


def resolve_revisits(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Find the full response behind every revisit record.

    ``records`` has record_id, record_type (``response`` or ``revisit``), url, captured_at (timestamp), status,
    digest (of the payload) and headers (a map).  Responses with status 200 are full.  Returns a row for each
    revisit: record_id, canonical_url, captured_at, response_id, outcome and headers.

    outcome is ``missing`` if no full response was captured strictly earlier; otherwise it names the first
    validator that both records have, ``digest``, ``etag`` or ``last-modified``, if its values agree, is
    ``changed`` if they differ, and ``unchecked`` if they share none.  Entity tags are compared weakly.  Of
    responses captured at one instant the largest record_id counts.  headers are the response's, with the
    permitted fields of the revisit in their place; for ``missing`` and ``changed`` they are the revisit's
    own.  Records without a url or time are missing their response.  Rows that repeat are resolved each.

    Records are ordered within an address and time slice, so an address that holds a third of all captures is
    spread over many tasks; from slice to slice only the latest response is handed on.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    rows = records.select(
        "record_id", "record_type", canonical_url(F.col("url")).alias("canonical_url"), "captured_at", at.alias("at"),
        F.floor(at / (slice_seconds * 1_000_000)).alias("slice"), "status", "digest", header_entries(F.col("headers")).alias("headers"))
    is_full = (F.col("record_type") == "response") & (F.col("status") == 200) & F.col("at").isNotNull() & F.col("canonical_url").isNotNull()
    rows = rows.withColumn("full", F.when(is_full, F.struct("at", "record_id", "digest", "headers")))

    address = Window.partitionBy("canonical_url")
    before_slice = address.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = rows.groupBy("canonical_url", "slice").agg(F.max("full").alias("latest")).select(
        "canonical_url", "slice", F.max("latest").over(before_slice).alias("handed_on"))
    in_slice = Window.partitionBy("canonical_url", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("near", F.max("full").over(in_slice)).where("record_type = 'revisit'")
    found = rows.join(handed_on.where("handed_on IS NOT NULL"), ["canonical_url", "slice"], "left")
    found = found.withColumn("response", F.coalesce("near", "handed_on"))

    checks = [("digest", F.col("digest"), F.col("response.digest"))]
    for name in ("etag", "last-modified"):
        own, stored = _value(F.col("headers"), name), _value(F.col("response.headers"), name)
        checks.append((name, F.regexp_replace(own, "^W/", ""), F.regexp_replace(stored, "^W/", "")))
    outcome = F.when(F.col("response").isNull(), "missing")
    for name, own, stored in checks:
        outcome = outcome.when(own == stored, name).when(own != stored, "changed")
    found = found.withColumn("outcome", outcome.otherwise("unchecked"))

    fresh = F.filter("headers", lambda e: e["key"].isin(*PERMITTED))
    stored = F.filter("response.headers", lambda e: ~F.exists(fresh, lambda x: x["key"] == e["key"]))
    is_resolved = ~F.col("outcome").isin("missing", "changed")
    merged = F.when(is_resolved, F.array_sort(F.concat(stored, fresh))).otherwise(F.col("headers"))
    return found.select("record_id", "canonical_url", "captured_at", F.when(is_resolved, F.col("response.record_id")).alias("response_id"),
                        "outcome", F.map_from_entries(merged).alias("headers"))
