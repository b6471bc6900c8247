"""Resolving web archive records that say "not modified".

A crawler that gets status 304 stores a revisit record without a body. It stands
for the latest earlier full response of the same page. This joins the two as of
the revisit's time, checks that the revisit's validators agree with that
response, and gives the headers the page then had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a stored response that a "not modified" answer may not change: they
# describe the stored body or a single connection.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade")
TRACKING = r"^(utm_[a-z]*|gclid|fbclid|msclkid)(=|$)"
SLICE_SECONDS = 6 * 3600


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page; null stays null.

    Scheme, "www.", user, default port, fragment, tracking parameters and a
    slash at the end are dropped, the host is lower-cased and parameters sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    place = F.regexp_extract(bare, r"^([^?]*)", 1)
    host = F.regexp_replace(F.lower(F.regexp_extract(place, "^([^/]*)", 1)),
                            r"^([^@]*@)?(www\.)?|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(place, "^[^/]*(.*)$", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~F.lower(p).rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(
        F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _lower_keys(headers: str) -> Column:
    """Header map with lower-case names; of names that differ only in case the last counts."""
    entries = F.transform(F.map_entries(F.coalesce(F.col(headers), F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda o: o["key"] == e["key"]))
    return F.map_from_entries(last)


def _tag(headers: str) -> Column:
    """Entity tag for weak comparison."""
    return F.regexp_replace(F.trim(F.col(headers)["etag"]), "^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit record of ``captures``, with the response it stands for.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``, ``kind``
    ("response" or "revisit"; other rows are ignored) and ``headers``, a map.
    Returns ``record_id``, ``page`` (canonical URL), ``captured_at``,
    ``refers_to`` and ``refers_to_at`` (the latest response captured earlier, the
    larger id on a tie), ``outcome`` and ``headers``. The outcome is:

    - "resolved": entity tags agree or, where one is missing, modification dates;
    - "unproven": neither can be compared;
    - "changed": the validators contradict each other;
    - "no response": nothing earlier, or the URL or time is null.

    A resolved or unproven revisit has the response's headers, updated by its own
    save for those that describe the stored body. Otherwise ``headers`` is null.

    The latest earlier response is a running maximum, taken per page and slice of
    time, so a page with a large share of the records spreads over many tasks.
    """
    rows = captures.where("kind in ('response', 'revisit')").select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at",
        (F.col("kind") == "response").alias("full"), _lower_keys("headers").alias("headers"))
    slice_ = F.floor(F.unix_timestamp("captured_at") / SLICE_SECONDS)
    timed = rows.where("page is not null and captured_at is not null").select(
        "record_id", "page", "captured_at", "full", slice_.alias("slice"),
        F.when(F.col("full"), F.struct("captured_at", "record_id")).alias("response"))
    # At equal times revisits sort first, so they do not see that moment's responses.
    order = Window.partitionBy("page", "slice").orderBy("captured_at", "full")
    earlier_slices = Window.partitionBy("page").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    before = timed.groupBy("page", "slice").agg(F.max("response").alias("last")).select(
        "page", "slice", F.max("last").over(earlier_slices).alias("before"))
    found = timed.withColumn("within", F.max("response").over(
        order.rowsBetween(Window.unboundedPreceding, -1))).where("not full").join(
        before, ["page", "slice"]).select("record_id", F.coalesce("within", "before").alias("of"))

    stored = rows.where("full").select(F.col("record_id").alias("refers_to"),
                                       F.col("headers").alias("stored"))
    revisits = rows.where("not full").join(found, "record_id", "left").select(
        "record_id", "page", "captured_at", "headers", F.col("of.record_id").alias("refers_to"),
        F.col("of.captured_at").alias("refers_to_at"))
    joined = revisits.join(stored, "refers_to", "left")
    same_tag = _tag("headers") == _tag("stored")
    same_date = F.trim(F.col("headers")["last-modified"]) == F.trim(F.col("stored")["last-modified"])
    agree = F.coalesce(same_tag, same_date)
    outcome = (F.when(F.col("refers_to").isNull(), "no response").when(agree, "resolved")
               .when(~agree, "changed").otherwise("unproven"))
    news = F.map_filter("headers", lambda k, v: ~k.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.map_contains_key(news, k)), news)
    return joined.select("record_id", "page", "captured_at", "refers_to", "refers_to_at",
                         outcome.alias("outcome"),
                         F.when(outcome.isin("resolved", "unproven"), merged).alias("headers"))
