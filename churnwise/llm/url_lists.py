"""Filtering page captures by dated URL lists.

List publishers add and remove entries over time, and a capture must be judged by
the list as it stood when the page was fetched. The dated entries become validity
intervals, and an as-of join looks up every capture's day in them.

All that counts about a capture is its host, its page and its day, so these are
made distinct before anything is joined: a host with a third of all captures costs
one lookup a day. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_URL = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[0-9]*)?([^?#]*)"


def url_host(url: Column) -> Column:
    """The host in lower case without a final dot; empty if the text is no URL."""
    return F.rtrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))


def url_page(url: Column) -> Column:
    """Host and path, without scheme, port, query, fragment and final slashes."""
    return F.concat(url_host(url), F.rtrim(F.regexp_extract(url, _URL, 2), F.lit("/")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(category, pattern, valid_from, valid_to) of dated list entries; ``valid_to`` is exclusive, null if open.

    ``entries`` has category, pattern, listed_on (date) and action (``add`` or
    ``remove``). Of several actions on one day, adding wins. Case and final slashes
    of patterns do not matter. Entries without pattern or date, or with another
    action, count for nothing.
    """
    daily = entries.where("pattern IS NOT NULL AND listed_on IS NOT NULL AND action IN ('add', 'remove')") \
        .groupBy("category", F.rtrim(F.lower("pattern"), F.lit("/")).alias("pattern"), F.col("listed_on").alias("valid_from")) \
        .agg(F.max(F.col("action") == "add").alias("listed"))
    history = Window.partitionBy("category", "pattern").orderBy("valid_from")  # one row a day at most
    changes = daily.withColumn("before", F.lag("listed", 1, False).over(history)).where("listed != before")
    return changes.withColumn("valid_to", F.lead("valid_from").over(history)).where("listed") \
        .select("category", "pattern", "valid_from", "valid_to")


def _hits(lookups: DataFrame, by: str, intervals: DataFrame) -> DataFrame:
    """The entries that hold for each (``by``, day); ``lookups`` has a row for each pattern to look up."""
    as_of = ((F.col("lookup") == F.col("pattern")) & (F.col("day") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
    return lookups.join(intervals, as_of).groupBy(by, "day").agg(
        F.collect_set(F.struct("category", "pattern")).alias(f"{by}_entries"))


def match_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with ``entries``, the (category, pattern) pairs active when it was fetched, and ``blocked``.

    ``captures`` has url and fetched_at beside columns of its own, which are kept
    unless they have the names of the two results. A pattern is a domain, which
    covers its subdomains, or a host with a path, which covers that page. A
    capture without URL or fetch time matches nothing; repeated rows stay.
    """
    intervals = validity_intervals(entries)
    own = [F.col(c).alias(f"own_{c}") for c in captures.columns if c not in ("entries", "blocked")]
    keyed = captures.select(*own, url_host(F.col("url")).alias("host"), url_page(F.col("url")).alias("page"),
                            F.to_date("fetched_at").alias("day"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    by_host = _hits(keyed.where("host != '' AND day IS NOT NULL").select("host", "day").distinct()
                    .withColumn("lookup", F.explode(domains)), "host", intervals)
    by_page = _hits(keyed.where("page != host AND day IS NOT NULL").select("page", "day").distinct()
                    .withColumn("lookup", F.lower("page")), "page", intervals)
    none = F.array().cast("array<struct<category:string,pattern:string>>")
    found = F.sort_array(F.concat(F.coalesce("host_entries", none), F.coalesce("page_entries", none)))
    return keyed.join(by_host, ["host", "day"], "left").join(by_page, ["page", "day"], "left") \
        .withColumn("entries", found).select(
            *[F.col(f"own_{c}").alias(c) for c in captures.columns if c not in ("entries", "blocked")],
            "entries", (F.size("entries") > 0).alias("blocked"))
