"""URL filtering by a policy list and by rules mined from labelled pages.

FP-growth finds combinations of URL tokens that go along with blocked pages;
tokens that are always on the same pages take part as one.  URLs of many tokens
would multiply its search, so their sets grow item by item, and only while each
item can still make a better rule.
Rules of enough support and confidence are kept, less those that a shorter rule
of at least their confidence makes needless.  To match them, an inverted index
lists each rule under its rarest part: a URL meets only the rules listed under
its own tokens, and each of those is then compared whole.  Everything runs once
for each distinct URL and on built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockstat.session import discard, store

#: Standard errors between a rule's confidence and the lowest that it may really have.
Z = 1.96
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``;
    A-Z in lower case.  Empty for null and for a URL without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL: host labels, words of the path, query keys.

    Numbers are left out, as page numbers only swell the search.
    """
    host = F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host="), x))
    path = F.transform(F.split(F.lower(url_path(url)), r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path="), x))
    keys = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), 1), lambda x: F.concat(F.lit("key="), x))
    every = F.concat(host, path, F.coalesce(keys, F.array()))
    return F.array_distinct(F.filter(every, lambda x: ~x.rlike(r"=\d*$")))


def _lowest(pages: str, blocked: str) -> Column:
    """The lower end of Wilson's interval for the share of blocked pages."""
    n, share = F.col(pages), F.col(blocked) / F.col(pages)
    return (share + Z**2 / (2 * n) - Z * F.sqrt(share * (1 - share) / n + Z**2 / (4 * n**2))) / (1 + Z**2 / n)


def _items(rows: DataFrame, min_pages: int) -> DataFrame:
    """Tokens on at least ``min_pages`` blocked pages; those that are on the same
    pages throughout become one item, named after the first of them."""
    # Two XORs of 64 bits and two counts tell sets of pages apart.
    found = rows.select("page", "blocked", F.explode("own").alias("token")).groupBy("token").agg(
        F.count("*").alias("pages"), F.count_if("blocked").alias("blocked"),
        F.bit_xor(F.xxhash64("page")).alias("x"), F.bit_xor(F.xxhash64("page", F.lit(1))).alias("y"))
    return found.where(F.col("blocked") >= min_pages).groupBy("pages", "blocked", "x", "y").agg(
        F.min("token").alias("item"), F.sort_array(F.collect_set("token")).alias("names")).select(
        "item", "names", "pages", "blocked", _lowest("pages", "blocked").alias("lowest"))


def _grown_sets(pages: DataFrame, min_pages: int) -> list[DataFrame]:
    """Sets of two and more items that blocked pages marked ``apart`` hold, with the
    labelled pages that hold them: items, pages, blocked; a table for each size.

    Each set grows by the items that follow its own in the pages that hold it.
    It is kept where every item of it rules out allowed pages: otherwise the set
    without that item is as good a rule, and so it is for all larger sets.
    """
    held, path = store(
        pages.groupBy(F.array().cast("array<string>").alias("items"), F.col("items").alias("more")).agg(
            F.count("*").alias("pages"), F.count_if("blocked").alias("blocked"),
            F.bool_or(F.col("blocked") & F.col("apart")).alias("apart")), "url-sets-held")
    sets = held.groupBy("items").agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))
    totals = [F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"), F.bool_or("apart").alias("apart")]
    found: list[DataFrame] = []
    while True:
        grown = held.select("*", F.posexplode("more").alias("at", "item")).select(
            F.concat("items", F.array("item")).alias("items"), F.slice("more", F.col("at") + 2, F.size("more")).alias("more"),
            "pages", "blocked", "apart")
        frequent = grown.groupBy("items").agg(*totals).where(F.col("apart") & (F.col("blocked") >= min_pages))
        fewer = sets.select(F.col("items").alias("fewer"), (F.col("pages") - F.col("blocked")).alias("allowed"))
        sets, _ = store(
            frequent.withColumn("item", F.explode("items")).withColumn("fewer", F.array_remove("items", F.col("item")))
            .join(fewer, "fewer").where(F.col("allowed") > F.col("pages") - F.col("blocked"))
            .groupBy("items", "pages", "blocked").agg(F.count("*").alias("n")).where(F.col("n") == F.size("items")).drop("n"),
            "url-sets")
        if sets.isEmpty():
            discard(pages.sparkSession, path)
            return found[1:]
        found.append(sets)
        # Where all pages of a set are blocked, no further item can say more.
        mixed = sets.where(F.col("blocked") < F.col("pages")).select("items")
        before = path
        held, path = store(grown.where(F.size("more") > 0).join(mixed, "items", "left_semi")
                           .groupBy("items", "more").agg(*totals), "url-sets-held")
        discard(pages.sparkSession, before)


def _combinations(rows: DataFrame, items: DataFrame, min_pages: int, combined: int, vocabulary: int) -> DataFrame:
    """Sets of two and more items that blocked pages share, with the labelled pages
    that hold them: items, pages, blocked.  Sets that can't be better than a
    smaller one may be missing."""
    # Where all pages of an item are blocked, no further item can say more.
    mixed = items.where(F.col("blocked") < F.col("pages")).select("item", "pages", "lowest")
    common = mixed.orderBy(F.desc("lowest"), "item").limit(vocabulary).select("item", F.lit(True).alias("common"))
    # Rare items first, so that the many pages of a frequent one have few items to follow.
    pages, _ = store(
        rows.select("page", "blocked", F.explode("own").alias("item")).join(mixed.join(common, "item", "left"), "item")
        .groupBy("page", "blocked").agg(F.array_sort(F.collect_list(F.struct("pages", "item")))["item"].alias("items"),
                                        F.count("common").alias("common"))
        .select("blocked", "items", ((F.size("items") > combined) | (F.col("common") < F.size("items"))).alias("apart")),
        "url-items")
    short = pages.where(F.col("blocked") & ~F.col("apart"))
    # Half a page less, so that rounding can't ask for one more.
    support = min(1.0, (min_pages - 0.5) / max(short.count(), 1))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(short).freqItemsets.where(F.size("items") > 1)
    sets, _ = store(sets.select(F.array_sort("items").alias("items")), "url-item-sets")
    # FP-growth saw blocked pages only; the counts are those of all labelled pages.
    rarest = sets.withColumn("item", F.explode("items")).join(items, "item").groupBy("items").agg(
        F.min_by("item", F.struct("pages", "item")).alias("token"))
    every = (rows.select("blocked", "own", F.explode("own").alias("token")).join(rarest, "token")
             .where(F.size(F.array_except("items", "own")) == 0)
             .groupBy("items").agg(F.count("*").alias("pages"), F.count_if("blocked").alias("blocked")))
    if pages.where(F.col("blocked") & F.col("apart")).isEmpty():
        return every
    for found in _grown_sets(pages, min_pages):
        every = every.unionByName(found.withColumn("items", F.array_sort("items")))
    # Both searches find the sets that both kinds of pages hold, with the same counts.
    return every.distinct()


def mine_rules(labelled: DataFrame, min_confidence: float, min_pages: int, combined: int = 8,
               vocabulary: int = 100_000) -> DataFrame:
    """Token combinations that mark a blocked page, from ``labelled`` (url, blocked).

    A rule has to hold for ``min_pages`` pages, however many there are, and so
    often that chance alone doesn't lift it over ``min_confidence``: the lower
    end of Wilson's interval has to reach that.  Every token can be a rule by
    itself, and so can every combination.  FP-growth combines the tokens of pages
    with at most ``combined`` of them, all among the ``vocabulary`` tokens that go
    most with blocked pages.  What the other pages hold is combined size by size,
    without the sets that a smaller one makes needless, as their number doubles
    with each token of a URL.  The two bounds only share out the work: the rules
    are the same with any.

    Returns names, confidence, support and token.  ``names`` has an array for
    each part of the rule; a URL needs one token of each, as tokens that are
    always together in the labelled pages count as one.  The rule is listed once for each ``token``
    of the part that fewest labelled URLs hold.  Rows with a null url or label teach nothing.
    """
    rows = labelled.where(F.col("url").isNotNull() & F.col("blocked").isNotNull())
    rows, _ = store(rows.select(F.monotonically_increasing_id().alias("page"), "blocked", url_tokens(F.col("url")).alias("own")),
                    "url-tokens")
    items, _ = store(_items(rows, min_pages), "url-vocabulary")
    every = items.select(F.array("item").alias("items"), "pages", "blocked").unionByName(
        _combinations(rows, items, min_pages, combined, vocabulary))
    rules, _ = store(every.where(_lowest("pages", "blocked") >= min_confidence).select(
        "items", (F.col("blocked") / F.col("pages")).alias("confidence"), F.col("blocked").alias("support")), "url-rules")
    # A rule is needless beside one with fewer of its items and no less confidence.
    short = rules.select(F.col("items").alias("fewer"), F.col("confidence").alias("other"))
    listed = rules.withColumn("item", F.explode("items"))
    needless = listed.join(short, F.element_at("fewer", 1) == F.col("item")).where(
        (F.size("fewer") < F.size("items")) & (F.col("other") >= F.col("confidence"))
        & (F.size(F.array_except("fewer", "items")) == 0)).select("items").distinct()
    index = (listed.join(needless, "items", "left_anti").join(items.select("item", "names", "pages"), "item")
             .groupBy("items", "confidence", "support")
             .agg(F.collect_list("names").alias("names"), F.min_by("names", F.struct("pages", "item")).alias("rarest")))
    return store(index.select("names", "confidence", "support", F.explode("rarest").alias("token")), "url-index")[0]


def policy_matches(urls: DataFrame, policy: Sequence[tuple[str, str]]) -> DataFrame:
    """The longest entry of ``policy`` that fits each URL: url, rule, verdict.

    An entry is a verdict and a host with a path, such as ``("block",
    "example.com/de/")``.  It fits the host and its subdomains where the URL's
    path starts with the entry's.  URLs that no entry fits are left out.
    """
    entries = [(rule, verdict, *rule.partition("/")[::2]) for verdict, rule in policy]
    table = urls.sparkSession.createDataFrame(
        [(r, v, host, "/" + path) for r, v, host, path in entries],
        "rule string, verdict string, rule_host string, rule_path string")
    labels = F.split(url_host(F.col("url")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    fits = (urls.select("url", F.explode(suffixes).alias("suffix"))
            .join(table, F.col("suffix") == F.col("rule_host"))
            .where(url_path(F.col("url")).startswith(F.col("rule_path"))))
    return fits.groupBy("url").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")).select(
        "url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, labelled: DataFrame, policy: Sequence[tuple[str, str]] = (),
               min_confidence: float = 0.5, min_pages: int = 10) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url).

    Returns page_id, url, host, path, rule (the policy entry that decided, or
    null), verdict (``allow`` or ``block``), tokens (of the URL) and confidence
    that the mined rule which fits best names, or null.  The policy comes first, then mined
    rules; what neither fits is allowed, a null url too.  With no labelled
    pages there are no mined rules.  Repeated rows all get their verdict.
    """
    urls = pages.select("url").where(F.col("url").isNotNull()).distinct()
    listed = mine_rules(labelled, min_confidence, min_pages)
    met = (urls.withColumn("own", url_tokens(F.col("url"))).withColumn("token", F.explode("own"))
           .join(listed, "token").where(F.forall("names", lambda part: F.arrays_overlap(part, F.col("own"))))
           .groupBy("url").agg(F.max(F.struct("confidence", F.array_sort(F.array_intersect(
               F.flatten("names"), "own")).alias("tokens"))).alias("mined")))
    judged = policy_matches(urls, policy).join(met, "url", "full_outer")
    return (pages.select("page_id", "url").join(judged, "url", "left")
            .select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", F.when(F.col("mined").isNotNull(), F.lit("block")), F.lit("allow")).alias("verdict"),
                    F.col("mined.tokens").alias("tokens"), F.col("mined.confidence").alias("confidence")))
