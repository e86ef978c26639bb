"""URL verdicts from prefix rules and an exact host list held in a Bloom filter cascade.

The cascade answers whether a host is listed without a join. Its first Bloom filter holds the
listed hosts. Other hosts of the corpus that it lets through by mistake go into a second filter,
listed hosts that this one wrongly holds into a third, and so on until no mistake is left. As
the filters are built over every host of the corpus, the answer is exact for all of them. Each
filter has as many bits as its keys need to let about a quarter as many others through.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionframe.llm.common import saved

#: (host suffix, path prefix, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Words in the name of a host that list it.
LISTED_WORDS = ("casino", "poker", "betting", "jackpot", "porn", "xxx", "viagra", "pills")
#: Filters are sent to every executor; above this many bits the list is joined instead.
MOST_BITS = 1 << 28


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """Struct ``rule`` and ``verdict`` of the longest rule that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    result = F.lit(None).cast("struct<rule:string,verdict:string>")
    for suffix, prefix, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == suffix) | host.endswith(f".{suffix}")) & path.startswith(prefix)
        result = F.when(fits, F.struct(F.lit(suffix + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(result)
    return result


@dataclass
class Filter:
    """A Bloom filter: a one-row table with its bits as 64-bit words."""

    bits: int
    hashes: int
    level: int
    words: DataFrame

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.level), F.lit(i), key), F.lit(self.bits)) for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        words, found = self.words.scalar(), F.lit(True)
        for place in self.places(key):
            word = F.get(words, F.shiftright(place, 6).cast("int"))
            found = found & (F.expr("1L") == F.call_function("shiftrightunsigned", word, (place % 64).cast("int")).bitwiseAND(F.lit(1)))
        return found


def bloom_filter(keys: DataFrame, n: int, others: int, level: int = 0, spare: int = 2) -> Filter | None:
    """A filter for the ``n`` rows of ``keys`` (key) that lets through about n / 2 ** ``spare`` of ``others`` more.

    None if it would take more than ``MOST_BITS``.
    """
    hashes = max(1, math.ceil(math.log2(max(1, others / n))) + spare)
    size = math.ceil(n * hashes * 1.4427 / 64) * 64
    if size > MOST_BITS:
        return None
    made = Filter(size, hashes, level, keys)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    filled = keys.select(F.explode(F.array(*made.places(F.col("key")))).alias("place")).groupBy(
        F.shiftright("place", 6).alias("id")
    ).agg(F.bit_or(one).alias("word"))
    dense = keys.sparkSession.range(size // 64).join(filled, "id", "left").select("id", F.coalesce("word", F.lit(0)).alias("word"))
    ordered = F.array_sort(F.collect_list(F.struct("id", "word")))
    made.words = saved(dense.agg(F.transform(ordered, lambda x: x["word"]).alias("words")), "filter")
    return made


def cascade(universe: DataFrame, spare: int = 2) -> list[Filter] | None:
    """Filters for ``universe``: distinct non-null ``key`` and whether it is ``listed``.

    A larger ``spare`` gives fewer but larger filters. None if a filter would be too large to
    send to every executor.
    """
    filters: list[Filter] = []
    inside, outside = universe.where("listed").select("key"), universe.where("not listed").select("key")
    n = inside.count()
    others = outside.count()
    while n:
        made = bloom_filter(inside, n, others, len(filters), spare)
        if made is None:
            return None
        filters.append(made)
        inside, outside = saved(outside.where(made.holds(F.col("key"))), "mistakes"), inside
        n, others = inside.count(), n
    return filters


def is_listed(key: Column, filters: list[Filter]) -> Column:
    """Exact for every key of the universe that the filters were built for."""
    result = F.lit(len(filters) % 2 == 1)
    for made in reversed(filters):
        result = F.when(made.holds(key), result).otherwise(F.lit(made.level % 2 == 1))
    return result


def with_listed(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """``rows`` (with ``host``) and ``listed``: whether their host is one of ``listed`` (key)."""
    hosts = rows.select(F.col("host").alias("key")).where("key is not null").distinct()
    marked = listed.where("key is not null").distinct().withColumn("listed", F.lit(True))
    universe = saved(hosts.join(marked, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed")), "hosts")
    filters = cascade(universe)
    if filters is None:
        return rows.join(universe.withColumnRenamed("key", "host"), "host", "left")
    return rows.withColumn("listed", is_listed(F.col("host"), filters))


def url_verdicts(pages: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict and listed of every page.

    A rule's verdict comes first. Without one, pages of listed hosts are blocked and others
    allowed. Hosts are listed by the words of their names. A null url, or one without ``://``,
    has an empty host and path and is allowed.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    named = F.lit(False)
    for word in LISTED_WORDS:
        named = named | F.col("key").contains(word)
    listed = rows.select(F.col("host").alias("key")).distinct().where(named)
    judged = with_listed(rows, listed).withColumn("by_rule", longest_rule(F.col("host"), F.col("path")))
    otherwise = F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", otherwise).alias("verdict"), "listed")
