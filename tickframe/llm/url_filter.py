"""URL filtering with Bloom filter cascades: exact answers from small bitmaps, without joins.

A blocklist names whole hosts, with everything below them, and single pages. A url therefore has a few
keys, its host, each parent host and its own address, and the question is which of them are listed. Rules
work alike: a host and the beginning of a path.

A Bloom filter over the listed keys answers with some false positives. As every key that can be asked is
known (the keys of the corpus), these can be found in advance: the next filter holds them, the one after
it the listed keys which that filter wrongly holds, and so on until a level has none. The first level that
does not hold a key decides, exactly. Filters take a few bits a listed key and are part of the expression.
The corpus' keys are only tested, where they are read; of them, just the false positives are shuffled.

Everything runs as DataFrame operations. A list whose filter would pass MOST_BITS is refused with an
error, as the filter goes to every task. Null urls and urls without ``://`` have no keys and are allowed;
repeated rows are judged alike; an empty table or list is fine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.expressions import let
from tickframe.session import cut_lineage, prepare

BITS_PER_KEY, HASHES = 8, 4
BUCKET = 1 << 15                # bits of one bitmap of Spark's bitmap functions
MOST_BITS = 1 << 29             # 64 MB

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Level:
    def __init__(self, number: int, bits: int, bitmap: bytes):
        self.number, self.bits = number, bits
        self._bitmap = F.lit(bytearray(bitmap))         # made once, so that all uses in a plan share the bytes

    def holds(self, key: Column) -> Column:
        """Whether the filter holds the key, or seems to."""
        byte = lambda p: F.conv(F.hex(F.substring(self._bitmap, F.shiftright(p, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
        return F.forall(F.array(*_positions(key, self.number, self.bits)), lambda p: F.getbit(byte(p), F.pmod(p, F.lit(8)).cast("int")) == 1)


def _positions(key: Column, number: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(number), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _build(keys: DataFrame, number: int, count: int) -> Level:
    bits = -(-max(1, count * BITS_PER_KEY) // BUCKET) * BUCKET
    if bits > MOST_BITS:
        raise ValueError(f"a filter for {count} keys takes {bits} bits; at most {MOST_BITS} go to every task")
    # Spark's bitmap functions count from 1, in buckets of BUCKET positions.
    spots = keys.select(F.explode(F.array(*_positions(F.col("key"), number, bits))).alias("at")).select((F.col("at") + 1).alias("at"))
    buckets = dict(spots.groupBy(F.bitmap_bucket_number("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at"))).collect())
    return Level(number, bits, b"".join(buckets.get(i + 1, bytes(BUCKET // 8)) for i in range(bits // BUCKET)))


@dataclass
class Cascade:
    levels: list[Level]

    def lists(self, key: Column) -> Column:
        """Whether a key of the universe is listed. Odd levels hold listed keys, even ones the others."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(~level.holds(key), level.number % 2 == 0).otherwise(answer)
        return answer


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """A cascade that tells for each key of ``universe`` (key) exactly whether ``listed`` (key) has it."""
    held = cut_lineage(listed.select("key").where("key is not null").distinct(), "listed")
    tested = universe.select("key").join(held, "key", "left_anti")      # the filter runs before this join
    levels: list[Level] = []
    while count := held.count():
        levels.append(_build(held, len(levels) + 1, count))
        wrong = cut_lineage(tested.where(levels[-1].holds(F.col("key"))).distinct(), "wrong")
        held, tested = wrong, held
    return Cascade(levels)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty if it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def url_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """The keys (host, then path) of a url that a list can have, longest first."""
    labels = F.split(host, r"\.")
    parents = let(labels, lambda x: F.transform(F.sequence(F.lit(1), F.size(x)), lambda i: F.array_join(F.slice(x, i, F.size(x)), ".")))
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths])
    keys = F.flatten(F.transform(parents, lambda h: F.transform(F.filter(starts, lambda p: p.isNotNull()), lambda p: F.concat(h, p))))
    by_length = F.array_sort(F.transform(F.array_distinct(keys), lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(by_length["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, blocklist: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block) of each url; they replace columns of these names.

    ``rules`` has host, path and verdict; the longest rule that fits decides. Urls without a rule are
    blocked if ``blocklist`` (host, and path if it lists single pages) has their own host and path, or
    their host or one above it with an empty path, and else allowed.
    """
    prepare(pages.sparkSession)
    lengths = [row[0] for row in rules.select(F.length("path")).distinct().collect()]
    host, path = host_and_path(F.col(url_col))
    places = pages.select(host.alias("host"), path.alias("path"))
    rule_keys = url_keys(F.col("host"), F.col("path"), lengths)
    list_keys = F.array_union(url_keys(F.col("host"), F.lit(""), [0]), F.array(F.concat("host", "path")))
    rule_universe, list_universe = (places.select(F.explode(keys).alias("key")) for keys in (rule_keys, list_keys))
    named = rules.select(F.concat("host", "path").alias("key"), "verdict")
    blocks, allows = (build_cascade(rule_universe, named.where(F.col("verdict") == verdict)) for verdict in ("block", "allow"))
    entry = F.concat("host", "path") if "path" in blocklist.columns else F.col("host")
    listed = build_cascade(list_universe, blocklist.select(entry.alias("key")).where("key != ''"))
    rule = F.get(F.filter(rule_keys, lambda k: blocks.lists(k) | allows.lists(k)), F.lit(0))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("rule", rule)
    blocked = F.when(F.col("rule").isNotNull(), blocks.lists(F.col("rule"))).otherwise(F.exists(list_keys, listed.lists))
    return judged.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))
