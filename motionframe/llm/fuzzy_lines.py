"""Repeated lines across documents, also when slightly changed, by SimHash and edit distance.

A line is its lower-cased words without punctuation and digits; lines of the same words are equal.
In scripts without spaces each letter is a word. Its SimHash has 63 bits, each
the majority of that bit among the hashes of its words, so that similar lines differ in few.
Words of up to three letters don't count there: they are much the same in all lines.
The bits are cut into five blocks. SimHashes that agree on any two blocks, as all do that differ
in up to three bits, and differ in at most 16 bits are candidates. A pair counts when at most a fifth of the longer
line's words must be edited. Of each connected group of such lines, and of equal lines, the
occurrence in the least doc_id and line stays.

SimHashes that share two blocks are each compared with two of them, and so are lines of one
SimHash. This first pass joins most lines of large groups with few comparisons. An exact search
then finds all pairs between different groups: put in one order, rare ones first, the words of
two lines that count as a pair share two of the first fifth and two more (prefix filter).

Lines without a letter never count as repeated. Null texts have no lines. Rows equal in doc_id and text count as
one document.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionframe.llm.common import let, saved, without_old_shuffles
from motionframe.llm.components import connected

SIMILARITY = 0.8
FEWEST_WORDS = 8
#: First bit of each block, and the end.
BLOCKS = (0, 13, 26, 39, 51, 63)
#: Bits that a candidate may differ in. Unrelated lines differ in about 20 beside two equal blocks.
FARTHEST = 16
#: Bits of a counter for usual and for very long lines; both divide 63.
NARROW, WIDE = 9, 21
LETTERS = r"[^\p{L}]+"
#: A letter of a script without spaces between words; each counts as a word. Lower characters need no look at their script.
UNSPACED = r"[\u0E00-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"
#: Counters that tell common words from rare ones.
SLOTS = 1 << 18
#: Words found less than 2 ** RARE times are rare.
RARE = 8
#: Keys are joined, and lines compared, in so many parts at least, one after the other, so that only one part's rows are on disk.
PARTS = 4
#: Keys for each line that a part holds on average. More text has more common words, and so more keys a line.
PART_KEYS = 3
#: Each holds 64 of a line's 256 parities.
PARITIES = ("p0", "p1", "p2", "p3")
#: Lines of more words are long. Those of over four fifths of it are treated both ways, so that similar lines meet.
LONG = 150


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, body, line_no, node and words (joined by spaces) of every line with a letter."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    words = let(_words(F.col("line")), lambda w: F.struct(F.when(w != "", F.xxhash64(w)).alias("node"), w.alias("words")))
    found = lines.select("doc_id", "body", "line_no", words.alias("found")).select("doc_id", "body", "line_no", "found.*")
    # Lines without a letter are left out only when read back: a filter before would look for all words twice.
    return saved(found, "lines", "zstd").where("node is not null")


def _different(lines: DataFrame) -> DataFrame:
    """node, words and simhash of every different line."""
    once = lines.select("words").distinct()
    return saved(once.select(F.xxhash64("words").alias("node"), "words", simhash(F.col("words")).alias("simhash")), "different-lines", "zstd")


def _words(line: Column) -> Column:
    """The line's lower-cased words, joined by spaces."""
    return F.btrim(F.regexp_replace(F.regexp_replace(F.lower(line), UNSPACED, " $0 "), LETTERS, " "))


def simhash(words: Column) -> Column:
    """The 63 majority bits of a line's longer words, joined by spaces; null with too few or too many words."""

    def majorities(hashes: Column, width: int) -> Column:
        # One sum holds a counter of ``width`` bits for every ``width``-th bit. A counter starts so
        # that its top bit is set once more than half of the words have the bit.
        lanes = F.lit(sum(1 << i for i in range(0, BLOCKS[-1], width)))
        start = (F.lit((1 << width - 1) - 1) - F.shiftright(F.size(hashes), 1)).cast("long") * lanes
        found = F.lit(0).cast("long")
        for i in range(width):
            sums = F.aggregate(hashes, start, lambda s, h: s + F.shiftrightunsigned(h, i).bitwiseAND(lanes))
            found = found.bitwiseOR(F.shiftleft(F.shiftrightunsigned(sums, width - 1).bitwiseAND(lanes), i))
        return found

    long_words = F.filter(F.split(words, " "), lambda w: F.length(w) > 3)
    return let(F.transform(long_words, lambda w: F.xxhash64(w)), lambda h: (
        F.when(F.size(h) < FEWEST_WORDS, None)
        .when(F.size(h) < 1 << NARROW - 1, majorities(h, NARROW))
        .when(F.size(h) < 1 << WIDE - 1, majorities(h, WIDE))
    ))


def _keys(simhash: Column) -> Column:
    parts = [
        F.shiftrightunsigned(simhash, start).bitwiseAND(F.lit((1 << end - start) - 1))
        for start, end in zip(BLOCKS, BLOCKS[1:], strict=False)
    ]
    pairs = combinations(range(len(parts)), 2)
    return F.array(*(F.shiftleft(parts[a], 13).bitwiseOR(parts[b]).bitwiseOR(F.lit(i << 26)) for i, (a, b) in enumerate(pairs)))


def _candidates(places: DataFrame) -> DataFrame:
    """Pairs (a, b) of different lines to compare: of one SimHash, or of close ones."""
    hashes = saved(
        places.where("simhash is not null").groupBy("simhash").agg(F.min("node").alias("b"), F.max("node").alias("last")),
        "simhashes",
    )
    shared = hashes.where("b <> last").select("simhash", F.explode(F.array("b", "last")).alias("b"))
    equal = places.join(shared, "simhash").where("node <> b").select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b"))
    # Mixed with its key, the least and the largest SimHash are other ones in each bucket.
    mixed = lambda value: F.col(value).bitwiseXOR(F.xxhash64("key"))
    members = hashes.select("simhash", F.explode(_keys(F.col("simhash"))).alias("key"))
    leaders = saved(
        members.groupBy("key").agg(F.min(mixed("simhash")).alias("least"), F.max(mixed("simhash")).alias("most"), F.count("*").alias("n"))
        # Two that are alone in a bucket are settled here: most met by chance.
        .where((F.col("n") > 2) | (F.col("n") == 2) & (F.bit_count(F.col("least").bitwiseXOR(F.col("most"))) <= FARTHEST))
        .select("key", F.explode(F.array(mixed("least"), mixed("most"))).alias("leader")),
        "line-leaders",
    )
    close = saved(
        members.join(leaders, "key")
        .where((F.col("simhash") != F.col("leader")) & (F.bit_count(F.col("simhash").bitwiseXOR(F.col("leader"))) <= FARTHEST))
        .select(F.greatest("simhash", "leader").alias("x"), F.least("simhash", "leader").alias("y")).distinct(),
        "close-simhashes",
    )
    named = lambda value, name: hashes.select(F.col("simhash").alias(value), F.col("b").alias(name))
    return equal.union(close.join(named("x", "a"), "x").join(named("y", "b"), "y").select("a", "b")).distinct()


def _slot(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(SLOTS - 1))


def _levels(lines: DataFrame) -> Column:
    """How common the words of each slot are: a byte for each, the length in bits of their number."""
    words = lines.select(F.explode(F.split("words", " ")).alias("word"))
    levels = bytearray(SLOTS)
    # At most one row per slot comes back.
    for slot, n in words.groupBy(_slot(F.xxhash64("word")).alias("slot")).count().collect():
        levels[slot] = n.bit_length()
    return F.lit(bytes(levels))


def _parities(lines: DataFrame) -> DataFrame:
    """node and, in 256 bits, whether the line holds an odd number of each 256th of all words."""
    hashed = lines.select("node", F.explode(F.split("words", " ")).alias("word")).select("node", F.xxhash64("word").alias("hash"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("hash", 56).bitwiseAND(F.lit(63)).cast("int"))
    quarter = F.shiftrightunsigned("hash", 62)
    return hashed.groupBy("node").agg(
        *(F.bit_xor(F.when(quarter == i, bit).otherwise(F.lit(0).cast("long"))).alias(p) for i, p in enumerate(PARITIES))
    )


def _first_words(lines: DataFrame) -> DataFrame:
    """node, root, size, alone, parities and first: each line's first words in one order of all words, rare ones first.

    ``first`` has two words more than edits are allowed. ``alone`` tells lines whose first words all count alone.
    """
    levels = _levels(lines)

    def rank(hashed: Column) -> Column:
        level = F.ascii(F.substring(levels, _slot(hashed).cast("int") + 1, F.lit(1))).cast("long")
        return F.shiftleft(level, 56).bitwiseOR(F.shiftrightunsigned(hashed, 8))

    words = F.split("words", " ")
    ranked = lines.select("node", "root", let(words, lambda w: F.struct(
        F.size(w).alias("size"), F.array_distinct(F.sort_array(F.transform(F.transform(w, lambda word: F.xxhash64(word)), rank))).alias("ranks")
    )).alias("line")).select("node", "root", "line.*")
    alone = (F.size("ranks") <= _allowed(F.col("size")) + 1) | (F.col("size") > SIMILARITY * LONG)
    first = F.slice("ranks", 1, _allowed(F.col("size")) + 2)
    first_words = ranked.select("node", "root", "size", alone.alias("alone"), first.alias("first"))
    return first_words.join(_parities(lines), "node").select("node", "root", "size", "alone", *PARITIES, "first")


def _parts(first_words: DataFrame) -> int:
    """In how many parts the keys are joined."""
    return max(PARTS, -(-_word_keys(first_words, 0, 1).count() // (PART_KEYS * max(1, first_words.count()))))


def _word_keys(first_words: DataFrame, part: int, parts: int = PARTS) -> DataFrame:
    """node, root, size, parities and key: one of ``parts`` parts of the keys by which similar lines meet.

    Similar lines share two of their first words, so common words count in pairs. Words count alone
    where they are rare, in lines of few different words, and in long lines, which have too many pairs.
    """
    line = ["node", "root", "size", *PARITIES]
    none = F.array().cast("array<bigint>")
    words = first_words.select(*line, "alone", "first", F.posexplode("first").alias("place", "word"))
    rare = F.shiftrightunsigned("word", 56) <= RARE
    single = (F.col("place") <= _allowed(F.col("size"))) & (F.col("alone") | rare)
    later = F.slice("first", F.col("place") + 2, F.size("first"))
    others = F.concat(
        F.when(single, F.array(F.lit(None).cast("bigint"))).otherwise(none), F.when(rare | (F.col("size") > LONG), none).otherwise(later)
    )
    key = F.when(F.col("other").isNull(), F.col("word")).otherwise(F.xxhash64("word", "other"))
    taken = words.where(F.pmod("word", F.lit(parts)) == part)
    return taken.select(*line, "word", F.explode(others).alias("other")).select(*line, key.alias("key"))


def _allowed(size: Column) -> Column:
    return F.floor(size * (1 - SIMILARITY) + 1e-9).cast("int")


def _left_pairs(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """All pairs (a, b) of lines of different groups that could be similar enough."""
    placed = lines.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "words")
    first_words = saved(_first_words(placed), "first-words", "zstd")
    parts = _parts(first_words)
    met = [saved(_meeting(_word_keys(first_words, part, parts)), "line-pairs") for part in range(parts)]
    return reduce(DataFrame.union, met).distinct()


def _meeting(keys: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines of different groups that share a key and could be similar enough."""
    x, y = keys.alias("x"), keys.alias("y")
    # Each edit changes the parity of two words at most, or of one where it changes the size.
    apart = sum((F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in PARITIES), F.abs(F.col("x.size") - F.col("y.size")))
    could = apart <= 2 * _allowed(F.greatest("x.size", "y.size"))
    same_key = F.col("x.key") == F.col("y.key")
    return x.join(y, same_key & (F.col("x.node") > F.col("y.node")) & (F.col("x.root") != F.col("y.root")) & could).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")
    ).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, body (a hash of the text) and line_no from 0 of the lines that repeat another one.

    The one occurrence of each group that stays is not among them.
    """
    return _repeated(_lines(docs))


def _similar(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of lines that are similar enough."""
    pairs = saved(pairs, "line-pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Each word gets one of the characters from U+1000 to U+D7FF, so that edit distance counts words.
    code = lambda word: F.pmod(F.xxhash64(word), F.lit(0xC800)) + 0x1000
    words = F.split("words", " ")
    letters = F.decode(F.unhex(F.array_join(F.transform(words, lambda w: F.hex(code(w))), "")), "UTF-16BE")
    known = lines.join(named, "node", "left_semi")
    counted = known.select("node", F.explode(words).alias("word")).groupBy("node", code(F.col("word")).alias("code")).count()
    # The second "the" of a line is another item than the first.
    first = F.shiftleft("code", 32)
    items = counted.select("node", F.explode(F.sequence(first, first + F.col("count") - 1)).alias("item"))
    bags = items.groupBy("node").agg(F.collect_list("item").alias("bag"))
    coded = saved(known.select("node", letters.alias("letters")).join(bags, "node"), "compared-lines", "zstd")
    parts = [saved(_near(pairs.where(F.pmod("a", F.lit(PARTS)) == part), coded), "similar-lines") for part in range(PARTS)]
    return reduce(DataFrame.union, parts)


def _near(pairs: DataFrame, coded: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose lines are similar enough, by their letters and bags."""
    compared = pairs.join(coded.toDF("a", "x", "bag_x"), "a").join(coded.toDF("b", "y", "bag_y"), "b")
    longer = F.greatest(F.size("bag_x"), F.size("bag_y"))
    # Each edit takes away one item at most, which is far cheaper to see than the edit distance.
    could = longer - F.size(F.array_intersect("bag_x", "bag_y")) <= _allowed(longer)
    near = F.call_function("levenshtein", F.col("x"), F.col("y"), _allowed(longer)) >= 0
    return compared.where(F.when(could, near).otherwise(False)).select("a", "b")


def _repeated(places: DataFrame) -> DataFrame:
    with without_old_shuffles(places.sparkSession):
        lines = _different(places)
        roots = connected(_similar(lines, _candidates(lines)))
        left = _left_pairs(lines, roots)
        known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        roots = connected(known.union(_similar(lines, left)))
        grouped = saved(
            places.join(roots, "node", "left").select("doc_id", "body", "line_no", F.coalesce("root", "node").alias("group")), "line-groups"
        )
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "body", "line_no")
    first = grouped.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return grouped.join(first, "group").where(place != F.col("first")).select("doc_id", "body", "line_no")


def line_report(docs: DataFrame) -> DataFrame:
    """Per document with lines: doc_id, n_lines (with a letter), n_repeated and their numbers from 0."""
    places = _lines(docs)
    numbers = F.array_sort(F.collect_set("line_no"))
    all_lines = places.groupBy("doc_id", "body").agg(F.size(F.collect_set("line_no")).cast("long").alias("n_lines"))
    found = _repeated(places).groupBy(F.col("doc_id").alias("of"), F.col("body").alias("hash")).agg(numbers.alias("repeated_lines"))
    joined = all_lines.join(found, (F.col("body") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("of")), "left")
    lines = F.coalesce("repeated_lines", F.array().cast("array<int>"))
    return joined.select("doc_id", "n_lines", F.size(lines).cast("long").alias("n_repeated"), lines.alias("repeated_lines"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all rows and columns stay."""
    gone = saved(
        repeated_lines(docs.select("doc_id", "text")).groupBy(F.col("doc_id").alias("of"), "body")
        .agg(F.collect_set("line_no").alias("gone")),
        "repeated-lines",
    )
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(row, "doc_id", F.xxhash64("text").alias("hash"))
    joined = rows.join(gone, (F.col("hash") == F.col("body")) & F.col("doc_id").eqNullSafe(F.col("of")), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
