"""How text filters interact: what each one removes, in every order in which they could run.

A document's failures are the bits of a mask. Counts per mask add up over any
split of the corpus, and every order of the filters can be read from them, so
the texts are judged once, however many orders are compared.

One of the filters removes repeated texts. To find the first document of each
text, copies have to meet, which means shuffling whole texts. A counting Bloom
filter keeps most of them out of that: counters of text hashes, merged over all
tasks, show which texts certainly occur once. Only the others are shuffled and
compared in full.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwise.llm.store import written

WHITE = " \t\n\x0b\x0c\r"

# Letter of each filter and the condition under which a text fails it.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_different < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "has_symbol",
}
REPEATED = "E"

BLOCK_BITS = 32_768
_PLACES = 3


def text_facts(text: Column) -> dict[str, Column]:
    """What the filter conditions refer to; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(WHITE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    capitals = "".join(map(chr, range(65, 91)))
    return {
        "n_words": F.size(words),
        "n_different": F.size(F.array_distinct(words)),
        "n_chars": F.length(text),
        "n_capitals": F.length(text) - F.length(F.translate(text, capitals, "")),
        "has_symbol": text.rlike(r"[#$%&*|]"),
    }


def _places(key: Column) -> list[Column]:
    """Where a text's counters lie within its block of the sketch."""
    return [F.shiftrightunsigned(key, 17 + 15 * i).bitwiseAND(BLOCK_BITS - 1) for i in range(_PLACES)]


def repeat_sketch(keys: DataFrame, blocks: int) -> DataFrame:
    """(block, counted): per block of the counting Bloom filter, a bitmap of the counters above one.

    ``keys`` has one text hash per document in ``key``. Tasks add up their own
    counters before these are merged.
    """
    block = F.pmod("key", F.lit(blocks))
    counters = (keys.select(block.alias("block"), F.explode(F.array_distinct(F.array(*_places(F.col("key"))))).alias("place"))
                .groupBy("block", "place").agg(F.count(F.lit(1)).alias("n")))
    return counters.where("n > 1").groupBy("block").agg(F.bitmap_construct_agg("place").alias("counted"))


def possible_repeats(rows: DataFrame, sketch: DataFrame, blocks: int) -> DataFrame:
    """The rows whose ``key`` the sketch can't clear: all of its counters are above one."""
    def is_set(place: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.col("counted"), F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10)
        return F.getbit(byte.cast("int"), place.bitwiseAND(7).cast("int")) == 1

    hit = F.lit(True)
    for place in _places(F.col("key")):
        hit = hit & is_set(place)
    found = rows.withColumn("block", F.pmod("key", F.lit(blocks))).join(F.broadcast(sketch), "block")
    return found.where(hit).select(rows.columns)


def first_documents(docs: DataFrame, sketch: DataFrame, blocks: int) -> DataFrame:
    """(doc_id, key) of the smallest identifier of every text that may be repeated, compared in full."""
    rows = docs.where("doc_id IS NOT NULL").withColumn("key", F.xxhash64("text"))
    return (possible_repeats(rows, sketch, blocks).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id", F.xxhash64("text").alias("key")))


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS, id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "lang", sketch_mb: float = 64) -> DataFrame:
    """(part, mask, n, good, toxic): documents per part and set of failed filters.

    Bit i of ``mask`` stands for the i-th filter, the last one for repeated
    texts: those that a document with a smaller identifier has too. ``good``
    and ``toxic`` count the documents that ``labels`` gives quality 1 or toxic
    1; where it has several rows for one, any of them counts. A null
    identifier is never a repetition and makes none; a null part is the empty string.

    The sketch takes 16 bits per document, up to ``sketch_mb`` megabytes, as
    every executor gets a copy. In a corpus beyond 33 million documents per 64
    MB it clears fewer texts, more are shuffled, and the counts stay the same.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    facts = docs.select("doc_id", "part", F.xxhash64("text").alias("key"),
                        *[c.alias(name) for name, c in text_facts(F.col("text")).items()])
    mask = sum((F.when(F.expr(fails), 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    judged = written(facts.select("doc_id", "part", "key", mask.alias("mask")), "judged-documents")

    most = int(sketch_mb * (1 << 20) * 8 // BLOCK_BITS)
    blocks = min(most, 1 << (judged.count() * 16 // BLOCK_BITS).bit_length())
    sketch = written(repeat_sketch(judged, blocks), "repeat-sketch")
    firsts = first_documents(docs.select("doc_id", "text"), sketch, blocks).withColumn("first", F.lit(True))
    later = (possible_repeats(judged.where("doc_id IS NOT NULL").select("doc_id", "key").distinct(), sketch, blocks)
             .join(firsts, ["doc_id", "key"], "left_anti").withColumn("again", F.lit(1 << len(filters))))

    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return (judged.join(later, ["doc_id", "key"], "left").join(marks, "doc_id", "left")
            .withColumn("mask", F.col("mask") + F.coalesce("again", F.lit(0)))
            .groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), total("good"), total("toxic")))


def compare_orders(counts: DataFrame, letters: str) -> DataFrame:
    """Effect of every filter at every step of every order, from the counts per mask.

    ``kept``, ``removed``: documents after and at this step. ``redundant``:
    those that fail this filter but went earlier. ``unique_fails``: those that
    fail no other. ``shapley``: what the filter removes, summed over all orders.
    """
    orders = " ".join("".join(p) for p in permutations(letters))
    bit = lambda letter: f"shiftleft(1, instr('{letters}', {letter}) - 1)"
    earlier = " + ".join(f"if(instr(left(filter_order, step - 1), '{x}') > 0, {1 << i}, 0)" for i, x in enumerate(letters))
    cells = (counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
             .withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
             .withColumn("own", F.expr(bit("substr(filter_order, step, 1)"))).withColumn("earlier", F.expr(earlier)))

    def total(condition: str, value: str = "c.n") -> str:
        return f"aggregate(filter(cells, c -> {condition}), 0L, (sum, c) -> sum + {value})"

    here = "c.mask & own > 0 AND c.mask & earlier = 0"
    return cells.selectExpr(
        "part", "filter_order", "step",
        f"{total('c.mask & (own | earlier) = 0')} AS kept",
        f"{total(here)} AS removed",
        f"{total('c.mask & own > 0 AND c.mask & earlier > 0')} AS redundant",
        f"{total('c.mask = own')} AS unique_fails",
        f"{total(here, 'c.good')} AS good_lost",
        f"{total(here, 'c.toxic')} AS toxic_lost",
        # A document goes by this filter in those orders where it comes first of all that the document fails.
        f"{total('c.mask & own > 0', f'c.n * ({factorial(len(letters))} div bit_count(c.mask))')} AS shapley")


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS, **columns) -> DataFrame:
    """One row per part, order of the filters and step; see :func:`failure_counts` and :func:`compare_orders`.

    An empty corpus has no parts and gives no rows.
    """
    return compare_orders(failure_counts(docs, labels, filters, **columns), "".join(filters) + REPEATED)
