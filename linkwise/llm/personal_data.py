r"""Personal data in texts, and the words that give it away.

Addresses, numbers and cards are found by their form. Blanking them isn't
enough where the words around them tell whose they are: a name that occurs only
next to one phone number still stands for that number. So the corpus itself
measures what a word reveals. If knowing word t leaves no more than a given
number of bits of doubt about entity e,

    -log2 p(e | t) = IC(e) - PMI(e; t) <= max_bits,

then t is taken out of the texts that mention e. The doubt, unlike the mutual
information alone, doesn't drift with the size of the corpus. Everything here is
column expressions, joins and aggregates.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwise.llm.store import written


class Kind(NamedTuple):
    """A pattern and the condition, on ``value`` and its digits in ``digits``, that a match has to meet."""

    name: str
    pattern: str
    valid: str


# Possessive quantifiers and the looks back keep the search linear in long runs of letters or digits. They
# don't change what is found: no match could begin later in the same run or end earlier.
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_LUHN = ("aggregate(sequence(1, length(digits)), 0, (sum, i) -> sum + if(i % 2 = 1, int(substr(digits, -i, 1)), "
         "int(translate(substr(digits, -i, 1), '0123456789', '0246813579')))) % 10 = 0")
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"value RLIKE r'^{_BYTE}(?:\.{_BYTE}){{3}}$'"),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++", f"if(length(digits) BETWEEN 16 AND 19, {_LUHN}, false)"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 8 AND 15"),
)
TERM = "term"

# A word that isn't part of an address, a number or a mark such as <email>.
_ALONE = r"(?<![\p{L}\p{N}<@._%+-])", r"(?![\p{L}\p{N}>@_%+-]|\.[\p{L}\p{N}])"
_WORD = _ALONE[0] + r"\p{L}{3,}+" + _ALONE[1]
_NEAR = 80


def _pieces(text: Column, pattern: Column) -> Column:
    """Matches of ``pattern`` and what lies between them: per gap its length, its first and its last words."""
    def gap(x: Column) -> Column:
        cut = F.length(x) > _NEAR
        return F.struct(F.length(x).alias("size"),
                        F.when(cut, F.regexp_replace(F.left(x, F.lit(_NEAR)), r"\S+$", "")).otherwise(x).alias("head"),
                        F.when(cut, F.regexp_replace(F.right(x, F.lit(_NEAR)), r"^\S+", "")).otherwise(x).alias("tail"))
    return F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"),
                    F.transform(F.split(text, pattern, -1), gap).alias("gaps"))


def _places(found: DataFrame) -> DataFrame:
    """(row, kind, start, end, value, around) of every match in ``found(row, kind, pieces)``; code points, end exclusive."""
    one = found.select("row", "kind", "pieces", F.posexplode("pieces.values").alias("i", "value")).select(
        "row", "kind", "i", "value", F.length("value").alias("size"), F.get("pieces.gaps", F.col("i"))["size"].alias("gap"),
        F.concat_ws(" | ", F.get("pieces.gaps", F.col("i"))["tail"], F.get("pieces.gaps", F.col("i") + 1)["head"]).alias("around"))
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return one.withColumn("end", end).select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value", "around")


def scan_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, doc_id, text, found) for every document, stored; the text is kept only where some pattern matches."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text",
        F.filter(F.array(*[F.when(text.rlike(k.pattern), i) for i, k in enumerate(KINDS)]), lambda k: k.isNotNull()).alias("kinds"))
    pattern = lambda k: F.element_at(F.array(*[F.lit(x.pattern) for x in KINDS]), k + 1)
    found = F.transform("kinds", lambda k: F.struct(k.alias("kind"), _pieces(F.col("text"), pattern(k)).alias("pieces")))
    return written(rows.select("row", "doc_id", F.when(F.size("kinds") > 0, F.col("text")).alias("text"), found.alias("found")),
                   "texts-with-numbers")


def find_mentions(scanned: DataFrame) -> DataFrame:
    """(row, kind, start, end, entity, around): valid matches; equal numbers in other spellings are one entity."""
    places = _places(scanned.select("row", F.explode("found").alias("f")).select("row", "f.kind", "f.pieces"))
    places = places.withColumn("digits", F.regexp_replace("value", "[^0-9]", ""))
    valid, entity = F.lit(False), F.lower("value")
    for i, k in enumerate(KINDS):
        valid = F.when(F.col("kind") == i, F.expr(k.valid)).otherwise(valid)
        if k.name in ("card", "phone"):
            entity = F.when(F.col("kind") == i, F.col("digits")).otherwise(entity)
    return places.where(valid).select("row", "kind", "start", "end", F.concat_ws(":", "kind", entity).alias("entity"), "around")


def revealing_terms(texts: DataFrame, mentions: DataFrame, max_bits: float = 1.0, min_places: int = 3) -> DataFrame:
    """(entity, term, bits): words that leave at most ``max_bits`` of doubt about an entity.

    ``together`` counts the documents with the word close to the entity,
    ``n_docs`` those with the word anywhere in ``texts(text)``. Copies of one
    passage are one piece of evidence: a word counts from ``min_places``
    different surroundings of the entity on.
    """
    near = mentions.select("row", "entity", "around", F.xxhash64("around").alias("place"))
    often = (near.select("entity", "place").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_places).select("entity"))
    words = lambda text: F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))).alias("term")
    pairs = written(near.join(often, "entity", "left_semi").select("entity", "row", "place", words("around"))
                    .groupBy("entity", "term").agg(F.countDistinct("place").alias("places"), F.countDistinct("row").alias("together"))
                    .where(F.col("places") >= min_places), "words-near-entities")
    # Tasks add up their own word counts, so what is shuffled and joined is a vocabulary and not the words of all texts.
    spread = texts.select(words("text")).groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))
    bits = F.log2(F.col("n_docs") / F.col("together"))
    return pairs.join(spread, "term").select("entity", "term", bits.alias("bits")).where(F.col("bits") <= max_bits)


def _terms_by_row(mentions: DataFrame, terms: DataFrame) -> DataFrame:
    """(row, only, others): words to take out of each text; ``only`` those that occur with nothing but their entity."""
    found = (mentions.select("row", "entity").distinct().join(terms, "entity")
             .groupBy("row", "term").agg(F.min("bits").alias("bits")))
    words = lambda c: F.array_join(F.sort_array(F.collect_list(F.when(c, F.col("term")))), "|")
    return found.groupBy("row").agg(words(F.col("bits") <= 0).alias("only"), words(F.col("bits") > 0).alias("others"))


def _any_of(words: Column) -> Column:
    return F.concat(F.lit(_ALONE[0] + "(?:"), words, F.lit(")" + _ALONE[1]))


def find_personal_data(docs: DataFrame, max_bits: float = 1.0, min_places: int = 3, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: matches per kind, a digest of them and all spans.

    ``spans`` lists ``kind:start:end`` by kind, then start: first the kinds of
    :data:`KINDS`, then each ``term`` that reveals an entity of the same text.
    ``base_sha256`` is the SHA-256 of that list without terms. A null text is
    empty; repeated rows and null identifiers are kept, each row on its own.
    """
    scanned = scan_texts(docs, id_col, text_col)
    mentions = written(find_mentions(scanned), "personal-data")
    terms = written(revealing_terms(docs.select(F.col(text_col).alias("text")), mentions, max_bits, min_places), "revealing-terms")
    hidden = _terms_by_row(mentions, terms).select("row", F.concat_ws("|", F.nullif("only", F.lit("")), F.nullif("others", F.lit(""))).alias("words"))
    hidden = scanned.select("row", "text").where("text IS NOT NULL").join(hidden, "row").select(
        "row", F.lit(len(KINDS)).alias("kind"), _pieces(F.col("text"), _any_of(F.col("words"))).alias("pieces"))
    spans = mentions.select("row", "kind", "start", "end").unionByName(_places(hidden).select("row", "kind", "start", "end"))

    names = F.array(*[F.lit(k.name) for k in KINDS], F.lit(TERM))
    written_out = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    by_row = (spans.groupBy("row").agg(
        *[F.count_if(F.col("kind") == i).alias(f"n_{k.name}") for i, k in enumerate(KINDS)],
        F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("spans"))
        .withColumn("base", written_out(F.filter("spans", lambda s: s["kind"] < len(KINDS))))
        .withColumn("spans", written_out(F.col("spans"))))
    none = F.lit("")
    return scanned.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{k.name}", F.lit(0)).cast("long").alias(f"n_{k.name}") for k in KINDS],
        F.sha2(F.coalesce("base", none), 256).alias("base_sha256"), F.coalesce("spans", none).alias("spans"))


def _generalise(text: Column, kind: Kind) -> Column:
    """``text`` with every valid match of the kind replaced by its name; other matches stay."""
    new = F.expr(f"""transform(matches, value -> transform(array(regexp_replace(value, '[^0-9]', '')),
                     digits -> if({kind.valid}, '<{kind.name}>', value))[0])""")
    whole = F.array_join(F.zip_with("gaps", F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return F.when(F.size("matches") > 0, whole).otherwise(text)


def sanitise(docs: DataFrame, max_bits: float = 1.0, min_places: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data generalised to its kind, as in ``<email>``.

    Of the words that reveal it, those that occur with nothing else are
    removed and the others generalised to ``<term>``. Columns, their order and
    all other texts stay as they are.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = written(docs.toDF(*names).withColumn("row", F.monotonically_increasing_id()), "rows-to-sanitise")
    chosen = names[docs.columns.index(text_col)]
    scanned = scan_texts(rows, "row", chosen)
    mentions = written(find_mentions(scanned).join(scanned.select("row", "doc_id"), "row").drop("row")
                       .withColumnRenamed("doc_id", "row"), "personal-data")
    terms = revealing_terms(rows.select(F.col(chosen).alias("text")), mentions, max_bits, min_places)
    out = rows.join(_terms_by_row(mentions, terms), "row", "left")
    for kind in KINDS:
        text = F.col(chosen)
        out = out.withColumns({"matches": F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                               "gaps": F.when(text.rlike(kind.pattern), F.split(text, kind.pattern, -1))})
        out = out.withColumn(chosen, _generalise(text, kind))
    for words, label in (("only", ""), ("others", f"<{TERM}>")):
        out = out.withColumn(chosen, F.when(F.col(words) != "", F.regexp_replace(chosen, _any_of(F.col(words)), F.lit(label)))
                             .otherwise(F.col(chosen)))
    return out.select(names).toDF(*docs.columns)
