"""Rule-based valence sentiment (Hutto and Gilbert, 2014) as a Spark job over tokens.

Each text is split into tokens where it lies; the tokens are exploded, each
carrying its three predecessors and its successor, and all four are looked up
in the lexicon with broadcast hash joins (the lexicon is a fixed word list of
a checked size). The rules are then plain column expressions, and the token
values are summed per text. The tokens of a text stay in the partition of the
text, so partial aggregation leaves one row per text to shuffle, and the text
itself is never copied onto its token rows.

Rules, in order, for each token of a lexicon word:
- its valence; an ALL-CAPS word in mixed-case text moves 0.733 away from zero;
- a booster or dampener one, two or three tokens back adds its scalar
  (sign following the valence), scaled by 1, 0.95 and 0.9, with the caps
  emphasis applied to it too;
- a negation (a negation word or any token with "n't") in those places
  multiplies by -0.74, except that "never so" / "never this" intensifies;
- "least" right before negates unless preceded by "at" or "very";
- boosters and the "kind" of "kind of" score 0 themselves;
- values before the first "but" are halved, those after it multiplied by 1.5.
The sum moves away from zero by 0.292 per "!" (at most four), and by 0.18 per
"?" when there are two or three, 0.96 for more. compound = s / sqrt(s^2 + 15)
to four places; pos, neg and neu are shares to three places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Constants of the published rule set.
CAPS_INCREMENT = 0.733
NEGATION_SCALAR = -0.74
EXCLAMATION_STEP = 0.292
QUESTION_STEP = 0.18
QUESTION_CAP = 0.96
NORMALIZE_ALPHA = 15.0
DISTANCE_DAMPING = (1.0, 0.95, 0.9)
NEVER_SO_BOOST = (1.0, 1.5, 1.25)
BUT_BEFORE, BUT_AFTER = 0.5, 1.5

SENTIMENT_COLS = ["neg", "neu", "pos", "compound"]


def lower_lexicon(lexicon: DataFrame) -> DataFrame:
    """(token, valence, kind) with lower-case tokens."""
    return lexicon.select(F.lower("token").alias("token"), F.col("valence").cast("double").alias("valence"),
                          F.lower("kind").alias("kind"))


def _is_upper(c: Column) -> Column:
    # Python's str.isupper: at least one cased letter and no lower-case one.
    return (c == F.upper(c)) & (c != F.lower(c))


def tokenize(text: Column) -> Column:
    """Whitespace tokens longer than one character, edge punctuation stripped from words."""
    raw = F.filter(F.split(F.coalesce(text, F.lit("")), r"(?U)\s+"), lambda t: F.length(t) > 1)
    return F.transform(raw, lambda t: F.when(
        F.length(F.regexp_replace(t, r"^\p{Punct}+|\p{Punct}+$", "")) > 1,
        F.regexp_replace(t, r"^\p{Punct}+|\p{Punct}+$", "")).otherwise(t))


def _lookup(tokens: DataFrame, lex: DataFrame, col: str, k: int) -> DataFrame:
    """Add word valence, booster scalar and negation flag of the token in ``col``."""
    side = lex.select(F.col("token").alias(col),
                      F.when(F.col("kind") == "word", F.col("valence")).alias(f"_val{k}"),
                      F.when(F.col("kind").isin("booster", "dampener"), F.col("valence")).alias(f"_boost{k}"),
                      (F.col("kind") == "negation").alias(f"_negw{k}"))
    return tokens.join(side, col, "left")


def token_values(tokens: DataFrame) -> DataFrame:
    """Add ``_s``: the rule-adjusted valence of each token row (0 for tokens that take no rule).

    Each rule step is a column of its own, so a step refers to the previous
    value instead of repeating its expression.
    """
    i, cap = F.col("_i"), F.col("_cap")
    lex0 = F.col("_val0")
    v = lex0 + F.when(_is_upper(F.col("_w0")) & cap, F.when(lex0 > 0, CAPS_INCREMENT).otherwise(-CAPS_INCREMENT)
                      ).otherwise(0.0)
    kind_of = (F.col("_l0") == "kind") & (F.col("_next") == "of")
    out = tokens.withColumn("_v", F.when(F.col("_boost0").isNull() & ~F.coalesce(kind_of, F.lit(False)), v))
    for s in range(3):
        k = s + 1
        v = F.col("_v")
        lk, wk, boost = F.col(f"_l{k}"), F.col(f"_w{k}"), F.col(f"_boost{k}")
        negated = F.coalesce(F.col(f"_negw{k}") | lk.contains("n't"), lk.contains("n't"), F.lit(False))
        applies = v.isNotNull() & (i > s) & F.col(f"_val{k}").isNull()
        sc = F.coalesce(boost, F.lit(0.0))
        sc = F.when(v < 0, -sc).otherwise(sc)
        sc = F.when(boost.isNotNull() & _is_upper(wk) & cap,
                    sc + F.when(v > 0, CAPS_INCREMENT).otherwise(-CAPS_INCREMENT)).otherwise(sc)
        nv = v + sc * DISTANCE_DAMPING[s]
        if s == 0:
            nv = F.when(negated, nv * NEGATION_SCALAR).otherwise(nv)
        else:
            so_this = F.col("_l1").isin("so", "this")
            if s == 2:
                so_this = so_this | F.col("_l2").isin("so", "this")
            never = F.coalesce((lk == "never") & so_this, F.lit(False))
            nv = F.when(never, nv * NEVER_SO_BOOST[s]).when(negated, nv * NEGATION_SCALAR).otherwise(nv)
        out = out.withColumn("_v", F.when(applies, nv).otherwise(v))
    v = F.col("_v")
    hit = (i > 0) & F.coalesce(F.col("_l1") == "least", F.lit(False)) & F.col("_val1").isNull()
    keep = (i > 1) & F.coalesce(F.col("_l2").isin("at", "very"), F.lit(False))
    out = out.withColumn("_v", F.when(v.isNotNull() & hit & ~keep, v * NEGATION_SCALAR).otherwise(v))
    but_at = F.col("_but")
    weight = (F.when(but_at == 0, 1.0).when(i + 1 < but_at, BUT_BEFORE).when(i + 1 > but_at, BUT_AFTER)
              .otherwise(1.0))
    return out.withColumn("_s", F.when(F.col("_l0").isNotNull(), F.coalesce(F.col("_v"), F.lit(0.0)) * weight))


def sentiment_scores(df: DataFrame, lexicon: DataFrame, key: list[str], text_col: str = "text") -> DataFrame:
    """(key..., neg, neu, pos, compound) for each row of ``df``; ``key`` must identify rows."""
    lex = lower_lexicon(lexicon)
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = df.select(*key, tokenize(F.col(text_col)).alias("_W"),
                      F.least(F.length(text) - F.length(F.regexp_replace(text, "!", "")), F.lit(4)).alias("_ne"),
                      (F.length(text) - F.length(F.regexp_replace(text, r"\?", ""))).alias("_nq"))
    words = words.withColumn("_L", F.transform("_W", F.lower))
    n_upper = F.size(F.filter("_W", _is_upper))
    W, L = F.col("_W"), F.col("_L")
    token = F.transform("_W", lambda x, i: F.struct(
        i.alias("_i"), x.alias("_w0"), F.get(L, i).alias("_l0"),
        F.get(L, i - 1).alias("_l1"), F.get(L, i - 2).alias("_l2"), F.get(L, i - 3).alias("_l3"),
        F.get(W, i - 1).alias("_w1"), F.get(W, i - 2).alias("_w2"), F.get(W, i - 3).alias("_w3"),
        F.get(L, i + 1).alias("_next")))
    # Text-level values are computed before the explode: expressions beside a
    # generator are evaluated once per generated row, which would scan the
    # whole token array once per token.
    words = words.select(*key, "_W", "_L", "_ne", "_nq", ((n_upper > 0) & (n_upper < F.size("_W"))).alias("_cap"),
                         F.array_position(L, "but").alias("_but"))
    tokens = (words.select(*key, "_ne", "_nq", "_cap", "_but", F.explode_outer(token).alias("_t"))
              .select(*key, "_ne", "_nq", "_cap", "_but", "_t.*"))
    for k in range(4):
        tokens = _lookup(tokens, lex, f"_l{k}", k)
    tokens = token_values(tokens)
    s = F.col("_s")
    per_text = tokens.groupBy(*key).agg(
        F.count(F.col("_l0")).alias("_n"), F.coalesce(F.sum(s), F.lit(0.0)).alias("_t"),
        F.coalesce(F.sum(F.when(s > 0, s + 1)), F.lit(0.0)).alias("_ps"),
        F.coalesce(F.sum(F.when(s < 0, s - 1)), F.lit(0.0)).alias("_ns"),
        F.count(F.when(s == 0, 1)).cast("double").alias("_nu"),
        F.first("_ne").alias("_ne"), F.first("_nq").alias("_nq"))
    P, T_, PS, NS, NU = (F.col("_ne") * EXCLAMATION_STEP + F.when(F.col("_nq") > 1, F.when(
        F.col("_nq") <= 3, F.col("_nq") * QUESTION_STEP).otherwise(QUESTION_CAP)).otherwise(0.0),
        F.col("_t"), F.col("_ps"), F.col("_ns"), F.col("_nu"))
    s_adj = F.when(T_ > 0, T_ + P).when(T_ < 0, T_ - P).otherwise(T_)
    compound = F.least(F.greatest(s_adj / F.sqrt(s_adj * s_adj + NORMALIZE_ALPHA), F.lit(-1.0)), F.lit(1.0))
    ps2 = F.when(PS > F.abs(NS), PS + P).otherwise(PS)
    ns2 = F.when(PS < F.abs(NS), NS - P).otherwise(NS)
    denom = ps2 + F.abs(ns2) + NU
    has = F.col("_n") > 0
    return per_text.select(
        *key,
        F.when(has, F.round(F.abs(ns2 / denom), 3)).otherwise(0.0).alias("neg"),
        F.when(has, F.round(F.abs(NU / denom), 3)).otherwise(0.0).alias("neu"),
        F.when(has, F.round(F.abs(ps2 / denom), 3)).otherwise(0.0).alias("pos"),
        F.when(has, F.round(compound, 4)).otherwise(0.0).alias("compound"),
    )


def review_sentiment(df: DataFrame, lexicon: DataFrame, key: list[str] | str, text_col: str = "text",
                     drop_text: bool = False) -> DataFrame:
    """``df`` with ``neg``, ``neu``, ``pos`` and ``compound`` of ``text_col`` added.

    ``key`` names columns that identify the rows of ``df``; the scores are
    computed per key and joined back on it.
    """
    key = [key] if isinstance(key, str) else list(key)
    scores = sentiment_scores(df, lexicon, key, text_col)
    base = df.drop(text_col) if drop_text else df
    return base.join(scores, key, "left").select(*base.columns, *SENTIMENT_COLS)
