"""Similarity searches over labels and listings, without comparing all pairs.

* Vocabulary suggestions learn what single words mean from the labels that have
  a translation, and put the words of other labels together. Words that are not
  known meet similar ones through shared trigrams (an equi-join).
* Near-duplicate listings meet through two or three of their rarest tokens
  together, of which alike listings share some. The Jaccard similarity of the
  two token sets decides each link, and linked products are grouped by
  connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.functions.unicode import loose_key, without_accents
from feedcat.functions.vocabulary import COLOR, TRANSMISSION
from feedcat.operators.graph import connected_components
from feedcat.operators.joins import small_side
from feedcat.plans import catalogue as stage_queries
from feedcat.plans import stages
from feedcat.session import materialise
from feedcat.sources import tables
from feedcat.spec import FeedSpec


def trigrams(text: Column) -> Column:
    """Distinct character trigrams of a text padded with one blank each side."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    n = F.greatest(F.length(padded) - 2, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(padded, i, 3)))


# Feed attribute each vocabulary translates.
_SOURCES = {COLOR: "BodyColorText", TRANSMISSION: "TransmissionTypeText"}


# A known word stands for an unknown one if this share of their trigrams agrees.
WORD_SIMILARITY = 0.5
ABBREVIATED = 0.9


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    """``vocabulary, source_text, products, target_text`` of every label that
    products have; ``target_text`` is null where the vocabulary has no entry."""
    texts = F.array(*[F.struct(F.lit(v).alias("vocabulary"), F.col(c).alias("source_text")) for v, c in _SOURCES.items()])
    labels = stage_queries.preprocess_feed(spark, folder).select(F.inline(texts)).where("source_text is not null")
    counts = labels.groupBy("vocabulary", "source_text").agg(F.count("*").alias("products"))
    entries = tables.vocab_entries(spark, folder).groupBy("vocabulary", "source_text").agg(F.min("target_text").alias("target_text"))
    return materialise(counts.join(small_side(entries), ["vocabulary", "source_text"], "left"), "labels")


def learned_words(entries: DataFrame) -> DataFrame:
    """``vocabulary, known, meaning, heads``: what each word of the translated
    labels means, and whether the meaning begins some catalogue term.

    ``entries`` has ``vocabulary, source_text, target_text, products``. A
    word's meaning is the word of the translations that comes with it most
    exclusively, over all products.
    """
    told = entries.select(
        "vocabulary",
        (F.col("products") + 1).alias("n"),
        F.split(loose_key(F.col("source_text")), " +").alias("source"),
        F.split("target_text", " +").alias("target"),
    )
    known = told.select("vocabulary", "n", "target", F.explode(F.array_distinct("source")).alias("known"))
    meant = told.select("vocabulary", "n", F.col("target")[0].alias("first"), F.explode(F.array_distinct("target")).alias("meaning"))
    known_n = known.groupBy("vocabulary", "known").agg(F.sum("n").alias("known_n"))
    meant_n = meant.groupBy("vocabulary", "meaning").agg(F.sum("n").alias("meant_n"), F.max(F.col("first") == F.col("meaning")).alias("heads"))
    together = known.select("vocabulary", "known", "n", F.explode("target").alias("meaning")).groupBy("vocabulary", "known", "meaning").agg(F.sum("n").alias("n"))
    closeness = 2 * F.col("n") / (F.col("known_n") + F.col("meant_n"))
    best = F.max_by(F.struct("meaning", "heads"), F.struct(closeness, "meaning")).alias("_best")
    joined = together.join(known_n, ["vocabulary", "known"]).join(meant_n, ["vocabulary", "meaning"])
    return joined.groupBy("vocabulary", "known").agg(best).select("vocabulary", "known", "_best.*")


def suggest_vocabulary_entries(spark: SparkSession, folder: str, min_score: float = 0.3) -> DataFrame:
    """For every colour and transmission label without a translation, a catalogue
    term put together from what its words mean in translated labels.

    Columns: vocabulary, source_text, products, suggested_source (the known
    words), suggested_target, score (how alike the label's words are to the
    known ones, 1.0 if all are the same but for case, composition and blanks).
    A word that is not known may be close to one, or be written out where the
    vocabulary abbreviates. Labels of which only by-words such as the finish are
    known get no suggestion.
    """
    labels = _labels(spark, folder)
    missed = labels.where("target_text is null").select("vocabulary", "source_text", "products")
    words = materialise(learned_words(labels.where("target_text is not null").unionByName(_unused_entries(labels, spark, folder))), "learned-words")

    def letters(word: str) -> Column:
        return F.regexp_replace(without_accents(F.col(word)), r"\.$", "")

    asked = missed.select("vocabulary", "source_text", F.posexplode(F.split(loose_key(F.col("source_text")), " +")).alias("place", "word"))
    asked = asked.where("word != ''").withColumn("letters", letters("word"))
    known = words.withColumn("known_letters", letters("known"))
    a, b = trigrams(F.col("letters")), trigrams(F.col("known_letters"))
    met = asked.withColumn("trigram", F.explode(a)).join(small_side(known.withColumn("trigram", F.explode(b))), ["vocabulary", "trigram"])
    likeness = (
        F.when(F.col("word") == F.col("known"), 1.0)
        .when(F.col("known").endswith(".") & F.startswith("letters", "known_letters"), ABBREVIATED)
        .otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))
    )
    closest = F.max_by(F.struct("known", "meaning", "heads", "likeness"), F.struct("likeness", "known")).alias("_known")
    understood = (
        met.withColumn("likeness", likeness)
        .where(F.col("likeness") >= WORD_SIMILARITY)
        .groupBy("vocabulary", "source_text", "place")
        .agg(closest)
    )
    in_order = F.sort_array(F.collect_list(F.struct("place", "_known")))["_known"]
    sizes = asked.groupBy("vocabulary", "source_text").agg(F.count("*").alias("_words"))
    composed = (
        understood.groupBy("vocabulary", "source_text")
        .agg(in_order.alias("_parts"))
        .where(F.exists("_parts", lambda p: p["heads"]))
        .join(sizes, ["vocabulary", "source_text"])
        .select(
            "vocabulary",
            "source_text",
            F.array_join(F.col("_parts.known"), " ").alias("suggested_source"),
            F.array_join(F.array_distinct("_parts.meaning"), " ").alias("suggested_target"),
            (F.aggregate("_parts.likeness", F.lit(0.0), lambda s, x: s + x) / F.col("_words")).alias("score"),
        )
        .where(F.col("score") >= min_score)
    )
    return missed.join(composed, ["vocabulary", "source_text"], "left")


def _unused_entries(labels: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary entries whose label no product has."""
    entries = tables.vocab_entries(spark, folder).where(F.col("vocabulary").isin(*_SOURCES))
    unused = entries.join(labels, ["vocabulary", "source_text"], "left_anti")
    return unused.select("vocabulary", "source_text", F.lit(0).cast("long").alias("products"), "target_text")


# Pivot of the listing texts: the description header, the feature list and
# the supplier's free-text notes.
LISTING_SPEC = FeedSpec(attributes=(("Properties", "Properties"), ("SellerNotes", "SellerNotes")))


def listing_tokens(products: DataFrame) -> Column:
    """Token set of a listing: description and note words, feature-list items."""
    text = F.concat_ws(" ", F.col("type_name_full"), F.col("SellerNotes"))
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    features = F.split(F.lower(F.coalesce(F.col("Properties"), F.lit(""))), r"[\",]+\s*")
    return F.array_distinct(F.filter(F.concat(words, features), lambda t: F.length(t) > 0))


def near_duplicate_listings(spark: SparkSession, folder: str, min_similarity: float = 0.8) -> DataFrame:
    """Groups of product keys whose descriptions and feature lists nearly agree.

    Columns: id, group_id (the group's smallest key), group_size,
    similarity (Jaccard similarity of the token sets to the closest listing
    that it was linked with). Only groups of at least two keys are returned.
    """
    listings = stages.preprocess(tables.feed_lines(spark, folder), LISTING_SPEC)
    return near_duplicates(listings, min_similarity)


def near_duplicates(listings: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Near-duplicate groups of listings with ``id``, ``type_name_full``,
    ``Properties`` and ``SellerNotes`` columns (see
    :func:`near_duplicate_listings`).

    Listings are linked if the Jaccard similarity of their token sets is at
    least ``min_similarity``. Listings with equal token sets are compared once.
    """
    products = listings.filter(F.col("id").isNotNull())
    tokens = F.array_sort(F.array_distinct(F.flatten(F.collect_list(listing_tokens(products)))))
    described = materialise(products.groupBy("id").agg(tokens.alias("tokens")).where("size(tokens) > 0"), "token-sets")
    texts = described.groupBy("tokens").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    texts = materialise(texts, "distinct-listings")
    links = materialise(similar_sets(texts, min_similarity), "similar-listings")
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"), "similarity")
    closest = ends.groupBy("node").agg(F.max("similarity").alias("similarity"))
    grouped = (
        texts.join(connected_components(links), "node", "left")
        .join(closest, "node", "left")
        .withColumn("group_id", F.coalesce("component", "node"))
        .withColumn("similarity", F.when(F.col("copies") > 1, F.lit(1.0)).otherwise(F.col("similarity")))
    )
    sizes = grouped.groupBy("group_id").agg(F.sum("copies").alias("group_size")).where("group_size > 1")
    alike = grouped.join(sizes, "group_id").select("tokens", "group_id", "group_size", "similarity")
    return described.join(alike, "tokens").select("id", "group_id", "group_size", "similarity")


# Sets of at least this size meet through neighbouring tokens, smaller ones through any three.
LARGE_SET = 30


def similar_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """``src, dst, similarity``: every two rows of ``sets`` (``node, tokens``)
    whose Jaccard similarity is at least ``min_similarity``, once, ``src`` the
    larger node.

    Two such sets differ in few tokens, so they share several of their rarest
    ones. They meet through these (see :func:`_meeting_points`), not through
    single tokens, as the number of sets with a given token grows with the
    table. Of those that meet, bits that sum up the tokens rule out most; the
    tokens themselves decide on the rest.
    """
    each = sets.select("node", F.explode("tokens").alias("token"))
    counts = each.groupBy("token").agg(F.count("*").alias("sets"))
    rarest_first = F.sort_array(F.collect_list(F.struct("sets", "token")))["token"]
    # A token more or less flips one of 128 bits.
    bit = F.expr("shiftleft(1L, cast(xxhash64(token) & 63 as int))")
    half = F.expr("xxhash64(token) & 64") == 0
    ordered = each.join(counts, "token").groupBy("node").agg(
        rarest_first.alias("tokens"), F.bit_xor(F.when(half, bit).otherwise(0)).alias("low"), F.bit_xor(F.when(half, 0).otherwise(bit)).alias("high")
    )
    ordered = materialise(ordered, "rarest-first")
    # Similar sets differ in at most this share of their tokens, counted in both.
    apart = (1 - min_similarity) / (1 + min_similarity)
    summary = "node", "low", "high", (F.size("tokens") * apart + 1e-9).alias("slack")
    near = ordered.select(*summary, F.explode(_meeting_points(min_similarity, near=True)).alias("point")).alias("a")
    index = ordered.select(*summary, F.explode(_meeting_points(min_similarity)).alias("point")).alias("b")
    flipped = F.bit_count(F.col("a.low").bitwiseXOR(F.col("b.low"))) + F.bit_count(F.col("a.high").bitwiseXOR(F.col("b.high")))
    may_agree = (flipped <= F.col("a.slack") + F.col("b.slack")) & (F.col("a.node") != F.col("b.node"))
    met = near.join(index, (F.col("a.point") == F.col("b.point")) & may_agree)
    pairs = met.select(F.greatest("a.node", "b.node").alias("src"), F.least("a.node", "b.node").alias("dst")).distinct()
    pairs = materialise(pairs, "sets-that-met")

    a, b = F.size("src_tokens"), F.size("dst_tokens")
    shared = F.size(F.array_intersect("src_tokens", "dst_tokens"))
    return (
        pairs.join(ordered.select(F.col("node").alias("src"), F.col("tokens").alias("src_tokens")), "src")
        .join(ordered.select(F.col("node").alias("dst"), F.col("tokens").alias("dst_tokens")), "dst")
        .where(shared >= (a + b) * (min_similarity / (1 + min_similarity)) - 1e-9)
        .select("src", "dst", (shared / (a + b - shared)).alias("similarity"))
    )


def _meeting_points(min_similarity: float, near: bool = False) -> Column:
    """Hashes of some of a set's ``tokens`` (rarest first), of which any two
    similar sets have one in common.

    Small sets: every three of the first tokens. A set lacks at most a share of
    ``1 - min_similarity`` of its tokens in the other one, so the first three
    shared tokens are no further back than that many places and three. Places
    behind the last token count as shared, for sets of one or two tokens.

    Large sets, where that gives too many: neighbours. Every token that only
    one set has parts one pair of neighbours, and there are more shared tokens
    than such tokens, so some two stay together in both. Below a similarity
    of 0.6 this need not hold, and single tokens are taken.

    With ``near``, only those so far in front that one of the two sets must
    have the common one there: the tokens that they lack are fewer in sum than
    twice what one set may lack.
    """
    size, run = F.size("tokens"), 2 if min_similarity > 0.6 else 1
    skipped = size * (1 - min_similarity) + 1e-9
    behind = skipped * run
    if near:
        skipped = size * ((1 - min_similarity) / (1 + min_similarity)) + 1e-9
        behind = skipped * (2 * run - 1)

    def point(*places: Column) -> Column:
        return F.xxhash64(*[F.get("tokens", place) for place in places])

    def places(start: Column, stop: Column) -> Column:
        return F.sequence(start.cast("int"), stop.cast("int"))

    last = F.floor(skipped) + 2
    threes = F.flatten(
        F.transform(
            places(F.lit(0), last - 2),
            lambda i: F.flatten(
                F.transform(places(i + 1, last - 1), lambda j: F.transform(places(j + 1, last), lambda k: point(i, j, k)))
            ),
        )
    )
    runs = F.transform(
        places(F.lit(0), F.least(F.floor(behind), size - run)), lambda i: point(*[i + k for k in range(run)])
    )
    # Either may be the smaller set of a pair, whose size decides.
    none = F.array().cast("array<bigint>")
    return F.concat(
        F.when(size * min_similarity < LARGE_SET, threes).otherwise(none), F.when(size >= LARGE_SET, runs).otherwise(none)
    )
