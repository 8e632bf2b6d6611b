"""Models scored on held-out rows; similarity search against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from feedcat.operators.graph import connected_components
from feedcat.plans import learning, matching, stages
from feedcat.session import materialise
from feedcat.sources import tables
from feedcat.spec import FeedSpec

PARTNER_LISTINGS = FeedSpec(attributes=(("Properties", "Equipement"), ("SellerNotes", "SellerNotes")))


def test_body_type_beats_the_majority_label(spark, small_folder):
    pred = learning.predict_body_type(spark, small_folder).cache()
    rows = pred.collect()
    assert len(rows) == len({r.id for r in rows}) > 0
    assert all(r.id.endswith("7") for r in rows)
    training = learning.plain_products(spark, small_folder).filter(
        F.col("id").isNotNull() & F.col("BodyTypeText").isNotNull() & ~F.col("id").endswith("7")
    )
    counts = {r.BodyTypeText: r["count"] for r in training.groupBy("BodyTypeText").count().collect()}
    majority = max(counts, key=counts.get)
    accuracy = sum(r.actual == r.predicted for r in rows) / len(rows)
    baseline = sum(r.actual == majority for r in rows) / len(rows)
    assert set(r.predicted for r in rows) <= set(counts)
    assert accuracy >= baseline + 0.2


def test_mileage_model_beats_the_mean_on_held_out_products(spark, small_folder):
    rows = learning.mileage_inputs(learning.plain_products(spark, small_folder)).filter("f_km_missing = 0")
    held = F.col("id").endswith("3")
    model = learning.fit_mileage_model(rows.filter(~held))
    mean = rows.filter(~held).agg(F.avg("f_km")).first()[0]
    scored = model.transform(rows.filter(held))
    err = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("f_km"))).alias("model"), F.avg(F.abs(F.lit(mean) - F.col("f_km"))).alias("mean")
    ).first()
    assert err["model"] < err["mean"]


def test_estimates_cover_every_product_without_mileage(spark, small_folder):
    est = learning.estimate_missing_mileage(spark, small_folder)
    assert est.filter(F.col("est_mileage").isNull() | (F.col("est_mileage") < 0)).count() == 0
    assert est.count() == est.select("id").distinct().count() > 0


def test_mileage_model_takes_a_thousand_makes(spark):
    # Made-up cars: mileage depends on the make.
    rows = [(f"make {n % 1000}", "body", 1000.0 * (n % 10), 2010.0, 0.0, 90.0, 0.0) for n in range(3000)]
    known = spark.createDataFrame(
        rows, "make string, body string, f_km double, f_reg_year double, f_reg_year_missing double, f_hp double, f_hp_missing double"
    )
    scored = learning.fit_mileage_model(known).transform(known)
    assert scored.agg(F.avg(F.abs(F.col("prediction") - F.col("f_km")))).first()[0] < 1000


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_against_all_pairs(spark):
    # Made-up listings: base texts and a few near copies under new keys.
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(400)]
    rows, sets = [], {}
    for i in range(40):
        words = rng.sample(vocab, 40)
        rows.append((f"k{i:03d}", " ".join(words), None, None))
        sets[f"k{i:03d}"] = set(words)
        if i % 5 == 0:
            copy = list(words)
            copy[0] = "changed"
            rows.append((f"c{i:03d}", " ".join(copy), None, None))
            sets[f"c{i:03d}"] = set(copy)
    df = spark.createDataFrame(rows, "id string, type_name_full string, Properties string, SellerNotes string")
    groups = {r.id: r.group_id for r in matching.near_duplicates(df, min_similarity=0.7).collect()}
    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and _jaccard(sets[x], sets[y]) >= 0.9:
                assert x in groups and groups[x] == groups.get(y)
            if x < y and x in groups and groups[x] == groups.get(y):
                assert _jaccard(sets[x], sets[y]) >= 0.5


def test_a_looser_listing_hides_no_near_copies(spark):
    # Made-up listings: 40 near-identical pairs, each with a looser listing under a smaller key.
    rng = random.Random(7)
    rows = []
    for i in range(40):
        words = [f"w{i}-{k}" for k in range(60)]
        loose = words[:40] + [f"other{i}-{k}" for k in range(20)]
        for key, text in (("a", loose), ("b", words), ("c", [*words[1:], "changed"])):
            rows.append((f"{key}{i:02d}", " ".join(rng.sample(text, len(text))), None, None))
    df = spark.createDataFrame(rows, "id string, type_name_full string, Properties string, SellerNotes string")
    groups = {r.id: r.group_id for r in matching.near_duplicates(df).collect()}
    assert all(groups[f"b{i:02d}"] == groups[f"c{i:02d}"] for i in range(40))


def test_links_follow_the_exact_similarity(spark):
    # Made-up listings: pairs that share all but a few of their 40 words, on both sides of the threshold.
    rows, want = [], {}
    for i in range(200):
        changed = 1 + i % 6  # similarities from 0.95 to 0.74
        words = [f"w{i}-{k}" for k in range(40)]
        other = words[changed:] + [f"other{i}-{k}" for k in range(changed)]
        rows += [(f"a{i:03d}", " ".join(words), None, None), (f"b{i:03d}", " ".join(other), None, None)]
        similarity = _jaccard(set(words), set(other))
        if similarity >= 0.8:
            want |= {f"{key}{i:03d}": (f"a{i:03d}", 2, round(similarity, 9)) for key in "ab"}
    df = spark.createDataFrame(rows, "id string, type_name_full string, Properties string, SellerNotes string")
    found = matching.near_duplicates(df).collect()
    assert {r.id: (r.group_id, r.group_size, round(r.similarity, 9)) for r in found} == want


def test_common_tokens_lose_no_links(spark):
    # Made-up token sets: all 60 share tokens, in six groups that are alike only among themselves.
    rows = [(f"n{i:02d}", [f"{i % 6}-{k}" for k in range(9)] + [f"own{i}"]) for i in range(60)]
    links = matching.similar_sets(spark.createDataFrame(rows, "node string, tokens array<string>"), 0.8)
    parts = {r.node: r.component for r in connected_components(links).collect()}
    assert parts == {f"n{i:02d}": f"n{i % 6:02d}" for i in range(60)}


def test_similar_sets_equal_all_pairs(spark):
    rng = random.Random(11)
    sets = {}
    for n in range(300):
        if n % 3 or not n:
            sets[n] = set(rng.choices([f"t{int(rng.random() ** 3 * 60)}" for _ in range(60)], k=rng.randrange(1, 25)))
        else:
            sets[n] = set(list(sets[n - 1])[rng.randrange(3) :]) | {f"t{rng.randrange(60)}"}
    df = spark.createDataFrame([(n, sorted(s)) for n, s in sets.items()], "node int, tokens array<string>")
    found = [(r.src, r.dst, round(r.similarity, 9)) for r in matching.similar_sets(df, 0.8).collect()]
    want = {(a, b, round(_jaccard(sets[a], sets[b]), 9)) for a in sets for b in sets if a > b and _jaccard(sets[a], sets[b]) >= 0.8}
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 30


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.8])
def test_similar_sets_of_every_size_equal_all_pairs(spark, threshold):
    # Made-up token sets of 1 to 70 tokens, each followed by two that differ from it more and more.
    rng = random.Random(3)
    sets = {}
    for n in range(0, 210, 3):
        own = rng.sample(range(150), 1 + n // 3)
        for more in range(3):
            changed = int(len(own) * more * rng.random() * 0.2)
            sets[n + more] = set(own[changed:]) | set(rng.sample(range(150), changed * rng.randrange(2)))
    df = spark.createDataFrame([(n, [f"t{t}" for t in sorted(s)]) for n, s in sets.items()], "node int, tokens array<string>")
    found = [(r.src, r.dst) for r in matching.similar_sets(df, threshold).collect()]
    want = {(a, b) for a in sets for b in sets if a > b and _jaccard(sets[a], sets[b]) >= threshold - 1e-9}
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 100


def test_few_unlike_sets_meet(spark, monkeypatch):
    # Made-up listings from few words: each word is in very many, hardly any two listings are alike.
    rng = random.Random(9)
    rows = [(n, [f"t{t}" for t in rng.sample(range(200), rng.choice((12, 20, 60)))]) for n in range(2000)]
    met = {}

    def counted(df, name):
        met[name] = materialise(df, name)
        return met[name]

    monkeypatch.setattr(matching, "materialise", counted)
    assert matching.similar_sets(spark.createDataFrame(rows, "node int, tokens array<string>"), 0.8).count() == 0
    assert met["sets-that-met"].count() < 100


def test_relisted_cars_are_found(spark, small_folder):
    listings = stages.preprocess(tables.read_table(spark, small_folder, "partner_lines"), PARTNER_LISTINGS)
    listings = listings.where("SellerNotes is not null")
    groups = {r.id: r.group_id for r in matching.near_duplicates(listings).collect()}
    tokens = {r.id: set(r.t) for r in listings.where("id is not null").select("id", matching.listing_tokens(listings).alias("t")).collect()}
    alike = [(a, b) for a in tokens for b in tokens if a < b and _jaccard(tokens[a], tokens[b]) >= 0.8]
    assert alike and all(groups[a] == groups[b] for a, b in alike)


def test_vocabulary_suggestions(spark, small_folder):
    out = {(r.vocabulary, r.source_text): r for r in matching.suggest_vocabulary_entries(spark, small_folder).collect()}
    assert out[("transmission", "automat")].suggested_target == "automatic"
    wanted = {"blau metallic": "blue met.", "Schwarz": "black", "rot ": "red", "violett": "violet", "Weiss mét.": "white met."}
    assert {t: out["color", t].suggested_target for t in wanted if ("color", t) in out} == {t: w for t, w in wanted.items() if ("color", t) in out}
    assert ("color", "blau metallic") in out
    unknown = ("perlmutt mét.", "petrol", "champagner", "null", "")
    assert all(out["color", t].suggested_target is None for t in unknown if ("color", t) in out)
    assert all(r.score is None or 0 < r.score <= 1 for r in out.values())
