"""Links the products of two suppliers that are the same car.

The suppliers share no keys, so cars are told by their attributes. How much
agreement on each attribute says is learned without labelled pairs, as a
mixture of matching and other pairs:

* how often two cars agree by chance follows from the counts of each value at
  both suppliers, without forming any pair;
* how often the same car agrees with itself is estimated by expectation
  maximisation over the agreement patterns of candidate pairs. Only the number
  of pairs per pattern reaches the driver, at most ``3 ** len(COMPARED)`` rows.

Candidates agree on one of a few sets of attributes that hardly any two cars
share by chance; each set is an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.plans import stages
from feedcat.plans.suppliers import recognised_lines, supplier_terms
from feedcat.session import materialise
from feedcat.sources import tables
from feedcat.spec import CAR_FEED_PLAIN

# Attributes that both suppliers write alike and that say little about each other.
COMPARED = (
    "model_type_text",
    "Properties",
    "Km",
    "City",
    "FirstRegYear",
    "FirstRegMonth",
    "Hp",
    "Co2EmissionText",
    "BodyTypeText",
    "InteriorColorText",
)
# A candidate pair agrees on all attributes of one of these sets.
BLOCKS = (
    ("model_type_text", "Hp", "Properties"),
    ("model_type_text", "Hp", "FirstRegYear", "FirstRegMonth"),
    ("model_type_text", "Km", "FirstRegYear"),
    ("FirstRegYear", "FirstRegMonth", "Hp", "Co2EmissionText", "City", "BodyTypeText"),
)


@dataclass(frozen=True)
class MatchWeights:
    """What is known about matching pairs: their expected number among all
    pairs, and per attribute how often a matching and any other pair agrees."""

    matches: float
    pairs: float
    same: dict[str, float]
    chance: dict[str, float]

    def log_odds(self) -> tuple[float, dict[str, tuple[float, float]]]:
        """Where a pair starts, and what agreement and disagreement add."""
        start = np.log(self.matches / max(self.pairs - self.matches, 1e-9))
        return float(start), {
            c: (float(np.log(m / self.chance[c])), float(np.log((1 - m) / (1 - self.chance[c])))) for c, m in self.same.items()
        }


def link_cars_across_suppliers(spark: SparkSession, folder: str, min_probability: float = 0.5) -> DataFrame:
    """``feed_id, partner_id, probability`` for every pair of products that are
    probably the same car. A product may be in several pairs."""
    terms = supplier_terms(tables.read_table(spark, folder, "partner_terms"))
    partner = recognised_lines(tables.read_table(spark, folder, "partner_lines"), terms)
    return linked_products(_products(tables.feed_lines(spark, folder)), _products(partner), min_probability)


def linked_products(
    left: DataFrame,
    right: DataFrame,
    min_probability: float = 0.5,
    compared: Sequence[str] = COMPARED,
    blocks: Sequence[Sequence[str]] = BLOCKS,
) -> DataFrame:
    """As :func:`link_cars_across_suppliers`, for products with an ``id`` and
    the ``compared`` attributes. An attribute that is null says nothing."""
    left, right = (materialise(side.select("id", *compared), "compared-products") for side in (left, right))
    agreed = [F.when(F.col(f"l.{c}") == F.col(f"r.{c}"), 1).when(F.col(f"l.{c}") != F.col(f"r.{c}"), 0).alias(c) for c in compared]

    def candidates(block: Sequence[str]) -> DataFrame:
        same = reduce(Column.__and__, [F.col(f"l.{c}") == F.col(f"r.{c}") for c in block])
        return left.alias("l").join(right.alias("r"), same).select(F.col("l.id").alias("feed_id"), F.col("r.id").alias("partner_id"), *agreed)

    pairs = materialise(reduce(DataFrame.unionByName, map(candidates, blocks)).distinct(), "candidate-pairs")
    chance, all_pairs = agreement_by_chance(left, right, compared)
    patterns = pairs.groupBy(*compared).agg(F.count("*").alias("pairs")).toPandas()
    weights = learned_weights(patterns[list(compared)].to_numpy(float), patterns["pairs"].to_numpy(float), compared, chance, all_pairs)
    start, added = weights.log_odds()
    odds = F.lit(start)
    for c, (agree, differ) in added.items():
        odds = odds + F.when(F.col(c) == 1, agree).when(F.col(c) == 0, differ).otherwise(0.0)
    likely = pairs.select("feed_id", "partner_id", (1 / (1 + F.exp(-odds))).alias("probability"))
    return likely.where(F.col("probability") >= min_probability)


def agreement_by_chance(left: DataFrame, right: DataFrame, compared: Sequence[str]) -> tuple[dict[str, float], float]:
    """Per attribute, the share of all pairs with both values that agree; and
    the number of all pairs."""

    def values(side: DataFrame, name: str) -> DataFrame:
        long = side.unpivot([], list(compared), "attribute", "value").where("value is not null")
        return long.groupBy("attribute", "value").agg(F.count("*").cast("double").alias(name))

    both = values(left, "l").join(values(right, "r"), ["attribute", "value"], "full").na.fill(0.0, ["l", "r"])
    shares = both.groupBy("attribute").agg((F.sum(F.col("l") * F.col("r")) / F.greatest(F.sum("l") * F.sum("r"), F.lit(1.0))).alias("chance"))
    found = {r.attribute: r.chance for r in shares.collect()}  # one row per attribute
    return {c: found.get(c, 0.0) for c in compared}, float(left.count()) * right.count()


def learned_weights(
    patterns: np.ndarray, counts: np.ndarray, compared: Sequence[str], chance: dict[str, float], all_pairs: float, steps: int = 200
) -> MatchWeights:
    """Expectation maximisation over agreement patterns: a row of 1 (agrees), 0
    (differs) and NaN (unknown) for each number of pairs."""
    by_chance = np.clip([chance[c] for c in compared], 1e-9, 1 - 1e-9)
    agrees, differs = patterns == 1, patterns == 0
    same, matches = np.full(len(compared), 0.9), max(0.5 * counts.sum(), 1e-6)
    for _ in range(steps):
        before = same, matches
        odds = np.log(matches / max(all_pairs - matches, 1e-9))
        odds = odds + agrees @ np.log(same / by_chance) + differs @ np.log((1 - same) / (1 - by_chance))
        expected = counts / (1 + np.exp(-np.clip(odds, -500, 500)))
        known = expected @ (agrees | differs)
        # One pair of each kind is assumed, so that no share becomes 0 or 1.
        same, matches = (expected @ agrees + 1) / (known + 2), max(expected.sum(), 1e-6)
        if np.allclose(same, before[0], atol=1e-9) and np.isclose(matches, before[1]):
            break
    return MatchWeights(
        float(matches), all_pairs, dict(zip(compared, same.tolist(), strict=True)), dict(zip(compared, by_chance.tolist(), strict=True))
    )


def _products(lines: DataFrame) -> DataFrame:
    return stages.preprocess(lines, CAR_FEED_PLAIN).where("id is not null")
