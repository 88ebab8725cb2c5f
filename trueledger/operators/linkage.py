"""Probable matches between records, weighted as learned from the records themselves.

How much it says that two records agree in a field depends on how often records of one person agree
there, and how often strangers do. The latter is counted: from the values' frequencies, and for nearly
equal names from random pairs. The former is learned without known matches, by expectation
maximisation: pairs are weighted by how probably they match, then the shares of agreement are taken
from the weighted pairs, until nothing changes.

Pairs count that agree in a telling field, such as the phone number, or in two of three common ones: family
name, city and sign-up date, for example. Common values are shared by ever more records, and pairs grow
with the square of that. Learning only needs to know how many pairs show each pattern of agreement, which
follows from the sizes of the groups that share values. Only where a pattern turns out to be a
probable match are its pairs looked up, by everything in which they agree. What reaches Spark's driver is a few
hundred counts, however many records there are.
"""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueledger.session import cut_lineage

DIFFERENT, NEAR, EQUAL = 0, 1, 2

# What two records can share: both common fields or one of them, and the family name or the whole name.
PLACES = [((0, 1), None), ((0, 1), "family"), ((0, 1), "spelling"), ((0,), "family"), ((0,), "spelling"), ((1,), "family"), ((1,), "spelling")]
# Whether a row stands under the record's own name, a nearly equal one, or one that also has the same family name.
OWN, ALIKE, KIN = 0, 1, 2


def agreement(a: Column, b: Column, near: bool) -> Column:
    """How two values agree; null where one is missing. Nearly equal: one letter more, less or other."""
    close = F.when(F.levenshtein(a, b, 1) >= 0, NEAR) if near else F.lit(None)
    return F.when(a.isNotNull() & b.isNotNull(), F.when(a == b, EQUAL).otherwise(F.coalesce(close, F.lit(DIFFERENT)))).cast("int")


def chance_agreement(records: DataFrame, id: str, fields: list[str], near: list[str], pairs_per_record: int = 10) -> dict[str, np.ndarray]:
    """Per field, the shares of pairs of different records that differ, nearly agree and agree."""
    values = records.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])).alias("v")).select("v.*")
    counts = values.where(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count("*").cast("double").alias("n"))
    sums = {row.field: row for row in counts.groupBy("field").agg(F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("n") - 1)).alias("equal")).collect()}
    chances = {}
    for field in fields:
        n, equal = (sums[field].n, sums[field].equal) if field in sums else (0.0, 0.0)
        chances[field] = np.array([0.0, 0.0, (equal + 1) / (n * (n - 1) + 2)])
    if near:
        # random pairs: records that the same hash deals into the same of as many places as there are records
        total = F.greatest(records.agg(F.count("*")).scalar(), F.lit(1))
        dealt = records.select(id, *near, F.explode(F.sequence(F.lit(1), F.lit(pairs_per_record))).alias("deal"))
        dealt = dealt.withColumn("place", F.pmod(F.xxhash64(id, "deal"), total))
        both = dealt.alias("a").join(dealt.alias("b"), ["deal", "place"]).where(F.col(f"a.{id}") < F.col(f"b.{id}"))
        levels = {f: agreement(F.col(f"a.{f}"), F.col(f"b.{f}"), True) for f in near}
        seen = both.agg(*[x for f, level in levels.items() for x in (F.count(level).alias(f"{f}_n"), F.count_if(level == NEAR).alias(f"{f}_near"))]).first()
        for f in near:
            chances[f][NEAR] = (seen[f"{f}_near"] + 0.5) / (seen[f"{f}_n"] + 1)
    for chance in chances.values():
        chance[DIFFERENT] = max(1 - chance[NEAR] - chance[EQUAL], 1e-6)
    return chances


def learn_matches(patterns: pd.DataFrame, chances: dict[str, np.ndarray], near: list[str], all_pairs: float, passes: int = 200) -> np.ndarray:
    """Match probability of each pattern of agreement; ``pairs`` holds how often each occurs."""
    fields, pairs = list(chances), patterns["pairs"].to_numpy(float)
    levels = {f: patterns[f].fillna(-1).to_numpy(int) for f in fields}
    matched = {f: np.array([0.1, 0.2, 0.7]) if f in near else np.array([0.1, 0.0, 0.9]) for f in fields}
    prior = min(0.5, 1 / np.sqrt(2 * all_pairs + 1))
    for _ in range(passes):
        odds = np.full(len(patterns), prior / (1 - prior))
        for f in fields:
            known = levels[f] >= 0
            odds[known] *= (matched[f] / np.maximum(chances[f], 1e-12))[levels[f][known]]
        probability = odds / (1 + odds)
        weight = pairs * probability
        prior = min(0.5, max(weight.sum(), 0.5) / max(all_pairs, 1))
        for f in fields:
            share = np.array([weight[levels[f] == level].sum() for level in (DIFFERENT, NEAR, EQUAL)]) + [0.5, 0.5 * (f in near), 0.5]
            matched[f] = share / share.sum()
    return probability


def near_names(records: DataFrame, name: str) -> DataFrame:
    """``name, spelling, kin`` for names that nearly agree, each two once, from the rarer to the more frequent;
    ``kin`` if the family name is the same. Such names are equal once one letter is left out of either or both."""
    names = records.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("name"), "family").agg(F.count("*").alias("n"))
    shortened = F.transform(F.sequence(F.lit(0), F.length("name")), lambda i: F.xxhash64(F.concat(F.substring("name", F.lit(1), i), F.substring("name", i + 2, F.length("name")))))
    rests = names.select("*", F.explode(F.array_distinct(shortened)).alias("rest"))
    both = rests.alias("a").join(rests.alias("b"), "rest").where(F.struct("a.n", "a.name") < F.struct("b.n", "b.name"))
    close = both.where(F.levenshtein("a.name", "b.name", 1) >= 0)
    return close.select(F.col("a.name").alias(name), F.col("b.name").alias("spelling"), (F.col("a.family") == F.col("b.family")).alias("kin")).distinct()


def with_near_names(records: DataFrame, name: str) -> DataFrame:
    """``records`` under their own name as ``spelling``, and again under each more frequent one that nearly agrees."""
    near = records.join(cut_lineage(near_names(records, name)), name)
    own = records.select("*", F.col(name).alias("spelling"), F.lit(OWN).alias("side"))
    return own.unionByName(near.select(*records.columns, "spelling", F.when(F.col("kin"), KIN).otherwise(ALIKE).alias("side")))


def at_places(spelled: DataFrame, name: str, common: list[str], places: list[int]) -> DataFrame:
    """``spelled`` once per place of ``places`` at which a record has all values; ``key`` stands for these.
    ``rest`` tells whether the one of name and common fields that the place leaves out is known."""
    found = []
    for place in places:
        shared, by = PLACES[place]
        values = [F.col(common[i]) for i in shared] + ([F.col(by)] if by else [])
        here = F.col("side") == OWN
        if by == "spelling":
            here |= (F.col("side") == KIN) | F.lit(len(shared) == 2)
        for value in values:
            here &= value.isNotNull()
        rest = F.col(common[1 - shared[0]]).isNotNull() if len(shared) == 1 else F.lit(True) if by else F.col(name).isNotNull()
        found.append(F.struct(F.lit(place).alias("place"), F.when(here, F.xxhash64(F.lit(place), *values)).alias("key"), rest.alias("rest")))
    return spelled.select("*", F.inline(F.array(*found))).where(F.col("key").isNotNull())


def count_patterns(spelled: DataFrame, name: str, common: list[str], telling: list[str]) -> dict[tuple, int]:
    """How many pairs agree in two of family name and ``common`` fields, by how they agree in name and
    ``common`` and whether both have a value in each of ``telling``."""
    known = range(2 ** (1 + len(telling)))
    bits = sum((F.col(f).isNotNull().cast("int") * 2 ** (i + 1) for i, f in enumerate(telling)), F.col("rest").cast("int"))
    rows = at_places(spelled, name, common, list(range(len(PLACES)))).select("place", "key", "side", bits.alias("known"))
    sides = {"own": F.col("side") == OWN, "near": F.col("side") != OWN, "kin": F.col("side") == KIN}
    # grouped where the small rows arrive: most groups are single records, whose many counts would be more to move
    groups = rows.repartition("place", "key").groupBy("place", "key").agg(
        *[F.count_if(side & (F.col("known").bitwiseAND(k) == k)).alias(f"{s}{k}") for s, side in sides.items() for k in known]
    )
    own = lambda k: F.col(f"own{k}")
    pairs = {"own": lambda k: F.floor(own(k) * (own(k) - 1) / 2), "near": lambda k: own(k) * F.col(f"near{k}"), "kin": lambda k: own(k) * F.col(f"kin{k}")}
    sums = groups.groupBy("place").agg(*[F.sum(pairs[s](k)).alias(f"{s}{k}") for s in sides for k in known]).collect()
    least = {(PLACES[row.place], s, k): int(row[f"{s}{k}"]) for row in sums for s in sides for k in known}

    def exactly(shared, by, side, k):  # from the pairs that know at least k
        return sum((-1) ** (more ^ k).bit_count() * least.get(((shared, by), side, more), 0) for more in known if more & k == k)

    counts = {}
    for told in product((0, 1), repeat=len(telling)):
        t = sum(2 ** (i + 1) * x for i, x in enumerate(told))
        both = lambda by, side="own": exactly((0, 1), by, side, t + 1)
        equal, near = both("spelling"), both("spelling", "near")
        for level, n in ((EQUAL, equal), (NEAR, near), (DIFFERENT, both(None) - equal - near), (None, exactly((0, 1), None, "own", t))):
            counts[level, EQUAL, EQUAL, told] = n
        for i, other in product((0, 1), (0, 1)):  # one common field agrees; the other differs or is missing
            one = lambda by, side="own": exactly((i,), by, side, t + other) - other * both(by, "kin" if side == "near" else side)
            equal, near = one("spelling"), one("spelling", "near")
            levels = (EQUAL, DIFFERENT if other else None)[:: 1 - 2 * i]
            for level, n in ((EQUAL, equal), (NEAR, near), (DIFFERENT, one("family") - equal - near)):
                counts[level, *levels, told] = n
    return counts


def place_of(name: int | None, levels: list[int | None]) -> int:
    """The place at which the pairs of a pattern meet: all in which they agree."""
    shared = tuple(i for i, level in enumerate(levels) if level == EQUAL)
    return PLACES.index((shared, "spelling" if name in (NEAR, EQUAL) else "family" if len(shared) == 1 else None))


def probable_matches(records: DataFrame, id: str, name: str, common: list[str], telling: list[str], least: float = 0.5) -> DataFrame:
    """``a, b, match_probability`` for the pairs of records that match with at least ``least``.

    ``records`` has one row per ``id``. Names can also agree nearly; their last word is the family name. Records are
    compared if they share the value of a ``telling`` field, or two of family name and the two ``common`` fields.
    The work grows with the records and the matches, and with the square of how many share a telling value.
    """
    fields = [name, *common, *telling]
    # other values than names are only tested for equality
    short = [F.when(F.col(f).isNotNull(), F.xxhash64(f)).alias(f) for f in fields[1:]]
    records = cut_lineage(records.select(F.col(id).alias("id"), name, F.element_at(F.split(name, " "), -1).alias("family"), *short))
    levels = [agreement(F.col(f"a.{f}"), F.col(f"b.{f}"), f == name).alias(f) for f in fields]
    ids = [F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")]

    keyed = records.select("*", F.posexplode(F.array(*telling)).alias("place", "key")).where(F.col("key").isNotNull())
    both = keyed.alias("a").join(keyed.alias("b"), ["place", "key"]).where(F.col("a.id") < F.col("b.id"))
    # a pair that shares several telling values is taken from the first of them
    shared = F.array(*[F.coalesce(F.col(f"a.{f}") == F.col(f"b.{f}"), F.lit(False)) for f in telling])
    kin = F.coalesce(F.col("a.family") == F.col("b.family"), F.lit(False)).alias("kin")
    told = cut_lineage(both.where(F.array_position(shared, True) == F.col("place") + 1).select(*ids, *levels, kin))

    spelled = with_near_names(records, name)
    counts, seen = count_patterns(spelled, name, common, telling), Counter()
    for *found, kin, n in told.groupBy(*fields, "kin").agg(F.count("*")).collect():
        seen[*found, -1] += n
        if kin + found[1:3].count(EQUAL) >= 2:  # counted there as well
            counts[*found[:3], tuple(int(level is not None) for level in found[3:])] -= n
    for (*found, known), n in counts.items():
        if n:
            seen[*found, *[DIFFERENT if x else None for x in known], place_of(found[0], found[1:])] = n
    patterns = pd.DataFrame([(*pattern, n) for pattern, n in seen.items()], columns=[*fields, "place", "pairs"], dtype=float)

    total = records.count()
    probability = learn_matches(patterns, chance_agreement(records, "id", fields, [name]), [name], total * (total - 1) / 2)
    code = sum((F.coalesce(F.col(f), F.lit(3)) * 4**i for i, f in enumerate(fields)), F.lit(0)).cast("long")
    codes = sum(patterns[f].fillna(3).astype(int) * 4**i for i, f in enumerate(fields)) if len(patterns) else []
    matches = [(int(c), int(place), float(p)) for c, place, p in zip(codes, patterns["place"], probability) if p >= least]
    learned = records.sparkSession.createDataFrame(matches, "pattern long, place int, match_probability double")

    pairs = told.select("a", "b", *fields, F.lit(-1).alias("place"))
    if places := sorted({place for _, place, _ in matches} - {-1}):
        keyed = at_places(spelled, name, common, places)
        met = keyed.alias("a").join(keyed.where(F.col("side") == OWN).alias("b"), ["place", "key"])
        met = met.where((F.col("a.side") != OWN) | (F.col("a.id") < F.col("b.id")))
        pairs = pairs.unionByName(met.select(*ids, *levels, "place"))
    return pairs.withColumn("pattern", code).join(F.broadcast(learned), ["pattern", "place"]).select("a", "b", "match_probability")
