"""Record linkage on invented persons whose duplicates are known."""

import os
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from trueledger.operators.linkage import DIFFERENT, EQUAL, NEAR, count_patterns, with_near_names
from trueledger.plans.same_customers import probable_same_customers

SCHEMA = "customer_id long, name string, email string, city string, signup_date string, phone string"


def test_duplicates_are_found_though_every_field_may_differ_or_be_missing(spark):
    draw = random.Random(2)  # persons are made up for the test
    word = lambda n: "".join(draw.choice("bdfglmnprst") + draw.choice("aeiou") for _ in range(n)).capitalize()
    first, last, cities = ([word(3) for _ in range(40)] for _ in range(3))
    day = lambda: f"20{draw.randrange(10, 25)}-{draw.randrange(1, 13):02}-{draw.randrange(1, 29):02}"
    people = [(i, f"{draw.choice(first)} {draw.choice(last)}", f"p{i}@example.com", draw.choice(cities), day(), f"+00 {i:09}") for i in range(1, 1501)]
    twins = []
    for i, name, _, city, signup, phone in people[::30]:
        hidden = i % 3
        twins.append((-i, " " + name.upper()[:2] + name.upper()[3:], "N/A", "UNKNOWN" if hidden == 0 else city, None if hidden == 1 else signup, "" if hidden == 2 else phone))
    rows = probable_same_customers(spark.createDataFrame(people + twins + [(9999, None, None, None, None, None)], SCHEMA)).collect()
    found = {(r.customer_a, r.customer_b) for r in rows}
    wanted = {(-p[0], p[0]) for p in people[::30]}
    assert len(rows) == len(found) and len(found & wanted) >= 0.9 * len(wanted) and len(found - wanted) <= 5


def test_few_or_no_customers(spark):
    one = (1, "Ann Bell", "a@example.com", "Harrow", "2020-01-01", "1")  # made up for the test
    assert probable_same_customers(spark.createDataFrame([], SCHEMA)).count() == 0
    assert probable_same_customers(spark.createDataFrame([one], SCHEMA)).count() == 0


def test_counted_patterns_are_those_of_all_pairs(spark):
    draw = random.Random(5)  # records are made up for the test
    some = lambda values: draw.choice([*values, None])
    names = ["ann bell", "an bell", "ann bel", "ann ball", "bo bell", "bo ross", "b ross", "aa", "a", "annbell"]
    rows = [(i, some(names), some("xyz"), some("123"), some(range(40)), some(range(60))) for i in range(300)]
    records = spark.createDataFrame(rows, "id int, name string, city string, day string, phone int, mail int")
    family = lambda name: name and name.split(" ")[-1]

    def nearly(a, b):
        shortened = lambda x: {x} | {x[:i] + x[i + 1 :] for i in range(len(x))}
        replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return replaced or (len(a) != len(b) and (a in shortened(b) or b in shortened(a)))

    def level(a, b):
        return None if a is None or b is None else EQUAL if a == b else DIFFERENT

    expected = Counter()
    for a, b in combinations(rows, 2):
        name, *common = (level(x, y) for x, y in zip(a[1:4], b[1:4]))
        if common.count(EQUAL) + (level(family(a[1]), family(b[1])) == EQUAL) >= 2:
            name = NEAR if name == DIFFERENT and nearly(a[1], b[1]) else name
            expected[name, *common, tuple(int(x is not None and y is not None) for x, y in zip(a[4:], b[4:]))] += 1
    records = records.withColumn("family", F.element_at(F.split("name", " "), -1))
    counts = count_patterns(with_near_names(records, "name"), "name", ["city", "day"], ["phone", "mail"])
    assert {pattern: n for pattern, n in counts.items() if n} == expected


def test_many_customers_of_one_city_and_family_are_not_compared_one_by_one(spark):
    def stored():
        folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)

    draw = random.Random(3)  # persons are made up for the test
    word = lambda: "".join(draw.choice("bdfglmnprst") + draw.choice("aeiou") for _ in range(4))
    people = [(i, f"{word()} bell", f"p{i}@example.com", "Harrow", f"day {i % 2000}", f"+00 {i:09}") for i in range(1, 6001)]
    twins = [(-i, name[0] + name[2:], None, city, signup, phone) for i, name, _, city, signup, phone in people[::50]]
    persons = spark.createDataFrame(people + twins, SCHEMA)
    before = stored()
    found = {(r.customer_a, r.customer_b) for r in probable_same_customers(persons).collect()}
    assert found == {(t[0], -t[0]) for t in twins}
    assert stored() - before < 10_000_000  # 18 million pairs share city and family name
