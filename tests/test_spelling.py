"""Matching without case and accents. All names below are made up for the tests."""

from orderstar.plans.spelling import closest_spelling, first_spelling, managers_by_spelling


def test_an_exact_match_wins_then_the_first_by_code_point(spark):
    stored = spark.createDataFrame([("Élan",), ("Elan",), ("Öre 5",), (None,)], "name string")
    keyed = spark.createDataFrame(
        [("Élan",), ("ELAN",), ("élan",), ("ore 5",), ("ore5",), ("E-lan",), (None,)], "name string")
    got = {r.name: r.spelling.name for r in closest_spelling(keyed, stored, ["name"]).collect()}
    assert got == {"Élan": "Élan", "ELAN": "Elan", "élan": "Elan", "ore 5": "Öre 5"}


def test_new_values_take_the_spelling_of_the_lowest_row_id(spark):
    lines = spark.createDataFrame([(3, "LUMEO", "a"), (2, "Luméo", "A"), (4, "Luméo", "b")],
                                  "row_id long, name string, city string")
    got = sorted(tuple(r) for r in first_spelling(lines, ["name", "city"]).collect())
    assert got == [("Luméo", "A"), ("Luméo", "b")]


def test_regions_find_their_manager_in_any_spelling(spark):
    lines = spark.createDataFrame([("EAST",), ("East",), ("North",), (None,)], "region string")
    managers = spark.createDataFrame([("East", "M. One"), ("West", "M. Two")],
                                     "region string, manager string")
    got = sorted(tuple(r) for r in managers_by_spelling(lines, managers).collect())
    assert got == [("EAST", "M. One"), ("East", "M. One")]
