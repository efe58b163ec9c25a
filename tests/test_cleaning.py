import pytest
from pyspark.sql import functions as F

from orderstar import schemas
from orderstar.operators import cleaning as C
from orderstar.sources.csv_files import read_delimited


def test_delimited_reader_unescapes_doubled_quotes(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text('Row ID|Product Name\n1|"8"" x 11"", pad"\n', encoding="utf-8")
    schema = schemas._struct([("row_id", schemas.L), ("product_name", schemas.S)])
    row = read_delimited(spark, str(path), schema).first()
    assert row.row_id == 1 and row.product_name == '8" x 11", pad'


def test_dedup_keeps_first_by_file_rank_then_line(spark):
    df = spark.createDataFrame(
        [(4, 1, 7, "central"), (1, 9, 7, "east"), (1, 3, 8, "east-first"), (1, 5, 8, "east-later"),
         (3, 1, None, "south-null"), (2, 4, None, "west-null")],
        "file_rank int, line_number long, row_id long, tag string")
    got = {r.row_id: r.tag for r in C.dedup_keep_first(df).collect()}
    assert got == {7: "east", 8: "east-first", None: "west-null"}


def test_only_rows_of_repeated_keys_are_moved_to_drop_repeats(spark, monkeypatch):
    df = spark.createDataFrame(
        [(4, 1, 7, "central"), (1, 9, 7, "east"), (2, 1, 9, "alone"), (3, 1, None, "south-null"),
         (2, 4, None, "west-null")], "file_rank int, line_number long, row_id long, tag string")
    moved = []
    whole = C.dedup_keep_first

    def watched(rows, *args):
        moved.append(sorted(r.tag for r in rows.collect()))
        return whole(rows, *args)

    monkeypatch.setattr(C, "dedup_keep_first", watched)
    expected = {7: "east", 9: "alone", None: "west-null"}
    assert {r.row_id: r.tag for r in C.drop_repeats(df).collect()} == expected
    monkeypatch.setattr(C, "REPEATED_BITS", 1)
    assert {r.row_id: r.tag for r in C.drop_repeats(df).collect()} == expected
    assert [len(tags) for tags in moved] == [4, 5]


def test_flag_returned_ignores_repeats_and_null_ids(spark):
    lines = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, None)], "row_id long, order_id long")
    returns = spark.createDataFrame([(10, "Returned"), (10, "Returned")], "order_id long, status string")
    got = {r.row_id: r.is_returned for r in C.flag_returned(lines, returns).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False}


def test_median_fill_plan(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 2.0, None), (3, 3.0, None), (4, 10.0, None),
                                (5, None, None)], "row_id long, x double, empty double")
    plan = C.plan_median_fill(df)
    assert plan.values["x"] == 2.5 and plan.values["empty"] is None
    assert "row_id" not in plan.columns
    assert dict((c, (v, n)) for c, v, n in plan.report_rows()) == {"x": (2.5, 1),
                                                                    "empty": (None, 0)}
    filled = C.fill_medians(df, plan)
    assert [r.x for r in filled.orderBy("row_id").collect()][-1] == 2.5
    assert filled.where(F.col("empty").isNotNull()).count() == 0


def test_null_profile_lists_only_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, None, ""), (2, "a", None)], "a long, b string, c string")
    assert {(r.column_name, r.null_count) for r in C.null_profile(df).collect()} == {("b", 1), ("c", 1)}


def test_conform_requires_columns(spark):
    df = spark.createDataFrame([(1,)], "row_id long")
    with pytest.raises(ValueError, match="order_id"):
        C.conform_batch_columns(df)


def test_group_medians_fill_each_group_from_its_own_values(spark):
    df = spark.createDataFrame(
        [("f1", 1, 1.0, None), ("f1", 2, 3.0, None), ("f1", 3, None, None),
         ("f2", 4, 10.0, 7.0), ("f2", 5, 20.0, None), ("f2", 6, None, None), ("f2", 7, 40.0, 9.0)],
        "file_name string, row_id long, x double, y double")
    got = {r.row_id: (r.x, r.y) for r in C.fill_group_medians(df, "file_name").collect()}
    assert got[3] == (2.0, None) and got[1] == (1.0, None)
    assert got[6] == (20.0, 8.0) and got[5] == (20.0, 8.0)


def test_rules_are_listed_in_check_order_and_first_is_the_reason(spark):
    from orderstar.operators import constraints as K
    cols = schemas.STAGING_COLUMNS
    good = {c: None for c in cols}
    good.update(row_id=1, customer_id=5, customer_name="Ann", product_name="Pen",
                product_category="Office", product_sub_category="Pens", product_container="Box",
                country="US", region="East", state_or_province="Ohio", city="Akron",
                postal_code="44301", segment_name="Consumer", ship_mode="Regular Air",
                order_priority="Low")
    bad = dict(good, row_id=2, city=None, product_name="x" * 201)
    nomgr = dict(good, row_id=3, region="North")
    rows = [tuple(r[c] for c in cols) for r in (good, bad, nomgr)]
    df = spark.createDataFrame(rows, schemas.STAGING).withColumn(
        "order_date", F.current_date()).withColumn("ship_date", F.current_date())
    managers = spark.createDataFrame([("East", "Pat")], "region string, manager string")
    got = {}
    for r in K.check_constraints(df, managers).collect():
        got.setdefault(r.row_id, []).append(r.rule)
    assert 1 not in got
    assert sorted(got[2]) == ["length:product_name", "not_null:city"]
    assert got[3] == ["manager:region"]
    first = {r.row_id: r.reason for r in K.with_violations(df, managers)
             .select("row_id", K.first_reason().alias("reason")).collect()}
    assert first[2] == "not_null:city" and first[1] is None
