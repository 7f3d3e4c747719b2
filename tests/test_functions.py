"""Column functions: JSON profile access, email SQL functions, time parts and order lines."""

from __future__ import annotations

import pytest

import datetime as dt
import json

from pyspark.sql import functions as F

from tidepool.functions import json_profile
from tidepool.functions import email, json_profile, order_lines, timeparts
from tidepool.plans.customers import rescue_parse

# Made-up profiles for the test, including broken and odd ones.
PROFILES = [
    ("c1", '{"first_name":"Zo\\u00eb","last_name":"Ng","gender":"F","address":{"street":"1 A St","city":"Lyon","country":"france"}}'),
    ("c2", '{"first_name":"Al","address":{"street":"9 B'),
    ("c3", None),
    ("c4", '{"first_name":"Bo","loyalty_tier":"gold","address":"unknown"}'),
    ("c5", '{"first_name":7,"last_name":"Lee"}'),
    ("c6", "not json"),
]


def test_json_path_is_null_for_invalid_documents(spark):
    df = spark.createDataFrame(PROFILES, "customer_id string, profile string")
    rows = {
        r.customer_id: (r.f, r.c)
        for r in df.select(
            "customer_id",
            json_profile.json_path("profile", "$.first_name").alias("f"),
            json_profile.json_path("profile", "$.address.country").alias("c"),
        ).collect()
    }
    assert rows == {
        "c1": ("Zoë", "france"),
        "c2": (None, None),
        "c3": (None, None),
        "c4": ("Bo", None),
        "c5": ("7", None),
        "c6": (None, None),
    }


def test_parse_like_sample_gives_null_struct_for_bad_address(spark):
    df = spark.createDataFrame(PROFILES, "customer_id string, profile string")
    parsed = {
        r.customer_id: r.p
        for r in df.select("customer_id", json_profile.parse_like_sample("profile").alias("p")).collect()
    }
    assert parsed["c1"].address.city == "Lyon" and parsed["c1"].first_name == "Zoë"
    assert parsed["c2"] is None and parsed["c3"] is None and parsed["c6"] is None
    assert parsed["c4"].address is None


def test_rescue_keeps_undeclared_and_mistyped_fields_in_order(spark):
    df = spark.createDataFrame(PROFILES, "customer_id string, profile string")
    rows = {r.customer_id: r for r in rescue_parse(df).collect()}
    assert rows["c1"].rescued_data is None and rows["c1"].address.country == "france"
    assert json.loads(rows["c4"].rescued_data) == {"loyalty_tier": "gold", "address": "unknown"}
    assert list(json.loads(rows["c4"].rescued_data)) == ["loyalty_tier", "address"]
    assert rows["c4"].address is None and rows["c4"].first_name == "Bo"
    assert json.loads(rows["c5"].rescued_data) == {"first_name": 7}
    assert rows["c5"].first_name is None
    assert rows["c2"].rescued_data is None and rows["c3"].rescued_data is None


def test_email_functions(spark):
    email.register_email_functions(spark)
    # Made-up addresses for the test.
    df = spark.createDataFrame(
        [("a@b.com",), ("x@y.org ",), ("x@y.EDU",), ("nobody",), (None,), ("a@b@c.io",), ("u@s.edu",)], "email string"
    )
    df.createOrReplaceTempView("emails_for_test")
    rows = spark.sql("SELECT email, get_url(email) AS u, site_type(email) AS s FROM emails_for_test").collect()
    got = {r.email: (r.u, r.s) for r in rows}
    assert got["a@b.com"] == ("https://www.b.com", "Commercial business")
    assert got["x@y.org "] == ("https://www.y.org ", "Unknow extenstion for domain: y.org ")
    assert got["x@y.EDU"][1] == "Unknow extenstion for domain: y.EDU"
    assert got["nobody"] == (None, None)
    assert got[None] == (None, None)
    assert got["a@b@c.io"] == ("https://www.b", "Unknow extenstion for domain: b")
    assert got["u@s.edu"][1] == "Educational institution"


def test_time_parts_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1_767_315_600,), (-1,), (None,)], "e bigint")  # 2026-01-02 01:00 UTC
        parts = timeparts.time_parts("e")
        row = df.select(*[c.alias(n) for n, c in parts.items()]).collect()
        first = row[0]
        assert (first.year, first.month, first.day, first.hour, first.minute) == (2026, 1, 2, 1, 0)
        assert first.hour_text == "01" and first.weekday == 6 and first.order_date == dt.date(2026, 1, 2)
        assert row[1].order_date == dt.date(1969, 12, 31) and row[1].hour == 23
        assert all(v is None for v in row[2])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_order_line_functions(spark):
    df = spark.createDataFrame(
        [([("b1", 2, 47), ("b2", 1, None), ("b3", None, 10)],), ([],), (None,)],
        "books array<struct<book_id:string,quantity:bigint,subtotal:bigint>>",
    )
    rows = df.select(
        order_lines.lines_with_copies("books").alias("m"), order_lines.discounted_subtotals("books").alias("d")
    ).collect()
    assert [x.book_id for x in rows[0].m] == ["b1"]
    assert rows[0].d == [37, None, 8]
    assert rows[1].d == [] and rows[2].d is None
    assert rows[2].m is None


def test_weekday_names(spark):
    df = spark.range(0, 9).select(F.when(F.col("id") > 0, F.col("id")).alias("w"))
    names = [r.n for r in df.select(timeparts.weekday_name("w").alias("n")).collect()]
    assert names[0] == "N/A" and names[1] == "Sunday" and names[7] == "Saturday" and names[8] == "N/A"


def test_sets_drop_nulls_and_repeats_and_flatten_joins_lists(spark):
    # Made-up shelves: each has a list of book codes, some missing or repeated.
    shelves = spark.createDataFrame(
        [("north", ["b7", "b9"], 4), ("north", ["b9", None], None), ("south", ["b2"], 1)],
        "wing string, codes array<string>, floor int")
    found = shelves.groupBy("wing").agg(
        F.sort_array(F.array_distinct(F.array_compact(F.flatten(F.collect_list("codes"))))).alias("codes"),
        F.expr("collect_set(floor) FILTER (WHERE floor > 1)").alias("upper"))
    assert {r.wing: (r.codes, r.upper) for r in found.collect()} == {"north": (["b7", "b9"], [4]), "south": (["b2"], [])}


def test_profiles_with_trailing_text_are_invalid(spark):
    # Deliberately corrupted profiles, made up for the test.
    texts = ['{"first_name":"A"}', '{"first_name":"A"} trailing', '{"first_name":"A"}}', '{"first_name":"A"', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "profile string")
    rows = df.select(json_profile.json_path("profile", "$.first_name").alias("n"),
                     json_profile.parse_like_sample("profile").alias("p")).collect()
    assert [r.n for r in rows] == ["A", None, None, None, None, None]
    assert [r.p is not None for r in rows] == [True, False, False, False, False, False]


@pytest.mark.parametrize("tail", ["]}", "]}]}", "]]", "]}]]", '],"e":[1', "],[1", ",1", " x", "}"])
def test_text_that_closes_its_surroundings_is_invalid(spark, tail):
    # A made-up profile with text after its end.
    rows = spark.createDataFrame([('{"first_name":"Ann","extra":1}' + tail,)], "p string")
    fields = [json_profile.json_path("p", "$.first_name"), json_profile.parse_like_sample("p"), json_profile.rescued_fields("p"),
              json_profile.declared_field("p", "first_name", "string")]
    assert tuple(rows.select(*fields).first()) == (None,) * 4
