"""Catalog parsing, ingestion edge cases, schema inference and stage restarts.
Every input line here is made up for the test."""

import pytest
from pyspark.sql import functions as F

from itemsim.functions.scalars import decimal_to_double, match_band, match_percent, price_label
from itemsim.operators import activity, catalog
from itemsim.session import is_complete_table
from itemsim.sources import tables
from itemsim.sources.tables import MissingSourceError, build_unless_complete, first_existing


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")


def test_rejects_and_reasons(spark):
    lines = _lines(
        spark,
        ["", "   ", "None", "42", "[1, 2]", "len('x')", "{}", '{"id": "1", "x": true}',
         "{'id': None}", "{'id': '7'", "{'id': 8, 'price': 10}"],
    )
    rej = {r["line_no"]: r["reason"] for r in catalog.catalog_rejects(lines).collect()}
    assert rej == {
        0: "unparsable", 1: "unparsable", 2: "not_a_record", 3: "not_a_record",
        4: "not_a_record", 5: "unparsable", 6: "missing_id", 7: "unparsable",
        8: "missing_id", 9: "unparsable",
    }
    kept = catalog.ingest_catalog(lines).collect()
    assert [(r["id"], r["price"]) for r in kept] == [("8", "10")]


def test_price_texts_and_labels(spark):
    prices = ["0", "0.00", "Free to Play", " 0.0 ", "5.0", "Starting at $499.00", None]
    lines = _lines(spark, [f"{{'id': '{i}', 'price': {p!r}}}" for i, p in enumerate(prices)]
                   + ["{'id': 'f', 'price': 4.99}", "{'id': 'g', 'price': 10.0}", "{'id': 'h', 'price': 0}"])
    rows = catalog.ingest_catalog(lines).select("id", "price", price_label("price").alias("l")).collect()
    got = {r["id"]: (r["price"], r["l"]) for r in rows}
    assert got["0"] == ("0", "Free")
    assert got["1"] == ("0.00", "Free")
    assert got["2"] == ("Free to Play", "$Free to Play")
    assert got["3"] == (" 0.0 ", "Free")
    assert got["4"] == ("5.0", "$5.0")
    assert got["5"][1] == "$Starting at $499.00"
    assert got["6"] == (None, "N/A")
    assert got["f"] == ("4.99", "$4.99")
    assert got["g"] == ("10.0", "$10.0")
    assert got["h"] == ("0", "Free")


def test_full_parse_types(spark):
    lines = _lines(
        spark,
        ["{u'id': u'1', 'genres': [u'A', None, 'A'], 'tags': None, 'early_access': True, "
         "'metascore': 'NA', 'price': ' 12.5 ', 'release_date': 'Aug 2014'}",
         "{'app_name': 'no id', 'metascore': 77, 'price': 'Free'}"],
    )
    rows = {r["line_no"]: r for r in catalog.catalog_full_parse(lines).collect()}
    assert rows[0]["genres"] == ["A", "A"] and rows[0]["tags"] is None
    assert rows[0]["early_access"] is True and rows[0]["metascore"] is None
    assert rows[0]["price_value"] == 12.5 and rows[0]["price_text"] == " 12.5 "
    assert rows[1]["id"] is None and rows[1]["metascore"] == 77 and rows[1]["price_value"] is None


def test_schema_inference_widens(spark):
    lines = _lines(
        spark,
        ["{'id': '1', 'price': 4.99, 'n': 1, 'tags': ['a'], 'mix': [1, 'x'], 'z': None}",
         "{'id': '2', 'price': 'Free', 'n': 2.5, 'tags': [], 'mix': 3, 'Id': True}",
         "not a record"],
    )
    got = {r["field"]: (r["data_type"], r["records"]) for r in catalog.catalog_schema_inference(lines).collect()}
    assert got["id"] == ("string", 2)
    assert got["price"] == ("string", 2)
    assert got["n"] == ("double", 2)
    assert got["tags"] == ("array<string>", 2)
    assert got["mix"] == ("string", 2)
    assert got["z"] == ("string", 0)
    assert got["Id"] == ("boolean", 1)


def test_playtime_conversion_and_mean(spark):
    df = spark.createDataFrame([("10",), ("x",), (None,), ("0",), (" 12.5 ",), ("n/a",), ("",)], "p string")
    vals = [r[0] for r in df.select(decimal_to_double("p")).collect()]
    assert vals == [10.0, None, None, 0.0, 12.5, None, None]
    libs = spark.createDataFrame(
        [("u", [("1", None, "10", 0), ("1", None, "x", 0), ("1", None, None, 0), ("1", None, "0", 0)])],
        "user_id string, items array<struct<item_id:string,item_name:string,playtime_forever:string,playtime_2weeks:bigint>>",
    )
    assert activity.ingest_usage(libs).collect()[0]["playtime_forever"] == 5.0


def test_percent_and_band(spark):
    df = spark.createDataFrame([(0.29,), (0.859,), (2.0,)], "score double")
    assert [r[0] for r in df.select(match_percent("score")).collect()] == [28, 85, 200]
    bands = spark.createDataFrame([(49,), (50,), (85,), (86,)], "p int")
    assert [r[0] for r in bands.select(match_band("p")).collect()] == ["low", "medium", "medium", "high"]


def test_source_fallback(spark, tmp_path):
    alt = tmp_path / "alt.parquet"
    spark.createDataFrame([(0, "{'id': '1'}")], "line_no bigint, line string").write.parquet(str(alt))
    assert first_existing(spark, [str(tmp_path / "main.parquet"), str(alt)]) == str(alt)
    with pytest.raises(MissingSourceError) as err:
        first_existing(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    assert "a" in str(err.value) and "b" in str(err.value)


def test_partial_stage_is_rebuilt(spark, tmp_path):
    out = str(tmp_path / "stage")
    df = spark.range(3)
    df.write.parquet(out)
    (tmp_path / "stage" / "_SUCCESS").unlink()
    assert not is_complete_table(spark, out)
    assert build_unless_complete(spark, out, lambda: spark.range(5)) is True
    assert spark.read.parquet(out).count() == 5
    assert build_unless_complete(spark, out, lambda: spark.range(7)) is False


def test_duplicate_ids_not_multiplied(spark):
    lines = _lines(spark, ["{'id': '1', 'app_name': 'A'}", "{'id': '1', 'app_name': 'B'}"])
    from itemsim.operators import features

    cat = catalog.ingest_catalog(lines)
    v = features.fit_vectors_from_reviews(cat).vectors
    assert sorted(r["row_ref"] for r in v.collect()) == ["1#0", "1#1"]
    assert v.where(F.col("id") == "1").count() == 2


def test_price_history(spark):
    from itemsim.operators import catalog_stats as cs

    lines = _lines(
        spark,
        ["{'id': '1', 'price': 4.99}", "{'id': '1', 'price': '4.99'}", "{'id': '1', 'price': 0.0}",
         "{'id': '2', 'price': None}", "{'price': 1.0}"],
    )
    got = sorted(tuple(r) for r in cs.catalog_price_history(catalog.catalog_full_parse(lines)).collect())
    assert got == [("1", "0.0", 2, 1), ("1", "4.99", 0, 2)]


def test_failed_swap_keeps_old_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t.parquet")
    tables.replace_table(spark.range(3), path)
    rename = tables.rename_folder

    def fail_on_staged(s, old, new):
        if "._staging-" in old:
            raise OSError("no space")
        rename(s, old, new)

    monkeypatch.setattr(tables, "rename_folder", fail_on_staged)
    with pytest.raises(OSError):
        tables.replace_table(spark.range(9), path)
    assert spark.read.parquet(path).count() == 3
    monkeypatch.undo()
    tables.replace_table(spark.read.parquet(path).union(spark.range(1)), path)
    assert spark.read.parquet(path).count() == 4


def test_numbers_that_fit_no_column_are_null(spark):
    big = "9" * 400
    lines = _lines(spark, [f"{{'id': '1', 'price': {big}, 'metascore': 1e300}}", "{'id': '2', 'metascore': 80.0}"])
    got = {r["id"]: (r["price_value"], r["metascore"]) for r in catalog.catalog_full_parse(lines).collect()}
    assert got == {"1": (None, None), "2": (None, 80)}


def test_dumps_of_literal_lines(spark):
    # Made-up records with every kind of value that the dumps mix.
    from itemsim.operators import activity

    reviews = _lines(
        spark,
        ["{'user_id': 'a', 'reviews': [{'item_id': 3070, 'review': u'Caf\\xe9'}, {'item_id': None, 'review': True}, 7,]}",
         "{'reviews': None}", "{'reviews': 'x'}", "{}", "None", "{'reviews': [{}]}"],
    )
    rows = [tuple(r) for r in activity.ingest_review_lines(reviews).collect()]
    assert sorted(rows, key=str) == [("3070", "Café"), (None, None), (None, None)]
    items = _lines(
        spark,
        ["{'items': [{'item_id': '1', 'playtime_forever': 10}, {'item_id': 1, 'playtime_forever': ' 20 '}]}",
         "{'items': [{'item_id': '2', 'playtime_forever': 'n/a'}, {'playtime_forever': 1.5}]}"],
    )
    assert {tuple(r) for r in activity.ingest_usage_lines(items).collect()} == {("1", 15.0), ("2", None), (None, 1.5)}


def test_table_lost_between_two_renames_comes_back(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    assert not tables.restore_table(spark, path)
    spark.range(3).write.parquet(f"{path}._former-0123456789ab")
    assert tables.restore_table(spark, path) and spark.read.parquet(path).count() == 3
    spark.range(5).write.parquet(f"{path}._former-ba9876543210")
    assert not tables.restore_table(spark, path) and spark.read.parquet(path).count() == 3


def test_other_fields_keep_their_types(spark):
    lines = _lines(
        spark,
        ["{'id': '1', 'price': 2, 'specs': ['Co-op', None], 'discount_price': 4.0, 'url': u'x', 'empty': []}",
         "{'discount_price': '3', 'mixed': [1, 2.5, None], 'odd': [True, 'a'], 'flag': False, 'none': None}",
         "{'big': 10, 'nested': {'a': 1}}", "None", "{'id': '2'"],
    )
    rows = catalog.catalog_other_fields(lines).collect()
    got = {(r.line_no, r.field): (r.data_type, r.value, r.elements) for r in rows}
    assert len(rows) == len(got) and got.pop((2, "nested"))
    assert got == {
        (0, "specs"): ("array<string>", None, ["Co-op", None]),
        (0, "discount_price"): ("double", "4.0", None),
        (0, "url"): ("string", "x", None),
        (0, "empty"): ("array<string>", None, []),
        (1, "discount_price"): ("string", "3", None),
        (1, "mixed"): ("array<double>", None, ["1", "2.5", None]),
        (1, "odd"): ("array<string>", None, ["true", "a"]),
        (1, "flag"): ("boolean", "false", None),
        (2, "big"): ("bigint", "10", None),
    }
