"""Catalog jobs: parse the raw game dump into the clean catalog, quarantine
unusable lines, infer the dump's schema and keep a fully typed copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.functions.scalars import join_words
from itemsim.sources.literal import (
    STATUS_NOT_A_RECORD,
    STATUS_OK,
    STATUS_UNPARSABLE,
    WHOLE_RECORD,
    parse_literal_lines,
    widen_kinds_sql,
)

# Record key and converter of every catalog field the jobs read.
CATALOG_FIELDS: dict[str, tuple[str, str]] = {
    "id": ("id", "text"),
    "app_name": ("app_name", "text"),
    "developer": ("developer", "text"),
    "publisher": ("publisher", "text"),
    "release_date": ("release_date", "text"),
    "sentiment": ("sentiment", "text"),
    "price_text": ("price", "text"),
    "price_value": ("price", "double"),
    "genres": ("genres", "text_list"),
    "tags": ("tags", "text_list"),
    "early_access": ("early_access", "boolean"),
    "metascore": ("metascore", "bigint"),
}

# The five fields the recommender keeps.
CLEAN_FIELDS = {k: CATALOG_FIELDS[k] for k in ("id", "app_name", "developer", "price_text", "genres")}

UNKNOWN_GAME = "Unknown Game"
UNKNOWN_STUDIO = "Unknown Studio"


def parse_catalog(lines: DataFrame, fields=None, with_kinds: bool = False) -> DataFrame:
    """Parse ``(line_no, line)`` into ``line_no, line, status`` plus typed fields."""
    return parse_literal_lines(
        lines,
        fields or CATALOG_FIELDS,
        keep=("line_no", "line"),
        with_kinds=with_kinds,
    )


def clean_catalog(parsed: DataFrame) -> DataFrame:
    """The clean game table: one row per dict record with an id; duplicates stay.

    Missing titles become 'Unknown Game', missing developers 'Unknown Studio'
    (empty strings stay); genres are joined by one space ('' when absent);
    price keeps its text, with numbers in their shortest decimal form.
    """
    return parsed.where((F.col("status") == STATUS_OK) & F.col("id").isNotNull()).select(
        "id",
        F.coalesce("app_name", F.lit(UNKNOWN_GAME)).alias("app_name"),
        F.coalesce("developer", F.lit(UNKNOWN_STUDIO)).alias("developer"),
        F.col("price_text").alias("price"),
        join_words("genres").alias("genres"),
    )


def ingest_catalog(lines: DataFrame) -> DataFrame:
    return clean_catalog(parse_catalog(lines, CLEAN_FIELDS))


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Every line the clean catalog does not use, with why."""
    parsed = parse_catalog(lines, {"id": CATALOG_FIELDS["id"]})
    reason = (
        F.when(F.col("status") == STATUS_UNPARSABLE, F.lit("unparsable"))
        .when(F.col("status") == STATUS_NOT_A_RECORD, F.lit("not_a_record"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
    )
    return parsed.select("line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def catalog_full_parse(lines: DataFrame) -> DataFrame:
    """Every dict record (with or without id) with all of its typed fields."""
    parsed = parse_catalog(lines)
    return parsed.where(F.col("status") == STATUS_OK).select(
        "line_no",
        "id",
        "app_name",
        "developer",
        "publisher",
        "release_date",
        "sentiment",
        "price_text",
        "price_value",
        "genres",
        "tags",
        "early_access",
        "metascore",
    )


def catalog_schema_inference(lines: DataFrame) -> DataFrame:
    """Field names and widened types over all records of the dump.

    Each record contributes (field, kind) pairs; the aggregation is partial
    (map-side), so only a handful of kinds per field ever cross the shuffle.
    """
    parsed = parse_catalog(lines, {}, with_kinds=True)
    pairs = parsed.where(F.col("status") == STATUS_OK).select(F.explode("kinds").alias("k"))
    # One row per value kind and per list-element kind, flagged apart.
    kinds = pairs.select(
        F.col("k.field").alias("field"),
        F.explode(
            F.concat(
                F.array(F.struct(F.col("k.kind").alias("kind"), F.lit(False).alias("elem"))),
                F.transform(
                    F.coalesce("k.elem_kinds", F.array().cast("array<string>")),
                    lambda e: F.struct(e.alias("kind"), F.lit(True).alias("elem")),
                ),
            )
        ).alias("v"),
    )
    value = (~F.col("v.elem")) & (F.col("v.kind") != "null")
    per_field = kinds.groupBy("field").agg(
        F.count(F.when(value, True)).alias("records"),
        F.collect_set(F.when(value, F.col("v.kind"))).alias("kinds"),
        F.collect_set(F.when(F.col("v.elem"), F.col("v.kind"))).alias("elem_kinds"),
    )
    scalar_type = F.expr(widen_kinds_sql("kinds"))
    elem_type = F.expr(widen_kinds_sql("elem_kinds"))
    data_type = (
        F.when(F.size("kinds") == 0, F.lit("string"))
        .when(
            (F.size("kinds") == 1) & F.array_contains("kinds", "array"),
            F.concat(F.lit("array<"), elem_type, F.lit(">")),
        )
        .otherwise(scalar_type)
    )
    return per_field.select("field", data_type.alias("data_type"), F.col("records").cast("bigint"))


def catalog_other_fields(lines: DataFrame) -> DataFrame:
    """One row for each record and key that the typed table (``catalog_full_parse``)
    leaves out and that holds a value: its own type and its text, or the texts of
    its elements if it is a list. Keys nobody has declared yet are kept as well."""
    typed = sorted({key for key, _ in CATALOG_FIELDS.values()})
    parsed = parse_catalog(lines, {"entries": (WHOLE_RECORD, "entries")})
    others = parsed.select("line_no", F.explode("entries").alias("e")).select("line_no", "e.*")
    data_type = F.when(
        F.col("kind") == "array", F.concat(F.lit("array<"), F.expr(widen_kinds_sql("elem_kinds")), F.lit(">"))
    ).when(F.col("kind") == "other", F.lit("string"))
    return others.where(~F.col("field").isin(typed)).select(
        "line_no", "field", F.coalesce(data_type, "kind").alias("data_type"), "value", "elements"
    )
