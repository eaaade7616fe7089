"""Parse JSON text strictly, and exactly once per row.

When a filter on a parsed field sits above the projection that parses, the
optimizer pushes the filter below the projection and substitutes the parse
expression into it, so the text is parsed again for the filter (and once more
per filtered field).  Producing the parsed value through a one-element
``explode`` makes it generator output: filters on it cannot be pushed below
the generator, and the parse runs once per row.  ``explode`` is code-generated,
so this costs nothing else.

Spark's JSON reader stops at the end of the first value and ignores what stands
behind it.  Text is therefore read as the first element of a list that ends in
an object of our own: only one whole JSON object leaves exactly these two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "_end"
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: A number with a fraction or an exponent where a JSON value can begin (or text that looks like one).
MAY_HOLD_FRACTION = r"[:,\[]\s*-?[0-9]++[.eE]"
#: Everything up to the next such number, stepping over whole strings; then the number.
FRACTION = (r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9\-]|-?[0-9]++(?![0-9.eE]))*+)'
            r"(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?)")
#: A Unicode noncharacter, which no text holds: marks numbers that were quoted to keep their digits.
MARK = "\ufdd0"


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """``df`` plus column ``name`` holding ``parsed``, evaluated once per row."""
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def _closed(value: Column) -> Column:
    return F.concat(F.lit("["), value, F.lit(f',{{"{END}":"1"}}]'))


def with_json_object(df: DataFrame, value: Column, schema: T.StructType, name: str) -> DataFrame:
    """``df`` plus column ``name``: ``value`` read as one JSON object of ``schema``, else NULL."""
    listed = T.ArrayType(T.StructType([*schema.fields, T.StructField(END, T.StringType())]))
    found = F.col("_list")
    whole = (F.size(found) == 2) & (found[1][END] == "1") & found[0][END].isNull()
    parsed = with_parsed(df, F.from_json(_closed(value), listed, STRICT), "_list")
    return with_parsed(parsed, F.when(whole, found[0]), name).drop("_list")


def with_json_variant(df: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` plus column ``name``: ``value`` as a Variant if it is one JSON object, else NULL.

    A Variant keeps the JSON type of each field, which tells ``"5"`` from ``5``.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last one counts, as in other parsers
    found = F.col("_list")
    first = F.try_variant_get(found, "$[0]", "variant")
    whole = (F.try_variant_get(found, f"$[1].{END}", "string") == "1") & F.try_variant_get(found, "$[2]", "variant").isNull() \
        & F.schema_of_variant(first).startswith("OBJECT")
    parsed = with_parsed(df, F.try_parse_json(_closed(value)), "_list")
    return with_parsed(parsed, F.when(whole, first), name).drop("_list")


def fractions_quoted(value: Column) -> Column:
    """JSON text whose fractions and exponents are marked strings, so that parsing keeps their digits."""
    return F.when(value.rlike(MAY_HOLD_FRACTION), F.regexp_replace(value, FRACTION, f'$1"{MARK}$2"')).otherwise(value)


def fractions_restored(image: Column, marked: Column) -> Column:
    """The values of a parsed map with marked numbers as they were written; ``marked`` is true if its text has any."""
    nested = F.lit(f'"{MARK}([^"]*+)"')
    return F.when(marked, F.transform_values(image, lambda _, v: F.when(
        v.contains(MARK), F.replace(F.regexp_replace(v, nested, F.lit("$1")), F.lit(MARK), F.lit(""))).otherwise(v))
    ).otherwise(image)
