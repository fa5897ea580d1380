"""JSON record inspection that keeps the JSON types of values.

A typed reader would coerce ``7`` to ``"7"`` and ``"1.5"`` to a number, which
hides exactly the errors the loaders must reject.  Records are therefore parsed
into Spark's VARIANT type and each field's JSON type is read with
``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_field(variant: Column, name: str) -> Column:
    """The field as a VARIANT; SQL null when absent, a VOID variant when JSON null."""
    return F.try_variant_get(variant, f"$.{name}", "variant")


def json_type(variant: Column, name: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (null), OBJECT..., ARRAY..."""
    return F.schema_of_variant(json_field(variant, name))


def json_field_text(payload: Column, name: str) -> Column:
    """The field's value as text, strings unquoted; for reports."""
    return F.get_json_object(payload, f"$.{name}")


def json_keys(payload: Column) -> Column:
    """Top-level keys in document order, repeats kept; null when not an object."""
    return F.json_object_keys(payload)


def is_integer_type(type_name: Column) -> Column:
    return type_name.isin(*INTEGER_TYPES)


def is_number_type(type_name: Column) -> Column:
    return is_integer_type(type_name) | type_name.startswith("DECIMAL") | (type_name == "DOUBLE")


def has_at_most_two_decimals(variant_value: Column, type_name: Column) -> Column:
    """A JSON number whose value needs no more than two decimal places.

    Numbers written out are judged digit by digit; only those in exponent notation,
    which JSON readers hold as doubles, are judged by value.
    """
    written = F.try_variant_get(variant_value, "$", "string").rlike(r"^-?[0-9]+([.][0-9]{0,2}0*)?$")
    exact = F.try_variant_get(variant_value, "$", "decimal(38,10)")
    by_value = exact.isNotNull() & (exact == F.round(exact, 2))
    return is_number_type(type_name) & F.when(type_name == "DOUBLE", by_value).otherwise(written)
