"""JSON access on Variant values.

Bodies are parsed once with ``try_parse_json`` into a Variant; every field is
then read with ``try_variant_get`` into a declared type.  A missing path gives
SQL NULL while a JSON ``null`` gives a Variant null, so the two stay apart,
which several reports need (an absent score is not a null score).
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Item array of each feed's page envelope.
ITEM_PATHS = {"MAL": "$.data", "ANI": "$.data.Page.media"}

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_body(body: Column) -> Column:
    """Variant of a response text; null when the text is not JSON."""
    return F.try_parse_json(body)


def items_array(v: Column, source: Column) -> Column:
    """The item array of a parsed page of either feed, as ``array<variant>``.

    Null when the envelope has no array at its feed's path.
    """
    rest = F.try_variant_get(v, ITEM_PATHS["MAL"], "array<variant>")
    graphql = F.try_variant_get(v, ITEM_PATHS["ANI"], "array<variant>")
    return F.when(source == F.lit("MAL"), rest).when(source == F.lit("ANI"), graphql)


def field(v: Column, path: str, ddl: str) -> Column:
    """Value at ``path`` cast to ``ddl``; null when absent, null or not castable."""
    return F.try_variant_get(v, path, ddl)


def field_absent(v: Column, path: str) -> Column:
    """True when the object has no value at ``path``."""
    return F.try_variant_get(v, path, "variant").isNull()


def field_null(v: Column, path: str) -> Column:
    """True when the value at ``path`` is an explicit JSON null."""
    return F.coalesce(F.is_variant_null(F.try_variant_get(v, path, "variant")), F.lit(False))


def field_missing(v: Column, path: str) -> Column:
    """True when the value at ``path`` is absent or JSON null."""
    return field_absent(v, path) | field_null(v, path)


def field_number(v: Column, path: str) -> Column:
    """The JSON number at ``path`` as double; null for absent, null, text or other kinds."""
    inner = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(inner).rlike(_NUMERIC_VARIANT), F.try_variant_get(inner, "$", "double"))


def score_or_default(v: Column, path: str, default: str = "N/A") -> Column:
    """Variant of the value at ``path``, or the JSON text ``default`` when the key is absent.

    An explicit null stays a Variant null, so the three cases (number, null,
    absent) remain distinct.
    """
    return F.coalesce(F.try_variant_get(v, path, "variant"), F.parse_json(F.lit(json.dumps(default))))


def json_encode(record: Column, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> Column:
    """JSON text of a struct, keeping null fields and non-ASCII characters."""
    return F.to_json(record, {"ignoreNullFields": "false", "timestampFormat": timestamp_format})


# SQL-text forms of the accessors.  A whole item mapping written as SQL text is
# parsed in the JVM in one call, instead of one call per column operator.


def sql_field(v: str, path: str, ddl: str) -> str:
    """SQL for the value at ``path`` of Variant expression ``v`` cast to ``ddl``."""
    return f"try_variant_get({v}, '{path}', '{ddl}')"


def sql_absent(v: str, path: str) -> str:
    """SQL: the object has no value at ``path``."""
    return f"({sql_field(v, path, 'variant')} IS NULL)"


def sql_missing(v: str, path: str) -> str:
    """SQL: the value at ``path`` is absent or JSON null."""
    inner = sql_field(v, path, "variant")
    return f"({inner} IS NULL OR is_variant_null({inner}))"


def sql_number(v: str, path: str) -> str:
    """SQL: the JSON number at ``path`` as double, else null."""
    inner = sql_field(v, path, "variant")
    return f"CASE WHEN schema_of_variant({inner}) RLIKE '{_NUMERIC_VARIANT}' THEN {sql_field(inner, '$', 'double')} END"
