"""Keyed documents of the search index and their upsert.

The index is a table of one document per ``(index_name, doc_id)``.  Loading
a day submits one document per combined row; a document with no key is
rejected.  Per key the accepted document of the latest day wins; on one day
the smallest ``ranking_MAL``, then ``ranking_ANI``, wins; older documents
that are not replaced stay, since the index never deletes.

The upsert is one aggregation over the union of the old state and the new
documents with ``max_by`` on a version, so it needs no ``MERGE`` and
partial aggregation collapses a hot key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake import schemas
from ranklake.functions.json import json_encode

VALUE_COLUMNS = [f.name for f in schemas.COMBINED_VALUE_FIELDS]
STATE_COLUMNS = ["index_name", "doc_id", "day"] + VALUE_COLUMNS
DOC_COLUMNS = ["list", "day", "id"] + VALUE_COLUMNS + ["timestamp"]

BASE_INDEX = "anime_stats"


def index_name(list_col: Column, base: str = BASE_INDEX) -> Column:
    """Index of a list: the base name for ``top``, else ``<base>-<list>``."""
    return F.when(list_col == F.lit("top"), F.lit(base)).otherwise(F.concat(F.lit(base + "-"), list_col))


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in every float or double column becomes null (missing markers before export)."""
    fixed = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if f.dataType.typeName() in ("double", "float")
    }
    return df.withColumns(fixed) if fixed else df


def bulk_actions(combined: DataFrame) -> DataFrame:
    """One action per combined row: ``index_name``, ``doc_id``, ``list``, ``day``, ``doc`` (whole row as JSON)."""
    clean = nan_to_null(combined)
    return clean.select(
        index_name(F.col("list")).alias("index_name"),
        F.col("id").cast("string").alias("doc_id"),
        F.col("list"),
        F.col("day"),
        json_encode(F.struct(*[F.col(c) for c in DOC_COLUMNS])).alias("doc"),
        *[F.col(c) for c in VALUE_COLUMNS],
    )


def outcomes(actions: DataFrame, replies: DataFrame | None = None) -> DataFrame:
    """Each submitted action with ``ok``, and the ``status`` and ``error`` of its reject.

    A document needs a key.  With the ``replies`` of a search index it must be accepted
    there as well; rows of one day with one key share their outcome.
    """
    ok = F.col("doc_id").isNotNull()
    no_key = F.when(~ok, F.lit("missing document key"))
    if replies is None:
        return actions.withColumns({"ok": ok, "status": F.lit(None).cast("int"), "error": no_key})
    key = ["index_name", "day", "doc_id"]
    refused = replies.where(~F.col("accepted")).groupBy(*key).agg(F.max(F.struct("status", "error")).alias("_refusal"))
    joined = actions.join(refused, key, "left")
    return joined.select(
        *actions.columns,
        (ok & F.col("_refusal").isNull()).alias("ok"),
        F.col("_refusal.status"),
        F.coalesce(no_key, "_refusal.error").alias("error"),
    )


# Variant type names that count as each column's type in a stored document.
_TEXT = "^STRING$"
_NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGER = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_ARRAY = "^ARRAY<.*>$"


def _typed(doc: str, name: str, pattern: str, ddl: str) -> Column:
    value = f"try_variant_get({doc}, '$.{name}', 'variant')"
    return F.expr(f"CASE WHEN schema_of_variant({value}) RLIKE '{pattern}' THEN try_variant_get({value}, '$', '{ddl}') END")


def snapshot_state(snapshot: DataFrame) -> DataFrame:
    """Index state of an index export: one row per key, ``day`` null.

    Value columns are read from the stored document; a field that is absent
    or not of the column's type gives null (a text score such as ``N/A``, a
    fractional rank, a number where text belongs).
    """
    once = snapshot.dropDuplicates(["index_name", "doc_id"])
    kinds = {"english_title": (_TEXT, "string"), "averageScore": (_NUMBER, "double"),
             "ranking": (_INTEGER, "bigint"), "genres": (_ARRAY, "array<string>")}
    values = []
    for name in VALUE_COLUMNS:
        pattern, ddl = kinds[name.rsplit("_", 1)[0]]
        values.append(_typed("_d", name, pattern, ddl).alias(name))
    parsed = once.select("index_name", "doc_id", "doc", F.try_parse_json("doc").alias("_d"))
    return parsed.select("index_name", "doc_id", F.lit(None).cast("string").alias("day"), *values, "doc")


def comparable(document: str) -> dict[str, Column]:
    """The value columns of a struct column, as ``stored_content`` gives those of stored documents."""
    values = {name: F.col(f"{document}.{name}") for name in VALUE_COLUMNS}
    for name, value in values.items():
        if name.startswith("genres"):
            values[name] = F.to_json(value)
        elif not name.startswith("english_title"):
            values[name] = value.cast("double")
    return values


def stored_content(snapshot: DataFrame) -> DataFrame:
    """``index_name``, ``doc_id`` and ``held``, the values of each stored document for comparison.

    Numbers are compared by value, and genres as JSON; a value that is absent, null
    or of another type is null, and so equals none.
    """
    once = snapshot.dropDuplicates(["index_name", "doc_id"])
    parsed = once.select("index_name", "doc_id", F.try_parse_json("doc").alias("_d"))
    values = []
    for name in VALUE_COLUMNS:
        if name.startswith("genres"):
            value = F.to_json(F.try_variant_get("_d", f"$.{name}", "variant"))
        else:
            value = _typed("_d", name, *((_TEXT, "string") if name.startswith("english_title") else (_NUMBER, "double")))
        values.append(value.alias(name))
    return parsed.select("index_name", "doc_id", F.struct(*values).alias("held"))


def version() -> Column:
    """Orders the documents of one key: newer day first; snapshot documents (no day) lose to any load."""
    return F.struct(
        F.col("day").isNotNull().alias("loaded"),
        F.coalesce(F.col("day"), F.lit("")).alias("day"),
        (-F.col("ranking_MAL")).alias("rank_mal"),
        (-F.col("ranking_ANI")).alias("rank_ani"),
    )


def upsert(state: DataFrame, accepted: DataFrame) -> DataFrame:
    """New index state: per key the winning document of old state and accepted actions."""
    cols = STATE_COLUMNS + ["doc"]
    both = state.select(*cols).unionByName(accepted.select(*cols))
    winner = F.max_by(F.struct(*[F.col(c) for c in cols[2:]]), version())
    return both.groupBy("index_name", "doc_id").agg(winner.alias("_w")).select(
        "index_name", "doc_id", *[F.col(f"_w.{c}").alias(c) for c in cols[2:]]
    )


def without_days(
    state: DataFrame, days: list[str], snapshot: DataFrame, combined: DataFrame, replies: DataFrame | None = None
) -> DataFrame:
    """``state`` as if ``days`` had never been loaded.

    Keys whose document comes from one of the days are decided again, from the
    snapshot and from ``combined``, the rows of the other loaded days, without
    those that the ``replies`` of their time refused.
    """
    keys = state.where(F.col("day").isin(days)).select("index_name", "doc_id")
    others = outcomes(bulk_actions(combined), replies).where(F.col("ok"))
    again = upsert(
        snapshot.join(keys, ["index_name", "doc_id"], "left_semi"),
        others.join(keys, ["index_name", "doc_id"], "left_semi"),
    )
    return state.where(F.col("day").isNull() | ~F.col("day").isin(days)).select(*again.columns).unionByName(again)


def unsent(held: DataFrame, wanted: DataFrame) -> DataFrame:
    """Documents of the state ``wanted`` that an index with the state ``held`` lacks."""
    document = ["index_name", "doc_id", "day", "doc"]
    return wanted.select(*document).subtract(held.select(*document))


def load(state: DataFrame, combined: DataFrame, replies: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Loads combined rows into an index state; returns ``(new_state, outcomes)``."""
    results = outcomes(bulk_actions(combined), replies)
    new_state = upsert(state, results.where(F.col("ok")))
    return new_state, results
