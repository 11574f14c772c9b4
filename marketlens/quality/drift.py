"""Monitor feed payloads for schema drift, to catch added or removed fields before they break a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from marketlens.functions.json_values import with_parsed_json
from marketlens.operators.groups import cross_join_single_row
from marketlens.session import materialize
from marketlens.sources.feeds import HTTP_OK


def profile_payload_keys(responses: DataFrame) -> DataFrame:
    """Return the present, null and absent counts and the first and last seen times for each top-level JSON key.

    Includes every successful response whose payload is an array of objects, even if a load would reject it.
    """
    parsed = with_parsed_json(
        responses.filter(f"http_status = {HTTP_OK}"), "payload", "document"
    ).selectExpr(
        "extracted_at",
        "try_variant_get(document, '$', 'array<map<string, variant>>') AS objects",
    )
    # Append a sentinel entry with a null key to each object, so the same pass also counts the objects.
    entries_sql = """array_append(
        transform(map_entries(object), entry -> struct(entry.key AS json_key, is_variant_null(entry.value) AS is_null)),
        struct(CAST(NULL AS string) AS json_key, false AS is_null))"""
    key_stats = materialize(
        parsed.selectExpr(
            "extracted_at",
            "explode(if(forall(objects, o -> o IS NOT NULL), objects, NULL)) AS object",
        )
        .selectExpr("extracted_at", f"inline({entries_sql})")
        .groupBy("json_key")
        .agg(
            count("*").alias("present"),
            count_if("is_null").alias("null_values"),
            F.min("extracted_at").alias("first_seen"),
            F.max("extracted_at").alias("last_seen"),
        )
    )
    object_count = key_stats.filter("json_key IS NULL").selectExpr("present AS objects")
    return cross_join_single_row(
        key_stats.filter("json_key IS NOT NULL"), object_count
    ).selectExpr(
        "json_key",
        "present",
        "null_values",
        "objects - present AS absent",
        "first_seen",
        "last_seen",
    )
