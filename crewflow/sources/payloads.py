"""JSON payloads of the list endpoints: export, and loading recorded responses.

Export writes one compact JSON object per row with the endpoint's keys in
order and nulls kept, using Spark's JSON writer (non-ASCII text stays
unescaped). Loading parses recorded response bodies with Spark's VARIANT
type: ``try_parse_json`` rejects truncated or malformed text,
``schema_of_variant`` tells a JSON integer from a string holding digits, and
``variant_get`` decodes escaped and raw Unicode to the same text. Bodies are
parsed on the executors, one capture per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewflow.functions import columns as C

JOBS_ENDPOINT = "/jobs/"
TECHNICIANS_ENDPOINT = "/technicians/"

# JSON value type each exported key carries, as ``schema_of_variant`` names it.
JOB_FIELDS = [("id", "BIGINT"), ("customer_name", "STRING"), ("location", "STRING"),
              ("required_skill", "STRING"), ("status", "STRING"),
              ("assigned_technician_id", "BIGINT")]
TECHNICIAN_FIELDS = [("id", "BIGINT"), ("name", "STRING"), ("location", "STRING"),
                     ("skills", "STRING")]

_KEEP_NULLS = {"ignoreNullFields": "false"}


def to_payloads(df: DataFrame, columns: list[str], endpoint: str) -> DataFrame:
    """``(endpoint, id, payload)``: each row as the JSON object the endpoint sends."""
    return df.select(F.lit(endpoint).alias("endpoint"), "id",
                     F.to_json(F.struct(*columns), _KEEP_NULLS).alias("payload"))


def board_payloads(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """Payloads of both list endpoints."""
    return (to_payloads(jobs, C.PUBLIC_JOB_COLUMNS, JOBS_ENDPOINT)
            .unionByName(to_payloads(technicians, C.PUBLIC_TECHNICIAN_COLUMNS, TECHNICIANS_ENDPOINT)))


def write_payloads(payloads: DataFrame, folder: str) -> dict[str, str]:
    """Write one folder of JSON-lines files per endpoint; returns the folders."""
    out = {}
    for endpoint, sub in ((JOBS_ENDPOINT, "jobs"), (TECHNICIANS_ENDPOINT, "technicians")):
        path = f"{folder}/{sub}"
        payloads.where(F.col("endpoint") == endpoint).select("payload").write.mode("overwrite").text(path)
        out[endpoint] = path
    return out


def _parsed(captures: DataFrame, endpoint: str) -> DataFrame:
    """Captures with ``_doc``, the body's only JSON value, and ``_items``, its elements if it is an array.

    The parser stops after the first value. Inside an array that ends with a 0
    of its own, a body followed by other text no longer parses or is not the
    first of exactly two elements. Objects may repeat a key; the last one counts.
    """
    captures.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    alone = F.expr("try_variant_get(try_parse_json(concat('[', body, '\\n,0]')), '$', 'array<variant>')")
    return (captures.where(F.col("endpoint") == endpoint)
            .withColumn("_wrapped", alone)
            .withColumn("_doc", F.when(F.size("_wrapped") == 2, F.get("_wrapped", F.lit(0)))).drop("_wrapped")
            .withColumn("_items", F.expr("try_variant_get(_doc, '$', 'array<variant>')")))


def _usable():
    return F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("_items").isNotNull()


def _typed_field(element: str, key: str, json_type: str):
    path = f"$.{key}"
    kind = F.expr(f"schema_of_variant(try_variant_get({element}, '{path}', 'variant'))")
    target = "bigint" if json_type == "BIGINT" else "string"
    value = F.expr(f"try_variant_get({element}, '{path}', '{target}')")
    return F.when(kind == json_type, value).alias(key)


def captured_rows(captures: DataFrame, endpoint: str, fields: list[tuple[str, str]]) -> DataFrame:
    """One row per object in the usable recorded bodies of ``endpoint``.

    ``position`` is the element's 0-based index. A key that is absent, JSON
    null or of another JSON type gives null; other keys are ignored.
    """
    elements = (_parsed(captures, endpoint).where(_usable())
                .select("capture_id", F.posexplode("_items").alias("position", "_e"))
                .where(F.expr("startswith(schema_of_variant(_e), 'OBJECT')")))
    return elements.select("capture_id", F.col("position").cast("int").alias("position"),
                           *[_typed_field("_e", k, t) for k, t in fields])


def broken_captures(captures: DataFrame, endpoint: str) -> DataFrame:
    """Captures of ``endpoint`` whose body is not a usable JSON array, with a reason."""
    parsed = _parsed(captures, endpoint)
    reason = (F.when(F.col("body").isNull(), F.lit("null_body"))
              .when(~F.coalesce(F.col("http_status") == 200, F.lit(False)), F.lit("not_ok_status"))
              .when(F.col("_doc").isNull(), F.lit("unparsable_body"))
              .otherwise(F.lit("not_an_array")))
    return (parsed.where(~_usable())
            .select("capture_id", "captured_at", "endpoint", "http_status", "body",
                    reason.alias("reason")))


def captured_jobs(captures: DataFrame) -> DataFrame:
    return captured_rows(captures, JOBS_ENDPOINT, JOB_FIELDS)


def captured_technicians(captures: DataFrame) -> DataFrame:
    return captured_rows(captures, TECHNICIANS_ENDPOINT, TECHNICIAN_FIELDS)
