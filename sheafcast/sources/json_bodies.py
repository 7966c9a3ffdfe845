"""Strict decoding of the JSON bodies of forecast requests.

Bodies are parsed in the JVM as variants, which preserve JSON types. Only bodies that this parser rejects fall back
to Python's decoder, because it also rejects some valid JSON: duplicate keys and numbers of over 1,000 digits.
"""

import json
import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from sheafcast.functions.tails import LAG_COLUMNS, MEAN_COLUMNS

REQUIRED_KEYS = ("year", "month", "crop", "district")
# Maps each JSON object that can hold feature overrides to the features allowed in it.
OVERRIDE_KEYS = {"lag_values": LAG_COLUMNS, "rolling_values": MEAN_COLUMNS}

_BODY = pa.struct(
    [
        ("absent", pa.list_(pa.string())),
        ("year_number", pa.float64()),
        *[(key, pa.string()) for key in REQUIRED_KEYS],
        ("overrides", pa.map_(pa.string(), pa.float64())),
    ]
)


def decode_bodies(messages_df: DataFrame) -> DataFrame:
    """Parse ``body_text`` into a ``body`` struct, which is null unless the text is exactly one JSON object.

    ``absent`` lists the required keys that are missing or null. Each required key's field is set only
    if its value is a string; a numeric year is stored in ``year_number``. ``overrides`` maps the
    features that the caller supplied to their values, keeping only finite numbers.
    """
    # The parser ignores text after the first value. To detect it, wrap the body in an array with a random sentinel.
    sentinel = uuid.uuid4().hex
    wrapped_df = messages_df.withColumn(
        "_list", try_parse_json(concat(lit("["), "body_text", lit(f',"{sentinel}"]')))
    )
    is_single_value = try_variant_get("_list", "$[1]", "string") == sentinel
    parsed_df = wrapped_df.withColumn(
        "_value", when(is_single_value, variant_get("_list", "$[0]", "variant"))
    )
    unparsed_text = when(isnull("_value"), col("body_text"))
    decoded_df = parsed_df.withColumns(
        {"body": expr(_variant_to_body_sql("_value")), "_refused": unparsed_text}
    ).drop("_list", "_value")

    @arrow_udf(from_arrow_type(_BODY))
    def decode_fallback(texts: pa.Array) -> pa.Array:
        is_null = texts.is_null().to_numpy(zero_copy_only=False)
        bodies = pa.array(map(_decode, texts.drop_null().to_pylist()), _BODY)
        return bodies.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and decode twice.
    return decoded_df.withColumn(
        "body", coalesce("body", decode_fallback.asNondeterministic()("_refused"))
    ).drop("_refused")


def _variant_to_body_sql(variant_col: str) -> str:
    """Build the SQL expression that converts a parsed variant to the body struct, matching :func:`_decode`."""

    def type_sql(path: str) -> str:
        return f"schema_of_variant(variant_get({variant_col}, '$.{path}'))"

    def string_sql(path: str) -> str:
        return f"if({type_sql(path)} = 'STRING', try_variant_get({variant_col}, '$.{path}', 'string'), NULL)"

    def number_sql(path: str) -> str:
        value = f"try_variant_get({variant_col}, '$.{path}', 'double')"
        return f"if(abs({value}) < double('infinity') AND {type_sql(path)} NOT IN ('STRING', 'BOOLEAN'), {value}, NULL)"

    missing_key_exprs = (
        f"if({type_sql(key)} != 'VOID', NULL, '{key}')" for key in REQUIRED_KEYS
    )
    override_entries = (
        f"'{name}', {number_sql(f'{key}.{name}')}"
        for key, names in OVERRIDE_KEYS.items()
        for name in names
    )
    return f"""if(try_variant_get({variant_col}, '$', 'struct<year: variant>') IS NULL, NULL, struct(
        array_compact(array({", ".join(missing_key_exprs)})) AS absent,
        {number_sql("year")} AS year_number,
        {", ".join(f"{string_sql(key)} AS {key}" for key in REQUIRED_KEYS)},
        map_filter(map({", ".join(override_entries)}), (name, value) -> value IS NOT NULL) AS overrides))"""


def _decode(text: str) -> dict | None:
    try:
        body = json.loads(text, parse_int=float, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(body, dict):
        return None
    return {
        "absent": [key for key in REQUIRED_KEYS if body.get(key) is None],
        "year_number": body["year"] if _is_finite_number(body.get("year")) else None,
        # An escaped lone surrogate is valid JSON but cannot be encoded as UTF-8.
        **{
            key: body[key].encode(errors="replace")
            for key in REQUIRED_KEYS
            if isinstance(body.get(key), str)
        },
        "overrides": [
            (name, value)
            for key, names in OVERRIDE_KEYS.items()
            if isinstance(body.get(key), dict)
            for name, value in body[key].items()
            if name in names and _is_finite_number(value)
        ],
    }


def _is_finite_number(value: object) -> bool:
    return isinstance(value, float) and math.isfinite(value)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")
