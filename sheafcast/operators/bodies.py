"""Validate the JSON bodies of forecast requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    nullif,
    regexp_substr,
    size,
    when,
)

from sheafcast.functions.months import is_plausible_year
from sheafcast.sources.json_bodies import decode_bodies

REQUEST_FIELDS = ["yr", "month_name", "crop", "district"]


def validate_bodies(messages_df: DataFrame) -> DataFrame:
    """Deduplicate and validate messages, adding ``status``, the ``missing`` keys and, if 'ok', typed request fields.

    ``overrides`` maps the names of caller-supplied model inputs to their values.
    """
    decoded_df = decode_bodies(
        messages_df.select("message_id", "body_text").dropDuplicates(["message_id"])
    )
    year_digits = regexp_substr("body.year", lit(r"\A[0-9]+\z"))
    year = coalesce(
        col("body.year_number").try_cast("int"), year_digits.try_cast("int")
    )
    has_string_fields = expr(
        "body.month IS NOT NULL AND body.crop IS NOT NULL AND body.district IS NOT NULL"
    )
    status = (
        when(isnull("body"), "malformed")
        .when(size("body.absent") > 0, "missing_fields")
        .when(has_string_fields & is_plausible_year(year), "ok")
        .otherwise("bad_value")
    )
    is_valid = col("status") == "ok"
    field_values = [year, col("body.month"), col("body.crop"), col("body.district")]
    return decoded_df.withColumn("status", status).select(
        "message_id",
        "status",
        nullif(array_join("body.absent", ","), lit("")).alias("missing"),
        *[
            when(is_valid, value).alias(name)
            for name, value in zip(REQUEST_FIELDS, field_values)
        ],
        "body.overrides",
        "body_text",
    )
