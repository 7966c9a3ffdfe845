"""Fuzzy matching to group misspelled variants of crop and district labels."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    monotonically_increasing_id,
    zeroifnull,
)

from sheafcast.functions.labels import SERIES_KEYS, normalize_label
from sheafcast.operators.components import connected_components
from sheafcast.operators.edit_join import EditTolerance, find_similar_pairs
from sheafcast.operators.joins import join_salted, salt_bitmask, with_group_summary
from sheafcast.runtime import force_sort_merge_join, stage
from sheafcast.sources.store import OutputFolder
from sheafcast.sources.tables import read_table


def group_misspelt_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Group the labels from both feeds and the forecast requests by edit distance, and write ``label_groups``.

    A group's preferred label is the one with the most feed rows; requests add labels but do not count as rows.
    """
    feeds = [
        read_table(spark, data_dir, name)
        for name in ("monthly_harvest", "seasonal_harvest")
    ]
    source_dfs = [
        feed.select("row_id", *SERIES_KEYS)
        .distinct()
        .selectExpr(*SERIES_KEYS, "1 AS n_rows")
        for feed in feeds
    ]
    source_dfs.append(
        read_table(spark, data_dir, "forecast_requests").selectExpr(
            *SERIES_KEYS, "0 AS n_rows"
        )
    )
    occurrences = (
        reduce(DataFrame.union, source_dfs)
        .unpivot("n_rows", SERIES_KEYS, "kind", "label")
        .filter(isnotnull("label"))
    )
    labels = occurrences.groupBy("kind", "label").agg(F.sum("n_rows").alias("n_rows"))
    return OutputFolder(spark, output_dir).publish(
        "label_groups", group_labels(labels, tolerance)
    )


def group_labels(
    labels: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Add ``folded``, ``n_matches``, ``group_size`` and ``preferred`` to distinct (kind, label, n_rows) rows.

    Two labels of the same kind match if their edit distance is within the tolerance after trimming and lowercasing.
    Groups are the connected components of the match graph. The preferred label has the most rows, with ties broken
    by code point order. Labels are deduplicated by normalized form before the similarity join, so pairs that share
    a form are counted but never materialized.
    """
    labels = stage(labels.withColumn("folded", normalize_label(col("label"))), "labels")
    form_counts = labels.groupBy("kind", "folded").agg(
        count("*").alias("n_labels"), salt_bitmask("label")
    )
    forms = stage(
        form_counts.withColumn("id", monotonically_increasing_id()), "folded-labels"
    )
    edges = stage(
        find_similar_pairs(forms.selectExpr("id", "kind", "folded AS text"), tolerance),
        "close-labels",
    )

    label_counts = force_sort_merge_join(forms.selectExpr("id AS other_id", "n_labels"))
    neighbors = edges.union(edges.select("other_id", "id")).join(
        label_counts, "other_id"
    )
    neighbor_counts = neighbors.groupBy("id").agg(F.sum("n_labels").alias("n_near"))
    components = connected_components(edges).toDF("id", "root")
    enriched_forms = forms.join(
        force_sort_merge_join(neighbor_counts), "id", "left"
    ).join(force_sort_merge_join(components), "id", "left")
    match_columns = {
        "n_matches": col("n_labels") - 1 + zeroifnull("n_near"),
        "group": coalesce("root", "id"),
    }
    matched = stage(
        join_salted(
            labels,
            enriched_forms.withColumns(match_columns),
            ["kind", "folded"],
            "label",
        ),
        "matched-labels",
    )

    preferred = expr("min_by(label, struct(-n_rows, label))")
    grouped = with_group_summary(
        matched, ["group"], "label", group_size=count("*"), preferred=preferred
    )
    return grouped.select(
        "kind", "label", "folded", "n_rows", "n_matches", "group_size", "preferred"
    )
