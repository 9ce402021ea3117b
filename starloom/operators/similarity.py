"""Exact similarity self-join: find all string pairs in a group within edit distance 2, without a cross join.

Each string is split into three segments. Two edits leave at least one segment intact, so a similar string contains it
at nearly the same position (Li et al., "Pass-Join", VLDB 2011). This prunes candidates cheaply unless a segment is
skewed, as with a common first name. Strings with a skewed segment are matched by deletion neighbourhood instead:
similar strings become equal after deleting at most two characters from each. This generates more join keys per string
but matches only near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import many_to_many_join, lookup_join, measured
from starloom.session import get_shuffle_partitions
from starloom.storage.scratch import materialize

MAX_EDITS = 2

_PARTS = MAX_EDITS + 1


def find_similar_pairs(
    df: DataFrame, key: str, group: str, text: str, skew_factor: float = 1
) -> DataFrame:
    """Return one row (``key_a``, ``key_b``, ``group``, ``distance``) per similar pair, with the smaller key first.

    ``key`` must be unique and the input columns non-null. Edit distance is measured in code points. Strings of length
    ``n`` fall back to deletion neighbourhoods when more than ``skew_factor * n * n`` of them share a segment. This
    caps the comparisons per segment lookup without affecting the result.
    """
    records = materialize(df.select(key, group, text).toDF("key", "group", "text"))
    text_counts = records.groupBy("group", "text").agg(F.count("*").alias("holders"))
    distinct_texts = text_counts.drop("holders")

    segments = _build_segment_signatures(
        distinct_texts, [(0, segment, 0) for segment in range(_PARTS)]
    ).withColumnRenamed("text", "other")
    is_skewed = (F.count("*") > skew_factor * F.max(F.length("other")) ** 2).alias(
        "is_crowded"
    )
    skewed_signatures = materialize(
        segments.groupBy("signature")
        .agg(is_skewed)
        .filter("is_crowded")
        .select("signature")
    )
    probes = _build_segment_signatures(distinct_texts, _segment_placements())
    candidates = lookup_join(
        probes,
        lookup_join(segments, skewed_signatures, "signature", "left_anti"),
        ["signature", "group"],
        "inner",
    )
    candidates = candidates.drop("signature")
    if not skewed_signatures.isEmpty():
        skewed_texts = lookup_join(
            probes, skewed_signatures, "signature", "left_semi"
        ).drop("signature")
        candidates = candidates.unionByName(_join_on_deletion_signatures(skewed_texts))

    # Strings of equal length match in both directions, so keep only one ordering of each pair.
    ordered_pairs = candidates.filter(
        F.struct(F.length("text"), "text") > F.struct(F.length("other"), "other")
    )
    fuzzy_matches = ordered_pairs.withColumn(
        "distance", F.levenshtein("text", "other", MAX_EDITS)
    ).filter("distance > 0")
    exact_matches = text_counts.filter("holders > 1").select(
        "group", "text", "text", F.lit(0)
    )
    text_pairs = materialize(fuzzy_matches.distinct().union(exact_matches))
    return _expand_to_key_pairs(text_pairs, records).toDF(
        "key_a", "key_b", group, "distance"
    )


def _segment_placements() -> list[tuple[int, int, int]]:
    """Return the (length difference, segment index, shift) placements to probe for matches of equal or shorter length.

    At least one intact segment has no more edits before it than segments before it, and likewise after it.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(MAX_EDITS + 1)
        for segment in range(_PARTS)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment
    ]


def _build_segment_signatures(
    texts: DataFrame, placements: list[tuple[int, int, int]]
) -> DataFrame:
    exploded = texts.withColumn(
        "placement", F.explode(F.lit([list(placement) for placement in placements]))
    )
    length_diff, segment, shift = (F.col("placement")[i] for i in range(3))
    length = F.length("text") - length_diff
    start, end = (
        (length * boundary / _PARTS).cast("int") for boundary in (segment, segment + 1)
    )
    signature = F.xxhash64(
        "group", length, segment, F.col("text").substr(start + shift + 1, end - start)
    )
    return exploded.select("group", "text", signature.alias("signature"))


def _join_on_deletion_signatures(texts: DataFrame) -> DataFrame:
    # Set the partition count explicitly, since Spark would size partitions for the input, not the exploded variants.
    repartitioned = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "group", "text"
    ).distinct()
    variants = repartitioned.withColumns({"variant": F.col("text"), "at": F.lit(1)})
    for _ in range(MAX_EDITS):
        # Deleting at the position after the last character is a no-op.
        variants = variants.withColumn(
            "at", F.explode(F.sequence("at", F.length("variant") + 1))
        )
        variants = variants.withColumn(
            "variant", F.overlay("variant", F.lit(""), "at", 1)
        )
    signatures = materialize(
        variants.select(
            "group", "text", F.xxhash64("variant").alias("signature")
        ).distinct()
    )
    return many_to_many_join(
        signatures,
        signatures.withColumnRenamed("text", "other"),
        ["signature", "group"],
        "inner",
    ).drop("signature")


def _expand_to_key_pairs(text_pairs: DataFrame, records: DataFrame) -> DataFrame:
    left_matches = many_to_many_join(records, text_pairs, ["group", "text"], "inner")
    pairs = many_to_many_join(
        measured(left_matches),
        records.toDF("other_key", "group", "other"),
        ["group", "other"],
        "inner",
    )
    unique_pairs = pairs.filter(
        (F.col("distance") > 0) | (F.col("key") < F.col("other_key"))
    )
    return unique_pairs.select(
        F.least("key", "other_key"), F.greatest("key", "other_key"), "group", "distance"
    )
