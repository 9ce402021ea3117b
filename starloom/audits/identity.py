"""Identity resolution for customers with multiple ids, which deduplicating by id cannot detect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.nulls import all_not_null
from starloom.functions.text import UNKNOWN
from starloom.operators.components import connected_components
from starloom.operators.joins import (
    many_to_many_join,
    lookup_join,
    measured,
    measure_all,
)
from starloom.operators.similarity import find_similar_pairs
from starloom.plans.datasets import open_datasets
from starloom.sources.feeds import CUSTOMERS, PERSONS
from starloom.storage.scratch import materialize
from starloom.storage.tables import TableSpec
from starloom.storage.warehouse import publish

IDENTITY_CLUSTERS = TableSpec(
    "silver.customer_identity_clusters",
    "The group of linked ids that each id belongs to.",
)
GOLDEN_RECORDS = TableSpec(
    "gold.master_customers",
    "One customer per group of linked ids, with their newest values.",
)

_NAME_COLUMNS = ("first", "last")
_MERGED_COLUMNS = (
    "customer_number",
    "first_name",
    "last_name",
    "marital_status",
    "gender",
    "birthdate",
    "country",
)
# A customer number with more names and more birth dates than this is a hot key: its cross product is too large.
_HOT_KEY_THRESHOLD = 16


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs with the same birth date and names within an edit distance of two."""
    return near_duplicates(open_datasets(spark, data_dir).customers(person=True))


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish clusters of ids linked transitively by customer number, or by name and birth date."""
    datasets = open_datasets(spark, data_dir)
    return publish(
        build_identity_clusters(datasets.cleaned(CUSTOMERS), datasets.cleaned(PERSONS)),
        IDENTITY_CLUSTERS,
        warehouse_dir,
    )


def customer_golden_record(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one golden record per person, with the latest known value of each attribute across their accounts."""
    datasets = open_datasets(spark, data_dir)
    clusters = build_identity_clusters(
        datasets.cleaned(CUSTOMERS), datasets.cleaned(PERSONS)
    )
    return publish(
        build_golden_records(datasets.customers(person=True, country=True), clusters),
        GOLDEN_RECORDS,
        warehouse_dir,
    )


def build_golden_records(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one merged row per cluster that has an account, ignoring null, empty and ``n/a`` values."""
    recency = F.struct("create_date", "customer_key")

    def get_latest_known_value(col_name: str) -> Column:
        return F.max_by(
            col_name, F.when(~F.col(col_name).cast("string").isin("", UNKNOWN), recency)
        ).alias(col_name)

    accounts = customers.join(
        clusters.withColumnRenamed("cst_id", "customer_key"), "customer_key"
    )
    return accounts.groupBy("cluster_id").agg(
        F.max(recency)["customer_key"].alias("master_key"),
        F.count("*").alias("account_count"),
        *map(get_latest_known_value, _MERGED_COLUMNS),
    )


def near_duplicates(customers: DataFrame) -> DataFrame:
    """Return one row per near-duplicate pair of current customers. Names are lowercased but not otherwise normalised."""
    has_match_fields = (
        F.col("birthdate").isNotNull()
        & (F.col("first_name") != "")
        & (F.col("last_name") != "")
    )
    candidates = customers.filter(has_match_fields).withColumn(
        "name", F.lower(F.concat_ws(" ", "first_name", "last_name"))
    )
    pairs = find_similar_pairs(
        candidates, key="customer_key", group="birthdate", text="name"
    )
    return pairs.withColumnsRenamed(
        {"key_a": "customer_key_a", "key_b": "customer_key_b"}
    )


def build_identity_clusters(crm: DataFrame, persons: DataFrame) -> DataFrame:
    """Return one row per id with its cluster's minimum id and size. Matching includes historical rows."""
    aliases = crm.filter(all_not_null("cst_id")).select(
        "cst_id",
        "cst_key",
        F.lower("cst_firstname").alias("first"),
        F.lower("cst_lastname").alias("last"),
    )
    aliases = materialize(aliases.distinct())
    number_edges = _link_to_min_id(aliases.filter(F.col("cst_key") != ""), ["cst_key"])
    components = connected_components(
        number_edges.union(_link_by_name_and_birthdate(aliases, persons))
    ).toDF("cst_id", "cluster_id")

    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = aliases.select("cst_id").distinct().join(components, "cst_id", "left")
    members = members.withColumn("cluster_id", F.coalesce("cluster_id", "cst_id"))
    return lookup_join(members, cluster_sizes, "cluster_id", skew_of=components).fillna(
        {"cluster_size": 1}
    )


def _link_by_name_and_birthdate(aliases: DataFrame, persons: DataFrame) -> DataFrame:
    """Build edges between ids that share a name and whose customer numbers share a birth date."""
    named_aliases = aliases.filter((F.col("first") != "") & (F.col("last") != ""))
    birthdates = (
        persons.select(F.col("cid").alias("cst_key"), "bdate").dropna().distinct()
    )
    by_number = named_aliases.unionByName(birthdates, allowMissingColumns=True).groupBy(
        "cst_key"
    )
    cardinalities = by_number.agg(
        F.least(F.count("first"), F.count("bdate")).alias("variety")
    )
    hot_keys = materialize(
        cardinalities.filter(F.col("variety") > _HOT_KEY_THRESHOLD).select("cst_key")
    )

    non_hot_birthdates = lookup_join(birthdates, hot_keys, "cst_key", "left_anti")
    edges = _link_to_min_id(
        materialize(
            many_to_many_join(named_aliases, non_hot_birthdates, "cst_key", "inner")
        ),
        [*_NAME_COLUMNS, "bdate"],
    )
    return (
        edges
        if hot_keys.isEmpty()
        else edges.union(_link_to_hot_keys(named_aliases, birthdates, hot_keys))
    )


def _link_to_hot_keys(
    named_aliases: DataFrame, birthdates: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Match ids to hot keys on name and on birth date separately, then build edges for those that match on both."""
    hot_names, hot_birthdates = (
        lookup_join(df, hot_keys, "cst_key", "left_semi").withColumnRenamed(
            "cst_key", "catch_all"
        )
        for df in (named_aliases, birthdates)
    )
    representatives, birthdate_matches = measure_all(
        hot_names.groupBy(*_NAME_COLUMNS, "catch_all").agg(
            F.min("cst_id").alias("delegate")
        ),
        lookup_join(birthdates, hot_birthdates, "bdate", "inner")
        .drop("bdate")
        .distinct(),
    )
    name_matches = lookup_join(named_aliases, representatives, _NAME_COLUMNS, "inner")
    return lookup_join(
        name_matches, birthdate_matches, ["cst_key", "catch_all"], "left_semi"
    ).select("cst_id", "delegate")


def _link_to_min_id(df: DataFrame, match_cols: list[str]) -> DataFrame:
    """Link ids that match on ``match_cols`` to their group's minimum id, rather than building an edge per pair."""
    id_bounds = df.groupBy(*match_cols).agg(
        F.min("cst_id").alias("smallest"), F.max("cst_id").alias("largest")
    )
    min_ids = measured(
        id_bounds.filter(F.col("smallest") < F.col("largest")).drop("largest")
    )
    return lookup_join(df, min_ids, match_cols, "inner").select("cst_id", "smallest")
