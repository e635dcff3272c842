"""Record linkage for duplicates that deduplication by id misses: resubmitted events and misspelt organisers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.dates import parse_date
from civiclake.functions.text import collapse_ascii_space, digest
from civiclake.operators.components import edges_by_shared_key, with_component
from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize
from civiclake.schema import KEY


def resubmission_groups(valid_df: DataFrame) -> DataFrame:
    """Group the request ids that are linked, directly or in a chain, by the same organiser, title and start day."""
    match_key = F.struct(
        "entity", collapse_ascii_space("title"), F.unix_date(parse_date("start_date"))
    )
    signatures = materialize(
        valid_df.select(KEY, digest(F.to_json(match_key)).alias("signature")).distinct()
    )
    members = with_component(
        signatures.select(KEY).distinct(),
        KEY,
        edges_by_shared_key(signatures, KEY, ["signature"]),
    )
    return _with_group_aggregates(
        members, F.min(KEY).alias("group_id"), F.count("*").alias("group_size")
    )


def spelling_groups(valid_df: DataFrame, column: str = "entity") -> DataFrame:
    """Cluster spellings transitively linked by a Levenshtein distance of 1, and map each to its cluster's most frequent.

    Two names are one edit apart exactly if they share the prefix and suffix around a gap of at most one character.
    Each name therefore gets 2n + 1 blocking keys, one per possible gap, which avoids any pairwise comparison.
    """
    counts = valid_df.groupBy(column).agg(F.count("*").alias("row_count"))
    spellings = materialize(counts.withColumn("digest", digest(column)))
    blocking_keys = materialize(_hash_prefixes_and_suffixes(spellings, column))
    members = with_component(
        spellings,
        "digest",
        edges_by_shared_key(blocking_keys, "digest", ["before", "after"]),
    )
    most_frequent = F.min(F.struct(-F.col("row_count"), column))[column]
    return _with_group_aggregates(
        members.drop("digest"),
        most_frequent.alias("canonical"),
        F.count("*").alias("spellings"),
    )


def _hash_prefixes_and_suffixes(spellings: DataFrame, column: str) -> DataFrame:
    """Return each name's ``digest``, with hashes of the text ``before`` and ``after`` each gap of 0 or 1 characters.

    Uses Zobrist hashing (1970): a prefix or suffix hash is the XOR of its characters' hashes, each combined with its
    offset from the name's start or end. Running XORs give all of them at once, in time linear in the name's length.
    """
    characters = F.array_append(F.regexp_extract_all(column, F.lit("(?s)."), 0), "")
    names = spellings.repartition("digest").select(
        "digest", characters.alias("characters")
    )
    names = names.withColumn("size", F.size("characters"))
    exploded = names.select(
        "digest", "size", F.posexplode("characters").alias("at", "character")
    )
    forward_hash = F.xxhash64("character", "at")
    reverse_hash = F.xxhash64("character", F.col("size") - F.col("at"))

    preceding_rows = Window.partitionBy("digest").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_hash = F.coalesce(
        F.bit_xor(forward_hash).over(preceding_rows.orderBy("at")), F.lit(0)
    )
    suffix_hash = F.coalesce(
        F.bit_xor(reverse_hash).over(preceding_rows.orderBy(F.desc("at"))), F.lit(0)
    )
    hashed = exploded.withColumns({"before": prefix_hash, "behind": suffix_hash})
    # The empty-string sentinel at the end of each name can't be skipped as a one-character gap.
    suffixes = F.array(
        F.col("behind").bitwiseXOR(reverse_hash),
        F.when(F.col("character") != "", F.col("behind")),
    )
    return hashed.select("digest", "before", F.explode(suffixes).alias("after")).filter(
        F.col("after").isNotNull()
    )


def _with_group_aggregates(members: DataFrame, *aggregates: Column) -> DataFrame:
    members = materialize(members)
    return join_lookup(
        members, members.groupBy("component").agg(*aggregates), ["component"]
    ).drop("component")
