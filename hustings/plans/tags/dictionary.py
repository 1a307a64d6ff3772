"""The tag dictionary, with stable surrogate keys, and the post-tag bridge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.operators.ordering import with_row_number
from hustings.plans.tags.usage import explode_tags, get_tagged_posts
from hustings.sources.inputs import Inputs
from hustings.sources.tables import KeyedTable, TableSet
from hustings.sources.workspace import checkpoint_rows, new_shared_path


def open_tag_store(
    spark: SparkSession, output_dir: str, known_tags_df: DataFrame | None = None
) -> KeyedTable:
    """Open the tag dictionary in ``output_dir``, seeding a new one with ``known_tags_df`` if given."""
    store = KeyedTable(spark, f"{output_dir}/tags", ["tag"])
    if known_tags_df is not None and not store.exists():
        store.replace(known_tags_df.select("tag_id", "tag"))
    return store


def assign_tag_ids(uses: DataFrame, after: int) -> DataFrame:
    """Assign each distinct ``tag`` a ``tag_id`` in alphabetical order, starting at ``after + 1``."""
    numbered_df = with_row_number(uses.select("tag").distinct(), ["tag"], "position")
    return numbered_df.select((F.col("position") + after).alias("tag_id"), "tag")


def add_tags(store: KeyedTable, uses: DataFrame) -> None:
    """Insert the tags missing from the dictionary, with ids above the current maximum."""
    max_id = 0
    if store.exists():
        existing_df = store.read()
        max_id = existing_df.agg(F.greatest(F.max("tag_id"), F.lit(0))).first()[0]
        uses = uses.select("tag").distinct().join(existing_df, "tag", "left_anti")
    store.upsert(assign_tag_ids(uses, after=max_id))


def build_tag_bridge(uses: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Return ``tweet_id`` and ``tag_id`` for each post-tag pair in ``uses``."""
    joined_df = skew_join(uses, dictionary_df, ["tag"], "inner", ["tweet_id"])
    return joined_df.select("tweet_id", "tag_id")


def join_tag_dictionary(bridge_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Enrich the bridge table with ``tag`` and any other dictionary columns."""
    extra_columns = dictionary_df.drop("tag", "tag_id").columns
    joined_df = skew_join(bridge_df, dictionary_df, ["tag_id"], "inner", ["tweet_id"])
    return joined_df.select("tweet_id", "tag", "tag_id", *extra_columns)


def flag_new_tags(dictionary_df: DataFrame, known_tags_df: DataFrame) -> DataFrame:
    """Add ``is_new`` to the dictionary, true for tags absent from ``known_tags_df``."""
    known_flags_df = known_tags_df.select("tag", F.lit(False).alias("is_new"))
    return dictionary_df.join(known_flags_df, "tag", "left").fillna({"is_new": True})


def build_tag_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the dictionary and bridge table from scratch, and return them joined."""
    store = TableSet(
        spark, f"{output_dir or new_shared_path(spark, 'tags')}/tag_tables"
    )
    post_tags_df = checkpoint_rows(
        explode_tags(get_tagged_posts(Inputs(spark, input_dir)["posts"]))
    )
    dictionary_df = assign_tag_ids(post_tags_df, after=0)
    store.replace(
        {
            "tags": dictionary_df,
            "tweets_tags": build_tag_bridge(post_tags_df, dictionary_df),
        }
    )
    stored_tables = store.read()
    return join_tag_dictionary(stored_tables["tweets_tags"], stored_tables["tags"])


def upsert_tags(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archive's new hashtags into the dictionary and return the full dictionary."""
    inputs = Inputs(spark, input_dir)
    store = open_tag_store(
        spark, output_dir or new_shared_path(spark, "tags"), inputs["known_tags"]
    )
    add_tags(store, explode_tags(get_tagged_posts(inputs["posts"])))
    return flag_new_tags(store.read(), inputs["known_tags"])
