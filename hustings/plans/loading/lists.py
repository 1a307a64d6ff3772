"""Parse the four manually maintained reference lists into typed columns.

Empty and unparseable values become null; no rows are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.parsing import empty_as_null, parse_code, parse_day, parse_flag
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import INPUT_SCHEMAS

Parser = Callable[[str], Column]

# Parsers for the string columns that hold dates, booleans or codes, keyed by list name.
PARSERS: dict[str, Mapping[str, Parser]] = {
    "candidats": {
        "date_naissance": parse_day,
        "compte_verifie": parse_flag,
        "date_creation_compte": parse_day,
    },
    "affiliation_elections": {
        "code_departement": parse_code,
        "sortant": parse_flag,
        "dissident": parse_flag,
        "resultat_election": parse_flag,
    },
    "contexte_elections": {"date_premier_tour": parse_day},
    "denomination_partis": {},
}
LIST_NAMES = tuple(PARSERS)


def parse_list(name: str, raw_df: DataFrame) -> DataFrame:
    """Parse the date, boolean and code columns of the reference list ``name``."""

    def parse_column(column: str, data_type: str) -> Column:
        if data_type != "string":
            return F.col(column)
        return PARSERS[name].get(column, empty_as_null)(column).alias(column)

    return raw_df.select(
        *(
            parse_column(column, data_type)
            for column, data_type in INPUT_SCHEMAS[name].items()
        )
    )


def get_roster_accounts(roster: DataFrame) -> DataFrame:
    """Return the roster's distinct non-null account ids in an ``account`` column."""
    return roster.select(F.col("id_twitter").alias("account")).dropna().distinct()


def read_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the roster as typed rows, one per input line, without deduplicating."""
    return parse_list("candidats", Inputs(spark, input_dir)["candidats"])


def read_candidacies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the candidacy list as typed rows, one per input line, without checking foreign keys."""
    return parse_list(
        "affiliation_elections", Inputs(spark, input_dir)["affiliation_elections"]
    )
