"""Validation rules for each input, shared by the data quality checks and the quarantine step."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions.parsing import empty_as_null, parse_id, parse_instant
from hustings.functions.text import hashtags
from hustings.plans.loading.lists import PARSERS, Parser
from hustings.plans.loading.posts import ARCHIVE_ORDER
from hustings.sources.schemas import INPUT_SCHEMAS


class ForeignKeyTarget(NamedTuple):
    """The table and column referenced by a foreign key."""

    table: str
    column: str


@dataclass(frozen=True)
class ValidationRules:
    """Constraints for one input. The ``identity`` columns identify rows and define their order.

    They can be assumed non-null and unique in a table, but must be validated in a ``;``-delimited file.
    """

    table: str
    identity: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    formats: Mapping[str, Parser] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    foreign_keys: Mapping[str, ForeignKeyTarget] = field(default_factory=dict)

    def row_label(self) -> list[Column]:
        """Return the ``table_name`` and ``row_ref`` columns that locate a row in its source file."""
        identity_columns = (F.col(name).cast("string") for name in self.identity)
        return [
            F.lit(self.table).alias("table_name"),
            F.concat_ws("#", *identity_columns).alias("row_ref"),
        ]

    def value(self, column: str) -> Column:
        """Return the raw column value, with empty strings converted to null."""
        is_string = INPUT_SCHEMAS[self.table][column] == "string"
        return empty_as_null(column) if is_string else F.col(column)

    def is_unreadable(self, column: str) -> Column:
        return (F.col(column) != "") & self.formats[column](column).isNull()

    def length(self, column: str) -> Column:
        """Return the length in code points. For ``tag``, use the post's longest normalized hashtag."""
        if column == "tag":
            return F.array_max(
                F.transform(hashtags("entities"), lambda tag: F.length(tag))
            )
        return F.length(column)

    def stored_value(self, column: str) -> Column:
        """Return the value as it would be stored, so that ``007`` and ``7`` are the same post id."""
        return (
            self.formats[column](column)
            if column in self.formats
            else self.value(column)
        )


# Not-null, length and key constraints of the stored tables. Referenced tables must come first.
VALIDATION_RULES = (
    ValidationRules(
        "candidats",
        identity=("id",),
        required=("prenom", "nom"),
        max_lengths={"prenom": 100, "nom": 100, "sexe": 1, "username": 255},
        formats=PARSERS["candidats"],
        unique=("id_twitter", "username"),
    ),
    ValidationRules(
        "denomination_partis",
        identity=("nom_annee_election",),
        required=("nom_annee_election",),
        max_lengths={"nom_annee_election": 50, "nom_derniere_election": 50},
    ),
    ValidationRules(
        "contexte_elections",
        identity=("annee",),
        max_lengths={
            "parti_vainqueur_presidentielles": 50,
            "preoccupation1": 50,
            "preoccupation2": 50,
            "preoccupation3": 50,
        },
        formats=PARSERS["contexte_elections"],
        unique=("date_premier_tour",),
    ),
    ValidationRules(
        "affiliation_elections",
        identity=("id",),
        max_lengths={"nom_annee_election": 50, "code_circonscription": 10},
        formats=PARSERS["affiliation_elections"],
        foreign_keys={
            "id_candidat": ForeignKeyTarget("candidats", "id"),
            "annee_election": ForeignKeyTarget("contexte_elections", "annee"),
            "nom_annee_election": ForeignKeyTarget(
                "denomination_partis", "nom_annee_election"
            ),
        },
    ),
    ValidationRules(
        "posts",
        identity=ARCHIVE_ORDER,
        required=("id",),
        max_lengths={"reply_settings": 30, "tag": 255},
        formats={"id": parse_id, "created_at": parse_instant},
        unique=("id",),
        foreign_keys={"author_id": ForeignKeyTarget("candidats", "id_twitter")},
    ),
)
