"""Candidacies joined to their person, party and election."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.plans.loading.typed import TypedTables

CANDIDACY_SCHEMA = {
    "candidacy_id": "bigint",
    "id_candidat": "bigint",
    "prenom": "string",
    "nom": "string",
    "sexe": "string",
    "date_naissance": "date",
    "id_twitter": "bigint",
    "compte_verifie": "boolean",
    "date_creation_compte": "date",
    "annee_election": "bigint",
    "date_premier_tour": "date",
    "nom_annee_election": "string",
    "nom_derniere_election": "string",
    "sortant": "boolean",
    "dissident": "boolean",
    "parti_vainqueur_presidentielles": "int",
    "resultat_election": "boolean",
}
# Identifies a party, by its current name, in one election.
PARTY_KEY = ("annee_election", "nom_derniere_election")
# Identifies one person's campaign in one election, which may span several candidacies.
CAMPAIGN_KEY = ("id_candidat", "annee_election")


def join_candidacies(tables: TypedTables, *extra_columns: str) -> DataFrame:
    """Inner-join candidacies to the person, party and election dimensions in ``tables``.

    ``parti_vainqueur_presidentielles`` becomes 1 for candidates of the president's party, else 0.
    ``extra_columns`` are selected in addition to those of :data:`CANDIDACY_SCHEMA`.
    """
    candidacies = tables["affiliation_elections"].withColumnRenamed(
        "id", "candidacy_id"
    )
    dimensions = {
        "id_candidat": tables["candidats"].withColumnRenamed("id", "id_candidat"),
        "nom_annee_election": tables["denomination_partis"],
        "annee_election": tables["contexte_elections"].withColumnRenamed(
            "annee", "annee_election"
        ),
    }
    for join_key, dimension in dimensions.items():
        candidacies = skew_join(
            candidacies, dimension, [join_key], "inner", ["candidacy_id"]
        )
    is_presidential_party = F.expr(
        "IF(nom_derniere_election = parti_vainqueur_presidentielles, 1, 0)"
    )
    candidacies = candidacies.withColumn(
        "parti_vainqueur_presidentielles", is_presidential_party
    )
    return candidacies.select(*CANDIDACY_SCHEMA, *extra_columns)


def get_distinct_campaigns(candidacies: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per person and election, with ``id_twitter`` and ``extra_columns``."""
    return candidacies.select(*CAMPAIGN_KEY, "id_twitter", *extra_columns).distinct()


def candidacy_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each candidacy with its person, current party name and election."""
    return join_candidacies(TypedTables(spark, input_dir))
