"""Explicit schemas for every input, mapping column name to Spark SQL type. Nothing is inferred."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _struct_type(**fields: str) -> str:
    return f"struct<{to_ddl(fields)}>"


def _span_array_type(**fields: str) -> str:
    return f"array<{_struct_type(start='int', end='int', **fields)}>"


_TOPIC_TYPE = _struct_type(id="string", name="string", description="string")

# The 16 fields of a post as stored in the archive.
POST_RECORD_SCHEMA = {
    "id": "string",
    "text": "string",
    "created_at": "string",
    "attachments": _struct_type(media_keys="array<string>"),
    "author_id": "bigint",
    "context_annotations": f"array<{_struct_type(domain=_TOPIC_TYPE, entity=_TOPIC_TYPE)}>",
    "conversation_id": "bigint",
    "entities": _struct_type(
        mentions=_span_array_type(username="string", id="string"),
        hashtags=_span_array_type(tag="string"),
        urls=_span_array_type(
            url="string", expanded_url="string", display_url="string"
        ),
        annotations=_span_array_type(
            probability="double", type="string", normalized_text="string"
        ),
    ),
    "geo": _struct_type(place_id="string"),
    "in_reply_to_user_id": "bigint",
    "lang": "string",
    "possibly_sensitive": "boolean",
    "public_metrics": _struct_type(
        retweet_count="int", reply_count="int", like_count="int", quote_count="int"
    ),
    "reply_settings": "string",
    "source": "string",
    "withheld": "string",
}

# Older files also include the output of an external sentiment analysis tool.
SCORED_RECORD_SCHEMA = POST_RECORD_SCHEMA | {"label": "string", "polarity": "double"}

# The API returns every id as a string, and adds the posts that a post quotes or replies to.
API_POST_SCHEMA = POST_RECORD_SCHEMA | {
    "author_id": "string",
    "conversation_id": "string",
    "in_reply_to_user_id": "string",
    "referenced_tweets": f"array<{_struct_type(type='string', id='string')}>",
}

INPUT_SCHEMAS: dict[str, Schema] = {
    "candidats": {
        "id": "bigint",
        "prenom": "string",
        "nom": "string",
        "sexe": "string",
        "date_naissance": "string",
        "id_twitter": "bigint",
        "username": "string",
        "compte_verifie": "string",
        "date_creation_compte": "string",
    },
    "affiliation_elections": {
        "id": "bigint",
        "id_candidat": "bigint",
        "annee_election": "bigint",
        "nom_annee_election": "string",
        "code_departement": "string",
        "code_circonscription": "string",
        "sortant": "string",
        "dissident": "string",
        "resultat_election": "string",
    },
    "contexte_elections": {
        "annee": "bigint",
        "date_premier_tour": "string",
        "parti_vainqueur_presidentielles": "string",
        "preoccupation1": "string",
        "preoccupation2": "string",
        "preoccupation3": "string",
    },
    "denomination_partis": {
        "nom_annee_election": "string",
        "nom_derniere_election": "string",
    },
    "posts": POST_RECORD_SCHEMA | {"file_name": "string", "file_pos": "bigint"},
    "archive_files": {"file_name": "string"},
    "collection_targets": {"account": "bigint", "period": "string"},
    "collection_windows": {
        "period": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
    },
    "fetch_pages": {
        "page_id": "bigint",
        "account": "bigint",
        "page_token": "string",
        "next_token": "string",
        "fetched_at": "timestamp_ntz",
        "result_count": "int",
    },
    "fetched_posts": POST_RECORD_SCHEMA
    | {
        "id": "bigint",
        "created_at": "timestamp_ntz",
        "referenced_tweets": f"array<{_struct_type(type='string', id='bigint')}>",
        "page_id": "bigint",
        "fetched_at": "timestamp_ntz",
    },
    "service_responses": {
        "response_id": "bigint",
        "account": "bigint",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "page_token": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "legacy_files": {"file_name": "string", "body": "string"},
    "known_tags": {"tag_id": "bigint", "tag": "string"},
}
