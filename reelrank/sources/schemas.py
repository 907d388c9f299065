"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame

_LINKS = {"movie_id": "bigint", "imdb_id": "bigint", "tmdb_id": "double"}
_REQUEST = {
    "request_id": "bigint",
    "user_id": "bigint",
    "requested_at": "timestamp_ntz",
}

# Catalog export columns and their data types after loading.
CATALOG_COLUMNS = {
    "adult": "string",
    "belongs_to_collection": "string",
    "genres": "string",
    "budget": "string",
    "id": "string",
    "homepage": "string",
    "imdb_id": "string",
    "original_language": "string",
    "original_title": "string",
    "overview": "string",
    "popularity": "string",
    "production_companies": "string",
    "production_countries": "string",
    "release_date": "string",
    "revenue": "double",
    "runtime": "double",
    "spoken_languages": "string",
    "status": "string",
    "tagline": "string",
    "title": "string",
    "video": "string",
    "vote_average": "double",
    "vote_count": "bigint",
}

TABLES = {
    "movies_metadata": {"row_order": "bigint", **CATALOG_COLUMNS},
    "export_files": {
        "file_id": "bigint",
        "kind": "string",
        "file_name": "string",
        "content": "string",
    },
    "metadata_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "removed": "boolean",
        "id": "string",
        "title": "string",
        "genres": "string",
        "release_date": "string",
        "overview": "string",
        "tagline": "string",
        "popularity": "string",
        "vote_average": "double",
        "vote_count": "bigint",
    },
    "links_full": _LINKS,
    "links_small": _LINKS,
    "movie_credits": {"id": "string", "cast_list": "string", "crew_list": "string"},
    "movie_keywords": {"id": "string", "keywords": "string"},
    "movie_synopses": {"synopsis_id": "bigint", "id": "string", "synopsis": "string"},
    "ratings": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "timestamp_ntz",
    },
    "genre_requests": {**_REQUEST, "genre": "string"},
    "title_requests": {**_REQUEST, "pattern": "string"},
    "stop_words": {"word": "string"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def to_ddl(columns: dict[str, str]) -> str:
    """Format ``columns`` as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def check_schema(df: DataFrame, table_name: str) -> None:
    """Validate ``df``, raising a :class:`SchemaError` that lists any missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in TABLES[table_name].items()
        if actual_types.get(column) != data_type
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
