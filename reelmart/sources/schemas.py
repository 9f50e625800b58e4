"""Explicit schemas for the raw inputs. Skipping schema inference saves a scan and prevents type drift."""

from collections.abc import Iterable

METADATA_COLUMNS = (
    "id",
    "title",
    "imdb_id",
    "original_title",
    "overview",
    "homepage",
    "popularity",
    "release_date",
    "revenue",
    "runtime",
    "status",
    "genres",
    "spoken_languages",
    "production_companies",
    "production_countries",
    "vote_average",
    "vote_count",
)


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{column}` string" for column in columns)


TABLE_SCHEMAS = {
    "movies_metadata": text_schema(METADATA_COLUMNS),
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint, export_date date",
    "movie_keywords": "id string, keywords string",
    "movie_credits": "id string, cast_list string, crew string",
    "metadata_updates": f"update_id bigint, changed_at timestamp, removed boolean, {text_schema(METADATA_COLUMNS)}",
    "poster_lookups": "lookup_id bigint, imdb_id string, asked_at timestamp, http_status int, cover_url string",
    "poster_files": "url string, image_bytes binary",
    "poster_uploads": "upload_id bigint, file_name string, uploaded_at timestamp, image_bytes binary",
    "landing_files": "file_path string, feed string, landed_at timestamp, csv_text string",
}

# The fields of each CSV feed, in file order.
FEED_FIELDS = {
    "movies_metadata": tuple(sorted(METADATA_COLUMNS)),
    "ratings": ("userId", "movieId", "rating", "timestamp"),
    "keywords": ("id", "keywords"),
    "credits": ("cast", "crew", "id"),
}
MULTI_LINE_FEEDS = frozenset({"movies_metadata", "keywords"})

# Map tables that support CSV input to their feeds, and CSV field names to column names where they differ.
TABLE_FEEDS = {
    "movies_metadata": "movies_metadata",
    "ratings": "ratings",
    "movie_keywords": "keywords",
    "movie_credits": "credits",
}
FIELD_COLUMNS = {
    "userId": "user_id",
    "movieId": "movie_id",
    "timestamp": "rated_at",
    "cast": "cast_list",
}
