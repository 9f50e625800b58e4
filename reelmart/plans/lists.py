"""The six list-valued movie attributes and how each is parsed from its source column."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, sort_array

from reelmart.functions import cells
from reelmart.plans.movies import filter_accepted, with_movie_id
from reelmart.sources.exports import Exports


@dataclass(frozen=True)
class FilmList:
    """A list of ``kind`` values stored in column ``cell`` of ``table``; ``repaired`` enables repair when parsing."""

    kind: str
    plural: str
    table: str
    cell: str
    repaired: bool

    def names(self) -> Column:
        """Parse the cell into an array of names, preserving order, nulls and duplicates."""
        return cells.names(self.cell, self.repaired)

    def source_rows(self, exports: Exports) -> DataFrame:
        """Return the source rows to parse. The reject list applies only to the metadata table."""
        df = exports[self.table]
        return filter_accepted(df) if self.table == "movies_metadata" else df

    def mentions(self, df: DataFrame, *keep_columns: Column | str) -> DataFrame:
        """Explode the list into one row per non-null name, with ``keep_columns`` and a column named by ``kind``."""
        return df.select(*keep_columns, explode(self.names()).alias(self.kind)).filter(
            col(self.kind).isNotNull()
        )

    def links(self, exports: Exports) -> DataFrame:
        """Return distinct (``movie_id``, name) pairs. Keywords and actors include ids with no accepted metadata row."""
        return self._mentions_by_movie(exports).distinct()

    def per_movie(self, exports: Exports) -> DataFrame:
        """Collect the ``links`` into one sorted array per ``movie_id``, in a column named by ``plural``."""
        names = sort_array(collect_set(self.kind)).alias(self.plural)
        return self._mentions_by_movie(exports).groupBy("movie_id").agg(names)

    def _mentions_by_movie(self, exports: Exports) -> DataFrame:
        return self.mentions(with_movie_id(self.source_rows(exports)), "movie_id")


GENRES = FilmList("genre", "genres", "movies_metadata", "genres", repaired=True)
LANGUAGES = FilmList(
    "language", "languages", "movies_metadata", "spoken_languages", repaired=True
)
COMPANIES = FilmList(
    "company", "companies", "movies_metadata", "production_companies", repaired=False
)
COUNTRIES = FilmList(
    "country", "countries", "movies_metadata", "production_countries", repaired=False
)
KEYWORDS = FilmList("keyword", "keywords", "movie_keywords", "keywords", repaired=False)
ACTORS = FilmList("actor", "actors", "movie_credits", "cast_list", repaired=True)

ALL_LISTS = (GENRES, LANGUAGES, COMPANIES, COUNTRIES, KEYWORDS, ACTORS)
