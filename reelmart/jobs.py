"""Registry of all jobs.

Each job takes a SparkSession and the raw table directory and returns a DataFrame. Jobs that write data also take
``output``, a directory or a ``Warehouse``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from reelmart.analytics.actors import (
    actor_careers,
    actor_rank,
    actor_separation,
    costar_components,
    costar_pairs,
)
from reelmart.analytics.collaborations import crew_collaborations
from reelmart.analytics.genres import (
    genre_year_cube,
    keyword_genre_lift,
    top_movies_per_genre,
    user_genre_taste,
)
from reelmart.analytics.production import company_revenue_rank, country_language_mix
from reelmart.analytics.ratings import (
    bias_adjusted_ratings,
    rater_retention,
    rating_trend,
)
from reelmart.analytics.similarity import similar_by_keywords, similar_by_ratings
from reelmart.analytics.sketches import (
    approx_frequent_keywords,
    approx_genre_audience,
    approx_genre_quantiles,
)
from reelmart.changes.catalog import catalog_upsert, genre_bridge_refresh
from reelmart.changes.history import movie_history
from reelmart.changes.serving import serve_current_catalog
from reelmart.changes.vault import data_vault_load
from reelmart.changes.votes import incremental_votes
from reelmart.daily import daily_refresh
from reelmart.ingest.feeds import (
    landed_csv_to_fact,
    read_credits_csv,
    read_metadata_csv,
    read_ratings_csv,
)
from reelmart.ingest.inference import infer_rating_types
from reelmart.models.metadata import overview_genre_model, revenue_model
from reelmart.models.poster_classifier import (
    poster_class_report,
    poster_genre_model,
    predict_poster_genres,
)
from reelmart.models.poster_folder import train_from_poster_folder
from reelmart.models.ratings import rating_prediction, user_recommendations
from reelmart.posters.colours import approx_similar_posters, poster_style_clusters
from reelmart.posters.dataset import poster_dataset, poster_folder_scan
from reelmart.posters.download import poster_download
from reelmart.posters.images import poster_augment, poster_tensors
from reelmart.posters.labels import (
    genre_split,
    label_distribution,
    label_index,
    label_pairs,
)
from reelmart.posters.urls import (
    hash_shards,
    poster_backfill,
    poster_shard_rerun,
    poster_trial_batch,
    poster_urls,
)
from reelmart.quality.metadata import (
    cell_parse_audit,
    metadata_validation,
    orphan_audit,
)
from reelmart.quality.ratings import rating_delivery_audit, vote_drift
from reelmart.star.bridges import (
    dim_cast,
    dim_genre,
    dim_keywords,
    dim_language,
    dim_prod_companies,
    dim_prod_countries,
    stable_bridge_keys,
)
from reelmart.star.build import movie_profiles, movie_star_build, snowflake_dimensions
from reelmart.star.cast import cast_lossless, parse_cast_cells
from reelmart.star.facts import (
    fact_csv_roundtrip,
    fact_movies,
    fact_ratings,
    movie_catalog,
    rating_rollup,
)
from reelmart.star.people import dim_crew, dim_person
from reelmart.streaming.arrivals import stream_keyword_files, stream_poster_scoring
from reelmart.streaming.ratings import (
    stream_genre_activity,
    stream_standing_ratings,
    stream_trending_movies,
    stream_vote_totals,
)
from reelmart.streaming.sessions import stream_rating_sessions

JOBS = (
    dim_keywords,
    dim_genre,
    dim_language,
    dim_prod_companies,
    dim_prod_countries,
    dim_cast,
    stable_bridge_keys,
    movie_star_build,
    snowflake_dimensions,
    movie_profiles,
    parse_cast_cells,
    cast_lossless,
    dim_crew,
    dim_person,
    fact_movies,
    fact_csv_roundtrip,
    rating_rollup,
    fact_ratings,
    movie_catalog,
    read_metadata_csv,
    read_credits_csv,
    read_ratings_csv,
    landed_csv_to_fact,
    infer_rating_types,
    metadata_validation,
    cell_parse_audit,
    orphan_audit,
    rating_delivery_audit,
    vote_drift,
    catalog_upsert,
    genre_bridge_refresh,
    movie_history,
    data_vault_load,
    incremental_votes,
    serve_current_catalog,
    approx_similar_posters,
    poster_style_clusters,
    poster_dataset,
    poster_folder_scan,
    poster_download,
    poster_tensors,
    poster_augment,
    label_pairs,
    label_index,
    genre_split,
    label_distribution,
    poster_urls,
    poster_shard_rerun,
    poster_trial_batch,
    hash_shards,
    poster_backfill,
    actor_careers,
    costar_pairs,
    crew_collaborations,
    costar_components,
    actor_rank,
    actor_separation,
    genre_year_cube,
    top_movies_per_genre,
    keyword_genre_lift,
    user_genre_taste,
    company_revenue_rank,
    country_language_mix,
    rating_trend,
    rater_retention,
    bias_adjusted_ratings,
    similar_by_ratings,
    similar_by_keywords,
    approx_genre_audience,
    approx_genre_quantiles,
    approx_frequent_keywords,
    stream_keyword_files,
    stream_poster_scoring,
    stream_vote_totals,
    stream_standing_ratings,
    stream_genre_activity,
    stream_trending_movies,
    stream_rating_sessions,
    overview_genre_model,
    revenue_model,
    poster_genre_model,
    poster_class_report,
    predict_poster_genres,
    train_from_poster_folder,
    rating_prediction,
    user_recommendations,
    daily_refresh,
)
