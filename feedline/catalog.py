"""Every batch job by name, with its reference SQL where one exists.

Jobs take ``(spark, root)`` where ``root`` holds the landing tables as
``<name>.parquet``. The reference SQL files state the same results in plain
SQL over those tables (registered under their names) and serve as
independent checks of the Spark plans.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedline.plans import audits, clean_tables, climate, landing, listings, models, movies, reports, reviews, search, temperatures, text, voters

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "token_count": text.token_count,
    "token_count_with_average": text.token_count_with_average,
    "long_token_count": text.long_token_count,
    "line_tokens": text.line_tokens,
    "top_tokens": text.top_tokens,
    "token_document_frequency": text.token_document_frequency,
    "token_length_histogram": text.token_length_histogram,
    "bigram_count": text.bigram_count,
    "case_folded_token_count": text.case_folded_token_count,
    "file_line_stats": text.file_line_stats,
    "repeated_lines": text.repeated_lines,
    "approx_distinct_tokens": text.approx_distinct_tokens,
    "sketch_token_count": text.sketch_token_count,
    "approx_top_tokens": text.approx_top_tokens,
    "min_temperature_by_year": temperatures.min_temperature_by_year,
    "min_temperature_by_year_corrected": temperatures.min_temperature_by_year_corrected,
    "typed_temperature_readings": temperatures.typed_temperature_readings,
    "temperature_quarantine": temperatures.temperature_quarantine,
    "min_temperature_by_station": temperatures.min_temperature_by_station,
    "min_temperature_by_station_year": temperatures.min_temperature_by_station_year,
    "temperature_stats_by_year": temperatures.temperature_stats_by_year,
    "coldest_readings_by_year": temperatures.coldest_readings_by_year,
    "monthly_min_temperature": temperatures.monthly_min_temperature,
    "distinct_stations": temperatures.distinct_stations,
    "approx_temperature_quantiles_by_year": temperatures.approx_temperature_quantiles_by_year,
    "station_temperature_clusters": models.station_temperature_clusters,
    "female_voter_count": voters.female_voter_count,
    "voter_gender_counts": voters.voter_gender_counts,
    "voter_roll": voters.voter_roll,
    "voter_roll_history": voters.voter_roll_history,
    "voter_roll_upsert": clean_tables.voter_roll_upsert,
    "current_female_voter_count": voters.current_female_voter_count,
    "current_voters_by_gender_age": voters.current_voters_by_gender_age,
    "reviews_per_user": reviews.reviews_per_user,
    "reviews_per_user_deduplicated": reviews.reviews_per_user_deduplicated,
    "mean_reviews_per_user": reviews.mean_reviews_per_user,
    "top_reviewers": reviews.top_reviewers,
    "users_with_min_reviews": reviews.users_with_min_reviews,
    "reviews_mentioning_term": reviews.reviews_mentioning_term,
    "review_length_stats_by_user": reviews.review_length_stats_by_user,
    "reviews_without_user": reviews.reviews_without_user,
    "approx_distinct_reviewers": reviews.approx_distinct_reviewers,
    "review_token_count": reviews.review_token_count,
    "sample_lines": reviews.sample_lines,
    "drop_repeated_rows": landing.drop_repeated_rows_job,
    "comedy_movies": movies.comedy_movies,
    "documentary_count_1995": movies.documentary_count_1995,
    "missing_genre_count": movies.missing_genre_count,
    "gold_titles": movies.gold_titles,
    "drama_romantic_count": movies.drama_romantic_count,
    "movies_with_all_genres": movies.movies_with_all_genres,
    "project_movie_fields": movies.project_movie_fields,
    "movie_genre_sets": movies.movie_genre_sets,
    "genre_counts": movies.genre_counts,
    "genre_year_counts": movies.genre_year_counts,
    "genre_pair_counts": movies.genre_pair_counts,
    "genre_components": movies.genre_components,
    "genre_from_title_model": models.genre_from_title_model,
    "duplicate_movie_records": movies.duplicate_movie_records,
    "titles_with_multiple_ids": movies.titles_with_multiple_ids,
    "movies_per_year": movies.movies_per_year,
    "movie_titles_sorted": movies.movie_titles_sorted,
    "movie_line_check": movies.movie_line_check,
    "split_records": movies.split_movie_records,
    "late_deliveries": landing.late_deliveries,
    "delivery_lag_profile": landing.delivery_lag_profile,
    "reviews_per_normalized_user": reviews.reviews_per_normalized_user,
    "review_user_activity_spans": reviews.review_user_activity_spans,
    "temperature_corrections": temperatures.temperature_corrections,
    "station_daily_minimum_corrected": temperatures.station_daily_minimum_corrected,
    "field_count_profile": landing.field_count_profile,
    "latest_deliveries": landing.latest_deliveries,
    "refresh_clean_tables": clean_tables.refresh_clean_tables,
    "review_records": clean_tables.review_records,
    "latest_deliveries_table": clean_tables.latest_deliveries_table,
    "write_key_value": reports.write_key_value_roundtrip,
    "all_reports": reports.all_reports,
    "write_token_count_with_average": reports.write_token_count_with_average,
    "inverted_index": search.inverted_index,
    "file_keywords": search.file_keywords,
    "copied_passages": search.copied_passages,
    "temperature_anomalies": climate.temperature_anomalies,
    "shared_frost": climate.shared_frost,
    "minimum_as_known": climate.minimum_as_known,
    "temperature_trends": climate.temperature_trends,
    "temperature_forecast": climate.temperature_forecast,
    "trending_review_words": reviews.trending_review_words,
    "genre_rules": models.genre_rules,
    "listing_matches": listings.listing_matches,
    "delivery_gaps": audits.delivery_gaps,
    "frost_spells": audits.frost_spells,
    "shared_name_voters": audits.shared_name_voters,
    "near_duplicate_movie_records": audits.near_duplicate_movie_records,
    "movie_catalogue": movies.movie_catalogue,
}

# Job name -> reference SQL file in feedline/plans, where SQL can state the result.
REFERENCE_SQL: dict[str, str] = {
    name: f"{name}.sql"
    for name in (
        "token_count", "token_count_with_average", "long_token_count", "line_tokens", "top_tokens",
        "token_document_frequency", "token_length_histogram", "bigram_count", "file_line_stats",
        "repeated_lines", "min_temperature_by_year", "min_temperature_by_year_corrected",
        "typed_temperature_readings", "temperature_quarantine", "min_temperature_by_station",
        "min_temperature_by_station_year", "temperature_stats_by_year", "coldest_readings_by_year",
        "monthly_min_temperature", "distinct_stations", "female_voter_count", "voter_gender_counts",
        "current_female_voter_count", "current_voters_by_gender_age", "reviews_per_user",
        "reviews_per_user_deduplicated", "mean_reviews_per_user", "top_reviewers",
        "users_with_min_reviews", "reviews_mentioning_term", "review_length_stats_by_user",
        "reviews_without_user", "review_token_count", "drop_repeated_rows", "comedy_movies",
        "documentary_count_1995", "missing_genre_count", "gold_titles", "drama_romantic_count",
        "movies_with_all_genres", "project_movie_fields", "movie_genre_sets", "genre_counts",
        "genre_year_counts", "genre_pair_counts", "duplicate_movie_records", "titles_with_multiple_ids",
        "movies_per_year", "movie_titles_sorted", "movie_line_check", "late_deliveries",
        "field_count_profile", "latest_deliveries", "delivery_lag_profile", "reviews_per_normalized_user",
        "temperature_corrections", "voter_roll_history", "station_daily_minimum_corrected",
        "review_user_activity_spans", "temperature_anomalies", "shared_frost", "minimum_as_known", "temperature_trends",
        "trending_review_words", "genre_rules", "review_records", "refresh_clean_tables",
    )
}
REFERENCE_SQL.update(
    {
        "voter_roll": "voter_roll.sql",
        "voter_roll_upsert": "voter_roll.sql",
        "split_records": "split_movie_records.sql",
        "latest_deliveries_table": "latest_deliveries.sql",
        "write_key_value": "review_count_lines.sql",
        "genre_components": "genre_components.sql",
    }
)

SQL_DIR = Path(__file__).resolve().parent / "plans"


def reference_sql(file_name: str) -> str:
    """Text of a reference SQL file in ``feedline/plans``."""
    return (SQL_DIR / file_name).read_text()
