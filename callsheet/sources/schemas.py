"""Explicit schemas. Inference is not used, so a field missing from every file reads as null."""

CREDITS = (
    "struct<cast: array<struct<id: bigint, character: string>>,"
    " crew: array<struct<id: bigint, job: string>>>"
)

# Crawler output.
WATERMARKS = "last_updated string"
LISTING_RESPONSES = (
    "response_id bigint, crawl_id bigint, page int, fetched_at timestamp_ntz, status int,"
    " body string"
)
CREDIT_RESPONSES = "movie_id bigint, fetched_at timestamp_ntz, status int, body string"

# Bronze: raw source data.
LANDED_FILES = (
    "file_name string, ingest_month string, written_at timestamp_ntz, body string"
)
LANDED_LISTINGS = (
    "response_id bigint, fetched_at timestamp_ntz, position int, movie_id bigint, record string,"
    " ingest_month string"
)
LANDED_CREDITS = "movie_id bigint, file_name string, fetched_at timestamp_ntz, body string, ingest_month string"
MOVIE_DOCUMENTS = (
    "id bigint, title string, popularity double, release_date string, vote_average double,"
    f" vote_count bigint, credits {CREDITS}, fetched_at timestamp_ntz"
)
PERSON_DOCUMENTS = (
    "id bigint, name string, known_for_department string, popularity double,"
    " fetched_at timestamp_ntz"
)

# Silver: typed and deduplicated.
MOVIE_NODES = (
    "id int, title string, popularity float, release_date string, vote_average float,"
    " vote_count int"
)
PERSON_NODES = "id int, name string, primary_role string, popularity float"
CREDIT_EDGES = (
    "person_id int, movie_id int, role_details string, rel_type string, weight double"
)

# Input batches for the graph loader.
BATCH_MOVIES = "id bigint, title string, release_date string, popularity float, exported_at timestamp_ntz"
BATCH_EDGES = (
    "actor_id bigint, actor_name string, movie_id bigint, character_name string,"
    " exported_at timestamp_ntz"
)

# Gold: the graph tables and the requests served from them.
GRAPH_MOVIES = "id bigint, title string, release_date string, popularity float"
GRAPH_PERSONS = "id bigint, name string, embedding array<float>"
GRAPH_EDGES = "person_id bigint, movie_id bigint, character_name string"
GRAPH_CREW = "person_id bigint, movie_id bigint, role_details string, rel_type string, weight double"
GRAPH_MOVIE_DETAILS = "id bigint, vote_average float, vote_count int"
GRAPH_PERSON_DETAILS = "id bigint, primary_role string, popularity float"
REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, endpoint string, actor_name string"
)
