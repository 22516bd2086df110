"""Explicit schemas for the tables that the library reads. Input schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the named, nullable ``fields``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


MATCHES_SCHEMA = build_schema(
    match_id=LONG,
    match_date=TIMESTAMP,
    competition=STRING,
    competition_code=STRING,
    season=LONG,
    home_team=STRING,
    away_team=STRING,
    home_goals=LONG,
    away_goals=LONG,
    total_goals=LONG,
    result=STRING,
    status=STRING,
    referee=STRING,
    venue=STRING,
    league_code=STRING,
)
MATCH_COLUMNS = tuple(MATCHES_SCHEMA.names)

API_RESPONSES_SCHEMA = build_schema(
    response_id=LONG,
    league_code=STRING,
    competition_id=LONG,
    requested_season=LONG,
    run_date=DATE,
    fetched_at=TIMESTAMP,
    attempt=INT,
    season_sent=BOOLEAN,
    http_status=INT,
    body=STRING,
)

RAW_FILES_SCHEMA = build_schema(object_key=STRING, landed_at=TIMESTAMP, body=STRING)

RAW_MATCHES_SCHEMA = build_schema(
    snapshot_id=LONG,
    entry_no=INT,
    league_code=STRING,
    run_date=DATE,
    landed_at=TIMESTAMP,
    id=LONG,
    utc_date=STRING,
    status=STRING,
    matchday=INT,
    home_team=build_schema(id=LONG, name=STRING, short_name=STRING),
    away_team=build_schema(id=LONG, name=STRING, short_name=STRING),
    score=build_schema(
        winner=STRING,
        full_time=build_schema(home=STRING, away=STRING),
        half_time=build_schema(home=LONG, away=LONG),
    ),
    competition=build_schema(id=LONG, name=STRING, code=STRING),
    season=build_schema(id=LONG, start_date=STRING, end_date=STRING),
    referees=ArrayType(build_schema(id=LONG, name=STRING, type=STRING)),
    venue=STRING,
)

FIXTURE_REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    league_code=STRING,
    home_team=STRING,
    away_team=STRING,
    requested_at=TIMESTAMP,
)

TEAM_CRESTS_SCHEMA = build_schema(team=STRING, crest_url=STRING)

LEAGUE_NAMES_SCHEMA = build_schema(league_code=STRING, league_name=STRING)

COMPETITION_TIERS_SCHEMA = build_schema(
    competition=STRING, league_code=STRING, tier=INT
)

SERVED_PREDICTIONS_SCHEMA = build_schema(
    prediction_id=LONG,
    league_code=STRING,
    home_team=STRING,
    away_team=STRING,
    served_at=TIMESTAMP,
    model=STRING,
    p_home=DOUBLE,
    p_draw=DOUBLE,
    p_away=DOUBLE,
)

TABLE_SCHEMAS = {
    "api_responses": API_RESPONSES_SCHEMA,
    "raw_files": RAW_FILES_SCHEMA,
    "raw_matches": RAW_MATCHES_SCHEMA,
    "curated_matches": MATCHES_SCHEMA,
    "fixture_requests": FIXTURE_REQUESTS_SCHEMA,
    "team_crests": TEAM_CRESTS_SCHEMA,
    "league_names": LEAGUE_NAMES_SCHEMA,
    "competition_tiers": COMPETITION_TIERS_SCHEMA,
    "served_predictions": SERVED_PREDICTIONS_SCHEMA,
}
