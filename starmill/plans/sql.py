"""SQL fragments shared by the DuckDB reference queries of several packages.

The reference queries define each job's expected output as simply as possible. They use the default
clock and parameters, read views named after the input tables, and share no code with the jobs.
"""

FIELD_NAMES = (
    "id name full_name description stargazers_count forks_count language created_at updated_at"
    " html_url"
).split()
FIELDS = ", ".join(FIELD_NAMES)

LANGUAGE = "coalesce(language, 'Unknown')"
FRESHNESS_CUTOFF = "TIMESTAMPTZ '2025-03-25 00:00:00+00'"
STAR_TIER = """CASE WHEN stargazers_count >= 100000 THEN '100k+'
    WHEN stargazers_count >= 50000 THEN '50k-100k'
    WHEN stargazers_count >= 10000 THEN '10k-50k' ELSE 'under 10k' END"""
STAR_RANK = f"rank() OVER (PARTITION BY {LANGUAGE} ORDER BY stargazers_count DESC NULLS LAST)::INT"

# Stored rows plus deduplicated updates. Stored rows have no fetched_at or update_id.
ALL_REPO_VERSIONS = (
    "(SELECT DISTINCT * FROM repo_updates UNION ALL BY NAME SELECT * FROM repos)"
)
LATEST_ARRIVAL_ORDER = "fetched_at DESC NULLS LAST, update_id DESC"


def utc_date(timestamp: str) -> str:
    """Build SQL that converts a timestamp to its UTC date."""
    return f"timezone('UTC', {timestamp})::DATE"


def latest_per_id(relation: str, order_by: str = LATEST_ARRIVAL_ORDER) -> str:
    """Build SQL that keeps the first row per id by ``order_by`` (default: the latest arrival)."""
    row_number = f"row_number() OVER (PARTITION BY id ORDER BY {order_by})"
    return f"(SELECT * FROM {relation} QUALIFY {row_number} = 1)"


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers and rounds to an integer, half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    magnitude = f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"(sign({dividend}) * sign({divisor}) * ({magnitude}))"


def mean(expr: str) -> str:
    """Build a SQL aggregate for the mean of an integer expression, rounded to a whole number."""
    return rounded_quotient(f"sum({expr})", f"count({expr})") + "::DOUBLE"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string to a timestamp, or null if it is invalid."""
    hh_mm = r"([01]\d|2[0-3]):[0-5]\d"
    pattern = rf"\d{{4}}-\d\d-\d\d([T ]{hh_mm}(:[0-5]\d(\.\d+)?)?(Z|[+-]{hh_mm})?)?"
    local_ts = rf"TRY_CAST(regexp_extract({expr}, '^.{{10}}(.[\d:]+(\.\d{{1,6}})?)?') AS TIMESTAMP)"
    offset = rf"TRY_CAST(ltrim(regexp_extract({expr}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL)"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
        THEN timezone('UTC', {local_ts} - coalesce({offset}, INTERVAL 0 SECOND)) END"""


def _json_text(key: str) -> str:
    return f"CASE json_type(doc, '$.{key}') WHEN 'VARCHAR' THEN doc ->> '$.{key}' END"


def _json_stripped(key: str) -> str:
    whitespace = r"[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+"
    return f"regexp_replace({_json_text(key)}, '^{whitespace}|{whitespace}$', '', 'g')"


def _json_integer(key: str) -> str:
    text = f"(doc ->> '$.{key}')"
    json_type = f"json_type(doc, '$.{key}')"
    whitespace = r"[\pZ\t-\r\x{85}]*"
    return rf"""CASE WHEN {json_type} = 'BOOLEAN' THEN {text}::BOOLEAN::BIGINT
        WHEN {json_type} = 'DOUBLE' THEN if({text}::DOUBLE % 1 = 0, TRY_CAST({text} AS BIGINT), NULL)
        ELSE TRY_CAST(regexp_extract({text}, '^{whitespace}([+-]?\d+)(\.0+)?{whitespace}$', 1) AS BIGINT)
        END"""


def _json_time(key: str) -> str:
    epoch = f"TRY_CAST(doc ->> '$.{key}' AS DECIMAL(26, 9))"
    micros = f"floor({epoch} * if(abs({epoch}) > 20000000000, 1000, 1000000))"
    return f"""CASE WHEN json_type(doc, '$.{key}') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN {parse_timestamp_sql(f"(doc ->> '$.{key}')")}
        WHEN {micros} BETWEEN -62135596800000000 AND 253402300799999999
        THEN timezone('UTC', make_timestamp({micros}::BIGINT)) END"""


def validate_records_sql(records: str) -> str:
    """Build SQL that adds each payload's ten cleaned fields and bad_fields (empty if valid)."""
    return f"""(
    SELECT * EXCLUDE (doc), CASE WHEN json_type(doc) = 'OBJECT' THEN concat_ws(',',
        if(id IS NULL, 'id', NULL),
        if(length(name) <= 255, NULL, 'name'),
        if(length(full_name) <= 512, NULL, 'full_name'),
        if(json_type(doc, '$.description') NOT IN ('VARCHAR', 'NULL'), 'description', NULL),
        if(stargazers_count IS NULL, 'stargazers_count', NULL),
        if(forks_count IS NULL, 'forks_count', NULL),
        if(json_type(doc, '$.language') NOT IN ('VARCHAR', 'NULL') OR length(language) > 100,
            'language', NULL),
        if(created_at IS NULL, 'created_at', NULL),
        if(updated_at IS NULL, 'updated_at', NULL),
        if(length(html_url) <= 512, NULL, 'html_url')) ELSE 'payload' END AS bad_fields
    FROM (
        SELECT *,
            {_json_integer("id")} AS id,
            {_json_stripped("name")} AS name,
            {_json_stripped("full_name")} AS full_name,
            left({_json_stripped("description")}, 500) AS description,
            {_json_integer("stargazers_count")} AS stargazers_count,
            {_json_integer("forks_count")} AS forks_count,
            {_json_text("language")} AS language,
            {_json_time("created_at")} AS created_at,
            {_json_time("updated_at")} AS updated_at,
            {_json_text("html_url")} AS html_url
        FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS doc FROM {records})))"""


def explode_responses_sql(responses: str) -> str:
    """Build SQL that explodes responses to one row per record, with pos, full_name and payload."""
    return f"""(
    SELECT * EXCLUDE (doc), {_json_text("full_name")} AS full_name, doc AS payload
    FROM (
        SELECT *, (generate_subscripts(elements, 1) - 1)::INT AS pos,
            unnest(list_transform(elements, lambda e: coalesce(e::VARCHAR, 'null'))) AS doc
        FROM (SELECT *, json_extract(records, '$[*]') AS elements FROM {responses})))"""


LOADED_REPOS = latest_per_id(ALL_REPO_VERSIONS)

VALID_RECORDS = (
    f"(SELECT * FROM {validate_records_sql('raw_records')} WHERE bad_fields = '')"
)

# Deduplicated responses. content holds the body if the request succeeded and it is valid JSON.
RESPONSES = """(
    SELECT * EXCLUDE (body), CASE WHEN json_type(content) = 'ARRAY' THEN content::JSON
        WHEN json_exists(content, '$.items') THEN content -> '$.items'
        ELSE content -> '$.data' END AS records
    FROM (SELECT DISTINCT *, if(status = 200 AND json_valid(body), body, NULL) AS content
        FROM api_pages))"""

AGE_DAYS = f"(DATE '2025-04-01' - {utc_date('created_at')})::INT"
RATIO_THOUSANDTHS = rounded_quotient("forks_count::HUGEINT * 1000", "stargazers_count")
LANGUAGE_AGGREGATES = f"""{LANGUAGE} AS language, count(*) AS repo_count,
    {mean("stargazers_count")} AS avg_stars, max(stargazers_count) AS max_stars,
    {mean(RATIO_THOUSANDTHS)} / 1000 AS avg_fork_ratio"""
