"""SQL fragments shared by the statements that check the queries' results in DuckDB."""

from gamelens.functions.geo import CONTINENT_NAMES, country_continent_pairs
from gamelens.sources.schemas import SCHEMAS

# Once-per-id views of the raw tables.
PURCHASES = "p AS (SELECT DISTINCT ON (tx_id) * FROM buy_clicks)"
ADS = "a AS (SELECT DISTINCT ON (tx_id) * FROM ad_clicks)"
CLICKS = "g AS (SELECT DISTINCT ON (click_id) * FROM game_clicks)"
MESSAGES = "m AS (SELECT DISTINCT ON (item_id) * FROM chat_items)"
USERS = "u AS (SELECT DISTINCT ON (user_id) * FROM users)"

# A price that is neither null nor NaN.
USABLE = "CASE WHEN NOT isnan(price) THEN price END"

# Age in years at sign-up, by calendar months between dob and ts, half up.
AGE = ("round(((year(ts) - year(dob)) * 12 + month(ts) - month(dob) "
       "+ CASE WHEN day(ts) = day(dob) OR (CAST(ts AS DATE) = last_day(CAST(ts AS DATE)) "
       "AND dob = last_day(dob)) THEN 0 "
       "ELSE ((day(ts) - day(dob)) * 86400 + hour(ts) * 3600 + minute(ts) * 60 + second(ts)) "
       "/ 2678400 END) / 12, 0)")

# Whole seconds from a to b, rounded down.
def seconds_between(a: str, b: str) -> str:
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 1000000) AS BIGINT)"


def continent_views() -> str:
    """cc(country, continent_code) and cn(continent_code, continent) as VALUES lists."""
    cc = ", ".join(f"('{c}', '{k}')" for c, k in country_continent_pairs())
    cn = ", ".join(f"('{k}', '{v}')" for k, v in CONTINENT_NAMES.items())
    return f"cc(country, continent_code) AS (VALUES {cc}), cn(continent_code, continent) AS (VALUES {cn})"


def complete_condition(table: str) -> str:
    terms = []
    for field in SCHEMAS[table].fields:
        terms.append(f"{field.name} IS NOT NULL")
        if field.dataType.simpleString() == "double":
            terms.append(f"NOT isnan({field.name})")
    return " AND ".join(terms)
