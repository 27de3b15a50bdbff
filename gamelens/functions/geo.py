"""Country code to continent, by the ISO 3166-1 alpha-2 country list.

``continent_lookup`` gives the assignment as a small table (about 250 rows)
for a broadcast hash join; ``continent_code`` and ``continent_name`` give it
as column expressions. Callers with a different assignment (transcontinental
states, territories) pass their own lookup table to
``gamelens.operators.demographics.with_continent``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Continent codes and their names.
CONTINENT_NAMES = {
    "AF": "Africa",
    "AN": "Antarctica",
    "AS": "Asia",
    "EU": "Europe",
    "NA": "North America",
    "OC": "Oceania",
    "SA": "South America",
}

# ISO 3166-1 alpha-2 country codes of each continent, alphabetical.
# Turkey, Cyprus and the Caucasus count as Asia, Russia as Europe, Egypt as Africa.
COUNTRIES_BY_CONTINENT = {
    "AF": "AO BF BI BJ BW CD CF CG CI CM CV DJ DZ EG EH ER ET GA GH GM GN GQ GW KE KM LR LS LY MA MG "
          "ML MR MU MW MZ NA NE NG RE RW SC SD SH SL SN SO SS ST SZ TD TG TN TZ UG YT ZA ZM ZW",
    "AN": "AQ BV GS HM TF",
    "AS": "AE AF AM AZ BD BH BN BT CC CN CX CY GE HK ID IL IN IO IQ IR JO JP KG KH KP KR KW KZ LA LB "
          "LK MM MN MO MV MY NP OM PH PK PS QA SA SG SY TH TJ TL TM TR TW UZ VN YE",
    "EU": "AD AL AT AX BA BE BG BY CH CZ DE DK EE ES FI FO FR GB GG GI GR HR HU IE IM IS IT JE LI LT "
          "LU LV MC MD ME MK MT NL NO PL PT RO RS RU SE SI SJ SK SM UA VA",
    "NA": "AG AI AW BB BL BM BQ BS BZ CA CR CU CW DM DO GD GL GP GT HN HT JM KN KY LC MF MQ MS MX NI "
          "PA PM PR SV SX TC TT US VC VG VI",
    "OC": "AS AU CK FJ FM GU KI MH MP NC NF NR NU NZ PF PG PN PW SB TK TO TV UM VU WF WS",
    "SA": "AR BO BR CL CO EC FK GF GY PE PY SR UY VE",
}


def country_continent_pairs() -> list[tuple[str, str]]:
    return [(country, continent)
            for continent, codes in COUNTRIES_BY_CONTINENT.items()
            for country in codes.split()]


def _map_literal(pairs) -> Column:
    flat = []
    for key, value in pairs:
        flat += [F.lit(key), F.lit(value)]
    return F.create_map(*flat)


def continent_code(country: Column) -> Column:
    """Continent code of a normalised (trimmed, upper-case) country code; null if unknown."""
    return F.try_element_at(_map_literal(country_continent_pairs()), country)


def continent_name(code: Column) -> Column:
    return F.try_element_at(_map_literal(CONTINENT_NAMES.items()), code)


def continent_lookup(spark: SparkSession) -> DataFrame:
    """The same mapping as a small table: country, continent_code, continent (about 250 rows)."""
    rows = [(country, code, CONTINENT_NAMES[code]) for country, code in country_continent_pairs()]
    return spark.createDataFrame(rows, "country string, continent_code string, continent string")
