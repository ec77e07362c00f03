"""Decoding landed provider responses into temperature and demand rows.

Responses land as JSON text in ``payloads(seq, site, provider, ...,
http_status, body)``. Each decoder parses only its provider's rows with
``from_json`` against a declared schema (so only the needed fields are
materialised), reads list entries one by one, walks arrays with ``posexplode`` and higher-order functions,
and validates every value with ``try_*`` casts: nothing leaves the JVM and one
bad payload never fails a job. Payloads that cannot be used are listed by
:func:`quarantine_bad_input` with one reason each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstrain.functions.time import hour_ending_timestamp, parse_iso_local, parse_period

ZONAL = "ercot"
SYSTEM = "eia"
HOURLY_WEATHER = "open_meteo"
HEAT_TILES = "fortyguard"
PROVIDERS = [ZONAL, SYSTEM, HOURLY_WEATHER, HEAT_TILES]
# Temperature providers a site can name; 'simulate' yields no decoded rows.
TEMPERATURE_PROVIDERS = {HOURLY_WEATHER, HEAT_TILES}
# Task states of a finished heat-tile task (compared in lower case).
DONE_STATES = ["completed", "succeeded"]
# Tile properties that may carry the temperature (°C), in order of preference.
TILE_KEYS = ["temperature", "temp", "value", "temperature_celsius"]
FALLBACK_SOURCE = "TOTAL_fallback"
SYSTEM_SOURCE = "EIA"
# Provider label of caller-supplied synthetic demand, the lowest priority.
SYNTHETIC = "simulated"
TOTAL_KEY = "TOTAL"

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}

# Entries of a list are read as text first, then each alone: a stray one costs
# only itself, not the response.
ZONAL_SCHEMA = "data array<string>"
SYSTEM_SCHEMA = "response struct<data: array<string>>"
WEATHER_SCHEMA = "hourly struct<time: array<string>, temperature_2m: array<string>>"
TILES_SCHEMA = "data struct<status: string, result: struct<map_data: struct<features: array<string>>>>"
# A body set between brackets: more than one value there, or text after it, shows.
WRAPPED_SCHEMA = f"w array<string>, {_CORRUPT} string"

_PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def plain_number(text: Column) -> Column:
    """A plain decimal number (text with thousands commas is not one), else null."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def _parse(body: Column, schema: str) -> Column:
    return F.from_json(body, schema, _JSON_OPTIONS)


def is_json_object(body: Column) -> Column:
    """The whole body is one JSON object, with nothing before or after it."""
    wrapped = _parse(F.concat(F.lit('{"w":['), body, F.lit("]}")), WRAPPED_SCHEMA)
    return F.coalesce(body.rlike(r"^\s*\{") & wrapped.getField(_CORRUPT).isNull()
                      & (F.size(wrapped.getField("w")) == 1), F.lit(False))


def _fields(entry: Column) -> Column:
    """The fields of one list entry; null when it is not an object."""
    return F.when(entry.rlike(r"^\s*\{"), F.from_json(entry, "map<string,string>"))


def _usable(payloads: DataFrame, provider: str) -> DataFrame:
    return payloads.filter((F.col("provider") == provider) & (F.col("http_status") == 200))


def _site_zone(sites: DataFrame) -> DataFrame:
    return sites.select("site", F.upper(F.trim("region")).alias("_zone"))


def decode_zonal_load(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly demand rows from zonal-load responses.

    One row per usable entry of ``data``: the time from the operating day and
    hour ending; the value from the site's zone field when present and not
    null (0 is kept), else from ``TOTAL`` labelled ``TOTAL_fallback``; entries
    whose chosen value is not a plain number are dropped. ``pos`` is the
    entry's position in the payload.
    """
    rows = _usable(payloads, ZONAL).join(_site_zone(sites), "site", "left")
    parsed = rows.select("seq", "site", "_zone", _parse(F.col("body"), ZONAL_SCHEMA).alias("j"),
                         F.col("body"))
    entries = (parsed.filter(is_json_object(F.col("body")))
               .select("seq", "site", "_zone", F.posexplode("j.data").alias("pos", "_entry"))
               .withColumn("e", _fields(F.col("_entry")))
               .filter(F.col("e").isNotNull()))
    zone_value = F.when(F.col("_zone").isNotNull(), F.try_element_at("e", F.col("_zone")))
    chosen = F.coalesce(zone_value, F.try_element_at("e", F.lit(TOTAL_KEY)))
    source = F.when(zone_value.isNotNull(), F.col("_zone")).otherwise(F.lit(FALLBACK_SOURCE))
    ts = hour_ending_timestamp(F.try_element_at("e", F.lit("OprDt")), F.try_element_at("e", F.lit("HourEnding")))
    out = entries.select("seq", "site", "pos", ts.alias("timestamp"), F.col("_zone").alias("region"),
                         source.alias("region_source"), plain_number(chosen).alias("demand_mw"))
    return out.filter(F.col("timestamp").isNotNull() & F.col("demand_mw").isNotNull())


def decode_system_load(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly demand rows from system-load pages, labelled with the site's
    zone and source ``EIA``; entries with a null or non-numeric value or a bad
    period are skipped."""
    rows = _usable(payloads, SYSTEM).join(_site_zone(sites), "site", "left")
    parsed = rows.select("seq", "site", "_zone", "body", _parse(F.col("body"), SYSTEM_SCHEMA).alias("j"))
    entries = (parsed.filter(is_json_object(F.col("body")))
               .select("seq", "site", "_zone", F.posexplode("j.response.data").alias("pos", "_entry"))
               .withColumn("e", _fields(F.col("_entry")))
               .filter(F.col("e").isNotNull()))
    out = entries.select("seq", "site", "pos", parse_period(F.try_element_at("e", F.lit("period"))).alias("timestamp"),
                         F.col("_zone").alias("region"), F.lit(SYSTEM_SOURCE).alias("region_source"),
                         plain_number(F.try_element_at("e", F.lit("value"))).alias("demand_mw"))
    return out.filter(F.col("timestamp").isNotNull() & F.col("demand_mw").isNotNull())


def _weather_pairs(parsed: Column) -> Column:
    """(time, temperature) pairs up to the shorter array's length."""
    times = parsed.getField("hourly").getField("time")
    temps = parsed.getField("hourly").getField("temperature_2m")
    n = F.least(F.coalesce(F.size(times), F.lit(0)), F.coalesce(F.size(temps), F.lit(0)))
    n = F.greatest(n, F.lit(0))
    return F.slice(F.arrays_zip(times.alias("t"), temps.alias("v")), 1, n)


def _bad_time(pairs: Column) -> Column:
    return F.exists(pairs, lambda p: p["v"].isNotNull() & parse_iso_local(p["t"]).isNull())


def _weather(payloads: DataFrame) -> DataFrame:
    rows = _usable(payloads, HOURLY_WEATHER)
    parsed = rows.select("*", _parse(F.col("body"), WEATHER_SCHEMA).alias("j"))
    return (parsed.filter(is_json_object(F.col("body")))
            .withColumn("_pairs", _weather_pairs(F.col("j")))
            .withColumn("_bad_time", F.coalesce(_bad_time(F.col("_pairs")), F.lit(False))))


def decode_hourly_weather(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Temperature rows (°F and °C, 2 places) from hourly-weather responses.

    A payload with any unparseable time next to a non-null temperature gives
    no rows (it is quarantined as ``bad_time``).
    """
    good = _weather(payloads).filter(~F.col("_bad_time"))
    pairs = (good.select("seq", "site", F.posexplode("_pairs").alias("pos", "p"))
             .select("seq", "site", "pos", parse_iso_local(F.col("p.t")).alias("timestamp"),
                     F.col("p.v").try_cast("double").alias("_temp"))
             .filter(F.col("_temp").isNotNull() & ~F.isnan("_temp")))
    loc = sites.select("site", F.col("location"))
    return (pairs.join(loc, "site", "left")
            .select("seq", "site", "pos", "timestamp", "location",
                    F.round("_temp", 2).alias("temp_f"),
                    F.round((F.col("_temp") - 32.0) * 5.0 / 9.0, 2).alias("temp_c"),
                    F.lit(HOURLY_WEATHER).alias("source")))


# Tile values are summed as decimals so the mean of values given to two
# places rounds half away from zero exactly as written, not as binary floats.
TILE_DECIMAL = "decimal(38,12)"


def _tile_values(features: Column) -> Column:
    """Usable tile values: per tile the first non-null preferred property,
    read as a number; tiles without one are dropped."""
    properties = F.transform(features, lambda f: _fields(F.try_element_at(_fields(f), F.lit("properties"))))
    values = F.transform(properties, lambda p: F.coalesce(
        *[F.try_element_at(p, F.lit(k)) for k in TILE_KEYS]).try_cast(TILE_DECIMAL))
    return F.filter(values, lambda v: v.isNotNull())


def _tiles(payloads: DataFrame) -> DataFrame:
    rows = _usable(payloads, HEAT_TILES)
    parsed = rows.select("*", _parse(F.col("body"), TILES_SCHEMA).alias("j"))
    usable = _tile_values(F.col("j.data.result.map_data.features"))
    return (parsed.filter(is_json_object(F.col("body")))
            .withColumn("_done", F.coalesce(F.lower(F.col("j.data.status")).isin(*DONE_STATES), F.lit(False)))
            .withColumn("_values", F.coalesce(usable, F.array().cast(f"array<{TILE_DECIMAL}>"))))


def decode_heatmap_tiles(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """One hourly temperature per finished heat-tile task: the mean °C over
    usable tiles, with °F, stamped with the requested hour."""
    tiles = _tiles(payloads).filter(F.col("_done") & (F.size("_values") > 0))
    total = F.aggregate("_values", F.lit(0).cast(TILE_DECIMAL), lambda acc, v: (acc + v).cast(TILE_DECIMAL))
    mean = (total / F.size("_values")).cast(TILE_DECIMAL)
    loc = sites.select("site", F.col("location"))
    return (tiles.select("seq", "site", F.lit(0).alias("pos"), F.col("requested_start").alias("timestamp"),
                         mean.alias("_mean"))
            .join(loc, "site", "left")
            .select("seq", "site", "pos", "timestamp", "location",
                    F.round(F.col("_mean") * 9 / 5 + 32, 2).cast("double").alias("temp_f"),
                    F.round("_mean", 2).cast("double").alias("temp_c"), F.lit(HEAT_TILES).alias("source")))


def quarantine_bad_input(payloads: DataFrame) -> DataFrame:
    """Every payload that cannot be decoded, with the first reason that applies."""
    body = F.col("body")
    weather = _weather_pairs(_parse(body, WEATHER_SCHEMA))
    tiles_parsed = _parse(body, TILES_SCHEMA)
    values = _tile_values(tiles_parsed.getField("data").getField("result").getField("map_data")
                          .getField("features"))
    n_usable = F.coalesce(F.size(values), F.lit(0))
    n_usable = F.greatest(n_usable, F.lit(0))
    status = F.lower(tiles_parsed.getField("data").getField("status"))
    provider = F.col("provider")
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "http_status")
        .when(body.isNull() | body.rlike(r"^\s*$"), "empty_body")
        .when(~is_json_object(body), "bad_json")
        .when(~provider.isin(*PROVIDERS), "unknown_provider")
        .when((provider == HEAT_TILES) & ~F.coalesce(status.isin(*DONE_STATES), F.lit(False)), "task_not_done")
        .when((provider == HEAT_TILES) & (n_usable == 0), "no_tiles")
        .when((provider == HOURLY_WEATHER) & F.coalesce(_bad_time(weather), F.lit(False)), "bad_time")
    )
    return (payloads.select("seq", "site", "provider", "received_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


TEMPERATURE_COLUMNS = ["seq", "site", "timestamp", "location", "temp_f", "temp_c", "source"]
DEMAND_COLUMNS = ["seq", "site", "timestamp", "region", "region_source", "demand_mw"]


def select_source(zonal: DataFrame, system: DataFrame, synthetic: DataFrame | None = None) -> DataFrame:
    """Per site, all zonal rows when the zonal decoder yielded any, otherwise
    all system-load rows; providers are never mixed. Rows are never
    invented: a caller may pass a ``synthetic`` table (labelled
    ``Simulated``) as the lowest priority, used only by sites with neither.

    ``zonal`` is read twice (its rows, and the set of sites that have any);
    pass a materialised table when decoding is expensive.
    """
    has_zonal = zonal.select("site").distinct()
    chosen_system = system.join(has_zonal, "site", "left_anti")
    out = (zonal.withColumn("provider", F.lit(ZONAL))
           .unionByName(chosen_system.withColumn("provider", F.lit(SYSTEM))))
    if synthetic is not None:
        covered = has_zonal.unionByName(system.select("site")).distinct()
        out = out.unionByName(synthetic.join(covered, "site", "left_anti")
                              .select(*out.columns[:-1]).withColumn("provider", F.lit(SYNTHETIC)))
    return out


def source_provenance(zonal: DataFrame, system: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site: the chosen demand provider, whether it was the fallback, and
    the temperature provider named for the site."""
    z = zonal.groupBy("site").agg(F.count(F.lit(1)).alias("zonal_rows"))
    s = system.groupBy("site").agg(F.count(F.lit(1)).alias("system_rows"))
    joined = sites.select("site", "temp_provider").join(z, "site", "full_outer").join(s, "site", "full_outer")
    chosen = (F.when(F.col("zonal_rows") > 0, F.lit(ZONAL))
              .when(F.col("system_rows") > 0, F.lit(SYSTEM)))
    fallback = chosen == SYSTEM
    return joined.select(
        "site", chosen.alias("demand_provider"), F.coalesce(fallback, F.lit(False)).alias("fallback"),
        F.when(fallback, F.lit("zonal load yielded no rows; using system load")).alias("warning"),
        F.col("temp_provider").alias("temperature_provider"),
        F.coalesce("zonal_rows", F.lit(0)).alias("zonal_rows"),
        F.coalesce("system_rows", F.lit(0)).alias("system_rows"))


def decoded_temperature(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Temperature rows from each site's named temperature provider."""
    named = (sites.select("site", F.lower(F.trim("temp_provider")).alias("_named"))
             .filter(F.col("_named").isin(*sorted(TEMPERATURE_PROVIDERS))))
    weather = decode_hourly_weather(payloads, sites).withColumn("_provider", F.lit(HOURLY_WEATHER))
    tiles = decode_heatmap_tiles(payloads, sites).withColumn("_provider", F.lit(HEAT_TILES))
    both = weather.unionByName(tiles)
    return (both.join(named, "site").filter(F.col("_provider") == F.col("_named"))
            .drop("_provider", "_named"))


def fallback_counts(zonal: DataFrame) -> DataFrame:
    """Per site, decoded zonal rows that used the system total; warns when any."""
    return (zonal.groupBy("site")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("region_source") == FALLBACK_SOURCE).alias("fallback_rows"))
            .withColumn("warning", F.when(F.col("fallback_rows") > 0, F.concat(
                F.lit("zone value missing for "), F.col("fallback_rows").cast("string"),
                F.lit(" rows; used the system-wide total, which is not the zone's load")))))
