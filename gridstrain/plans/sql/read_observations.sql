-- The stored combined table with null calendar columns derived from the hour.
SELECT site, "timestamp", location, temp_f, temp_c, region, region_source, demand_mw,
       coalesce(hour, CAST(hour("timestamp") AS INTEGER)) AS hour,
       coalesce(day_of_week, CAST(isodow("timestamp") - 1 AS INTEGER)) AS day_of_week,
       coalesce(month, CAST(month("timestamp") AS INTEGER)) AS month,
       coalesce(is_weekend, isodow("timestamp") >= 6) AS is_weekend,
       coalesce(week_of_year, CAST(weekofyear("timestamp") AS INTEGER)) AS week_of_year,
       coalesce(day_of_year, CAST(dayofyear("timestamp") AS INTEGER)) AS day_of_year
FROM hourly_history
