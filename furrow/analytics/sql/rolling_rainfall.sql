-- The rain of the last 7 and 30 days and of the year so far.
-- uses: daily_weather
SELECT meteo_location_id, d.weather_date,
       sum(e.rain_mm) FILTER (d.weather_date - e.weather_date < 7) AS rain_7d,
       sum(e.rain_mm) FILTER (d.weather_date - e.weather_date < 30) AS rain_30d,
       sum(e.rain_mm) FILTER (year(d.weather_date) = year(e.weather_date)) AS rain_year,
       count(e.rain_mm) FILTER (d.weather_date - e.weather_date < 30) AS days_30d
FROM daily_weather d JOIN daily_weather e USING (meteo_location_id)
WHERE e.weather_date <= d.weather_date
GROUP BY meteo_location_id, d.weather_date
