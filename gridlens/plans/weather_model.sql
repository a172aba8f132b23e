-- Reference SQL of the weather model, written independently of the Spark code, for
-- checking it on DuckDB. It reads weather_text (archive, member, line_no, text): the
-- archive lines already decoded from Latin-1. municipality_coords is the coordinates
-- lookup. Reports append their SELECT to this WITH list.
WITH
wx AS (
    SELECT CAST(regexp_extract(archive, '(\d{4})', 1) AS INTEGER) AS file_year, archive, member, line_no,
           regexp_replace(text, '^\s+|\s+$', '', 'g') AS text
    FROM weather_text WHERE member LIKE '%\_PE\_%' ESCAPE '\'
),
wx_members AS (
    SELECT file_year, archive, member,
           max(CASE WHEN line_no <= 8 AND split_part(text, ';', 1) = 'CODIGO (WMO):'
                    THEN substr(text, instr(text, ';') + 1) END) AS station_id,
           max(CASE WHEN line_no <= 8 AND split_part(text, ';', 1) = 'ESTACAO:'
                    THEN substr(text, instr(text, ';') + 1) END) AS name,
           max(CASE WHEN line_no <= 8 AND split_part(text, ';', 1) = 'LATITUDE:'
                    THEN TRY_CAST(replace(substr(text, instr(text, ';') + 1), ',', '.') AS DOUBLE) END) AS latitude,
           max(CASE WHEN line_no <= 8 AND split_part(text, ';', 1) = 'LONGITUDE:'
                    THEN TRY_CAST(replace(substr(text, instr(text, ';') + 1), ',', '.') AS DOUBLE) END) AS longitude,
           max(CASE WHEN line_no <= 8 AND split_part(text, ';', 1) = 'ALTITUDE:'
                    THEN TRY_CAST(replace(substr(text, instr(text, ';') + 1), ',', '.') AS DOUBLE) END) AS altitude
    FROM wx WHERE line_no <= 9 GROUP BY ALL
),
hourly AS (
    SELECT w.file_year, m.station_id,
           CAST(try_strptime(trim(string_split(w.text, ';')[1]), '%Y/%m/%d') AS DATE) AS utc_date,
           trim(string_split(w.text, ';')[2]) AS utc_hour,
           TRY_CAST(replace(trim(string_split(w.text, ';')[3]), ',', '.') AS DECIMAL(18,6)) AS rain_mm,
           TRY_CAST(replace(trim(string_split(w.text, ';')[10]), ',', '.') AS DECIMAL(18,6)) AS temp_max,
           TRY_CAST(replace(trim(string_split(w.text, ';')[11]), ',', '.') AS DECIMAL(18,6)) AS temp_min,
           TRY_CAST(replace(trim(string_split(w.text, ';')[18]), ',', '.') AS DECIMAL(18,6)) AS gust
    FROM wx w JOIN wx_members m USING (archive, member)
    WHERE w.line_no > 9
),
hourly_cut AS (SELECT * FROM hourly WHERE utc_date <= DATE '2026-07-01'),
station AS (
    SELECT station_id, file_year AS year, name, latitude, longitude, altitude FROM wx_members m
    WHERE EXISTS (SELECT 1 FROM hourly_cut h WHERE h.file_year = m.file_year AND h.station_id = m.station_id)
),
daily_weather AS (
    SELECT station_id, local_date,
           CAST(sum(rain_mm) AS DECIMAL(18,6)) AS rain_mm, CAST(count(rain_mm) AS INTEGER) AS rain_hours,
           max(gust) AS gust_max, CAST(count(gust) AS INTEGER) AS gust_hours,
           max(temp_max) AS temp_max, min(temp_min) AS temp_min, CAST(count(temp_max) AS INTEGER) AS temp_hours
    FROM (SELECT *, CAST(CAST(utc_date AS TIMESTAMP)
                         + to_hours(CAST(substr(utc_hour, 1, 2) AS INTEGER) - 3) AS DATE) AS local_date
          FROM hourly_cut) h
    WHERE local_date BETWEEN DATE '2021-01-01' AND DATE '2026-06-30'
    GROUP BY station_id, local_date
),
nearest_station AS (
    SELECT municipality_id, year, CAST(rnk AS INTEGER) AS rank, station_id,
           CAST(distance AS DECIMAL(18,6)) AS distance_km FROM (
        SELECT trim(c.codigo_ibge) AS municipality_id, s.year, s.station_id, d.distance,
               row_number() OVER (PARTITION BY trim(c.codigo_ibge), s.year ORDER BY d.distance, s.station_id) AS rnk
        FROM municipality_coords c CROSS JOIN station s,
        LATERAL (SELECT round_even(2 * 6371.0 * asin(sqrt(
                    pow(sin((radians(s.latitude) - radians(c.latitude)) / 2), 2)
                    + cos(radians(c.latitude)) * cos(radians(s.latitude))
                      * pow(sin((radians(s.longitude) - radians(c.longitude)) / 2), 2))), 1) AS distance) d
        WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL) r
    WHERE rnk <= 3
)
