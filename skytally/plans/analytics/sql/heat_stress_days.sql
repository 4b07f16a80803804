-- uses: readings
SELECT city, obs_date, max(temp_c) AS max_temp_c, max(felt) AS max_heat_index_c,
       (count(DISTINCT hour_start) FILTER (felt >= 27))::INTEGER AS caution_hours,
       (count(DISTINCT hour_start) FILTER (felt >= 32))::INTEGER AS extreme_caution_hours,
       (count(DISTINCT hour_start) FILTER (felt >= 41))::INTEGER AS danger_hours
FROM (
    SELECT *, temp_c * 1.8 + 32 AS t, humidity AS h,
           -42.379 + 2.04901523 * t + 10.14333127 * h - 0.22475541 * t * h - 0.00683783 * t * t - 0.05481717 * h * h
               + 0.00122874 * t * t * h + 0.00085282 * t * h * h - 0.00000199 * t * t * h * h AS index_f,
           round(if(t >= 80, (index_f - 32) / 1.8, temp_c), 6) AS felt
    FROM readings
    WHERE valid_temp_c IS NOT NULL AND humidity BETWEEN 0 AND 100
)
GROUP BY city, obs_date
