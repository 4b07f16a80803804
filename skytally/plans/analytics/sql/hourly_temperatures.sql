-- uses: readings
SELECT city, hour_start, avg(valid_temp_c) AS temp_c FROM readings WHERE valid_temp_c IS NOT NULL GROUP BY ALL
