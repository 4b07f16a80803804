-- uses: readings
SELECT own.city, own.obs_time_utc, own.temp_c, other.obs_time_utc AS match_time, other.temp_c AS match_temp_c
FROM (FROM readings WHERE source = 'weatherapi') AS own
LEFT JOIN (FROM readings WHERE source = 'openweathermap') AS other
    ON other.city = own.city
    AND other.obs_time_utc BETWEEN own.obs_time_utc - INTERVAL 30 MINUTE AND own.obs_time_utc + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY own.city, own.obs_time_utc
    ORDER BY abs(epoch_us(other.obs_time_utc) - epoch_us(own.obs_time_utc)), other.obs_time_utc
) = 1
