-- uses: union_providers
SELECT * FROM union_providers WHERE source = 'openweathermap'
