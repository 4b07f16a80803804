-- uses: poll_documents
SELECT seq, epoch_seconds, epoch_time AS obs_time_utc FROM poll_documents WHERE source = 'openweathermap' AND doc IS NOT NULL
