-- uses: published_messages
SELECT * EXCLUDE (response_id) FROM published_messages
