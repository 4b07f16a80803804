-- uses: published_messages
SELECT response_id, value FROM published_messages
