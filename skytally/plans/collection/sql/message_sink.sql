-- uses: published_messages
SELECT topic, value FROM published_messages
