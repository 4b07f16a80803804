-- uses: good_payloads
SELECT * EXCLUDE (doc) FROM good_payloads
