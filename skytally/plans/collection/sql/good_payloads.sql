-- uses: response_documents
SELECT * FROM response_documents WHERE json_type(doc) = 'OBJECT' AND len(json_keys(doc)) > 0
