-- Events with their documents, keeping events without any.
SELECT e.id AS event_id, d.id AS document_id, d.doc_type, d.url, d.retrieved_at
FROM (SELECT DISTINCT id FROM guidance_events) e
LEFT JOIN (SELECT DISTINCT * FROM source_documents) d ON d.event_id = e.id
