WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest,
           payload_bytes >= 1000 AND page_id < latest AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       CASE WHEN is_revisit THEN latest END AS refers_to, NULL::VARCHAR AS problem
FROM payloads
