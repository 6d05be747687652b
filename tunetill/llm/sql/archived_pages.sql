WITH hashed AS (
    SELECT page_id, octet_length(encode(coalesce(html, ''))) AS payload_bytes,
           sha1(coalesce(html, '')) AS digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                  1 + ((CAST('0x' || substr(digest, 1 + i // 8 * 10, 10) AS BIGINT) >> (35 - i % 8 * 5)) & 31), 1)
           FOR i IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = original_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original_id, page_id) AS refers_to
FROM hashed
