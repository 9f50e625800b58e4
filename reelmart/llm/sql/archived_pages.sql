-- Five hex digits of the SHA-1 make four characters in base 32.
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(digest, place // 4 * 5 + 1, 5))::BIGINT >> (15 - place % 4 * 5)) & 31)
       ]), '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM (
    SELECT *, sha1(payload) AS digest, max(page_id) OVER (PARTITION BY payload) AS response
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
