-- Where each document is cut for fill-in-the-middle training, and digests of the example and of the text.
WITH hashed AS (
    SELECT doc_id, coalesce(text, '') AS text, sha256('1:' || doc_id) AS digest FROM documents
),
drawn AS (
    SELECT doc_id, text, length(text) AS n, [('0x' || digest[8 * k + 1:8 * k + 8])::BIGINT FOR k IN range(4)] AS h
    FROM hashed
),
cut AS (
    SELECT doc_id, text, n,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || text[:low] || '<S>' || text[high + 1:] || '<M>' || text[low + 1:high]
        WHEN 'spm' THEN '<S>' || text[high + 1:] || '<P>' || text[:low] || '<M>' || text[low + 1:high]
        ELSE text END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM cut
