SELECT doc_id,
       max(doc_id) OVER alike AS keep_id,
       count(*) OVER alike AS group_size,
       row_number() OVER (alike ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW alike AS (PARTITION BY coalesce(text, ''))
